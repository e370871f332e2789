"""Column expressions shared by the operators; all of them are built-in Spark expressions."""

from batchlens.functions.binary import decode_utf8, encode_utf8, int_key4
from batchlens.functions.dates import strict_yyyymmdd
from batchlens.functions.text import (
    field,
    field_from_end,
    is_blank,
    is_digits,
    null_token,
    split_fields,
    whitespace_tokens,
)

__all__ = [
    "decode_utf8",
    "encode_utf8",
    "int_key4",
    "strict_yyyymmdd",
    "field",
    "field_from_end",
    "is_blank",
    "is_digits",
    "null_token",
    "split_fields",
    "whitespace_tokens",
]
