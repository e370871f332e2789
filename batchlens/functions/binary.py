"""Byte encodings for cell tables: UTF-8 text and 4-byte big-endian integer row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.functions.text import col_of


def encode_utf8(c: str | Column) -> Column:
    return F.encode(col_of(c), "UTF-8")


def decode_utf8(c: str | Column) -> Column:
    return F.decode(col_of(c), "UTF-8")


def int_key4(c: str | Column) -> Column:
    """The low 32 bits of an integer as 4 big-endian bytes (258 gives 00 00 01 02).

    Binary values compare as unsigned bytes, so non-negative keys sort numerically.
    """
    low32 = col_of(c).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(low32), 8, "0"))
