"""Field splitting and text tests.

Jobs receive delimited lines with no quoting. They split them the way ``java.lang.String.split`` does:
inner and leading empty fields are kept, trailing empty fields are dropped, an empty line is one empty
field and a non-empty line made only of separators has no fields. Spark's ``split`` keeps trailing
empties, which would shift positions counted from the end, so the trailing separators are stripped
first. ``\\z`` anchors at the true end of the text (``$`` would also match before a final newline).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_META = set(".^$|?*+()[]{}\\")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_regex(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in sep)


def split_fields(c: str | Column, sep: str, *, regex: bool = False) -> Column:
    """``array<string>`` of the fields of ``c`` split on ``sep``, with trailing empty fields dropped."""
    text = col_of(c)
    pattern = sep if regex else quote_regex(sep)
    if not regex and len(sep) == 1:
        # Trimming one trailing character class needs no regular expression.
        stripped = F.rtrim(text, F.lit(sep))
    else:
        stripped = F.regexp_replace(text, f"(?:{pattern})+\\z", "")
    only_separators = (F.length(text) > 0) & (F.length(stripped) == 0)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(F.split(stripped, pattern, -1))


def split_all(c: str | Column, sep: str, limit: int = -1) -> Column:
    """Split keeping every field, trailing empty ones too; with ``limit`` the last field holds the rest."""
    return F.split(col_of(c), quote_regex(sep), limit)


def field(fields: str | Column, position: int) -> Column:
    """Field ``position`` (1-based) of a split line, NULL when the line is shorter."""
    return F.get(col_of(fields), position - 1)


def field_from_end(fields: str | Column, position: int) -> Column:
    """Field ``position`` counted from the end (1 = last), NULL when the line is shorter."""
    return F.try_element_at(col_of(fields), F.lit(-position))


def is_blank(c: str | Column) -> Column:
    """True for empty text or text of spaces only."""
    return col_of(c).rlike(r"\A *\z")


def is_digits(c: str | Column) -> Column:
    """True for one or more ASCII digits and nothing else (no sign, no spaces)."""
    return col_of(c).rlike(r"\A[0-9]+\z")


def null_token(c: str | Column, token: str = "null") -> Column:
    """NULL where the text equals ``token``, else the text unchanged."""
    text = col_of(c)
    return F.when(text == F.lit(token), F.lit(None).cast("string")).otherwise(text)


def whitespace_tokens(c: str | Column) -> Column:
    """The non-empty runs of non-whitespace characters, in order."""
    return F.regexp_extract_all(col_of(c), F.lit(r"(\S+)"), 1)


def with_split(df, keep, c: str | Column, sep: str, out: str = "_f", *, regex: bool = False):
    """``keep`` columns plus ``out``, the split fields of ``c``, computed exactly once per row.

    The split is produced by a generator: filters on fields derived from it cannot be pushed below a
    generator, so the regular expressions run once per line instead of once per later reference.
    """
    arr = split_fields(c, sep, regex=regex)
    return df.select(*keep, F.inline(F.array(F.struct(arr.alias(out)))))
