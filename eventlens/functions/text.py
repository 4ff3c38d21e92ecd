"""Column expressions for splitting and parsing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pieces(line: Column | str, sep: str = " ") -> Column:
    """Split on a single literal separator character, dropping trailing empty pieces.

    Leading and inner empty pieces stay as empty strings, an empty line gives one
    empty piece and a line made only of separators gives no piece. Spark's
    ``split`` keeps trailing empties, so trailing separators are trimmed first.
    """
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    line = _as_col(line)
    stripped = F.rtrim(line, F.lit(sep))
    # A one-character pattern that is not a regex metacharacter takes Java's
    # literal fast path in split; others are escaped.
    pattern = sep if sep not in ".$|()[{^?*+\\" else "\\" + sep
    return (
        F.when(line.isNull(), F.lit(None))
        .when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


# Signed decimal digits only: no spaces, no fraction, no exponent.
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"


def strict_long(text: Column | str) -> Column:
    """Parse an optionally signed ASCII decimal integer that fits 64 bits; null otherwise."""
    text = _as_col(text)
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("bigint"))
