"""Text predicates and the varchar/char storage rules of the normalised layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank means empty or made only of white space: Unicode White_Space plus the
# information separators U+001C to U+001F, i.e. what Python's str.strip() removes.
BLANK_PATTERN = r"(?U)\A[\s\x{1c}-\x{1f}]*\z"


def is_blank(col: Column, null_is_blank: bool = True) -> Column:
    """True when the text is empty or white space only.

    CSV readers return NULL for an empty field, so NULL counts as blank by
    default; ``null_is_blank=False`` lets NULL through as the literal rule does.
    """
    blank = col.rlike(BLANK_PATTERN)
    if null_is_blank:
        return col.isNull() | blank
    return F.coalesce(blank, F.lit(False))


def all_present(cols: list[str], null_is_blank: bool = True) -> Column:
    """True when none of the named columns is blank (the landing-row filter)."""
    return reduce(lambda a, b: a & b, [~is_blank(F.col(c), null_is_blank) for c in cols])


def fits_length(col: Column, limit: int) -> Column:
    """A varchar(n) check: the text without trailing spaces has at most n characters.

    NULL fits. Length counts Unicode code points.
    """
    return col.isNull() | (F.length(F.rtrim(col)) <= limit)


def stored_text(col: Column, limit: int) -> Column:
    """The value a varchar(n) column stores: excess trailing spaces are cut."""
    return F.when(F.length(col) > limit, F.substring(col, 1, limit)).otherwise(col)


def cut_fixed_char(col: Column, n: int) -> Column:
    """A cast to char(n) stored as text: the first n characters, trailing spaces removed."""
    return F.rtrim(F.substring(col, 1, n))
