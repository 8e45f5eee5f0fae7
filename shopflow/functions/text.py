"""Text helpers: Unicode-aware stripping and empty-to-null."""

from pyspark.sql import Column, functions as F

# Characters with the Unicode White_Space property (tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad .. hair space,
# line separator, paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space). Spark's trim() only removes the ASCII space.
WHITESPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_unicode(col: Column) -> Column:
    """Remove Unicode whitespace at both ends (like Python's ``str.strip()`` without arguments)."""
    return F.regexp_replace(col, r"^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+\z", "")


def collapse_whitespace(col: Column) -> Column:
    """Turn every run of Unicode whitespace into one space and strip both ends."""
    return strip_unicode(F.regexp_replace(col, WHITESPACE_CLASS + "+", " "))


def nullif_empty(col: Column) -> Column:
    """'' becomes null; everything else, including whitespace-only text, is kept."""
    return F.when(col != F.lit(""), col)


def digits_to_bigint(col: Column) -> Column:
    """Read text as a 64-bit integer only when it is ASCII digits and fits; otherwise null.

    ``try_cast`` alone would accept padding and signs, so the text is checked first.
    """
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast("bigint"))


def digits_to_int(col: Column) -> Column:
    """Read text as a 32-bit integer only when it is ASCII digits and fits; otherwise null."""
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast("int"))
