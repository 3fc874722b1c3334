"""Text cleaning expressions (JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space property (space, tabs, line breaks, no-break and wide spaces).
WHITE_SPACE = r"\p{IsWhite_Space}"

# The same characters spelled out for the set-based ``trim``, which is much
# cheaper than a regular expression.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tokens that spreadsheet and pandas exports write for a missing value.
MISSING_TOKENS = ("", "nan", "none", "n/a")

# Accented letters of Portuguese text and their unaccented forms, position by position.
ACCENTED = "ÁÀÂÃÄáàâãäÉÈÊËéèêëÍÌÎÏíìîïÓÒÔÕÖóòôõöÚÙÛÜúùûüÇçÑñ"
UNACCENTED = "AAAAAaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuCcNn"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_all(c: Column | str) -> Column:
    """Trim every Unicode white-space character from both ends.

    Spark's ``trim`` removes only the ASCII space by default, so tabs and
    no-break spaces would survive it; here it gets the whole set.
    """
    return F.trim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after trimming."""
    t = trim_all(c)
    return t.isNull() | (t == "")


def is_missing(c: Column | str) -> Column:
    """True for NULL, blank, 'nan', 'None' or 'N/A' in any case."""
    t = F.lower(trim_all(c))
    return t.isNull() | t.isin(*MISSING_TOKENS)


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with blank turned into NULL."""
    t = trim_all(c)
    return F.when(t != "", t)


def dimension(c: Column | str) -> Column:
    """Trimmed label; missing values become 'N/A'."""
    return dimension_from_trimmed(trim_all(c))


def dimension_from_trimmed(t: Column) -> Column:
    """Label from already trimmed text; missing values become 'N/A'."""
    return F.when(t.isNull() | F.lower(t).isin(*MISSING_TOKENS), F.lit("N/A")).otherwise(t)


def fold_accents(c: Column | str) -> Column:
    return F.translate(col_of(c), ACCENTED, UNACCENTED)


def fold_key(c: Column | str) -> Column:
    """Trimmed, upper-cased, accent-free text for comparing enumerations."""
    return F.upper(fold_accents(trim_all(c)))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), "[^0-9]", "")


def contains_literal(haystack: Column, needle: str) -> Column:
    """Case-insensitive literal substring test; NULL text never matches."""
    return F.coalesce(F.instr(F.lower(haystack), needle.lower()) > 0, F.lit(False))


def record_array(names: tuple[str, ...], rows: list[tuple]) -> Column:
    """Array of structs with the same field names, one struct per row of values.

    Used to turn a few wide columns into rows with ``explode`` in one pass.
    """
    def value(v):
        return v if isinstance(v, Column) else F.lit(v)

    return F.array(*[F.struct(*[value(v).alias(n) for n, v in zip(names, row)]) for row in rows])
