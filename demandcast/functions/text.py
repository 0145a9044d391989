"""Text expressions for category and shop names.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a name: ASCII white space and the
# Unicode space separators and line breaks (no-break space included).
WHITESPACE_CLASS = (r"[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
EDGE_WHITESPACE = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# Field separator of category names, the city separator of shop names, and
# the one known misspelt city token with its correction.
CATEGORY_SEPARATOR = "-"
CITY_SEPARATOR = " "
CITY_CORRECTIONS = {"!Якутск": "Якутск"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def category_prefix(name: Column | str, sep: str = CATEGORY_SEPARATOR) -> Column:
    """Text before the first separator (the whole name without one), stripped."""
    return strip_unicode(F.substring_index(_col(name), sep, 1))


def sub_category(name: Column | str, sep: str = CATEGORY_SEPARATOR) -> Column:
    """Text between the first and second separator (to the end with one), stripped.

    A name without a separator gives the whole name, stripped.
    """
    return strip_unicode(F.substring_index(F.substring_index(_col(name), sep, 2), sep, -1))


def first_token(name: Column | str, sep: str = CITY_SEPARATOR) -> Column:
    """Text before the first separator, not stripped; the whole name without one."""
    return F.substring_index(_col(name), sep, 1)


def correct_values(c: Column | str, corrections: dict[str, str] | None = None) -> Column:
    """Replace whole values equal to a known typo; every other value is kept."""
    c = _col(c)
    out = c
    for wrong, right in (CITY_CORRECTIONS if corrections is None else corrections).items():
        out = F.when(c == F.lit(wrong), F.lit(right)).otherwise(out)
    return out


def clip(c: Column | str, low: float, high: float) -> Column:
    """Clamp to [low, high]; NULL stays NULL (unlike ``least``/``greatest``)."""
    c = _col(c)
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)
