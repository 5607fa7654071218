"""Text parsing expressions: white space handling and strict decimal numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, written as a Java regex class.  Spark's
# trim() only removes ASCII spaces, and the names in the sales export carry tabs and other
# padding, so every strip in this package uses this class.
WHITESPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# A decimal number: optional sign, digits with at most one point, optional exponent.
DECIMAL_NUMBER = "[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_PADDED_NUMBER = f"^{WHITESPACE}*({DECIMAL_NUMBER}){WHITESPACE}*$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike ``trim``)."""
    return F.regexp_replace(col, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def is_missing_text(col: Column) -> Column:
    """True when a text field is null or the empty string (blanks are not missing)."""
    return col.isNull() | (col == F.lit(""))


def parse_decimal(col: Column) -> Column:
    """Parse a strict decimal number with surrounding white space; anything else is null.

    The grammar is checked with a regex before casting: under ANSI mode a bad cast raises,
    and ``try_cast`` would also accept tokens such as ``nan``, ``inf`` or ``5d``.
    """
    token = F.regexp_extract(col, _PADDED_NUMBER, 1)
    return F.when(col.rlike(_PADDED_NUMBER), token.try_cast("double"))


def parse_decimal_comma(col: Column) -> Column:
    """Parse a price that may use a decimal comma: every comma becomes a point first.

    ``'12,5'`` is 12.5 and ``'1,234'`` is 1.234, while ``'1.234,50'`` and ``'S/ 3'`` are null.
    """
    return parse_decimal(F.translate(col, ",", "."))
