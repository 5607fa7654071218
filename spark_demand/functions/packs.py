"""Pack-size parsing of product names: factor, unit tokens and the base product name.

A pack match is the letter X (any case), optional white space, a size made of digits,
points and commas, optional white space, then the first unit token that fits.  Sizes
multiply, with no conversion between units.  The default grammar has no word boundaries,
so ``AZUCAR X 50 KGS`` reads ``KG`` and leaves ``S``; ``strict=True`` adds Unicode-aware
boundaries so the longer token wins and plurals or brand endings are not misread.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_demand.functions.text import WHITESPACE, strip_ws

# Unit tokens in the order they are tried (the first one that fits wins).
PACK_UNITS = [
    "UNID", "UND", "KG", "KGS", "BOLSA", "BOLSAS", "BALDE", "BALDES",
    "CAJA", "BOTELLA", "BOTELLAS", "LITRO", "LITROS", "LT", "L",
]

_UNITS = "|".join(PACK_UNITS)
_SIZE = "([0-9.,]+)"
_WS = f"{WHITESPACE}*"
_NOT_WS = WHITESPACE.replace("[", "[^", 1)

PACK_PATTERN = f"(?iu)X{_WS}{_SIZE}{_WS}({_UNITS})"
STRICT_PACK_PATTERN = (
    f"(?iu)(?<![\\p{{L}}\\p{{Nd}}])X{_WS}{_SIZE}{_WS}({_UNITS})(?![\\p{{L}}\\p{{Nd}}])"
)
# One final upper-case X with white space around it.
_FINAL_X = f"{_WS}X{_WS}$"
# The strict cut only removes an X that follows white space or starts the name.
_STRICT_FINAL_X = f"{_WS}(?<!{_NOT_WS})X{_WS}$"

_SIZE_NUMBER = "^(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)$"


def _pattern(strict: bool) -> str:
    return STRICT_PACK_PATTERN if strict else PACK_PATTERN


def _size_value(size: Column) -> Column:
    """A size with commas read as points; a size that is not a number counts as 1."""
    dotted = F.translate(size, ",", ".")
    return F.when(dotted.rlike(_SIZE_NUMBER), dotted.try_cast("double")).otherwise(F.lit(1.0))


def pack_factor(name: Column, strict: bool = False) -> Column:
    """Product of all pack sizes in the name; 1 when there is no match."""
    sizes = F.regexp_extract_all(name, F.lit(_pattern(strict)), 1)
    return F.aggregate(sizes, F.lit(1.0), lambda acc, s: acc * _size_value(s))


def pack_units(name: Column, strict: bool = False) -> Column:
    """Upper-cased unit tokens joined by ``' x '``; empty when there is no match."""
    units = F.regexp_extract_all(name, F.lit(_pattern(strict)), 2)
    return F.array_join(F.transform(units, lambda u: F.upper(u)), " x ")


def base_product_name(name: Column, strict: bool = False) -> Column:
    """Name without pack matches, stripped, without one final upper-case X, stripped again."""
    without_packs = strip_ws(F.regexp_replace(name, _pattern(strict), ""))
    final_x = _STRICT_FINAL_X if strict else _FINAL_X
    return strip_ws(F.regexp_replace(without_packs, final_x, ""))
