"""Date parsing and the calendar labels used as model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_demand.functions.text import strip_ws

# Weekday names, Monday first (the language of the sales data).
WEEKDAYS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

# Southern-hemisphere seasons by month: Dec-Feb summer, Mar-May autumn, Jun-Aug winter,
# Sep-Nov spring.
SEASON_SUMMER, SEASON_AUTUMN, SEASON_WINTER, SEASON_SPRING = "verano", "otoño", "invierno", "primavera"

_MONTH_FIRST = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_ISO_DATE = "^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _strict_date(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def parse_sale_date(col: Column) -> Column:
    """Parse a delivery date written month first (``M/d/yyyy``) or as ``yyyy-MM-dd``.

    Surrounding white space is stripped and every double quote removed; anything else,
    including a time of day, inner spaces and impossible dates such as 2/30/2024, is null.
    """
    text = F.regexp_replace(strip_ws(col), '"', "")
    month_first = _strict_date(
        F.regexp_extract(text, _MONTH_FIRST, 3),
        F.regexp_extract(text, _MONTH_FIRST, 1),
        F.regexp_extract(text, _MONTH_FIRST, 2),
    )
    iso = _strict_date(
        F.regexp_extract(text, _ISO_DATE, 1),
        F.regexp_extract(text, _ISO_DATE, 2),
        F.regexp_extract(text, _ISO_DATE, 3),
    )
    return F.when(text.rlike(_MONTH_FIRST), month_first).when(text.rlike(_ISO_DATE), iso)


def weekday_name(date: Column) -> Column:
    """Weekday label of a date, Monday first."""
    names = F.array(*[F.lit(name) for name in WEEKDAYS])
    return F.when(date.isNotNull(), F.element_at(names, F.weekday(date) + 1))


def season_name(date: Column) -> Column:
    """Southern-hemisphere season label of a date."""
    month = F.month(date)
    return (
        F.when(month.isin(12, 1, 2), F.lit(SEASON_SUMMER))
        .when(month.isin(3, 4, 5), F.lit(SEASON_AUTUMN))
        .when(month.isin(6, 7, 8), F.lit(SEASON_WINTER))
        .when(month.isNotNull(), F.lit(SEASON_SPRING))
    )
