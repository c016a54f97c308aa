"""Date parsing for signup and order dates.

Only whole texts of an accepted shape parse; a leading space, a time suffix
or an impossible calendar date (31 February) give null.  The separator tells
day and month order apart: ``01/06/2023`` is 1 June, ``01-06-2023`` is
6 January.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import _col

#: Accepted order-date shapes, tried in this order, with the Spark pattern that
#: reads each.  Day and month may have one or two digits; the year has four.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
MONTH_FIRST_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"

ORDER_DATE_FORMATS = (
    (ISO_SHAPE, "yyyy-M-d"),
    (DAY_FIRST_SHAPE, "d/M/yyyy"),
    (MONTH_FIRST_SHAPE, "M-d-yyyy"),
)


def _parse_shape(c: Column, shape: str, pattern: str) -> Column:
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))


def parse_iso_date(c: Column | str) -> Column:
    """Year-month-day with '-' and a real calendar date, else null."""
    c = _col(c)
    return _parse_shape(c, ISO_SHAPE, "yyyy-M-d")


def parse_order_date(c: Column | str, formats=ORDER_DATE_FORMATS) -> Column:
    """First accepted format that reads the whole text as a real date."""
    c = _col(c)
    return F.coalesce(*[_parse_shape(c, shape, pattern) for shape, pattern in formats])


def year_month(c: Column | str) -> Column:
    """``yyyy-MM`` of a date; null without a date."""
    return F.date_format(_col(c), "yyyy-MM")
