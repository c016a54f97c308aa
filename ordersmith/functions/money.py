"""Money parsing, exact sums and half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Amounts are kept exact inside the pipeline; three places hold two-place
#: input and the half-cent means of two amounts.
AMOUNT_TYPE = DecimalType(18, 3)

#: A plain decimal number: optional sign, digits, optional point and digits.
#: No spaces, grouping commas, currency or exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_amount(c: Column | str, amount_type: DecimalType = AMOUNT_TYPE) -> Column:
    """Decimal value of a plain number text; any other text gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(amount_type))


def sum_as_double(c: Column | str) -> Column:
    """Exact decimal sum of non-null values as a double, 0 when none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round an exact decimal half to even and return it as a double."""
    return F.bround(c, places).cast("double")
