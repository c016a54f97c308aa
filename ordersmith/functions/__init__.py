"""Column -> Column expressions used by the cleaning rules.

Every function here builds a native Spark expression (no Python UDF), so the
rules run inside whole-stage code generation on the executors.
"""

from ordersmith.functions.dates import parse_iso_date, parse_order_date, year_month
from ordersmith.functions.emails import is_valid_email, normalize_email
from ordersmith.functions.money import parse_amount, round_half_even, sum_as_double
from ordersmith.functions.status import CANONICAL_STATUSES, is_known_status, normalize_status
from ordersmith.functions.text import blank_to_null, null_tokens_to_null, strip_space

__all__ = [
    "CANONICAL_STATUSES", "blank_to_null", "is_known_status", "is_valid_email",
    "normalize_email", "normalize_status", "null_tokens_to_null", "parse_amount",
    "parse_iso_date", "parse_order_date", "round_half_even", "strip_space",
    "sum_as_double", "year_month",
]
