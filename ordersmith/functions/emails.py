"""Email normalisation and the project's validity rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import _col, blank_to_null, strip_space


def normalize_email(c: Column | str) -> Column:
    """Strip edge white space, lower-case (Unicode), then '' or 'nan' -> null."""
    return blank_to_null(F.lower(strip_space(_col(c))))


def is_valid_email(c: Column | str) -> Column:
    """True when there is an '@' and the text after the last '@' has a '.'.

    Null or blank addresses are invalid; the result is never null.  So
    ``a@b@c.d`` and ``@.`` are valid while ``a@b.c@d`` is not.
    """
    c = _col(c)
    return F.coalesce(
        c.contains("@") & F.substring_index(c, "@", -1).contains("."),
        F.lit(False))
