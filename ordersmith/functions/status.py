"""Order status normalisation to the controlled vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import _col, strip_space

CANONICAL_STATUSES = ("completed", "pending", "cancelled", "refunded")

#: Exact-case spellings that senders use for each status.
STATUS_ALIASES = {
    "completed": ("done", "complete", "COMPLETED", "finished"),
    "cancelled": ("canceled", "CANCELLED", "cancel"),
    "refunded": ("refund", "REFUNDED"),
    "pending": ("PENDING", "Pending", "in progress"),
}

#: Status given to a row that carries none.
STATUS_FOR_NULL = "pending"


def normalize_status(c: Column | str, aliases=STATUS_ALIASES,
                     null_status: str = STATUS_FOR_NULL) -> Column:
    """Map a delivered status to the vocabulary.

    null -> ``null_status``; otherwise strip edge white space, map exact-case
    aliases, accept the lower case when it is canonical, else keep the
    stripped text.  So ``Completed`` -> completed, ``Done`` stays ``Done``
    and a status of only spaces becomes ''.
    """
    raw = _col(c)
    s = strip_space(raw)
    # Most rows need no change; they skip the regular expression of each later branch.
    plain = set(CANONICAL_STATUSES).difference(*aliases.values())
    out = F.when(raw.isNull(), F.lit(null_status)).when(raw.isin(*sorted(plain)), raw)
    for canonical, spellings in aliases.items():
        out = out.when(s.isin(*spellings), F.lit(canonical))
    lowered = F.lower(s)
    return out.when(lowered.isin(*CANONICAL_STATUSES), lowered).otherwise(s)


def is_known_status(c: Column | str) -> Column:
    """True when a normalised status is one of the four canonical values."""
    return F.coalesce(_col(c).isin(*CANONICAL_STATUSES), F.lit(False))
