"""Text clean-up expressions: null tokens, edge white space, blank values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts that sending systems use to mean "no value".  A field exactly equal to
#: one of these (no trimming, case-sensitive) is read as null.  This is the
#: default null-token list of the pandas CSV reader, which the
#: landing files were written for.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

#: Characters with the Unicode White_Space property: tab, line feed, vertical
#: tab, form feed, carriage return, space, next line, no-break space, ogham
#: space mark, en quad through hair space (U+2000..U+200A), line separator,
#: paragraph separator, narrow no-break space, medium mathematical space and
#: ideographic space.  The escapes become the characters themselves, so the class works
#: in Java and RE2 regular expressions.
WHITE_SPACE_CLASS = (
    "[\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000-\u200a"
    "\u2028\u2029\u202f\u205f\u3000]"
)

EDGE_SPACE_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null when the text equals one of ``tokens`` exactly, else unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null.

    ``F.trim`` removes only ASCII spaces, which leaves tabs, no-break and
    ideographic spaces that the senders use for padding.
    """
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def blank_to_null(c: Column | str, blanks=("", "nan")) -> Column:
    """Null when the text is one of ``blanks`` (empty or the word ``nan``)."""
    c = _col(c)
    return F.when(~c.isin(*blanks), c)
