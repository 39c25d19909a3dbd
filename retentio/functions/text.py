"""Text normalisation expressions.

All of these stay inside the JVM except ``nfc``: Spark SQL has no Unicode
normalisation function, so NFC runs as an Arrow-batched pandas UDF.  Callers
apply it only to the few columns that need it (search queries, names,
messages), never to whole rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Substrings that mark a search as cancel intent, compared after NFC and
# lower-casing: the English word and the Korean word for "termination".
CANCEL_KEYWORDS = ("cancel", "해지")


@F.pandas_udf(StringType())
def _nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


# Marked non-deterministic only so the optimizer never copies the call into a
# pushed-down filter, which would run the Python worker twice per row.
_nfc_once = _nfc_udf.asNondeterministic()


def nfc(col: Column | str) -> Column:
    """Unicode NFC form of a string column; NULL stays NULL."""
    return _nfc_once(F.col(col) if isinstance(col, str) else col)


def page_path(col: Column | str) -> Column:
    """URL path of a page: lower-cased, cut before '?', trailing '/' removed.

    A bare '/' stays '/'.
    """
    c = F.col(col) if isinstance(col, str) else col
    no_query = F.regexp_extract(F.lower(c), r"^[^?]*", 0)
    return F.regexp_replace(no_query, r"(.)/+$", "$1")


def norm_status(col: Column | str) -> Column:
    """Status text trimmed and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def cancel_keyword_match(query_nfc_lower: Column) -> Column:
    """True when an NFC, lower-cased search query holds a cancel keyword."""
    cond = F.lit(False)
    for kw in CANCEL_KEYWORDS:
        cond = cond | query_nfc_lower.contains(kw)
    return F.coalesce(cond, F.lit(False))


def collapse_spaces(col: Column) -> Column:
    """Trim and collapse internal runs of white space to one space."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))
