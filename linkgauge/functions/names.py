"""Matching form of place names.

Spark SQL has no Unicode normalisation, so the per-string step is a small
vectorised (Arrow-batched) pandas function. Callers apply it to distinct
names and join the result back, so it runs once per name, not once per test.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Prefixes removed after case and accent folding, tested in this order and
# each removed at most once.
PLACE_PREFIXES = ("state of ", "land ", "region ", "province of ", "republic of ", "free state of ")

_PREFIX_RE = re.compile("^" + "".join(f"(?:{re.escape(p)})?" for p in PLACE_PREFIXES))

# The function ships with the task by value, so executors need only pandas,
# not this package on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_name(name: str | None) -> str | None:
    """NFD, drop nonspacing marks, lower-case, strip, then drop the known prefixes."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    folded = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn").lower().strip()
    return _PREFIX_RE.sub("", folded, count=1)


@pandas_udf(T.StringType())
def normalize_name_udf(names: pd.Series) -> pd.Series:
    return names.map(normalize_name, na_action="ignore")


def normalized(column: str | Column) -> Column:
    """Column of matching forms (vectorised Python)."""
    return normalize_name_udf(F.col(column) if isinstance(column, str) else column)


def with_normalized(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add the matching form of ``column``, computed once per distinct value."""
    names = df.select(F.col(column).alias("_raw")).where(F.col("_raw").isNotNull()).distinct()
    mapped = names.select("_raw", normalized("_raw").alias(out))
    return df.join(mapped, df[column].eqNullSafe(mapped["_raw"]), "left").drop("_raw")
