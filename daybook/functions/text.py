"""Text checks on display names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def is_untrimmed(col: Column) -> Column:
    """True when the text starts or ends with white space."""
    return col.rlike(r"^\s|\s$")


@F.pandas_udf(StringType())
def _nfc(text: pd.Series) -> pd.Series:
    return text.map(lambda s: s if s is None else unicodedata.normalize("NFC", s))


def texts_not_nfc(df: DataFrame, column: str) -> DataFrame:
    """The different texts of a column that are not in Unicode NFC form.

    Spark has no normaliser of its own. ASCII text is always in NFC form, so only other texts go
    through Python, each once.
    """
    different = df.where(F.col(column).rlike(r"[^\x00-\x7F]")).select(column).distinct()
    # A function that counts as non-deterministic is not moved in front of distinct().
    return different.where(_nfc.asNondeterministic()(F.col(column)) != F.col(column))
