"""Helpers for building and normalising string keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def to_record_key(value: Column) -> Column:
    """Cast a field to a string record key, without trimming or case folding."""
    return value.cast("string")


def fold_spelling(text: Column) -> Column:
    """Normalise Unicode form (NFKC), case and whitespace, preserving accents.

    Spark has no Unicode normalisation, so that step runs in a pandas UDF. Apply this to distinct
    values where possible.
    """

    @pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.astype("string[python]").str.normalize("NFKC").str.lower()

    return trim(regexp_replace(normalize(text), r"[ \t\r\n]+", " "))
