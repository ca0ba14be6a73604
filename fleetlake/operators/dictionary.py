"""Column types declared by a data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import number_from_text, timestamp_from_text


def apply_dictionary_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Give columns their declared type: string stays, float -> double, datetime -> timestamp_ntz."""
    out = []
    for name, dtype in df.dtypes:
        declared = types.get(name, "string")
        c = F.col(name)
        if declared == "float":
            c = c.cast("double") if dtype != "string" else number_from_text(c)
        elif declared == "datetime":
            c = timestamp_from_text(c) if dtype == "string" else c.cast("timestamp_ntz")
        out.append(c.alias(name))
    return df.select(*out)
