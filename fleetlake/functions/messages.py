"""Typed rows from JSON messages."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType, StructType

# JSON has no literals for these numbers, so producers write them bare or as text.
NOT_FINITE = r"^(NaN|[+-]?Infinity|[+-]?INF)\z"


def _fits(field: Column, to: DataType) -> Column:
    """True when a present, non-null JSON value has the type of its column."""
    kind = F.schema_of_variant(field)
    if isinstance(to, StringType):
        return kind == "STRING"
    if isinstance(to, IntegerType):
        return (kind == "BIGINT") & F.try_variant_get(field, "$", "int").isNotNull()
    if isinstance(to, DoubleType):
        text = F.when(kind == "STRING", F.try_variant_get(field, "$", "string"))
        return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL") | F.coalesce(text.rlike(NOT_FINITE), F.lit(False))
    raise ValueError(f"messages with columns of type {to.simpleString()} can't be read")


def row_from_json(message: Column | str, schema: StructType) -> Column:
    """The row of a JSON message as a struct, or NULL if the message can't be read.

    A message is readable when it is one JSON object, with nothing around it
    but white space, whose values have the types of their columns.  A JSON
    null, or a key that is absent, gives NULL; other keys are ignored.
    """
    message = F.col(message) if isinstance(message, str) else message
    # As the only element of a list, an object can't be followed by anything else.
    listed = F.from_json(F.concat(F.lit("["), message, F.lit("]")), "array<variant>")
    whole = F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))
    fields = {f.name: F.try_variant_get(whole, f"$.{f.name}", "variant") for f in schema}
    fine = [fields[f.name].isNull() | F.is_variant_null(fields[f.name]) | _fits(fields[f.name], f.dataType) for f in schema]
    is_object = F.coalesce(F.schema_of_variant(whole).startswith("OBJECT"), F.lit(False))
    row = F.struct(*(F.try_variant_get(whole, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in schema))
    return F.when(is_object & reduce(and_, fine, F.lit(True)), row)
