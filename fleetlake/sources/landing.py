"""Landing-area reader: raw entity files read with their fixed schema."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlake.contracts import LANDING_SCHEMAS

DAMAGED = "registro_original"


@dataclass(frozen=True)
class Landing:
    """Where raw entity files land and how they are read.

    ``layout`` places one entity's file or folder below ``root``; the default
    is ``<root>/<entity>.<format>``.  CSV is read with a header and the fixed
    schema (fields bind by position, malformed values become NULL); pass
    reader options such as ``enforceSchema=False`` through ``options``.
    """

    root: str
    format: str = "parquet"
    layout: str = "{root}/{entity}.{format}"
    options: dict[str, str] = field(default_factory=dict)

    def path(self, entity: str) -> str:
        return self.layout.format(root=self.root.rstrip("/"), entity=entity, format=self.format)

    def read_records(self, spark: SparkSession, entity: str, schema: StructType) -> DataFrame:
        """The landing rows with one more column, :data:`DAMAGED`: the text of a record that can't be read as a whole.

        In CSV files these are records with too few or too many fields and
        those with a value that doesn't have its column's type.
        """
        if self.format != "csv":
            return self.read(spark, entity, schema).withColumn(DAMAGED, F.lit(None).cast("string"))
        return read_csv(spark, self.path(entity), StructType([*schema.fields, StructField(DAMAGED, StringType())]),
                        **{**self.options, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": DAMAGED})

    def read(self, spark: SparkSession, entity: str, schema: StructType | None = None) -> DataFrame:
        schema = schema or LANDING_SCHEMAS[entity]
        if self.format == "csv":
            return read_csv(spark, self.path(entity), schema, **self.options)
        return spark.read.schema(schema).options(**self.options).format(self.format) \
            .load(self.path(entity))


def read_csv(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Read a headed CSV file or folder with a fixed schema (no inference)."""
    return spark.read.schema(schema).options(header="true", **options).csv(path)
