"""Message topic -> typed table, as a stream.

Every message is parsed once.  One file sink takes both the rows and the
messages that can't be read, in separate partitions, so that one checkpoint
and one commit log cover them: a stop between two batches, or inside one,
neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from fleetlake.functions.messages import row_from_json


def topic_stream(spark: SparkSession, topic: str, source: str, source_format: str = "parquet",
                 max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """The messages of ``topic`` as a stream with one text column, ``value``.

    ``source`` names the brokers with ``source_format="kafka"``, else a folder
    of message files (columns topic and value) that may hold other topics too.
    """
    if source_format == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", source).option("subscribe", topic)
        return reader.option("startingOffsets", "earliest").options(**options).load().select(F.col("value").cast("string"))
    reader = spark.readStream.schema("topic string, value string").format(source_format).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source).where(F.col("topic") == topic).select("value")


def start_ingest(messages: DataFrame, schema: StructType, root: str, trigger: dict | None = None):
    """Land the messages below ``root``; returns the running query."""
    parsed = messages.select("value", row_from_json("value", schema).alias("row"))
    landed = parsed.select(F.col("row").isNotNull().alias("readable"), F.when(F.col("row").isNull(), F.col("value")).alias("message"), "row.*")
    return (landed.writeStream.format("parquet").outputMode("append").partitionBy("readable")
            .option("checkpointLocation", f"{root}/_checkpoints/ingest")
            .trigger(**(trigger or {"availableNow": True}))
            .start(f"{root}/landed"))


def landed_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The typed rows landed so far."""
    whole = StructType([*schema.fields, StructField("readable", BooleanType())])
    return spark.read.schema(whole).parquet(f"{root}/landed").where("readable").select(*schema.fieldNames())


def unreadable_messages(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: messages that could not be read, unchanged, each as often as it was sent."""
    return (spark.read.schema("message string, readable boolean").parquet(f"{root}/landed")
            .where("NOT readable").select("message"))
