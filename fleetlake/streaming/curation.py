"""Continuous curation of landing files.

Two streaming queries read the same landing files, each with its own
checkpoint:

* the quarantine stream is stateless: rejected rows, each exactly once, go
  to an append-only Parquet file sink with the batch time as
  ``processed_at`` and ``error_timestamp``;
* the silver stream keeps the valid rows, drops any row that an earlier batch
  already had, and writes the others once per batch, with the batch time as
  ``processed_at`` and ``fecha_carga``.  Earlier rows are known by stored
  hashes, so the stream itself keeps no state, however long it runs.

The file sink commits each batch in its metadata log and silver batches are
written once per batch id, so a stop and restart from the checkpoint neither
loses nor repeats rows.  Late rows are ordinary rows here: no watermark drops
anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from fleetlake.contracts import Contract
from fleetlake.streaming.batches import committed_batches, write_batch_once
from fleetlake.streaming.seen import SeenRows

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one continuous curation."""

    root: str
    entity: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/{self.entity}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/{self.entity}/{self.entity}_errors"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen/{self.entity}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{self.entity}/{name}"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB rather than executor memory when nothing else is chosen.

    A running aggregate holds one entry per distinct row; the
    in-memory default cannot hold that at scale.  A provider chosen by the
    caller is left alone, and a restarted query keeps the provider recorded
    in its checkpoint.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB)


def landing_stream(spark: SparkSession, source_dir: str, contract: Contract,
                   file_glob: str | None = None,
                   max_files_per_trigger: int | None = None,
                   file_format: str = "parquet") -> DataFrame:
    """New files in ``source_dir`` (names matching ``file_glob``) as a stream.

    Files are Parquet or, with ``file_format="csv"``, headed CSV bound by
    position to the entity's fixed schema.
    """
    reader = spark.readStream.schema(contract.schema).format(file_format)
    if file_format == "csv":
        reader = reader.option("header", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def start_curation_streams(stream: DataFrame, contract: Contract, layout: StreamLayout,
                           trigger: dict | None = None, merge_every: int = 32):
    """Start the quarantine and silver streams; return both query handles.

    The hashes of rows already seen are merged every ``merge_every`` batches.
    """
    trigger = trigger or {"availableNow": True}
    spark = stream.sparkSession
    batch_time = F.current_timestamp()
    broken = contract.broken_any()

    rejected = (stream.filter(broken)
                .withColumn("processed_at", batch_time)
                .withColumn("error_timestamp", batch_time))
    quarantine_q = (rejected.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", layout.checkpoint("quarantine"))
                    .trigger(**trigger)
                    .start(layout.quarantine))

    seen = SeenRows(spark, layout.seen, contract.schema, merge_every)

    def load(batch: DataFrame, batch_id: int) -> None:
        new = seen.unseen(batch, batch_id).withColumn("processed_at", batch_time).withColumn("fecha_carga", batch_time)
        seen.remember(spark.read.parquet(write_batch_once(new, layout.silver, batch_id)), batch_id)

    silver_q = (stream.filter(~broken).select(*contract.columns).writeStream.foreachBatch(load)
                .option("checkpointLocation", layout.checkpoint("silver"))
                .trigger(**trigger)
                .start())
    return quarantine_q, silver_q


def silver_rows(spark: SparkSession, contract: Contract, layout: StreamLayout) -> DataFrame:
    """All silver rows loaded so far, each committed batch once."""
    schema = StructType([*contract.schema.fields, *(StructField(c, TimestampType()) for c in ("processed_at", "fecha_carga"))])
    paths = [path for _, path in committed_batches(spark, layout.silver)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def run_curation_streams(spark: SparkSession, source_dir: str, contract: Contract,
                         layout: StreamLayout, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None,
                         file_format: str = "parquet", merge_every: int = 32) -> DataFrame:
    """Drain the landing files through both streams and return silver as written."""
    stream = landing_stream(spark, source_dir, contract, file_glob, max_files_per_trigger,
                            file_format)
    queries = start_curation_streams(stream, contract, layout, merge_every=merge_every)
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return silver_rows(spark, contract, layout)
