"""Medicine price table -> ``medicamentos`` topic jobs, plus the landing inventory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.contracts import MEDICINES_SCHEMA
from fleetlake.session import new_run_dir
from fleetlake.sources.extract import JdbcSource, read_columns
from fleetlake.sources.inventory import landing_files
from fleetlake.sources.storage import write_once
from fleetlake.streaming.ingest import landed_rows, start_ingest, topic_stream
from fleetlake.streaming.publish import (
    MEDICINE_COLUMNS,
    MEDICINE_TOPIC,
    publish,
    replay,
    sent_messages,
    to_messages,
)


def _medicines(spark: SparkSession, landing_dir: str, source: str | JdbcSource | None) -> DataFrame:
    return read_columns(spark, source or f"{landing_dir.rstrip('/')}/medicamentos.parquet",
                        MEDICINE_COLUMNS)


def medicine_feed(spark: SparkSession, landing_dir: str, storage_root: str | None = None,
                  source: str | JdbcSource | None = None, sink_format: str = "parquet",
                  sink_options: dict[str, str] | None = None) -> DataFrame:
    """Publish every medicine row as one JSON message and return this run's messages.

    With a file format each run writes a folder of its own below
    ``storage_root``.  ``sink_format="kafka"`` sends to the broker named in
    ``sink_options``; the messages returned are then those given to it.
    """
    messages = to_messages(_medicines(spark, landing_dir, source), MEDICINE_TOPIC)
    root = storage_root or new_run_dir(spark, "medicine-feed")
    target = f"{root}/messages/{uuid.uuid4().hex}"
    publish(messages, target, sink_format, sink_options)
    if sink_format == "kafka":
        return messages
    return spark.read.format(sink_format).schema(messages.schema).load(target)


def medicine_feed_replay(spark: SparkSession, landing_dir: str, storage_root: str | None = None,
                         pace_seconds: int | None = None,
                         source: str | JdbcSource | None = None, sink_format: str = "parquet",
                         sink_options: dict[str, str] | None = None) -> DataFrame:
    """Replay the medicine table as a stream of batches of at most 500 rows; return the messages."""
    medicines = _medicines(spark, landing_dir, source)
    root = storage_root or new_run_dir(spark, "medicine-replay")
    run = replay(spark, medicines, root, MEDICINE_TOPIC, batch_rows=500, pace_seconds=pace_seconds,
                 sink_format=sink_format, sink_options=sink_options)
    if sink_format == "kafka":
        return to_messages(medicines, MEDICINE_TOPIC)
    return sent_messages(spark, run.target, sink_format)


def medicine_topic_ingest(spark: SparkSession, landing_dir: str, storage_root: str | None = None,
                          messages: str | None = None, source_format: str = "parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the medicine topic as a stream until it is drained, and return the typed table landed so far.

    ``messages`` names the topic's message files, or the brokers with
    ``source_format="kafka"``.  Without it, the feed publishes the medicine
    table once below ``storage_root``.  Messages that can't be read are
    quarantined (:func:`fleetlake.streaming.ingest.unreadable_messages`).
    """
    root = storage_root or new_run_dir(spark, "medicine-ingest")
    source = messages or write_once(to_messages(_medicines(spark, landing_dir, None), MEDICINE_TOPIC), f"{root}/topic")
    stream = topic_stream(spark, MEDICINE_TOPIC, source, source_format, max_files_per_trigger)
    start_ingest(stream, MEDICINES_SCHEMA, root).awaitTermination()
    return landed_rows(spark, root, MEDICINES_SCHEMA)


LANDING_ENTITIES = ("catalogo", "clientes", "pedidos", "entregas", "sensores")


def landing_inventory(spark: SparkSession, landing_dir: str, prefix: str = "",
                      entities: tuple[str, ...] = LANDING_ENTITIES) -> DataFrame:
    """Files of the landing entities waiting under ``prefix``, with their sizes."""
    files = landing_files(spark, landing_dir, prefix)
    return files.filter(F.col("entidad").isin(*entities)) if entities else files
