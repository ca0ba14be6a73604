"""Streaming jobs over the landing folder, each drained to completion and read back."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlake.contracts import DELIVERIES, ORDERS, READINGS
from fleetlake.session import new_run_dir
from fleetlake.sources.storage import is_folder
from fleetlake.streaming.awaiting import awaiting_delivery, start_watch
from fleetlake.streaming.curation import StreamLayout, landing_stream, run_curation_streams
from fleetlake.streaming.readings import run_hourly_stream


def _new_files(spark: SparkSession, landing_dir: str, entity: str) -> tuple[str, str | None]:
    """The folder to watch and the file names to take: an entity lands as one file or as a folder of parts."""
    path = f"{landing_dir.rstrip('/')}/{entity}.parquet"
    return (path, None) if is_folder(spark, path) else (landing_dir, f"{entity}.parquet")


def orders_stream_curation(spark: SparkSession, landing_dir: str,
                           storage_root: str | None = None) -> DataFrame:
    root = storage_root or new_run_dir(spark, "orders-stream")
    folder, names = _new_files(spark, landing_dir, "pedidos")
    return run_curation_streams(spark, folder, ORDERS, StreamLayout(root, "pedidos"),
                                file_glob=names)


def sensors_stream_curation(spark: SparkSession, landing_dir: str,
                            storage_root: str | None = None) -> DataFrame:
    root = storage_root or new_run_dir(spark, "sensors-stream")
    folder, names = _new_files(spark, landing_dir, "sensores")
    return run_curation_streams(spark, folder, READINGS, StreamLayout(root, "sensores"),
                                file_glob=names)


def hourly_critical_readings(spark: SparkSession, landing_dir: str,
                             storage_root: str | None = None) -> DataFrame:
    root = storage_root or new_run_dir(spark, "hourly-readings")
    folder, names = _new_files(spark, landing_dir, "sensores")
    return run_hourly_stream(spark, folder, root, file_glob=names)


def orders_awaiting_delivery(spark: SparkSession, landing_dir: str, storage_root: str | None = None,
                             cutoff: datetime = datetime(2025, 1, 1), wait: timedelta = timedelta(hours=72),
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders that are still without delivery or final state ``wait`` after they were placed, as of ``cutoff``."""
    root = storage_root or new_run_dir(spark, "orders-awaiting")
    streams = []
    for contract in (ORDERS, DELIVERIES):
        folder, names = _new_files(spark, landing_dir, contract.entity)
        streams.append(landing_stream(spark, folder, contract, names, max_files_per_trigger))
    start_watch(*streams, root).awaitTermination()
    return awaiting_delivery(spark, root, cutoff, wait)
