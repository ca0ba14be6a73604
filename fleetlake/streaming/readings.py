"""Hourly reading counts per vehicle, maintained by a stream that never drops late rows.

The stream keeps the valid readings, drops readings already seen, and
aggregates per vehicle and hour in update mode: each micro-batch emits only
the (vehicle, hour) groups whose counts changed, and the aggregation state
holds every group, so a reading that arrives days late still updates its
hour.  Every batch's changes are written once to their own folder; the
current result takes, for each group, the row of the latest batch, which is
one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.contracts import READINGS
from fleetlake.operators.kpis import hourly_readings
from fleetlake.streaming.batches import committed_batches, write_batch_once
from fleetlake.streaming.curation import landing_stream, use_disk_backed_state

HOURLY_COLUMNS = ["vehiculo", "hora", "lecturas", "criticas", "temp_max"]


def start_hourly_stream(readings: DataFrame, output_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None):
    """Start the hourly aggregation over a stream of raw readings."""
    use_disk_backed_state(readings.sparkSession)
    valid = readings.filter(~READINGS.broken_any()).dropDuplicates(READINGS.columns)
    hourly = hourly_readings(valid)

    def _write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("_batch", F.lit(batch_id)), output_dir, batch_id)

    return (hourly.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_write)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def current_hourly(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest value of every (vehicle, hour) group across all committed batches."""
    batches = committed_batches(spark, output_dir)
    if not batches:
        return spark.createDataFrame(
            [], "vehiculo string, hora timestamp_ntz, lecturas bigint, criticas bigint, "
                "temp_max double")
    updates = spark.read.parquet(*[path for _, path in batches])
    latest = (updates.groupBy("vehiculo", "hora")
              .agg(F.max_by(F.struct("lecturas", "criticas", "temp_max"), "_batch").alias("_v")))
    return latest.select("vehiculo", "hora", "_v.lecturas", "_v.criticas", "_v.temp_max")


def run_hourly_stream(spark: SparkSession, source_dir: str, root: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain new reading files through the hourly aggregation and return the current result."""
    stream = landing_stream(spark, source_dir, READINGS, file_glob, max_files_per_trigger)
    q = start_hourly_stream(stream, f"{root}/hourly", f"{root}/_checkpoints/hourly")
    q.awaitTermination()
    return current_hourly(spark, f"{root}/hourly")
