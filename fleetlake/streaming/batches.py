"""Write-once micro-batch outputs for ``foreachBatch`` sinks.

A micro-batch can run again after a failure (same batch id, same input, same
state version, so the same rows).  Each batch output goes to its own folder;
an attempt writes below ``batch=<id>/attempt=<uuid>`` and a batch that
already has a committed attempt is not written again, so nothing is ever
overwritten or deleted and readers see every batch exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.storage import committed_attempt, list_children


def _batch_dir(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:012d}"


def write_batch_once(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write one micro-batch output (in file format ``fmt``) unless an earlier attempt
    already committed it; returns the committed folder."""
    spark = df.sparkSession
    batch_dir = _batch_dir(base, batch_id)
    done = committed_attempt(spark, batch_dir)
    if done is None:
        done = f"{batch_dir}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").format(fmt).save(done)
    return done


def committed_batches(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """(batch id, folder) of every committed micro-batch output below ``base``."""
    out = []
    for child in sorted(list_children(spark, base)):
        if child.startswith("batch="):
            attempt = committed_attempt(spark, f"{base.rstrip('/')}/{child}")
            if attempt is not None:
                out.append((int(child.split("=", 1)[1]), attempt))
    return out
