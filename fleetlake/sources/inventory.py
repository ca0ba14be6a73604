"""Inventory of files waiting in a landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.storage import qualified


def landing_files(spark: SparkSession, landing_dir: str, prefix: str = "") -> DataFrame:
    """Files below ``landing_dir``, of entries whose name starts with ``prefix``, with size and time.

    An entity lands as one file or as a folder of part files; either way its
    name is that of the entry directly below ``landing_dir``.

    Only file metadata is selected, so no file content is read.  Hidden files
    (names starting with ``_`` or ``.``) are skipped, as every Spark reader
    skips them.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(landing_dir))
    name = F.element_at(F.split("path", "/"), -1)
    root = qualified(spark, landing_dir).rstrip("/")
    entry = F.split(F.substring("path", len(root) + 2, 1 << 20), "/")[0]
    return files.filter(entry.startswith(prefix)).select(
        F.col("path").alias("ruta"),
        name.alias("archivo"),
        F.regexp_extract(entry, r"^([^.]+)", 1).alias("entidad"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modificado"),
    )
