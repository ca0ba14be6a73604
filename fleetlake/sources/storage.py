"""Versioned Parquet tables, the quarantine and run reports under one storage root.

Without a table format, a table here is a folder of versions::

    <root>/<layer>/<name>/v00000001/   part files + _SUCCESS
    <root>/<layer>/<name>/v00000002/   ...
    <root>/<layer>/<name>/v00000003-64-buckets/

Every overwrite or merge writes the next version; readers take the newest
version that has Spark's ``_SUCCESS`` commit marker.  A write that fails
midway leaves an uncommitted folder that readers skip, so the table stays
readable, and a merge never has to overwrite the files it is reading.  Old
versions are kept (retention is left to the operator of the storage).  A
version may be dealt into buckets by a key, so that joins by this key read it
without a shuffle; the number of buckets stands in the folder's name.
The quarantine is an append-only Parquet folder and reports are JSON folders
named by run stamp.  Listing uses the Hadoop FileSystem of the session, so
the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{8})(?:-(\d+)-buckets)?$")


class SchemaMismatch(ValueError):
    """Raised when an overwrite would change a table's column names or types."""


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of ``path``, as Spark's readers report it."""
    fs, hpath, _ = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, hpath, _ = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def write_counted(df: DataFrame, writer_fn) -> int:
    """Run a write and return the number of rows written, observed during the write itself."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer_fn(observed)
    return int(obs.get["rows"])


class TableStore:
    """Versioned tables, quarantine folders and run reports below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # --- versioned tables -------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _versions(self, layer: str, name: str) -> list[tuple[int, str]]:
        """Number and folder name of every version, committed or not."""
        children = list_children(self.spark, self.table_dir(layer, name))
        return sorted((int(m.group(1)), m.group(0)) for m in map(_VERSION.match, children) if m)

    def latest(self, layer: str, name: str) -> str | None:
        """Path of the newest committed version, or None for a table never written."""
        for _, folder in reversed(self._versions(layer, name)):
            path = f"{self.table_dir(layer, name)}/{folder}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def read(self, layer: str, name: str) -> DataFrame | None:
        path = self.latest(layer, name)
        return self.spark.read.parquet(path) if path else None

    def read_bucketed(self, layer: str, name: str, key: list[str]) -> tuple[DataFrame | None, int | None]:
        """The newest version and its number of buckets by ``key``; None for a version without buckets.

        Spark learns about buckets from its catalog only.  The entry made here
        is dropped again as soon as the table is resolved.
        """
        path = self.latest(layer, name)
        buckets = _VERSION.match(path.rsplit("/", 1)[1]).group(2) if path else None
        if buckets is None:
            return self.read(layer, name), None
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
        entry = f"fleetlake_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {entry} ({columns}) USING parquet CLUSTERED BY ({', '.join(key)}) "
                       f"INTO {buckets} BUCKETS LOCATION '{path}'")
        try:
            return self.spark.table(entry), int(buckets)
        finally:
            self.spark.sql(f"DROP TABLE {entry}")

    def write_version(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None,
                      bucket_by: list[str] | None = None, buckets: int | None = None) -> tuple[str, int]:
        """Write ``df`` as the next version; return its path and row count.

        With ``buckets``, rows should already be partitioned by ``bucket_by``
        into that many parts, else every task writes a file for each bucket.
        """
        versions = self._versions(layer, name)
        nxt = (versions[-1][0] + 1) if versions else 1
        path = f"{self.table_dir(layer, name)}/v{nxt:08d}" + (f"-{buckets}-buckets" if buckets else "")

        def _write(frame: DataFrame) -> None:
            w = frame.write.mode("errorifexists")
            if buckets:
                entry = f"fleetlake_{uuid.uuid4().hex}"
                w.format("parquet").bucketBy(buckets, *bucket_by).option("path", path).saveAsTable(entry)
                # The entry names an outside folder, so dropping it leaves the files.
                self.spark.sql(f"DROP TABLE {entry}")
                return
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(path)

        rows = write_counted(df, _write)
        return path, rows

    def overwrite_checked(self, df: DataFrame, layer: str, name: str) -> tuple[str, int]:
        """Replace a table's rows, refusing a change of column names or types."""
        current = self.latest(layer, name)
        if current is not None:
            stored = self.spark.read.parquet(current).schema
            if _shape(stored) != _shape(df.schema):
                raise SchemaMismatch(
                    f"{layer}/{name} holds {stored.simpleString()}, "
                    f"refusing to overwrite it with {df.schema.simpleString()}")
        return self.write_version(df, layer, name)

    # --- quarantine and reports -------------------------------------------------------
    def quarantine_dir(self, entity: str, kind: str = "errors") -> str:
        """Rejected rows are kept as ``errors``, records that can't be read as ``damaged``."""
        return f"{self.root}/quarantine/{entity}/{entity}_{kind}"

    def append_quarantine(self, rows: DataFrame, entity: str, kind: str = "errors") -> int:
        return write_counted(rows, lambda f: f.write.mode("append").parquet(self.quarantine_dir(entity, kind)))

    def report_dir(self, entity: str, stamp: str) -> str:
        """A report folder for one run; a second run in the same second gets a suffix."""
        base = f"{self.root}/reports/{entity}"
        taken = set(list_children(self.spark, base))
        name, n = stamp, 1
        while name in taken:
            n += 1
            name = f"{stamp}_{n}"
        return f"{base}/{name}"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def committed_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    """The first ``attempt=`` folder below ``batch_dir`` that has a commit marker."""
    for child in sorted(list_children(spark, batch_dir)):
        if child.startswith("attempt=") and path_exists(spark, f"{batch_dir}/{child}/_SUCCESS"):
            return f"{batch_dir}/{child}"
    return None


def write_once(df: DataFrame, folder: str, **options: str) -> str:
    """Write ``df`` below ``folder`` once and return the committed attempt.

    A later call finds the committed attempt and writes nothing; an attempt
    that failed midway is left aside and a new one is written.
    """
    done = committed_attempt(df.sparkSession, folder)
    if done is not None:
        return done
    path = f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").options(**options).parquet(path)
    return path
