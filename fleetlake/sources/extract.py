"""Parallel extraction of a source table's columns.

A database table is read over JDBC in ``num_partitions`` key ranges of a
numeric, date or timestamp column, each range in its own task, fetched in
pages of ``fetch_size`` rows.  A Parquet table is read by file splits, which
is already parallel.  Either way only the requested columns are read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    url: str
    table: str
    partition_column: str
    lower_bound: str
    upper_bound: str
    num_partitions: int = 8
    fetch_size: int = 500
    properties: dict[str, str] = field(default_factory=dict)


def read_jdbc_columns(spark: SparkSession, source: JdbcSource, columns: list[str]) -> DataFrame:
    """Read ``columns`` of a database table in parallel key ranges; errors fail the job."""
    return (spark.read.format("jdbc")
            .option("url", source.url)
            .option("dbtable", source.table)
            .option("partitionColumn", source.partition_column)
            .option("lowerBound", source.lower_bound)
            .option("upperBound", source.upper_bound)
            .option("numPartitions", source.num_partitions)
            .option("fetchsize", source.fetch_size)
            .options(**source.properties)
            .load()
            .select(*columns))


def read_columns(spark: SparkSession, source: str | JdbcSource, columns: list[str]) -> DataFrame:
    """Read ``columns`` of a Parquet path or a JDBC source."""
    if isinstance(source, JdbcSource):
        return read_jdbc_columns(spark, source, columns)
    return spark.read.parquet(source).select(*columns)
