"""Landing and curated inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.contracts import contract_for
from fleetlake.operators.quality import valid_rows
from fleetlake.sources.landing import Landing
from fleetlake.sources.storage import TableStore


def raw(spark: SparkSession, landing_dir: str, entity: str) -> DataFrame:
    """A landing table read with its fixed schema."""
    return Landing(landing_dir).read(spark, entity)


def stored(spark: SparkSession, storage_root: str, layer: str, name: str) -> DataFrame:
    """The newest version of a stored table; an error if it was never written."""
    table = TableStore(spark, storage_root).read(layer, name)
    if table is None:
        raise ValueError(f"{storage_root} holds no {layer} table {name}; run the job that writes it first")
    return table


def curated(spark: SparkSession, landing_dir: str, entity: str, storage_root: str | None = None) -> DataFrame:
    """Silver rows of ``entity``: those below ``storage_root``, else the distinct valid rows a first load produces."""
    if storage_root:
        contract = contract_for(entity)
        return stored(spark, storage_root, "silver", entity).select(contract.schema.names)
    return valid_rows(raw(spark, landing_dir, entity), contract_for(entity))


def reference_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """A stored configuration table (rule suites, data dictionary)."""
    return spark.read.parquet(f"{landing_dir.rstrip('/')}/{name}.parquet")
