"""Quarantine -> silver: repair misspelt values and load the rows that then pass."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import contracts as C
from fleetlake.functions.text import listed_spelling
from fleetlake.operators.quality import valid_rows, with_audit
from fleetlake.plans.curation import SILVER, run_store
from fleetlake.plans.gold import refresh_if_empty
from fleetlake.sources.landing import Landing
from fleetlake.sources.storage import TableStore, path_exists, write_once

#: The column of each entity whose spelling is repaired.
REPAIRED = {"catalogo": "categoria", "pedidos": "estado", "entregas": "zona"}


def repaired_rows(rejected: DataFrame, contract: C.Contract, column: str) -> DataFrame:
    """Distinct rejected rows that meet the contract once ``column`` has its listed spelling."""
    allowed = next(r.values for r in contract.rules if r.kind == "in_set" and r.column == column)
    fixed = rejected.withColumn("fixed", listed_spelling(column, allowed)).where(F.col("fixed") != F.col(column))
    return valid_rows(fixed.withColumn(column, F.col("fixed")), contract)


def reload_entity(spark: SparkSession, store: TableStore, contract: C.Contract, column: str,
                  run_time: datetime) -> DataFrame | None:
    """Load the repaired rows whose key silver lacks; returns them, or None without any.

    The quarantine keeps all its rows.  Loaded ones are known by their key in
    silver, so a second run adds nothing.
    """
    folder, entity, key = store.quarantine_dir(contract.entity), contract.entity, list(contract.key)
    if not path_exists(spark, folder):
        return None
    repaired = repaired_rows(spark.read.parquet(folder), contract, column)
    silver, buckets = store.read_bucketed(SILVER, entity, key)
    if silver is not None:
        repaired = repaired.join(silver.select(*key), key, "left_anti").select(*contract.columns)
    staged = write_once(with_audit(repaired, "processed_at", "fecha_carga", at=run_time),
                        f"{store.root}/staging/reload-{entity}/{uuid.uuid4().hex}")
    loaded = spark.read.parquet(staged)
    if loaded.isEmpty():
        return None
    more = loaded.repartition(buckets, *key) if buckets else loaded
    store.write_version(silver.unionByName(more) if silver is not None else more, SILVER, entity,
                        bucket_by=key, buckets=buckets)
    return loaded


def quarantine_reload(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    """Reload products, orders and deliveries from the quarantine; counts the silver rows added per key and value.

    Empty storage gets a full refresh first.
    """
    store = run_store(spark, storage_root, "quarantine-reload")
    refresh_if_empty(spark, Landing(landing_dir), store)
    run_time = datetime.now(timezone.utc)

    def reload(entity: str) -> DataFrame | None:
        contract, column = C.contract_for(entity), REPAIRED[entity]
        loaded = reload_entity(spark, store, contract, column, run_time)
        return loaded and loaded.groupBy(F.lit(entity).alias("entidad"), F.col(contract.key[0]).alias("clave"),
                                         F.col(column).alias("valor")).agg(F.count("*").alias("filas"))

    # The entities are independent, so they are reloaded as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(REPAIRED)) as pool:
        added = [rows for rows in pool.map(reload, REPAIRED) if rows is not None]
    none = spark.createDataFrame([], "entidad string, clave string, valor string, filas bigint")
    return reduce(DataFrame.unionByName, added, none)
