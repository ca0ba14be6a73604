"""Silver -> gold: the two wide tables, the SQL catalog entry, the full refresh and the daily one."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetlake import contracts as C
from fleetlake.operators import marts
from fleetlake.plans.curation import CurationResult, curate, run_store, silver_or_empty
from fleetlake.plans.inputs import curated
from fleetlake.sources.landing import Landing
from fleetlake.sources.storage import TableStore

GOLD = "gold"
SUMMARY_TABLE = "resumen_operativo"
DEMAND_TABLE = "master_demanda_prediccion"
REFRESH_ORDER = ("catalogo", "clientes", "pedidos", "entregas")
#: Entities that get later drops, and the names these land under.
DROPS = {"pedidos": "pedidos_novedades", "entregas": "entregas_novedades"}

# The zone indicators asked through the SQL catalog by qualified table name.
ZONE_KPIS_CATALOG_SQL = """
SELECT zona,
       count(*) AS total_pedidos,
       sum(monto) AS ingresos_totales,
       avg(monto) AS ticket_promedio,
       CAST(count_if(estado = 'ENTREGADO') AS DOUBLE) * 100 / count(*) AS porcentaje_exito
FROM {table}
GROUP BY zona
ORDER BY ingresos_totales DESC NULLS LAST, zona ASC NULLS LAST
"""


def _silver(spark: SparkSession, store: TableStore, entity: str) -> DataFrame:
    return silver_or_empty(spark, store, C.contract_for(entity))


def build_operations_summary(spark: SparkSession, store: TableStore) -> tuple[str, int]:
    """Overwrite gold resumen_operativo from silver, refusing a change of schema."""
    summary = marts.operations_summary(_silver(spark, store, "pedidos"),
                                       _silver(spark, store, "clientes"),
                                       _silver(spark, store, "entregas"))
    return store.overwrite_checked(summary, GOLD, SUMMARY_TABLE)


def build_demand_features(spark: SparkSession, store: TableStore) -> tuple[str, int]:
    """Overwrite gold master_demanda_prediccion from silver, schema included."""
    features = marts.demand_features(_silver(spark, store, "pedidos"),
                                     _silver(spark, store, "clientes"),
                                     _silver(spark, store, "catalogo"),
                                     _silver(spark, store, "entregas"))
    return store.write_version(features, GOLD, DEMAND_TABLE)


def _curated_store(spark: SparkSession, landing_dir: str, storage_root: str | None, label: str,
                   entities: tuple[str, ...]) -> TableStore:
    """The run's storage, with silver of ``entities``: what is absent there is curated first."""
    store = run_store(spark, storage_root, label)
    absent = [entity for entity in entities if store.latest("silver", entity) is None]
    # The entities are independent, so their curations run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(entities)) as pool:
        list(pool.map(lambda entity: curate(spark, Landing(landing_dir), store, C.contract_for(entity)), absent))
    return store


def operations_summary(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    """Overwrite the gold operations summary from silver and return it as stored."""
    store = _curated_store(spark, landing_dir, storage_root, "operations-summary", ("pedidos", "clientes", "entregas"))
    build_operations_summary(spark, store)
    return store.read(GOLD, SUMMARY_TABLE)


def demand_features(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    """Overwrite the gold demand features from silver and return them as stored."""
    store = _curated_store(spark, landing_dir, storage_root, "demand-features",
                           ("pedidos", "clientes", "catalogo", "entregas"))
    build_demand_features(spark, store)
    return store.read(GOLD, DEMAND_TABLE)


def register_table(spark: SparkSession, database: str, table: str, path: str,
                   database_dir: str) -> str:
    """Point ``database.table`` at a Parquet folder and return the qualified name.

    An existing entry is replaced only when it is an external table (its
    data stays where it is); a managed table of that name is left alone and
    reported as an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{database_dir}'")
    name = f"{database}.{table}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; not replacing it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return name


def full_refresh_run(spark: SparkSession, landing: Landing, store: TableStore,
                     run_time: datetime | None = None) -> list[tuple[str, int]]:
    """Curate the four entities in order, then rebuild both gold tables.

    Stops at the first error; gold is built only after every curation
    succeeded.  Returns (table, rows written) for every table written.
    """
    run_time = run_time or datetime.now(timezone.utc)
    silver_counts, quarantine_counts = [], []
    for entity in REFRESH_ORDER:
        result = curate(spark, landing, store, C.contract_for(entity), run_time)
        if result.silver_rows is not None:
            silver_counts.append((f"silver_{entity}", result.silver_rows))
        if result.quarantine_rows:
            quarantine_counts.append((f"quarantine_{entity}", result.quarantine_rows))
    return silver_counts + quarantine_counts + _build_gold(spark, store)


def _build_gold(spark: SparkSession, store: TableStore) -> list[tuple[str, int]]:
    """Overwrite both gold tables from silver; they only read it, so they are built as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        summary = pool.submit(build_operations_summary, spark, store)
        demand = pool.submit(build_demand_features, spark, store)
        (_, summary_rows), (_, demand_rows) = summary.result(), demand.result()
    return [(f"gold_{SUMMARY_TABLE}", summary_rows), (f"gold_{DEMAND_TABLE}", demand_rows)]


def full_refresh(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    """Full refresh into fresh storage; one row per written table with its row count."""
    store = run_store(spark, storage_root, "full-refresh")
    counts = full_refresh_run(spark, Landing(landing_dir), store)
    return spark.createDataFrame(counts, "tabla string, filas bigint")


def refresh_if_empty(spark: SparkSession, landing: Landing, store: TableStore, run_time: datetime | None = None) -> None:
    """Run a full refresh unless one has already finished in this storage."""
    if store.latest(GOLD, SUMMARY_TABLE) is None or store.latest(GOLD, DEMAND_TABLE) is None:
        full_refresh_run(spark, landing, store, run_time)


def incremental_refresh_run(spark: SparkSession, landing: Landing, store: TableStore, run_time: datetime | None = None,
                            buckets: int | None = None) -> list[CurationResult]:
    """Merge the later order and delivery drops into silver, then rebuild both gold tables.

    Storage without gold tables gets a full refresh first.  Gold is rebuilt
    only after both merges succeeded.  A run that was stopped can be repeated:
    merges replace whole rows by key, so keys that the stopped run had merged
    already count as replaced and occur once.  Silver is kept in ``buckets``
    by key (default: the session's number of shuffle partitions when it is
    first dealt), so that a daily merge shuffles the drop alone.
    """
    run_time = run_time or datetime.now(timezone.utc)
    refresh_if_empty(spark, landing, store, run_time)

    def merge(entity: str) -> CurationResult:
        contract = C.contract_for(entity)
        _, dealt = store.read_bucketed("silver", entity, list(contract.key))
        parts = buckets or dealt or int(spark.conf.get("spark.sql.shuffle.partitions"))
        return curate(spark, landing, store, contract, run_time, source_entity=DROPS[entity], buckets=parts)

    # The two drops go to different tables, so they are merged as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(DROPS)) as pool:
        merged = list(pool.map(merge, DROPS))
    _build_gold(spark, store)
    return merged


def incremental_refresh(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    """Daily refresh from the later drops: per entity the rows read and rejected, and what changed in silver."""
    store = run_store(spark, storage_root, "incremental-refresh")
    merged = incremental_refresh_run(spark, Landing(landing_dir), store)
    rows = [(r.entity, r.rows_read, r.rows_rejected, r.new_keys or 0, r.replaced_keys or 0,
             r.silver_rows if r.silver_rows is not None else _silver(spark, store, r.entity).count()) for r in merged]
    return spark.createDataFrame(rows, "entidad string, filas_leidas bigint, filas_rechazadas bigint, "
                                       "claves_nuevas bigint, claves_reemplazadas bigint, filas_silver bigint")


def registered_zone_kpis(spark: SparkSession, landing_dir: str,
                         storage_root: str | None = None, database: str = "gold_db") -> DataFrame:
    """Write the gold summary, register it in the catalog and ask the zone KPIs in SQL.

    The summary is built from the curated rows of the landing tables in one
    plan and written as the gold table; the indicators are then read through
    the catalog by qualified table name.
    """
    store = run_store(spark, storage_root, "registered-zone-kpis")
    summary = marts.operations_summary(curated(spark, landing_dir, "pedidos"),
                                       curated(spark, landing_dir, "clientes"),
                                       curated(spark, landing_dir, "entregas"))
    path, _ = store.overwrite_checked(summary, GOLD, SUMMARY_TABLE)
    name = register_table(spark, database, SUMMARY_TABLE, path, f"{store.root}/{database}.db")
    return spark.sql(ZONE_KPIS_CATALOG_SQL.format(table=name))

