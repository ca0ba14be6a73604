"""Landing -> silver curation with quarantine, reports and keyed merges.

One curation run of an entity:

1. look up the contract (an unknown entity fails before any data is read);
2. one aggregate scan evaluates every rule (the validation report) and counts
   rejected and passing rows;
3. when some row is rejected: the report is saved as JSON under a run-stamped
   folder and the rejected rows, repeats kept, are appended to the quarantine
   with ``processed_at`` and ``error_timestamp``;
4. at the same time, when some row passes: the distinct valid rows, stamped with ``processed_at``
   and ``fecha_carga``, become the first silver version, or are merged by key
   into the newest version (whole-row replace, insert, never delete).

All audit columns of a run carry one run time.  Silver writes go to a new
version folder, so a failed merge leaves the previous version readable.  Text
(CSV) landing files are first staged once as Parquet in the run's storage, so
the three passes over the input do not parse the text three times.  Damaged
records in them go to a quarantine of their own, with their text; they are no
rows, so neither rules nor counts see them.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from fleetlake import contracts as C
from fleetlake.functions.audit import run_stamp
from fleetlake.operators import quality
from fleetlake.operators.cleaning import typed_prices
from fleetlake.operators.inspection import profile, rejection_reasons
from fleetlake.operators.upsert import bucketed_upsert, keyed_upsert
from fleetlake.session import new_run_dir
from fleetlake.sources.landing import DAMAGED, Landing
from fleetlake.sources.storage import TableStore, path_exists, write_once

SILVER = "silver"
TYPED_CATALOG_SCHEMA = "id_producto string, categoria string, precio double, servicio string, tipo_entrega string"

log = logging.getLogger(__name__)


@dataclass
class CurationResult:
    entity: str
    run_time: datetime
    rows_read: int
    rows_rejected: int
    rows_passing: int
    report: DataFrame | None = None
    report_path: str | None = None
    silver_path: str | None = None
    silver_rows: int | None = None
    quarantine_rows: int = 0
    damaged_records: int = 0
    new_keys: int | None = None
    replaced_keys: int | None = None


def curate(spark: SparkSession, landing: Landing, store: TableStore, contract: C.Contract,
           run_time: datetime | None = None, source_entity: str | None = None,
           buckets: int | None = None) -> CurationResult:
    """Run one curation of ``contract.entity`` (read from ``source_entity`` when given).

    With ``buckets``, silver is merged into that many buckets by key, and the
    result tells new keys from replaced ones.  The first such merge deals all
    of silver into buckets; later ones shuffle only the batch.  The contract
    must reject rows without a key.
    """
    if buckets and not contract.key_filled:
        raise ValueError(f"rows of {contract.entity} may lack a key, so they can't be dealt into buckets")
    run_time = run_time or datetime.now(timezone.utc)
    entity = contract.entity
    damaged = None
    if landing.format == "parquet":
        raw = landing.read(spark, source_entity or entity, contract.schema)
    else:
        # Text landing files are parsed once into Parquet; the passes below read that.
        records = landing.read_records(spark, source_entity or entity, contract.schema)
        staged = spark.read.schema(records.schema).parquet(write_once(
            records, f"{store.root}/staging/{source_entity or entity}/{run_stamp(run_time)}-{uuid.uuid4().hex[:8]}"))
        raw = staged.where(F.col(DAMAGED).isNull()).select(*contract.columns)
        damaged = staged.where(F.col(DAMAGED).isNotNull()).select(DAMAGED)

    metrics_df = quality.contract_metrics(raw, contract)
    metrics = metrics_df.collect()[0]
    result = CurationResult(entity, run_time, metrics["n"], metrics["rejected"], metrics["passing"])
    if damaged is not None and not damaged.isEmpty():
        result.damaged_records = store.append_quarantine(
            quality.with_audit(damaged, "processed_at", "error_timestamp", at=run_time), entity, "damaged")
    # The report is built from the one collected metrics row; it never blocks the load.
    result.report = quality.report_from_metrics(
        spark.createDataFrame([metrics], metrics_df.schema), contract)

    def write_rejects() -> None:
        result.report_path = store.report_dir(entity, run_stamp(run_time))
        result.report.coalesce(1).write.mode("errorifexists").json(result.report_path)
        rejected = quality.with_audit(quality.failed_rows(raw, contract),
                                      "processed_at", "error_timestamp", at=run_time)
        result.quarantine_rows = store.append_quarantine(rejected, entity)

    def merge_into_buckets(batch: DataFrame) -> None:
        key = list(contract.key)
        staged = write_once(batch, f"{store.root}/staging/merge-{entity}/{uuid.uuid4().hex}")
        batch = spark.read.schema(batch.schema).parquet(staged)
        target, dealt = store.read_bucketed(SILVER, entity, key)
        if target is None:
            target = spark.createDataFrame([], batch.schema)
        if dealt != buckets:
            target = target.repartition(buckets, *key)
        keys = batch.select(*key).distinct()
        result.replaced_keys = keys.join(target.select(*key), key, "left_semi").count()
        result.new_keys = keys.count() - result.replaced_keys
        result.silver_path, result.silver_rows = store.write_version(
            bucketed_upsert(target, batch, key, buckets), SILVER, entity, bucket_by=key, buckets=buckets)

    def write_silver() -> None:
        batch = quality.with_audit(quality.valid_rows(raw, contract),
                                   "processed_at", "fecha_carga", at=run_time)
        if buckets:
            return merge_into_buckets(batch)
        target = store.read(SILVER, entity)
        if target is None:
            silver = batch
        else:
            # The merge uses the batch several times, so its distinct rows are worked out once.
            merged = write_once(batch, f"{store.root}/staging/merge-{entity}/{uuid.uuid4().hex}")
            silver = keyed_upsert(target, spark.read.schema(batch.schema).parquet(merged),
                                  list(contract.key), contract.columns)
        result.silver_path, result.silver_rows = store.write_version(silver, SILVER, entity)

    # The two sides only read the landing input, so they run as concurrent Spark jobs.
    steps = ([write_rejects] if result.rows_rejected > 0 else []) + \
        ([write_silver] if result.rows_passing > 0 else [])
    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()
    log.info("curated %s: %d read, %d rejected, %d passing; silver %s (%s rows); report %s",
             entity, result.rows_read, result.rows_rejected, result.rows_passing,
             result.silver_path, result.silver_rows, result.report_path)
    return result


def curate_by_suite(spark: SparkSession, landing: Landing, store: TableStore, entity: str,
                    rule_table: DataFrame, run_time: datetime | None = None) -> CurationResult:
    """Curate a named landing entity with the rules of its stored suite.

    The name is checked first; anything but the five curated entities
    (including other suites and other spellings) raises ``ValueError``.
    """
    contract = C.contract_from_suite(rule_table, entity)
    return curate(spark, landing, store, contract, run_time)


# --- jobs ---------------------------------------------------------------------------------

def run_store(spark: SparkSession, storage_root: str | None, label: str) -> TableStore:
    return TableStore(spark, storage_root or new_run_dir(spark, label))


def curate_from(spark: SparkSession, landing: Landing, entity: str, storage_root: str | None = None) -> DataFrame:
    """Curate one entity from landing files of any format and return its silver table."""
    store = run_store(spark, storage_root, f"curate-{entity}")
    curate(spark, landing, store, C.contract_for(entity))
    return silver_or_empty(spark, store, C.contract_for(entity))


def _curate_job(spark: SparkSession, landing_dir: str, entity: str,
                storage_root: str | None) -> DataFrame:
    return curate_from(spark, Landing(landing_dir), entity, storage_root)


def with_timestamps(schema: StructType, *names: str) -> StructType:
    """A new schema: ``schema`` followed by timestamp columns (the input is left untouched)."""
    return StructType(list(schema.fields) + [StructField(n, TimestampType(), True) for n in names])


def silver_or_empty(spark: SparkSession, store: TableStore, contract: C.Contract) -> DataFrame:
    silver = store.read(SILVER, contract.entity)
    if silver is not None:
        return silver
    return spark.createDataFrame([], with_timestamps(contract.schema, "processed_at", "fecha_carga"))


def curate_products(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    return _curate_job(spark, landing_dir, "catalogo", storage_root)


def curate_customers(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    return _curate_job(spark, landing_dir, "clientes", storage_root)


def curate_orders(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    return _curate_job(spark, landing_dir, "pedidos", storage_root)


def curate_deliveries(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    return _curate_job(spark, landing_dir, "entregas", storage_root)


def curate_sensors(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    return _curate_job(spark, landing_dir, "sensores", storage_root)


def curate_entity(spark: SparkSession, landing_dir: str, entity: str = "pedidos",
                  storage_root: str | None = None) -> DataFrame:
    """Curate one named entity by its stored rule suite and return its silver table."""
    contract = C.contract_for(entity)
    store = run_store(spark, storage_root, f"curate-entity-{entity}")
    rules = spark.read.parquet(f"{landing_dir.rstrip('/')}/reglas.parquet")
    curate_by_suite(spark, Landing(landing_dir), store, entity, rules)
    return silver_or_empty(spark, store, contract)


def curate_orders_rerun(spark: SparkSession, landing_dir: str,
                        storage_root: str | None = None) -> DataFrame:
    """Curate the order file twice into one storage, as after a stop, and return silver."""
    store = run_store(spark, storage_root, "curate-orders-rerun")
    landing = Landing(landing_dir)
    curate(spark, landing, store, C.ORDERS)
    curate(spark, landing, store, C.ORDERS)
    return silver_or_empty(spark, store, C.ORDERS)


def upsert_order_updates(spark: SparkSession, landing_dir: str,
                         storage_root: str | None = None) -> DataFrame:
    """Load the order file, then merge the later order drop into the same silver table."""
    store = run_store(spark, storage_root, "upsert-orders")
    landing = Landing(landing_dir)
    curate(spark, landing, store, C.ORDERS)
    curate(spark, landing, store, C.ORDERS, source_entity="pedidos_novedades")
    return silver_or_empty(spark, store, C.ORDERS)


def quarantine_profile(spark: SparkSession, landing_dir: str,
                       storage_root: str | None = None) -> DataFrame:
    """Curate orders once, then profile the written quarantine: type, rows, non-NULL per column."""
    store = run_store(spark, storage_root, "quarantine-profile")
    curate(spark, Landing(landing_dir), store, C.ORDERS)
    schema = with_timestamps(C.ORDERS_SCHEMA, "processed_at", "error_timestamp")
    path = store.quarantine_dir("pedidos")
    quarantine = spark.read.parquet(path) if path_exists(spark, path) else \
        spark.createDataFrame([], schema)
    return profile(quarantine)


def write_typed_catalog(spark: SparkSession, landing: Landing,
                        store: TableStore) -> tuple[str, int, int]:
    """Write the catalog as typed Parquet partitioned by delivery type.

    Folder names can't tell an empty text from NULL, so the files keep the
    delivery type as ``servicio`` too.  Returns the written folder, the rows
    kept and the rows dropped because their price reads as no number; both
    counts are observed during the write itself, with no second scan.
    """
    obs = Observation("typed_catalog")
    # Large types are split over several files, small ones end up in one.
    typed = (typed_prices(landing.read(spark, "catalogo"), obs)
             .withColumn("servicio", F.col("tipo_entrega")).hint("rebalance", "tipo_entrega"))
    path, kept = store.write_version(typed, "typed", "catalogo", partition_by=["tipo_entrega"])
    dropped = int(obs.get["dropped"])
    log.info("typed catalog %s: %d rows kept, %d dropped for a price that is no number",
             path, kept, dropped)
    return path, kept, dropped


def typed_catalog(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    """Typed, partitioned catalog read back from the written folder."""
    store = run_store(spark, storage_root, "typed-catalog")
    path, _, _ = write_typed_catalog(spark, Landing(landing_dir), store)
    stored = spark.read.schema(TYPED_CATALOG_SCHEMA).parquet(path)
    return stored.select("id_producto", "categoria", "precio", F.col("servicio").alias("tipo_entrega"))


def quarantine_reasons(spark: SparkSession, landing_dir: str, storage_root: str | None = None,
                       entities: tuple[str, ...] = ("catalogo", "clientes", "pedidos", "entregas")
                       ) -> DataFrame:
    """Curate the entities once, then count quarantined rows per entity, run and broken rule."""
    store = run_store(spark, storage_root, "quarantine-reasons")
    landing = Landing(landing_dir)
    run_time = datetime.now(timezone.utc)

    def reasons(entity: str) -> DataFrame | None:
        contract = C.contract_for(entity)
        curate(spark, landing, store, contract, run_time)
        path = store.quarantine_dir(entity)
        return rejection_reasons(spark.read.parquet(path), contract) \
            if path_exists(spark, path) else None

    # The entities are independent, so their curations run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(entities) or 1) as pool:
        parts = [p for p in pool.map(reasons, entities) if p is not None]
    if not parts:
        return spark.createDataFrame(
            [], "entidad string, corrida timestamp, regla string, filas bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
