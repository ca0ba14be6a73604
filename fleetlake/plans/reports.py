"""Report jobs over the landing tables.

Each function takes ``(spark, landing_dir)`` and returns a DataFrame.  Given a
``storage_root``, reports read the gold and silver tables stored there; without
it their plan derives the same rows from the landing files.  The rejection jobs
append to the quarantine and the validation jobs save their report, below
``storage_root``.  All other plans stay lazy, except
that the forecast checkpoints its small daily series and the stale-delivery
report first reads one reference time.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import contracts as C
from fleetlake.functions.audit import run_stamp
from fleetlake.functions.text import number_from_text, timestamp_from_text
from fleetlake.operators import delays, kpis, marts, medicines, quality, references, telemetry
from fleetlake.operators.dictionary import apply_dictionary_types
from fleetlake.operators.forecast import backtest, daily_orders, forecast_from_daily
from fleetlake.plans.gold import DEMAND_TABLE, GOLD, SUMMARY_TABLE
from fleetlake.plans.inputs import curated, raw, reference_table, stored
from fleetlake.session import new_run_dir, shared_dir
from fleetlake.sources.storage import TableStore

CURATION_ORDER = ("catalogo", "clientes", "pedidos", "entregas", "sensores")


def operations_summary(spark: SparkSession, landing_dir: str,
                       storage_root: str | None = None) -> DataFrame:
    """Orders with their customer and delivery: the gold table as stored, or derived from landing."""
    if storage_root:
        return stored(spark, storage_root, GOLD, SUMMARY_TABLE)
    return marts.operations_summary(curated(spark, landing_dir, "pedidos"),
                                    curated(spark, landing_dir, "clientes"),
                                    curated(spark, landing_dir, "entregas"))


def demand_features(spark: SparkSession, landing_dir: str,
                    storage_root: str | None = None) -> DataFrame:
    """Orders with customer, product and delivery traits: the gold table as stored, or derived from landing."""
    if storage_root:
        return stored(spark, storage_root, GOLD, DEMAND_TABLE)
    return marts.demand_features(curated(spark, landing_dir, "pedidos"),
                                 curated(spark, landing_dir, "clientes"),
                                 curated(spark, landing_dir, "catalogo"),
                                 curated(spark, landing_dir, "entregas"))


def _delivered(spark: SparkSession, landing_dir: str,
               storage_root: str | None = None) -> DataFrame:
    return marts.delivered_with_times(curated(spark, landing_dir, "pedidos", storage_root),
                                      curated(spark, landing_dir, "clientes", storage_root),
                                      curated(spark, landing_dir, "entregas", storage_root))


# --- gold tables and indicators -------------------------------------------------

def zone_kpis(spark: SparkSession, landing_dir: str,
              storage_root: str | None = None) -> DataFrame:
    return kpis.zone_kpis(operations_summary(spark, landing_dir, storage_root))


def monthly_zone_kpis(spark: SparkSession, landing_dir: str,
                      storage_root: str | None = None) -> DataFrame:
    return kpis.monthly_zone_kpis(operations_summary(spark, landing_dir, storage_root))


def top_drivers(spark: SparkSession, landing_dir: str,
                storage_root: str | None = None) -> DataFrame:
    return kpis.top_drivers(operations_summary(spark, landing_dir, storage_root))


def driver_totals(spark: SparkSession, landing_dir: str,
                  storage_root: str | None = None) -> DataFrame:
    return kpis.driver_totals(operations_summary(spark, landing_dir, storage_root))


def driver_on_time(spark: SparkSession, landing_dir: str,
                   storage_root: str | None = None) -> DataFrame:
    return kpis.driver_on_time(_delivered(spark, landing_dir, storage_root))


def driver_delay(spark: SparkSession, landing_dir: str,
                 storage_root: str | None = None) -> DataFrame:
    return kpis.driver_delay(_delivered(spark, landing_dir, storage_root))


def delivery_punctuality_by_zone(spark: SparkSession, landing_dir: str,
                                 storage_root: str | None = None) -> DataFrame:
    return kpis.delivery_punctuality_by_zone(_delivered(spark, landing_dir, storage_root))


def segment_zone_demand(spark: SparkSession, landing_dir: str,
                        storage_root: str | None = None) -> DataFrame:
    return kpis.segment_zone_demand(demand_features(spark, landing_dir, storage_root))


def weekend_demand_by_category(spark: SparkSession, landing_dir: str,
                               storage_root: str | None = None) -> DataFrame:
    return kpis.weekend_demand_by_category(demand_features(spark, landing_dir, storage_root))


def daily_demand_by_zone_category(spark: SparkSession, landing_dir: str,
                                  storage_root: str | None = None) -> DataFrame:
    return kpis.daily_demand_by_zone_category(demand_features(spark, landing_dir, storage_root))


def zone_disagreements(spark: SparkSession, landing_dir: str,
                       storage_root: str | None = None) -> DataFrame:
    pairs = marts.zone_pairs(curated(spark, landing_dir, "pedidos", storage_root),
                             curated(spark, landing_dir, "clientes", storage_root),
                             curated(spark, landing_dir, "entregas", storage_root))
    return kpis.zone_disagreements(pairs)


def orders_lost_in_gold(spark: SparkSession, landing_dir: str,
                        storage_root: str | None = None) -> DataFrame:
    return marts.orders_lost_in_gold(curated(spark, landing_dir, "pedidos", storage_root),
                                     curated(spark, landing_dir, "clientes", storage_root),
                                     curated(spark, landing_dir, "catalogo", storage_root))


def vehicle_critical_readings(spark: SparkSession, landing_dir: str,
                              storage_root: str | None = None) -> DataFrame:
    return kpis.vehicle_critical_readings(curated(spark, landing_dir, "sensores", storage_root))


# --- rejections and validation reports ---------------------------------------------

def _rejections(spark: SparkSession, landing_dir: str, entity: str, storage_root: str | None) -> DataFrame:
    """Append the rejected rows to the entity's quarantine; return them with the rules they break."""
    rows, contract = raw(spark, landing_dir, entity), C.contract_for(entity)
    store = TableStore(spark, storage_root or new_run_dir(spark, f"reject-{entity}"))
    store.append_quarantine(quality.with_audit(quality.failed_rows(rows, contract), "processed_at", "error_timestamp",
                                               at=datetime.now(timezone.utc)), entity)
    return quality.rejected_rows(rows, contract)


def products_rejections(spark: SparkSession, landing_dir: str,
        storage_root: str | None = None) -> DataFrame:
    return _rejections(spark, landing_dir, "catalogo", storage_root)


def customers_rejections(spark: SparkSession, landing_dir: str,
        storage_root: str | None = None) -> DataFrame:
    return _rejections(spark, landing_dir, "clientes", storage_root)


def orders_rejections(spark: SparkSession, landing_dir: str,
        storage_root: str | None = None) -> DataFrame:
    return _rejections(spark, landing_dir, "pedidos", storage_root)


def deliveries_rejections(spark: SparkSession, landing_dir: str,
        storage_root: str | None = None) -> DataFrame:
    return _rejections(spark, landing_dir, "entregas", storage_root)


def sensors_rejections(spark: SparkSession, landing_dir: str,
        storage_root: str | None = None) -> DataFrame:
    return _rejections(spark, landing_dir, "sensores", storage_root)


def _report(spark: SparkSession, landing_dir: str, entity: str, storage_root: str | None) -> DataFrame:
    """One row per rule; saved as JSON under the run's stamp when some row is rejected."""
    contract = C.contract_for(entity)
    counted = quality.contract_metrics(raw(spark, landing_dir, entity), contract)
    metrics = counted.collect()[0]
    report = quality.report_from_metrics(spark.createDataFrame([metrics], counted.schema), contract)
    if metrics["rejected"]:
        store = TableStore(spark, storage_root or new_run_dir(spark, f"validate-{entity}"))
        report.coalesce(1).write.json(store.report_dir(entity, run_stamp(datetime.now(timezone.utc))))
    return report


def products_validation_report(spark: SparkSession, landing_dir: str,
        storage_root: str | None = None) -> DataFrame:
    return _report(spark, landing_dir, "catalogo", storage_root)


def customers_validation_report(spark: SparkSession, landing_dir: str,
        storage_root: str | None = None) -> DataFrame:
    return _report(spark, landing_dir, "clientes", storage_root)


def orders_validation_report(spark: SparkSession, landing_dir: str,
        storage_root: str | None = None) -> DataFrame:
    return _report(spark, landing_dir, "pedidos", storage_root)


def deliveries_validation_report(spark: SparkSession, landing_dir: str,
        storage_root: str | None = None) -> DataFrame:
    return _report(spark, landing_dir, "entregas", storage_root)


def sensors_validation_report(spark: SparkSession, landing_dir: str,
        storage_root: str | None = None) -> DataFrame:
    return _report(spark, landing_dir, "sensores", storage_root)


def suite_validation(spark: SparkSession, landing_dir: str,
                     suite: str = "catalogo_rules", entity: str = "catalogo") -> DataFrame:
    """Validate a landing table against a stored rule suite, one report row per rule id."""
    rules = C.rules_from_suite(reference_table(spark, landing_dir, "reglas"), suite)
    contract = C.contract_for(entity).with_rules(rules)
    return quality.validation_report(raw(spark, landing_dir, entity), contract, with_rule_id=True)


def split_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows read, rejected and kept per entity."""
    parts = [quality.split_counts(raw(spark, landing_dir, e), C.contract_for(e))
             for e in CURATION_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_keys(spark: SparkSession, landing_dir: str,
                     storage_root: str | None = None) -> DataFrame:
    """Keys held by several distinct valid rows, per entity."""
    parts = [quality.conflicting_keys(curated(spark, landing_dir, e, storage_root), C.contract_for(e))
             for e in ("catalogo", "clientes", "pedidos", "entregas")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(spark: SparkSession, landing_dir: str,
                storage_root: str | None = None) -> DataFrame:
    """Curated rows whose documented foreign key has no curated parent."""
    orders = curated(spark, landing_dir, "pedidos", storage_root)
    deliveries = curated(spark, landing_dir, "entregas", storage_root)
    refs = [
        quality.orphan_keys(orders, "pedidos", "id_cliente",
                            curated(spark, landing_dir, "clientes", storage_root), "clientes", "id_cliente"),
        quality.orphan_keys(orders, "pedidos", "id_producto",
                            curated(spark, landing_dir, "catalogo", storage_root), "catalogo", "id_producto"),
        quality.orphan_keys(deliveries, "entregas", "id_pedido", orders, "pedidos", "id_pedido"),
        quality.orphan_keys(curated(spark, landing_dir, "sensores", storage_root), "sensores", "vehiculo",
                            deliveries, "entregas", "vehiculo"),
    ]
    out = refs[0]
    for r in refs[1:]:
        out = out.unionByName(r)
    return out


# --- catalog helpers ------------------------------------------------------------------

def unparseable_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Catalog rows read and rows whose price is NULL or reads as no number."""
    products = raw(spark, landing_dir, "catalogo")
    return products.agg(
        F.count(F.lit(1)).alias("filas_leidas"),
        F.count_if(number_from_text("precio").isNull()).alias("filas_descartadas"))


def drop_null_products(spark: SparkSession, landing_dir: str,
                       run_time: datetime | None = None) -> DataFrame:
    """Catalog rows that have a product id, stamped with the processing time."""
    at = run_time or datetime.now(timezone.utc)
    return quality.drop_null_keys(raw(spark, landing_dir, "catalogo"), "id_producto", at)


def catalog_fixed_split(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Failed and valid catalog rows under the fixed four-category rule set."""
    return quality.split_with_side(raw(spark, landing_dir, "catalogo"), C.PRODUCTS_FIXED_SPLIT)


def quarantine_preview(spark: SparkSession, landing_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` rejected order rows in a stable order (NULL first)."""
    rejected = quality.failed_rows(raw(spark, landing_dir, "pedidos"), C.ORDERS)
    order = [F.asc_nulls_first(c) for c in
             ("id_pedido", "id_cliente", "id_producto", "fecha", "estado", "monto")]
    return rejected.orderBy(*order).limit(n)


# --- typing by the data dictionary --------------------------------------------------------

def _dictionary_types(spark: SparkSession, landing_dir: str, source_file: str) -> dict[str, str]:
    rows = (reference_table(spark, landing_dir, "diccionario")
            .filter(F.col("archivo") == F.lit(source_file))
            .select("campo", "tipo").distinct().collect())
    return {r["campo"]: r["tipo"] for r in rows}


def typed_orders(spark: SparkSession, landing_dir: str,
                 storage_root: str | None = None) -> DataFrame:
    types = _dictionary_types(spark, landing_dir, "pedidos.csv")
    return apply_dictionary_types(curated(spark, landing_dir, "pedidos", storage_root), types)


def typed_deliveries(spark: SparkSession, landing_dir: str,
                     storage_root: str | None = None) -> DataFrame:
    types = _dictionary_types(spark, landing_dir, "entregas.csv")
    return apply_dictionary_types(curated(spark, landing_dir, "entregas", storage_root), types)


def _daily(spark: SparkSession, landing_dir: str,
           storage_root: str | None = None) -> DataFrame:
    shared_dir(spark)
    return daily_orders(demand_features(spark, landing_dir, storage_root)).checkpoint(eager=True)


def demand_forecast(spark: SparkSession, landing_dir: str, horizon: int = 7,
                    storage_root: str | None = None) -> DataFrame:
    """Orders and value per zone forecast for the days after the end of the order history.

    The daily series (zones x days, independent of the order volume) is
    checkpointed to the session's shared checkpoint folder, so finding the
    latest date and fitting the profile do not run the curation and joins
    twice.
    """
    return forecast_from_daily(_daily(spark, landing_dir, storage_root), horizon)


def zone_demand_backtest(spark: SparkSession, landing_dir: str, corte: date = date(2024, 12, 4),
                         storage_root: str | None = None) -> DataFrame:
    """Predicted against actual daily orders per zone in the four weeks from ``corte`` on."""
    zones = spark.createDataFrame([(z,) for z in C.ZONES], "zona string")
    return backtest(_daily(spark, landing_dir, storage_root), zones, corte)


def sensor_gaps(spark: SparkSession, landing_dir: str, min_hours: int = 24,
                storage_root: str | None = None) -> DataFrame:
    """Periods of at least ``min_hours`` hours in which a vehicle sent no curated reading."""
    return telemetry.sensor_gaps(curated(spark, landing_dir, "sensores", storage_root), min_hours)


def critical_temperature_runs(spark: SparkSession, landing_dir: str,
                              storage_root: str | None = None) -> DataFrame:
    """Runs of consecutive hours with critical cargo temperature, per vehicle."""
    return telemetry.critical_temperature_runs(curated(spark, landing_dir, "sensores", storage_root))


def reading_anomalies(spark: SparkSession, landing_dir: str,
                      storage_root: str | None = None) -> DataFrame:
    """Suspect positions and temperatures per vehicle and day, over curated readings."""
    return telemetry.reading_anomalies(curated(spark, landing_dir, "sensores", storage_root))


def stale_deliveries(spark: SparkSession, landing_dir: str, min_hours: int = 24,
                     storage_root: str | None = None) -> DataFrame:
    """Curated deliveries still open ``min_hours`` after their planned time, per zone and driver.

    The reference time is the latest readable planned time among the curated
    deliveries (one scalar aggregate).
    """
    deliveries = curated(spark, landing_dir, "entregas", storage_root)
    as_of = deliveries.agg(F.max(timestamp_from_text("hora_programada"))).first()[0]
    if as_of is None:
        return spark.createDataFrame(
            [], "zona string, conductor string, pendientes bigint, "
                "programada_mas_antigua timestamp_ntz, horas_retraso_max bigint")
    return kpis.stale_deliveries(deliveries, as_of, min_hours)


def position_jumps(spark: SparkSession, landing_dir: str, max_kmh: float = 150.0,
                   storage_root: str | None = None) -> DataFrame:
    """Consecutive curated readings implying more than ``max_kmh``, per vehicle and day."""
    return telemetry.position_jumps(curated(spark, landing_dir, "sensores", storage_root), max_kmh)


def customer_activity(spark: SparkSession, landing_dir: str,
                      storage_root: str | None = None) -> DataFrame:
    """Monthly orders and value per customer, with the gap since their previous active month."""
    return kpis.customer_activity(curated(spark, landing_dir, "pedidos", storage_root))


def product_category_mix_by_zone(spark: SparkSession, landing_dir: str,
                                 storage_root: str | None = None) -> DataFrame:
    """Share of each product category in the orders of each customer zone and month."""
    return kpis.category_mix(demand_features(spark, landing_dir, storage_root))


def delivery_days_by_service(spark: SparkSession, landing_dir: str,
                             storage_root: str | None = None) -> DataFrame:
    """Days from order to hand-over per delivery service."""
    return kpis.delivery_days(*(curated(spark, landing_dir, e, storage_root) for e in ("pedidos", "catalogo", "entregas")))


def vehicle_temperature_excursion_minutes(spark: SparkSession, landing_dir: str, limite: float = 8.0,
                                          storage_root: str | None = None) -> DataFrame:
    """Minutes each vehicle's cargo spent above ``limite`` degrees, per day."""
    return telemetry.temperature_excursions(curated(spark, landing_dir, "sensores", storage_root), limite)


def cold_chain_handovers(spark: SparkSession, landing_dir: str,
                         storage_root: str | None = None) -> DataFrame:
    """What the vehicle's sensor last reported before each perishable or medicine order was handed over."""
    handovers = marts.cold_handovers(*(curated(spark, landing_dir, e, storage_root) for e in ("pedidos", "catalogo", "entregas")))
    return telemetry.last_readings(handovers, curated(spark, landing_dir, "sensores", storage_root))


def vehicle_trips(spark: SparkSession, landing_dir: str, storage_root: str | None = None, pause_seconds: int = 1800) -> DataFrame:
    """Each vehicle's trips, with their length and top cargo temperature."""
    return telemetry.vehicle_trips(curated(spark, landing_dir, "sensores", storage_root), pause_seconds)


REFERENCE_TABLES = ("catalogo", "clientes", "pedidos", "entregas", "sensores", "medicamentos")


def candidate_references(spark: SparkSession, landing_dir: str, minimum: float = 95) -> DataFrame:
    """Which text columns of the landing tables seem to refer to which others."""
    return references.candidate_references({name: raw(spark, landing_dir, name) for name in REFERENCE_TABLES}, minimum)


def order_state_conflicts(spark: SparkSession, landing_dir: str, storage_root: str | None = None) -> DataFrame:
    """Orders whose state contradicts their deliveries."""
    return delays.state_conflicts(curated(spark, landing_dir, "pedidos", storage_root),
                                  curated(spark, landing_dir, "entregas", storage_root))


def medicine_price_comparison(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Price range and cheapest brand of medicines with the same ingredient, form and strength."""
    return medicines.compare_prices(raw(spark, landing_dir, "medicamentos"))
