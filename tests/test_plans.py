"""Physical plans: pushdown, pruning, bounded top-k and no Python evaluation."""

import contextlib
import datetime as dt
import io
import json

import pytest

from fleetlake.operators.forecast import daily_orders, forecast_demand
from fleetlake.plans import feed, reports
from tests.conftest import landing


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = ["zone_kpis", "top_drivers", "driver_on_time", "demand_features", "split_counts",
        "orphan_keys", "products_validation_report", "vehicle_critical_readings", "orders_rejections"]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(reports, name)(spark, landing(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(reports.unparseable_prices(spark, landing(data_root, "sf0.001")))
    assert "ReadSchema: struct<precio:string>" in plan


def test_status_filter_reaches_the_scan(spark, data_root):
    plan = _plan(reports.driver_on_time(spark, landing(data_root, "sf0.001")))
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")]
    assert any("EqualTo(estado,ENTREGADO)" in line for line in pushed)


def test_top_drivers_uses_bounded_top_k(spark, data_root):
    plan = _plan(reports.top_drivers(spark, landing(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_forecast_beats_last_week_on_held_out_weeks(spark, data_root):
    landing_dir, first = landing(data_root, "sf0.1"), dt.date(2024, 12, 4)
    got = reports.zone_demand_backtest(spark, landing_dir, first).collect()
    assert len({(r.dia, r.zona) for r in got}) == len(got) == 140
    daily = {(r.zona, r.dia): r.pedidos for r in daily_orders(reports.demand_features(spark, landing_dir)).collect()}
    assert all(r.pedidos == daily.get((r.zona, r.dia), 0) for r in got)
    last_week = {(r.zona, r.dia): daily.get((r.zona, r.dia - dt.timedelta(days=7 * (1 + (r.dia - first).days // 7))), 0)
                 for r in got}
    assert sum(abs(r.prediccion - r.pedidos) for r in got) < sum(abs(last_week[r.zona, r.dia] - r.pedidos) for r in got)


def test_forecast_counts_orders_once_and_ignores_a_stray_date(spark):
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(28)]
    rows = [(f"{day}-{i}", str(day), "Sur", 5.0) for day in days for i in range(10)] * 2 + [("x", "2099-01-01", "Sur", 5.0)]
    got = forecast_demand(spark.createDataFrame(rows, "id_pedido string, fecha string, zona string, monto double")).collect()
    assert min(r.dia for r in got) == dt.date(2024, 3, 29) and len(got) == 7
    assert all(abs(r.pedidos_previstos - 10) < 1e-9 and r.pedidos_posteriores == 1 for r in got)


def test_feed_messages_equal_table_rows(spark, data_root):
    landing_dir = landing(data_root, "odd")
    messages = feed.medicine_feed(spark, landing_dir)
    table = spark.read.parquet(f"{landing_dir}/medicamentos.parquet")
    assert messages.count() == table.count()
    assert {r.topic for r in messages.select("topic").distinct().collect()} == {"medicamentos"}
    got = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in messages.collect())
    want = sorted(json.dumps(r.asDict(), sort_keys=True) for r in table.collect())
    assert got == want


def test_each_feed_run_returns_its_own_messages(spark, data_root, tmp_path):
    landing_dir = landing(data_root, "sf0.001")
    rows = spark.read.parquet(f"{landing_dir}/medicamentos.parquet").count()
    for sink_format in ("parquet", "parquet", "json"):
        sent = feed.medicine_feed(spark, landing_dir, str(tmp_path), sink_format=sink_format)
        assert sent.columns == ["topic", "value"] and sent.count() == rows


def test_hot_customer_is_split_across_tasks(spark):
    """One customer holding most orders: the adaptive skew join splits its partition."""
    from pyspark.sql import functions as F

    from fleetlake.contracts import CUSTOMERS_SCHEMA
    from fleetlake.operators.marts import operations_summary

    n = 60000
    orders = spark.range(n).select(
        F.concat(F.lit("O"), F.col("id").cast("string")).alias("id_pedido"),
        F.when(F.col("id") % 10 < 8, F.lit("HOT"))
         .otherwise(F.concat(F.lit("C"), (F.col("id") % 500).cast("string"))).alias("id_cliente"),
        F.lit("P1").alias("id_producto"), F.lit("2024-01-05").alias("fecha"),
        (F.col("id") % 97).cast("double").alias("monto"), F.lit("ENTREGADO").alias("estado"))
    customers = spark.createDataFrame(
        [("HOT", "Cliente grande", "Norte", "Retail")] +
        [(f"C{i}", f"Cliente {i}", "Sur", "Retail") for i in range(500)], CUSTOMERS_SCHEMA)
    deliveries = orders.select("id_pedido", F.lit("D1").alias("conductor"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        summary = operations_summary(orders, customers, deliveries)
        plan = _final_plan(summary)
        assert "SortMergeJoin(skew=true)" in plan
        assert summary.count() == n
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _final_plan(df) -> str:
    """The adaptive plan as it ran: explain after an action on the same DataFrame."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
