"""Streams drop repeats of any age without keeping state. All rows are made up."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from fleetlake import contracts as C
from fleetlake.operators.quality import valid_rows
from fleetlake.streaming.curation import StreamLayout, landing_stream, run_curation_streams, start_curation_streams
from fleetlake.streaming.seen import SeenRows
from tests.conftest import assert_same_rows

START = datetime(2024, 3, 1)


def _batches(count):
    """Readings in ``count`` files, many of them repeats of rows from any earlier file."""
    rng, rows = random.Random(4), []
    for _ in range(count):
        new = [(rng.choice(["V1", "V2", None]), rng.choice([None, START + timedelta(minutes=rng.randrange(10 ** 6))]), 4.0,
                rng.choice([-0.0, 0.0, None]), rng.choice([5.0, float("nan"), None]), rng.choice(["OK", "OK", "late"])) for _ in range(20)]
        rows.append(new + (rng.choices(sum(rows, []), k=15) if rows else []))
    return rows


@pytest.mark.parametrize("merge_every", [2, 32])
def test_repeats_collapse_over_batches_and_restarts(spark, tmp_path, merge_every):
    landing, layout = str(tmp_path / "landing"), StreamLayout(str(tmp_path / "lake"), "sensores")
    batches = _batches(7)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, C.READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if i % 3 == 2 or i == 6:
            silver = run_curation_streams(spark, landing, C.READINGS, layout, max_files_per_trigger=1, merge_every=merge_every)
    everything = spark.createDataFrame(sum(batches, []), C.READINGS_SCHEMA)
    expected = valid_rows(everything, C.READINGS).collect()
    assert_same_rows(silver.select(*C.READINGS.columns).collect(), expected)
    assert spark.read.parquet(layout.quarantine).count() == everything.where(C.READINGS.broken_any()).count()
    merged = list(Path(layout.seen).glob("merged/through-*"))
    assert len(merged) == (3 if merge_every == 2 else 0)


def test_the_silver_stream_keeps_no_state(spark, tmp_path):
    landing, layout = str(tmp_path / "landing"), StreamLayout(str(tmp_path / "lake"), "sensores")
    spark.createDataFrame(_batches(1)[0], C.READINGS_SCHEMA).write.parquet(landing)
    queries = start_curation_streams(landing_stream(spark, landing, C.READINGS), C.READINGS, layout)
    for query in queries:
        query.awaitTermination()
        assert json.loads(query.lastProgress.json)["stateOperators"] == []


def test_a_repeated_batch_finds_the_same_rows_unseen(spark, tmp_path):
    seen = SeenRows(spark, str(tmp_path), C.MEDICINES_SCHEMA, merge_every=1, buckets=2)
    rows = spark.createDataFrame([("a", None, None, None, None, None, 1.0, None, 1), (None, "a", None, None, None, None, 1.0, None, 1)],
                                 C.MEDICINES_SCHEMA)
    for _ in range(2):
        assert seen.unseen(rows.union(rows), 0).count() == 2
        seen.remember(rows, 0)
    assert seen.unseen(rows, 1).count() == 0
    seen.remember(rows.limit(0), 1)
    assert seen.unseen(rows, 0).count() == 2 and seen.unseen(rows, 2).count() == 0


def test_merged_hashes_are_not_shuffled(spark, tmp_path):
    seen = SeenRows(spark, str(tmp_path), C.ORDERS_SCHEMA, merge_every=1, buckets=4)
    rows = spark.range(500).selectExpr("concat('O', id) AS id_pedido", "'C' AS id_cliente", "'P' AS id_producto", "'2024-01-05' AS fecha",
                                       "CAST(id AS double) AS monto", "'CREADO' AS estado")
    seen.remember(rows, 0)
    joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = seen.unseen(rows.limit(3), 1)
        plan = new._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "Bucketed: true" in line)
    # The operators above the scan are the lines before it with ever smaller indents.
    above, indent = [], plan[scan].index("FileScan")
    for line in reversed(plan[:scan]):
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth < indent:
            above.append(line.strip(" :+-").split(" ")[0])
            indent = depth
    assert above[above.index("SortMergeJoin") - 1] == "Sort" and "Exchange" not in above[:above.index("SortMergeJoin")]
    assert new.count() == 0
