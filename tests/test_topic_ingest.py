"""Medicine topic landed as a typed table. The broken messages are made up."""

import math

import pytest

from fleetlake.contracts import MEDICINES_SCHEMA
from fleetlake.plans import feed
from fleetlake.streaming.ingest import  unreadable_messages
from tests.conftest import assert_same_rows, landing

MESSAGES = "topic string, value string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_table_equals_the_price_table(spark, data_root, folder):
    landing_dir = landing(data_root, folder)
    landed = feed.medicine_topic_ingest(spark, landing_dir)
    table = spark.read.parquet(f"{landing_dir}/medicamentos.parquet").select(*MEDICINES_SCHEMA.fieldNames())
    assert landed.schema.simpleString() == MEDICINES_SCHEMA.simpleString()
    assert_same_rows(landed.collect(), table.collect())


READABLE = {
    '{"nombre_comercial": "  \\u00c1 b\\n", "precio_por_tableta": NaN}': ("  Á b\n", math.nan, None),
    '{"precio_por_tableta": "NaN", "numerofactor": null}': (None, math.nan, None),
    '{"precio_por_tableta": -Infinity, "numerofactor": -3, "other": [1]}': (None, -math.inf, -3),
    ' {"numerofactor": 7, "precio_por_tableta": 12, "nombre_comercial": ""} ': ("", 12.0, 7),
    '{"precio_por_tableta": 1.5E-7}': (None, 1.5e-7, None),
    "{}": (None, None, None),
}
UNREADABLE = ["", "null", "text", '"text"', "[1]", '[{"numerofactor": 1}]', '{"numerofactor": 1', '{"numerofactor": 1} {}',
              '{"numerofactor": 1}, {"numerofactor": 2}', '{"numerofactor": 1.0}', '{"numerofactor": "1"}', '{"numerofactor": 3000000000}',
              '{"precio_por_tableta": "12.5"}', '{"precio_por_tableta": true}', '{"nombre_comercial": 5}', '{"fabricante": {"a": "b"}}',
              '{"nombre_comercial": 5}']


def test_unreadable_messages_are_quarantined_unchanged(spark, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "store")
    rows = [("medicamentos", m) for m in [*READABLE, *UNREADABLE, None]] + [("other", "{}")]
    spark.createDataFrame(rows, MESSAGES).repartition(5).write.parquet(topic)
    found = feed.medicine_topic_ingest(spark, "", root, messages=topic, max_files_per_trigger=2)
    assert_same_rows(found.select("nombre_comercial", "precio_por_tableta", "numerofactor").collect(), list(READABLE.values()))
    quarantined = [r.message for r in unreadable_messages(spark, root).collect()]
    assert sorted(m for m in quarantined if m is not None) == sorted(UNREADABLE) and quarantined.count(None) == 1
