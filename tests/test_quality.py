"""Contract evaluation: the rejected side, the valid side and the report."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake import contracts as C
from fleetlake.operators import quality
from fleetlake.operators.cleaning import typed_prices

# Product rows with one tipo_entrega; expected: contract side, fixed-split side, price kept.
EDGE_PRODUCTS = [
    ("K01", "Hogar", "12.5", "valid", "valid", True),
    (None, "Hogar", "12.5", "failed", "failed", True),
    ("K03", None, "12.5", "valid", "valid", True),
    ("K04", "Electrónicos", "12.5", "valid", "failed", True),
    ("K05", "Electrónica", "12.5", "failed", "valid", True),
    ("K06", "hogar", "12.5", "failed", "failed", True),
    ("K07", "Ropa", "0", "failed", "failed", True),
    ("K08", "Ropa", "0.005", "failed", "valid", True),
    ("K09", "Ropa", "0.01", "valid", "valid", True),
    ("K10", "Ropa", "10000", "valid", "valid", True),
    ("K11", "Ropa", "10000.01", "failed", "valid", True),
    ("K12", "Ropa", None, "valid", "valid", False),
    ("K13", "Ropa", "abc", "valid", "valid", False),
    ("K14", "Ropa", "1,200.5", "valid", "valid", False),
    ("K15", "Ropa", "NaN", "failed", "valid", True),
    ("K16", None, "-1", "failed", "failed", True),
    # decomposed accent (made-up spelling variant): not the listed value
    ("K17", "Electro\u0301nicos", "5", "failed", "failed", True),
    ("K18", "Ropa ", "5", "failed", "failed", True),
]


def _products(spark):
    rows = [(i, c, p, "Express") for i, c, p, *_ in EDGE_PRODUCTS]
    return spark.createDataFrame(rows, C.PRODUCTS_SCHEMA)


def test_contract_split_on_edge_rows(spark):
    df = _products(spark)
    failed = {r.id_producto for r in quality.failed_rows(df, C.PRODUCTS).collect()}
    valid = {r.id_producto for r in quality.valid_rows(df, C.PRODUCTS).collect()}
    for pid, _, _, side, _, _ in EDGE_PRODUCTS:
        assert (pid in failed) == (side == "failed"), pid
        assert (pid in valid) == (side == "valid"), pid


def test_fixed_split_on_edge_rows(spark):
    got = {r.id_producto: r.lado for r in
           quality.split_with_side(_products(spark), C.PRODUCTS_FIXED_SPLIT).collect()}
    for pid, _, _, _, side, _ in EDGE_PRODUCTS:
        assert got[pid] == side, pid


def test_price_cast_keeps_numbers_only(spark):
    kept = {r.id_producto for r in typed_prices(_products(spark)).collect()}
    for pid, _, _, _, _, keep in EDGE_PRODUCTS:
        assert (pid in kept) == keep, pid


def test_failed_rules_in_rule_order(spark):
    rows = {r.id_producto: r.failed_rules for r in
            quality.rejected_rows(_products(spark), C.PRODUCTS).collect()}
    assert rows[None] == ["not_null:id_producto"]
    assert rows["K16"] == ["between:precio"]
    assert rows["K06"] == ["in_set:categoria"]
    assert rows["K15"] == ["between:precio"]


def test_repeats_collapse_only_on_valid_side(spark):
    rows = [("A1", "Hogar", "5", "Express")] * 2 + [(None, "Hogar", "5", "Express")] * 2
    df = spark.createDataFrame(rows, C.PRODUCTS_SCHEMA)
    assert quality.valid_rows(df, C.PRODUCTS).count() == 1
    assert quality.failed_rows(df, C.PRODUCTS).count() == 2


def test_no_rules_means_no_failures(spark):
    rows = [("A1", "x", "y", "z")] * 3 + [(None, None, None, None)]
    df = spark.createDataFrame(rows, C.PRODUCTS_SCHEMA)
    empty = C.PRODUCTS.with_rules(())
    assert quality.failed_rows(df, empty).count() == 0
    assert quality.valid_rows(df, empty).count() == 2
    assert quality.validation_report(df, empty).count() == 0


def test_report_counts_match_rule_failures(spark):
    df = _products(spark)
    report = {(r.regla, r.columna): r for r in quality.validation_report(df, C.PRODUCTS).collect()}
    pdf = df.toPandas()
    n = len(pdf)
    nn = report[("not_null", "id_producto")]
    assert (nn.element_count, nn.missing_count, nn.unexpected_count) == (n, 1, 1)
    cat = report[("in_set", "categoria")]
    assert cat.missing_count == 2 and cat.unexpected_count == 4
    assert abs(cat.unexpected_percent - 4 * 100 / (n - 2)) < 1e-12
    price = report[("between", "precio")]
    assert price.missing_count == 1 and price.unexpected_count == 5 and not price.success


def test_split_counts_equal_sides(spark):
    df = _products(spark).unionByName(_products(spark))
    row = quality.split_counts(df, C.PRODUCTS).first()
    assert row.filas_leidas == 2 * len(EDGE_PRODUCTS)
    assert row.filas_rechazadas == quality.failed_rows(df, C.PRODUCTS).count()
    assert row.filas_validas == quality.valid_rows(df, C.PRODUCTS).count()


values = st.one_of(st.none(), st.sampled_from(["Hogar", "Ropa", "hogar", "X", ""]))
prices = st.one_of(st.none(), st.sampled_from(["0", "5", "NaN", "abc", "10001", " 7"]))
ids = st.one_of(st.none(), st.sampled_from(["A", "B", "C"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(ids, values, prices, st.just("Express")), max_size=12))
def test_sides_are_disjoint_and_cover_distinct_input(spark, rows):
    df = spark.createDataFrame(rows, C.PRODUCTS_SCHEMA)
    failed = Counter(tuple(r) for r in quality.failed_rows(df, C.PRODUCTS).collect())
    valid = [tuple(r) for r in quality.valid_rows(df, C.PRODUCTS).collect()]
    assert len(valid) == len(set(valid))
    assert not set(valid) & set(failed)
    assert set(valid) | set(failed) == set(rows)
    assert sum(failed.values()) + len(valid) <= len(rows)
    subtract = {tuple(r) for r in df.subtract(quality.failed_rows(df, C.PRODUCTS)).collect()}
    assert subtract == set(valid)
