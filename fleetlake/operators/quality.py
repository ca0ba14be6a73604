"""Contract evaluation: rejections, valid rows and per-rule validation reports.

The failed side keeps every rejected input row (repeats included); the valid
side is the *distinct* set of rows that break no rule.  A row whose rules
evaluate on NULL values passes (NULL is not outside a set or a range).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.contracts import Contract

FAILED_RULES = "failed_rules"
REPORT_COLUMNS = ["regla", "columna", "element_count", "missing_count",
                  "unexpected_count", "unexpected_percent", "success"]


def rejected_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """Rows breaking at least one rule, repeats kept, with ``failed_rules`` in rule order."""
    return (df.select(*contract.columns)
            .filter(contract.broken_any())
            .withColumn(FAILED_RULES, contract.failed_rules()))


def failed_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """Rows breaking at least one rule, repeats kept, input columns only."""
    return df.select(*contract.columns).filter(contract.broken_any())


def valid_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """Distinct rows that break no rule (NULL-safe, exact repeats collapse)."""
    return df.select(*contract.columns).filter(~contract.broken_any()).distinct()


def with_audit(df: DataFrame, *names: str, at: datetime | Column) -> DataFrame:
    """Add audit timestamp columns holding one value for the whole run."""
    value = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    for name in names:
        df = df.withColumn(name, value)
    return df


def drop_null_keys(df: DataFrame, key: str, at: datetime | Column) -> DataFrame:
    """Rows whose ``key`` is non-NULL, repeats kept, stamped with ``processed_at``."""
    return with_audit(df.filter(F.col(key).isNotNull()), "processed_at", at=at)


def split_with_side(df: DataFrame, contract: Contract, side: str = "lado") -> DataFrame:
    """Failed rows (repeats kept) labelled ``failed`` and distinct valid rows labelled ``valid``."""
    failed = failed_rows(df, contract).withColumn(side, F.lit("failed"))
    valid = valid_rows(df, contract).withColumn(side, F.lit("valid"))
    return failed.unionByName(valid)


def contract_metrics(df: DataFrame, contract: Contract) -> DataFrame:
    """One row of counts for a whole table: rows, per-rule missing and unexpected counts,
    rows rejected and rows passing (before de-duplication), from a single scan."""
    broken = contract.broken_any()
    aggs = [F.count(F.lit(1)).alias("n"),
            F.count_if(broken).alias("rejected"),
            F.count_if(~broken).alias("passing")]
    for i, rule in enumerate(contract.rules):
        aggs.append(F.count_if(F.col(rule.column).isNull()).alias(f"m{i}"))
        aggs.append(F.count_if(rule.broken(contract.schema)).alias(f"u{i}"))
    return df.agg(*aggs)


def report_from_metrics(metrics: DataFrame, contract: Contract,
                        with_rule_id: bool = False) -> DataFrame:
    """Turn the single metrics row into one report row per rule."""
    entries = []
    for i, rule in enumerate(contract.rules):
        n, m, u = F.col("n"), F.col(f"m{i}"), F.col(f"u{i}")
        base = n if rule.kind == "not_null" else n - m
        entries.append(F.struct(
            F.lit(rule.rule_id).cast("bigint").alias("regla_id"),
            F.lit(rule.kind).alias("regla"),
            F.lit(rule.column).alias("columna"),
            n.alias("element_count"),
            m.alias("missing_count"),
            u.alias("unexpected_count"),
            F.when(base > 0, u.cast("double") * 100 / base).alias("unexpected_percent"),
            (u == 0).alias("success"),
        ))
    columns = (["regla_id"] if with_rule_id else []) + REPORT_COLUMNS
    if not entries:
        return metrics.sparkSession.createDataFrame([], _report_schema(with_rule_id))
    return metrics.select(F.inline(F.array(*entries))).select(*columns)


def validation_report(df: DataFrame, contract: Contract, with_rule_id: bool = False) -> DataFrame:
    """One row per rule with element, missing and unexpected counts, from a single scan.

    unexpected_percent is over all rows for not_null rules and over non-NULL
    values otherwise, NULL when that denominator is 0.  success is true when
    no value is unexpected.
    """
    return report_from_metrics(contract_metrics(df, contract), contract, with_rule_id)


def _report_schema(with_rule_id: bool) -> str:
    head = "regla_id bigint, " if with_rule_id else ""
    return (head + "regla string, columna string, element_count bigint, missing_count bigint, "
            "unexpected_count bigint, unexpected_percent double, success boolean")


def split_counts(df: DataFrame, contract: Contract) -> DataFrame:
    """Rows read, rows rejected (repeats kept) and distinct valid rows, in one shuffle.

    Rows are first grouped by their full value (map-side combine collapses
    exact repeats before the shuffle); the multiplicities then give all three
    counts.
    """
    grouped = (df.select(*contract.columns)
               .groupBy(*contract.columns)
               .agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_bad", contract.broken_any()))
    return grouped.agg(
        F.lit(contract.entity).alias("entidad"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("filas_leidas"),
        F.coalesce(F.sum(F.when(F.col("_bad"), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("filas_rechazadas"),
        F.count_if(~F.col("_bad")).cast("bigint").alias("filas_validas"),
    )


def conflicting_keys(valid: DataFrame, contract: Contract, key: str | None = None) -> DataFrame:
    """Non-NULL key values held by two or more distinct valid rows (which would break a merge)."""
    key = key or contract.key[0]
    return (valid.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("filas_distintas"))
            .filter(F.col("filas_distintas") > 1)
            .select(F.lit(contract.entity).alias("entidad"),
                    F.col(key).cast("string").alias("clave"),
                    F.col("filas_distintas").cast("bigint")))


def orphan_keys(child: DataFrame, child_table: str, child_key: str,
                parent: DataFrame, parent_table: str, parent_key: str) -> DataFrame:
    """Child key values with no parent row, with the number of child rows holding each.

    The child side is aggregated by key before the anti join, so a key that
    holds a large share of the child rows becomes one row before any shuffle
    of the join.
    """
    relation = f"{child_table}.{child_key} -> {parent_table}.{parent_key}"
    counts = (child.filter(F.col(child_key).isNotNull())
              .groupBy(F.col(child_key).alias("valor"))
              .agg(F.count(F.lit(1)).alias("filas")))
    parents = (parent.select(F.col(parent_key).alias("valor"))
               .filter(F.col("valor").isNotNull()).distinct())
    return (counts.join(parents, "valor", "left_anti")
            .select(F.lit(relation).alias("relacion"), "valor",
                    F.col("filas").cast("bigint")))
