"""Declarative data contracts: fixed schemas, keys and row rules per entity.

A contract is data.  Each rule yields one boolean column that is true exactly
when a row breaks it; the same expression drives the validation report, the
quarantine split and the list of failed rules, so the rules are defined once.
Rule semantics:

* ``not_null``  - broken when the column is NULL.
* ``in_set``    - broken when the column is non-NULL and not exactly one of
  the allowed values (case, blanks and accents count).  NULL passes.
* ``between``   - broken when the column reads as a number outside the
  inclusive bounds; NaN is outside.  NULL and text that is no number pass.
* ``above``     - broken when the column reads as a number at most the bound.
  NULL, text that is no number and NaN pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fleetlake.functions.text import number_from_text

RULE_KINDS = ("not_null", "in_set", "between", "above")


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Landing schemas, bound by position as the landing files are written.
PRODUCTS_SCHEMA = StructType(_strings("id_producto", "categoria", "precio", "tipo_entrega"))
CUSTOMERS_SCHEMA = StructType(_strings("id_cliente", "nombre", "zona", "tipo_cliente"))
ORDERS_SCHEMA = StructType(
    _strings("id_pedido", "id_cliente", "id_producto", "fecha")
    + [StructField("monto", DoubleType(), True), StructField("estado", StringType(), True)]
)
DELIVERIES_SCHEMA = StructType(
    _strings("id_pedido", "hora_programada", "hora_real", "zona", "conductor", "vehiculo"))
READINGS_SCHEMA = StructType([
    StructField("vehiculo", StringType(), True),
    StructField("timestamp", TimestampNTZType(), True),
    StructField("latitud", DoubleType(), True),
    StructField("longitud", DoubleType(), True),
    StructField("temperatura", DoubleType(), True),
    StructField("evento", StringType(), True),
])
MEDICINES_SCHEMA = StructType(
    _strings("principio_activo", "unidad_de_dispensacion", "concentracion", "unidad_base",
             "nombre_comercial", "fabricante")
    + [StructField("precio_por_tableta", DoubleType(), True),
       StructField("factoresprecio", StringType(), True),
       StructField("numerofactor", IntegerType(), True)]
)

# Allowed values of the curation contracts.
PRODUCT_CATEGORIES = ("Electrónicos", "Ropa", "Hogar", "Perecederos", "Medicamentos", "Bebidas")
ORDER_STATES = ("CREADO", "EN_DESPACHO", "ENTREGADO", "CANCELADO")
ZONES = ("Norte", "Sur", "Oriente", "Occidente", "Centro")
READING_EVENTS = ("OK", "TEMP_CRITICA")
# The older, fixed catalog split allows a shorter category list.
FIXED_SPLIT_CATEGORIES = ("Electrónica", "Hogar", "Ropa", "Alimentos")

DELIVERED = "ENTREGADO"
CRITICAL = "TEMP_CRITICA"


@dataclass(frozen=True)
class Rule:
    kind: str
    column: str
    values: tuple[str, ...] = ()
    minimum: float | None = None
    maximum: float | None = None
    rule_id: int | None = None

    def __post_init__(self) -> None:
        if self.kind not in RULE_KINDS:
            raise ValueError(f"unknown rule kind {self.kind!r}; expected one of {RULE_KINDS}")

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.column}"

    def value_of(self, schema: StructType) -> Column:
        """The column as the rule sees it: text columns are read as numbers for range rules."""
        c = F.col(self.column)
        if self.kind in ("between", "above") and isinstance(schema[self.column].dataType, StringType):
            return number_from_text(c)
        return c

    def broken(self, schema: StructType) -> Column:
        """True when a row breaks the rule, false otherwise (never NULL)."""
        v = self.value_of(schema)
        if self.kind == "not_null":
            return F.col(self.column).isNull()
        if self.kind == "in_set":
            return v.isNotNull() & ~v.isin(*[x for x in self.values if x is not None])
        if self.kind == "between":
            # NaN is greater than any maximum; without one it is tested by itself.
            below = F.lit(False) if self.minimum is None else v < F.lit(self.minimum)
            above = F.isnan(v) if self.maximum is None else v > F.lit(self.maximum)
            return v.isNotNull() & (below | above)
        return v.isNotNull() & (v <= F.lit(self.minimum))


@dataclass(frozen=True)
class Contract:
    entity: str
    schema: StructType
    key: tuple[str, ...]
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def with_rules(self, rules: tuple[Rule, ...]) -> "Contract":
        return Contract(self.entity, self.schema, self.key, tuple(rules))

    @property
    def key_filled(self) -> bool:
        """True if the rules reject every row that misses a part of its key."""
        return set(self.key) <= {r.column for r in self.rules if r.kind == "not_null"}

    def broken_any(self) -> Column:
        """True when a row breaks at least one rule; false with no rules."""
        return reduce(or_, [r.broken(self.schema) for r in self.rules], F.lit(False))

    def failed_rules(self) -> Column:
        """``array<string>`` of the broken rules' labels, in rule order."""
        if not self.rules:
            return F.array().cast("array<string>")
        return F.array_compact(F.array(*[
            F.when(r.broken(self.schema), F.lit(r.label)) for r in self.rules]))


PRODUCTS = Contract("catalogo", PRODUCTS_SCHEMA, ("id_producto",), (
    Rule("not_null", "id_producto"),
    Rule("in_set", "categoria", PRODUCT_CATEGORIES),
    Rule("between", "precio", minimum=0.01, maximum=10000.0),
))
CUSTOMERS = Contract("clientes", CUSTOMERS_SCHEMA, ("id_cliente",), (
    Rule("not_null", "id_cliente"),
    Rule("not_null", "nombre"),
))
ORDERS = Contract("pedidos", ORDERS_SCHEMA, ("id_pedido",), (
    Rule("not_null", "id_pedido"),
    Rule("not_null", "id_cliente"),
    Rule("not_null", "id_producto"),
    Rule("in_set", "estado", ORDER_STATES),
    Rule("between", "monto", minimum=0.0, maximum=1000000.0),
))
DELIVERIES = Contract("entregas", DELIVERIES_SCHEMA, ("id_pedido",), (
    Rule("not_null", "id_pedido"),
    Rule("not_null", "conductor"),
    Rule("in_set", "zona", ZONES),
))
READINGS = Contract("sensores", READINGS_SCHEMA, ("vehiculo", "timestamp"), (
    Rule("in_set", "evento", READING_EVENTS),
))
# The fixed catalog split: NULL id, a price at most 0, or a category off the short list.
PRODUCTS_FIXED_SPLIT = Contract("catalogo", PRODUCTS_SCHEMA, ("id_producto",), (
    Rule("not_null", "id_producto"),
    Rule("above", "precio", minimum=0.0),
    Rule("in_set", "categoria", FIXED_SPLIT_CATEGORIES),
))
MEDICINES = Contract("medicamentos", MEDICINES_SCHEMA, ())

CURATED_ENTITIES = {c.entity: c for c in (PRODUCTS, CUSTOMERS, ORDERS, DELIVERIES, READINGS)}
LANDING_SCHEMAS = {
    "catalogo": PRODUCTS_SCHEMA,
    "clientes": CUSTOMERS_SCHEMA,
    "pedidos": ORDERS_SCHEMA,
    "pedidos_novedades": ORDERS_SCHEMA,
    "entregas": DELIVERIES_SCHEMA,
    "entregas_novedades": DELIVERIES_SCHEMA,
    "sensores": READINGS_SCHEMA,
    "medicamentos": MEDICINES_SCHEMA,
}


def contract_for(entity: str) -> Contract:
    """The built-in curation contract of ``entity``; unknown names raise ``ValueError``."""
    try:
        return CURATED_ENTITIES[entity]
    except KeyError:
        known = ", ".join(CURATED_ENTITIES)
        raise ValueError(f"unknown entity {entity!r}; known entities: {known}") from None


def rules_from_suite(rule_table: DataFrame, suite: str) -> tuple[Rule, ...]:
    """Read the rules of one suite from a rule table.

    The rule table has columns regla_id, suite, tipo_regla, columna, valores,
    minimo and maximo.  A suite is a handful of rows, so it is collected to
    the driver as configuration.  A suite without rules raises ``ValueError``:
    loading unchecked rows must not happen by a misspelt or missing suite.
    """
    rows = (rule_table.filter(F.col("suite") == F.lit(suite))
            .select("regla_id", "tipo_regla", "columna", "valores", "minimo", "maximo")
            .orderBy("regla_id")
            .collect())
    if not rows:
        raise ValueError(f"no rules are stored for suite {suite!r}")
    return tuple(
        Rule(r["tipo_regla"], r["columna"], tuple(r["valores"] or ()),
             r["minimo"], r["maximo"], r["regla_id"])
        for r in rows)


# Expectation types of a JSON rule suite and the rule kinds they become.
EXPECTATION_KINDS = {
    "expect_column_values_to_not_be_null": "not_null",
    "expect_column_values_to_be_in_set": "in_set",
    "expect_column_values_to_be_between": "between",
}


def rules_from_expectation_suite(suite: dict) -> tuple[Rule, ...]:
    """Rules of a JSON suite: ``{"expectation_suite_name", "expectations": [...]}``.

    Each expectation has an ``expectation_type`` and ``kwargs`` with ``column``
    and, for sets, ``value_set`` or, for ranges, ``min_value``/``max_value``.
    An unknown expectation type raises ``ValueError``.
    """
    rules = []
    for i, exp in enumerate(suite.get("expectations", []), start=1):
        kind = EXPECTATION_KINDS.get(exp.get("expectation_type"))
        if kind is None:
            raise ValueError(f"unsupported expectation {exp.get('expectation_type')!r}")
        kw = exp.get("kwargs", {})
        rules.append(Rule(kind, kw["column"], tuple(kw.get("value_set") or ()),
                          kw.get("min_value"), kw.get("max_value"), i))
    return tuple(rules)


def contract_from_suite(rule_table: DataFrame, entity: str) -> Contract:
    """The contract of a curated entity with its rules taken from the stored suite.

    The entity name is checked before any rule or data is read.
    """
    base = contract_for(entity)
    return base.with_rules(rules_from_suite(rule_table, entity))
