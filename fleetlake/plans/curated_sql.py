"""Reference SQL (DuckDB dialect) for the curated rows, used to check the jobs.

The landing tables are expected as views named after the entities.  Each
``flag_<entity>`` view adds one boolean per contract rule, ``valid_<entity>``
holds the distinct rows breaking none, and ``rejected_<entity>`` the rows
breaking some, with ``failed_rules`` in rule order.  The SQL restates the
contracts independently of the DataFrame code.
"""

from __future__ import annotations

NUMBER_RE = r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)|([+-]?(NaN|Infinity))"
TIMESTAMP_RE = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
                r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?)?")
DATE_RE = r"(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?"


def num(c: str) -> str:
    """SQL for the number a text column reads as, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({c}), '{NUMBER_RE}') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)")


def ts(c: str) -> str:
    """SQL for the timestamp a text column reads as, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({c}), '{TIMESTAMP_RE}') "
            f"THEN TRY_CAST(trim({c}) AS TIMESTAMP) END)")


def day(c: str) -> str:
    """SQL for the date a text column starts with, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({c}), '{DATE_RE}') "
            f"THEN TRY_CAST(substr(trim({c}), 1, 10) AS DATE) END)")


def _in_set(c: str, values: list[str]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return f"({c} IS NOT NULL AND {c} NOT IN ({listed}))"


def _between(v: str, lo: str, hi: str) -> str:
    return f"({v} IS NOT NULL AND NOT ({v} BETWEEN {lo} AND {hi}))"


# Per entity: its columns and its rules as (label, SQL that is true when broken).
ENTITIES = {
    "catalogo": (["id_producto", "categoria", "precio", "tipo_entrega"], [
        ("not_null:id_producto", "id_producto IS NULL"),
        ("in_set:categoria", _in_set("categoria", ["Electrónicos", "Ropa", "Hogar", "Perecederos",
                                                   "Medicamentos", "Bebidas"])),
        ("between:precio", _between(num("precio"), "0.01", "10000")),
    ]),
    "clientes": (["id_cliente", "nombre", "zona", "tipo_cliente"], [
        ("not_null:id_cliente", "id_cliente IS NULL"),
        ("not_null:nombre", "nombre IS NULL"),
    ]),
    "pedidos": (["id_pedido", "id_cliente", "id_producto", "fecha", "monto", "estado"], [
        ("not_null:id_pedido", "id_pedido IS NULL"),
        ("not_null:id_cliente", "id_cliente IS NULL"),
        ("not_null:id_producto", "id_producto IS NULL"),
        ("in_set:estado", _in_set("estado", ["CREADO", "EN_DESPACHO", "ENTREGADO", "CANCELADO"])),
        ("between:monto", _between("monto", "0", "1000000")),
    ]),
    "entregas": (["id_pedido", "hora_programada", "hora_real", "zona", "conductor", "vehiculo"], [
        ("not_null:id_pedido", "id_pedido IS NULL"),
        ("not_null:conductor", "conductor IS NULL"),
        ("in_set:zona", _in_set("zona", ["Norte", "Sur", "Oriente", "Occidente", "Centro"])),
    ]),
    "sensores": (["vehiculo", "timestamp", "latitud", "longitud", "temperatura", "evento"], [
        ("in_set:evento", _in_set("evento", ["OK", "TEMP_CRITICA"])),
    ]),
}


def _entity_ctes(entity: str) -> str:
    columns, rules = ENTITIES[entity]
    cols = ", ".join(columns)
    flags = ", ".join(f"{sql} AS r{i}" for i, (_, sql) in enumerate(rules))
    any_broken = " OR ".join(f"r{i}" for i in range(len(rules)))
    labels = ", ".join(f"CASE WHEN r{i} THEN '{label}' END" for i, (label, _) in enumerate(rules))
    return (
        f"flag_{entity} AS (SELECT {cols}, {flags} FROM {entity}),\n"
        f"valid_{entity} AS (SELECT DISTINCT {cols} FROM flag_{entity} WHERE NOT ({any_broken})),\n"
        f"rejected_{entity} AS (SELECT {cols}, list_filter([{labels}], lambda x: x IS NOT NULL) "
        f"AS failed_rules FROM flag_{entity} WHERE {any_broken})"
    )


CURATED_CTES = ",\n".join(_entity_ctes(e) for e in ENTITIES)

SUMMARY_CTE = """summary AS (
  SELECT p.id_pedido, c.nombre, c.zona, p.monto, p.estado, e.conductor, p.fecha
  FROM valid_pedidos p
  JOIN valid_clientes c ON p.id_cliente = c.id_cliente
  LEFT JOIN valid_entregas e ON p.id_pedido = e.id_pedido)"""

FEATURES_CTE = f"""features AS (
  SELECT p.id_pedido, p.fecha, c.zona, c.tipo_cliente, k.categoria, p.monto, e.conductor,
         isodow({day("p.fecha")}) IN (6, 7) AS es_fin_de_semana
  FROM valid_pedidos p
  JOIN valid_clientes c ON p.id_cliente = c.id_cliente
  JOIN valid_catalogo k ON p.id_producto = k.id_producto
  LEFT JOIN valid_entregas e ON p.id_pedido = e.id_pedido)"""


def with_curated(query: str, *extra_ctes: str) -> str:
    """Prefix a query with the curated views and any extra CTEs."""
    ctes = ",\n".join([CURATED_CTES, *extra_ctes])
    return f"WITH {ctes}\n{query}"
