"""Reference SQL (DuckDB dialect) for the report jobs, used to check them.

Each constant states what the job of the same name returns, over the
landing tables registered as views under their entity names.
"""

from __future__ import annotations

from fleetlake.plans.curated_sql import (
    FEATURES_CTE,
    SUMMARY_CTE,
    day,
    num,
    ts,
    with_curated,
)

_DELIVERED_SHARE = "CAST(count(*) FILTER (WHERE estado = 'ENTREGADO') AS DOUBLE) * 100 / count(*)"

OPERATIONS_SUMMARY_SQL = with_curated("SELECT * FROM summary", SUMMARY_CTE)

DEMAND_FEATURES_SQL = with_curated("SELECT * FROM features", FEATURES_CTE)

ZONE_KPIS_SQL = with_curated(f"""
SELECT zona, count(*) AS total_pedidos, sum(monto) AS ingresos_totales,
       avg(monto) AS ticket_promedio, {_DELIVERED_SHARE} AS porcentaje_exito
FROM summary GROUP BY zona
ORDER BY ingresos_totales DESC NULLS LAST, zona ASC NULLS LAST""", SUMMARY_CTE)

MONTHLY_ZONE_KPIS_SQL = with_curated(f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS mes, zona, count(*) AS total_pedidos,
       sum(monto) AS ingresos_totales, avg(monto) AS ticket_promedio,
       {_DELIVERED_SHARE} AS porcentaje_exito
FROM (SELECT *, {day("fecha")} AS d FROM summary) s
WHERE d IS NOT NULL
GROUP BY 1, 2""", SUMMARY_CTE)

DRIVER_TOTALS_SQL = with_curated("""
SELECT conductor, count(*) AS total_entregas, sum(monto) AS sum_valor_entrega
FROM summary WHERE estado = 'ENTREGADO' GROUP BY conductor""", SUMMARY_CTE)

TOP_DRIVERS_SQL = with_curated("""
SELECT conductor, count(*) AS total_entregas, sum(monto) AS sum_valor_entrega
FROM summary WHERE estado = 'ENTREGADO' GROUP BY conductor
ORDER BY total_entregas DESC, conductor ASC NULLS LAST LIMIT 10""", SUMMARY_CTE)

_DELIVERED_TIMES_CTE = f"""delivered AS (
  SELECT e.conductor, {ts("e.hora_programada")} AS programada, {ts("e.hora_real")} AS real
  FROM valid_pedidos p
  JOIN valid_clientes c ON p.id_cliente = c.id_cliente
  LEFT JOIN valid_entregas e ON p.id_pedido = e.id_pedido
  WHERE p.estado = 'ENTREGADO')"""

DRIVER_ON_TIME_SQL = with_curated("""
SELECT conductor, count(*) AS total_entregas,
       round(CAST(count(*) FILTER (WHERE real <= programada) AS DOUBLE) * 100 / count(*), 2)
         AS pct_on_time
FROM delivered GROUP BY conductor""", _DELIVERED_TIMES_CTE)

DRIVER_DELAY_SQL = with_curated("""
SELECT conductor, avg(CAST(date_sub('minute', programada, real) AS DOUBLE)) AS promedio_retraso_min
FROM delivered GROUP BY conductor""", _DELIVERED_TIMES_CTE)

SEGMENT_ZONE_DEMAND_SQL = with_curated("""
SELECT zona, tipo_cliente, count(*) AS pedidos, sum(monto) AS monto_total,
       avg(monto) AS ticket_promedio
FROM features GROUP BY zona, tipo_cliente""", FEATURES_CTE)

WEEKEND_DEMAND_BY_CATEGORY_SQL = with_curated("""
SELECT categoria, es_fin_de_semana, pedidos, monto_total,
       CAST(pedidos AS DOUBLE) * 100 / sum(pedidos) OVER (PARTITION BY categoria) AS share_pct
FROM (SELECT categoria, es_fin_de_semana, count(*) AS pedidos, sum(monto) AS monto_total
      FROM features WHERE es_fin_de_semana IS NOT NULL GROUP BY 1, 2) g""", FEATURES_CTE)

DAILY_DEMAND_BY_ZONE_CATEGORY_SQL = with_curated(f"""
SELECT dia, zona, categoria, count(*) AS pedidos, sum(monto) AS monto_total,
       isodow(dia) IN (6, 7) AS es_fin_de_semana
FROM (SELECT *, {day("fecha")} AS dia FROM features) f
WHERE dia IS NOT NULL
GROUP BY dia, zona, categoria""", FEATURES_CTE)

ZONE_DISAGREEMENTS_SQL = with_curated("""
SELECT c.zona AS zona_cliente, e.zona AS zona_entrega, count(*) AS pedidos
FROM valid_pedidos p
JOIN valid_clientes c ON p.id_cliente = c.id_cliente
JOIN valid_entregas e ON p.id_pedido = e.id_pedido
WHERE c.zona IS DISTINCT FROM e.zona
GROUP BY 1, 2""")

ORDERS_LOST_IN_GOLD_SQL = with_curated("""
SELECT id_pedido, tabla_gold, min(motivo) AS motivo FROM (
  SELECT p.id_pedido, t.tabla_gold, 'cliente' AS motivo
  FROM valid_pedidos p,
       (VALUES ('resumen_operativo'), ('master_demanda_prediccion')) t(tabla_gold)
  WHERE NOT EXISTS (SELECT 1 FROM valid_clientes c WHERE c.id_cliente = p.id_cliente)
  UNION ALL
  SELECT p.id_pedido, 'master_demanda_prediccion', 'producto'
  FROM valid_pedidos p
  WHERE EXISTS (SELECT 1 FROM valid_clientes c WHERE c.id_cliente = p.id_cliente)
    AND NOT EXISTS (SELECT 1 FROM valid_catalogo k WHERE k.id_producto = p.id_producto)
) GROUP BY id_pedido, tabla_gold""")

VEHICLE_CRITICAL_READINGS_SQL = with_curated("""
SELECT vehiculo, count(*) AS lecturas,
       count(*) FILTER (WHERE evento = 'TEMP_CRITICA') AS criticas,
       CAST(count(*) FILTER (WHERE evento = 'TEMP_CRITICA') AS DOUBLE) * 100 / count(*)
         AS pct_criticas,
       max(temperatura) AS temp_max
FROM valid_sensores GROUP BY vehiculo""")


def rejections_sql(entity: str) -> str:
    return with_curated(f"SELECT * FROM rejected_{entity}")


PRODUCTS_REJECTIONS_SQL = rejections_sql("catalogo")
CUSTOMERS_REJECTIONS_SQL = rejections_sql("clientes")
ORDERS_REJECTIONS_SQL = rejections_sql("pedidos")
DELIVERIES_REJECTIONS_SQL = rejections_sql("entregas")
SENSORS_REJECTIONS_SQL = rejections_sql("sensores")


def _report_rule(entity: str, i: int, kind: str, column: str) -> str:
    base = "count(*)" if kind == "not_null" else f"count({column})"
    unexpected = f"count(*) FILTER (WHERE r{i})"
    return f"""SELECT '{kind}' AS regla, '{column}' AS columna, count(*) AS element_count,
       count(*) - count({column}) AS missing_count, {unexpected} AS unexpected_count,
       CASE WHEN {base} > 0 THEN CAST({unexpected} AS DOUBLE) * 100 / ({base}) END
         AS unexpected_percent,
       {unexpected} = 0 AS success
FROM flag_{entity}"""


def report_sql(entity: str) -> str:
    from fleetlake.plans.curated_sql import ENTITIES
    _, rules = ENTITIES[entity]
    parts = []
    for i, (label, _) in enumerate(rules):
        kind, column = label.split(":")
        parts.append(_report_rule(entity, i, kind, column))
    return with_curated("\nUNION ALL\n".join(parts))


PRODUCTS_VALIDATION_REPORT_SQL = report_sql("catalogo")
CUSTOMERS_VALIDATION_REPORT_SQL = report_sql("clientes")
ORDERS_VALIDATION_REPORT_SQL = report_sql("pedidos")
DELIVERIES_VALIDATION_REPORT_SQL = report_sql("entregas")
SENSORS_VALIDATION_REPORT_SQL = report_sql("sensores")

# Rules read from the stored catalogo_rules suite; each catalog value is matched to its rule's column.
SUITE_VALIDATION_SQL = f"""
WITH cells AS (
  SELECT r.regla_id, r.tipo_regla, r.columna, r.valores, r.minimo, r.maximo,
         CASE r.columna WHEN 'id_producto' THEN c.id_producto WHEN 'categoria' THEN c.categoria
              WHEN 'precio' THEN c.precio WHEN 'tipo_entrega' THEN c.tipo_entrega END AS v
  FROM reglas r, catalogo c
  WHERE r.suite = 'catalogo_rules'),
judged AS (
  SELECT *, CASE tipo_regla
              WHEN 'not_null' THEN v IS NULL
              WHEN 'in_set' THEN v IS NOT NULL AND NOT list_contains(valores, v)
              WHEN 'between' THEN {num("v")} IS NOT NULL
                               AND NOT ({num("v")} BETWEEN minimo AND maximo)
            END AS bad
  FROM cells)
SELECT regla_id, tipo_regla AS regla, columna, count(*) AS element_count,
       count(*) - count(v) AS missing_count,
       count(*) FILTER (WHERE bad) AS unexpected_count,
       CASE WHEN (CASE WHEN tipo_regla = 'not_null' THEN count(*) ELSE count(v) END) > 0
            THEN CAST(count(*) FILTER (WHERE bad) AS DOUBLE) * 100
                 / (CASE WHEN tipo_regla = 'not_null' THEN count(*) ELSE count(v) END) END
         AS unexpected_percent,
       count(*) FILTER (WHERE bad) = 0 AS success
FROM judged GROUP BY regla_id, tipo_regla, columna"""


def _split_counts_part(entity: str) -> str:
    from fleetlake.plans.curated_sql import ENTITIES
    _, rules = ENTITIES[entity]
    any_broken = " OR ".join(f"r{i}" for i in range(len(rules)))
    return f"""SELECT '{entity}' AS entidad, (SELECT count(*) FROM {entity}) AS filas_leidas,
       (SELECT count(*) FROM flag_{entity} WHERE {any_broken}) AS filas_rechazadas,
       (SELECT count(*) FROM valid_{entity}) AS filas_validas"""


SPLIT_COUNTS_SQL = with_curated("\nUNION ALL\n".join(
    _split_counts_part(e) for e in ("catalogo", "clientes", "pedidos", "entregas", "sensores")))

CONFLICTING_KEYS_SQL = with_curated("""
SELECT 'catalogo' AS entidad, id_producto AS clave, count(*) AS filas_distintas
FROM valid_catalogo WHERE id_producto IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'clientes', id_cliente, count(*) FROM valid_clientes
WHERE id_cliente IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'pedidos', id_pedido, count(*) FROM valid_pedidos
WHERE id_pedido IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'entregas', id_pedido, count(*) FROM valid_entregas
WHERE id_pedido IS NOT NULL GROUP BY 2 HAVING count(*) > 1""")


def _orphans(child: str, ckey: str, parent: str, pkey: str) -> str:
    return f"""SELECT '{child}.{ckey} -> {parent}.{pkey}' AS relacion, {ckey} AS valor, count(*) AS filas
FROM valid_{child} ch
WHERE {ckey} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM valid_{parent} pa WHERE pa.{pkey} = ch.{ckey})
GROUP BY {ckey}"""


ORPHAN_KEYS_SQL = with_curated("\nUNION ALL\n".join([
    _orphans("pedidos", "id_cliente", "clientes", "id_cliente"),
    _orphans("pedidos", "id_producto", "catalogo", "id_producto"),
    _orphans("entregas", "id_pedido", "pedidos", "id_pedido"),
    _orphans("sensores", "vehiculo", "entregas", "vehiculo"),
]))

UNPARSEABLE_PRICES_SQL = f"""
SELECT count(*) AS filas_leidas, count(*) FILTER (WHERE {num("precio")} IS NULL) AS filas_descartadas
FROM catalogo"""

CATALOG_FIXED_SPLIT_SQL = f"""
WITH f AS (
  SELECT *, (id_producto IS NULL
             OR ({num("precio")} IS NOT NULL AND {num("precio")} <= 0)
             OR (categoria IS NOT NULL
                 AND categoria NOT IN ('Electrónica', 'Hogar', 'Ropa', 'Alimentos'))) AS bad
  FROM catalogo)
SELECT id_producto, categoria, precio, tipo_entrega, 'failed' AS lado FROM f WHERE bad
UNION ALL
SELECT DISTINCT id_producto, categoria, precio, tipo_entrega, 'valid' FROM f WHERE NOT bad"""

QUARANTINE_PREVIEW_SQL = with_curated("""
SELECT id_pedido, id_cliente, id_producto, fecha, monto, estado FROM rejected_pedidos
ORDER BY id_pedido NULLS FIRST, id_cliente NULLS FIRST, id_producto NULLS FIRST,
         fecha NULLS FIRST, estado NULLS FIRST, monto NULLS FIRST
LIMIT 50""")

TYPED_ORDERS_SQL = with_curated(f"""
SELECT id_pedido, id_cliente, id_producto, {ts("fecha")} AS fecha, monto, estado
FROM valid_pedidos""")

TYPED_DELIVERIES_SQL = with_curated(f"""
SELECT id_pedido, {ts("hora_programada")} AS hora_programada, {ts("hora_real")} AS hora_real,
       zona, conductor, vehiculo
FROM valid_entregas""")

READING_ANOMALIES_SQL = with_curated("""
SELECT vehiculo, CAST("timestamp" AS DATE) AS dia, count(*) AS lecturas,
       count(*) FILTER (WHERE latitud IS NULL OR longitud IS NULL) AS sin_posicion,
       count(*) FILTER (WHERE latitud = 0 AND longitud = 0) AS posicion_cero,
       count(*) FILTER (WHERE abs(latitud) > 90 OR abs(longitud) > 180) AS fuera_de_rango,
       count(*) FILTER (WHERE temperatura IS NULL) AS temperatura_faltante,
       count(*) FILTER (WHERE temperatura = -99.9) AS temperatura_centinela
FROM valid_sensores
WHERE vehiculo IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2""")

CUSTOMER_ACTIVITY_SQL = with_curated(f"""
SELECT id_cliente, mes, pedidos, monto_total,
       CAST(year(mes) * 12 + month(mes)
            - lag(year(mes) * 12 + month(mes)) OVER (PARTITION BY id_cliente ORDER BY mes)
            AS INTEGER) AS meses_desde_anterior
FROM (SELECT id_cliente, CAST(date_trunc('month', d) AS DATE) AS mes, count(*) AS pedidos,
             sum(monto) AS monto_total
      FROM (SELECT *, {day("fecha")} AS d FROM valid_pedidos) o
      WHERE d IS NOT NULL AND id_cliente IS NOT NULL
      GROUP BY 1, 2) m""")

DELIVERY_PUNCTUALITY_BY_ZONE_SQL = with_curated(f"""
SELECT zona_entrega, isodow(programada) AS dia_semana, count(*) AS entregas,
       round(CAST(count(*) FILTER (WHERE real <= programada) AS DOUBLE) * 100 / count(*), 2)
         AS pct_a_tiempo,
       avg(CAST(date_sub('minute', programada, real) AS DOUBLE)) AS promedio_retraso_min
FROM (SELECT e.zona AS zona_entrega, {ts("e.hora_programada")} AS programada,
             {ts("e.hora_real")} AS real
      FROM valid_pedidos p
      JOIN valid_clientes c ON p.id_cliente = c.id_cliente
      LEFT JOIN valid_entregas e ON p.id_pedido = e.id_pedido
      WHERE p.estado = 'ENTREGADO') d
GROUP BY 1, 2""")
