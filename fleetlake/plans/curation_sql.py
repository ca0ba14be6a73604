"""Reference SQL (DuckDB dialect) for the curation jobs whose output is fully determined."""

from __future__ import annotations

from fleetlake.plans.curated_sql import num, with_curated

# Profile of the order quarantine after one run into empty storage.
QUARANTINE_PROFILE_SQL = with_curated("""
SELECT columna, tipo, (SELECT count(*) FROM rejected_pedidos) AS filas, no_nulos FROM (
  SELECT 'id_pedido' AS columna, 'string' AS tipo, count(id_pedido) AS no_nulos FROM rejected_pedidos
  UNION ALL SELECT 'id_cliente', 'string', count(id_cliente) FROM rejected_pedidos
  UNION ALL SELECT 'id_producto', 'string', count(id_producto) FROM rejected_pedidos
  UNION ALL SELECT 'fecha', 'string', count(fecha) FROM rejected_pedidos
  UNION ALL SELECT 'monto', 'double', count(monto) FROM rejected_pedidos
  UNION ALL SELECT 'estado', 'string', count(estado) FROM rejected_pedidos
  UNION ALL SELECT 'processed_at', 'timestamp', count(*) FROM rejected_pedidos
  UNION ALL SELECT 'error_timestamp', 'timestamp', count(*) FROM rejected_pedidos
) p""")

TYPED_CATALOG_SQL = f"""
SELECT id_producto, categoria, {num("precio")} AS precio, tipo_entrega
FROM catalogo WHERE {num("precio")} IS NOT NULL"""
