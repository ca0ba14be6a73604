"""Reference SQL (DuckDB dialect) for the gold refresh jobs, used to check them."""

from __future__ import annotations

from fleetlake.plans.curated_sql import FEATURES_CTE, SUMMARY_CTE, with_curated
from fleetlake.plans.reports_sql import ZONE_KPIS_SQL

# Rows written per table by a refresh into empty storage; empty quarantines are absent.
FULL_REFRESH_SQL = with_curated("""
SELECT * FROM (
  SELECT 'silver_catalogo' AS tabla, (SELECT count(*) FROM valid_catalogo) AS filas
  UNION ALL SELECT 'silver_clientes', (SELECT count(*) FROM valid_clientes)
  UNION ALL SELECT 'silver_pedidos', (SELECT count(*) FROM valid_pedidos)
  UNION ALL SELECT 'silver_entregas', (SELECT count(*) FROM valid_entregas)
  UNION ALL SELECT 'quarantine_catalogo', (SELECT count(*) FROM rejected_catalogo)
  UNION ALL SELECT 'quarantine_clientes', (SELECT count(*) FROM rejected_clientes)
  UNION ALL SELECT 'quarantine_pedidos', (SELECT count(*) FROM rejected_pedidos)
  UNION ALL SELECT 'quarantine_entregas', (SELECT count(*) FROM rejected_entregas)
  UNION ALL SELECT 'gold_resumen_operativo', (SELECT count(*) FROM summary)
  UNION ALL SELECT 'gold_master_demanda_prediccion', (SELECT count(*) FROM features)
) t WHERE filas > 0 OR tabla NOT LIKE 'quarantine_%'""", SUMMARY_CTE, FEATURES_CTE)

REGISTERED_ZONE_KPIS_SQL = ZONE_KPIS_SQL
