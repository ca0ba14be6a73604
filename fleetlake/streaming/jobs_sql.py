"""Reference SQL (DuckDB dialect) for the streaming jobs, stated as batch queries."""

from __future__ import annotations

from fleetlake.plans.curated_sql import with_curated

HOURLY_CRITICAL_READINGS_SQL = with_curated("""
SELECT vehiculo, date_trunc('hour', "timestamp") AS hora, count(*) AS lecturas,
       count(*) FILTER (WHERE evento = 'TEMP_CRITICA') AS criticas, max(temperatura) AS temp_max
FROM valid_sensores WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2""")
