"""Audit and message columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_stamp(run_time: datetime) -> str:
    """Label of a run, used to name report folders: ``yyyyMMdd_HHmmss``."""
    return run_time.strftime("%Y%m%d_%H%M%S")


def row_to_json(columns: list[str]) -> Column:
    """One JSON object per row holding ``columns``; NULL fields stay as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"ignoreNullFields": "false"})
