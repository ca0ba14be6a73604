"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from fleetlake.functions.text import (
    date_from_text,
    number_from_text,
    timestamp_from_text,
    weekend_flag,
)
from fleetlake.functions.audit import run_stamp, row_to_json

__all__ = [
    "date_from_text",
    "number_from_text",
    "timestamp_from_text",
    "weekend_flag",
    "run_stamp",
    "row_to_json",
]
