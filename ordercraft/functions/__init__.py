"""Column expressions: everything here runs inside the JVM (no Python UDFs)."""

from ordercraft.functions.dates import day_of, month_end, parse_timestamp, period_predicate
from ordercraft.functions.keys import clean_cell, normalize_key
from ordercraft.functions.names import full_name
from ordercraft.functions.status import delivery_status, percent

__all__ = [
    "clean_cell",
    "day_of",
    "delivery_status",
    "full_name",
    "month_end",
    "normalize_key",
    "parse_timestamp",
    "percent",
    "period_predicate",
]
