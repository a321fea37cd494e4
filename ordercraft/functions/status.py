"""Delivery status and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordercraft.config import DEFAULT_LABELS, Labels


def delivery_status(shipped: Column | str, labels: Labels = DEFAULT_LABELS) -> Column:
    """Delivered when a shipping date is known (even before the order date)."""
    s = F.col(shipped) if isinstance(shipped, str) else shipped
    return F.when(s.isNull(), F.lit(labels.undelivered)).otherwise(F.lit(labels.delivered))


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as a double, 0.0 when ``whole`` is 0 or null."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.coalesce(F.try_divide(p.cast("double"), w.cast("double")) * 100.0, F.lit(0.0))
