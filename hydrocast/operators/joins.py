"""Join helpers with an explicit size bound on the broadcast side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a per-cruise dimension (calibration or parameter row) that may be
# broadcast.  Each row is a few hundred bytes after parsing, so the bound
# keeps the broadcast under ~50 MB.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(dim: DataFrame, source: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``dim`` when ``source`` (the small input it is derived from,
    at most one output row per input row) has at most ``max_rows`` rows;
    otherwise leave the join to a shuffle (and AQE's run-time conversion).

    Counting ``source`` reads only Parquet footers for a plain table scan."""
    return F.broadcast(dim) if source.count() <= max_rows else dim
