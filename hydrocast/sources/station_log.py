"""Station-log files (``stations*.csv``) to one row per logged cast.

Each file is one row and is read as RFC 4180 text: quoted fields may hold
commas, line breaks and doubled quotes.  Columns are found by header name, so
files that order their columns differently union cleanly.  A cruise's log is
the union of its files.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

LOG_COLUMNS = ["cruise_id", "log_path", "row_no", "file_key", "lat_text", "lon_text", "station_name",
               "sb_cast", "wf_cast", "start_utc"]


_TEXT_FIELDS = ["file_key", "lat", "lon", "station_name", "sb_cast", "wf_cast", "start_utc"]


def _records(text: str | None) -> Iterator[dict[str, str]]:
    """Non-empty data records of one file by header name; the first of equal names counts."""
    csv.field_size_limit(2**31 - 1)
    rows = csv.reader(io.StringIO((text or "").removeprefix("\ufeff"), newline=""))
    names = [name.strip() for name in next(rows, [])]
    for row in rows:
        if row:
            yield dict(reversed(list(zip(names, row, strict=False))))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["cruise_id", "log_path", "row_no", *_TEXT_FIELDS]
    schema = pa.schema([(n, pa.int64() if n == "row_no" else pa.string()) for n in names])
    for batch in batches:
        for file in batch.to_pylist():
            rows = [{"cruise_id": file["cruise_id"], "log_path": file["path"], "row_no": i, **{n: r.get(n) or None for n in _TEXT_FIELDS}}
                    for i, r in enumerate(_records(file["csv"]), 1)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def station_log_scan(logs: DataFrame) -> DataFrame:
    """One row per non-empty data record of every log file, fields taken by
    header name; coordinates stay as written, cast numbers and start time are
    typed (NULL when they do not parse)."""
    df = logs.select("cruise_id", "path", "csv").mapInArrow(
        _read, "cruise_id string, log_path string, row_no bigint, " + ", ".join(f"{n} string" for n in _TEXT_FIELDS))

    def integer(name: str) -> Column:
        v = F.col(name)
        return F.when(v.rlike(_INTEGER), F.trim(v).try_cast("bigint"))

    start = F.col("start_utc")
    return df.select(
        "cruise_id", "log_path", "row_no", "file_key", F.col("lat").alias("lat_text"), F.col("lon").alias("lon_text"), "station_name",
        integer("sb_cast").alias("sb_cast"), integer("wf_cast").alias("wf_cast"),
        F.when(start.rlike(_STAMP), start.try_cast("timestamp_ntz")).alias("start_utc"))
