"""Raw cast files: catalog, header fields and scan decoding.

The input is one row per received line (``hex_lines``).  A cast file is a
path ``cruises/<cruise_id>/hex/<file_key>.hex``.  Lines can arrive twice
(re-sent chunks); the earliest arrival of each ``(path, line_no)`` counts.

Scale: the lines are shuffled once, hash-partitioned on the cast key
``(cruise_id, file_key)``.  De-duplication, header parsing, validity and scan
numbering are then partition-local aggregates and windows on that key, so
no further shuffle of the line table happens.  A cast is one instrument
lowering, bounded by the instrument's memory; a hot cruise (one with a third
of all lines) spreads over as many partitions as it has casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.session import CAST_KEY

CAST_PATH = r"^cruises/([^/]+)/hex/([^/]+)\.hex$"
FILE_NAME = r"^cruises/[^/]+/hex/([^/]+)$"
SCAN_LINE = r"^[0-9A-Fa-f]{34}$"
DEFAULT_SAMPLE_INTERVAL = 0.25

# Header start-time pattern: day, English month abbreviation, year, clock.
START_DATE = (r"(?<![0-9])([0-9]{1,2})\s+(?i:(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec))"
              r"\s+([0-9]{4})\s+([0-9]{2}:[0-9]{2}:[0-9]{2})")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
ANNOUNCED_SCANS = r"samples +([0-9]+) +to +([0-9]+)"
SAMPLE_INTERVAL_LINE = r"(?i)sample.interval"
SAMPLE_INTERVAL_VALUE = r": *([0-9.]+)"

DECODED_COLUMNS = ["cruise_id", "file_key", "scan_idx", "temp_counts", "cond_hz", "pres_counts",
                   "pres_temp_v", "o2_v", "ph_v", "chl_v"]


def _is_cast_path(path: Column) -> Column:
    return path.rlike(CAST_PATH)


def cast_file_catalog(lines: DataFrame) -> DataFrame:
    """One row per raw cast file: cruise, file key, file name, path and the
    number of distinct line numbers received."""
    p = F.col("path")
    return (lines.select("path", "line_no").where(_is_cast_path(p))
            .groupBy("path").agg(F.count_distinct("line_no").alias("n_lines"))
            .select(F.regexp_extract(p, CAST_PATH, 1).alias("cruise_id"),
                    F.regexp_extract(p, CAST_PATH, 2).alias("file_key"),
                    F.regexp_extract(p, FILE_NAME, 1).alias("file_name"),
                    "path", "n_lines"))


def _trimmed(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\s+$", "")


def cast_lines(lines: DataFrame, **arrivals: Column) -> DataFrame:
    """Lines of cast files, one per (cast, line_no), first arrival wins
    (earliest received_ts, then smallest line_id), trailing white space removed.
    ``arrivals`` adds aggregates over all arrivals of a line.

    The result is hash-partitioned on the cast key."""
    p = F.col("path")
    keyed = (lines.where(_is_cast_path(p))
             .select(F.regexp_extract(p, CAST_PATH, 1).alias("cruise_id"),
                     F.regexp_extract(p, CAST_PATH, 2).alias("file_key"),
                     "line_no", "text", "received_ts", "line_id")
             .repartition(*CAST_KEY))
    first = (keyed.groupBy(*CAST_KEY, "line_no")
             .agg(F.min_by("text", F.struct("received_ts", "line_id")).alias("text"),
                  *[v.alias(k) for k, v in arrivals.items()]))
    return first.withColumn("text", _trimmed("text"))


def _start_candidate(text: Column) -> Column:
    return text.startswith("* cast") & text.rlike(START_DATE)


def _parse_start(text: Column) -> Column:
    day = F.regexp_extract(text, START_DATE, 1)
    mon = F.initcap(F.regexp_extract(text, START_DATE, 2))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), mon)
    stamp = F.format_string("%s-%02d-%02d %s", F.regexp_extract(text, START_DATE, 3),
                            month_no.cast("int"), day.cast("int"),
                            F.regexp_extract(text, START_DATE, 4))
    # A string cast to TIMESTAMP_NTZ is zone-free; impossible dates give NULL.
    return stamp.try_cast("timestamp_ntz")


def _interval_value(text: Column) -> Column:
    return F.regexp_extract(text, SAMPLE_INTERVAL_VALUE, 1).try_cast("double")


def with_cast_header(lines: DataFrame) -> DataFrame:
    """Add per-cast header columns to deduplicated cast lines using windows on
    the cast key (no shuffle beyond the cast partitioning).  All that follows
    from the end marker shares one window over the lines in order:

    * ``end_no``: line number of the first ``*END*`` line (NULL if none)
    * ``start_time``: parsed start of the first dated ``* cast`` header line
    * ``sample_interval_s``: last valid ``sample interval: <n>`` header value, else 0.25
    * ``is_scan``: whether the line is a scan, that is after the end marker and not empty
    * ``scan_idx``: scans up to this line, less one
    * ``n_scans`` and ``n_bad``: scans of the cast, and malformed ones
    """
    running = Window.partitionBy(*CAST_KEY).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w = running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    text, no = F.col("text"), F.col("line_no")
    df = lines.withColumn("end_no", F.min(F.when(text.startswith("*END*"), no)).over(w))
    header = F.col("end_no").isNull() | (no < F.col("end_no"))
    start_cand = header & _start_candidate(text)
    iv = _interval_value(text)
    iv_cand = header & text.rlike(SAMPLE_INTERVAL_LINE) & iv.isNotNull()
    df = df.withColumn("is_scan", F.col("end_no").isNotNull() & (no > F.col("end_no")) & (text != ""))
    df = df.withColumns({
        "start_time": F.min_by(F.when(start_cand, _parse_start(text)), F.when(start_cand, no)).over(w),
        "sample_interval_s": F.coalesce(F.max_by(F.when(iv_cand, iv), F.when(iv_cand, no)).over(w),
                                        F.lit(DEFAULT_SAMPLE_INTERVAL)),
        "scan_idx": F.count_if("is_scan").over(running) - 1,
        "n_scans": F.count_if("is_scan").over(w),
        "n_bad": F.count_if(F.col("is_scan") & ~text.rlike(SCAN_LINE)).over(w),
    })
    return df


def hex_header_table(lines: DataFrame) -> DataFrame:
    """Per cast file, the start time and sample interval read from its header.

    Header lines are those before the first ``*END*`` line (all lines if there
    is none).  The start time comes from the first ``* cast`` line carrying a
    date (NULL if that date is not a valid time); the interval from the last
    ``sample interval`` line with a number after its colon, else 0.25 s."""
    text, no = F.col("text"), F.col("line_no")
    # The end marker is a per-cast aggregate taken over the cast window, which
    # keeps the plan on the existing cast partitioning instead of a join.
    w = Window.partitionBy(*CAST_KEY)
    df = cast_lines(lines).withColumn("end_no", F.min(F.when(text.startswith("*END*"), no)).over(w))
    header = F.col("end_no").isNull() | (no < F.col("end_no"))
    start_cand = header & _start_candidate(text)
    iv = _interval_value(text)
    iv_cand = header & text.rlike(SAMPLE_INTERVAL_LINE) & iv.isNotNull()
    return (df.groupBy(*CAST_KEY)
            .agg(F.min_by(F.when(start_cand, _parse_start(text)), F.when(start_cand, no)).alias("start_time"),
                 F.max_by(F.when(iv_cand, iv), F.when(iv_cand, no)).alias("_iv"))
            .select(*CAST_KEY, "start_time",
                    F.coalesce("_iv", F.lit(DEFAULT_SAMPLE_INTERVAL)).alias("sample_interval_s")))


def upload_completeness(lines: DataFrame) -> DataFrame:
    """Per cast file, whether all its lines and scans have arrived.

    ``n_missing`` counts the line numbers from 1 to the largest received that
    never came, ``n_conflicts`` those that came with different texts.  The
    dated header line announces the scans as 'samples A to B'.  ``complete``
    is NULL when nothing is missing but no number of scans was announced."""
    text, no = F.col("text"), F.col("line_no")
    df = cast_lines(lines, n=F.count(F.lit(1)), last=F.max("received_ts"),
                    differs=F.min(_trimmed("text")) != F.max(_trimmed("text")))
    df = df.withColumn("end_no", F.min(F.when(text.startswith("*END*"), no)).over(Window.partitionBy(*CAST_KEY)))
    dated = (F.col("end_no").isNull() | (no < F.col("end_no"))) & _start_candidate(text)
    casts = df.groupBy(*CAST_KEY).agg(
        F.sum("n").alias("n_received"),
        (F.greatest(F.max(no), F.lit(0)) - F.count_if(no >= 1)).alias("n_missing"),
        F.count_if("differs").alias("n_conflicts"),
        F.count_if((no > F.col("end_no")) & (text != "")).alias("n_scans"),
        F.min_by(F.when(dated, text), F.when(dated, no)).alias("header"),
        F.max("last").alias("last_received_ts"))
    first, last = (F.regexp_extract("header", ANNOUNCED_SCANS, i).try_cast("bigint") for i in (1, 2))
    short = (F.col("n_missing") > 0) | F.coalesce(F.col("n_scans") != F.col("expected_scans"), F.lit(False))
    return casts.withColumn("expected_scans", last - first + 1).select(
        *CAST_KEY, "n_received", "n_missing", "n_conflicts", "n_scans", "expected_scans",
        F.when(short, False).when(F.col("expected_scans").isNotNull(), True).alias("complete"), "last_received_ts")


def scan_lines(lines: DataFrame) -> DataFrame:
    """Scan lines of every cast with header fields and cast validity.

    Columns: cast key, line_no, text, start_time, sample_interval_s, scan_idx,
    n_scans, n_bad (invalid scan lines in the cast)."""
    return with_cast_header(cast_lines(lines)).where("is_scan").drop("is_scan")


def _hex_field(text: Column, start: int, width: int) -> Column:
    return F.conv(F.substring(text, start, width), 16, 10).cast("bigint")


def decode_fields(text: Column) -> dict[str, Column]:
    """The seven raw sensor fields of a 34-digit scan line."""
    return {
        "temp_counts": _hex_field(text, 1, 6),
        "cond_hz": _hex_field(text, 7, 6) / 256.0,
        "pres_counts": _hex_field(text, 13, 6),
        "pres_temp_v": _hex_field(text, 19, 4) / 13107.0,
        "o2_v": _hex_field(text, 23, 4) / 13107.0,
        "ph_v": _hex_field(text, 27, 4) / 13107.0,
        "chl_v": _hex_field(text, 31, 4) / 13107.0,
    }


def decoded_scans(lines: DataFrame, keep_header: bool = False) -> DataFrame:
    """One row per scan of every well-formed cast, with the seven raw fields.

    A cast with no scan line or any malformed scan line gives no rows.  With
    ``keep_header`` the cast's start_time and sample_interval_s are kept, which
    downstream stages use without joining the header table, and line_no, by
    which the scans of a cast are already sorted."""
    return decode(scan_lines(lines), keep_header)


def decode(scans: DataFrame, keep_header: bool = False) -> DataFrame:
    """``decoded_scans`` from scan lines already at hand (``scan_lines``)."""
    df = scans.where(F.col("n_bad") == 0)
    cols = [F.col(c) for c in CAST_KEY] + [F.col("scan_idx")]
    extra = [F.col("start_time"), F.col("sample_interval_s"), F.col("line_no")] if keep_header else []
    fields = decode_fields(F.col("text"))
    return df.select(*cols, *[v.alias(k) for k, v in fields.items()], *extra)


def hex_scan_decode(lines: DataFrame) -> DataFrame:
    """Raw lines to one row per scan with the seven raw sensor fields."""
    return decoded_scans(lines).select(*DECODED_COLUMNS)


def cast_scan_status(lines: DataFrame, catalog: DataFrame | None = None, scans: DataFrame | None = None) -> DataFrame:
    """Per cast file: number of scan lines and of malformed scan lines
    (casts without an ``*END*`` line or without scans get 0 and 0).  The cast
    catalog and the scan lines are derived from ``lines`` unless given."""
    catalog = (cast_file_catalog(lines) if catalog is None else catalog).select(*CAST_KEY)
    status = ((scan_lines(lines) if scans is None else scans).groupBy(*CAST_KEY)
              .agg(F.count("*").alias("n_scan_lines"),
                   F.sum(F.when(~F.col("text").rlike(SCAN_LINE), 1).otherwise(0)).alias("n_bad")))
    return (catalog.join(status, CAST_KEY, "left")
            .select(*CAST_KEY, F.coalesce("n_scan_lines", F.lit(0)).alias("n_scan_lines"),
                    F.coalesce("n_bad", F.lit(0)).alias("n_bad")))
