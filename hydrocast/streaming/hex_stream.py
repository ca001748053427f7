"""Incremental decoding of raw cast lines as they arrive.

Raw lines are read with Structured Streaming from the Parquet files they land
in.  Each micro-batch (``foreachBatch``):

1. writes its cast lines to a line store partitioned by cruise, cast bucket
   (a fixed hash of the file key) and batch id; the batch's own folders are
   overwritten, so a replayed batch is idempotent;
2. re-decodes the cast buckets the batch touched, from all of their stored
   lines (the semi-join on the partition columns prunes the line store to
   those buckets); re-sent lines are resolved by the same earliest-arrival
   rule as the batch decoder, so a line sent twice counts once;
3. replaces those buckets' partitions of the decoded store.  A bucket that
   now decodes to nothing (a malformed line arrived late for its only cast)
   is written as one marker row with a NULL scan index, so its earlier rows
   are replaced without deleting files.

Buckets keep the number of folders fixed per cruise however many casts it
holds, while a batch rewrites only a small share of a hot cruise.  Progress
is kept in the stream's checkpoint; a restart resumes from it, and the final
table equals a one-shot batch decode of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.sources import hex as hx
from hydrocast.sources.profile_store import overwrite_partitions
from hydrocast.tables import SCHEMAS

CAST_BUCKETS = 64  # cast folders per cruise in the line and decoded stores
DECODED_STORE = (
    "scan_idx BIGINT, file_key STRING, temp_counts BIGINT, cond_hz DOUBLE, pres_counts BIGINT, "
    "pres_temp_v DOUBLE, o2_v DOUBLE, ph_v DOUBLE, chl_v DOUBLE, cruise_id STRING, bucket INT")
LINE_STORE = f"{SCHEMAS['hex_lines']}, cruise_id STRING, bucket INT, batch BIGINT"
STORE_KEY = ["cruise_id", "bucket"]


def _paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {"lines": f"{root}/lines", "scans": f"{root}/scans", "progress": f"{root}/progress"}


def _overwrite(df: DataFrame, path: str, *cols: str) -> None:
    overwrite_partitions(df, path, *cols)


def cast_bucket(file_key: Column, buckets: int = CAST_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(file_key), F.lit(buckets)).cast("int")


def process_batch(batch: DataFrame, batch_id: int, root: str, buckets: int = CAST_BUCKETS) -> None:
    """Store one micro-batch of raw lines and refresh the cast buckets it touched.
    ``buckets`` must stay the same for the life of a store; more buckets mean
    less re-decoding per late line for cruises with very many casts."""
    spark = batch.sparkSession
    paths = _paths(root)
    p = F.col("path")
    keyed = (batch.where(p.rlike(hx.CAST_PATH))
             .withColumns({"cruise_id": F.regexp_extract(p, hx.CAST_PATH, 1),
                           "bucket": cast_bucket(F.regexp_extract(p, hx.CAST_PATH, 2), buckets),
                           "batch": F.lit(int(batch_id)).cast("bigint")}))
    if keyed.isEmpty():
        return
    _overwrite(keyed, paths["lines"], "cruise_id", "bucket", "batch")
    touched, stored = touched_lines(spark, root, batch_id)
    decoded = hx.hex_scan_decode(stored.select("line_id", "path", "line_no", "text", "received_ts"))
    decoded = decoded.withColumn("bucket", cast_bucket(F.col("file_key"), buckets))
    empty = (touched.join(decoded.select(*STORE_KEY).distinct(), STORE_KEY, "left_anti")
             .select(F.lit(None).cast("bigint").alias("scan_idx"), *STORE_KEY))
    cols = [c for c in hx.DECODED_COLUMNS if c != "cruise_id"]
    out = decoded.select(*cols, *STORE_KEY).unionByName(empty, allowMissingColumns=True)
    _overwrite(out, paths["scans"], *STORE_KEY)


def touched_lines(spark: SparkSession, root: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The cast buckets that a stored batch has lines for, and all lines of these
    buckets.  The buckets are read from the batch's own folders, so their filter
    reaches the partitions of the line store and other buckets stay unread."""
    lines = spark.read.schema(LINE_STORE).parquet(_paths(root)["lines"])
    touched = lines.where(F.col("batch") == int(batch_id)).select(*STORE_KEY).distinct()
    return touched, lines.join(F.broadcast(touched), STORE_KEY, "left_semi")  # at most one row per folder of the batch


def decoded_table(spark: SparkSession, root: str) -> DataFrame:
    """The decoded scan table as the stream has built it so far."""
    df = spark.read.schema(DECODED_STORE).parquet(_paths(root)["scans"])
    return df.where(F.col("scan_idx").isNotNull()).select(*hx.DECODED_COLUMNS)


def start(spark: SparkSession, source_dir: str, root: str, files_per_batch: int = 1,
          name_filter: str | None = None, buckets: int = CAST_BUCKETS):
    """Start the stream over the raw-line Parquet files landing in
    ``source_dir`` (only those whose names match ``name_filter``, if given),
    oldest first, processing what is available and then stopping.

    ``source_dir`` may be a pattern such as ``<folder>/hex_lines*.parquet``; what
    it matches may be files or folders of part files.  A batch decodes the casts
    it touches from all their stored lines, so a backlog is read with fewer
    decodings when ``files_per_batch`` is large."""
    reader = (spark.readStream.schema(SCHEMAS["hex_lines"])
              .option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false"))
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    raw = reader.parquet(source_dir)
    return (raw.writeStream
            .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, root, buckets))
            .option("checkpointLocation", _paths(root)["progress"])
            .trigger(availableNow=True)
            .start())


def run_until_caught_up(spark: SparkSession, source_dir: str, root: str,
                        name_filter: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Run the stream over everything available and return the decoded table."""
    query = start(spark, source_dir, root, files_per_batch, name_filter)
    query.awaitTermination()
    return decoded_table(spark, root)
