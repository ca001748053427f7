"""Streaming decode: lines landing over time, re-sent lines, a late malformed
line and a restart from saved progress end as one batch decode of all lines."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from hydrocast import jobs
from hydrocast.sources import hex as hx
from hydrocast.streaming import hex_stream
from hydrocast.tables import SCHEMAS, read_table
from tests.compare import assert_same_bag

T0 = dt.datetime(2025, 5, 1, 6, 0, 0)
HEADER = ["* cast 1 01 May 2025 06:00:00", "*END*"]
# Scan lines made up for the test (34 hex digits each).
SCANS = [f"{i:06X}{i + 7:06X}{i + 11:06X}{i % 4096:04X}{i % 999:04X}{i % 77:04X}{i % 5:04X}" for i in range(40)]


def _rows(path, texts, first_no, first_id, day):
    return [(first_id + j, path, first_no + j, t, T0 + dt.timedelta(days=day, seconds=j))
            for j, t in enumerate(texts)]


def test_stream_matches_batch_after_restart(spark):
    land = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-")
    a, b, c = ("cruises/s1/hex/a.hex", "cruises/s1/hex/b.hex", "cruises/s2/hex/c.hex")
    uploads = [
        _rows(a, HEADER + SCANS[:20], 1, 1, 0) + _rows(b, HEADER + SCANS[:10], 1, 100, 0),
        _rows(a, SCANS[20:], 23, 200, 1) + _rows(c, HEADER + SCANS[:5], 1, 300, 1),
        # a chunk of a.hex sent again, and a late malformed line for b.hex
        _rows(a, SCANS[20:30], 23, 400, 2) + _rows(b, ["0123"], 13, 500, 5),
        _rows(c, SCANS[5:15], 8, 600, 6),
    ]
    frames = [spark.createDataFrame(u, SCHEMAS["hex_lines"]) for u in uploads]
    for f in frames[:2]:
        f.coalesce(1).write.mode("append").parquet(land)
    hex_stream.run_until_caught_up(spark, land, root)
    for f in frames[2:]:
        f.coalesce(1).write.mode("append").parquet(land)
    result = hex_stream.run_until_caught_up(spark, land, root)
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2]).unionByName(frames[3])
    expected = hx.hex_scan_decode(everything)
    assert_same_bag(result, expected.toPandas())
    assert {r.file_key for r in result.select("file_key").distinct().collect()} == {"a", "c"}


def test_a_batch_reads_only_the_buckets_it_touched(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/sf0.001", "hex_lines")
    root = tempfile.mkdtemp(prefix="stream-pruning-")
    paths = [r[0] for r in lines.where(F.col("path").rlike(hx.CAST_PATH)).select("path").distinct().orderBy("path").limit(3).collect()]
    for number, path in enumerate(paths):
        hex_stream.process_batch(lines.where(F.col("path") == path), number, root)
    touched, stored = hex_stream.touched_lines(spark, root, 2)
    assert touched.count() == 1
    assert "dynamicpruning" in stored._jdf.queryExecution().executedPlan().toString()
    assert {r[0] for r in stored.select("path").distinct().collect()} == {paths[2]}


def test_stream_reads_a_table_of_one_file_or_of_part_files(spark):
    path = "cruises/s1/hex/a.hex"
    whole = spark.createDataFrame(_rows(path, HEADER + SCANS, 1, 1, 0), SCHEMAS["hex_lines"])
    expected = hx.hex_scan_decode(whole).toPandas()
    folder = tempfile.mkdtemp(prefix="part-files-")
    whole.repartition(3).write.parquet(f"{folder}/hex_lines.parquet")
    assert_same_bag(jobs.hex_stream_decode(spark, folder), expected)
    single = tempfile.mkdtemp(prefix="one-file-")
    whole.toPandas().to_parquet(f"{single}/hex_lines.parquet", coerce_timestamps="us")
    assert_same_bag(jobs.hex_stream_decode(spark, single), expected)
