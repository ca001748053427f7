"""Draw documents so that the draw resembles a target text collection.

Runs of words are hashed into a fixed number of buckets.  A bucket's gain is the
log ratio of its share in the target to its share in the documents, and a
document's weight is the sum of gains over its runs.  Adding random Gumbel noise
to the weights and keeping the highest draws without replacement in proportion
to importance.

Texts stay UTF-8 bytes: one 256-byte table lower-cases A-Z and blanks every
other ASCII character but letters and digits, ``split`` gives the words, and the
checksum of a run is that of the run before it, continued by one word.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrocast.operators.ranking import group_rank
from hydrocast.session import materialize

CLEAN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_text(text: bytes | None) -> list[bytes]:
    return text.translate(CLEAN).split() if text else []


def run_buckets(words: list[bytes], longest: int, buckets: int) -> Iterator[int]:
    """Bucket of every run of 1 to ``longest`` neighbouring words."""
    sums = list(map(zlib.crc32, words))
    runs = [sums]
    for n in range(1, longest):
        sums = [zlib.crc32(b" " + word, before) for before, word in zip(sums, words[n:], strict=False)]
        runs.append(sums)
    return (s % buckets for s in chain.from_iterable(runs))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> list[int]:
    """How many runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(run_buckets(split_text(text.as_py()), longest, buckets))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())], ["bucket", "n"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket int, n long")
    counts = [0] * buckets
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def gains(source: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares."""
    whole_source, whole_target = (sum(c) + len(c) for c in (source, target))
    return [math.floor(1000 * math.log((t + 1) * whole_source / ((s + 1) * whole_target))) for s, t in zip(source, target, strict=True)]


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise from a seeded hash of the id; null hashes as ''."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def weigh(docs: DataFrame, gain: list[int], longest: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = split_text(text.as_py())
                values = [gain[b] for b in run_buckets(words, longest, len(gain))]
                rows.append((len(words), len(values), sum(values)))
            columns = zip(*rows, strict=True) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every document.

    ``rank`` numbers the drawn ones: of the documents with ``least_words`` words
    or more, ``percent`` in a hundred with the highest scores, ties to the
    smaller doc_id (null first).  It is null for all others.  A null text has
    no words and weighs 0.  Rows that repeat a doc_id are documents of their
    own.  An empty target leaves weights that favour rare words.

    All texts are counted and weighed.  The driver holds one count per bucket."""
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = materialize(weigh(docs, gain, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = group_rank(scored.withColumns({"_short": (~able).cast("int"), "_down": -F.col("score")}),
                        [], ["_short", "_down", "doc_id", "n_features", "weight"], "rank")
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
