"""Remove passages that documents share, as runs of whole lines.

The corpus is a sequence of line numbers, documents apart.  Prefix doubling
sorts its suffixes: ranks of runs of 1, 2, 4, ... lines come from ranks of
their halves, and a run that occurs once drops out.  Two runs of any length
are equal when the ranks of their first and last power-of-two parts are, so
such a pair of ranks names one interval of suffixes with that common prefix.
Of the runs in an interval the first, by doc_id and place, stays as a whole;
later copies go, but for lines that also belong to some run's first copy.

Only runs of ``min_words`` words or more count.  Every such run consists of
shortest runs with that many words, counted from each line on and back from
each line, so doubling ends at their length and needs few rounds.

White-space lines are no lines here: they go when both neighbours in a removed
run do.  Null texts stay null.  Rows that repeat doc_id and text are one
document and lose the same lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrocast.llm.words import text_slices
from hydrocast.session import materialize

_WORD = r"[^\x20\x09-\x0D]+"


def number_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines with a word: document, place, content hash, and the number of
    lines in the shortest long-enough run that starts or ends here (0: none)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                lists = pc.split_pattern(pc.fill_null(batch.column("text"), ""), "\n")
                lines = lists.flatten()
                words = pc.count_substring_regex(lines, _WORD).to_numpy(zero_copy_only=False).astype(np.int64)
                owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy(zero_copy_only=False))[words > 0]
                coded = lines.filter(pa.array(words > 0)).dictionary_encode()
                marks = np.frombuffer(b"".join(xxhash.xxh128_digest(x) for x in coded.dictionary.to_pylist()), np.int64).reshape(-1, 2)
                marks = marks[coded.indices.to_numpy(zero_copy_only=False)]
                words = words[words > 0]
                first = np.searchsorted(owner, np.arange(batch.num_rows + 1))  # first line of each document
                begin, end = first[owner], first[owner + 1]
                place = np.arange(len(words))
                before = np.concatenate([[0], np.cumsum(words)])
                last = np.searchsorted(before, before[:-1] + min_words)  # one past the last line of the run from here
                start = np.searchsorted(before, before[1:] - min_words, side="right") - 1
                take = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(take).cast(pa.int64()), batch.column("doc").take(take), pa.array(place - begin), pa.array(marks[:, 0].copy()),
                     pa.array(marks[:, 1].copy()), pa.array(np.where(last <= end, last - place, 0)),
                     pa.array(np.where((start >= begin) & (before[1:] >= min_words), place - start + 1, 0))],
                    names=["doc_id", "doc", "place", "h1", "h2", "ahead", "behind"])

    return docs.select("doc_id", _identity().alias("doc"), "text").mapInArrow(
        run, "doc_id long, doc long, place long, h1 long, h2 long, ahead long, behind long")


def _identity() -> Column:
    return F.xxhash64("doc_id", "text")


def ranked(keys: DataFrame, *by: str) -> DataFrame:
    """Distinct keys that occur twice or more, with ranks in sorted order."""
    often = keys.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return materialize(often.orderBy(*by).withColumn("rank", F.monotonically_increasing_id()))


def doubled(suffixes: DataFrame, length: int) -> DataFrame:
    """Ranks of runs of twice the length, from (doc, place, rank)."""
    later = suffixes.select("doc", (F.col("place") - length).alias("place"), F.col("rank").alias("next"))
    pairs = suffixes.select("doc", "place", F.col("rank").alias("this")).join(later, ["doc", "place"])
    return materialize(pairs.join(ranked(pairs, "this", "next"), ["this", "next"]).select("doc", "place", "rank"))


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc, runs, firsts): runs (place, length) of lines that repeat earlier
    ones, and runs that are repeated elsewhere and whose lines must stay."""
    lines = materialize(number_lines(docs, min_words))
    known = materialize(lines.join(ranked(lines, "h1", "h2"), ["h1", "h2"]).drop("h1", "h2").dropDuplicates(["doc", "place"]))
    runs = (known.where("ahead > 0").select("doc_id", "doc", "place", F.col("ahead").alias("length"))
            .unionByName(known.where("behind > 0").select("doc_id", "doc", (F.col("place") - F.col("behind") + 1).alias("place"),
                                                          F.col("behind").alias("length"))).distinct())
    longest = runs.agg(F.coalesce(F.max("length"), F.lit(0))).first()[0]
    suffixes, length, found = known.select("doc", "place", "rank"), 1, []
    while True:
        here = runs.where(F.col("length").between(length, 2 * length - 1)).withColumn("tail", F.col("place") + F.col("length") - length)
        head = suffixes.withColumnRenamed("rank", "a")
        tail = suffixes.select("doc", F.col("place").alias("tail"), F.col("rank").alias("b"))
        found.append(here.join(head, ["doc", "place"]).join(tail, ["doc", "tail"]).select("doc_id", "doc", "place", "length", "a", "b"))
        if 2 * length > longest:
            break
        suffixes = doubled(suffixes, length)
        length *= 2
    equal = found[0]
    for more in found[1:]:
        equal = equal.unionByName(more)
    equal = materialize(equal)
    spot = F.struct("doc_id", "doc", "place")
    first = equal.groupBy("length", "a", "b").agg(F.min(spot).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    run = F.struct("place", "length")
    return (equal.join(first, ["length", "a", "b"]).withColumn("later", spot != F.col("first")).groupBy("doc")
            .agg(F.collect_set(F.when(F.col("later"), run)).alias("runs"), F.collect_set(F.when(~F.col("later"), run)).alias("firsts"))
            .where(F.size("runs") > 0))


def cut_lines(text: str, runs: list[dict], firsts: list[dict]) -> tuple[str, int]:
    """Text without the lines of ``runs`` that are in none of ``firsts``, and
    how many lines with a word went."""
    lines = text.split("\n")
    real = [i for i, line in enumerate(lines) if line.strip(" \t\n\x0b\f\r")]
    drop = np.zeros(len(lines), bool)
    for part, gone in ((runs, True), (firsts, False)):
        for run in part:
            drop[real[run["place"]]:real[run["place"] + run["length"] - 1] + 1] = gone
    return "\n".join(line for line, gone in zip(lines, drop.tolist(), strict=True) if not gone), int(drop[real].sum())


def without_later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(row, text, removed): the input row, its text without later copies, and
    the number of lines removed."""
    schema = f"row {docs.select(F.struct('*').alias('row')).schema['row'].dataType.simpleString()}, text string, removed long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.struct_field(batch.column("row"), "text")
            parts = (texts, batch.column("runs"), batch.column("firsts"))
            done = [(t, 0) if not r or t is None else cut_lines(t, r, f) for t, r, f in zip(*(p.to_pylist() for p in parts), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
                                             names=["row", "text", "removed"])

    return (docs.select(_identity().alias("doc"), F.struct("*").alias("row")).join(later_copies(docs, min_words), "doc", "left")
            .select("row", "runs", "firsts").mapInArrow(run, schema))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents with later copies cut from their text; those left without a word go."""
    has_words = F.col("text").rlike(_WORD)
    cut = without_later_copies(docs, min_words).where((F.col("removed") == 0) | has_words)
    return cut.select(*((F.col("text") if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns))
