"""Find benchmark questions and answers inside training documents.

Texts are normalised to lower-case words of letters, digits and non-ASCII
characters.  Every run of ``window`` words of a benchmark item (the whole item
if it has fewer) goes into one Aho-Corasick automaton, and each document is
scanned once.  Hits are known as word positions and, on request, as character
offsets of the original text.

Null and empty texts have no words and no hits.  Items without words are
ignored; an item without an id can hit but is not listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrocast.llm.words import map_rows

_KEEP = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(0x80, 0x100))
# maps A-Z to a-z, keeps word bytes, blanks every other byte
_NORMAL = bytes(ord(chr(b).lower()) if 65 <= b <= 90 else b if b in _KEEP else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

SCHEMA = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


class Run(NamedTuple):
    """Hit words from ``first`` to ``last``, and their place in the original text."""
    first: int
    last: int
    start: int
    end: int


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def item_windows(words: list[bytes], window: int) -> Iterator[str]:
    """Space-framed windows, as one character per byte."""
    for i in range(max(1, len(words) - window + 1) if words else 0):
        yield " " + b" ".join(words[i:i + window]).decode("latin-1") + " "


def build_automaton(items: list[tuple[object, str | None]], window: int) -> ahocorasick.Automaton:
    """Automaton whose values are (words in the window, item ids having it)."""
    found: dict[str, set] = {}
    for item_id, text in items:
        for key in item_windows(words_of(text), window):
            found.setdefault(key, set()).add(item_id)
    automaton = ahocorasick.Automaton()
    for key, ids in found.items():
        automaton.add_word(key, (key.count(" ") - 1, ids))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton, offsets: bool = False) -> tuple[int, list[str], list[Run]]:
    """(words, sorted items, runs of hit words) of one text.  The character
    places of runs are 0 unless ``offsets``."""
    words = words_of(text)
    flat = " " + b" ".join(words).decode("latin-1") + " "
    hits = list(automaton.iter(flat)) if words and len(automaton) else []
    if not hits:
        return len(words), [], []
    items: set = set()
    runs: list[tuple[int, int]] = []
    at = done = 0
    for end, (size, ids) in hits:  # ends ascend; count words between them
        at += flat.count(" ", done, end)
        done = end
        items |= ids
        runs.append((at - size, at - 1))
    runs = merged([Run(a, b, 0, 0) for a, b in runs])
    if offsets:
        raw = text.encode("utf-8", "replace")
        where = [m.span() for m in _WORD.finditer(raw)]
        place = lambda i: len(raw[:i].decode("utf-8", "ignore"))
        runs = [Run(r.first, r.last, place(where[r.first][0]), place(where[r.last][1])) for r in runs]
    return len(words), sorted(str(i) for i in items if i is not None), runs


def merged(runs: list[Run]) -> list[Run]:
    """Runs that overlap or touch, joined."""
    joined: list[Run] = []
    for run in sorted(runs):
        if joined and run.first <= joined[-1].last + 1:
            before = joined[-1]
            joined[-1] = Run(before.first, max(before.last, run.last), before.start, max(before.end, run.end))
        else:
            joined.append(run)
    return joined


def hit_words(runs: list[Run]) -> int:
    return sum(r.last - r.first + 1 for r in runs)


@lru_cache(maxsize=1)
def _automaton(shared: Broadcast, window: int) -> ahocorasick.Automaton:
    """Built once in each Python worker and kept for its next tasks."""
    return build_automaton(shared.value, window)


def _parts(items: DataFrame, max_chars: int) -> list[Broadcast]:
    """The benchmark in broadcasts of about ``max_chars`` characters."""
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    number = max(1, -(-chars // max_chars))
    items = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(number)).alias("part"))
    context = items.sparkSession.sparkContext
    return [context.broadcast([(r["item_id"], r["text"]) for r in items.where(F.col("part") == n).collect()]) for n in range(number)]


def _scan_all(docs: DataFrame, part: Broadcast, window: int, offsets: bool) -> DataFrame:
    return map_rows(docs.withColumn("_doc", _identity()), ["_doc", "doc_id", "text"], lambda keys, ids, texts: [
        (k, i, *scan(t, _automaton(part, window), offsets)) for k, i, t in zip(keys, ids, texts, strict=True)],
        "doc long, doc_id long, n_words long, items array<string>, runs array<struct<first:int,last:int,start:int,end:int>>")


def _identity() -> Column:
    return F.xxhash64("doc_id", "text")


def find_items(docs: DataFrame, items: DataFrame, window: int = 13, offsets: bool = True,
               max_chars: int = 50_000_000) -> DataFrame:
    """Per document: words, words hit, items found and hit spans.

    The benchmark is a stated query set that every task holds as one automaton.
    One of more than ``max_chars`` characters is dealt out to several automata
    of about that size (an item is never split); each scans all documents, and
    the hits of a document are put together.  Results are the same."""
    parts = _parts(items, max_chars)
    found = reduce(DataFrame.unionByName, [_scan_all(docs, part, window, offsets) for part in parts])
    if len(parts) > 1:
        # rows that repeat a document have equal hits and stay as many as they were
        found = (found.groupBy("doc", "doc_id", "n_words").agg(
            F.flatten(F.collect_set("items")).alias("items"), F.flatten(F.collect_set("runs")).alias("runs"), F.count(F.lit(1)).alias("n"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / len(parts)).cast("int")))))

    def finish(ids: list, words: list, names: list, runs: list) -> list[tuple]:
        rows = []
        for i, n, found_items, r in zip(ids, words, names, runs, strict=True):
            whole = merged([Run(**x) for x in r])
            rows.append((i, n, hit_words(whole), sorted(set(found_items)), [{"start": x.start, "end": x.end} for x in whole if offsets]))
        return rows

    return map_rows(found, ["doc_id", "n_words", "items", "runs"], finish, SCHEMA)


def contaminated(found: DataFrame) -> Column:
    """A document is contaminated when at least a twentieth of its words are hit."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, max_chars: int = 50_000_000) -> DataFrame:
    """The documents that are not contaminated, with all their columns.  For a
    benchmark of several parts see ``find_items``."""
    parts = _parts(items, max_chars)
    if len(parts) > 1:
        found = find_items(docs.select(_identity().alias("doc_id"), "text"), items, window, False, max_chars)
        bad = found.where(contaminated(found)).select("doc_id").distinct()
        return docs.join(bad.withColumnRenamed("doc_id", "_bad"), _identity() == F.col("_bad"), "left_anti")
    part = parts[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, hit_words(runs)) for n, _, runs in (scan(t, _automaton(part, window)) for t in batch.column("text").to_pylist())]
            yield batch.filter(pa.array([not hit or 20 * hit < n for n, hit in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
