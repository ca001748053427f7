"""Exact near-duplicate groups under Jaccard similarity of word runs.

Jaccard distance is a metric.  Documents join in three steps:

1. Coarse regions.  Two sets within the distance differ in few elements, so of
   enough parts of the hash range at least one holds the same elements in
   both.  Sets that agree on a part, and whose parity bits do not prove them
   too different, fall into one region; sets of different regions cannot link.  Regions follow from the data, so unrelated documents
   never meet, however many there are.
2. Voronoi regions.  Within a coarse region, pivot documents split the rest by
   distance.  A document also joins the region of a farther pivot when the
   triangle inequality leaves room for a partner there.  Regions split again
   until they are small or all their documents are connected.
3. Connected components over the links found.

A coarse region with more than ``region_sets`` sets is first linked to a few
pivots by a join.  If that does not connect it, its sets are dealt to blocks,
and every pair of blocks is one task, so no task holds more than two blocks.

Equal sets count as one throughout, so exact copies cost nothing.  Null and
empty texts, and texts without words, have an empty set and link with nothing;
each forms a group of its own under its id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.llm.words import split_words, text_slices
from hydrocast.session import materialize

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xFF51AFD7ED558CCD)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _ODD[3]
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of ``width`` words of each text; a
    text with fewer words, but not none, is one run."""
    words, codes, starts = split_words(texts, lower=True)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))[codes]
    runs = np.zeros(max(0, len(each) - width + 1), np.uint64)
    for i in range(width):
        runs = _mix(runs * _ODD[i % 3] + each[i:i + len(runs)])
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        else:
            out.append(np.array([xxhash.xxh64_intdigest(each[a:b].tobytes(), b - a)], np.uint64)[:b - a])
    return out


def _identity() -> Column:
    return F.xxhash64("doc_id", "text")


class Parts:
    """Part keys such that two sets of similarity ``least`` share one at least.

    Sizes fall into classes; linked sets lie in the same or neighbouring
    classes, and each set gets keys for its class and the next.

    Parts without elements look alike in unrelated sets.  There are therefore
    ``spare`` more parts than needed: linked sets then agree on more than
    ``spare`` parts, so a set with at most that many empty ones agrees on one
    with elements and needs no keys for the empty ones.  Few sets have more.
    """

    def __init__(self, least: float) -> None:
        self.least = least
        self.step = math.log(1 / least) * 1.0001
        self.known: dict[int, tuple[int, int]] = {}

    def count(self, group: int) -> tuple[int, int]:
        """(parts, spare) of a size class."""
        if group not in self.known:
            needed = int(2 * math.exp((group + 1) * self.step) * (1 - self.least) / (1 + self.least) + 1e-6) + 1
            smallest = math.exp((group - 1) * self.step)
            spare = 0
            while needed > 1:
                parts = needed + spare
                blank = math.exp(-smallest / parts)
                spread = parts * blank * (1 - (1 + smallest / parts) * blank)
                enough = math.ceil(parts * blank + 3 * math.sqrt(max(0.0, spread)))
                if enough <= spare:
                    break
                spare = max(spare + 1, (spare + enough) // 2)
            self.known[group] = needed + spare, spare
        return self.known[group]

    def keys(self, elements: np.ndarray) -> np.ndarray:
        own = int(math.log(len(elements)) / self.step)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(elements))])
        high = elements >> np.uint64(32)
        out = []
        for group in (own, own + 1):
            parts, spare = self.count(group)
            edge = np.searchsorted((high * np.uint64(parts)) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
            held = sums[edge[1:]] - sums[edge[:-1]]
            keys = _mix(_mix(held) + np.arange(parts, dtype=np.uint64) * _ODD[0] + np.array([group], np.uint64) * _ODD[1])
            full = edge[1:] > edge[:-1]
            out.append(keys[full] if parts - full.sum() <= spare else keys)
        return np.concatenate(out)


def parity(elements: np.ndarray) -> bytes:
    """Bits that each hold the parity of the elements falling on them: 512, and
    up to 4096 for larger sets.  Two sets differ in at least as many elements
    as their bits do."""
    width = 512 << min(3, max(0, math.ceil(math.log2(max(1, len(elements)) / 600))))
    odd = np.bincount((_mix(elements) & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def may_link(bits: np.ndarray, wide: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether sets a and b can be similar enough, by their parity bits; pairs
    that both have more bits are left to a comparison of all of them."""
    apart = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64)
    return (apart <= (size[a] + size[b]) * (1 - least) / (1 + least) + 1e-6) & ~(wide[a] & wide[b])


def key_links(key: np.ndarray, bits: np.ndarray, wide: np.ndarray, size: np.ndarray, least: float) -> np.ndarray:
    """Pairs (2, n) that connect, within each run of equal keys, all that may link."""
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    count = np.diff(np.append(first, len(key)))
    out = []
    small = np.repeat(np.where(count <= 32, count, 0), count)
    place = np.arange(len(key)) - np.repeat(first, count)
    for step in range(1, 32):  # neighbours of every distance, in all short runs at once
        a = np.flatnonzero(place + step < small)
        if not len(a):
            break
        out.append(np.stack([a, a + step])[:, may_link(bits, wide, size, a, a + step, least)])
    for start, n in zip(first[count > 32].tolist(), count[count > 32].tolist(), strict=True):
        left = np.arange(start + 1, start + n)
        near = [start]
        while len(left):  # look around each connected set until the rest is out of reach
            if not near:
                near, left = [int(left[0])], left[1:]
                continue
            at = near.pop()
            hit = may_link(bits, wide, size, np.full(len(left), at), left, least)
            out.append(np.stack([np.full(hit.sum(), at), left[hit]]))
            near.extend(left[hit].tolist())
            left = left[~hit]
    return np.concatenate([np.zeros((2, 0), np.int64), *out], axis=1)


def sketch(docs: DataFrame, width: int, least: float) -> DataFrame:
    """One row per document: set size, identity of the set, parity bits, and
    part keys.  Of equal sets in a batch one has the keys."""
    parts = Parts(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                sets = shingle_sets(batch.column("text"), width)
                nodes = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                spots = np.array([int.from_bytes((n or b"")[:8], "little", signed=True) for n in nodes], np.int64)
                seen: set = {None}
                keys = [parts.keys(s).view(np.int64) if n not in seen and not seen.add(n) else None for s, n in zip(sets, nodes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()), batch.column("doc"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.binary()), pa.array(spots),
                     pa.array([parity(s) for s in sets], pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "doc", "n_shingles", "node", "spot", "bits", "keys"])

    return docs.select("doc_id", _identity().alias("doc"), "text").mapInArrow(
        run, "doc_id long, doc long, n_shingles long, node binary, spot long, bits binary, keys array<long>")


def shared_keys(sketches: DataFrame, least: float) -> DataFrame:
    """(a, b): connects the sets that share a part key and may be similar enough."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches if b.num_rows]
        if rows:
            key, spot = np.concatenate(rows, axis=1)
            order = np.lexsort((spot, key))
            key, spot = key[order], spot[order]
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (spot[1:] != spot[:-1])])
            key, spot = key[new], spot[new]
            same = key[1:] == key[:-1]
            met = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            yield pa.RecordBatch.from_arrays([pa.array(key[met]), pa.array(spot[met])], names=["key", "spot"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = [b for b in batches if b.num_rows]
        if whole:
            rows = pa.Table.from_batches(whole)
            key, spot, size = (rows.column(c).to_numpy() for c in ("key", "spot", "n_shingles"))
            order = np.lexsort((spot, key))
            order = order[np.concatenate([[True], (np.diff(key[order]) != 0) | (np.diff(spot[order]) != 0)])]
            width = pc.binary_length(rows.column("bits")).to_numpy()[order]
            found = [np.zeros((2, 0), np.int64)]
            for now in np.unique(width):  # similar sets have as many bits, or one twice as many: halves then fold together
                at = order[(width == now) | (width == 2 * now)]
                texts = rows.column("bits").take(pa.array(at)).to_pylist()
                wide = np.fromiter(map(len, texts), np.int64) > now
                bits = np.frombuffer(b"".join(t[:now] for t in texts), np.uint64).reshape(len(at), -1).copy()
                if wide.any():
                    bits[wide] ^= np.frombuffer(b"".join(t[now:] for t in texts if len(t) > now), np.uint64).reshape(wide.sum(), -1)
                found.append(spot[at][key_links(key[at], bits, wide, size[at], least)])
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    met = sketches.select(F.explode("keys").alias("key"), "spot").repartition("key").mapInArrow(meet, "key long, spot long")
    nodes = sketches.where("keys is not null").select("spot", "n_shingles", "bits")
    return met.join(nodes, "spot").repartition("key").mapInArrow(link, "a long, b long")


def is_settled(edges: DataFrame) -> bool:
    """Whether every larger node a has one smaller b, and no b is itself an a."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("top")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("top")))
    return ends.groupBy("node").agg((F.sum("up") + F.max("top")).alias("n")).where("n > 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the smallest node reachable.

    Alternates linking larger neighbours and smaller neighbours to the
    smallest one until every node points at its root.
    """
    now = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not is_settled(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        now = materialize(large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                          .unionByName(low.select("a", F.col("m").alias("b"))).distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


class Region:
    """Links sets of one region and keeps track of what is connected."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        self.sizes = np.fromiter(map(len, sets), np.int64)
        self.slack = 1 - percent / 100
        self.root = np.arange(len(sets))
        known, codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_inverse=True)
        self.sets = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.held = np.zeros(len(known), bool)

    def distances(self, pivot: int, to: np.ndarray) -> np.ndarray:
        """Jaccard distances, linking the pivot with all sets near enough."""
        self.held[self.sets[pivot]] = True
        hit = self.held[np.concatenate([self.sets[i] for i in to])]
        self.held[self.sets[pivot]] = False
        both = np.add.reduceat(hit, np.cumsum(self.sizes[to]) - self.sizes[to], dtype=np.int64)
        union = self.sizes[to] + self.sizes[pivot] - both
        linked = self.root[to[100 * both >= self.percent * union]]
        if len(linked):
            self.root[np.isin(self.root, np.append(linked, self.root[pivot]))] = min(linked.min(), self.root[pivot])
        return 1 - both / union

    def join(self, members: np.ndarray, pivots: int = 6) -> None:
        try_below = len(members)
        while True:
            _, part, count = np.unique(self.root[members], return_inverse=True, return_counts=True)
            if len(count) < 2:
                return
            if 4 * pivots < len(members) <= try_below:
                near = np.full(len(members), np.inf)
                table = []
                for _ in range(pivots):  # each pivot is far from the earlier ones
                    at = int(np.argmax(near)) if table else 0
                    table.append(self.distances(members[at], members))
                    near = np.minimum(near, table[-1])
                regions = [members[d <= near + 2 * self.slack + 1e-9] for d in table]
                if sum(len(r) ** 2 for r in regions) < 0.8 * len(members) ** 2:
                    for region in regions:
                        self.join(region)
                    return
                try_below = 0.8 * len(members)  # overlapping regions save nothing yet
                continue
            at = int(np.argmin(count[part]))  # finish a set of the smallest part: only other parts can hold news for it
            self.distances(members[at], members[part != part[at]])
            members = np.delete(members, at)


def link_regions(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) between sets, from (region, node, text)."""
    def run(rows: pa.Table) -> pa.Table:
        found: dict[bytes, np.ndarray] = {}
        wanted = rows.column("node").to_pylist()
        for node, elements in zip(wanted, shingle_sets(rows.column("text").combine_chunks(), width), strict=True):
            if blake2b(elements.tobytes(), digest_size=16).digest() == node:  # another text can have the same doc_id
                found[node] = elements
        nodes = sorted(found)
        region = Region([found[n] for n in nodes], percent)
        region.join(np.arange(len(nodes)))
        pairs = [(n, nodes[r]) for n, r in zip(nodes, region.root.tolist(), strict=True) if nodes[r] != n]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.binary()), "b": pa.array([b for _, b in pairs], pa.binary())})

    return texts.groupBy("region").applyInArrow(run, "a binary, b binary")


def link_to_pivots(texts: DataFrame, width: int, percent: int, pivots: int = 4) -> DataFrame:
    """Edges (a, b) between the sets of large regions and a few pivots of each."""
    place = F.row_number().over(Window.partitionBy("cluster").orderBy("node"))
    chosen = (texts.select("cluster", "node").distinct().withColumn("p", place).where(F.col("p") <= pivots).select("cluster", "node"))
    heads = texts.join(chosen, ["cluster", "node"]).select("cluster", F.col("node").alias("head"), F.col("text").alias("head_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, max_bytes=4_000_000):
                known: dict[bytes, np.ndarray] = {}
                heads = batch.column("head").to_pylist()
                for i, head in enumerate(heads):
                    if head not in known:
                        known[head] = shingle_sets(batch.column("head_text").slice(i, 1), width)[0]
                keep = []
                for elements, head in zip(shingle_sets(batch.column("text"), width), heads, strict=True):
                    both = len(np.intersect1d(elements, known[head], assume_unique=True))
                    keep.append(100 * both >= percent * (len(elements) + len(known[head]) - both))
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("head")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return texts.join(heads, "cluster").select("node", "text", "head", "head_text").mapInArrow(run, "a binary, b binary")


def linked(docs: DataFrame, width: int, percent: int, region_sets: int = 3000) -> DataFrame:
    """(doc_id, doc, n_shingles, root): documents have the same root when links
    lead from one to the other, and none without words."""
    sketches = materialize(sketch(docs, width, percent / 100))
    near = components(shared_keys(sketches, percent / 100)).withColumnsRenamed({"node": "spot", "root": "cluster"})
    members = (sketches.where("node is not null").join(near, "spot").groupBy("cluster", "node")
               .agg(F.min("doc").alias("doc")))
    members = materialize(members)
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1")
    wanted = members.join(sizes, "cluster")
    texts = docs.select(_identity().alias("doc"), "text").join(wanted, "doc").select("cluster", "node", "text", "n")
    large = sizes.where(F.col("n") > region_sets)
    if large.isEmpty():
        edges = link_regions(texts.withColumn("region", F.col("cluster")), width, percent)
    else:
        texts = materialize(texts)
        edges = link_regions(texts.where(F.col("n") <= region_sets).withColumn("region", F.col("cluster")), width, percent)
        crowded = texts.where(F.col("n") > region_sets)
        stars = materialize(link_to_pivots(crowded, width, percent))
        roots = components(stars)
        open_regions = (crowded.select("cluster", "node").join(roots, "node", "left").groupBy("cluster")
                        .agg(F.count_distinct(F.coalesce("root", "node")).alias("parts")).where("parts > 1").select("cluster"))
        rest = crowded.join(open_regions, "cluster", "left_semi")
        blocks = F.ceil(F.col("n") / (region_sets // 2)).cast("int")
        own = F.pmod(F.xxhash64("node"), blocks).cast("int")
        other = F.explode(F.sequence(F.lit(0), blocks - 1))
        pairs = (rest.withColumn("own", own).withColumn("other", other)
                 .withColumn("region", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other"))))
        edges = edges.unionByName(stars).unionByName(link_regions(pairs, width, percent))
    roots = components(edges)
    return (sketches.select("doc_id", "doc", "n_shingles", "node").join(roots, "node", "left")
            .select("doc_id", "doc", "n_shingles", F.coalesce("root", "node").alias("root")))


def groups(docs: DataFrame, width: int = 5, percent: int = 80, region_sets: int = 3000) -> DataFrame:
    """(doc_id, n_shingles, component) of every document.

    Documents link when 100 * shared runs >= percent * all runs of the two;
    component is the smallest doc_id that links lead to.
    """
    found = linked(docs, width, percent, region_sets)
    least = found.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return found.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest doc_id of each group, with all its
    columns.  Documents without words stay; rows that repeat both doc_id and
    text count once."""
    found = linked(docs, width, percent).where("root is not null").select("root", "doc", F.struct("doc_id", "doc").alias("at"))
    first = found.groupBy("root").agg(F.min("at").alias("first"))
    gone = found.join(first, "root").where("at != first").select("doc").distinct()
    copy = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return (docs.select(_identity().alias("doc"), F.struct("*").alias("row")).join(gone, "doc", "left_anti")
            .withColumn("copy", copy).where("copy = 1").select("row.*"))
