"""Pack tokenised documents into as few fixed-length training sequences as possible.

A document becomes its token ids and a closing id 0; only documents longer
than a sequence are cut.  Pieces are dealt by hash to blocks of about
``block_pieces``.  Each block is packed by a grouping genetic algorithm on
several islands: crossover puts whole well-filled sequences of one parent into
the other, removes the pieces that then occur twice, and best-fits the
displaced ones.  Between epochs the best packing of each island moves to the
next.  Pieces of equal length are interchangeable, so a packing is a list of
lengths per sequence and islands exchange nothing else.

Null and empty texts are the closing id alone.  Repeated rows are packed as
often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hydrocast.llm.words import GAP, split_words, text_slices
from hydrocast.session import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
CLOSING = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
Packing = list[list[int]]


# lower-case letters, then punctuation other than an apostrophe: two pieces to the tokenizer
_PLAIN = re.compile(r"([a-z]+)([!-&(-/:-@\[-`{-~]*)")
# case matters to the tokenizer: its markers are one id only in small letters, and a capital may not join a mark that
# its small letter joins
_CASED = r"(?i:<\|(?:start|end)oftext\|>)|[A-Z]\p{M}"


class WordEncoder:
    """Token ids of texts, with each distinct word encoded once.

    The tokenizer lower-cases texts and never joins characters across white
    space, so the ids of a text are those of its lower-cased words in a row.
    Texts where lower-casing first would change ids are encoded as they stand.
    Words in use lately are kept as packed ids, at most twice ``limit`` of them.
    """

    def __init__(self, path: str, limit: int = 100_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.limit = limit

    def piece(self, text: str) -> bytes:
        code = self.known.get(text) or self.earlier.get(text)
        if code is None:
            code = array("I", [t.id for t in self.model.tokenize(text)]).tobytes()
        self.known[text] = code
        return code

    def look_up(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.limit:
            self.known, self.earlier = {}, self.known
        known, earlier, other = self.known, self.earlier, []
        for word in words:
            if word not in known:
                code = earlier.get(word)
                if code is not None:
                    known[word] = code
                elif plain := _PLAIN.fullmatch(word):
                    stem, tail = plain.groups()
                    known[word] = self.piece(stem) + self.piece(tail) if tail else self.piece(stem)
                else:
                    other.append(word)
        for word, code in zip(other, self.fresh(other), strict=True):
            known[word] = code
        return list(map(known.__getitem__, words))

    def fresh(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word straight from the tokenizer."""
        for at in range(0, len(words), 20_000):
            for code in self.tokenizer.encode_batch_fast(words[at:at + 20_000], add_special_tokens=False):
                yield array("I", code.ids).tobytes()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, with the closing id, one text at a time to keep memory low."""
        cased = pc.fill_null(pc.match_substring_regex(texts, _CASED), False)
        whole = dict.fromkeys(pc.indices_nonzero(cased).to_pylist())
        for i in whole:
            whole[i] = texts[i].as_py()
        words, codes, starts = split_words(pc.if_else(cased, "", texts) if whole else texts, lower=True)
        ids = self.look_up(words.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        first = np.cumsum(sizes) - sizes
        for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
            if i in whole:
                yield np.append(np.frombuffer(b"".join(self.fresh(re.split(GAP, whole.pop(i)))), np.uint32), np.uint32(CLOSING))
                continue
            used = codes[a:b]
            taken = sizes[used]
            ends = np.cumsum(taken)
            total = int(ends[-1]) if b > a else 0
            # position of every id of every word in ``flat``
            yield np.append(flat[np.repeat(first[used] - ends + taken, taken) + np.arange(total)], np.uint32(CLOSING))


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, kept from task to task."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenise(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` token ids; ``ids`` is null unless asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for whole in batches:
            for batch in text_slices(whole, max_bytes=8_000_000):
                rows = []
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                    ids = ids.astype("<u4")
                    for k, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        rows.append((doc_id, k, start, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32) if with_ids else None))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
        pa.default_memory_pool().release_unused()  # the worker process lives on beside later stages

    return docs.select("doc_id", "text").mapInArrow(run, f"{PIECES}, ids array<int>")


def best_fit(lengths: list[int], capacity: int, groups: Packing | None = None) -> Packing:
    """Put each length, in the given order, where the least room stays free."""
    groups = [list(g) for g in groups or ()]
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # groups by free room
    free = 0  # bit r: some group has room r
    for i, g in enumerate(groups):
        r = capacity - sum(g)
        room[r].append(i)
        free |= 1 << r
    for n in lengths:
        fits = free >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            i = room[r].pop()
            if not room[r]:
                free ^= 1 << r
            groups[i].append(n)
        else:
            r, i = capacity, len(groups)
            groups.append([n])
        room[r - n].append(i)
        free |= 1 << (r - n)
    return groups


def fitness(groups: Packing, capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones: a few nearly empty ones are easier to remove."""
    return -len(groups), sum((sum(g) / capacity) ** 2 for g in groups)


def cross(mother: Packing, father: Packing, capacity: int, draw: random.Random) -> Packing:
    """Father's well-filled sequences, mother's where no piece occurs twice, displaced pieces best-fitted."""
    good = [g for g in father if sum(g) >= capacity - 1 and draw.random() < 0.5]
    need = Counter(n for g in mother for n in g)
    need.subtract(n for g in good for n in g)
    child = list(good)
    for g in sorted(mother, key=sum, reverse=True):
        parts = Counter(g)
        if all(need[n] >= k for n, k in parts.items()):
            child.append(g)
            need.subtract(parts)
    return best_fit(sorted(need.elements(), reverse=True), capacity, child)


def mutate(groups: Packing, capacity: int, draw: random.Random) -> Packing:
    """Dissolve the emptiest sequences and some others and best-fit their pieces."""
    order = sorted(groups, key=sum)
    cut = min(len(order), 2 + len(order) // 50)
    loose = order[:cut] + draw.sample(order[cut:], min(len(order) - cut, cut))
    left = Counter(map(id, loose))
    return best_fit(sorted((n for g in loose for n in g), reverse=True), capacity, [g for g in groups if not left[id(g)]])


def evolve(lengths: list[int], capacity: int, elites: list[Packing], seed: int, size: int = 5, generations: int = 6) -> Packing:
    """Best packing of one island; stops where no packing can have fewer sequences."""
    draw = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    people = list(elites)
    order = sorted(lengths, reverse=True)
    while len(people) < size:
        people.append(best_fit(order, capacity))
        if len(people[-1]) == least:
            return people[-1]
        noise = 0.02 * capacity * len(people)
        order = sorted(lengths, key=lambda n: -n + draw.uniform(0, noise))
    for _ in range(generations):
        people.sort(key=lambda p: fitness(p, capacity), reverse=True)
        if len(people[0]) == least:
            break
        mother, father = draw.sample(people[:max(2, size // 2 + 1)], 2)
        people[-1] = cross(mother, father, capacity, draw)
        people[-2] = mutate(people[0], capacity, draw)
    return max(people, key=lambda p: fitness(p, capacity))


def plan(pieces: DataFrame, capacity: int, islands: int, epochs: int) -> DataFrame:
    """(block, groups) with the best packing of every block, from (block, length)."""
    counts = pieces.groupBy("block", "length").agg(F.count("*").alias("n"))
    state = (counts.groupBy("block").agg(F.collect_list(F.struct("length", "n")).alias("counts"))
             .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
             .withColumn("elites", F.lit(None).cast("array<array<array<int>>>")))

    for epoch in range(epochs):
        def run(batches: Iterator[pa.RecordBatch], epoch: int = epoch) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    lengths = [c["length"] for c in sorted(row["counts"], key=lambda c: c["length"]) for _ in range(c["n"])]
                    best = evolve(lengths, capacity, row["elites"] or [], hash((row["block"], row["island"], epoch)))
                    yield pa.RecordBatch.from_pylist([{**row, "elites": [best]}], schema=batch.schema)

        spread = state.repartition("block", "island").mapInArrow(run, state.schema)
        if epoch + 1 < epochs:
            evolved = materialize(spread)
            came = evolved.select("block", ((F.col("island") + 1) % islands).alias("island"), F.col("elites").alias("came"))
            state = (evolved.join(came, ["block", "island"])
                     .select("block", "counts", "island", F.array_distinct(F.concat("elites", "came")).alias("elites")))
        else:
            state = spread
    return state.groupBy("block").agg(F.min_by(F.get("elites", F.lit(0)), F.struct(F.size(F.get("elites", F.lit(0))), "island")).alias("groups"))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = True, block_pieces: int = 20_000,
         islands: int = 2, epochs: int = 2) -> DataFrame:
    """Pieces of all documents with the sequence and the offset each one gets,
    and their token ids if asked for."""
    stored = materialize(tokenise(docs, tokenizer, capacity, with_ids).withColumn("row", F.monotonically_increasing_id()))
    pieces = stored.drop("ids")  # places are given without token ids, which would fill a task's memory
    blocks = max(1, round(pieces.count() / block_pieces))
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
    packed = plan(pieces, capacity, islands, epochs)

    def place(rows: pa.Table, plans: pa.Table) -> pa.Table:
        """Give the k-th piece of a length the k-th slot of that length."""
        groups = plans.column("groups")[0].as_py()
        slots = np.array([(n, at, start) for at, g in enumerate(groups) for n, start in zip(g, np.cumsum([0, *g[:-1]]).tolist(), strict=True)])
        slots = slots[np.argsort(slots[:, 0], kind="stable")]
        rows = rows.sort_by([(c, "ascending") for c in ("length", "doc_id", "piece")])
        block = plans.column("block")[0].as_py()
        return (rows.drop_columns(["block"]).append_column("sequence_id", pa.array((block << 32) + slots[:, 1]))
                .append_column("offset", pa.array(slots[:, 2])))

    placed = (pieces.groupBy("block").cogroup(packed.groupBy("block"))
              .applyInArrow(place, f"{PIECES}, row long, sequence_id long, offset long"))
    if with_ids:
        placed = placed.join(stored.select("row", "ids"), "row")
    return placed.drop("row")
