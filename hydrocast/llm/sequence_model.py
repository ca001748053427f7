"""Hidden Markov language model of whole texts.

Latent states emit the words of a text and one end mark.  Every word that
occurs ``least`` times has its own emission probability in each state, so the
vocabulary grows with the corpus; rarer words share one symbol per state and
are told apart by their smoothed frequency, so the model is a proper
distribution over texts of any words.  ``vocabulary`` only bounds memory: a
task takes about 250 bytes a word, and beyond it the most frequent words count.

Training first fits a start on blocks of a bounded set of documents, then runs
Baum-Welch over every training document: tasks add up expected counts over
blocks of ``BLOCK`` tokens, Spark sums them, and the next round starts from
the sums.  Scoring runs the scaled forward recursion over each whole text
without blocks, so a score is the exact log10 probability.

Word counts of the whole corpus stay a distributed table.  Tasks hold the
``counted`` most frequent words; the rest are looked up by a join.

Null and empty texts consist of the end mark alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrocast.llm.words import split_words, text_slices
from hydrocast.session import materialize

BLOCK = 128
END = ""  # no word is empty


def encode(texts: pa.Array, look_up: Callable[[list[str]], np.ndarray], end: int) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """(distinct words, their symbols, the symbols of each text with the end mark)."""
    words, codes, starts = split_words(texts, lower=True)
    symbols = np.asarray(look_up(words.to_pylist()), np.int64)
    flat = np.insert(symbols[codes], starts[1:], end)
    ends = starts[1:] + np.arange(1, len(starts))
    return words, symbols, np.split(flat, ends[:-1]) if len(ends) else []


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, end marks included; stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                words, codes, _ = split_words(batch.column(0), lower=True)
                n = np.bincount(codes, minlength=len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([words.cast(pa.string()), pa.array([END])]),
                                                  pa.array(np.append(n, batch.num_rows))], names=["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return materialize(counts.where(F.col("n") > 0))


def frequent_words(counts: DataFrame, most: int, least: int = 1) -> tuple[list[str], list[int]]:
    """Words and counts of at most ``most`` words that occur ``least`` times, most frequent first.

    The number of words per count tells where to cut, so only the words taken
    leave the executors.  Words that tie at the cut stay out.
    """
    counts = counts.where(F.col("n") >= least)
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).limit(most + 1).toArrow()
    held = np.cumsum(sizes.column("count").to_numpy())
    fit = int(np.searchsorted(held, most, side="right"))
    if not fit:
        return [], []
    top = counts.where(F.col("n") >= sizes.column("n")[fit - 1].as_py()).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return top.column("word").to_pylist(), top.column("n").to_pylist()


RARE = pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64())]))


def rare_words(text: str, known: dict[str, int]) -> list[dict]:
    """Words without an entry in ``known`` and how often each occurs, the end mark included."""
    words, codes, _ = split_words(pa.array([text], pa.string()), lower=True)
    found = zip([*words.to_pylist(), END], [*np.bincount(codes, minlength=len(words)).tolist(), 1], strict=True)
    return [{"word": w, "times": n} for w, n in found if n and w not in known]


@dataclass(frozen=True)
class Model:
    """start, move and emit hold probabilities; emit has a row per symbol, the last for all other words."""

    words: list[str]
    start: np.ndarray
    follow: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def forward(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each symbol sequence by the scaled recursion."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    sizes = np.array([len(sequences[i]) for i in order])
    flat = np.concatenate([sequences[i] for i in order])
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # sequences longer than t
    total = np.zeros(len(order))
    state = np.tile(model.start, (len(order), 1))
    for t, n in enumerate(active.tolist()):
        state = (state[:n] @ model.move if t else state) * model.emit[flat[first[:n] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def expected_counts(model: Model, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, block starts, moves and emissions (Baum-Welch E-step)."""
    states, symbols = len(model.start), len(model.emit)
    start, follow, move, emit = np.zeros(states), np.zeros(states), np.zeros((states, states)), np.zeros((states, symbols))
    blocks = [(s[i:i + BLOCK], i == 0) for s in sequences for i in range(0, len(s), BLOCK)]
    blocks.sort(key=lambda b: -len(b[0]))
    for at in range(0, len(blocks), 2048):
        part = blocks[at:at + 2048]
        sizes = np.array([len(b) for b, _ in part])
        head = np.array([h for _, h in part])
        steps = int(sizes[0])
        grid = np.zeros((steps, len(part)), np.int64)
        for i, (b, _) in enumerate(part):
            grid[:len(b), i] = b
        seen = np.searchsorted(-sizes, -np.arange(steps), side="left")
        alpha = np.zeros((steps, len(part), states), np.float32)
        scales = np.ones((steps, len(part), 1), np.float32)
        near = model.emit.astype(np.float32)
        moves = model.move.astype(np.float32)
        now = np.where(head[:, None], model.start, model.follow).astype(np.float32)
        for t in range(steps):
            n = seen[t]
            now = (now[:n] @ moves if t else now) * near[grid[t, :n]]
            scales[t, :n, 0] = now.sum(1)
            now = now / scales[t, :n]
            alpha[t, :n] = now
        beta = np.ones((len(part), states), np.float32)
        for t in range(steps - 1, -1, -1):
            n = seen[t]
            if t:
                back = near[grid[t, :n]] * beta[:n] / scales[t, :n]
                move += alpha[t - 1, :n].T @ back
            alpha[t, :n] *= beta[:n]  # now the posterior of the states
            if t:
                beta[:n] = back @ moves.T
        start += alpha[0, head].sum(0)
        follow += alpha[0, ~head].sum(0)
        for t_from in range(0, steps, 32):
            inside = np.arange(t_from, min(steps, t_from + 32))[:, None] < sizes[None, :]
            ids, weight = grid[t_from:t_from + 32][inside], alpha[t_from:t_from + 32][inside]
            for s in range(states):
                emit[s] += np.bincount(ids, weight[:, s], symbols)
    return start, follow, move * model.move, emit.T


def refit(model: Model, counts: tuple[np.ndarray, ...], frequency: np.ndarray, prior: float = 20.0) -> Model:
    """New probabilities from expected counts; ``prior`` pseudo-words follow the overall frequency."""
    start, follow, move, emit = counts
    share = lambda x: (x + 0.1) / (x + 0.1).sum(-1, keepdims=True)
    emit = emit + prior * frequency[:, None]
    return replace(model, start=share(start), follow=share(follow), move=share(move), emit=emit / emit.sum(0))


def symbol_lists(texts: pa.Array, words: dict[str, int]) -> list[np.ndarray]:
    other = len(words)
    return encode(texts, lambda found: [words.get(w, other) for w in found], words.get(END, other))[2]


def first_guess(words: list[str], frequency: np.ndarray, texts: list[str], states: int, rounds: int = 8) -> Model:
    """Start from texts that earlier states explain worst, then fit those texts."""
    symbols = len(frequency)
    mixed = lambda s: 0.7 * np.bincount(s, minlength=symbols) / len(s) + 0.3 * frequency
    sequences = symbol_lists(pa.array(texts, pa.string()), {w: i for i, w in enumerate(words)})
    long = [s for s in sequences if len(s) >= 50] or sequences or [np.array([0])]
    emit = [frequency]
    worst = np.full(len(long), np.inf)
    for _ in range(states - 1):
        worst = np.minimum(worst, [-np.log(emit[-1][s]).mean() for s in long])
        emit.append(mixed(long[int(np.argmax(worst))]))
    move = np.full((states, states), 0.3 / max(1, states - 1))
    np.fill_diagonal(move, 0.7)
    even = np.full(states, 1 / states)
    model = Model(words, even, even, move / move.sum(1, keepdims=True), np.array(emit).T)
    for _ in range(rounds if sequences else 0):
        model = refit(model, expected_counts(model, sequences), frequency)
    return model


def text_blocks(docs: DataFrame, share: float, chars: int) -> DataFrame:
    """One block of at most ``chars`` characters, from anywhere in the text, of about a ``share`` of the documents."""
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("start")), F.lit(1_000_000)) < 1_000_000 * share)
    spare = F.greatest(F.length("text") - chars, F.lit(0))
    at = F.pmod(F.xxhash64("doc_id", F.lit("block")), spare + 1).cast("int")
    return chosen.where("text is not null").select(F.substr("text", at + 1, F.lit(chars)).alias("text"))


def train(docs: DataFrame, counts: DataFrame, states: int = 6, least: int = 20, vocabulary: int = 200_000, rounds: int = 2,
          start_documents: int = 1500, start_chars: int = 10_000) -> Model:
    """Fit on every document; blocks of ``start_documents`` texts only give the first guess."""
    words, own = frequent_words(counts, vocabulary, least)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequency = np.append(np.array(own, float), max(1.0, total - sum(own)))
    frequency /= frequency.sum()
    texts = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    few = text_blocks(docs, min(1.0, start_documents / texts), start_chars).limit(2 * start_documents).collect()
    model = first_guess(words, frequency, [r["text"] for r in few], states)
    spark, symbols = docs.sparkSession, len(frequency)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            now = shared.value
            number = {w: i for i, w in enumerate(now.words)}
            sums = None
            for batch in batches:
                for part in text_slices(batch):
                    part = expected_counts(now, symbol_lists(part.column(0), number))
                    sums = part if sums is None else tuple(a + b for a, b in zip(sums, part, strict=True))
            if sums is not None:
                rows = np.vstack([sums[0][None], sums[1][None], sums[2], sums[3]])
                used = np.flatnonzero(rows.any(1))
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32())] + [pa.array(rows[used, s]) for s in range(states)],
                                                 names=["row"] + [f"s{s}" for s in range(states)])

        schema = "row int, " + ", ".join(f"s{s} double" for s in range(states))
        summed = docs.select("text").mapInArrow(run, schema).groupBy("row").agg(*(F.sum(f"s{s}").alias(f"s{s}") for s in range(states))).toArrow()
        rows = np.zeros((2 + states + symbols, states))
        if summed.num_rows:
            rows[summed.column("row").to_numpy()] = np.stack([summed.column(f"s{s}").to_numpy() for s in range(states)], 1)
            model = refit(model, (rows[0], rows[1], rows[2:2 + states], rows[2 + states:]), frequency)
        shared.unpersist()
    return model


def score(docs: DataFrame, model: Model, counts: DataFrame, counted: int = 300_000) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    base_score gives each word its smoothed frequency (n + 1) / (N + V + 1).
    """
    spark = docs.sparkSession
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = int(size[0]), int(size[1])
    top, times = frequent_words(counts, max(counted, len(model.words)))
    own = sum(times[:len(model.words)])
    others = total - own + distinct - len(model.words) + 1  # smoothed mass of words without an emission of their own
    shared = spark.sparkContext.broadcast((model, {w: (i, n) for i, (w, n) in enumerate(zip(top, times, strict=True))}))
    complete = distinct <= len(top)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value
        last = len(model.emit) - 1
        weight = np.log10(np.append([n for _, n in table.values()], 0) + 1.0)
        number = {w: i for w, (i, _) in table.items()}
        unseen = len(number)
        for whole in batches:
            for batch in text_slices(whole):
                words, symbols, sequences = encode(batch.column(1), lambda found: [number.get(w, unseen) for w in found], number.get(END, unseen))
                sizes = np.fromiter(map(len, sequences), np.int64)
                flat, first = np.concatenate(sequences), np.cumsum(sizes) - sizes
                total = lambda values: np.add.reduceat(values, first)
                missing, other, logs = flat == unseen, flat >= last, weight[flat]
                chain = forward(model, np.split(np.minimum(flat, last), first[1:])) / np.log(10)
                rare = [None] * len(sizes)
                if not complete:
                    rare = [rare_words(t, number) if m else None for t, m in zip(batch.column(1).to_pylist(), total(missing).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), pa.array(sizes), pa.array(total((~missing).astype(np.int64))), pa.array(total(logs)),
                     pa.array(total(logs * other)), pa.array(total(other.astype(np.int64))), pa.array(chain), pa.array(rare, RARE)],
                    names=["doc_id", "n_tokens", "known", "logs", "other_logs", "n_other", "chain", "rare"])

    schema = ("doc_id long, n_tokens long, known long, logs double, other_logs double, n_other long, "
              "chain double, rare array<struct<word:string,times:long>>")
    parts = docs.select("doc_id", "text").mapInArrow(run, schema)
    if not complete:
        # equal lists of rare words share a key; each copy is looked up, and the mean is one list's sum
        parts = materialize(parts.withColumn("key", F.when(F.size("rare") > 0, F.unhex(F.md5(F.to_json("rare"))))))
        left = parts.where(F.size("rare") > 0).select("key", F.posexplode("rare").alias("at", "r"))
        found = (left.select("key", "at", "r.word", "r.times").join(counts, "word", "left").groupBy("key")
                 .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("k"),
                      F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("l"),
                      F.count(F.when(F.col("at") == 0, 1)).alias("copies")))
        extra = found.select("key", F.coalesce(F.col("k") / F.col("copies"), F.lit(0)).cast("long").alias("more"),
                             F.coalesce(F.col("l") / F.col("copies"), F.lit(0.0)).alias("more_logs"))
        parts = parts.drop("rare").join(extra, "key", "left").fillna({"more": 0, "more_logs": 0.0})
    else:
        parts = parts.withColumns({"more": F.lit(0), "more_logs": F.lit(0.0)})
    c = F.col
    return parts.select(
        "doc_id", "n_tokens", (c("known") + c("more")).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (c("logs") + c("more_logs") - c("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (c("chain") + c("other_logs") + c("more_logs") - c("n_other") * float(np.log10(others))).alias("score"))
