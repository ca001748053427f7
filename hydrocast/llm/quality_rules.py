"""Rule-based quality filter whose rules are learned from labelled documents.

Fixed checks reject very short and very repetitive texts.  The rest is judged
by a decision list: sequential covering grows one conjunction of thresholds at
a time on two thirds of the labelled documents, prunes it on the other third,
removes what it covers and continues.  The list becomes one ordered CASE
expression over text statistics, so judging a corpus is a plain projection.

Null text counts as empty and fails the length check.  Documents without a
label, or with contradicting labels, take no part in learning; without usable
labels the list is empty and only the fixed checks apply.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrocast.llm.words import GAP, bind, word_array
from hydrocast.session import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_words(words: Column) -> Column:
    """Words lying in a three-word window that occurs twice or more in the text.

    Windows are sorted by hash; equal neighbours are repeats.  Their start
    positions, in order, then cover up to three new words each.
    """
    def spread(starts: Column) -> Column:
        covered = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeats(windows: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        hit = F.filter(windows, lambda w, i: same(F.get(windows, i - 1), w) | same(F.get(windows, i + 1), w))
        return bind(F.array_sort(F.transform(hit, lambda w: w["i"])), spread)

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long"))
                .otherwise(bind(ordered, repeats)))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(bind(hashes, count))


def text_statistics(text: Column) -> Column:
    """Struct of counts that describe a text; every field is a long."""
    t = F.coalesce(text, F.lit(""))
    without = lambda chars: F.length(t) - F.length(F.translate(t, chars, ""))
    lines = F.filter(F.split(t, "\n"), lambda line: F.length(F.regexp_replace(line, GAP, "")) > 0)
    fields = {
        "word_chars": F.length(t) - without(" \t\n\x0b\f\r"),
        "n_symbols": without(SYMBOLS),
        "n_dup_lines": bind(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))),
        "n_capitals": F.length(F.regexp_replace(t, r"[^\p{Lu}]+", "")),
        "n_stops": without(".,;:!?"),
    }
    counts = bind(word_array(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                       repeated_words(w).alias("n_repeat_words")))
    return bind(counts, lambda c: F.struct(c["n_words"].alias("n_words"), c["n_repeat_words"].alias("n_repeat_words"),
                                           *(v.cast("long").alias(k) for k, v in fields.items())))


def base_failed(stats: Column) -> Column:
    """Fewer than MIN_WORDS words, or over half of them repeated."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]))


def features(stats: Column) -> dict[str, Column]:
    """Size-independent measures that rules may put thresholds on."""
    words, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["word_chars"], F.lit(1))
    return {
        "symbols_per_word": stats["n_symbols"] / words,
        "chars_per_word": stats["word_chars"] / words,
        "capital_share": stats["n_capitals"] / chars,
        "stops_per_word": stats["n_stops"] / words,
        "repeated_share": stats["n_repeat_words"] / words,
        "duplicate_lines_per_word": stats["n_dup_lines"] / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def holds(rule: Rule, values: dict[str, Column]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column(values)
    return out


def learn_rejections(labelled: DataFrame, max_rules: int = 6, max_conditions: int = 3, thresholds: int = 24,
                     min_precision: float = 0.9) -> list[Rule]:
    """Ordered rules that find label 0 in ``labelled`` (stats, label, grow).

    Each step needs only counts of either label per feature and threshold
    interval: a few hundred rows, whatever the number of documents.
    """
    names = list(features(F.col("stats")))
    rows = materialize(labelled.select("label", "grow", *(v.alias(k) for k, v in features(F.col("stats")).items())))
    steps = [i / thresholds for i in range(1, thresholds)]
    cuts = rows.groupBy("label").agg(*(F.percentile_approx(n, steps, 1000).alias(n) for n in names)).collect()
    edges = {n: sorted({x for r in cuts for x in r[n] or ()}) for n in names}
    values = {n: F.col(n) for n in names}

    def interval(name: str) -> Column:
        """How many cut points of the feature lie below its value."""
        return F.size(F.filter(F.lit(edges[name]) if edges[name] else F.array().cast("array<double>"), lambda e: e < F.col(name)))

    def tally(left: DataFrame) -> dict[str, list[tuple[int, int, int]]]:
        slots = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), interval(n).alias("slot")) for n in names)))
        counts = (left.select("label", slots.alias("s")).groupBy("s.name", "s.slot")
                  .agg(F.sum(1 - F.col("label")).alias("bad"), F.sum("label").alias("good")).collect())
        return {n: sorted((r["slot"], r["bad"], r["good"]) for r in counts if r["name"] == n) for n in names}

    def best(counts: dict[str, list[tuple[int, int, int]]]) -> tuple[float, Condition | None]:
        """Condition with the highest information gain for label 0."""
        top: tuple[float, Condition | None] = (0.0, None)
        for name, slots in counts.items():
            bad, good = sum(s[1] for s in slots), sum(s[2] for s in slots)
            if not bad:
                continue
            before = log2(bad / (bad + good))
            for k, edge in enumerate(edges[name]):
                low = [sum(s[i] for s in slots if s[0] <= k) for i in (1, 2)]
                for above, (b, g) in ((False, low), (True, (bad - low[0], good - low[1]))):
                    gain = b * (log2(b / (b + g)) - before) if b else 0.0
                    if gain > top[0] + 1e-9:
                        top = gain, Condition(name, above, edge)
        return top

    rules: list[Rule] = []
    left = rows
    for _ in range(max_rules):
        rule: Rule = ()
        while len(rule) < max_conditions:
            _, condition = best(tally(left.where(F.col("grow") & holds(rule, values))))
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        # prune: keep the prefix of conditions with the best margin on unseen rows
        prefixes = [rule[:n] for n in range(1, len(rule) + 1)]
        seen = left.where(~F.col("grow")).agg(*(F.count(F.when(holds(p, values) & (F.col("label") == y), 1)).alias(f"n{i}_{y}")
                                                for i, p in enumerate(prefixes) for y in (0, 1))).first()
        worth = [(seen[f"n{i}_0"] - seen[f"n{i}_1"]) / max(1, seen[f"n{i}_0"] + seen[f"n{i}_1"]) for i in range(len(prefixes))]
        at = worth.index(max(worth))
        bad, good = seen[f"n{at}_0"], seen[f"n{at}_1"]
        if (bad + 1) / (bad + good + 2) < min_precision and (good or not bad):
            break
        rules.append(prefixes[at])
        left = left.where(~holds(prefixes[at], values))
    return rules


def verdict(rules: list[Rule], stats: Column) -> Column:
    """False by the first check or rule that matches, else true."""
    out = F.when(base_failed(stats), False)
    for rule in rules:
        out = out.when(holds(rule, features(stats)), False)
    return out.otherwise(True)


def labelled_statistics(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Join (doc_id, stats) with the one quality label of each document."""
    agreed = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
              .where(F.col("label") == F.col("other")).select("doc_id", F.col("label").cast("int").alias("label")))
    return (stats.where(~base_failed(F.col("stats"))).join(agreed, "doc_id")
            .select("stats", "label", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 0).alias("grow")))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, stats, failed, kept) of every document, read once: the
    statistics are stored, learned from and judged."""
    stats = materialize(docs.select("doc_id", text_statistics(F.col("text")).alias("stats")))
    rules = learn_rejections(labelled_statistics(stats, labels))
    return stats.select("doc_id", "stats", base_failed(F.col("stats")).alias("failed"),
                        verdict(rules, F.col("stats")).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    stats = docs.select("doc_id", text_statistics(F.col("text")).alias("stats"))
    rules = learn_rejections(labelled_statistics(stats, labels))
    return docs.where(bind(text_statistics(F.col("text")), lambda s: verdict(rules, s)))
