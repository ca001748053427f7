"""Find licence notices and full licence texts in documents.

A text is normalised to lower-case words, across line ends.  Runs of
neighbouring words are compared with each notice and licence text by the Dice
coefficient of their sets of word pairs.  The run compared is the one where
shared pairs most outweigh others: with a gain of 2 - d for a shared pair and
a loss of d for another one, only a run that gains d for each pair of the
notice can reach a coefficient of d.  Of runs that overlap, the best stays.

Texts without any of the words or pairs that such a run must have are not
compared.  Null and empty texts have no notices.  Ties go to the notice named
first in the alphabet.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrocast.llm.words import bind

# Customary notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Use of this source code is governed by the BSD 2-Clause License.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# Short forms of names that notices also use.
SHORT_NOTICES = {
    "Apache-2.0": "Released under the Apache 2.0 license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "GPL-2.0": "Released under the GPL v2 license.",
    "GPL-3.0": "Released under the GPL v3 license.",
    "LGPL-3.0": "Released under the LGPL v3 license.",
}

TEXTS = Path(__file__).with_name("license_texts")
_GAP = r"[^\p{L}\p{N}]+"
_LONG = 40  # pairs from which single words, not pairs, tell whether a text is worth comparing


def templates() -> list[tuple[str, str]]:
    """(licence, text) of all notices, SPDX tags and full licence texts."""
    # a tag with a name of one word drops its first word: the other words alone would come near enough
    tags = ((name, f"{'SPDX-' if '-' in name else ''}License-Identifier: {name}") for name in NOTICES)
    return sorted([*NOTICES.items(), *SHORT_NOTICES.items(), *tags, *((p.stem, p.read_text("utf-8")) for p in TEXTS.glob("*.txt"))])


def _placed_words(text: Column) -> Column:
    """Words of the normalised text with the number of their line."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda t, i: F.transform(
        F.filter(F.split(F.lower(t), _GAP), lambda w: w != ""), lambda w: F.struct(w.alias("w"), (i + 1).alias("line")))))


def _pairs(words: Column) -> Column:
    """Hashes of neighbouring words."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda a, i: F.xxhash64(a["w"], F.get(words, i + 1)["w"]))


def _needed(words: list[str], min_dice: float) -> set[str]:
    """Patterns of which every run that is near enough to the words has one."""
    pairs = set(zip(words, words[1:], strict=False))
    spare = len(pairs) - math.ceil(min_dice * len(pairs) / (2 - min_dice) - 1e-9)  # pairs that the run can lack
    if len(pairs) < _LONG:
        longest = sorted(pairs, key=lambda p: (-len(p[0]) - len(p[1]), p))
        return {re.escape(a) + _GAP + re.escape(b) for a, b in longest[:spare + 1]}
    chosen: set[str] = set()
    left = set(pairs)
    while len(pairs) - len(left) <= spare:
        uses = Counter(w for p in left for w in set(p))
        word = max(uses, key=lambda w: (min(len(w), 7), uses[w], w))
        chosen.add(word)
        left = {p for p in left if word not in p}
    return {re.escape(w) for w in chosen}


def _runs(pairs: list[int], min_dice: float) -> str:
    """SQL for the runs (a, b) of column ``pairs`` that can be near enough."""
    d, need = f"{min_dice}D", f"{min_dice * len(set(pairs)) - 1e-6}D"
    known = ",".join(f"{p}L" for p in sorted(set(pairs)))
    hits = f"filter(transform(pairs, (p, i) -> if(p in ({known}), i, -1)), i -> i >= 0)"
    closed = f"if(s.best >= {need}, concat(s.runs, array(named_struct('a', s.a, 'b', s.b))), s.runs)"
    carried = f"(s.total - {d} * (h - s.last - 1))"
    # a run that is good enough ends where the notice begins anew or little more of it follows
    anew = f"({carried} <= 0 or s.best >= {need} and (get(pairs, h) = {pairs[0]}L or {carried} < s.best - {need} / 2))"
    gain = f"(2 - {d})"
    return f"""aggregate({hits},
        named_struct('a', 0, 'b', 0, 'last', -1, 'total', 0D, 'best', 0D, 'runs', cast(array() as array<struct<a:int,b:int>>)),
        (s, h) -> if({anew},
            named_struct('a', h, 'b', h, 'last', h, 'total', {gain}, 'best', {gain}, 'runs', {closed}),
            named_struct('a', s.a, 'b', if({carried} + {gain} > s.best, h, s.b), 'last', h, 'total', {carried} + {gain},
                         'best', greatest(s.best, {carried} + {gain}), 'runs', s.runs)),
        s -> {closed})"""


def license_matches(docs: DataFrame, notices: dict[str, str] | None = None, min_dice: float = 0.8) -> DataFrame:
    """(doc_id, matches) for every document; a match is (license, dice, line)
    with the line it starts on, and once more with line 0 if it is the whole text."""
    named = docs.sparkSession.createDataFrame(templates() if notices is None else sorted(notices.items()), "license string, notice string")
    known = [(r["license"], [w["w"] for w in r["words"]], r["pairs"]) for r in named.select("license", _placed_words(F.col("notice")).alias("words"))
             .select("license", "words", _pairs(F.col("words")).alias("pairs")).collect() if r["pairs"]]
    kind = "array<struct<license:string,dice:double,line:int>>"
    if not known:
        return docs.select("doc_id", F.lit(None).cast(kind).alias("matches"))
    needed = "|".join(sorted(set().union(*(_needed(words, min_dice) for _, words, _ in known))))
    text = F.coalesce(F.col("text"), F.lit(""))
    worth = F.lower(text).rlike(rf"(?:^|[^\p{{L}}\p{{N}}])(?:{needed})(?:$|[^\p{{L}}\p{{N}}])")
    words = docs.select("doc_id", F.when(worth, text).alias("text")).select(
        "doc_id", _placed_words(F.coalesce("text", F.lit(""))).alias("words"))
    paired = words.select("doc_id", "words", _pairs(F.col("words")).alias("pairs"))

    def scored(name: str, pairs: list[int]) -> Column:
        own = F.split(F.lit(" ".join(map(str, sorted(set(pairs))))), " ").cast("array<bigint>")
        return F.transform(F.expr(_runs(pairs, min_dice)), lambda r: bind(
            F.array_distinct(F.slice(F.col("pairs"), r["a"] + 1, r["b"] - r["a"] + 1)), lambda p: F.struct(
                F.lit(name).alias("license"), (2.0 * F.size(F.array_intersect(p, own)) / (F.size(p) + len(set(pairs)))).alias("dice"),
                r["a"].alias("a"), r["b"].alias("b"))))

    found = paired.select("doc_id", "words", F.when(F.size("pairs") > 0, F.filter(
        F.concat(*(scored(name, pairs) for name, _, pairs in known)), lambda m: m["dice"] >= min_dice)).alias("found"))
    better = lambda o, m: (o["dice"] > m["dice"]) | (o["dice"] == m["dice"]) & (
        (o["license"] < m["license"]) | (o["license"] == m["license"]) & (o["a"] < m["a"]))
    best = F.filter("found", lambda m: ~F.exists("found", lambda o: (o["a"] <= m["b"]) & (m["a"] <= o["b"]) & better(o, m)))
    at = lambda m, line: F.struct(m["license"].alias("license"), m["dice"].alias("dice"), line.cast("int").alias("line"))
    matches = bind(best, lambda b: F.concat(
        F.transform(F.filter(b, lambda m: (m["a"] == 0) & (m["b"] == F.size("words") - 2)), lambda m: at(m, F.lit(0))),
        F.transform(b, lambda m: at(m, F.get("words", m["a"])["line"]))))
    return found.select("doc_id", F.coalesce(matches, F.array().cast(kind)).alias("matches"))


def license_summary(docs: DataFrame, **options: object) -> DataFrame:
    """Per document: its best notice (null if none), that score, the line it
    starts on, and the number of lines on which any notice starts."""
    top = lambda m: F.array_sort(m, lambda a, b: F.when(a["dice"] > b["dice"], -1).when(a["dice"] < b["dice"], 1)
                                 .when(a["license"] < b["license"], -1).when(a["license"] > b["license"], 1)
                                 .otherwise(a["line"] - b["line"]))
    best = F.get(top(F.col("matches")), F.lit(0))
    return license_matches(docs, **options).select(
        "doc_id", F.coalesce(F.size(F.array_distinct(F.filter(F.transform("matches", lambda m: m["line"]), lambda n: n > 0))), F.lit(0)).cast("long").alias("n_notices"),
        best["license"].alias("license"), best["dice"].alias("dice"), best["line"].alias("line"))
