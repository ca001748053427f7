"""Language identification in two steps: family first, then language.

A linear support vector machine per language family picks the family; within
it, one machine per pair of languages votes.  Features are hashed runs of one
to three bytes of the lower-cased words, weighted by frequency, over the whole
text.  The machines learn from at most ``per_language`` documents of each
language, taken in hash order.

Null texts and texts without a letter are ``und`` with score 0.  A text of a
language that was not learned gets the nearest learned one.  Without labelled
text every document is ``und``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.llm.words import map_rows
from hydrocast.operators.joins import bounded_broadcast
from hydrocast.session import materialize

SIZE = 4096
# ISO 639-1 codes by family; a language not listed forms a family of its own.
FAMILIES = {
    "romance": "ca es fr gl it la oc pt ro".split(),
    "germanic": "af da de en is lb nl no sv".split(),
    "slavic": "be bg cs hr mk pl ru sk sl sr uk".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tr uz".split(),
    "indo-aryan": "bn gu hi mr ne pa ur".split(),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
_LETTER = re.compile(r"[^\W\d_]")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def gram_hashes(text: str) -> np.ndarray:
    """Slot of every byte run of length one to three."""
    b = np.frombuffer((" " + _NOT_LETTERS.sub(" ", text.lower()).strip() + " ").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    two = b[:-1] * np.uint32(0x9E3779B1) + b[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] * np.uint32(0xC2B2AE3D) + b[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([b, two >> np.uint32(20), (three ^ three >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(20)])


def vector(text: str) -> np.ndarray:
    """Square roots of the slot shares, of unit length."""
    counts = np.bincount(gram_hashes(text), minlength=SIZE)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def fit_margin(x: np.ndarray, side: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Linear machine with squared hinge loss by accelerated gradient descent;
    each side weighs the same.  The last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    w = seen = np.zeros(x.shape[1])
    rate = 1 / (4 + penalty)  # rows have squared length 2
    for k in range(steps):
        slack = np.maximum(0, 1 - side * (x @ seen))
        ahead = seen + rate * (2 * x.T @ (share * side * slack) - penalty * seen)
        w, seen = ahead, ahead + k / (k + 3) * (ahead - w)
    return w


@dataclass
class Model:
    """Families with their machines, and languages with their pair machines."""

    families: list[str]
    members: dict[str, list[str]]
    weights: np.ndarray  # a column per machine
    pairs: dict[str, list[tuple[int, int, int]]]  # family -> (column, first, second)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.families or not _LETTER.search(text):
            return "und", 0.0
        x = vector(text)
        margins = x @ self.weights[:-1] + self.weights[-1]
        of = margins[:len(self.families)]
        best = int(np.argmax(of))
        family = self.families[best]
        sure = 1 / (1 + np.exp(-3 * of[best])) if len(self.families) > 1 else 1.0
        languages = self.members[family]
        votes = np.zeros(len(languages))
        for column, a, b in self.pairs[family]:
            p = 1 / (1 + np.exp(-3 * margins[column]))
            votes += np.bincount([a, b], [p, 1 - p], len(languages))
        top = int(np.argmax(votes))
        return languages[top], float(sure * (votes[top] / (len(languages) - 1) if len(languages) > 1 else 1.0))


SPARE = 4  # rows considered for each one wanted, since some have no letters or repeat


def train(texts: list[np.ndarray], langs: list[str]) -> Model:
    known = sorted(set(langs))
    members: dict[str, list[str]] = {}
    for lang in known:
        members.setdefault(_FAMILY.get(lang.lower().split("-")[0], lang), []).append(lang)
    if not known:
        return Model([], {}, np.zeros((SIZE + 1, 0)), {})
    x, y = np.array(texts, np.float32), np.array(langs)
    families = sorted(members)
    columns = [fit_margin(x, np.where(np.isin(y, members[f]), 1.0, -1.0)) for f in families]
    pairs: dict[str, list[tuple[int, int, int]]] = {f: [] for f in families}
    for f in families:
        for a, b in combinations(range(len(members[f])), 2):
            rows = np.isin(y, [members[f][a], members[f][b]])
            pairs[f].append((len(columns), a, b))
            columns.append(fit_margin(x[rows], np.where(y[rows] == members[f][a], 1.0, -1.0)))
    return Model(families, members, np.array(columns).T, pairs)


def learn(labelled: DataFrame, per_language: int = 600, max_languages: int = 40) -> Model:
    """Fit on (doc_id, text, lang); reads at most per_language * max_languages rows' features.

    Of each language the rows with the smallest hashes are taken.  Its number of
    rows tells how small these are about, so only a few times as many are sorted."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = F.xxhash64(F.col("doc_id"), F.lit("language"))
    sizes = materialize(labelled.where("lang is not null").groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    sizes = bounded_broadcast(sizes, sizes)  # the filter below must come before rows meet by language
    small = F.col("o") / 2.0**63 <= 2.0 * SPARE * per_language / F.col("n") - 1  # hashes lie evenly from -2^63 to 2^63
    chosen = (usable.select("doc_id", "lang", order.alias("o")).join(sizes, "lang").where(small)
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("o")))
              .where(F.col("place") <= per_language).orderBy("place", "lang").limit(per_language * max_languages)
              .select("doc_id", "lang"))
    rows = (map_rows(usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi"), ["doc_id", "text", "lang"],
                     lambda ids, texts, langs: [(i, vector(t).tobytes(), g) for i, t, g in zip(ids, texts, langs, strict=True)],
                     "doc_id long, x binary, lang string").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["lang"], r["x"]))
    return train([np.frombuffer(r["x"], np.float32) for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(docs, ["doc_id", "text"],
                    lambda ids, texts: [(i, *shared.value.predict(t)) for i, t in zip(ids, texts, strict=True)],
                    "doc_id long, lang_pred string, score double")


def training_rows(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.where(~held_out).select("doc_id", "text", "lang")
