"""Quality scores learned from preference pairs.

Documents labelled good are preferred to those labelled bad.  A Bradley-Terry
model gives each document a strength that is linear in its features and makes
the preferred one of a pair win with probability ``sigmoid(difference)``; the
logistic loss on feature differences fits the weights.  The strength at the
quantile of the share of bad documents is the threshold and maps to score 0.5.

Every labelled document takes part, in a pair with each document of the other
label.  The pairs are never listed: the loss depends on strengths only, so the
documents of a label are summed by strength in ``BINS`` narrow steps, and the
steps are compared.
Null texts count as empty and are scored like any other.  With one label only,
every document gets that label's score; without labels, 0.5.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hydrocast.llm.words import map_rows
from hydrocast.operators.quantiles import exact_quantiles

WIDTH = 136  # features of a text
BINS = 256


def describe(text: str | None) -> np.ndarray:
    """Shares of the ASCII characters, and measures of length, case and repetition."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    total = max(1, len(raw))
    words = raw.split()
    n = max(1, len(words))
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    return np.concatenate([np.sqrt(counts[:128] / total), [
        counts[128:].sum() / total, capitals / max(1, capitals + small), np.log1p(len(words)) / 10, len(raw) / n / 20,
        len(set(words)) / n, len(set(zip(words, words[1:], strict=False))) / n,
        sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n, 1.0 if not words else 0.0]]).astype(np.float32)


@dataclass
class Model:
    weights: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    threshold: float
    slope: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.center) / self.spread, -8, 8) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.strength(x) - self.threshold), -30, 30)))


def _total(blocks: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``measure(features, labels)`` over all blocks of documents."""
    def add(total: np.ndarray, block: Row) -> np.ndarray:
        x = np.frombuffer(block["x"], np.float32).reshape(-1, WIDTH).astype(float)
        return total + measure(x, np.frombuffer(block["label"], np.uint8).astype(int))

    return blocks.rdd.treeAggregate(np.zeros(shape), add, np.add)


def _by_group(group: np.ndarray, groups: int, values: np.ndarray) -> np.ndarray:
    """Count and sum of the rows of ``values`` in each group."""
    sums = np.zeros((groups, values.shape[1] + 1))
    np.add.at(sums, group, np.column_stack([np.ones(len(values)), values]))
    return sums


def _uphill(sums: np.ndarray) -> np.ndarray:
    """Gradient of the mean log-likelihood of all pairs.  ``sums`` has, per label
    and step of strength, the count and the sums of strength and features."""
    n, strength, x = sums[..., 0], sums[..., 1] / np.maximum(sums[..., 0], 1), sums[..., 2:]
    lost = 1 / (1 + np.exp(np.clip(strength[1][:, None] - strength[0], -30, 30)))  # good (rows) against bad
    return ((lost @ n[0]) @ x[1] - (n[1] @ lost) @ x[0]) / (n[0].sum() * n[1].sum())


def train(blocks: DataFrame, steps: int = 20, penalty: float = 1e-3) -> Model:
    """Fit on blocks of feature rows and labels, in accelerated steps that are
    scaled by the spread of feature differences."""
    moments = _total(blocks, lambda x, y: _by_group(y, 2, np.hstack([x, x * x])), (2, 2 * WIDTH + 1))
    n = moments[:, 0]
    if not n.all():
        level = float(np.sign(n[1] - n[0]))
        return Model(np.zeros(WIDTH), np.zeros(WIDTH), np.ones(WIDTH), -level, 3.0)
    center, square = np.split(moments[:, 1:].sum(0) / n.sum(), 2)
    spread = np.sqrt(np.maximum(square - center ** 2, 0)) + 1e-2
    center, spread = center.round(9), spread.round(9)  # the same whatever the order of summing

    def scaled(x: np.ndarray) -> np.ndarray:
        return np.clip((x - center) / spread, -8, 8)

    def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        one = np.column_stack([np.ones(len(x)), scaled(x)])
        return np.stack([one[y == k].T @ one[y == k] for k in (0, 1)])

    square = _total(blocks, products, (2, WIDTH + 1, WIDTH + 1))
    bad, good = square / n[:, None, None]
    both = np.outer(good[0, 1:], bad[0, 1:])
    scale = 0.25 * (good[1:, 1:] + bad[1:, 1:] - both - both.T) + penalty * np.eye(WIDTH)
    every = square.sum(0) / n.sum()
    mean, cov = every[0, 1:], every[1:, 1:] - np.outer(every[0, 1:], every[0, 1:])

    w = seen = np.zeros(WIDTH)
    for k in range(steps):
        middle, width = mean @ seen, max(1e-9, 12 * np.sqrt(max(0.0, seen @ cov @ seen)))

        def steps_of_strength(x: np.ndarray, y: np.ndarray, seen=seen, middle=middle, width=width) -> np.ndarray:
            z = scaled(x)
            strength = z @ seen
            step = np.clip(((strength - middle) / width + 0.5) * BINS, 0, BINS - 1).astype(int)
            return _by_group(y * BINS + step, 2 * BINS, np.column_stack([strength, z]))

        sums = _total(blocks, steps_of_strength, (2 * BINS, WIDTH + 2)).reshape(2, BINS, WIDTH + 2)
        ahead = (seen + np.linalg.solve(scale, _uphill(sums) - penalty * seen)).round(9)
        w, seen = ahead, ahead + k / (k + 3) * (ahead - w)
    model = Model(w, center, spread, 0.0, 4 / max(1e-6, float(np.sqrt(max(0.0, w @ cov @ w)))))
    strengths = map_rows(blocks, ["x"], lambda xs: [(0, s) for x in xs for s in model.strength(
        np.frombuffer(x, np.float32).reshape(-1, WIDTH)).tolist()], "part int, strength double")
    model.threshold = float(exact_quantiles(strengths, ["part"], "strength", {"cut": n[0] / n.sum()}).first()["cut"])
    return model


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on all documents of ``docs`` that have exactly one distinct quality label."""
    agreed = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("other")).where(F.col("label") == F.col("other")))
    # features are smaller than texts, so they are what is joined
    described = map_rows(docs, ["doc_id", "text"], lambda ids, texts: [(i, describe(t).tobytes()) for i, t in zip(ids, texts, strict=True)],
                         "doc_id long, x binary")
    blocks = map_rows(described.join(agreed, "doc_id"), ["x", "label"],
                      lambda xs, labels: [(b"".join(xs), bytes(labels))] if xs else [], "x binary, label binary").persist(StorageLevel.DISK_ONLY)
    try:
        return train(blocks)
    finally:
        blocks.unpersist()


def rate(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(docs, ["doc_id", "text"],
                    lambda ids, texts: list(zip(ids, shared.value.score(np.array([describe(t) for t in texts])).tolist(), strict=True)) if ids else [],
                    "doc_id long, score double")
