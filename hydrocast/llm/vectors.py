"""Embedding vectors as whole numbers, shared by search and clustering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 2**18  # components from here on could bring a score or distance beyond a long


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, x) with ``x`` = floor(scale * component), one row per usable
    vector.  Rows without an id or a vector take no part, nor do vectors with a
    component that is null, not finite or at least ``LARGEST`` in size."""
    def usable(c: Column) -> Column:
        return F.coalesce(F.abs(c) < LARGEST, F.lit(False))  # NaN counts as larger than any number

    kept = vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", usable))
    return kept.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("int")).alias("x"))


def matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of numbers; missing components at the end are 0."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(lists), width)
    rows = np.zeros((len(lists), width), values.dtype)
    starts = np.cumsum(sizes) - sizes
    rows[np.repeat(np.arange(len(lists)), sizes), np.arange(values.size) - np.repeat(starts, sizes)] = values
    return rows
