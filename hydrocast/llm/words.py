"""Words, folds and batches shared by the text operators.

A *word* is a run of characters other than space and the ASCII controls tab to
carriage return.  ``bytes.split`` and ``bytes.lower`` follow exactly that rule
and touch only ASCII, so Python stages work on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of a text, in order; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use``
    refers to it inside a lambda that runs for every array element."""
    return F.transform(F.array(value), use)[0]


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document from the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def map_rows(df: DataFrame, columns: list[str], fn: Callable[..., list[tuple]], schema: str) -> DataFrame:
    """Apply ``fn(*column lists) -> rows`` to Arrow batches of ``columns``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = fn(*(batch.column(i).to_pylist() for i in range(len(columns))))
            fields = list(zip(*rows, strict=True)) or [()] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(fields, arrow, strict=True)], schema=arrow)

    return df.select(*columns).mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive slices whose texts take about ``max_bytes``, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct words, number of each word in reading order, words up to each
    text's start, with the total last).  Null texts have no words."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = lists.flatten().dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    blank = pc.index(coded.dictionary, "").as_py()  # white space at either end of a text leaves an empty word
    if blank >= 0:
        real = codes != blank
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return coded.dictionary, codes, starts
