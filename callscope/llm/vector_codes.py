"""Compress vectors to short codes: one entry of a small codebook for each of their parts.

The nearest entry is found by Orchard's search.  Every entry keeps a list of
the others, nearest first.  A vector's search walks along the list of the best
entry so far and jumps to the list of any entry that is closer.  It ends where the
list is more than twice the best distance away from its entry, since by the
triangle inequality nothing beyond can be closer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vector components are multiplied by this and rounded down, so that all sums are exact.
SCALE = 4096


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers, cut into ``parts``: an array of vector, part, component."""
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE)
    cut = values.reshape(len(vectors), parts, len(values) // (parts * max(len(vectors), 1)))
    if np.abs(values).max(initial=0) ** 2 * 4 * cut.shape[2] >= 2**63:
        raise ValueError("vector components are too large for exact distances")
    return cut.astype(np.int64)


def nearest_entries(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each vector's nearest entry and the squared distance, by Orchard's search; ties go to the lower index."""
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    best = np.zeros(len(vectors), np.int64)
    distance = ((vectors - entries[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), len(entries)), bool)
    visited[:, 0] = True
    place = np.zeros(len(vectors), np.int64)
    active = np.arange(len(vectors))
    while len(active):
        at = lists[best[active], place[active]]
        # Squared distances: twice the distance is four times the square.
        near = between[best[active], at] <= 4 * distance[active]
        active, at = active[near], at[near]
        place[active] += 1
        new = ~visited[active, at]
        rows, at = active[new], at[new]
        visited[rows, at] = True
        found = ((vectors[rows] - entries[at]) ** 2).sum(axis=1)
        better = (found < distance[rows]) | ((found == distance[rows]) & (at < best[rows]))
        rows, at = rows[better], at[better]
        best[rows], distance[rows], place[rows] = at, found[better], 0
        active = active[place[active] < len(entries)]
    return best, distance


def _sums(codebooks: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum of each component, and number, of the parts assigned to each entry (``component`` is -1 for the number)."""
        entries, width = codebooks[0].shape
        totals = np.zeros((len(codebooks), entries, width + 1), np.int64)
        for batch in batches:
            cut = whole_numbers(batch.column(0), len(codebooks))
            for part, book in enumerate(codebooks if len(cut) else []):
                nearest, _ = nearest_entries(cut[:, part], book)
                order = np.argsort(nearest, kind="stable")
                used, starts, counts = np.unique(nearest[order], return_index=True, return_counts=True)
                if len(used):
                    totals[part, used, :width] += np.add.reduceat(cut[order, part], starts)
                totals[part, used, width] += counts
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])

    return run


def train_codebooks(
    rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, vec_id: str = "vec_id", embedding: str = "embedding"
) -> list[np.ndarray]:
    """A codebook of at most ``entries`` whole-number entries for each of ``parts`` consecutive parts of the vectors.

    Codebooks start from the vectors of the smallest ids.  In each round every
    part goes to its nearest entry, and entries move to the mean of their parts,
    rounded down; unused entries stay.  All usable vectors take part, and must be
    of one length that ``parts`` divides.  Without any the list is empty.
    The driver gets only sums, as many as the codebooks have numbers.
    """
    vectors = rows.where(usable(F.col(embedding))).select(F.col(embedding).alias("vector"), F.col(vec_id).alias("id"))
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        return []
    started = whole_numbers(pa.array([r.vector for r in first]), parts)
    codebooks = [started[:, part] for part in range(parts)]
    for _ in range(rounds):
        sums = vectors.select("vector").mapInArrow(_sums(codebooks), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
        totals = np.zeros((parts, len(first), codebooks[0].shape[1] + 1), np.int64)
        for r in sums.collect():
            totals.ravel()[r.cell] = r.total
        counts = totals[:, :, -1:]
        codebooks = list(np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), np.stack(codebooks)))
    return codebooks


def encode_vectors(rows: DataFrame, codebooks: list[np.ndarray], embedding: str = "embedding") -> DataFrame:
    """``rows`` with ``code``, the entry for each part of the vector, and ``error``, the squared distance to these entries.

    Both are NULL for vectors that are NULL or empty, or hold NULL or non-finite
    numbers.  Columns of these names are replaced.  An empty table gives an empty result.
    """

    @F.arrow_udf("struct<code: array<int>, error: long>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            given = batch.is_valid().to_numpy(zero_copy_only=False)
            cut = whole_numbers(batch.drop_null(), len(codebooks))
            codes, errors = np.zeros((len(batch), len(codebooks)), np.int32), np.zeros(len(batch), np.int64)
            for part, book in enumerate(codebooks if given.any() else []):
                codes[given, part], distances = nearest_entries(cut[:, part], book)
                errors[given] += distances
            ends = pa.array(np.arange(len(batch) + 1) * len(codebooks), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(codes.ravel()), mask=pa.array(~given))
            yield pa.StructArray.from_arrays([lists, pa.array(errors, mask=~given)], ["code", "error"])

    if not codebooks:
        return rows.withColumns({"code": F.lit(None).cast("array<int>"), "error": F.lit(None).cast("long")})
    vector = F.when(usable(F.col(embedding)), F.col(embedding))
    coded = rows.withColumn("code", encode(vector))
    return coded.withColumns({"error": F.col("code.error"), "code": F.col("code.code")})


def decoded_vectors(code: Column, codebooks: list[np.ndarray]) -> Column:
    """The approximate vector that each code stands for; NULL for NULL."""
    entries = F.array(*[F.array(*[F.array(*[F.lit(x / SCALE) for x in entry]) for entry in book.tolist()]) for book in codebooks])
    return F.flatten(F.transform(code, lambda entry, part: entries[part][entry]))
