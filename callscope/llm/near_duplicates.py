"""Group near-duplicate texts by fast similarity sketches of their word shingles.

A fast similarity sketch has a fixed number of bins.  In each round every
shingle is hashed to one bin, and a bin keeps the smallest value of the first
round that reaches it; later rounds place each shingle in one given bin, so
that every bin is filled even for a text with one shingle.  Two texts agree in
a bin with probability equal to their Jaccard similarity, and unlike with
one-permutation hashing the estimate is concentrated for small sets too.

Bins are cut into bands.  Texts that share a band are compared on their full
shingle sets, and the links found that way form the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.staging import keeps_underscored, saved
from callscope.llm.word_windows import ODD, mixed, window_hashes, words
from callscope.operators.graph import connected_components

# 32 bands of 5 bins: a pair at similarity 0.8 is missed with probability 3e-6.
BANDS, ROWS = 32, 5
# Distinct texts that are compared in one task at most; larger groups are cut into blocks.
BLOCK = 400


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles of ``text``, A-Z in lower case.

    A text with fewer words has one shingle, its whole sequence of words; one without words has none.
    """
    tokens = [word.lower() for word in words(text)]
    return np.unique(window_hashes(tokens, max(1, min(size, len(tokens)))))


def sketch(shingles: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of hashes: ``bins`` values, all filled."""
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    per_pass = max(1, min(bins, math.ceil(1.5 * bins / len(shingles))))
    for first in range(0, bins, per_pass):
        rounds = np.arange(first, min(first + per_pass, bins), dtype=np.uint64)[:, None]
        placed = mixed(shingles[None, :] + rounds * ODD[0])
        place = ((placed >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        value = (rounds << np.uint64(32)) | (placed & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, place.ravel().astype(np.int64), value.ravel())
        if out.max() >> np.uint64(32) < bins:
            return out
    for i in np.flatnonzero(out >> np.uint64(32) >= bins):  # the rounds in which bin i gets every shingle
        low = mixed(shingles + np.array([bins + i], np.uint64) * ODD[0]) & np.uint64(0xFFFFFFFF)
        out[i] = (np.uint64(bins + i) << np.uint64(32)) | low.min()
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a sketch."""
    rows = values.reshape(BANDS, ROWS)
    return mixed((mixed(rows) * ODD[:ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _fingerprints(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, size)
                whole = xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                rows.append((len(shingles), whole, band_keys(sketch(shingles)) if len(shingles) else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_digest", "bands"]).assign(doc_id=batch["doc_id"].to_numpy())

    return run


def _links(size: int, percent: int):
    """Links within one block, or between the texts of two blocks, as a forest: enough to connect all that are linked."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        ids, blocks = group["doc_id"].to_numpy(), group["block"].to_numpy()
        two_blocks = blocks.min() != blocks.max()
        bands = np.stack(group["bands"].to_list())
        sets = [set(shingle_set(text, size).tolist()) for text in group["text"]]
        root = list(range(len(ids)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        links = []
        for i in range(len(ids) - 1):
            shared = (bands[i + 1 :] == bands[i]).any(axis=1)
            if two_blocks:
                shared &= blocks[i + 1 :] != blocks[i]
            for j in np.flatnonzero(shared) + i + 1:
                a, b = find(i), find(j)
                small, large = sorted((len(sets[i]), len(sets[j])))
                if a == b or 100 * small < percent * large:
                    continue
                common = len(sets[i] & sets[j])
                if 100 * common >= percent * (small + large - common):
                    root[max(a, b)] = min(a, b)
                    links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    return run


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row:
    ``component_id`` is the smallest id reachable over links, and the document
    with that id is the one to keep.  NULL texts and texts without words have
    no shingles and are linked with nothing.  Rows that repeat an id count as
    one document.  An empty table gives an empty result.

    Texts with equal sets are one member from the first shuffle on, however
    many there are.  Members that share a band are gathered into clusters, so
    that each text travels to its comparison once; clusters of more than
    ``BLOCK`` members are cut into blocks that are compared two at a time.  A
    comparison returns only the links needed to connect its texts, never all pairs.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = saved(
        texts.mapInPandas(
            _fingerprints(shingle_words), "n_shingles long, set_digest binary, bands array<long>, doc_id long"
        ),
        "sketches",
    )
    members = saved(
        prints.where("set_digest IS NOT NULL")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("member"), F.min("bands").alias("bands")),
        "members",
    )
    banded = members.select("member", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("member").alias("first"), F.max("member").alias("last")).where("first <> last")
    near = banded.join(shared, "band").where("member <> first").select(F.col("member").alias("src"), F.col("first").alias("dst"))
    clusters = connected_components(near.distinct()).withColumnRenamed("component", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = (
        clusters.join(sizes, "cluster")
        .join(members.select(F.col("member").alias("number"), "bands"), "number")
        .withColumn("block", F.pmod(F.xxhash64("number"), F.col("blocks")))
    )
    # A block meets itself and every other block once.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    compared = (
        texts.join(placed, F.col("doc_id") == F.col("number"))
        .select("doc_id", "text", "bands", "cluster", "block", other)
        .groupBy("cluster", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
        .applyInPandas(_links(shingle_words, percent), "src long, dst long")
    )
    groups = connected_components(compared).select(F.col("number").alias("member"), "component")
    named = members.join(groups, "member", "left").select(
        F.col("set_digest").alias("_digest"), F.coalesce("component", "member").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return prints.join(named, F.col("set_digest") == F.col("_digest"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


@keeps_underscored
def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, columns unchanged.

    Rows that repeat an id are one document and stay or go together.
    """
    dropped = near_duplicates(docs, doc_id=doc_id, **options).where("NOT kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col(doc_id) == F.col("_dropped"), "left_anti")
