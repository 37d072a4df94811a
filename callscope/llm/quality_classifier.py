"""Score documents by two classifiers that teach each other (co-training).

One classifier sees the text, the other what is known about the page: its
language, source and length.  Over several rounds each one labels the
documents it is sure about for the other, among all documents.  Held-out labels
then calibrate both and weigh them against each other.

Both are ridge regressions on the two classes.  Their coefficients follow from sums
over the documents, so a round is one pass of Spark over the corpus, and the driver
gets matrices whose size doesn't depend on it.  Only labelled documents are
sampled, by default up to 10,000.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.staging import keeps_underscored

# Buckets into which words, and languages and sources, are hashed.
WORD_BUCKETS, PAGE_BUCKETS = 512, 64
# Kinds of characters whose share counts: capitals, digits, and groups of signs.
SIGNS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>", "!?", ",.;:", "\n"]
# Documents whose features are held at a time.
ROWS = 1000
# Labelled documents of each class that are needed at least.
LEAST_LABELS = 8
# Columns that scoring adds.
SCORES = ["text_score", "page_score", "quality_score", "kept"]


class QualityModel(NamedTuple):
    """Weights of both views (the constant last), and of their logits and the constant in the combined score."""

    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray


def _buckets(values: pa.Array, buckets: int) -> np.ndarray:
    """A bucket for each string, by its hash."""
    coded = values.dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(v or "") for v in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return (hashes % np.uint64(buckets)).astype(np.int64)[coded.indices.to_numpy()]


def views(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words, and features of text and page, of each document; the last feature is always 1."""
    texts = texts.fill_null("")
    size = len(texts)
    split = pc.ascii_split_whitespace(texts)
    owner, words = pc.list_parent_indices(split).to_numpy(), split.flatten()
    real = pc.not_equal(words, "")
    owner, words = owner[real.to_numpy(zero_copy_only=False)], words.filter(real)
    counts = np.bincount(owner, minlength=size)
    per_word = 1 / np.maximum(counts, 1)[:, None]
    hashed = np.bincount(owner * WORD_BUCKETS + _buckets(words, WORD_BUCKETS), minlength=size * WORD_BUCKETS).reshape(size, WORD_BUCKETS)
    characters = pc.utf8_length(texts).to_numpy()
    letters = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    shares = []
    for signs in SIGNS:
        seen = np.concatenate([[0], np.cumsum(np.isin(letters, np.frombuffer(signs.encode(), np.uint8)))])
        shares.append(np.diff(seen[np.concatenate([[0], ends])]) / np.maximum(characters, 1))
    filled = (hashed > 0).sum(axis=1) * per_word[:, 0]
    content = np.column_stack([np.log1p(counts), filled, characters * per_word[:, 0] / 10, *shares, hashed * per_word, np.ones(size)])
    page = np.zeros((size, PAGE_BUCKETS))
    for name, column in (("lang", langs), ("source", sources)):
        named = pc.binary_join_element_wise(name, column.fill_null("\0"), "=")
        np.add.at(page, (np.arange(size), _buckets(named, PAGE_BUCKETS)), 1)
    length = np.log1p(characters) / 10
    return counts, content.astype(np.float32), np.column_stack([page, length, length**2, np.ones(size)]).astype(np.float32)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Ridge logistic regression by Newton's method on standardized columns; the constant comes last."""
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale = np.where(scale > 1e-9, scale, np.inf)
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    penalty = np.full(z.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(z.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        curve = (z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(curve, z.T @ (y - p) - penalty * weights)
        weights += step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    weights[:-1] /= scale
    weights[-1] -= mean @ weights[:-1]
    return weights


def sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """What a regression of ``y`` on features ``x`` needs: products of the features, and of features and ``y``."""
    return np.column_stack([x.T @ x, x.T @ y.astype(x.dtype)]).astype(np.float64)


def fit_ridge(total: np.ndarray) -> np.ndarray:
    """Regression from :func:`sums`, the constant last; the fewer rows for a feature, the stronger the penalty."""
    products, aims = total[:, :-1], total[:, -1]
    rows = products[-1, -1]
    mean = products[-1] / rows
    spread = products[:-1, :-1] / rows - np.outer(mean[:-1], mean[:-1])
    variance = np.maximum(np.diag(spread), 0)
    penalty = np.where(variance > 1e-12, variance * len(total) / rows, 1.0)
    weights = np.linalg.solve(spread + np.diag(penalty), aims[:-1] / rows - mean[:-1] * aims[-1] / rows)
    return np.append(weights, aims[-1] / rows - mean[:-1] @ weights)


def calibrated(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``weights`` scaled so that features times weights are the logit of class 1 on rows not trained on."""
    slope, constant = fit_logistic((x @ weights)[:, None], y)
    weights = weights * slope
    weights[-1] += constant
    return weights


def _lessons(models: list[np.ndarray], sure: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums for each view over the documents of which the other view is sure."""
        totals = [np.zeros((len(m), len(m) + 1)) for m in models]
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                counts, *both = views(*batch.slice(start, ROWS).columns)
                logits = [x @ m for x, m in zip(both, models)]
                for total, x, logit in zip(totals, both, logits[::-1]):
                    chosen = (np.abs(logit) >= np.log(sure / (1 - sure))) & (counts > 0)
                    total += sums(x[chosen], np.sign(logit[chosen]))
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array([t.ravel() for t in totals])], ["view", "total"])

    return run


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of several tasks added up."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for view, total in zip(batch["view"].to_pylist(), batch["total"]):
            totals[view] = totals.get(view, 0) + total.values.to_numpy()
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.list_(pa.float64()))], ["view", "total"])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    rounds: int = 2,
    sure: float = 0.97,
    needs_labels: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    label: str = "quality",
) -> QualityModel | None:
    """Co-train on a sample of labelled documents, drawn by a hash of the id, and on all others.

    A view is sure of a document if its probability, calibrated on every fourth labelled
    document, is at least ``sure`` for either class.  These held-out documents also
    fit the combined score and are never trained on.  Fails if the labels hold fewer
    than eight documents of a class; with ``needs_labels=False`` there is no model then (``None``).
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col("doc_id").alias("_labelled")).agg(F.max(label).alias("_label"))
    plain = ["text", "lang", "source"]
    given = docs.select(F.col(doc_id).alias("_id"), *[F.col(c).cast("string").alias(name) for c, name in zip((text, lang, source), plain)])
    ids = given.select("_id").distinct().join(known, F.col("_id") == F.col("_labelled"))
    chosen = F.broadcast(ids.orderBy(F.xxhash64("_id"), "_id").limit(max_labelled).select("_id", "_label"))
    kind = "_id string, _label double, counts long, content array<float>, page array<float>"

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                counts, content, page = views(*part.columns[2:])
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(counts), pa.array(list(content)), pa.array(list(page))], names)

    names = [c.split()[0] for c in kind.split(", ")]
    labelled = given.join(chosen, "_id").select(F.col("_id").cast("string"), F.col("_label").cast("double"), *plain)
    rows = labelled.mapInArrow(featured, kind).where("counts > 0").toArrow().sort_by("_id").combine_chunks()
    y = (rows["_label"].to_numpy() > 0).astype(float)
    if min(y.sum(), (1 - y).sum()) < LEAST_LABELS:
        if needs_labels:
            raise ValueError(f"at least {LEAST_LABELS} labelled documents of each class are needed")
        return None
    held = np.fromiter((xxhash.xxh3_64_intdigest(i) % 4 == 3 for i in rows["_id"].to_pylist()), bool, len(y))
    both = [pc.list_flatten(rows[c]).to_numpy().reshape(len(y), -1) for c in ("content", "page")]
    taught = [sums(x[~held], 2 * y[~held] - 1) for x in both]
    fitted = lambda totals: [calibrated(fit_ridge(t), x[held], y[held]) for t, x in zip(totals, both)]
    models = fitted(taught)
    for _ in range(rounds):
        others = given.join(chosen, "_id", "left_anti").select(*plain)
        lessons = others.mapInArrow(_lessons(models, sure), "view long, total array<double>")
        # Added up in a few tasks, so that the driver gets two matrices of each view, however many tasks there were.
        for tasks in (64, 2):
            lessons = lessons.repartition(tasks).mapInArrow(_united, "view long, total array<double>")
        found = lessons.toArrow()
        totals = [t.copy() for t in taught]
        for view, total in zip(found["view"].to_pylist(), found["total"]):
            totals[view] += total.values.to_numpy().reshape(totals[view].shape)
        models = fitted(totals)
    logits = np.column_stack([x[held] @ m for x, m in zip(both, models)])
    return QualityModel(*models, fit_logistic(logits, y[held]))


@keeps_underscored
def score_documents(
    docs: DataFrame, model: QualityModel | None, keep_from: float = 0.5, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """``docs`` with ``text_score, page_score, quality_score, kept``; columns of these names are replaced.

    Scores are probabilities of good quality.  Texts that are NULL or without
    words score 0 and are not kept.  Without a model scores are NULL and all
    other documents are kept.  NULL languages and sources count as unknown.
    """
    new = SCORES
    plain = docs.select(*[c for c in docs.columns if c.lower() not in new])
    if model is None:
        blank = {c: F.lit(None).cast("double") for c in new[:3]}
        return plain.withColumns(blank | {"kept": F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")})
    sigmoid = lambda x: 1 / (1 + F.exp(-x))

    @F.arrow_udf("struct<words: long, text: double, page: double>")
    def logits(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch[0]), ROWS):
                counts, content, page = views(*(column[start : start + ROWS] for column in batch))
                by_view = [pa.array((x @ w).astype(np.float64)) for x, w in ((content, model.text), (page, model.page))]
                yield pa.StructArray.from_arrays([pa.array(counts), *by_view], ["words", "text", "page"])

    judged = plain.withColumn("_logits", logits(F.col(text), F.col(lang).cast("string"), F.col(source).cast("string")))
    by_text, by_page, constant = map(float, model.combined)
    total = F.col("_logits.text") * by_text + F.col("_logits.page") * by_page + constant
    spoken = F.col("_logits.words") > 0
    return judged.select(
        *plain.columns,
        sigmoid(F.col("_logits.text")).alias("text_score"),
        sigmoid(F.col("_logits.page")).alias("page_score"),
        F.when(spoken, sigmoid(total)).otherwise(0.0).alias("quality_score"),
        (spoken & (sigmoid(total) >= keep_from)).alias("kept"),
    )


def good_documents(docs: DataFrame, model: QualityModel | None, **options) -> DataFrame:
    """The rows of ``docs`` that the classifiers accept, all columns unchanged."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in SCORES}
    kept = score_documents(docs.withColumnsRenamed(own), model, **options).where("kept")
    return kept.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])
