"""Filter documents by quality rules whose thresholds follow each language and source.

Fixed rules catch documents that are too short or repeat themselves.  The other
measures are compared with what is usual for the document's language and
source: a quantile sketch per group tells how the group's lowest documents are
spread, and a document fails if it lies far above them.  The low quantiles hold
as long as a quarter of the group is sound; a group that is worse than that is
held to the thresholds of its language and of all documents, which no group may
exceed.  Sketches merge, and the fewer documents a group has, the closer its
thresholds stay to those of its language, and these to those of all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.staging import saved
from callscope.llm.word_windows import window_hashes, words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

# Measures with adaptive thresholds, each with the distance above the lower
# quartile that is always allowed (shares of characters, and of lines).
SLACK = {"symbol_share": 0.05, "shout_share": 0.2, "dup_line_share": 0.5}
# Quantiles whose distance tells the spread, and how many times that distance is
# allowed above the second one as well.
LOWEST, LOWER, SPREAD = 0.05, 0.25, 9.0
# Documents with which a group's own thresholds count as much as the wider ones.
HALF_OWN = 200

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(tokens: list[bytes], size: int = 8) -> int:
    """Words inside runs of ``size`` words that occur at least twice, the first occurrence included."""
    _, place, count = np.unique(window_hashes(tokens, size), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[place] > 1)
    covered = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + size, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def measure(text: str | None) -> tuple:
    """The counts and shares that the rules look at, in the order of the result of ``measured``."""
    text = text or ""
    tokens, letters = words(text), Counter(text)
    chars = len(text) - sum(letters[c] for c in SPACES)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = len(lines) - len(set(lines))
    symbols = sum(letters[c] for c in SYMBOLS)
    shouted = letters["!"] + sum(n for c, n in letters.items() if c.isupper())
    return (
        *(len(tokens), chars, symbols, repeated, repeated_words(tokens)),
        *(symbols / max(chars, 1), shouted / max(chars, 1), repeated / max(len(lines), 1)),
    )


def measured(docs: DataFrame, doc_id: str, text: str, lang: str, source: str) -> DataFrame:
    """``doc_id, lang, source`` with the counts and shares of every text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([measure(t) for t in batch["text"]], columns=[*_COUNTS, *SLACK])
            yield pd.concat([batch.drop(columns="text").reset_index(drop=True), found], axis=1)

    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text")
    )
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("text").schema]
    return rows.mapInPandas(run, ", ".join([*kinds, *(f"{c} long" for c in _COUNTS), *(f"{c} double" for c in SLACK)]))


def _limits(name: str) -> Column:
    """The thresholds that the group's own documents give, and the weight of these, as a struct."""
    limits = []
    for measure_name, slack in SLACK.items():
        lowest, lower = (F.kll_sketch_get_quantile_double(measure_name, F.lit(q)) for q in (LOWEST, LOWER))
        limits.append((lower + SPREAD * (lower - lowest) + slack).alias(measure_name))
    return F.struct(*limits, (F.col("rows") / (F.col("rows") + HALF_OWN)).alias("weight")).alias(name)


def _blended(measure_name: str) -> Column:
    """The threshold of all documents, lowered towards that of the language and then of the group."""
    limit = F.col("all")[measure_name]
    for name in ("wider", "own"):
        limit = limit - F.greatest(limit - F.col(name)[measure_name], F.lit(0.0)) * F.col(name)["weight"]
    return limit.alias(measure_name)


def thresholds(rows: DataFrame) -> DataFrame:
    """``lang, source, limits``: the highest value of each measure that passes in the group."""
    own = rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"), *[F.kll_sketch_agg_double(c).alias(c) for c in SLACK]
    )
    merged = [F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(c).alias(c) for c in SLACK]]
    by_lang = own.groupBy(F.col("lang").alias("_lang")).agg(*merged)
    everything = own.agg(*merged)
    return (
        own.select("lang", "source", _limits("own"))
        .join(by_lang.select("_lang", _limits("wider")), F.col("lang").eqNullSafe(F.col("_lang")))
        .withColumn("all", everything.select(_limits("all")).scalar())
        .select("lang", "source", F.struct(*map(_blended, SLACK)).alias("limits"))
    )


def quality_verdicts(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Measures and verdict for every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, failed_rules``.  ``base_failed`` tells
    whether the text has under ``min_words`` words or more than
    ``max_repeat_percent`` percent of them in repeated runs of eight words;
    ``failed_rules`` names the measures above the group's threshold.

    NULL and empty texts have no words and fail.  NULL languages and sources
    form groups of their own.  Repeated rows get the same verdict; an empty
    table gives an empty result.
    """
    rows = saved(measured(docs, doc_id, text, lang, source), "measures")
    limits = thresholds(rows).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limits")
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    failed = F.array_compact(F.array(*[F.when(F.col(c) > F.col("limits")[c], F.lit(c)) for c in SLACK]))
    return (
        rows.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("base_failed", base_failed)
        .withColumn("failed_rules", failed)
        .select(
            "doc_id",
            *_COUNTS,
            "base_failed",
            (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
            "failed_rules",
        )
    )
