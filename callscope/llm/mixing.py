"""Mix the documents of several sources to target shares of the training words.

Each source gets a word target from its weight.  Whole epochs over a source
come first; what remains of its target is drawn without replacement by
Efraimidis-Spirakis sampling: every document gets an exponential key divided
by its quality weight, documents are taken in key order, and a running sum of
their words stops at the budget.  Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.staging import keeps_underscored, saved, word_count

# Characters that prose rarely holds and broken markup often does.
SYMBOLS = "#*$%&|<>!"
# Rows that share one slice of the key range, on average.  A slice is the unit
# that one task sorts, so a source of any size is spread over many tasks.
SLICE_ROWS = 4096


def prose_weight(text: Column) -> Column:
    """Quality weight in (0, 1]: 1 for text without symbols, less the more symbols it has."""
    length = F.length(text)
    symbols = length - F.length(F.translate(text, SYMBOLS, ""))
    return F.when(length > 0, 1.0 / (1.0 + 50.0 * symbols / length)).otherwise(F.lit(1.0))


def sampling_key(weight: Column, *identity: Column, seed: int = 17) -> Column:
    """Exponential key ``-ln(u) / weight``; ``u`` in (0, 1] comes from a hash, so reruns agree."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + 1) / F.lit(float(2**53))
    return -F.log(u) / weight


def weight_levels(sized: DataFrame) -> DataFrame:
    """``source, levels``: how many rows of a source have about each weight, in steps of a quarter of its binary logarithm."""
    level = F.round(F.log2("weight") * 4)
    counts = sized.groupBy("source", level.alias("_level")).agg(F.count(F.lit(1)).alias("_rows"))
    pairs = F.struct(F.pow(F.lit(2.0), F.col("_level") / 4).alias("weight"), F.col("_rows").alias("rows"))
    return counts.groupBy("source").agg(F.array_sort(F.collect_list(pairs)).alias("levels"))


def expected_rank(key: Column, levels: Column, rows: Column) -> Column:
    """Share of a source's rows expected to have a smaller key; it never falls as the key grows."""
    below = lambda total, level: total + level["rows"] * (1 - F.exp(-key * level["weight"]))
    return F.aggregate(levels, F.lit(0.0), below) / rows


def source_targets(
    sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: int = 2
) -> DataFrame:
    """Per source: ``source, source_size, source_rows, target``.

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``max_epochs`` times the
    source's words and the excess goes to the others by weight.  With sources
    ordered by words per weight, the level at which the rest is shared out is
    the largest one reached while the sources before it stand at their caps,
    so no loop is needed.  The windows run over one row per source.
    """
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows")
    )
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = ((F.row_number().over(in_order) - 1) % len(weights)).cast("int")
    return (
        totals.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("_cap", F.col("source_size") * float(max_epochs))
        .withColumn("_room", F.col("_cap") / F.col("_w"))
        .withColumn("_all", F.sum("source_size").over(everything) * share)
        .withColumn(
            "_level",
            (F.col("_all") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(onward),
        )
        .withColumn("_level", F.max("_level").over(everything))
        .select(
            "source",
            "source_size",
            "source_rows",
            F.least("_cap", F.col("_level") * F.col("_w")).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: int = 2,
    quality: Column | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``doc_id, size, source_size, target, taken, source, epochs,
    sampling_key``, one row per input row.  ``taken`` is ``epochs`` times the
    size, plus the size again for documents drawn for the rest of the target;
    the document at which the budget ends gives only the words still missing,
    so a source's taken words equal its target rounded down.  NULL and empty
    texts have size 0 and give nothing; NULL is a source of its own; an empty
    table gives an empty result.  Repeated rows share a key and are drawn one
    after the other.

    A source is never sorted in one task: the key range is cut into slices of
    about ``SLICE_ROWS`` rows, whatever their weights, slices are summed first, and each is sorted by
    itself with the sum of the earlier slices carried in.
    """
    quality = prose_weight(F.col(text)) if quality is None else quality
    weight = F.greatest(F.coalesce(quality, F.lit(1.0)), F.lit(1e-3))
    sized = saved(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            weight.alias("weight"),
            sampling_key(weight, F.col(doc_id)).alias("sampling_key"),
        ),
        "mix-sizes",
    )
    targets = source_targets(sized, weights, share, max_epochs).select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        "source_rows",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(F.lit(0))
        .alias("epochs"),
    )
    levels = weight_levels(sized).withColumnRenamed("source", "_levels_of")
    known = targets.join(levels, F.col("_source").eqNullSafe(F.col("_levels_of")))
    rank = expected_rank(F.col("sampling_key"), F.col("levels"), F.col("source_rows"))
    sliced = (
        sized.join(known, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_slice", F.floor(rank * F.ceil(F.col("source_rows") / SLICE_ROWS)))
        .drop("_source", "_levels_of", "levels", "weight")
    )
    slices = sliced.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("source").alias("_source"),
        F.col("_slice").alias("_number"),
        F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_carried"),
    )
    in_slice = (
        Window.partitionBy("source", "_slice")
        .orderBy("sampling_key", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rest = F.floor(F.col("target")) - F.col("epochs") * F.col("source_size")
    reached = F.col("_carried") + F.coalesce(F.sum("size").over(in_slice), F.lit(0))
    drawn = F.greatest(F.lit(0), F.least(F.col("size"), rest - reached))
    return sliced.join(
        slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_number"))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + drawn).cast("long").alias("taken"),
        "source",
        "epochs",
        "sampling_key",
    )


@keeps_underscored
def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, columns unchanged.

    A document of which the mix takes only a part counts as taken if that is
    at least half of it.  Documents without words are kept once, since they
    cost no budget.  Rows that repeat an id, or have none, are taken equally often.
    """
    size, words = F.sum("size"), F.sum("taken")
    taken = (
        mix_sources(docs, doc_id=doc_id, **options)
        .groupBy(F.col("doc_id").alias("_mixed_id"))
        .agg(F.when(size == 0, 1).otherwise(F.round(words / size)).cast("int").alias("_copies"))
    )
    return (
        docs.join(taken.where("_copies > 0"), F.col(doc_id).eqNullSafe(F.col("_mixed_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )
