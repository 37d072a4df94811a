"""Call-graph analyses over the calls of the "90" report period.

Both algorithms are iterative DataFrame jobs: each round is a join of the
edge table with the current vertex values and an aggregation per vertex.
The vertex table is stored in the shared checkpoint folder every round,
which keeps the plan short and lets a lost executor cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.periods import DEFAULT_AS_OF
from callscope.operators.filters import period_calls
from callscope.session import scratch_path
from callscope.sources.fs import remove_own_path


def call_edges(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Directed, weighted edges ``src -> dst`` of the "90" period (rows per pair)."""
    return (
        period_calls(messages, as_of, 3)
        .where(F.col("bNumber").isNotNull())
        .groupBy(F.col("aNumber").alias("src"), F.col("bNumber").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def stored(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` written below the shared checkpoint folder and read again, and its path.

    Each round reads the previous round's table more than once, so without a
    cut the plan would double with every round.  A stored table also survives
    lost executors, and its caller can delete it once the next one is written.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def connected_components(edges: DataFrame) -> DataFrame:
    """``number, component``: each vertex labelled with the smallest vertex of its component.

    ``edges`` has ``src, dst`` of any orderable type; direction is ignored and
    a self-loop only makes a vertex.  In every round each vertex takes the
    smallest label among its neighbours', offers it to the vertex it was
    labelled with before as well, and then jumps to its label's label.  Since
    whole trees of labels merge at once, the number of rounds grows with the
    logarithm of the number of vertices, also on long paths in random order.
    All minima are partial aggregations, so a vertex with a huge
    neighbourhood is combined before the shuffle.  Rounds stop when no label
    changes; only the last round's table is left in the checkpoint folder.
    """
    spark = edges.sparkSession
    pairs = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    both_ways = pairs.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
    undirected, edges_path = stored(both_ways.select("e.*").distinct(), "edges")
    vertices = undirected.select(F.col("src").alias("number")).distinct()
    labels, path = stored(vertices.select("number", F.col("number").alias("component")), "labels")
    moved = True
    while moved:
        offers = undirected.join(labels, F.col("src") == F.col("number")).groupBy(F.col("dst").alias("_to")).agg(
            F.min("component").alias("_offer")
        )
        best = F.least("component", "_offer")
        taken = labels.join(offers, F.col("number") == F.col("_to"), "left").select("number", "component", best.alias("_best"))
        hooked = (
            taken.select("number", "_best", F.col("component").alias("_before"))
            .union(taken.select("component", "_best", F.lit(None)))
            .groupBy("number")
            .agg(F.min("_best").alias("_best"), F.max("_before").alias("_before"))
        )
        above = hooked.select(F.col("number").alias("_parent"), F.col("_best").alias("_top"))
        jumped = hooked.join(above, F.col("_best") == F.col("_parent")).select("number", F.col("_top").alias("component"), "_before")
        labels, new_path = stored(jumped, "labels")
        moved = bool(labels.where("component <> _before").take(1))
        labels = labels.drop("_before")
        remove_own_path(spark, path)
        path = new_path
    remove_own_path(spark, edges_path)
    return labels


def call_graph_components(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Communities of numbers linked by calls in the "90" period."""
    return connected_components(call_edges(messages, as_of))


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_rounds: int = 1000) -> DataFrame:
    """``number, score``: the stationary random-surfer rank of a weighted directed graph.

    ``edges`` has ``src, dst, w``.  Each round moves every vertex's score
    along its out-edges in proportion to weight, spreads the score of
    vertices without out-edges evenly, and adds ``(1 - damping) / N``.
    Iteration stops when no vertex's score changes by ``tol`` times the mean
    score ``1 / N`` or more, so results are equally exact on graphs of every
    size; it fails if that isn't reached in ``max_rounds``.  One aggregation
    per round yields both that change and the next round's dangling mass.
    The tables of earlier rounds are deleted.
    """
    spark = edges.sparkSession
    out_weight = edges.groupBy(F.col("src").alias("_from")).agg(F.sum("w").alias("_W"))
    links, links_path = stored(
        edges.join(out_weight, F.col("src") == F.col("_from")).select("src", "dst", (F.col("w") / F.col("_W")).alias("p")), "links"
    )
    vertices = edges.select(F.col("src").alias("number")).union(edges.select("dst")).distinct()
    first = vertices.join(out_weight, F.col("number") == F.col("_from"), "left").select(
        "number", F.col("_from").isNotNull().alias("has_out")
    )
    scores, path = stored(first, "scores")
    n, n_dangling = scores.agg(F.count(F.lit(1)), F.count_if(~F.col("has_out"))).first()
    scores = scores.withColumn("score", F.lit(1.0) / F.lit(float(max(n, 1))))
    dangling, change = n_dangling / max(n, 1), float(n > 0)
    for _ in range(max_rounds):
        if change * n < tol:
            break
        moved = (
            links.join(scores.select(F.col("number").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("number"))
            .agg(F.sum(F.col("p") * F.col("score")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = scores.join(moved, "number", "left").select(
            "number",
            "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score"),
            F.col("score").alias("_old"),
        )
        scores, new_path = stored(new, "scores")
        change, dangling = scores.agg(
            F.max(F.abs(F.col("score") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0)),
        ).first()
        scores = scores.drop("_old")
        remove_own_path(spark, path)
        path = new_path
    else:
        raise RuntimeError(f"scores still moved after {max_rounds} rounds")
    remove_own_path(spark, links_path)
    return scores.select("number", "score")


def caller_rank(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rank of every number in the directed call graph of the "90" period."""
    return page_rank(call_edges(messages, as_of))
