"""Group near-duplicate embeddings with a robust-pruned neighbour graph.

Vectors are dealt to clusters, each to its nearest two, so that clusters
overlap.  The more clusters there are, the more often two near vectors share none
of them, so this is done for several independent sets of centres, whose number
grows with that of the clusters.  Each cluster builds a flat graph whose edges are pruned robustly: a
neighbour is dropped if another neighbour is much closer to it.  The adjacency
lists that a vector gets in several clusters are united.  A greedy search then
looks for each vector's region, from the medoid and from the vector's own
place, and once it is there it follows every edge inside the range.  What it
finds is verified in double precision, and a sample of vectors is compared with
all rows to audit the recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.staging import saved
from callscope.operators.graph import connected_components

# Vectors that fit the cluster centres, at most; collected to the driver.
SAMPLE = 20_000
# Vectors in a cluster on average, clusters of a set at most, and clusters of each set that a vector joins.
CLUSTER, MAX_CLUSTERS, JOINED = 1000, 2000, 2
# Distinct vectors of a block.  An average cluster, which has CLUSTER * JOINED vectors, is one block; larger ones are
# cut into blocks that meet pairwise.
BLOCK = 3000
# Edges that pruning keeps, how much closer a neighbour must be to drop another, and width of the greedy search.
DEGREE, ALPHA, BEAM = 24, 1.2, 24
# Vectors compared with all rows to measure the recall: at least so many, and so many times the root of their number.
AUDITED, AUDIT_GROWTH = 256, 4
# Audited vectors compared with a batch of rows at a time.
AUDIT_BLOCK = 1024


def unit_vectors(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length scaled to norm 1 in double precision, and which of them have a direction."""
    rows = np.array(vectors, np.float64)
    rows[~np.isfinite(rows).all(axis=1)] = 0
    largest = np.abs(rows).max(axis=1, keepdims=True)
    rows = np.divide(rows, largest, out=np.zeros_like(rows), where=largest > 0)
    norms = np.linalg.norm(rows, axis=1)
    return rows / np.where(norms > 0, norms, 1)[:, None], norms > 0


def cluster_centres(vectors: np.ndarray, count: int, seed: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means over a sample of unit vectors, started from vectors that ``seed`` picks."""
    random = np.random.default_rng(seed)
    centres = vectors[random.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def pruned_graph(vectors: np.ndarray) -> np.ndarray:
    """Pairs (from, to) of a robust-pruned graph over unit vectors, edges in both directions."""
    size = len(vectors)
    if size < 2:
        return np.empty((0, 2), np.int64)
    alike = (vectors @ vectors.T).astype(np.float32)
    np.fill_diagonal(alike, -2)
    near = np.argpartition(-alike, min(64, size - 1) - 1, axis=1)[:, :64]
    far = np.random.default_rng(3).integers(0, size, (size, 16))  # keeps distant regions connected
    options = np.concatenate([near, far], axis=1)
    nodes = np.arange(size)
    closeness = np.where(options == nodes[:, None], -np.inf, alike[nodes[:, None], options])
    edges = []
    for _ in range(DEGREE):
        pick = closeness.argmax(axis=1)
        open_nodes = nodes[np.isfinite(closeness[nodes, pick])]
        if not len(open_nodes):
            break
        chosen = options[open_nodes, pick[open_nodes]]
        edges.append(np.stack([open_nodes, chosen], axis=1))
        left = closeness[open_nodes]
        covered = ALPHA**2 * (1 - alike[chosen[:, None], options[open_nodes]]) <= 1 - left
        closeness[open_nodes] = np.where(covered | (options[open_nodes] == chosen[:, None]), -np.inf, left)
    kept = np.concatenate(edges)
    return np.unique(np.concatenate([kept, kept[:, ::-1]]), axis=0)


def _neighbour_table(vectors: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Adjacency as a rectangular table with the closest neighbours first, rows padded with the node itself."""
    size = len(vectors)
    parts = np.array_split(pairs, len(pairs) // 100_000 + 1)
    close = np.concatenate([np.einsum("ij,ij->i", vectors[part[:, 0]], vectors[part[:, 1]]) for part in parts])
    pairs = pairs[np.lexsort((-close, pairs[:, 0]))]
    starts = np.searchsorted(pairs[:, 0], np.arange(size))
    place = np.arange(len(pairs)) - starts[pairs[:, 0]]
    fits = place < 4 * DEGREE
    table = np.repeat(np.arange(size)[:, None], place[fits].max(initial=0) + 1, axis=1)
    table[pairs[fits, 0], place[fits]] = pairs[fits, 1]
    return table


def range_search(vectors: np.ndarray, pairs: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, found) with cosine of at least ``threshold`` that a search over the graph meets."""
    size = len(vectors)
    table = _neighbour_table(vectors, pairs)
    everyone = np.arange(size)
    seen = np.eye(size, dtype=bool)
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    found: list[np.ndarray] = []

    def look(queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Cosines of new pairs, -2 for pairs seen before; remembers those in range."""
        cosines = np.full(len(queries), -2.0)
        flat = queries * size + nodes
        _, first = np.unique(flat, return_index=True)
        first = first[~seen.ravel()[flat[first]]]
        seen.ravel()[flat[first]] = True
        for part in np.array_split(first, len(first) // 100_000 + 1):
            cosines[part] = np.einsum("ij,ij->i", vectors[queries[part]], vectors[nodes[part]])
        hits = cosines >= threshold
        found.append(np.stack([queries[hits], nodes[hits]], axis=1))
        return cosines

    # Greedy: expand the closest node of each query's beam until the whole beam is expanded.
    beam = np.stack([everyone, np.full(size, medoid)], axis=1)
    scores = np.stack([np.ones(size), look(everyone, np.full(size, medoid))], axis=1)
    expanded = np.zeros(beam.shape, bool)
    while True:
        open_scores = np.where(expanded, -2.0, scores)
        pick = open_scores.argmax(axis=1)
        active = everyone[open_scores[everyone, pick] > -2]
        if not len(active):
            break
        expanded[active, pick[active]] = True
        reached = table[beam[active, pick[active]]]
        cosines = look(np.repeat(active, reached.shape[1]), reached.ravel()).reshape(reached.shape)
        wide_beam = np.concatenate([beam, np.zeros((size, reached.shape[1]), beam.dtype)], axis=1)
        wide_scores = np.concatenate([scores, np.full((size, reached.shape[1]), -2.0)], axis=1)
        wide_expanded = np.concatenate([expanded, np.zeros((size, reached.shape[1]), bool)], axis=1)
        wide_beam[active, beam.shape[1] :], wide_scores[active, beam.shape[1] :] = reached, cosines
        order = np.argsort(-wide_scores, axis=1, kind="stable")[:, :BEAM]
        beam, scores, expanded = (np.take_along_axis(x, order, axis=1) for x in (wide_beam, wide_scores, wide_expanded))
    # Range expansion: follow the edges of everything in range until nothing new is in range.
    done = 0
    while done < len(found):
        frontier, done = np.concatenate(found[done:]), len(found)
        for part in np.array_split(frontier, len(frontier) // 20_000 + 1):
            if len(part):
                look(np.repeat(part[:, 0], table.shape[1]), table[part[:, 1]].ravel())
        if not sum(map(len, found[done:])):
            break
    hits = np.concatenate(found)
    return hits[:, 0], hits[:, 1]


def _build(group: pd.DataFrame) -> pd.DataFrame:
    """Adjacency lists of the graph over one or two blocks of a cluster."""
    members = group["member"].to_numpy()
    pairs = pruned_graph(unit_vectors(group["vector"].to_list())[0])
    return pd.DataFrame({"member": members[pairs[:, 0]], "neighbour": members[pairs[:, 1]]})


def _search(threshold: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Links counted for each member (``dst`` is NULL) and links that connect the groups (``links`` is 0)."""
        group = group.sort_values("member", ignore_index=True)
        members = group["member"].to_numpy()
        vectors, _ = unit_vectors(group["vector"].to_list())
        lists = group["neighbours"].to_list()
        ends = np.concatenate(lists).astype(np.int64)
        starts = np.repeat(np.arange(len(members)), list(map(len, lists)))
        place = np.searchsorted(members, ends).clip(0, len(members) - 1)
        here = members[place] == ends
        a, b = range_search(vectors, np.stack([starts[here], place[here]], axis=1), threshold)
        both = np.unique(np.concatenate([a * len(members) + b, b * len(members) + a]))
        a, b = np.divmod(both, len(members))
        # Of all tasks in which two vectors meet, one counts the pair.
        cluster, blocks, joined = group["cluster"].iat[0], group["block"].to_numpy(), np.stack(group["clusters"].to_list())
        meet = (joined[a][:, :, None] == joined[b][:, None, :]).any(axis=2)
        own = np.where(meet, joined[a], np.iinfo(np.int64).max).min(axis=1) == cluster
        # Pairs inside a block belong to its task with the next block, those of the last block to the last task.
        one, two, last = (int(group[c].iat[0]) for c in ("one", "two", "blocks"))
        inner = [one] * (two - one <= 1) + [two] * (two == one + 1 == last - 1)
        own &= (blocks[a] != blocks[b]) | np.isin(blocks[a], inner)
        a, b = a[own], b[own]
        links = np.bincount(a, weights=group["copies"].to_numpy()[b], minlength=len(members)).astype(np.int64)
        root = np.arange(len(members))
        while True:
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        counted, tied = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(members)))
        return pd.DataFrame(
            {
                "src": np.concatenate([members[counted], members[tied]]),
                "dst": pd.array([*([None] * len(counted)), *members[root[tied]]], "Int64"),
                "links": np.concatenate([links[counted], np.zeros(len(tied), np.int64)]),
            }
        )

    return run


def _with_directions(dimension: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units, valid = unit_vectors(batch["vector"].to_list() or np.empty((0, dimension)))
            digests = [xxhash.xxh3_128_digest(u.tobytes()) for u in units[valid]]
            yield batch[valid].assign(digest=digests)

    return run


def centre_sets(vectors: np.ndarray, count: int) -> list[np.ndarray]:
    """Independent sets of ``count`` centres: one for a single cluster, and one more for each power of ten begun."""
    return [cluster_centres(vectors, count, seed) for seed in range(11, 12 + math.ceil(math.log10(count)))]


def _dealt(sets: list[np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = unit_vectors(batch["vector"].to_list())[0]
                close = [np.argsort(-(units @ centres.T), axis=1, kind="stable")[:, :JOINED] for centres in sets]
                numbered = [nearest + i * len(sets[0]) for i, nearest in enumerate(close)]
                yield batch.assign(clusters=list(np.sort(np.concatenate(numbered, axis=1), axis=1)))

    return run


def audited_recall(members: DataFrame, links: DataFrame, threshold: float) -> float:
    """Share of its true links that was found for a member, averaged over sampled members that have any.

    The sample grows with the table and is compared with all members.  The
    result is 1 if no sampled member has a true link.
    """
    number = max(AUDITED, math.ceil(AUDIT_GROWTH * math.sqrt(members.count())))
    asked = members.orderBy(F.xxhash64("member")).limit(number).select("member", "vector").collect()
    if not asked:
        return 1.0
    ids, queries = np.array([r.member for r in asked]), unit_vectors([r.vector for r in asked])[0]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        true = np.zeros(len(ids), np.int64)
        for batch in batches:
            if len(batch):
                units, others = unit_vectors(batch["vector"].to_list())[0], batch["member"].to_numpy()
                for start in range(0, len(ids), AUDIT_BLOCK):
                    part = slice(start, start + AUDIT_BLOCK)
                    near = (queries[part] @ units.T >= threshold) & (ids[part, None] != others)
                    true[part] += near @ batch["copies"].to_numpy()
        yield pd.DataFrame({"member": ids, "true": true})[true > 0]

    truth = members.select("member", "vector", "copies").mapInPandas(count, "member long, true long").groupBy("member").agg(F.sum("true").alias("true"))
    found = links.groupBy(F.col("src").alias("member")).agg(F.sum("links").alias("found"))
    share = F.least("true", F.coalesce("found", F.lit(0))) / F.col("true")
    recall = truth.join(found, "member", "left").agg(F.avg(share)).first()[0]
    return 1.0 if recall is None else recall


def embedding_duplicates(
    rows: DataFrame, threshold: float = 0.95, min_recall: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least ``threshold``.

    Returns ``vec_id, n_links, component_id, kept``: the number of other
    vectors linked directly, the smallest id reachable over links, and whether
    that is the vector's own.  Vectors that are NULL, zero, hold NULL or
    non-finite numbers, or differ in length from most, are linked with
    nothing.  Equal vectors are one member with a count, however many there
    are; rows that repeat an id count as vectors of their own.  An empty table
    gives an empty result.  Fails if the audited recall is below ``min_recall``.
    """
    ids = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector"))
    whole = ids.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0))
    dimension = whole.agg(F.mode(F.size("vector"))).first()[0] or 0
    kind = rows.schema[embedding].dataType.simpleString()
    prints = saved(
        whole.where(F.size("vector") == dimension).mapInPandas(
            _with_directions(dimension), f"vec_id long, vector {kind}, digest binary"
        ),
        "vectors",
    )
    equal = prints.groupBy("digest").agg(F.min("vec_id").alias("member"), F.count(F.lit(1)).alias("copies"), F.min("vector").alias("vector"))
    members = saved(equal, "distinct-vectors")
    size = members.count()
    sample = members.orderBy(F.xxhash64("member")).limit(SAMPLE).select("vector").collect()
    sets = [np.zeros((1, dimension))]
    if sample:
        sets = centre_sets(unit_vectors([r.vector for r in sample])[0], min(-(-size // CLUSTER), MAX_CLUSTERS))
    dealt = members.select("member", "copies", "vector").mapInPandas(
        _dealt(sets), f"member long, copies long, vector {kind}, clusters array<long>"
    )
    joined = saved(dealt, "clustered").select("*", F.explode("clusters").alias("cluster"))
    sizes = joined.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    blocked = joined.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("member"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt_out = blocked.select("*", other).where("blocks = 1 OR other <> block").select(
        *["member", "copies", "vector", "clusters", "cluster", "block", "blocks"],
        F.least("block", "other").alias("one"),
        F.greatest("block", "other").alias("two"),
    )
    task = ["cluster", "one", "two"]
    adjacency = saved(
        dealt_out.select(*task, "member", "vector")
        .groupBy(*task)
        .applyInPandas(_build, "member long, neighbour long")
        .groupBy("member")
        .agg(F.collect_set("neighbour").alias("neighbours")),
        "adjacency",
    )
    links = saved(
        dealt_out.join(adjacency, "member", "left")
        .withColumn("neighbours", F.coalesce("neighbours", F.array().cast("array<long>")))
        .groupBy(*task)
        .applyInPandas(_search(threshold), "src long, dst long, links long"),
        "links",
    )
    recall = audited_recall(members, links, threshold)
    if recall < min_recall:
        raise RuntimeError(f"the graph search found only {recall:.3f} of the links")
    groups = connected_components(links.where("dst IS NOT NULL").select("src", "dst"))
    counts = links.groupBy(F.col("src").alias("member")).agg(F.sum("links").alias("links"))
    named = (
        members.select("digest", "member", "copies")
        .join(counts, "member", "left")
        .join(groups, F.col("member") == F.col("number"), "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "member").alias("component"),
        )
    )
    linked = prints.select("vec_id", "digest").join(named, "digest").select(F.col("vec_id").alias("_id"), "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return (
        ids.select("vec_id")
        .join(linked.groupBy("_id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component")), F.col("vec_id") == F.col("_id"), "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )
