"""Pack tokenized documents into sequences of fixed capacity, with a certified number of sequences.

Pieces are dealt to groups by hash, and every group is packed best-fit
decreasing.  Dual-feasible functions give a lower bound for the number of
sequences that a group needs.  Where a group reaches its bound it is certified
and gives up only its emptiest sequence.  Where there is a gap, it gives up every
sequence with space left, and as many full ones, those with the most pieces,
since small pieces fill gaps.  The pieces given up are dealt anew, so that groups
exchange documents, and are packed again, until the whole packing meets
the bound for all pieces or a round saves nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callscope.llm.staging import keeps_underscored, saved
from callscope.llm.word_encoding import WordEncoder

# Tokens in a sequence.
CAPACITY = 2048
# Pieces in a group on average.
GROUP = 50_000
# Dual-feasible functions tried: sizes rounded down to multiples of 1/k of the capacity, for k up to this.
STEPS = 40


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> WordEncoder:
    """Encodes batches by a tokenizer given as JSON; its special tokens are ordinary text."""
    own = Tokenizer.from_str(tokenizer)
    own.encode_special_tokens = True
    return WordEncoder(lambda texts: [e.ids for e in own.encode_batch_fast(texts, add_special_tokens=False)])


def cut(ids: pa.ListArray, end_id: int, capacity: int) -> pa.ListArray:
    """The ids of each document and ``end_id``, cut into pieces with their start and length.

    Only the first piece may be below ``capacity`` if there are several.
    """
    lengths = np.diff(ids.offsets.to_numpy()) + 1
    ends = np.cumsum(lengths)
    closed = np.full(lengths.sum(), end_id, np.int32)
    inside = np.ones(len(closed), bool)
    inside[ends - 1] = False
    closed[inside] = ids.flatten().to_numpy()
    counts = -(-lengths // capacity)
    starts = np.cumsum(counts) - counts
    before_end = np.repeat(starts + counts, counts) - np.arange(counts.sum()) - 1  # full pieces that follow in the document
    piece_ends = np.concatenate([[0], np.repeat(ends, counts) - before_end * capacity])
    sizes = np.diff(piece_ends)
    cut_ids = pa.ListArray.from_arrays(pa.array(piece_ends, pa.int32()), pa.array(closed))
    places = piece_ends[:-1] - np.repeat(ends - lengths, counts)
    pieces = pa.StructArray.from_arrays([pa.array(places), pa.array(sizes), cut_ids], ["start", "length", "token_ids"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pieces)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY, text: str = "text") -> DataFrame:
    """Every document's token ids followed by ``end_id``, in pieces of at most ``capacity``.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file.
    The text column gives way to ``piece`` (from 0), ``start`` (ids of the
    document before the piece), ``length`` and ``token_ids``; other columns
    stay, but for those named like these.  NULL texts count as empty, so every
    document has a piece.  An empty table gives an empty result.
    """

    @F.arrow_udf("array<struct<start: long, length: long, token_ids: array<int>>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for ids in _encoder(tokenizer)(batch):
                yield cut(ids, end_id, capacity)

    own = ["piece", "start", "length", "token_ids"]
    kept = [f"`{c}`" for c in docs.columns if c not in (text, *own)]
    pieces = docs.select(*kept, encode(F.col(text)).alias("pieces"))
    return pieces.select(*kept, F.posexplode_outer("pieces").alias("piece", "cut")).select(*kept, "piece", *[F.col(f"cut.{c}") for c in own[1:]])


def sequences_needed(counts: np.ndarray) -> int:
    """Lower bound for the sequences that pieces need; ``counts[s]`` is the number of pieces of size ``s``.

    The capacity is the largest index.  Each bound ignores the pieces below some size,
    counts those that fit with none of the others as full, and may round the others down.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1, dtype=np.int64)
    best = 0
    for k in range(1, STEPS + 1):
        # In units of 1 / (capacity * k) of a sequence; k = 1 stands for the plain size.
        exact = (k + 1) * sizes % capacity == 0
        values = sizes if k == 1 else np.where(exact, sizes * k, (k + 1) * sizes // capacity * capacity)
        unit = capacity if k == 1 else capacity * k
        total = np.concatenate([[0], np.cumsum(counts * values)])
        above = counts[::-1].cumsum()[::-1]  # pieces of at least each size
        ignored = np.arange(capacity // 2 + 1)
        bounds = np.append(above, 0)[capacity - ignored + 1] * unit + total[capacity - ignored + 1] - total[ignored]
        best = max(best, int(-(-bounds.max() // unit)))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and place of each piece, and the space left in each sequence.

    The largest piece comes first and goes to the fullest sequence that can
    take it.  Pieces of one size are placed together: a sequence takes as many
    as fit before the next one is touched, as it would one by one.
    """
    order = np.argsort(-sizes, kind="stable")
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    with_space: dict[int, list[np.ndarray]] = {}  # space left -> sequences
    spaces = opened = at = 0  # bit s of spaces: some sequence has s left
    falls = np.flatnonzero(np.diff(sizes[order])) + 1
    for end in [*falls.tolist(), len(sizes)] if len(sizes) else []:
        size = int(sizes[order[at]])
        while at < end:
            fitting = spaces >> size
            if fitting:
                space = size + (fitting & -fitting).bit_length() - 1
                found = with_space[space].pop()
                if not with_space[space]:
                    spaces ^= 1 << space
            else:
                space = capacity
                found = np.arange(opened, opened + -(-(end - at) // (capacity // size)))
                opened += len(found)
            each = space // size
            used = -(-(end - at) // each)
            taken = min(end - at, each * len(found))
            now = order[at : at + taken]
            sequence[now] = np.repeat(found[:used], each)[:taken]
            offset[now] = capacity - space + np.arange(taken) % each * size
            at += taken
            full = taken // each
            for left, some in (
                (space, found[used:]),
                (space - each * size, found[:full]),
                (space - taken % each * size, found[full:used]),
            ):
                if len(some):
                    with_space.setdefault(left, []).append(some)
                    spaces |= 1 << left
    left = np.empty(opened, np.int64)
    for space, lists in with_space.items():
        for some in lists:
            left[some] = space
    return sequence, offset, left


def _packed(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        sizes = group["size"].to_numpy()
        sequence, offset, left = best_fit_decreasing(sizes, capacity)
        given_up = np.zeros(len(left), bool)
        if len(left) > sequences_needed(np.bincount(sizes, minlength=capacity + 1)):
            by_use = np.lexsort((-np.bincount(sequence), left == 0))
            given_up[by_use[: 2 * np.count_nonzero(left)]] = True
        else:
            given_up[left.argmax()] = left.any()
        return pa.table(
            {"row": group["row"], "size": group["size"], "group": group["group"], "sequence": sequence, "offset": offset, "open": given_up[sequence]}
        )

    return run


@keeps_underscored
def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with the sequence that takes each (``sequence_id``) and its place there (``offset``).

    The pieces of a sequence follow each other from 0 without a gap.  Sequence
    ids are unique, not dense.  Pieces whose ``length`` is NULL, below 1
    or beyond ``capacity`` get NULL in both columns.  Columns of these names are replaced.
    An empty table gives an empty result.

    Packing moves only row numbers and lengths.  Groups are bounded, whatever the
    number of pieces, and the driver sees one count for each length.
    """
    rows = saved(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    size = F.col(length).cast("int").alias("size")
    left = rows.where(F.col(length).between(1, capacity)).select(F.col("_row").alias("row"), size)
    counts = np.zeros(capacity + 1, np.int64)
    for r in left.groupBy("size").count().collect():
        counts[r["size"]] = r["count"]
    needed, number = sequences_needed(counts), int(counts.sum())
    placed, settled, before, turn = [], 0, None, 0
    while number:
        groups = -(-number // GROUP)
        dealt = left.select("row", "size", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups)).alias("group"))
        kind = "row long, size int, group long, sequence long, offset long, open boolean"
        packed = saved(dealt.repartition(groups, "group").groupBy("group").applyInArrow(_packed(capacity), kind), "packed")
        head = F.col("offset") == 0
        closed, opened, number = packed.agg(F.count_if(head & ~F.col("open")), F.count_if(head & F.col("open")), F.count_if("open")).first()
        if before is not None and closed + opened >= before[1]:
            placed.append(before[0])
            break
        named = packed.select("row", "offset", (F.lit(turn * 2**56) + F.col("group") * 2**24 + F.col("sequence")).alias("sequence_id"), "open")
        placed.append(named.where("NOT open"))
        settled += closed
        before = named.where("open"), opened
        if groups == 1 or settled + opened <= needed:
            placed.append(before[0])
            break
        left, turn = packed.where("open").select("row", "size"), turn + 1
    if not placed:
        return rows.drop("_row").withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    places = placed[0]
    for more in placed[1:]:
        places = places.union(more)
    return rows.join(places.select(F.col("row").alias("_row"), "sequence_id", "offset"), "_row", "left").drop("_row")


def packed_sequences(packed: DataFrame, token_ids: str = "token_ids") -> DataFrame:
    """``sequence_id, token_ids``: the ids of every sequence, its pieces in their order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", F.col(token_ids).alias("ids"))))
    sequences = packed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select("sequence_id", F.flatten(F.col("pieces.ids")).alias("token_ids"))
