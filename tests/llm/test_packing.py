"""Packing of documents into sequences, compared with the tokenizer library and one-by-one packing."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from callscope.llm import packing
from callscope.llm.jobs import packed_documents
from tests.conftest import tables


def _one_by_one(sizes, capacity):
    """Space left in each sequence after plain best-fit decreasing."""
    spaces = []
    for size in sorted(sizes, reverse=True):
        fitting = [i for i, s in enumerate(spaces) if s >= size]
        if fitting:
            spaces[min(fitting, key=spaces.__getitem__)] -= size
        else:
            spaces.append(capacity - size)
    return sorted(spaces)


def _fewest(sizes, capacity):
    """Fewest sequences for a handful of pieces, by trying everything."""
    def fits(left, spaces):
        return not left or any(
            s >= left[0] and fits(left[1:], [*spaces[:i], s - left[0], *spaces[i + 1 :]]) for i, s in enumerate(spaces) if s not in spaces[:i]
        )

    return next(n for n in range(len(sizes) + 1) if fits(sorted(sizes, reverse=True), [capacity] * n))


def test_best_fit_and_bound_on_random_sizes():
    draw = random.Random(1)
    for turn in range(300):
        capacity = draw.choice([6, 7, 10, 64])
        sizes = [draw.randint(1, draw.choice([capacity, capacity, capacity // 2])) for _ in range(draw.randint(0, 7 if turn % 2 else 150))]
        sequence, offset, left = packing.best_fit_decreasing(np.array(sizes, np.int64), capacity)
        assert sorted(left.tolist()) == _one_by_one(sizes, capacity)
        inside = defaultdict(list)
        for size, at, place in zip(sizes, sequence.tolist(), offset.tolist()):
            inside[at].append((place, place + size))
        for at, spans in inside.items():
            spans.sort()
            assert [0, *(end for _, end in spans)] == [*(start for start, _ in spans), capacity - left[at]]
        bound = packing.sequences_needed(np.bincount(np.array(sizes, np.int64), minlength=capacity + 1))
        assert bound <= (_fewest(sizes, capacity) if turn % 2 else len(left))


def test_bound_counts_pieces_that_cannot_share():
    assert packing.sequences_needed(np.bincount([6] * 9 + [1] * 3, minlength=11)) == 9
    assert packing.sequences_needed(np.bincount([34] * 10, minlength=101)) == 5


def _check_packing(rows, capacity):
    """Every sequence is filled from 0 without a gap or overflow; returns how many there are."""
    inside = defaultdict(list)
    for r in rows:
        inside[r.sequence_id].append((r.offset, r.offset + r.length))
    for spans in inside.values():
        spans.sort()
        assert [0] + [end for _, end in spans[:-1]] == [start for start, _ in spans] and spans[-1][1] <= capacity
    return len(inside)


@pytest.mark.parametrize("top", [100, 60, 30])
def test_groups_exchange_pieces_until_nothing_is_saved(spark, monkeypatch, top):
    monkeypatch.setattr(packing, "GROUP", 400)
    draw = random.Random(top)
    sizes = [draw.randint(1, top) for _ in range(4000)]
    pieces = spark.createDataFrame([(i, s, "x") for i, s in enumerate(sizes)], "id int, length int, _row string")
    rows = packing.pack_pieces(pieces, 100).collect()
    assert sorted((r.id, r.length, r._row) for r in rows) == [(i, s, "x") for i, s in enumerate(sizes)]
    alone = len(packing.best_fit_decreasing(np.array(sizes), 100)[2])
    assert _check_packing(rows, 100) <= alone * 1.01 + 1


def test_pieces_without_a_usable_length(spark):
    pieces = spark.createDataFrame([(1, None), (2, 0), (3, 11), (4, 10), (5, -1)], "id int, length int")
    assert {r.id: r.offset for r in packing.pack_pieces(pieces, 10).collect()} == {1: None, 2: None, 3: None, 4: 0, 5: None}
    assert packing.pack_pieces(pieces.where("id < 3"), 10).where("sequence_id IS NULL").count() == 2
    assert packing.pack_pieces(pieces.limit(0), 10).count() == 0


def test_sequences_hold_the_documents_tokens(spark):
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    library = Tokenizer.from_str(tokenizer)
    texts = [None, "", " ", "a  b ", "one two three", "x y " * 300, "日本 😀 " * 40, "one two three", *("word " * n for n in range(1, 80))]
    docs = spark.createDataFrame([(i, t, 7, i) for i, t in enumerate(texts)], "doc_id int, text string, piece int, `a.b` int")
    packed = packing.pack_pieces(packing.token_pieces(docs, tokenizer, end_id=5, capacity=64), 64)
    assert packed.columns == ["doc_id", "a.b", "piece", "start", "length", "token_ids", "sequence_id", "offset"]
    rows = packed.collect()
    _check_packing(rows, 64)
    sequences = {r.sequence_id: r.token_ids for r in packing.packed_sequences(packed).collect()}
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found[r.doc_id]) and r["a.b"] == r.doc_id and (r.piece == 0 or r.length == 64)
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == r.token_ids
        found[r.doc_id] += r.token_ids
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [5] for i, t in enumerate(texts)}
    assert packing.token_pieces(docs.limit(0), tokenizer).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_packed_table_of_documents(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {}
    for r in spark.read.parquet(tables(folder) + "/documents.parquet").collect():
        ids = np.array(library.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [*range(len(ids), 0, -2048), 0][::-1]
        want |= {(r.doc_id, i, a, b - a): zlib.crc32(ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    rows = packed_documents(spark, tables(folder)).collect()
    assert {(r.doc_id, r.piece, r.start, r.length): r.ids_crc32 for r in rows} == want and len(rows) == len(want)
    lengths = np.bincount([k[3] for k in want], minlength=2049)
    assert packing.sequences_needed(lengths) <= _check_packing(rows, 2048) <= packing.sequences_needed(lengths) + 1
