"""Jobs over whole tables compared with plain Python, column by column."""

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import tiktoken

from callscope.llm import jobs
from callscope.llm.tokenizing import SPLIT
from tests.conftest import tables

FOLDERS = ["sf0.01", "odd"]
sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()


def _texts(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(tables(folder) + "/documents.parquet").select("doc_id", "text").collect()]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def _secrets(text):
    """Spans of each base kind of secret."""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    yield "assign", [m.span() for m in re.finditer(assign, text) if len(m[2]) >= 6]
    yield "access", [m.span() for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    yield "hex", [m.span() for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]


@pytest.mark.parametrize("folder", FOLDERS)
def test_secrets_of_all_documents(spark, folder):
    want = {}
    for doc_id, text in _texts(spark, folder):
        found = dict(_secrets(text))
        spans = sorted((start, order, f"{kind}:{start}:{end}") for order, (kind, spans) in enumerate(found.items()) for start, end in spans)
        want[doc_id] = (*(len(spans) for spans in found.values()), sha256(",".join(s for _, _, s in spans)))
    got = jobs.secret_scan(spark, tables(folder)).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got} == want and any(any(w[:3]) for w in want.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_groups_of_near_duplicate_documents(spark, folder):
    sets, holders = {}, defaultdict(list)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for doc_id, text in _texts(spark, folder):
        words = _words(text.translate(lower))
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    common = Counter(pair for ids in holders.values() for pair in combinations(ids, 2))
    label = {i: i for i in sets}

    def root(i):
        return i if label[i] == i else root(label[i])

    for (a, b), shared in common.items():
        if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((root(a), root(b)))
            label[high] = low
    want = {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert {tuple(r) for r in jobs.near_duplicate_documents(spark, tables(folder)).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_tokens_of_all_documents(spark, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for doc_id, text in _texts(spark, folder):
        ids = library.encode_ordinary(text)
        want[doc_id] = (len(ids), sha256(" ".join(map(str, ids))), sha256(text))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.token_digests(spark, tables(folder)).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_measures_of_all_documents(spark, folder):
    want = {}
    for doc_id, text in _texts(spark, folder):
        words = _words(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = Counter(line for line in text.split("\n") if _words(line))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        measures = sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated)
        want[doc_id] = (len(words), *measures, failed)
    got = jobs.document_verdicts(spark, tables(folder)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in got} == want
    assert not any(r.kept and r.base_failed for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_words_taken_from_all_documents(spark, folder):
    rows = jobs.source_mix(spark, tables(folder)).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(_words(t)) for i, t in _texts(spark, folder)}
    source = {r.doc_id: r.source for r in spark.read.parquet(tables(folder) + "/documents.parquet").select("doc_id", "source").collect()}
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left = {}, 1.5 * sum(sizes.values())
    while True:  # share by weight; sources above their limit stop there and the rest is shared again
        share = {s: left * w / sum(w for t, w in weight.items() if t not in target) for s, w in weight.items() if s not in target}
        full = {s: 2 * sizes[s] for s in share if share[s] > 2 * sizes[s]}
        if not full:
            break
        target |= full
        left -= sum(full.values())
    target |= share
    assert all(r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(target[source[r.doc_id]]) for r in rows)
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
