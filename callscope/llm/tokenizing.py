"""Byte-level BPE encoding and decoding in time linear in the text.

The vocabulary goes into an Aho-Corasick automaton, each byte mapped to the
Latin-1 character of the same number; it tells how far vocabulary entries
match from a position on.  The encoder takes the longest token there that its
left neighbour accepts and steps back when there is none.  Two
tokens accept each other if merging their joined bytes by rank gives exactly
these two; that answer is remembered for each pair.  A token sequence in which all
neighbours accept each other is the one that the merges would produce, so the
first complete sequence is the result.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.word_encoding import WordEncoder

# The pattern that splits a text into pieces before merging: English
# contractions, letters, digits, other signs, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries that each memo of a worker holds before it starts afresh.
MEMO_ENTRIES = 100_000
# Rows decoded at a time.
DECODED_ROWS = 500


class _Memo(dict):
    """A dictionary that computes missing values and starts afresh when full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class BytePairCoder:
    """Encodes texts by a vocabulary of merge ranks; the rank is the token's id."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(split)
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), len(token))
        self.automaton.make_automaton()
        self.reach = max(map(len, ranks))
        self.accepts = _Memo(self.neighbours)
        self.left_edges = _Memo(lambda token: self.edge(token, 0))
        self.right_edges = _Memo(lambda token: self.edge(token, -1))

    def merged(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """Tokens of ``data`` by definition: join the neighbours of lowest rank, the leftmost first.

        Stops when no neighbours can be joined or ``parts_left`` parts are left.
        """
        parts = [data[i : i + 1] for i in range(len(data))]
        none = len(self.ranks)
        while len(parts) > parts_left:
            joined = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == none:
                break
            at = joined.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at the left (0) or right (-1) end of a token while it is merged, and the rank that ends each."""
        data, until, steps = self.tokens[token], math.inf, []
        while True:
            steps.append((data, until))
            if len(data) == 1:
                return steps[::-1]
            until = self.ranks[data]
            data = self.merged(data, 2)[side]

    def neighbours(self, pair: int) -> bool:
        """Whether merging keeps the two tokens of ``pair`` (left id times 2**32 plus right id) apart.

        Replays the merges at their common border: they stay apart if the parts
        that meet there are always taken up by their own token first.
        """
        left, right = iter(self.right_edges[pair >> 32]), iter(self.left_edges[pair & 0xFFFFFFFF])
        (a, a_until), (b, b_until) = next(left), next(right)
        while True:
            rank = self.ranks.get(a + b, math.inf)
            if rank < a_until and rank <= b_until and rank < math.inf:
                return False
            if a_until == b_until == math.inf:
                return True
            if a_until <= b_until:
                a, a_until = next(left)
            else:
                b, b_until = next(right)

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece."""
        ranks, accepts, prefix = self.ranks, self.accepts, self.automaton.longest_prefix
        if data in ranks:
            return [ranks[data]]
        letters, size, reach = data.decode("latin-1"), len(data), self.reach
        fails = set()  # positions from which the rest can't be encoded
        path: list[int] = []
        at, length = 0, prefix(letters[:reach])
        while at < size:
            while length:
                token = ranks.get(data[at : at + length])
                if token is not None and at + length not in fails and (not path or accepts[path[-1] << 32 | token]):
                    break
                length -= 1
            if length:
                path.append(token)
                at += length
                length = prefix(letters[at : at + reach])
            else:
                fails.add(at)
                length = len(self.tokens[path.pop()])
                at -= length
                length -= 1
        return path

    def encode(self, text: str) -> array:
        """Token ids of ``text``."""
        ids = array("i")
        for piece in self.pieces.findall(text):
            ids.extend(self.encode_piece(piece.encode()))
        return ids


def read_ranks(path: str) -> bytes:
    """The content of a rank file (lines of base64 token and rank), to be sent along with the tasks."""
    return Path(path).read_bytes()


def parsed_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Rank of each token in the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


@lru_cache(maxsize=2)
def coder(rank_file: bytes) -> BytePairCoder:
    """The coder for the content of a rank file, built once in each worker process."""
    return BytePairCoder(parsed_ranks(rank_file))


@lru_cache(maxsize=2)
def token_bytes(rank_file: bytes) -> pa.Array:
    """The bytes of each token id, NULL for numbers that are no token."""
    tokens = {rank: token for token, rank in parsed_ranks(rank_file).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def joined_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for; NULL for NULL.  An unknown id fails."""
    found = tokens.take(ids.flatten())
    if found.null_count:
        raise KeyError("token id without a token")
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), found)
    return pc.if_else(ids.is_valid(), pc.binary_join(lists, b""), pa.scalar(None, pa.binary()))


@lru_cache(maxsize=2)
def word_encoder(rank_file: bytes) -> WordEncoder:
    """Encodes batches by the coder for a rank file; keeps the words that a worker process has met."""
    own = coder(rank_file)
    return WordEncoder(lambda texts: map(own.encode, texts))


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in column ``ids``; NULL counts as empty and gives no ids.

    Special tokens in a text are ordinary text.  Rows are encoded one by one,
    so any distribution of lengths or copies is fine.  A column named ``ids``
    is replaced.  An empty table gives an empty result.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from word_encoder(rank_file)(batch)

    return docs.withColumn(ids, encode(F.col(text)))


def decoded(ids: Column, rank_file: bytes) -> Column:
    """The bytes of each array of token ids; NULL for NULL.  An unknown id fails."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                yield joined_tokens(batch[start : start + DECODED_ROWS], token_bytes(rank_file))

    return decode(ids)
