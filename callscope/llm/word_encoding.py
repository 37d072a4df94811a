"""Encode batches of texts word by word, so that each different word is encoded once.

This fits every tokenizer that starts a new piece at a space before a visible
character and never merges across pieces, as byte-level BPE does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space before more white space, or at the end: there a cut at every space could change the pieces.
WIDE_GAP = r" [\s\p{Z}\x00-\x1F\x{0085}]| \z"
# Size of the words and ids that an encoder remembers before it starts afresh.
MEMO_BYTES = 24 << 20
# Bytes of text cut at a time, and strings encoded at a time.
TEXT_BYTES, STRINGS = 2 << 20, 5000


def id_lists(found: Iterable) -> pa.ListArray:
    """Sequences of ids as one array of lists."""
    found = list(found)
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.fromiter(chain.from_iterable(found), np.int32, ends[-1])))


def word_keys(texts: pa.Array) -> tuple[pa.Array, pa.DictionaryArray]:
    """Where the words of each text start, and all words, each with the space before it."""
    words = pc.split_pattern(texts, " ")
    flat = words.flatten()
    spaces = np.ones(len(flat), bool)
    spaces[words.offsets.to_numpy()[:-1]] = False
    return words.offsets, pc.binary_join_element_wise(pc.if_else(pa.array(spaces), " ", ""), flat, "").dictionary_encode()


class WordEncoder:
    """Turns arrays of texts into arrays of token ids with ``encode``, which takes a list of strings."""

    def __init__(self, encode: Callable[[list[str]], Iterable]):
        self.encode = encode
        self.words, self.ids = pa.array([], pa.string()), id_lists([])

    def __call__(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Token ids of the texts in order, in one or more arrays; NULL counts as empty."""
        pa.default_memory_pool().release_unused()
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, WIDE_GAP)
        if not pc.any(whole).as_py():
            yield from self.by_words(texts)
            return
        parts = [*self.by_words(texts.filter(pc.invert(whole))), self.encoded(texts.filter(whole))]
        order = np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable")
        yield pa.concat_arrays(parts).take(pa.array(np.argsort(order)))

    def encoded(self, strings: pa.Array) -> pa.ListArray:
        """Token ids of strings as they are."""
        starts = range(0, max(len(strings), 1), STRINGS)
        return pa.concat_arrays([id_lists(self.encode(strings[start : start + STRINGS].to_pylist())) for start in starts])

    def by_words(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Token ids of texts that can be cut at every space."""
        rows = max(1, len(texts) * TEXT_BYTES // max(texts.nbytes, 1))
        cut = [word_keys(texts[start : start + rows]) for start in range(0, max(len(texts), 1), rows)]
        words = pa.chunked_array([keys for _, keys in cut]).unify_dictionaries()
        known = self.known(words.chunk(0).dictionary)
        for (starts, _), keys in zip(cut, words.chunks):
            ids = known.take(keys.indices)
            yield pa.ListArray.from_arrays(ids.offsets.take(starts), ids.flatten())

    def known(self, words: pa.Array) -> pa.ListArray:
        """Token ids of different words, looked up or encoded and remembered."""
        if self.words.nbytes + self.ids.nbytes > MEMO_BYTES:
            self.words, self.ids = self.words[:0], self.ids[:0]
        place = pc.index_in(words, value_set=self.words)
        new = place.is_null().to_numpy(zero_copy_only=False)
        places = place.fill_null(0).to_numpy().astype(np.int64)
        places[new] = len(self.words) + np.arange(np.count_nonzero(new))
        unknown = words.filter(pa.array(new))
        self.words = pa.concat_arrays([self.words, unknown])
        self.ids = pa.concat_arrays([self.ids, self.encoded(unknown)])
        return self.ids.take(pa.array(places))
