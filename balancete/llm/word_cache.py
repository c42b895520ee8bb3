"""A word-level cache that avoids tokenizing the same word repeatedly.

If a tokenizer never merges across word boundaries, a text's token ids are the concatenation of its words' token ids.
Most words in a corpus are repeats, and a cache lookup is about 20 times faster than tokenization.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Every lookup rehashes the cached words, so pass texts in slices of about this many bytes to amortize the cost.
CACHED_SLICE_SIZE = 12 << 20

_ENCODE_BATCH_SIZE = 16_384


class WordCache:
    """Caches the result of ``encode`` for each word, using at most about ``capacity`` bytes.

    ``encode`` takes a list of words and returns a batch with one row per word and the token ids in column ``ids``.
    When the cache is full, the newest entries are evicted first, because frequent words tend to appear early.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.RecordBatch], capacity: int = 64 << 20
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._entries = encode([])

    def look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return one entry per word, encoding any cache misses."""
        if not len(words):
            return self._entries[:0]
        dict_encoded = (
            pa.chunked_array([self._words, words]).dictionary_encode().chunks[-1]
        )
        starts = range(
            len(self._words), len(dict_encoded.dictionary), _ENCODE_BATCH_SIZE
        )
        uncached_batches = (
            dict_encoded.dictionary[start : start + _ENCODE_BATCH_SIZE]
            for start in starts
        )
        new_entries = [
            self._encode(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in uncached_batches
        ]
        self._words, self._entries = dict_encoded.dictionary, pa.concat_batches(
            [self._entries, *new_entries]
        )
        result = self._entries.take(dict_encoded.indices)
        while (
            len(self._words)
            and self._words.nbytes + self._entries.nbytes > self._capacity
        ):
            n_retained = len(self._words) * 3 // 4
            self._words, self._entries = (
                self._words[:n_retained],
                self._entries[:n_retained],
            )
        return result


def concat_word_ids(word_ids: pa.ListArray, text_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate per-word token ids into one list per text, given the offset of each text's first word."""
    return pa.ListArray.from_arrays(
        word_ids.offsets.take(text_offsets), word_ids.values
    )
