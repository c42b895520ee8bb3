"""Term extraction and counting. Terms are lowercased runs of letters and digits, plus their stems.

A stem is a prefix of a longer word, followed by ``*``. Stems match words that differ only in their suffix, in any
language and without a stemmer. Each distinct word in a slice of texts is analyzed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from balancete.llm.batches import strings_to_buffers, strings_from_buffers

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

_ASCII_SEPARATORS_TO_SPACE = np.uint8(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)]
)
_OTHER_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


def document_frequencies(
    texts: pa.Array, subset_mask: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield terms with their document frequencies in all texts and in the texts selected by ``subset_mask``.

    Yields one tuple for whole words, then one for each stem length.
    """
    text_indices, words = _split(texts)
    for terms in _iter_words_and_stems(words.dictionary):
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.fill_null(-1).to_numpy()[words.indices.to_numpy()]
        term_text_indices, term_ids, _ = _count_pairs(
            text_indices[term_ids >= 0], term_ids[term_ids >= 0]
        )
        size = len(encoded.dictionary)
        yield encoded.dictionary, np.bincount(term_ids, None, size), np.bincount(
            term_ids[subset_mask[term_text_indices]], None, size
        )


def count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (text index, term id, count) triples as three parallel arrays.

    Term ids are indices into the vocabulary. The extra id ``len(vocabulary)`` counts out-of-vocabulary (OOV) words,
    for which neither the word nor any of its stems is in the vocabulary.
    """
    text_indices, words = _split(texts)
    vocab_ids = np.array(
        [
            pc.index_in(terms, vocabulary).fill_null(-1)
            for terms in _iter_words_and_stems(words.dictionary)
        ]
    )
    word_ids = words.indices.to_numpy()
    in_vocab = (vocab_ids >= 0).any(axis=0)[word_ids]
    term_ids = vocab_ids[:, word_ids[in_vocab]]
    term_text_indices = np.broadcast_to(text_indices[in_vocab], term_ids.shape)
    oov_text_indices = text_indices[~in_vocab]
    return _count_pairs(
        np.concatenate([term_text_indices[term_ids >= 0], oov_text_indices]),
        np.concatenate(
            [term_ids[term_ids >= 0], np.full(len(oov_text_indices), len(vocabulary))]
        ),
    )


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts into lowercase words, returning each word's text index and the dictionary-encoded words."""
    offsets, content = strings_to_buffers(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATOR, " ")
    )
    tokens = pc.ascii_split_whitespace(
        strings_from_buffers(offsets, _ASCII_SEPARATORS_TO_SPACE[content])
    )
    is_word = pc.not_equal(tokens.values, "")
    return (
        tokens.value_parent_indices().filter(is_word).to_numpy(),
        tokens.values.filter(is_word).dictionary_encode(),
    )


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length. A stem is null unless the word exceeds that length."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        wildcard = pc.if_else(pc.greater(lengths, length), "*", None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), wildcard, ""
        )


def _count_pairs(
    text_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(
        text_indices.astype(np.int64) << 32 | term_ids, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
