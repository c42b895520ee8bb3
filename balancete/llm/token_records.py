"""Token ids as length-delimited binary records, with a separate offset index for shuffled reads.

All numbers are little-endian. The record layout is::

    uint64 body length | uint32 length checksum | body | uint32 body checksum
    body: int64 doc_id | uint8 doc_id presence flag | uint8 bytes per id (2 or 4) | token ids

Checksums are masked CRC-32s, rotated and offset so that they remain effective on data that itself contains CRCs. The
length has its own checksum so a reader can validate it before allocating memory. A corrupt or truncated record fails
the read.

Files and their records are sorted by ascending ``doc_id``, with nulls first and ties broken by text. A null or empty
text produces a record containing only the end id. Long texts are never split, duplicate rows are preserved, and other
columns are ignored. Empty input produces an empty index and no files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from balancete.llm.batches import sizes_to_offsets, get_value_lengths, slice_by_size
from balancete.llm.columns import text_or_empty
from balancete.llm.partitioning import seeded_draw, get_shuffle_partitions
from balancete.llm.record_files import read_records, write_records
from balancete.llm.word_cache import CACHED_SLICE_SIZE, WordCache, concat_word_ids

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_BODY_HEAD = struct.Struct("<q?B")
# The standard offset for masked CRCs in record formats.
_MASK_DELTA = 0xA282EAD8

_WORDS_PER_SEQUENCE = 128
# The tokenizers library uses on the order of a hundred bytes per token while encoding.
_UNCACHED_SLICE_SIZE = 512 << 10


def masked_checksum(content: bytes) -> bytes:
    """Return the four-byte masked CRC-32 of a record's length or body."""
    crc = zlib.crc32(content)
    return _CHECKSUM.pack((((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF)


def frame_sequence(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize a document's token ids as a record. The ids must be unsigned and little-endian."""
    body = (
        _BODY_HEAD.pack(doc_id or 0, doc_id is not None, ids.itemsize) + ids.tobytes()
    )
    length = _LENGTH.pack(len(body))
    return b"".join([length, masked_checksum(length), body, masked_checksum(body)])


def parse_sequence(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record's length and both checksums, then return its document id and token ids."""
    body_start = _LENGTH.size + _CHECKSUM.size
    length = record[: _LENGTH.size]
    body = record[body_start : -_CHECKSUM.size]
    if masked_checksum(length) != record[_LENGTH.size : body_start] or _LENGTH.unpack(
        length
    )[0] != len(body):
        raise ValueError("a token record is cut short or its length is damaged")
    if masked_checksum(body) != record[-_CHECKSUM.size :]:
        raise ValueError("the body of a token record is damaged")
    doc_id, has_id, width = _BODY_HEAD.unpack_from(body)
    return doc_id if has_id else None, np.frombuffer(
        body, f"<u{width}", offset=_BODY_HEAD.size
    )


@dataclass
class TextEncoder:
    """Encoder for a JSON tokenizer definition, loaded once per worker.

    Special tokens that appear literally in the input are encoded as plain text.
    """

    definition: str

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache | None:
        return (
            WordCache(partial(_encode_words, self.tokenizer))
            if _drops_white_space(self.tokenizer)
            else None
        )

    @property
    def slice_size(self) -> int:
        """The number of bytes of text to encode at a time."""
        return CACHED_SLICE_SIZE if self._cache else _UNCACHED_SLICE_SIZE

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._cache:
            encodings = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
        words = pc.ascii_split_whitespace(texts)
        return concat_word_ids(
            self._cache.look_up(words.values)["ids"], words.offsets.to_numpy()
        )


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits on and discards every ASCII whitespace character."""
    added_tokens = [
        token.content
        for token in tokenizer.get_added_tokens_decoder().values()
        if not token.special
    ]
    if tokenizer.pre_tokenizer is None or added_tokens:
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    words = ["a", "b", "1", "2", ".", ".", "c", "'s"]
    expected = [part for word in words for part in pre_tokenize(word)]
    return all(
        pre_tokenize(sep + sep.join(words) + sep) == expected
        for space in " \t\n\v\f\r"
        for sep in (space, space * 2)
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.RecordBatch:
    sequences = [
        words[start : start + _WORDS_PER_SEQUENCE]
        for start in range(0, len(words), _WORDS_PER_SEQUENCE)
    ]
    encodings = tokenizer.encode_batch(
        sequences, is_pretokenized=True, add_special_tokens=False
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    word_ids = np.fromiter(
        chain.from_iterable(encoding.word_ids for encoding in encodings), np.int64
    )
    word_ids += np.repeat(
        np.arange(len(encodings)) * _WORDS_PER_SEQUENCE,
        [len(encoding) for encoding in encodings],
    )
    offsets = sizes_to_offsets(np.bincount(word_ids, minlength=len(words)))
    return pa.record_batch({"ids": pa.ListArray.from_arrays(offsets, ids)})


def write_token_records(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each and write them to a new directory accessible to all executors.

    Returns the index: ``doc_id``, ``n_tokens``, ``file``, ``offset`` and ``length``.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError("end_id must be a token id")
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[bytes], Sequence]]:
        encoder = broadcast_encoder.value
        for batch in batches:
            for span in slice_by_size(
                get_value_lengths(batch["text"]), encoder.slice_size
            ):
                doc_ids = batch["doc_id"][span]
                encoded = encoder.encode(batch["text"][span])
                yield _frame_sequences(doc_ids.to_pylist(), encoded, end_id), [
                    doc_ids,
                    get_value_lengths(encoded) + 1,
                ]

    texts = documents.select(
        documents["doc_id"].cast("bigint"), text_or_empty().alias("text")
    )
    ordered = texts.repartitionByRange(
        get_shuffle_partitions(texts), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    return write_records(
        ordered, path, ".tokens", "doc_id bigint, n_tokens bigint", serialize
    )


def _frame_sequences(
    doc_ids: list[int | None], encoded: pa.ListArray, end_id: int
) -> list[bytes]:
    records = []
    ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_pylist()
    for doc_id, start, end in zip(doc_ids, offsets, offsets[1:]):
        sequence = np.append(ids[start:end], np.int32(end_id))
        records.append(
            frame_sequence(
                doc_id, sequence.astype("<u2" if sequence.max() < 1 << 16 else "<u4")
            )
        )
    return records


def read_token_records(
    index_df: DataFrame,
    path: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read the records listed in ``index_df``, returning ``doc_id``, ``token_ids``, ``file`` and ``offset``.

    Records are returned in write order, or shuffled deterministically if ``shuffle_seed`` is set. If ``packed`` is
    true, ``token_ids`` is a single binary value of little-endian 32-bit integers instead of an array.
    """

    def parse(records: list[bytes]) -> Sequence:
        doc_ids, sequences = zip(*map(parse_sequence, records))
        if packed:
            return doc_ids, [ids.astype("<u4").tobytes() for ids in sequences]
        return doc_ids, [ids.astype(np.int32) for ids in sequences]

    sort_keys = (
        ["file", "offset"]
        if shuffle_seed is None
        else [seeded_draw(shuffle_seed, "file", "offset")]
    )
    fields = f"doc_id bigint, token_ids {'binary' if packed else 'array<int>'}"
    return read_records(index_df, path, fields, parse, sort_keys)
