"""SentencePiece encoding and decoding built on the tokenizers library.

The model file is a protobuf. Its normalizer, whitespace marker, piece scores and byte fallback are rebuilt as a
``tokenizers`` pipeline: unigram models keep their scores, and BPE scores are converted to merge ranks. Each batch is
encoded on up to ``RAYON_NUM_THREADS`` threads, which defaults to the task's CPU count. Every distinct word is also
encoded by ``sentencepiece`` itself, so parity is verified on all text rather than a sample.

Null texts and null id lists produce nulls, and an empty text has no ids. Texts are never truncated. Rows are processed
independently, so duplicates are preserved and empty input produces empty output.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

from balancete.llm.batches import (
    sizes_to_offsets,
    strings_to_buffers,
    strings_from_buffers,
    with_computed_columns,
)
from balancete.llm.word_cache import CACHED_SLICE_SIZE, WordCache, concat_word_ids

SPACE_MARKER = "▁"

_CACHE_BYTES = 32 << 20
_Piece = ModelProto.SentencePiece
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids``, ``n_tokens``, ``parity`` and ``round_trip``.

    ``parity`` is true if ``sentencepiece`` produces the same ids. ``round_trip`` is true if the ids decode to exactly
    the original text, which fails when normalization changes the text or the text contains the whitespace marker.
    """
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(
        PieceCodec.load(model_file)
    )

    def encode(texts: pa.Array) -> Sequence:
        ids, parity = broadcast_codec.value.encode(texts)
        return (
            ids,
            pc.list_value_length(ids),
            parity,
            pc.equal(broadcast_codec.value.decode(ids), texts),
        )

    fields = "token_ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
    # Halve the cache's preferred slice size because the text, ids and decoded text are all in memory at once.
    return with_computed_columns(
        documents, col("text").cast("string"), fields, encode, CACHED_SLICE_SIZE // 2
    )


def decode_pieces(sequences: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    Control ids produce no text. Null and out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8
    byte becomes a replacement character.
    """
    broadcast_codec = sequences.sparkSession.sparkContext.broadcast(
        PieceCodec.load(model_file)
    )
    return with_computed_columns(
        sequences,
        col("token_ids"),
        "text string",
        lambda ids: [broadcast_codec.value.decode(ids)],
    )


@dataclass
class PieceCodec:
    """Encoder and decoder for a serialized SentencePiece model, initialized lazily on each worker."""

    serialized: bytes

    @classmethod
    def load(cls, model_file: str) -> PieceCodec:
        """Load a model file, raising ``ValueError`` if the model is unsupported."""
        serialized = Path(model_file).read_bytes()
        model = ModelProto.FromString(serialized)
        if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("only unigram and BPE models are supported")
        if (
            model.trainer_spec.treat_whitespace_as_suffix
            or not model.normalizer_spec.escape_whitespaces
        ):
            raise ValueError("the model must mark white space at the start of pieces")
        return cls(serialized)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Return each text's token ids and whether they match the ``sentencepiece`` output."""
        normalized, parity = self._normalize(texts.fill_null(""))
        words, text_offsets = self._split(normalized)
        entries = self._cache.look_up(words)
        mismatches = np.flatnonzero(~entries["agreed"].to_numpy(zero_copy_only=False))
        parity[np.searchsorted(text_offsets, mismatches, "right") - 1] = False
        ids = concat_word_ids(entries["ids"], text_offsets)
        is_null = texts.is_null()
        return pa.ListArray.from_arrays(
            ids.offsets, ids.values, mask=is_null
        ), pc.if_else(is_null, None, parity)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unk_id = self._model.trainer_spec.unk_id
        ids = sequences.flatten().fill_null(unk_id).to_numpy()
        offsets = sizes_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        ).tolist()
        texts = []
        for is_valid, start, end in zip(
            sequences.is_valid().to_pylist(), offsets, offsets[1:]
        ):
            seq = ids[start:end]
            texts.append(
                self._text(np.where((seq < 0) | (seq >= len(self._kinds)), unk_id, seq))
                if is_valid
                else None
            )
        return pa.array(texts, pa.string())

    def _text(self, ids: np.ndarray) -> str:
        """Decode one sequence and strip the dummy prefix added during encoding. A control id ends a run of bytes."""
        piece_types = self._kinds[ids]
        spec = self._model.normalizer_spec
        text = "".join(
            map(
                self._spell,
                np.split(ids, np.flatnonzero(piece_types == _Piece.CONTROL)),
            )
        )
        if (
            next(
                (
                    piece_type
                    for piece_type in piece_types
                    if piece_type != _Piece.CONTROL
                ),
                None,
            )
            != _Piece.NORMAL
        ):
            return text
        return (
            text.lstrip(" ")
            if spec.remove_extra_whitespaces
            else text.removeprefix(" " * spec.add_dummy_prefix)
        )

    def _spell(self, ids: np.ndarray) -> str:
        surfaces = self._surfaces.take(ids)
        content = bytes(surfaces.buffers()[2] or b"")[: surfaces.total_values_length]
        try:
            return content.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE.sub(
                "\N{REPLACEMENT CHARACTER}", content.decode(errors="surrogateescape")
            )

    def _normalize(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the normalized texts, with spaces still unescaped, and whether each matches ``sentencepiece``."""
        normalized = texts
        parity = np.ones(len(texts), bool)
        if self._normalizer:
            normalized = pa.array(
                [self._normalizer.normalize_str(text) for text in texts.to_pylist()],
                pa.string(),
            )
        if self._model.normalizer_spec.add_dummy_prefix:
            normalized = pc.binary_join_element_wise(
                pc.if_else(pc.equal(normalized, ""), "", " "), normalized, ""
            )
        if self._normalizer:
            expected = pa.array(
                [self._original.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
            parity &= pc.equal(
                pc.replace_substring(normalized, " ", SPACE_MARKER), expected
            ).to_numpy(zero_copy_only=False)
        return normalized, parity

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, returning the words and each text's offset into them.

        Texts are split before each run of spaces, or left whole if any piece in the model spans such a boundary.
        """
        offsets, content = strings_to_buffers(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._pieces_stay_within_words:
            space = ord(" ")
            marker_end = SPACE_MARKER.encode()[-1]
            is_boundary[1:-1] = (
                (content[1:] == space)
                & (content[:-1] != space)
                & (content[:-1] != marker_end)
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return strings_from_buffers(boundaries, content), np.searchsorted(
            boundaries, offsets
        )

    @cached_property
    def _model(self) -> ModelProto:
        return ModelProto.FromString(self.serialized)

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _pieces_stay_within_words(self) -> bool:
        return not any(
            SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER)
            for piece in self._model.pieces
        )

    @cached_property
    def _normalizer(self) -> normalizers.Normalizer | None:
        spec, steps = self._model.normalizer_spec, []
        if spec.precompiled_charsmap:
            steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
        if spec.remove_extra_whitespaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        return normalizers.Sequence(steps) if steps else None

    @cached_property
    def _cache(self) -> WordCache:
        task = TaskContext.get()
        num_threads = int(
            os.environ.setdefault(
                "RAYON_NUM_THREADS", str(task.cpus() if task else os.cpu_count())
            )
        )
        word_model = ModelProto(
            pieces=self._model.pieces, trainer_spec=self._model.trainer_spec
        )
        word_model.normalizer_spec.add_dummy_prefix = (
            word_model.normalizer_spec.remove_extra_whitespaces
        ) = False
        reference = SentencePieceProcessor(
            model_proto=word_model.SerializeToString(), num_threads=max(num_threads, 1)
        )
        return WordCache(
            partial(_encode_words, _rebuild_tokenizer(self._model), reference),
            _CACHE_BYTES,
        )

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.array([piece.type for piece in self._model.pieces], np.int8)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes of each piece, indexed by token id."""

        def piece_to_bytes(piece: _Piece) -> bytes:
            if piece.type == _Piece.BYTE:
                return bytes([int(piece.piece[1:-1], 16)])
            if piece.type == _Piece.UNKNOWN:
                return self._model.trainer_spec.unk_surface.encode()
            return (
                b""
                if piece.type == _Piece.CONTROL
                else piece.piece.replace(SPACE_MARKER, " ").encode()
            )

        return pa.array(
            [piece_to_bytes(piece) for piece in self._model.pieces], pa.binary()
        )


def _rebuild_tokenizer(model: ModelProto) -> Tokenizer:
    """Build a tokenizer for text that is already normalized."""
    tokenizer = Tokenizer(
        _build_unigram_model(model)
        if model.trainer_spec.model_type == TrainerSpec.UNIGRAM
        else _build_bpe_model(model)
    )
    tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
    symbols = [
        piece.piece for piece in model.pieces if piece.type == _Piece.USER_DEFINED
    ]
    tokenizer.add_tokens([AddedToken(symbol, normalized=True) for symbol in symbols])
    return tokenizer


def _build_unigram_model(model: ModelProto) -> models.Unigram:
    """Build a unigram model whose reserved pieces never match literal text.

    Most are prefixed with a space, which cannot occur once whitespace is escaped. Byte pieces must keep their names
    for byte fallback, so they are scored lower than their six characters would be individually.
    """
    score_floor = min(piece.score for piece in model.pieces) - 1

    def to_vocab_entry(piece: _Piece) -> tuple[str, float]:
        if piece.type == _Piece.BYTE:
            return piece.piece, 6 * score_floor
        return (
            piece.piece
            if piece.type in (_Piece.NORMAL, _Piece.USER_DEFINED)
            else f" {piece.piece}"
        ), piece.score

    spec = model.trainer_spec
    return models.Unigram(
        [to_vocab_entry(piece) for piece in model.pieces],
        spec.unk_id,
        spec.byte_fallback,
    )


def _build_bpe_model(model: ModelProto) -> models.BPE:
    """Build a BPE model with a merge for any two pieces that concatenate to a third, ranked by the third's score.

    SentencePiece breaks ties by merging leftmost first. Preferring the longer left piece has the same effect.
    """
    scores = {
        piece.piece: piece.score
        for piece in model.pieces
        if piece.type == _Piece.NORMAL
    }
    splits = ((piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda merge: (-scores[merge[0] + merge[1]], -len(merge[0])))
    spec = model.trainer_spec
    vocab = {piece.piece: token_id for token_id, piece in enumerate(model.pieces)}
    unk_token = model.pieces[spec.unk_id].piece
    return models.BPE(
        vocab,
        merges,
        unk_token=unk_token,
        fuse_unk=True,
        byte_fallback=spec.byte_fallback,
    )


def _encode_words(
    tokenizer: Tokenizer, witness: SentencePieceProcessor, words: list[str]
) -> pa.RecordBatch:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
    ]
    parity = (
        [actual == expected for actual, expected in zip(ids, witness.encode(words))]
        if words
        else []
    )
    return pa.record_batch(
        {
            "ids": pa.array(ids, pa.list_(pa.int32())),
            "agreed": pa.array(parity, pa.bool_()),
        }
    )
