"""Tests for token record framing and consistency with the reference tokenizer."""

import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from balancete.llm import record_files, token_records
from balancete.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from balancete.llm.word_cache import WordCache
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    rng = random.Random(2)
    fragments = [*"aAΣİ1.,!' \t\n\v\f\r\x1c\x85\xa0́ 😀", "'s", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    encoder = token_records.TextEncoder(
        Path(resolve_tokenizer_path(name)).read_text("utf-8")
    )
    actual = [
        ids
        for batch in (texts[:1000], texts[1000:])
        for ids in encoder.encode(pa.array(batch)).to_pylist()
    ]
    assert actual == reference_token_ids(name, texts)


def test_full_cache_evicts_words_and_returns_correct_ids():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return pa.record_batch(
            {
                "ids": pa.array(
                    [list(word.encode()) for word in words], pa.list_(pa.int32())
                )
            }
        )

    cache = WordCache(encode, capacity=400)
    rng = random.Random(0)
    for _ in range(20):
        words = ["first", *generate_text(rng, 50).split()]
        assert cache.look_up(pa.array(words))["ids"].to_pylist() == [
            list(word.encode()) for word in words
        ]
    assert cache_misses.count("first") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def test_records_round_trip_in_order_and_support_shuffled_reads(spark, tmp_path):
    rng = random.Random(3)
    output_dir = str(tmp_path / "token files")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        *(generate_text(rng, 20) for _ in range(60)),
    ]
    rows = [(None, "no id"), (-7, "a"), (-7, "a"), (-7, "b"), *enumerate(texts)]
    expected = [
        (row[0], [*ids, 1])
        for row, ids in zip(
            rows, reference_token_ids(WORD_TOKENIZER, [row[1] for row in rows])
        )
    ]
    documents_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None, None) for row in rng.sample(rows, len(rows))],
    )
    documents_df = with_conflicting_columns(
        documents_df, ["file", "offset", "n_tokens"]
    )
    index_df = token_records.write_token_records(
        documents_df, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), 1
    )

    parsed_records = []
    content = b"".join(
        file.read_bytes() for file in sorted(Path(output_dir).glob("*.tokens"))
    )
    while content:
        record_end = struct.unpack_from("<Q", content)[0] + 16
        doc_id, ids = token_records.parse_sequence(content[:record_end])
        parsed_records.append((doc_id, ids.tolist()))
        content = content[record_end:]
    assert parsed_records == expected

    def read(selected_df, **options):
        records_df = token_records.read_token_records(
            selected_df, output_dir, **options
        )
        return [(row.doc_id, row.token_ids) for row in records_df.collect()]

    assert read(index_df) == expected
    shuffled = read(index_df, shuffle_seed=1)
    assert shuffled != expected and sorted(shuffled, key=repr) == sorted(
        expected, key=repr
    )
    assert read(index_df.repartition(3), shuffle_seed=1) == shuffled
    assert read(index_df.filter("doc_id = 0"), packed=True) == [(0, b"\x01\0\0\0")]
    with pytest.raises(AnalysisException):
        token_records.write_token_records(
            documents_df, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), 1
        )


def test_parse_sequence_detects_corruption_and_truncation_at_every_offset():
    record = token_records.frame_sequence(9, np.array([70_000, 1], "<u4"))
    assert token_records.parse_sequence(record)[1].tolist() == [70_000, 1]
    for offset, byte in enumerate(record):
        # Simulate corruption by truncating the record or flipping a bit.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([byte ^ 4]) + record[offset + 1 :],
        ):
            with pytest.raises(ValueError):
                token_records.parse_sequence(corrupted)


def test_coalesce_ranges_merges_only_within_gap_and_size_limits():
    max_gap = record_files.MAX_GAP_BYTES
    max_read = record_files.MAX_READ_BYTES
    starts = [0, 10, 20 + max_gap, 31 + 2 * max_gap, 40 + 2 * max_gap]
    ends = [10, 20, 30 + max_gap, 40 + 2 * max_gap, 40 + 2 * max_gap + max_read]
    assert list(record_files.coalesce_ranges(starts, ends)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_empty_input_writes_no_token_files(spark, tmp_path):
    index_df = token_records.write_token_records(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
    )
    assert token_records.read_token_records(
        index_df, str(tmp_path)
    ).isEmpty() and not list(tmp_path.glob("*.tokens"))
