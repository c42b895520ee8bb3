"""Integration tests for the corpus queries and pipeline on the sample tables."""

import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from balancete.llm import queries
from balancete.llm.__main__ import main
from balancete.sources.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, split_words, with_conflicting_columns
from tests.llm.test_quality import base_measures
from tests.llm.test_simhash import plain_fingerprint
from tests.llm.test_token_records import reference_token_ids
from tests.support import make_df


def collect_by_id(df):
    return {row[0]: row for row in sorted(df.collect())}


@pytest.fixture(scope="module")
def documents(spark, source):
    return collect_by_id(queries.read_source_table(spark, source, "documents"))


@pytest.fixture(scope="module")
def labels(spark, source):
    return collect_by_id(queries.read_source_table(spark, source, "labels"))


def test_mix_is_one_and_a_half_times_corpus_size(spark, source, documents):
    actual = collect_by_id(queries.source_mixture(spark, source)).values()
    assert [row.size for row in actual] == [
        len(split_words(row.text)) for row in documents.values()
    ]
    assert sum(row.taken for row in actual) == pytest.approx(
        1.5 * sum(row.size for row in actual), rel=0.01
    )
    assert all(row.taken <= 2 * row.size for row in actual)


def test_token_files_return_offset_length_and_checksum_per_document(
    spark, source, documents
):
    expected, offset = [], 0
    for doc_id, token_ids in zip(
        documents,
        reference_token_ids(
            queries.WORD_TOKENIZER, [row.text for row in documents.values()]
        ),
    ):
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids) + 1,
                zlib.crc32(np.array([*token_ids, 1], "<u4")),
            )
        )
        offset += len(token_ids) + 1
    assert sorted(queries.token_files(spark, source).collect()) == expected


def test_language_accuracy_on_held_out_documents(spark, source, documents):
    predictions = [
        row
        for row in queries.document_languages(spark, source).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in predictions} == {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        np.mean([row.lang_pred == documents[row.doc_id].lang for row in predictions])
        >= 0.98
    )


def test_toxicity_recall_and_specificity_on_held_out_documents(spark, source, labels):
    predictions = [
        row
        for row in queries.document_toxicity(spark, source).collect()
        if row.held_out and row.doc_id in labels
    ]
    confusion_matrix = Counter(
        (labels[row.doc_id].toxic, row.predicted) for row in predictions
    )
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )


def test_nearest_embeddings_meet_recall_threshold(spark, source):
    vectors = np.array(
        [
            row.embedding
            for row in collect_by_id(
                queries.read_source_table(spark, source, "embeddings")
            ).values()
        ]
    )
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, source).collect()
    }
    distances = {
        query_id: np.linalg.norm(vectors - vectors[query_id], axis=1)
        for query_id in range(0, len(vectors), 100)
    }
    expected = {
        (query_id, vec_id)
        for query_id, row in distances.items()
        for vec_id in row.argsort()[1:11]
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, small_source):
    docs_by_id = collect_by_id(
        queries.read_source_table(spark, small_source, "documents")
    )
    actual = collect_by_id(queries.duplicate_components(spark, small_source))
    assert [row.fingerprint for row in actual.values()] == [
        f"{plain_fingerprint(r.text):016x}" for r in docs_by_id.values()
    ]


def test_adding_ninth_shard_only_moves_documents_to_new_shard(spark, source, documents):
    actual = collect_by_id(queries.document_shards(spark, source)).values()
    encoded_texts = [row.text.encode() for row in documents.values()]
    assert [(row.size, row.text_crc32) for row in actual] == [
        (len(text) + 1, zlib.crc32(text)) for text in encoded_texts
    ]
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {8}


def test_quality_rules_match_labels(spark, source, documents, labels):
    actual = collect_by_id(queries.document_quality(spark, source))
    assert [row[1:7] for row in actual.values()] == [
        base_measures(row.text) for row in documents.values()
    ]
    assert (
        np.mean(
            [
                actual[doc_id].kept == row.quality
                for doc_id, row in labels.items()
                if not actual[doc_id].base_failed
            ]
        )
        > 0.98
    )


def test_every_page_is_archived(spark, source):
    pages = collect_by_id(queries.read_source_table(spark, source, "pages"))
    actual = collect_by_id(queries.archived_pages(spark, source))
    assert [row.payload_bytes for row in actual.values()] == [
        len(row.html.encode()) for row in pages.values()
    ]


def test_each_pipeline_stage_produces_expected_output(spark, source, documents, labels):
    docs = queries.read_source_table(spark, source, "documents")
    # Add two synthetic documents that contain no letters.
    rows_without_letters = [
        (-1, "123 456", "en", None, 7),
        (-2, None, None, None, None),
    ]
    docs = docs.union(spark.createDataFrame(rows_without_letters, docs.schema))
    docs = docs.withColumn("score", docs.doc_id)
    columns, id_counts_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, source), name)
        id_counts_by_stage[name] = Counter(
            row.score for row in docs.select("score").collect()
        )
    identified, non_toxic, deduplicated, mixed, encoded = id_counts_by_stage.values()

    assert set(identified) <= set(documents) and len(identified) >= 0.99 * len(
        documents
    )
    retention_rates = {
        toxic: np.mean(
            [doc_id in non_toxic for doc_id in labels if labels[doc_id].toxic == toxic]
        )
        for toxic in (0, 1)
    }
    assert retention_rates[0] >= 0.98 and retention_rates[1] <= 0.2
    assert len({documents[doc_id].text for doc_id in deduplicated}) == len(
        deduplicated
    ) and set(deduplicated) < set(non_toxic)
    assert set(mixed) <= set(deduplicated) and set(mixed.values()) == {1, 2}
    assert encoded == mixed and docs.filter("NOT (parity AND round_trip)").isEmpty()


def test_pipeline_runs_on_empty_tables(spark, source, tmp_path):
    for table in ("documents", "labels"):
        queries.read_source_table(spark, source, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.fixture(scope="module")
def blank_source(spark, tmp_path_factory):
    """Write four-row source tables with nulls, empty values, a duplicate row and conflicting column names."""
    source_dir = tmp_path_factory.mktemp("blank")
    keys = [None, 100, 100, 2]
    tables = {
        "documents": make_df(
            spark, DOCUMENT_SCHEMA, [(key, key and "", None, None) for key in keys]
        ),
        "labels": make_df(
            spark,
            "doc_id bigint, toxic int",
            [(key, key and key // 100) for key in keys],
        ),
        "pages": make_df(
            spark,
            "page_id bigint, url string, html string",
            [(key, None, key and "") for key in keys],
        ),
    }
    conflicting_names = [
        "size",
        "draw",
        "target",
        "taken",
        "start",
        "held_out",
        "score",
        "fingerprint",
        "shard",
        "kept",
        "value",
    ]
    for table, df in tables.items():
        with_conflicting_columns(df, conflicting_names).write.parquet(
            str(source_dir / f"{table}.parquet")
        )
    return str(source_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mixture,
        queries.token_files,
        queries.document_languages,
        queries.document_pieces,
        queries.duplicate_components,
        queries.document_shards,
        queries.document_quality,
        queries.archived_pages,
        queries.document_toxicity,
    ],
)
def test_cli_writes_one_result_per_row_for_blank_tables(
    spark, blank_source, tmp_path, query
):
    main([query.__name__, "--source", blank_source, "--save", str(tmp_path / "result")])
    result = spark.read.parquet(str(tmp_path / "result")).collect()
    assert len(result) == 4 and not any("clutter" in tuple(row) for row in result)
