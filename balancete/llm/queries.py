"""Queries that run each corpus operator with production settings on a full table in a directory of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from balancete.llm import (
    language,
    mixing,
    quality,
    sentence_pieces,
    sharding,
    simhash,
    toxicity,
    vector_search,
    warc,
)
from balancete.llm.columns import text_or_empty
from balancete.llm.token_records import read_token_records, write_token_records
from balancete.operators.relational import with_exclusive_running_sum
from balancete.sources.scratch import materialize, scratch_location

WEIGHT_CYCLE = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SHINGLE_WORDS = 4
BIT_RADIUS = 4
SHARDS = 8
END_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_source_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the named Parquet table from the source directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def held_out() -> Column:
    """Flag documents in the 20% holdout set excluded from training. Documents with a null ID are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def train_language_model(spark: SparkSession, source: str) -> language.LanguageModel:
    """Train the language identification model on documents outside the holdout set."""
    return language.fit_language_model(
        read_source_table(spark, source, "documents").filter(~held_out())
    )


def train_toxicity_model(spark: SparkSession, source: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on labels outside the holdout set."""
    labels = read_source_table(spark, source, "labels").filter(~held_out())
    return toxicity.fit_toxicity_model(
        read_source_table(spark, source, "documents"), labels
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return the word count each document contributes to the mixture, with its source's size and target."""
    document_sizes = mixing.with_size_and_draw(
        read_source_table(spark, source, "documents")
    ).select("doc_id", "source", "size", "draw")
    document_sizes = materialize(document_sizes, "sizes")
    plan = mixing.plan_mixture(
        document_sizes,
        mixing.cyclic_weights(document_sizes, WEIGHT_CYCLE),
        MIX_BUDGET,
        MAX_EPOCHS,
    )
    mixed = mixing.with_copy_counts(document_sizes, plan)
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def token_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records, read them back, and return each record's token offset, length and checksum."""
    output_dir = output or scratch_location(spark, "tokens")
    documents = read_source_table(spark, source, "documents")
    index = write_token_records(
        documents,
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    digests = read_token_records(index, output_dir, packed=True).selectExpr(
        "doc_id",
        "file",
        "offset",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )
    with_offsets = with_exclusive_running_sum(
        materialize(digests, "token-digests"),
        [],
        "offset",
        col("file"),
        "n_tokens",
        "start",
    )
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document."""
    predictions = language.identify_languages(
        read_source_table(spark, source, "documents"),
        train_language_model(spark, source),
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "ambiguous")


def document_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs, with parity and round-trip check results."""
    documents = read_source_table(spark, source, "documents")
    encoded = sentence_pieces.encode_pieces(
        documents, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbors of each vector whose ID is a multiple of 100, excluding itself."""
    embeddings = read_source_table(spark, source, "embeddings")
    index = materialize(vector_search.build_index(embeddings), "vector-index")
    return vector_search.search_index(index, embeddings.filter("vec_id % 100 = 0"))


def duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its connected component of near-duplicates."""
    components = simhash.find_near_duplicates(
        read_source_table(spark, source, "documents"), SHINGLE_WORDS, BIT_RADIUS
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_shards(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents sharded by ID, and return each one's shard, slot and new shard if one more shard were added."""
    documents = read_source_table(spark, source, "documents")
    sharded = sharding.write_shards(
        documents, output or scratch_location(spark, "shards"), SHARDS
    )
    content = text_or_empty().cast("binary")
    size = (length(content).cast("bigint") + 1).alias("size")
    checksum = crc32(content).alias("text_crc32")
    assignments = sharded.select(
        "doc_id", size, checksum, lit("key").alias("law"), "shard", "slot"
    )
    return sharding.with_shard(assignments, SHARDS + 1, name="grown_shard")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's base metrics, distances from its language's reference, and quality filter result."""
    documents = read_source_table(spark, source, "documents")
    profiles = materialize(
        quality.with_text_profile(documents, quality.find_common_words(documents)).drop(
            "text"
        ),
        "profiles",
    )
    scored = quality.judge(profiles, quality.fit_reference_histograms(profiles))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select(
        "doc_id", *metric_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC, read the records back through the index, and return their metadata."""
    output_dir = output or scratch_location(spark, "warc")
    records = warc.read_warc(
        warc.write_warc(read_source_table(spark, source, "pages"), output_dir),
        output_dir,
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, with the supporting terms and examples."""
    scored = toxicity.score_toxicity(
        read_source_table(spark, source, "documents"),
        train_toxicity_model(spark, source),
    )
    return scored.select("doc_id", held_out(), "score", "predicted", "cues", "evidence")
