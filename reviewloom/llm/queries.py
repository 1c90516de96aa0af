"""Queries that run each operator with production settings on a data directory's Parquet tables.

The tables are `documents`, `labels` (`doc_id`, `quality`) and `embeddings` (`vec_id`, `embedding`).
Queries expressible in plain SQL have a DuckDB reference file of the same name in this directory.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm import (
    jaccard_join,
    language_id,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
    token_files,
    vector_search,
)
from reviewloom.queries.inputs import resolve_output_folder
from reviewloom.sources.filesystem import join_path
from reviewloom.sources.scratch import Scratch

SOURCE_WEIGHTS = mixing.cyclic_weights(1, 2, 3)

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def get_reference_sql(name: str) -> str:
    """Return a query's DuckDB reference SQL, which is written for clarity rather than scale."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table with all of its columns."""
    return _read_table(spark, data_dir, "documents")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with 20% of the labels held out."""
    documents = read_documents(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    labels_df = _read_table(spark, data_dir, "labels").where(~is_held_out)
    model = quality_classifier.fit_quality_model(documents, labels_df)
    scored_df = quality_classifier.with_quality_scores(
        documents.select("doc_id", "text"), model
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    documents = read_documents(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    model = language_id.fit_language_model(documents.where(~is_held_out))
    return language_id.with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family_pred"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 90% similarity of three-word shingles."""
    documents = read_documents(spark, data_dir)
    clusters_df = jaccard_join.find_duplicate_clusters(
        documents, shingle_words=3, threshold=0.9
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum.

    The default tokenizer is loaded from the directory in the `TOKENIZER_DIR` environment variable.
    """
    folder = resolve_output_folder(spark, output)
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    token_files.write_token_files(
        read_documents(spark, data_dir), folder, tokenizer_file, END_ID
    )
    return token_files.read_token_files(spark, folder).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mix."""
    documents = read_documents(spark, data_dir).select("doc_id", "source", "text")
    with Scratch(spark) as scratch:
        sizes_df = scratch.materialize(mixing.with_sizes(documents).drop("text"))
        mix_df = mixing.with_copy_counts(sizes_df, SOURCE_WEIGHTS)
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, language profile distances and quality filter result."""
    documents = read_documents(spark, data_dir)
    profiles = quality_rules.fit_language_profiles(documents)
    checked_df = quality_rules.with_quality_checks(
        documents.select("doc_id", "text"), profiles
    )
    return checked_df.drop("text")


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as size-bounded shards and read back each document's shard assignment."""
    sharded_df = sharding.write_shards(
        read_documents(spark, data_dir), resolve_output_folder(spark, output)
    )
    return sharded_df.select("doc_id", "n_bytes", "shard", "shard_depth", "shard_bytes")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for each `vec_id` divisible by 20."""
    vectors_df = vector_search.quantize_embeddings(
        _read_table(spark, data_dir, "embeddings")
    )
    queries_df = vectors_df.where(F.col("vec_id") % 20 == 0)
    return vector_search.top_inner_products(
        queries_df, vector_search.build_index(vectors_df), k=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a remaining-text digest."""
    deduped_df = substring_dedup.remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    kept_sha256 = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", kept_sha256, "longest_repeat"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences and return the position of every chunk."""
    return packing.pack_documents(read_documents(spark, data_dir))


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
