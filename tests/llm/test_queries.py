"""Test the built-in queries against the sample tables."""

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reviewloom.llm import queries
from tests.builders import collect_multiset
from tests.llm.corpus import brute_force_kept_words, words_of


@pytest.fixture(scope="module")
def quality_of(sample_data):
    labels = pq.read_table(f"{sample_data}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in labels}


@pytest.mark.parametrize("name", ["similar_documents", "nearest_vectors"])
def test_query_matches_reference_sql(spark, sample_data, name):
    actual = getattr(queries, name)(spark, sample_data).toArrow()
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_data}/{table}.parquet'")
        expected = conn.sql(queries.get_reference_sql(name))
        assert actual.column_names == expected.columns
        assert Counter(zip(*actual.to_pydict().values())) == Counter(
            expected.fetchall()
        )


def test_quality_scores_match_held_out_labels(
    spark, sample_data, sample_documents, quality_of
):
    rows = queries.quality_scores(spark, sample_data).collect()
    assert len(rows) == len(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        eval_rows = [
            row for row in rows if row.held_out and quality_of.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in eval_rows]) >= 0.9


def test_language_predictions_match_held_out_labels(
    spark, sample_data, sample_documents
):
    rows = sorted(queries.predicted_languages(spark, sample_data).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    pairs = zip(rows, sample_documents, strict=True)
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        > 0.98
    )


def test_quality_verdicts_match_labels(spark, sample_data, quality_of):
    rows = queries.quality_verdicts(spark, sample_data).where("n_words >= 50").collect()
    for label in (0, 1):
        eval_rows = [row for row in rows if quality_of.get(row.doc_id) == label]
        assert np.mean([row.kept == label for row in eval_rows]) >= 0.95


def test_token_stream_includes_every_document(spark, sample_data, sample_documents):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    expected, offset = [], 0
    for row in sample_documents:
        token_ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        expected.append(
            (
                row["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
        )
        offset += len(token_ids)
    assert collect_multiset(queries.token_stream(spark, sample_data)) == Counter(
        expected
    )


def test_repeated_passages_match_brute_force(spark, sample_data, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    expected = []
    for (doc_id, text), kept_words in zip(
        rows, brute_force_kept_words(rows, 50), strict=True
    ):
        n_words = len(words_of(text))
        digest = hashlib.sha256(" ".join(kept_words).encode()).hexdigest()
        expected.append((doc_id, n_words, n_words - len(kept_words), digest))
    actual_df = queries.repeated_passages(spark, sample_data).drop("longest_repeat")
    assert collect_multiset(actual_df) == Counter(expected)


def test_source_mix_matches_corpus_word_count(spark, sample_data, sample_documents):
    mixed_df = queries.source_mix(spark, sample_data)
    source_totals = mixed_df.groupBy("source", "target").sum("taken").collect()
    total_words = sum(len(words_of(row["text"])) for row in sample_documents)
    assert sum(target for _, target, _ in source_totals) == pytest.approx(total_words)
    assert all(
        sampled == pytest.approx(target, rel=0.03)
        for _, target, sampled in source_totals
    )


def test_shards_and_sequences_include_every_document(
    spark, sample_data, sample_documents
):
    sizes = Counter(
        (row["doc_id"], len(row["text"].encode())) for row in sample_documents
    )
    assert (
        collect_multiset(
            queries.document_shards(spark, sample_data), "doc_id", "n_bytes"
        )
        == sizes
    )
    chunks_df = queries.packed_documents(spark, sample_data)
    n_words, n_bins = chunks_df.selectExpr(
        "sum(n_words)", "count(DISTINCT bin_id)"
    ).first()
    assert n_words == sum(len(words_of(row["text"])) for row in sample_documents)
    assert n_words > 0.95 * 2048 * n_bins
