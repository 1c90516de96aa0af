"""Test that each pipeline stage is applied and preserves the document schema."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewloom.sources.scratch import materialize
from tests.llm.corpus import documents, generate_sentences, words_of


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(24)
    texts = {n: generate_sentences(rng, "en" if n % 2 else "fr") for n in range(30)}
    passage = " ".join(words_of(texts[3])[20:80])
    unique_text = generate_sentences(rng)
    texts |= {30: None, 31: "", 32: "12 34", 33: texts[1], 34: f"{texts[5]} ed"}
    texts |= {
        35: f"{passage}\n{unique_text}",
        37: passage,
        39: generate_sentences(rng, count=30_000),
    }
    rows = [
        (n, text, ["a", "b", None][n % 3], "en" if n % 2 else "fr", len(text or ""))
        for n, text in texts.items()
        if n != 34
    ]
    rows += [rows[0], (34, texts[34]), (None, generate_sentences(rng), "b")]
    conflicting_cols = dict.fromkeys(
        ("n_words", "score", "size", "row", "others"), F.lit("mine")
    )
    docs_df = input_df = documents(spark, rows).withColumns(conflicting_cols)

    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        outputs.append(docs_df.collect())
    filtered, deduped, trimmed, mixed, packed = outputs

    assert {row.doc_id for row in filtered} == {None, *texts} - {30, 31, 32}
    assert Counter(row.doc_id for row in deduped) == Counter(
        {None, *texts} - {*range(30, 35)}
    )
    assert {row.doc_id for row in set(deduped) - set(trimmed)} == {35, 37}
    assert [(row.text, row.n_chars) for row in set(trimmed) - set(deduped)] == [
        (unique_text, len(unique_text))
    ]
    assert set(mixed) <= set(trimmed)
    assert {copies for row, copies in Counter(mixed).items() if row.source != "a"} == {
        3
    }
    assert sum(row.n_words for row in packed) == sum(
        len(words_of(row.text)) for row in mixed
    )
    assert max(Counter((row.bin_id, row.doc_id) for row in packed).values()) == 1


@pytest.mark.parametrize("rows", [[], [(1, "some words", "a", "en", 10)]])
def test_run_handles_empty_or_single_document_input(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [chunk.text for chunk in chunks] == [row[1] for row in rows]
