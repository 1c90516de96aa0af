"""Tests for token id round trips through the rANS coder and token files, and for corruption detection."""

import os
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewloom.llm import tokenizing
from reviewloom.llm.rans import RansCoder, CorruptBlockError, normalize_frequencies
from reviewloom.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_sentences


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def zipf_ids(count):
    return (np.random.default_rng(count).zipf(1.2, count) % 70_000).astype(np.uint32)


def make_coder(ids):
    return RansCoder(normalize_frequencies(np.bincount(ids, minlength=1)))


@pytest.mark.parametrize("count", [0, 1, 5, 2_048, 2_049, 300_000])
def test_block_round_trip_preserves_ids(count):
    ids = zipf_ids(count)
    coder = make_coder(ids)
    assert np.array_equal(coder.decode(coder.encode(ids)), ids)


def test_single_repeated_id_encodes_to_empty_stream():
    ids = np.full(10_000, 7, np.uint32)
    block = make_coder(ids).encode(ids)
    assert block.stream == b""
    assert np.array_equal(make_coder(ids).decode(block), ids)


def test_encoded_size_is_close_to_entropy():
    ids = zipf_ids(1_000_000)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    block = make_coder(ids).encode(ids)
    bits_per_token = 8 * (len(block.stream) + len(block.states)) / len(ids)
    assert bits_per_token < 1.02 * -(probabilities * np.log2(probabilities)).sum()


def test_only_corrupted_segment_fails_to_decode():
    ids = zipf_ids(40_000)
    coder = make_coder(ids)
    block = coder.encode(ids)
    # Corrupt the first segment by flipping one bit.
    corrupted_block = replace(
        block, stream=bytes([block.stream[0] ^ 64]) + block.stream[1:]
    )
    with pytest.raises(CorruptBlockError):
        coder.decode(corrupted_block)
    assert np.array_equal(
        coder.decode(corrupted_block, 12_345, 31_000), ids[12_345:31_000]
    )


def test_rejects_id_missing_from_frequency_table():
    with pytest.raises(ValueError, match="missing"):
        make_coder(np.array([0, 2])).encode(np.array([1]))


@pytest.mark.parametrize(
    ("name", "reuses_words"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_encoder_matches_reference_tokenizer(name, reuses_words, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 5_000)
    rng = random.Random(8)
    fragments = [
        *"aAZéÉßİıΣσ1.,!?)#$'\"-<|> \t\n\v\x00\x1c\x85 ́̌日😀",
        "'s",
        "'LL",
        "the",
    ]
    fragments += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "J",
        "×",
        "ª",
        "µ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)]
    encoder = tokenizing.TextEncoder(Path(tokenizer_file(name)).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert encoder.reuses_words == reuses_words
    for start in range(0, len(texts), 100):
        batch = texts[start : start + 100]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(batch))] == expected


def test_token_files_store_all_rows_in_doc_id_order_and_support_range_reads(
    spark, tmp_path
):
    rng = random.Random(9)
    output_dir = str(tmp_path / "tokens")
    rows = list(
        enumerate([generate_sentences(rng) for _ in range(60)] + EDGE_CASE_TEXTS, -5)
    )
    rows += [rows[0], (3, "the same id"), (None, "no id")]
    documents_df = documents(spark, rows).withColumns(
        dict.fromkeys(("ids", "start", "file"), F.lit(0))
    )
    write_token_files(
        documents_df,
        output_dir,
        tokenizer_file(),
        end_id=1,
        file_text_bytes=50_000,
        block_text_bytes=8_000,
    )

    stored_rows = read_token_files(spark, output_dir).collect()
    token_stream = []
    stored_rows.sort(key=lambda row: row.start)
    for row in stored_rows:
        assert row.start == len(token_stream)
        token_stream += np.frombuffer(row.ids, "<u4").tolist()
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows[:-1]),
        None,
    ]
    encode = Tokenizer.from_file(tokenizer_file()).encode
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in stored_rows
    ) == Counter(
        (doc_id, *encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text in rows
    )
    chunks = sorted(read_token_range(spark, output_dir, 1_234, 9_876).collect())
    assert [token for chunk in chunks for token in chunk.token_ids] == token_stream[
        1_234:9_876
    ]


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    args = (documents(spark, []), str(tmp_path / "tokens"), tokenizer_file(), 1)
    write_token_files(*args)
    assert read_token_files(spark, args[1]).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(*args)
