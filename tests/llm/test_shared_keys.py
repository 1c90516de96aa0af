"""Tests for packed record shuffles and shared key detection, using very small task sizes."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reviewloom.llm.arrays import splitmix64, concat_ranges
from reviewloom.llm.frames import with_text_hash
from reviewloom.llm.packets import PACKET_SCHEMA, RecordShuffle
from reviewloom.llm.shared_keys import KeyLists, TaskSizing, find_shared_keys
from reviewloom.llm.texts import Words
from tests.builders import collect_multiset
from tests.llm.corpus import documents, random_words


def test_multi_step_shuffle_preserves_records_and_limits_fan_out(spark):
    record_dtype = np.dtype([("number", "i8")])
    shuffle = RecordShuffle(
        record_dtype,
        lambda records: records["number"] % 50,
        50,
        4,
        ascending=["number"],
    )
    packet_tables = [
        shuffle.pack(np.arange(start, start + 500).view(record_dtype), sender=start)
        for start in range(0, 5_000, 500)
    ]
    assert shuffle.steps == 3
    assert max(map(len, packet_tables)) <= 4
    totals_df = shuffle.apply(
        spark.createDataFrame(pa.concat_tables(packet_tables), PACKET_SCHEMA),
        lambda group, records: pa.table(
            {"group": [group], "total": [records["number"].sum()]}
        ),
        "group long, total long",
    )
    assert collect_multiset(totals_df) == Counter(
        (group, sum(range(group, 5_000, 50))) for group in range(50)
    )


def find_shared_words(spark, rows, exact, sizing):
    def extract_keys(batch):
        word_hashes = Words.of(batch["text"]).hashes()
        return KeyLists(
            np.arange(len(word_hashes)),
            word_hashes,
            splitmix64(word_hashes.values),
            concat_ranges(0, word_hashes.counts),
        )

    def build_output_columns(shared):
        names = ("doc_id", "value", "count", "first_doc_id")
        return {name: shared.records.values[name].copy() for name in names}

    output_schema = "doc_id long, value int, count long, first_doc_id long"
    documents_df = with_text_hash(documents(spark, rows))
    return find_shared_keys(
        documents_df,
        extract_keys,
        build_output_columns,
        output_schema,
        3_000,
        exact,
        sizing,
    )


@pytest.mark.parametrize("exact", [True, False])
def test_returns_every_shared_key_with_count_and_first_doc_id(spark, exact):
    rng = random.Random(1)
    rows = [
        (n - 50, " ".join(["hot"] * 10 + random_words(rng, 20, 3_000)))
        for n in range(100)
    ]
    doc_ids_by_word = defaultdict(set)
    for doc_id, text in rows:
        for word in text.split():
            doc_ids_by_word[word].add(doc_id)
    expected = Counter(
        (doc_id, position, len(doc_ids_by_word[word]), min(doc_ids_by_word[word]))
        for doc_id, text in rows
        for position, word in enumerate(text.split())
        if len(doc_ids_by_word[word]) > 1
    )
    sizing = TaskSizing(bucket_keys=100, max_fan_out=8)
    assert collect_multiset(find_shared_words(spark, rows, exact, sizing)) == expected


def test_hot_key_does_not_skew_buckets(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(n, " ".join(["hot"] * 50 + random_words(rng, 100))) for n in range(300)]
    shuffle_inputs = []
    original_group_by = type(spark.range(0)).groupBy
    monkeypatch.setattr(
        type(spark.range(0)),
        "groupBy",
        lambda packets_df, *keys: shuffle_inputs.append(packets_df)
        or original_group_by(packets_df, *keys),
    )
    find_shared_words(spark, rows, True, TaskSizing(bucket_keys=150))
    bucket_sizes = [
        size
        for _, size in original_group_by(shuffle_inputs[0], "group")
        .sum("size")
        .collect()
    ]
    assert len(bucket_sizes) == 20
    assert max(bucket_sizes) < 1.3 * sum(bucket_sizes) / 20
