"""Test that sharding matches bit-by-bit hash prefix splitting and uses no Python workers."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewloom.llm import sharding
from tests.builders import collect_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(14)
    texts = ["é" * rng.randrange(100) for _ in range(300)] + EDGE_CASE_TEXTS
    return [
        *enumerate(texts),
        *[(7, "repeated " * 30)] * 5,
        (None, "no id"),
        (None, None),
    ]


def split_bit_by_bit(docs_df, max_bytes):
    rows = docs_df.selectExpr(
        "doc_id", "xxhash64(doc_id)", "ifnull(octet_length(text), 0)"
    ).collect()

    def split(prefix, shard_rows):
        shard_bytes = sum(size for _, _, size in shard_rows)
        if (
            shard_bytes <= max_bytes
            or len({doc_id for doc_id, _, _ in shard_rows}) == 1
        ):
            return [
                (doc_id, size, f"s{prefix}", len(prefix), shard_bytes)
                for doc_id, _, size in shard_rows
            ]
        return [
            assignment
            for child_prefix in (prefix + "0", prefix + "1")
            for assignment in split(
                child_prefix,
                [row for row in shard_rows if row[1].startswith(child_prefix)],
            )
        ]

    return Counter(
        split("", [(doc_id, f"{h % 2**64:064b}", size) for doc_id, h, size in rows])
    )


@pytest.mark.parametrize(
    ("max_bytes", "broadcast_slots"), [(1_000, 2**18), (150, 0), (10**9, 0)]
)
def test_only_oversized_shards_are_split(
    spark, corpus, monkeypatch, max_bytes, broadcast_slots
):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_SLOTS", broadcast_slots)
    conflicting_cols = dict.fromkeys(
        ("shard", "slot", "bytes", "path", "depth"), F.lit("mine")
    )
    docs_df = documents(spark, corpus).withColumns(conflicting_cols)
    sharded_df = sharding.with_shards(docs_df, max_bytes).where(
        "slot = 'mine' AND depth = 'mine'"
    )
    actual = collect_multiset(
        sharded_df, "doc_id", "n_bytes", "shard", "shard_depth", "shard_bytes"
    )
    assert actual == split_bit_by_bit(docs_df, max_bytes)


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, corpus, tmp_path):
    written_df = sharding.write_shards(
        documents(spark, corpus), str(tmp_path / "shards"), 20_000
    )
    assert collect_multiset(written_df, "doc_id", "text") == Counter(corpus)
    file_counts = Counter(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert file_counts == {
        f"shard={name}": 1 for (name,) in collect_multiset(written_df, "shard")
    }


def test_physical_plan_has_no_python_operators(spark):
    docs_df = spark.range(500).selectExpr("id AS doc_id", "repeat('x', 100) AS text")
    plan = (
        sharding.with_shards(docs_df, 5_000)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        sharding.write_shards(documents(spark, []), str(tmp_path / "shards")).collect()
        == []
    )
