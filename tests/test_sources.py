"""Tests for reading input files and split directories, exporting previews and scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewloom import schemas
from reviewloom.plans.preview import explore_preview, export_preview
from reviewloom.sources import deliveries
from reviewloom.sources.filesystem import FileSystem
from reviewloom.sources.scratch import Scratch, checkpoint_root
from reviewloom.sources.split_folders import read_splits
from reviewloom.sources.tables import INPUT_PARTITIONS, spread
from tests.builders import (
    collect_multiset,
    make_listing,
    pair,
    stored_pairs,
    write_jsonl,
)


def test_read_reviews_tolerates_malformed_lines(spark, tmp_path):
    # Synthetic JSON lines, most of them intentionally malformed.
    expected = {
        '{"images": [{"\\u00e9": 1.50}], "rating": 4}': (
            4.0,
            None,
            '[{"\\u00e9": 1.50}]',
        ),
        '{"rating": "4.5", "helpful_vote": 2, "images": "\\u00e9"}': (None, 2, "é"),
        '{"rating": 1, "helpful_vote": 3000000000, "images": 12.50}': (
            1.0,
            None,
            "12.50",
        ),
        '{"rating": "NaN", "helpful_vote": 2.5, "Images": 1, "images": true}': (
            None,
            None,
            "true",
        ),
        '{"rating": 5, "images": "cut': (None, None, None),
        '{"rating": 5': (None, None, None),
        "{'rating': 5}": (None, None, None),
        "upstream failed": (None, None, None),
    }
    write_jsonl(tmp_path / "part_0.jsonl", [*expected, "", " \t"])
    for ignored_file in ("part_1.jsonl.tmp", "backup_part_0.jsonl"):
        write_jsonl(tmp_path / ignored_file, [{"rating": 2}])
    df = deliveries.read_reviews(spark, str(tmp_path)).select(
        "rating", "helpful_vote", "images"
    )
    assert df.collect() == list(expected.values())


def test_reads_files_with_special_characters_in_names(spark, tmp_path):
    for name in ("part_[1].jsonl", "part_1.jsonl", "part_0 +%.jsonl", "notes.txt"):
        write_jsonl(tmp_path / name, [make_listing(name)])
    files = deliveries.list_delivered_files(spark, str(tmp_path))
    products = [
        deliveries.read_listings(spark, file).first().parent_asin for file in files
    ]
    assert products == ["part_0 +%.jsonl", "part_1.jsonl", "part_[1].jsonl"]


def test_listings_are_optional(spark, tmp_path):
    write_jsonl(tmp_path / "unfinished" / "part_0.jsonl.tmp", [make_listing()])
    write_jsonl(tmp_path / "finished" / "part_0.jsonl", [make_listing()])
    for path in (None, str(tmp_path / "absent"), str(tmp_path / "unfinished")):
        assert deliveries.read_listings_if_any(spark, path) is None
    assert (
        deliveries.read_listings_if_any(spark, str(tmp_path / "finished")).count() == 1
    )


def test_read_splits_handles_missing_or_empty_directories_and_mixed_schemas(
    spark, tmp_path
):
    for split in ("train", "val"):
        (tmp_path / split).mkdir()
    pq.write_table(
        pa.table({"output": ["a", "b"]}), tmp_path / "train" / "old 1.parquet"
    )
    pq.write_table(
        pa.table({"text": ["t"], "output": ["c"]}), tmp_path / "train" / "new.parquet"
    )
    (tmp_path / "train" / "notes.txt").write_text("not Parquet")
    pairs = read_splits(spark, str(tmp_path))
    assert set(
        collect_multiset(pairs, "folder", "file_name", "row_no", "output", "text")
    ) == {
        ("train", "old 1.parquet", 1, "a", None),
        ("train", "old 1.parquet", 2, "b", None),
        ("train", "new.parquet", 1, "c", "t"),
    }


def test_export_preview_overwrites_with_single_ordered_utf8_file(spark, tmp_path):
    rows = [pair(row_no, output='Crème "\U0001f600"\n') for row_no in range(150, 0, -1)]
    pairs = stored_pairs(spark, [*rows, pair(folder="test")])
    export_preview(pairs, str(tmp_path), rows=120)
    content = Path(export_preview(pairs, str(tmp_path))).read_text("utf-8")
    records = [json.loads(line) for line in content.splitlines()]
    assert [record["product_id"] for record in records] == [
        f"P{n}" for n in range(1, 101)
    ]
    assert list(records[0]) == schemas.PAIR.names
    assert (records[0]["input"], records[0]["skin_type"]) == ("", None)
    assert 'Crème \\"\U0001f600\\"' in content


def test_explore_preview_profiles_rows_and_labels(spark, tmp_path):
    rows = [
        pair(1, budget="low"),
        pair(2, budget="low"),
        pair(3, budget="Low"),
        pair(4, budget=""),
    ]
    preview_path = export_preview(
        stored_pairs(spark, [*rows, pair(5, type=None)]), str(tmp_path)
    )
    profile = explore_preview(spark, preview_path)
    assert (profile.row_count, profile.columns) == (5, sorted(schemas.PAIR.names))
    assert profile.first_record["instruction"] == "Is product 1 any good?"
    assert set(collect_multiset(profile.labels)) == {
        ("type", "specific_reasoned_qa", 4, 100.0),
        ("budget", "low", 2, 50.0),
        ("budget", "Low", 1, 25.0),
        ("budget", "", 1, 25.0),
    }


def test_explore_preview_handles_empty_file(spark, tmp_path):
    profile = explore_preview(
        spark, export_preview(stored_pairs(spark, []), str(tmp_path))
    )
    assert (profile.row_count, profile.first_record, profile.labels.count()) == (
        0,
        None,
        0,
    )


def test_scratch_directory_is_under_checkpoint_root_and_deleted_on_close(spark):
    with Scratch(spark) as scratch:
        assert scratch.path.startswith(checkpoint_root(spark))
        assert scratch.materialize(spark.range(3)).count() == 3
    assert not Path(urlparse(scratch.path).path).exists()


def test_preexisting_directory_is_not_deleted(spark, tmp_path):
    with pytest.raises(FileExistsError):
        FileSystem(spark).make_session_folder(str(tmp_path))
    FileSystem(spark).release_session_folder(str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scan_is_repartitioned_only_when_configured(spark, configure):
    df = spark.range(100, numPartitions=1)
    assert spread(df) is df
    configure({INPUT_PARTITIONS: 5})
    assert spread(df).rdd.getNumPartitions() == 5


def test_materialize_preserves_session_config_and_checkpoint_directory(spark):
    before = spark.conf.getAll, spark.sparkContext.getCheckpointDir()
    with Scratch(spark) as scratch:
        scratch.materialize(spark.range(3))
    assert (spark.conf.getAll, spark.sparkContext.getCheckpointDir()) == before
