"""End-to-end tests that run every CLI command in typical workflows."""

import os

import pytest

from reviewloom.cli import main
from reviewloom.operators.tokens import DEFAULT_TOKENIZER
from tests.builders import make_listing, make_reviews, write_jsonl


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands `~` to a temporary directory of raw input files."""
    reviews = [
        row for n in range(3) for row in make_reviews(f"P{n}", [1.0] * 5, "Acne")
    ]
    write_jsonl(tmp_path / "reviews" / "part_0.jsonl", [*reviews, "not JSON"])
    write_jsonl(
        tmp_path / "listings" / "part_0.jsonl", [make_listing("P0"), make_listing("P1")]
    )

    def run_command(command_line):
        main([arg.replace("~", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def rows_in(spark, tmp_path):
    return lambda subdir: spark.read.parquet(str(tmp_path / subdir)).count()


def test_builds_training_set_from_raw_files(run, rows_in, caplog):
    run("audit-files --reviews ~/reviews --output ~/audit")
    assert rows_in("audit/quarantine") == 1

    run("build-dataset --reviews ~/reviews --listings ~/listings --output ~/dataset")
    assert rows_in("dataset/{train,val,test}") == 6
    assert "stage=pairs, row_count=6" in caplog.text
    assert "acne" in run("explore-preview ~/dataset/sample_preview.jsonl")

    path_args = "--dataset ~/dataset --output ~/training"
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    run(f"prepare-training {path_args} --rows 2 --tokenizer {tokenizer_path}")
    assert rows_in("training/export") == 2
    assert "over_limit=0" in caplog.text
    run(f"batch-training {path_args} --batch-size 2")
    assert rows_in("training/batches") == rows_in("training/train")

    run(
        "stream-training --dataset ~/dataset --output ~/streamed --checkpoint ~/progress"
    )
    assert rows_in("streamed/kept") == 6


def test_warehouse_stream_merge_compact_and_read(run, rows_in):
    run(
        "stream-reviews --warehouse ~/store --reviews ~/reviews --checkpoint ~/progress"
    )
    run("merge-listings --warehouse ~/store ~/listings")
    run("merge-reviews --warehouse ~/store ~/reviews/part_0.jsonl")
    redundant_paths = run("compact --warehouse ~/store")
    assert "/reviews/0000000002-delta-" in redundant_paths
    assert "/reviews/0000000001-delta-" not in redundant_paths

    expected_counts = {
        "reviews": 15,
        "products": 2,
        "quotes": 6,
        "pairs": 6,
        "daily_tags": 1,
        "spikes": 21,
    }
    for table, row_count in expected_counts.items():
        run(f"read {table} --warehouse ~/store --save ~/saved/{table}")
        assert rows_in(f"saved/{table}") == row_count


def test_runs_query_by_name(run, sample_data):
    assert "budget_tier" in run(f"query price_tiers --data {sample_data}")
    with pytest.raises(SystemExit):
        run(f"query no_such_query --data {sample_data}")
