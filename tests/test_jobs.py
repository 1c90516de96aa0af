"""End-to-end tests for the batch jobs."""

import random

import pyarrow.parquet as pq
import pytest

from reviewloom import schemas
from reviewloom.operators.splits import find_leaked_products
from reviewloom.plans.audit_deliveries import audit_folders
from reviewloom.plans.build_dataset import build_dataset, build_dataset_from_files
from reviewloom.plans.prepare_training import export_training_set, prepare_training_text
from reviewloom.plans.split_pairs import split_and_save
from reviewloom.settings import SPLITS, DatasetSettings
from reviewloom.sources.deliveries import read_reviews
from tests.builders import (
    make_arrow_table,
    collect_multiset,
    make_listing,
    pair,
    raw_listings,
    raw_reviews,
    make_review,
    make_reviews,
    stored_pairs,
    write_jsonl,
)

# These 40 product ids cover all three splits.
REVIEWS = [
    *(
        row
        for n in range(40)
        for row in make_reviews(f"A{n}", [5.0, 4.0, 4.0, 3.0, 1.0 + n % 5])
    ),
    *make_reviews("A0", [5.0]),
    *make_reviews("few", [5.0] * 4),
    *make_reviews("lamp", [5.0] * 5),
    make_review(text="Too short"),
    make_review(text=None),
    make_review(product=None),
]
LISTINGS = [
    *(make_listing(f"A{n}") for n in range(40)),
    make_listing("A0"),
    make_listing("few"),
    make_listing("unreviewed"),
    make_listing("lamp", title="Lamp"),
]


def collect_pairs(dataset):
    return collect_multiset(dataset.pairs, *schemas.PAIR.names, "folder")


def stop(_folder):
    raise InterruptedError


def collect_funnel_counts(dataset):
    return {
        row.stage: (row.row_count, row.removed)
        for row in dataset.stage_funnel.collect()
    }


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("job")
    write_jsonl(root_dir / "reviews" / "part_0.jsonl", REVIEWS[::2])
    write_jsonl(root_dir / "reviews" / "part_1.jsonl", REVIEWS[1::2])
    write_jsonl(root_dir / "listings" / "part_0.jsonl", LISTINGS)
    return root_dir


@pytest.fixture(scope="module")
def dataset(spark, root):
    return build_dataset_from_files(
        spark, *(str(root / subdir) for subdir in ("reviews", "listings", "out"))
    )


def test_build_dataset_writes_snappy_parquet_splits_and_preview(root, dataset):
    for split in SPLITS:
        files = map(pq.ParquetFile, (root / "out" / split).glob("*.parquet"))
        file = next(file for file in files if file.metadata.num_rows)
        assert file.schema_arrow.names == schemas.PAIR.names
        assert file.metadata.row_group(0).column(0).compression == "SNAPPY"
    split_sizes = dict(dataset.split_sizes.select("folder", "pairs").collect())
    preview = (root / "out" / "sample_preview.jsonl").read_text("utf-8").splitlines()
    assert (sum(split_sizes.values()), len(preview)) == (
        120,
        min(split_sizes["train"], 100),
    )
    assert find_leaked_products(dataset.pairs).isEmpty()


def test_build_dataset_reports_stage_counts_and_profile(dataset):
    assert collect_funnel_counts(dataset) == {
        "reviews_loaded": (213, None),
        "after_null_drop": (211, 2),
        "after_length": (210, 1),
        "after_dedup": (209, 1),
        "meta_loaded": (44, None),
        "meta_clean": (42, 2),
        "joined": (204, 5),
        "products": (40, None),
        "pairs": (120, None),
    }
    mean_rating = dataset.profile.where("item = 'mean_rating'").first()
    assert (mean_rating.row_count, mean_rating.amount) == (40, pytest.approx(3.8))


def test_rerun_completes_interrupted_run(spark, dataset, tmp_path):
    shuffled_reviews = random.Random(1).sample(REVIEWS * 2, len(REVIEWS) * 2)
    args = (
        raw_reviews(spark, shuffled_reviews),
        raw_listings(spark, LISTINGS),
        str(tmp_path),
    )
    with pytest.raises(InterruptedError):
        build_dataset(*args, on_split_written=stop)
    assert [split for split in SPLITS if (tmp_path / split).exists()] == ["train"]
    with pytest.raises(RuntimeError, match="has not finished"):
        prepare_training_text(spark, str(tmp_path), str(tmp_path / "training"))
    assert collect_pairs(build_dataset(*args)) == collect_pairs(dataset)


def test_resumes_only_interrupted_run_with_same_settings_and_files(
    spark, tmp_path, caplog
):
    def try_resume(**options):
        caplog.clear()
        reviews_df = read_reviews(spark, str(input_file.parent))
        with pytest.raises(InterruptedError):
            build_dataset(
                reviews_df,
                None,
                output_dir,
                resume=True,
                on_split_written=stop,
                **options,
            )
        return "Resuming" in caplog.text

    caplog.set_level("INFO", "reviewloom")
    input_file = tmp_path / "in +%" / "part_0.jsonl"
    output_dir = str(tmp_path / "out")
    write_jsonl(input_file, make_reviews("old", [5.0] * 5))
    assert not try_resume(settings=DatasetSettings(min_words=5))
    assert not try_resume()
    assert try_resume()

    write_jsonl(input_file, make_reviews("new", [5.0] * 5))
    result = build_dataset_from_files(
        spark, str(input_file.parent), None, output_dir, resume=True
    )
    assert collect_multiset(result.pairs, "product_id") == {("new",): 3}
    assert not try_resume()


def test_does_not_resume_when_input_is_not_file_backed(spark, tmp_path):
    def run_job(reviews_df):
        build_dataset(
            reviews_df, None, str(tmp_path), resume=True, on_split_written=stop
        )

    with pytest.raises(InterruptedError):
        run_job(raw_reviews(spark, REVIEWS))
    with pytest.raises(Exception, match="scanned"):
        run_job(
            spark.range(1)
            .where("raise_error('scanned') IS NULL")
            .to(schemas.RAW_REVIEW)
        )


def test_pairs_are_evaluated_once_across_all_splits(spark, tmp_path):
    evaluated_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            evaluated_count.add(len(batch))
            yield batch

    pairs_df = stored_pairs(spark, map(pair, range(60)))
    result = split_and_save(
        pairs_df.mapInArrow(count_rows, pairs_df.schema), str(tmp_path)
    )
    assert result.pairs.count() == evaluated_count.value == 60


def test_job_warns_and_continues_without_listings(spark, root, tmp_path, caplog):
    result = build_dataset_from_files(
        spark, str(root / "reviews"), str(root / "no"), str(tmp_path)
    )
    assert "No listings" in caplog.text
    pairs = result.pairs.collect()
    assert len(pairs) == 123
    assert all(
        row.budget == "unknown" and "Unknown Product" in row.output for row in pairs
    )
    assert (
        collect_funnel_counts(result)["meta_clean"],
        collect_funnel_counts(result)["joined"],
    ) == ((0, 0), (209, 0))


def test_missing_input_fails_before_overwriting_output(spark, root, dataset, tmp_path):
    with pytest.raises(FileNotFoundError):
        build_dataset_from_files(
            spark, str(tmp_path), str(root / "listings"), str(root / "out")
        )
    with pytest.raises(FileNotFoundError):
        prepare_training_text(spark, str(tmp_path / "mistyped"), str(root / "out"))
    assert dataset.pairs.count() == 120


def test_jobs_do_not_overwrite_their_input(spark, root, dataset):
    with pytest.raises(ValueError, match="would replace"):
        split_and_save(dataset.pairs, str(root / "out"))
    with pytest.raises(ValueError, match="would overwrite"):
        prepare_training_text(spark, str(root / "out"), f"file://{root}/out/")
    assert dataset.pairs.count() == 120


def test_settings_propagate_to_every_stage(spark, tmp_path):
    settings = DatasetSettings(min_words=1, min_reviews=1_000, max_reviews=50)
    inputs = (raw_reviews(spark, REVIEWS), raw_listings(spark, LISTINGS))
    result = build_dataset(*inputs, str(tmp_path), settings)
    stage_counts = collect_funnel_counts(result)
    assert (stage_counts["reviews_loaded"], stage_counts["pairs"]) == (
        (50, None),
        (0, None),
    )
    assert stage_counts["after_length"][1] == 0
    assert collect_multiset(result.profile, "measure", "row_count", "amount") == {
        ("summary", 0, None): 2
    }


def test_training_text_is_quality_filtered_before_row_limit(spark, tmp_path):
    (tmp_path / "in" / "train").mkdir(parents=True)
    rows_by_file = {
        "b.parquet": [pair(4), pair(5)],
        "a.parquet": [pair(1), pair(2, output="No"), pair(3)],
    }
    for name, rows in rows_by_file.items():
        pq.write_table(
            make_arrow_table(rows, schemas.PAIR), tmp_path / "in" / "train" / name
        )

    result = prepare_training_text(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert set(collect_multiset(result.gate_counts)) == {
        ("train", 5, 4),
        ("val", 0, 0),
        ("test", 0, 0),
    }

    exported_df = export_training_set(result.texts, str(tmp_path / "out"), rows=3)
    exported_text = "".join(text for (text,) in exported_df.collect())
    assert [n for n in range(1, 6) if f"Is product {n} any good?" in exported_text] == [
        1,
        3,
        4,
    ]


def test_audit_line_numbers_are_continuous_across_file_splits(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 3_000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    # Synthetic, deliberately malformed lines.
    malformed_lines = {1: "{} trailing", 77: '{"rating": "high"}', 78: "", 200: "[]"}
    write_jsonl(
        tmp_path / "in" / "part_0.jsonl",
        [malformed_lines.get(n, make_review()) for n in range(1, 201)],
    )
    write_jsonl(tmp_path / "in" / "part 1.tmp", [make_review(), '{"text": "cut'])

    audit = audit_folders(
        spark, {"reviews": str(tmp_path / "in")}, str(tmp_path / "out")
    )
    assert set(collect_multiset(audit.files)) == {
        ("reviews", "part_0.jsonl", True, 200, 1, 2, 1, 196),
        ("reviews", "part 1.tmp", False, 2, 0, 1, 0, 1),
    }
    assert set(
        collect_multiset(audit.quarantine, "file_name", "line_no", "reason", "raw_line")
    ) == {
        ("part_0.jsonl", 1, "broken", malformed_lines[1]),
        ("part_0.jsonl", 77, "mistyped", malformed_lines[77]),
        ("part_0.jsonl", 200, "broken", malformed_lines[200]),
        ("part 1.tmp", 2, "broken", '{"text": "cut'),
    }
