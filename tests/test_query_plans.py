"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from reviewloom.queries.catalog import QUERIES
from reviewloom.sources import exports

TEXT_QUERIES = [
    "clean_reviews",
    "enrich_reviews",
    "tag_votes",
    "product_aggregate",
    "top_quotes",
    "qa_pairs",
    "trace_answer_quotes",
    "capitalized_slots",
    "threshold_sweep",
    "complaint_rates",
    "rating_by_skin_type",
    "segment_subtotals",
    "category_rollup",
    "best_products_by_need",
    "unmatched_products",
    "duplicate_conflicts",
]


@pytest.fixture
def plan_of(spark, sample_data, configure, capsys):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 999})

    def explain(name):
        QUERIES[name](spark, sample_data).explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


@pytest.mark.parametrize("name", TEXT_QUERIES)
def test_text_is_cleaned_once_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("<[^>]+>") == 1
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_qa_pairs_shuffles_reviews_twice_and_listings_once(plan_of):
    shuffle_keys = extract_shuffle_keys(plan_of("qa_pairs"))
    assert shuffle_keys == ["product_id", "product_id", "product_id, clean_text"]


@pytest.mark.parametrize("name", ["top_quotes", "best_products_by_need"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["product_rating_kpis", "split_products", "approx_heavy_products"]
)
def test_unused_text_column_is_pruned_from_scan(plan_of, name):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert "text" not in read_schema


@pytest.mark.parametrize(
    "name", ["chat_text", "training_gate", "price_tiers", "domain_filter"]
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_role_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(role,user)" in plan_of("prompt_text")


def test_phrase_tagging_uses_one_text_pass_and_no_join(plan_of):
    plan = plan_of("tag_by_phrase_table")
    assert (
        plan.count("<[^>]+>"),
        plan.count("ArrowEvalPython"),
        plan.count("Join"),
    ) == (1, 1, 0)


def test_heavy_hitter_sketch_preserves_scan_parallelism(plan_of):
    plan = plan_of("approx_heavy_products")
    assert "Coalesce" not in plan
    assert "product_id" not in "".join(extract_shuffle_keys(plan))


def test_json_export_reuses_cleaned_reviews_for_totals_and_quotes(
    spark, sample_data, monkeypatch, capsys
):
    write = exports.write_product_documents
    monkeypatch.setattr(
        exports,
        "write_product_documents",
        lambda df, path: df.explain() or write(df, path),
    )
    QUERIES["product_json_export"](spark, sample_data)
    assert "<[^>]+>" not in capsys.readouterr().out
