"""Tests for graph algorithms against dense reference solutions and ML models on held-out data."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reviewloom.functions.hashing import is_held_out
from reviewloom.models import centrality, debias, families, recommend, text_models
from reviewloom.models.communities import Likes, detect_communities
from reviewloom.operators import components, skew
from reviewloom.operators.listings import clean_listings
from reviewloom.operators.reviews import clean_reviews
from reviewloom.queries import models as queries
from reviewloom.queries.inputs import QueryInputs
from reviewloom.sources.scratch import Scratch
from tests.builders import (
    collect_multiset,
    make_df,
    make_listing,
    raw_listings,
    raw_reviews,
    make_reviews,
)
from tests.shuffles import FORCE_SHUFFLE_CONF, count_shuffled_rows


def collect_sorted_by_product_id(df):
    return sorted(df.collect(), key=lambda row: int(row.product_id))


@pytest.mark.parametrize("last_task_edges", [0, components.LAST_TASK_EDGES])
def test_product_families_connect_long_chains_and_hubs(
    spark, monkeypatch, last_task_edges
):
    monkeypatch.setattr(components, "LAST_TASK_EDGES", last_task_edges)
    chain = [f"C{n:03}" for n in random.Random(2).sample(range(150), 150)]
    edges = [*zip(chain, chain[1:]), *((f"V{n}", "hub") for n in range(100))]
    edges += [("alone", None), ("", "single"), ("self", "self"), (None, None)]
    edges += [("\U0001f600", "\uff5e"), ("\uff5e", "\U0001f600"), ("hub", None)]
    reviews = raw_reviews(
        spark, [{"asin": child, "parent_asin": parent} for child, parent in edges * 2]
    )

    groups = [chain, ["hub", *(f"V{n}" for n in range(100))], ["\uff5e", "\U0001f600"]]
    groups += [["alone"], ["single"], ["self"]]
    expected = Counter(
        (member, min(group), len(group)) for group in groups for member in group
    )
    assert collect_multiset(families.find_product_families(reviews)) == expected


def test_copurchase_edges_come_only_from_string_arrays(spark):
    arrays = ['["B", "B", "A", "", null]', '["C"]', '["D", 1]', '"E"', "n/a", None]
    rows = [make_listing("A", bought_together=array) for array in arrays]
    rows += [make_listing(product, bought_together='["A"]') for product in (None, "")]
    edges = centrality.build_copurchase_edges(raw_listings(spark, rows))
    assert collect_multiset(edges) == {("A", "B"): 1, ("A", "C"): 1}


def test_page_rank_matches_dense_solution_within_tolerance(spark):
    rng = random.Random(4)
    edges = {(rng.randrange(3, 40), rng.randrange(60)) for _ in range(90)}
    edges |= {(0, 1), (1, 0), *((2, n) for n in range(60))}
    edges = {(source, target) for source, target in edges if source != target}
    adjacency = np.zeros((60, 60))
    adjacency[tuple(zip(*edges))] = 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / 60
    )
    expected = np.linalg.solve(
        np.eye(60) - 0.85 * transitions.T, np.full(60, 0.15 / 60)
    )

    edges_df = make_df(
        spark, [map(str, edge) for edge in edges], "product_id string, target string"
    )
    ranked = collect_sorted_by_product_id(centrality.page_rank(edges_df))
    assert [row.score for row in ranked] == pytest.approx(
        expected, rel=centrality.TOLERANCE
    )
    assert sum(row.score for row in ranked) == pytest.approx(1)
    assert [row.in_links for row in ranked] == list(adjacency.sum(axis=0))
    assert [row.out_links for row in ranked] == list(adjacency.sum(axis=1))


def test_debiased_ratings_match_dense_solution_within_tolerance(spark):
    rng = random.Random(6)
    rows = [
        (rng.randrange(20), rng.randrange(30), rng.randint(1, 5)) for _ in range(300)
    ]
    # Add skew: one user writes nearly all of one product's reviews.
    rows += [(0, 0, 1)] * 2_000
    design = np.zeros((len(rows), 50))
    for i, (product, user, _) in enumerate(rows):
        design[i, [product, 20 + user]] = 1
    ratings = np.array([row[2] for row in rows], dtype=float)
    biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(50), design.T @ (ratings - ratings.mean())
    )

    reviews = [
        (str(product), str(user), float(rating)) for product, user, rating in rows
    ]
    reviews.append(("99", None, 5.0))
    reviews_df = make_df(
        spark, reviews, "product_id string, user_id string, rating float"
    )
    result = collect_sorted_by_product_id(debias.debias_ratings(reviews_df))
    _, counts, _, adjusted = zip(*result)
    assert adjusted == pytest.approx(ratings.mean() + biases[:20], rel=debias.TOLERANCE)
    assert list(counts) == list(design[:, :20].sum(axis=0))


def test_sentiment_classifier_learns_from_text(spark, sample_data):
    scored = queries.learn_review_polarity(spark, sample_data).toPandas()
    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out.label).groupby(
        held_out.label
    ).mean().mean() > 0.85
    assert scored.score.between(0, 1).all()
    assert (scored.groupby("clean_text").score.nunique() == 1).all()
    hash_prefixes = scored.product_id.map(
        lambda key: hashlib.md5(key.encode()).hexdigest()[0]
    )
    assert (scored.held_out == hash_prefixes.isin(["0", "1", "2"])).all()


def test_saved_model_scores_new_reviews(spark, tmp_path):
    rows = [
        *make_reviews("P1", [5.0] * 3, "Lovely"),
        *make_reviews("P1", [1.0] * 3, "Awful"),
    ]
    trained = text_models.train_sentiment_classifier(
        clean_reviews(raw_reviews(spark, rows))
    )
    trained.model.save(str(tmp_path / "model"))
    new_reviews = make_df(
        spark, zip(["So lovely!", "Just awful."]), "clean_text string"
    )
    scored = PipelineModel.load(str(tmp_path / "model")).transform(new_reviews)
    assert [row.prediction for row in scored.collect()] == [1, 0]


def test_held_out_labels_do_not_leak_into_training(spark, awkward_data):
    def train_and_score(rating):
        reviews = (
            QueryInputs(spark, awkward_data).reviews().withColumn("rating", rating)
        )
        trained = text_models.train_sentiment_classifier(reviews)
        return {row[:2]: row.score for row in trained.predictions.collect()}

    original = F.col("rating")
    flipped = F.when(is_held_out(F.col("product_id")), 6 - original).otherwise(original)
    assert train_and_score(original) == pytest.approx(train_and_score(flipped))


def test_rating_imputer_beats_mean_baseline_and_fills_only_nulls(spark, sample_data):
    imputed = queries.learn_missing_ratings(spark, sample_data).toPandas()
    held_out = imputed[imputed.held_out]
    train_mean = imputed[~imputed.held_out].rating.mean()
    rmse = ((held_out.predicted_rating - held_out.rating) ** 2).mean() ** 0.5
    assert rmse < 0.8 * ((train_mean - held_out.rating) ** 2).mean() ** 0.5
    assert imputed.predicted_rating.between(1, 5).all()
    assert imputed.rating.isna().any()
    assert (
        imputed.filled_rating
        == imputed.rating.astype(float).fillna(imputed.predicted_rating)
    ).all()


def test_budget_tier_classifier_beats_majority_class_baseline(spark, data_root):
    tiers = queries.learn_budget_tier(spark, str(data_root / "sf0.1")).toPandas()
    labeled = tiers[tiers.budget_tier != "unknown"]
    held_out = labeled[labeled.held_out]
    majority_tier = labeled[~labeled.held_out].budget_tier.mode()[0]
    accuracy = (held_out.predicted_tier == held_out.budget_tier).mean()
    assert accuracy > (held_out.budget_tier == majority_tier).mean() + 0.1
    assert set(tiers.predicted_tier) == set(text_models.TIERS)


def test_training_runs_until_loss_converges(spark, sample_data):
    trained = text_models.train_budget_tier_classifier(
        QueryInputs(spark, sample_data).listings()
    )
    *_, previous_loss, final_loss = trained.model.stages[-1].summary.objectiveHistory
    assert final_loss == pytest.approx(previous_loss, rel=1e-4)


def test_models_trained_on_a_single_label_predict_that_label(spark):
    reviews = clean_reviews(raw_reviews(spark, make_reviews("P1", [5.0, 5.0])))
    listings = clean_listings(raw_listings(spark, [make_listing("P1", price="99")]))
    assert collect_multiset(
        text_models.train_sentiment_classifier(reviews).predictions, "predicted"
    ) == {(1,): 2}
    assert collect_multiset(
        text_models.train_rating_imputer(reviews).predictions, "filled_rating"
    ) == {(5,): 2}
    assert (
        text_models.train_budget_tier_classifier(listings)
        .predictions.first()
        .predicted_tier
        == "high"
    )


def test_recommendations_beat_popularity_on_held_out_likes(spark, sample_data):
    likes_by_user = defaultdict(set)
    for row in (
        QueryInputs(spark, sample_data).table("reviews").where("rating >= 4").collect()
    ):
        if row.user_id is not None and (product := row.parent_asin or row.asin):
            likes_by_user[row.user_id].add(product)
    held_out = {
        user: min(
            products,
            key=lambda product: hashlib.md5((user + product).encode()).digest(),
        )
        for user, products in likes_by_user.items()
        if len(products) >= 3
    }
    train_likes = {
        user: products - {held_out.get(user)}
        for user, products in likes_by_user.items()
    }
    popularity = Counter(
        product for products in train_likes.values() for product in products
    )
    popularity_ranking = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    recommendations = defaultdict(dict)
    for user, rank, product in queries.recommend_products(spark, sample_data).collect():
        recommendations[user][rank] = product
    assert recommendations.keys() == likes_by_user.keys()
    for user, products_by_rank in recommendations.items():
        assert sorted(products_by_rank) == list(range(1, 11))
        assert (
            len(set(products_by_rank.values()) & popularity.keys() - train_likes[user])
            == 10
        )

    hits = sum(
        product in recommendations[user].values() for user, product in held_out.items()
    )
    baseline_hits = sum(
        product
        in [item for item in popularity_ranking if item not in train_likes[user]][:10]
        for user, product in held_out.items()
    )
    assert hits > 1.25 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(8)
    likes_by_user = {
        f"U{n}": {f"P{n % 4}-{rng.randrange(25)}" for _ in range(1 + n % 7)}
        | {f"hit {n % 3}"}
        for n in range(300)
    }
    rows = [
        (user, product)
        for user, products in likes_by_user.items()
        for product in sorted(products)
    ]
    likes = Likes(make_df(spark, rows, "user_id string, product_id string"))
    catalog = {
        row.product_id: row
        for row in detect_communities(likes, Scratch(spark)).collect()
    }

    def score(user, product):
        entry = catalog[product]
        community_likes = sum(
            catalog[item].community == entry.community for item in likes_by_user[user]
        )
        return entry.fans / len(rows) + community_likes * entry.fans / (
            entry.volume + 50
        )

    actual_scores = defaultdict(list)
    for user, _, product in sorted(recommend.recommend(likes).collect()):
        actual_scores[user].append(score(user, product))
    for user, products in likes_by_user.items():
        expected_scores = sorted(
            (score(user, item) for item in catalog.keys() - products), reverse=True
        )
        assert actual_scores[user] == pytest.approx(expected_scores[:10])


def test_recommends_remaining_products_when_user_likes_nearly_all(spark):
    rows = [("collector", f"P{n}") for n in range(2_500)]
    rows += [("other", f"P{n}") for n in range(2_490, 2_503)]
    likes = Likes(make_df(spark, rows, "user_id string, product_id string"))
    recommendations = (
        recommend.recommend(likes).toPandas().groupby("user_id").product_id
    )
    assert set(recommendations.get_group("collector")) == {"P2500", "P2501", "P2502"}
    assert recommendations.get_group("other").nunique() == 10


def test_recommender_does_not_shuffle_a_row_per_candidate(
    spark, configure, monkeypatch
):
    configure(FORCE_SHUFFLE_CONF)
    rows = [
        (f"U{n}", f"P{n % 4}-{(n // 4 + k) % 15}")
        for n in range(1_000)
        for k in range(2)
    ]
    likes = Likes(make_df(spark, rows, "user_id string, product_id string"))
    shuffled_row_counts = []
    materialize = Scratch.materialize

    def materialize_spy(scratch, df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(scratch, df)

    monkeypatch.setattr(Scratch, "materialize", materialize_spy)
    recommendation_count = recommend.recommend(likes).count()
    assert max(shuffled_row_counts) < recommendation_count == 10_000


def test_community_detection_iterations_materialize_one_row_per_product(
    spark, monkeypatch
):
    rows = [(f"U{n}", f"P{n % 4}-{k}") for n in range(100) for k in range(3)]
    likes = Likes(make_df(spark, rows, "user_id string, product_id string"))
    materialized_dfs = []
    materialize = Scratch.materialize

    def materialize_spy(scratch, df):
        materialized_dfs.append(materialize(scratch, df))
        return materialized_dfs[-1]

    monkeypatch.setattr(Scratch, "materialize", materialize_spy)
    detect_communities(likes, Scratch(spark))
    hashed_like_count, *iteration_row_counts = (df.count() for df in materialized_dfs)
    assert (hashed_like_count, set(iteration_row_counts)) == (300, {12})


def test_skew_handling_does_not_change_recommendations(spark, monkeypatch):
    rng = random.Random(3)
    rows = [
        {"user_id": f"U{n}", "parent_asin": product, "rating": 5.0}
        for n in range(120)
        for product in ["hit", *(f"P{n % 3}-{rng.randrange(30)}" for _ in range(n % 6))]
    ]
    rows += [{**row, "user_id": "busy"} for row in rows[:150]]
    reviews = raw_reviews(spark, rows)

    monkeypatch.setattr(skew, "HOT_SHARE_OF_TASK", 100)
    baseline = recommend.recommend_products(reviews)
    monkeypatch.setattr(skew, "HOT_SHARE_OF_TASK", 0.07)
    monkeypatch.setattr(recommend, "_COLLECTOR_LIKES", 3)
    skew_handled = recommend.recommend_products(reviews)
    assert baseline.predictions.count() == 1_210
    assert collect_multiset(skew_handled.predictions) == collect_multiset(
        baseline.predictions
    )

    held_out = collect_multiset(
        recommend.build_likes_with_holdout(reviews).where("held_out"),
        "user_id",
        "product_id",
    )
    hits = held_out & collect_multiset(
        skew_handled.predictions, "user_id", "product_id"
    )
    assert skew_handled.quality == baseline.quality == len(hits) / len(held_out)


@pytest.mark.parametrize(
    "query",
    [
        queries.product_families,
        queries.bought_together_rank,
        queries.debiased_ratings,
        queries.learn_review_polarity,
        queries.learn_missing_ratings,
        queries.learn_budget_tier,
        queries.recommend_products,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_community_detection_terminates_when_labels_would_oscillate(spark, caplog):
    caplog.set_level("INFO", "reviewloom")
    rows = [(user, product) for user in ("U1", "U2") for product in ("P1", "P2")]
    likes = Likes(make_df(spark, rows, "user_id string, product_id string"))
    assert detect_communities(likes, Scratch(spark)).count() == 2
    assert "in 1 passes" in caplog.text
