"""Adjust product ratings for reviewer bias and small sample sizes.

A rating is modelled as the global mean plus a product offset and an author offset, with a ridge
penalty on all offsets. Eliminating the author offsets leaves a linear system in the products. It
is solved by conjugate gradients, which unlike alternating means also converges quickly when one
author writes most of a product's reviews. The solver is matrix-free: each matrix-vector product
takes two joins.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.skew import HotKeys
from reviewloom.sources.scratch import Scratch, materialize

REGULARIZATION = 5.0
TOLERANCE = 5e-4

_MAX_ITERATIONS = 1_000

# Floor for the scale, since a relative tolerance is meaningless for an adjusted rating near zero.
_MIN_SCALE = 1e-3


def debias_ratings(
    reviews: DataFrame,
    penalty: float = REGULARIZATION,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute each product's raw `avg_rating`, and `adjusted_rating` within a relative `tolerance`.

    Expects cleaned reviews and ignores those with a null `user_id`.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the offsets are not unique.")
    with Scratch(reviews.sparkSession) as scratch:
        system = _OffsetSystem.of(reviews, penalty, scratch)
        solution = _solve_conjugate_gradient(system, tolerance, scratch)
        adjusted = (F.col("offset") + system.mean).alias("adjusted_rating")
        return materialize(
            solution.select("product_id", "review_count", "avg_rating", adjusted)
        )


@dataclass(frozen=True)
class _OffsetSystem:
    """Linear system for the product offsets, stored as one row per (product, author) pair."""

    cells: DataFrame
    mean: float
    penalty: float
    hot_products: HotKeys
    hot_authors: HotKeys

    @classmethod
    def of(
        cls, reviews: DataFrame, penalty: float, scratch: Scratch
    ) -> "_OffsetSystem":
        cells = scratch.materialize(
            reviews.where(F.col("user_id").isNotNull())
            .groupBy("product_id", "user_id")
            .agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars"))
        )
        (mean,) = cells.selectExpr("coalesce(sum(stars) / sum(reviews), 0)").first()
        hot_keys = [HotKeys.find(cells, [key]) for key in ("product_id", "user_id")]
        return cls(cells, mean, penalty, *hot_keys)

    def initial_state(self) -> DataFrame:
        """Return each product's zero offset, `residual`, and matrix `diagonal` and `margin`.

        `margin` is the row sum. All off-diagonal entries are non-positive, so the error in any
        offset is bounded by the maximum ratio of absolute residual to margin.
        """
        centred = self.cells.withColumn(
            "amount", F.col("stars") - F.col("reviews") * self.mean
        )
        author_share = F.col("reviews") / F.col("author_weight")
        return (
            self._with_author_offsets(centred)
            .groupBy("product_id")
            .agg(
                F.expr("sum(reviews) AS review_count"),
                F.expr("sum(stars) / sum(reviews) AS avg_rating"),
                F.expr("sum(amount - reviews * author_offset) AS residual"),
                (F.sum(F.col("reviews") * (1 - author_share)) + self.penalty).alias(
                    "diagonal"
                ),
                ((F.sum(author_share) + 1) * self.penalty).alias("margin"),
            )
            .withColumns({"offset": F.lit(0.0), "direction": F.lit(0.0)})
        )

    def with_response(self, state: DataFrame) -> DataFrame:
        """Add `response`, the system matrix multiplied by the search `direction`."""
        with_direction = self.hot_products.join(
            self.cells, state.select("product_id", "direction"), "user_id"
        )
        unpenalized = (
            self._with_author_offsets(
                with_direction.withColumn("amount", F.expr("reviews * direction"))
            )
            .groupBy("product_id")
            .agg(F.expr("sum(amount - reviews * author_offset) AS response"))
        )
        penalized = F.col("response") + F.col("direction") * self.penalty
        return state.join(unpenalized, "product_id").withColumn("response", penalized)

    def _with_author_offsets(self, cells: DataFrame) -> DataFrame:
        """Add `author_offset`, the ridge estimate fitted to each author's `amount` values."""
        weight = F.sum("reviews") + self.penalty
        authors = cells.groupBy("user_id").agg(
            weight.alias("author_weight"),
            (F.sum("amount") / weight).alias("author_offset"),
        )
        return self.hot_authors.join(cells, authors, "product_id")


def _solve_conjugate_gradient(
    system: _OffsetSystem, tolerance: float, scratch: Scratch
) -> DataFrame:
    """Solve the system by conjugate gradients with a Jacobi (diagonal) preconditioner."""
    offset = F.col("offset")
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / F.col("diagonal")
    scale = F.greatest(F.min(F.abs(offset + system.mean)), F.lit(_MIN_SCALE))
    exceeds_tolerance = F.max(F.abs(residual) / F.col("margin")) > scale * tolerance

    state = scratch.materialize(system.initial_state())
    previous_rho = float("inf")
    for _ in range(_MAX_ITERATIONS):
        should_continue, rho = state.agg(
            exceeds_tolerance, F.sum(residual * preconditioned)
        ).first()
        if not should_continue:
            return state
        updated = state.withColumn(
            "direction", preconditioned + direction * (rho / previous_rho)
        )
        state = scratch.materialize(system.with_response(updated))
        step = rho / state.agg(F.sum(direction * F.col("response"))).first()[0]
        state = state.withColumns(
            {
                "offset": offset + direction * step,
                "residual": residual - F.col("response") * step,
            }
        ).drop("response")
        previous_rho = rho
    raise RuntimeError(f"The offsets did not converge in {_MAX_ITERATIONS:,} steps.")
