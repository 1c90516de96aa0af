"""Dataset profiling: label counts, histograms, mean rating and median answer length."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.literals import collection_literal
from reviewloom.functions.text import display_name, word_count
from reviewloom.sources.scratch import materialize

LABEL_COLUMNS = ("type", "skin_type", "budget")
TOP_SKIN_TYPES = 6
NO_LABEL = "(none)"


class Binning(NamedTuple):
    """Equal-width binning config for a measure. Values above `ceiling` are clipped to it."""

    bins: int
    ceiling: float | None = None


ANSWER_BINNING = {"output_words": Binning(40, ceiling=300)}
PRODUCT_BINNING = {
    "avg_rating": Binning(40),
    "review_count": Binning(40, ceiling=100),
    "verified_pct": Binning(30),
}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value of `columns` in a single pass, as `measure`, `value`, `row_count`."""
    return (
        df.unpivot([], list(columns), "measure", "value")
        .where(F.col("value").isNotNull())
        .groupBy("measure", "value")
        .agg(F.count("*").alias("row_count"))
    )


def histograms(counts: DataFrame, binning: Mapping[str, Binning]) -> DataFrame:
    """Build a histogram over each measure's min-to-max range, including empty bins.

    `counts` is a materialized result of `value_counts`. Only the last bin includes its upper edge.
    Only the bin edges are broadcast, one row per entry in `binning`.
    """
    bin_configs = {measure: config._asdict() for measure, config in binning.items()}
    bin_config = collection_literal(
        bin_configs, "map<string,struct<bins:int,ceiling:double>>"
    )[F.col("measure")]
    clipped = counts.where(F.col("measure").isin(*binning)).withColumn(
        "value", F.least(F.col("value").cast("double"), bin_config["ceiling"])
    )
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    measure_edges = (
        clipped.groupBy("measure")
        .agg(
            (F.min("value") - margin).alias("low"),
            (F.max("value") + margin).alias("high"),
        )
        .select(
            "measure",
            _bin_edges(F.col("low"), F.col("high"), bin_config["bins"]).alias("edges"),
        )
    )
    # Compare against the edges: dividing by the bin width could round a value into the wrong bin.
    num_edges_at_or_below = F.size(
        F.filter("edges", lambda edge: edge <= F.col("value"))
    )
    last_bin = F.size("edges") - 2
    binned_counts = clipped.join(F.broadcast(measure_edges), "measure").withColumn(
        "bin", F.least(num_edges_at_or_below - 1, last_bin)
    )
    placeholder_bins = measure_edges.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), last_bin))
    )
    return (
        binned_counts.unionByName(placeholder_bins, allowMissingColumns=True)
        .groupBy(
            "measure",
            "bin",
            F.get("edges", F.col("bin")).alias("lower_edge"),
            F.get("edges", F.col("bin") + 1).alias("upper_edge"),
        )
        .agg(_total_row_count())
    )


def _bin_edges(low: Column, high: Column, num_bins: Column) -> Column:
    lower_edges = F.transform(
        F.sequence(F.lit(0), num_bins - 1),
        lambda i: low + i * ((high - low) / num_bins),
    )
    return F.array_append(lower_edges, high)


def _total_row_count() -> Column:
    return F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count")


def _median_answer_length() -> Column:
    """Compute the exact median from answer length counts, which have low cardinality."""
    return F.percentile("value", 0.5, F.col("row_count"))


def _answer_word_count() -> Column:
    return F.when(F.col("output").isNotNull(), word_count(F.col("output"))).alias(
        "output_words"
    )


def _count_answer_lengths(pairs: DataFrame) -> DataFrame:
    return materialize(value_counts(pairs.select(_answer_word_count()), ANSWER_BINNING))


def _count_product_values(products: DataFrame) -> DataFrame:
    return materialize(value_counts(products, PRODUCT_BINNING))


def answer_length_profile(pairs: DataFrame) -> DataFrame:
    """Return a histogram of answer word counts, with the median unclipped length on every row."""
    length_counts = _count_answer_lengths(pairs)
    return histograms(length_counts, ANSWER_BINNING).select(
        "bin",
        "lower_edge",
        "upper_edge",
        F.col("row_count").alias("pairs"),
        length_counts.agg(_median_answer_length()).scalar().alias("median_words"),
    )


def product_histograms(products: DataFrame) -> DataFrame:
    """Return histograms of the products' mean rating, review count and verified percentage."""
    bins = histograms(_count_product_values(products), PRODUCT_BINNING)
    return bins.withColumnRenamed("row_count", "products")


def label_distributions(pairs: DataFrame) -> DataFrame:
    """Return the count and percentage of all pairs by type, budget tier and top skin types."""
    return _distributions(_label_counts(pairs))


def _label_counts(pairs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Materialize `value_counts` for the labels and any extra string columns in a single pass."""
    labels = pairs.fillna(NO_LABEL, ["type", "budget"]).select(
        *LABEL_COLUMNS, *extra_columns
    )
    return materialize(value_counts(labels, labels.columns))


def _distributions(counts: DataFrame) -> DataFrame:
    types_and_budgets = counts.where("measure IN ('type', 'budget')").withColumn(
        "display", F.col("value")
    )
    top_skin_types = (
        counts.where("measure = 'skin_type'")
        .orderBy(F.desc("row_count"), "value")
        .limit(TOP_SKIN_TYPES)
        .withColumn("display", display_name(F.col("value")))
    )
    total_pairs = counts.where("measure = 'type'").agg(F.sum("row_count")).scalar()
    return types_and_budgets.unionByName(top_skin_types).select(
        "measure",
        F.col("value").alias("label"),
        "display",
        F.col("row_count").alias("pairs"),
        (F.col("row_count") * 100 / total_pairs).alias("share_pct"),
    )


def label_shares(pairs: DataFrame) -> DataFrame:
    """Return each label's count and percentage of the non-null values, per column in `LABEL_COLUMNS`."""
    counts = value_counts(pairs, LABEL_COLUMNS)
    totals = counts.groupBy("measure").agg(F.sum("row_count").alias("labelled"))
    return counts.join(totals, "measure").selectExpr(
        "measure",
        "value AS label",
        "row_count AS pairs",
        "100 * row_count / labelled AS share_pct",
    )


def dataset_profile(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Return the full profile of stored pairs and products as `measure`, `item`, `row_count`, `amount`.

    `amount` holds a label's percentage, a bin's lower edge or a summary statistic.
    """
    counts = _label_counts(
        pairs, _answer_word_count().cast("string").alias("output_words")
    )
    num_words = F.col("value").try_cast("int")
    length_counts = counts.where("measure = 'output_words'").withColumn(
        "value", num_words
    )
    product_value_counts = _count_product_values(products)
    bins = histograms(
        length_counts.unionByName(product_value_counts),
        ANSWER_BINNING | PRODUCT_BINNING,
    )
    summary = F.lit("summary")
    sections = [
        _distributions(counts).select("measure", "label", "pairs", "share_pct"),
        bins.select("measure", F.col("bin").cast("string"), "row_count", "lower_edge"),
        products.agg(summary, F.lit("mean_rating"), F.count("*"), F.avg("avg_rating")),
        length_counts.agg(
            summary,
            F.lit("median_output_words"),
            _total_row_count(),
            _median_answer_length(),
        ),
    ]
    return reduce(DataFrame.union, sections).toDF(
        "measure", "item", "row_count", "amount"
    )
