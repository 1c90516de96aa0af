"""Mix sources to target weights using pivotal sampling (dependent rounding).

Upsampling a source by 2.3 takes each document twice, and a third time with probability 0.3. Sampled
independently, those extra copies would miss the target by many documents. The pivotal method
(Deville and Tillé, "Unequal probability sampling without replacement through a splitting method",
1998) pairs two undecided documents and randomly transfers expected word count between them until
one is decided. This preserves both the inclusion probabilities and the total.

Each source's documents are hash-partitioned into the bounded-size leaves of a tree. Each node
passes at most one undecided document to its parent, and only the one left at the root is rounded.
That document tends to be long, so the root runs several trials and keeps the one with the smallest
rounding error.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.arrays import splitmix64
from reviewloom.llm.frames import with_text_metrics
from reviewloom.llm.texts import Words
from reviewloom.sources.scratch import Scratch
from reviewloom.sources.tables import constant_table

MAX_COPIES = 3

NODE_DOCUMENTS = 1024
LEAF_WORDS = 2**22
ROOT_RUNS = 32

MAX_SOURCES = 100_000
"""Caps the table of targets broadcast to every executor. Exceeding it raises an error."""

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
"""A weight per source, or a function that computes the weights from the sorted sources."""


def cyclic_weights(*pattern: float) -> Weights:
    """Assign weights by cycling `pattern` over the sources, sorted by code point with null last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def with_sizes(documents: DataFrame) -> DataFrame:
    """Add `size`, the number of words in the text."""
    return with_text_metrics(
        documents, lambda texts: {"size": Words.of(texts).counts}, "size long"
    )


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_copies: int,
) -> dict[Source, Fraction]:
    """Allocate `share` of the total by weight, capping each source at `max_copies` times its size.

    Any excess is redistributed among the other sources by weight. A source with no weight gets 0.
    """
    if share < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("Neither the share nor a weight can be negative.")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    budget = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        cap = Fraction(max_copies * sizes[source])
        targets[source] = min(budget * active_weights[source] / remaining_weight, cap)
        budget = budget - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def with_copy_counts(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    node_documents: int = NODE_DOCUMENTS,
) -> DataFrame:
    """Compute how many times each row appears in the mix, from its `doc_id`, `source` and `size`.

    Adds the source's `source_size` and `target`, and the row's `copies` and sampled word count
    (`taken`). Each source's total is off target by at most half of one of its documents. Null is
    treated as a regular source, rows with a zero or null size get no copies, and duplicate rows are
    sampled separately. The result depends on the seed and the rows, not on order or partitioning.
    """
    if node_documents < 2:
        raise ValueError("A node needs room for two documents to meet.")
    rows = documents.select(
        F.struct("*").alias("row"),
        "source",
        F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "source", "size").alias("draw"),
    )
    plan, n_nodes = _build_sampling_plan(
        rows, weights, share, max_copies, node_documents
    )
    undecided = rows.join(F.broadcast(plan), F.expr("source <=> planned")).select(
        *rows.columns,
        "source_size",
        "target",
        F.when(F.col("size") > 0, F.floor("rate")).otherwise(0).alias("copies"),
        (F.col("rate") % 1 * F.col("size")).alias("mass"),
        F.pmod("draw", "leaves").alias("node"),
        (F.col("leaves") - 1).alias("last_node"),
    )

    scratch = Scratch(documents.sparkSession)
    decided_by_level = []
    while True:
        level = scratch.materialize(
            _sample_within_nodes(undecided, len(decided_by_level))
        )
        if n_nodes == 1:
            break
        decided_by_level.append(level.where("mass = 0"))
        parents = {
            name: F.floor(F.col(name) / node_documents)
            for name in ("node", "last_node")
        }
        undecided = level.where("mass > 0").withColumns(parents)
        n_nodes = math.ceil(n_nodes / node_documents)

    copies = F.col("copies") + (2 * F.col("mass") > F.col("size")).cast("int")
    outcome = F.struct(
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )
    output_cols = ("source_size", "target", "copies", "taken")
    return (
        reduce(DataFrame.union, decided_by_level, level)
        .select("row.*", outcome.alias("__outcome"))
        .withColumns({name: F.col("__outcome")[name] for name in output_cols})
        .drop("__outcome")
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return each document unchanged, repeated as many times as `with_copy_counts` assigns."""
    rows = documents.select(F.struct("*").alias("document"), "doc_id", "source", "text")
    copy_counts = with_copy_counts(
        with_sizes(rows).drop("text"), weights, share, max_copies, seed
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return copy_counts.select("document", repeats).select("document.*")


def pivotal_sample(
    sizes: np.ndarray, masses: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run sequential pivotal sampling and return each document's extra copies and residual mass.

    A mass is a document's size times its probability of an extra copy. Draws are in [0, 1).
    """
    extra_copies = np.zeros(len(sizes), np.int64)
    residuals = np.zeros(len(sizes))
    undecided = np.flatnonzero(masses > 0).tolist()
    if not undecided:
        return extra_copies, residuals
    sizes = sizes.tolist()
    masses = masses.tolist()
    draws = draws.tolist()
    pivot = undecided[0]
    pivot_mass = masses[undecided[0]]
    for candidate in undecided[1:]:
        total = pivot_mass + masses[candidate]
        max_mass = min(total, sizes[pivot])
        min_mass = max(total - sizes[candidate], 0)
        pivot_gains = draws[candidate] * (max_mass - min_mass) < pivot_mass - min_mass
        recipient, donor = (pivot, candidate) if pivot_gains else (candidate, pivot)
        if total >= sizes[recipient]:
            extra_copies[recipient], pivot, pivot_mass = (
                1,
                donor,
                total - sizes[recipient],
            )
        else:
            pivot, pivot_mass = recipient, total
    residuals[pivot] = pivot_mass
    return extra_copies, residuals


def _build_sampling_plan(
    rows: DataFrame,
    weights: Weights,
    share: float,
    max_copies: int,
    node_documents: int,
) -> tuple[DataFrame, int]:
    """Return a table of `target`, sampling `rate` and `leaves` per source, and the max `leaves`."""
    totals = rows.groupBy("source").agg(F.sum("size"), F.count("*"))
    source_stats = totals.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources to weigh.")
    sizes = {source: size for source, size, _ in source_stats}
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_source_targets(sizes, weights, share, max_copies)
    plan = [
        (
            source,
            size,
            float(targets[source]),
            float(targets[source] / max(size, 1)),
            math.ceil(max(count / node_documents, size / LEAF_WORDS)),
        )
        for source, size, count in source_stats
    ]
    ddl = "planned string, source_size long, target double, rate double, leaves long"
    return constant_table(rows.sparkSession, plan, ddl), max(
        (row[-1] for row in plan), default=1
    )


def _sample_within_nodes(undecided: DataFrame, height: int) -> DataFrame:
    """Run pivotal sampling within each node, leaving at most one row with a nonzero `mass`."""

    def sample_node(node: pa.Table) -> pa.Table:
        # Sort largest first, so long documents are paired with enough mass to decide them.
        node = node.sort_by([("size", "descending"), ("draw", "ascending")])
        sizes, masses, copies = (
            node[name].to_numpy() for name in ("size", "mass", "copies")
        )
        seeds = splitmix64(node["draw"].to_numpy() ^ height)
        runs = range(1 if node["last_node"][0].as_py() else ROOT_RUNS)
        samples = (
            pivotal_sample(sizes, masses, (splitmix64(seeds + run) >> 11) / 2**53)
            for run in runs
        )
        extra_copies, residuals = min(
            samples, key=lambda sample: np.minimum(sample[1], sizes - sample[1]).sum()
        )
        columns = dict(zip(node.column_names, node.columns, strict=True))
        return pa.table({**columns, "copies": copies + extra_copies, "mass": residuals})

    return undecided.groupBy("source", "node").applyInArrow(
        sample_node, undecided.schema
    )
