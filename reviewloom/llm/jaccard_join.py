"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, keeping one representative document per set.
2. Bucket each set by its anchors (see `shingles`). Every similar pair shares at least one bucket,
   and a set with no near duplicate usually lands in no bucket at all.
3. Self-join each bucket using signature trees (see `signature_tree`). Large buckets are split into
   tiles of bounded size, and each tile pair is a separate task.
4. Instead of emitting every pair, a task returns a link count and one spanning link per set. The
   connected components of those links are the duplicate clusters.

Counting the links among n near duplicates is inherently O(n^2). When only the clusters are needed,
each tile is first joined with just itself and the next tile. That connects most of a large cluster
in linear time, and only the sets outside that component are then compared with all the others.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.llm.arrays import Ragged
from reviewloom.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    with_text_hash,
    with_text_metrics,
)
from reviewloom.llm.shared_keys import TaskSizing, find_shared_keys
from reviewloom.llm.shingles import ShingleConfig, anchors
from reviewloom.llm.signature_tree import build_shared_token_bitmaps, find_similar_pairs
from reviewloom.operators.components import connected_components
from reviewloom.operators.skew import HotKeys
from reviewloom.sources.scratch import Scratch, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

TILE_SETS = 512
TILE_SHINGLES = 2**19


def find_duplicate_clusters(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
    tile_sets: int = TILE_SETS,
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Cluster documents by linking shingle sets with a Jaccard similarity of at least `threshold`.

    ASCII letters are lowercased, and a text with fewer than `shingle_words` words is one shingle.
    Returns one row per input row, including duplicate rows, with:

    - `doc_id`, and a `text_hash` that distinguishes rows with the same id;
    - `n_shingles`: the size of its shingle set;
    - `component_id`: the smallest `doc_id` in its connected component;
    - `n_links`: the number of other rows directly linked to it, if `count_links` is set.

    A row with no words or a null `doc_id` has no links and forms its own component.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    shingling = ShingleConfig(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = with_text_hash(documents)
    with Scratch(documents.sparkSession) as scratch:
        shingle_stats = with_text_metrics(
            texts, shingling.describe, "n_shingles long, digest binary"
        )
        rows = scratch.materialize(shingle_stats.drop("text"))
        shingle_sets = scratch.materialize(_distinct_sets(rows))
        texts = texts.where(F.col("doc_id").isNotNull())
        members = scratch.materialize(
            _explode_by_anchor(texts, shingle_sets, shingling, sizing)
        )
        tiling = _Tiling(texts, shingling, tile_sets, scratch)
        links = (
            tiling.all_links(members)
            if count_links
            else tiling.connecting_links(members)
        )
        clusters = _cluster_sets(shingle_sets, links, scratch)

        in_cluster = F.col("doc_id").isNotNull() & F.col("component_id").isNotNull()
        clustered = HotKeys.find(rows, ["digest"]).join(
            rows, clusters, "doc_id", "left"
        )
        output_cols = {
            "component_id": F.coalesce(
                F.when(in_cluster, F.col("component_id")), "doc_id"
            )
        }
        if count_links:
            output_cols["n_links"] = F.when(in_cluster, F.col("n_links")).otherwise(0)
        return materialize(
            clustered.withColumns(output_cols).select(
                *ROW_KEY, "n_shingles", *output_cols
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster from `find_duplicate_clusters`.

    Rows with the same `doc_id` and `text` are deduplicated. All rows with a null `doc_id` are kept.
    """
    clusters = find_duplicate_clusters(
        documents, shingle_words, threshold, count_links=False, tile_sets=tile_sets
    )
    row_key = F.expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)")
    keyed = documents.withColumn("__row", row_key)
    duplicate_keys = materialize(
        clusters.where("doc_id IS NOT NULL")
        .groupBy(
            F.struct(*ROW_KEY).alias("__row"),
            F.expr("doc_id = component_id AS is_first"),
        )
        .count()
        .where("count > 1 OR NOT is_first")
    )
    deduplicated = keyed.join(broadcast_if_small(duplicate_keys), "__row", "left_anti")
    canonical_keys = duplicate_keys.where("is_first")
    if not canonical_keys.isEmpty():
        row_number = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
        ranked = keyed.join(canonical_keys, "__row", "left_semi").withColumn(
            "__repeat", row_number
        )
        deduplicated = deduplicated.union(ranked.where("__repeat = 1").drop("__repeat"))
    return deduplicated.drop("__row")


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Return each distinct set's `digest`, size, number of `copies` and smallest `ROW_KEY`."""
    return (
        rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles")
        .agg(F.min(F.struct(*ROW_KEY)).alias("first"), F.count("*").alias("copies"))
        .select("first.*", "digest", "n_shingles", "copies")
    )


def _explode_by_anchor(
    texts: DataFrame,
    shingle_sets: DataFrame,
    shingling: ShingleConfig,
    sizing: TaskSizing,
) -> DataFrame:
    """Return one row per distinct shingle set and `anchor`."""
    totals = (
        shingle_sets.selectExpr("sum(copies)", "sum(copies * n_shingles)")
        .fillna(0)
        .first()
    )
    doc_anchors = find_shared_keys(
        texts,
        shingling.parts,
        anchors,
        "doc_id long, text_hash long, anchor long",
        shingling.expected_parts(*totals),
        exact=False,
        sizing=sizing,
    )
    return doc_anchors.join(shingle_sets, ROW_KEY).distinct()


@dataclass(frozen=True)
class _Tiling:
    """Splits anchor buckets into tiles and joins the required tile pairs."""

    texts: DataFrame
    shingling: ShingleConfig
    tile_sets: int
    scratch: Scratch

    def all_links(self, members: DataFrame) -> DataFrame:
        """Return the output of `_join_tile_pairs` for every tile pair in each bucket."""
        return self._join(self._tiled(members), partners="sequence(0, tiles - 1)")

    def connecting_links(self, members: DataFrame) -> DataFrame:
        """Return links with the same connectivity as `all_links`, but without valid link counts."""
        tiled = self._tiled(members)
        links = self._join(
            tiled, "sequence(greatest(tile - 1, 0), least(tile + 1, tiles - 1))"
        )
        pending = tiled.where("tiles > 2").select(members.columns)
        if pending.isEmpty():
            return links

        components = connected_components(links, self.scratch).toDF(
            "digest", "component"
        )
        labelled = self.scratch.materialize(
            pending.join(components, "digest", "left").withColumn(
                "component", F.coalesce("component", "digest")
            )
        )
        component_sizes = labelled.groupBy("anchor", "component").agg(
            self._load().alias("load")
        )
        tile_plans = component_sizes.groupBy("anchor").agg(
            F.max_by("component", F.struct("load", "component")).alias("bulk"),
            F.ceil(F.max("load")).alias("bulk_tiles"),
            F.ceil(F.sum("load") - F.max("load")).alias("outer_tiles"),
        )
        tile_plans = self.scratch.materialize(tile_plans.where("outer_tiles > 0"))
        tile = F.when(
            F.col("component") == F.col("bulk"),
            F.col("outer_tiles") + _assign_tile("bulk_tiles"),
        ).otherwise(_assign_tile("outer_tiles"))
        retiled = HotKeys.find(labelled, ["anchor"]).join(
            labelled, tile_plans, "digest"
        )
        partners = "sequence(0, outer_tiles - 1 + if(component = bulk, 0, bulk_tiles))"
        new_links = self._join(
            self.scratch.materialize(retiled.withColumn("tile", tile)), partners
        )
        return components.toDF("node", "neighbour").unionByName(
            new_links, allowMissingColumns=True
        )

    def _load(self) -> Column:
        """Return an aggregate for the fractional number of tiles that a group of sets needs."""
        return F.greatest(
            F.count("*") / self.tile_sets, F.sum("n_shingles") / TILE_SHINGLES
        )

    def _tiled(self, members: DataFrame) -> DataFrame:
        """Drop singleton buckets and add each member's `tile` and its bucket's `tiles` count."""
        buckets = (
            members.groupBy("anchor")
            .agg(F.count("*").alias("members"), F.ceil(self._load()).alias("tiles"))
            .where("members > 1")
        )
        joined = HotKeys.find(members, ["anchor"]).join(members, buckets, "digest")
        return self.scratch.materialize(
            joined.withColumn("tile", _assign_tile("tiles"))
        )

    def _join(self, tiled: DataFrame, partners: str) -> DataFrame:
        """Join each tile with those in the SQL array `partners`. Each text is fetched once."""
        assignment = F.struct("anchor", "tile", F.expr(partners).alias("partners"))
        texts = self.texts.join(
            broadcast_if_small(tiled.select(ROW_KEY)), ROW_KEY, "left_semi"
        )
        tile_pairs = (
            tiled.groupBy(*ROW_KEY, "digest", "copies")
            .agg(F.collect_list(assignment).alias("places"))
            .join(texts, ROW_KEY)
            .dropDuplicates(ROW_KEY)
            .selectExpr(
                "digest", "copies", "text", "places.anchor AS anchors", "inline(places)"
            )
            .withColumn("other", F.explode("partners"))
            .withColumns(
                {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
            )
            .drop("partners", "other")
        )
        return self.scratch.materialize(_join_tile_pairs(tile_pairs, self.shingling))


def _assign_tile(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("digest"), F.col(tile_count_col))


def _join_tile_pairs(tile_pairs: DataFrame, shingling: ShingleConfig) -> DataFrame:
    """Return the link count and component root (`neighbour`) of each linked set per tile pair."""

    def join_tile_pair(members: pa.Table) -> pa.Table:
        anchor, low, high = (
            members[name][0].as_py() for name in ("anchor", "low", "high")
        )
        shingle_sets = shingling.sets(members["text"].combine_chunks())
        left_mask = None if low == high else members["tile"].to_numpy() == low
        left, right = find_similar_pairs(shingle_sets, shingling.threshold, left_mask)

        # Count a pair that shares several buckets only once, under its smallest shared anchor.
        all_anchors = Ragged.from_arrow(members["anchors"].combine_chunks())
        for bitmaps in build_shared_token_bitmaps(
            all_anchors.where(all_anchors.values < anchor)
        ).T:
            is_new = bitmaps[left] & bitmaps[right] == 0
            left, right = left[is_new], right[is_new]

        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        n_links = np.bincount(src, members["copies"].to_numpy()[dst], len(shingle_sets))
        linked = np.flatnonzero(n_links)
        return pa.table(
            {
                "node": members["digest"].take(linked),
                "neighbour": members["digest"].take(
                    _find_component_roots(len(shingle_sets), src, dst)[linked]
                ),
                "n_links": n_links[linked].astype(np.int64),
            }
        )

    return tile_pairs.groupBy("anchor", "low", "high").applyInArrow(
        join_tile_pair, "node binary, neighbour binary, n_links long"
    )


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node. Links must be given in both directions."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots


def _cluster_sets(
    shingle_sets: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return `component_id` and per-row `n_links` for each `digest` with duplicates or links."""
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    components = connected_components(links, scratch).join(link_counts, "node")
    labelled = scratch.materialize(
        shingle_sets.join(
            components.withColumnRenamed("node", "digest"), "digest", "left"
        )
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "digest",
            "doc_id",
            "coalesce(component, digest) AS component",
            "coalesce(to_others, 0) + copies - 1 AS n_links",
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return (
        HotKeys.find(labelled, ["component"])
        .join(labelled, component_ids, "digest")
        .select("digest", "component_id", "n_links")
    )
