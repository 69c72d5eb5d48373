"""Generate near-duplicate candidate pairs from document buckets for exact comparison.

A bucket may hold a third of the corpus, so its pairs are never fully enumerated. Each member is first compared with
a single pivot, which resolves most buckets. If a bucket still contains multiple clusters, only members outside its
largest cluster are compared with the rest, in tiles of bounded size. These comparisons use parity sketches, which
produce no false negatives and very few false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    sort_array,
    struct,
    when,
)

from estateflow.llm.corpus import semi_join_keys
from estateflow.llm.minmax import Similarity, fold_sketch
from estateflow.operators.joins import skew_safe_join
from estateflow.workspace import materialize

# Buckets with more members than this outside their largest cluster are pruned of unmatchable members before pairing.
_MAX_MINORITY_MEMBERS = 4
_PAIR_COLUMNS = ("doc_id", "other", "label", "other_label", "difference")


def find_colliding_buckets(signed: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, pivot`` for buckets with multiple documents; the pivot is the minimum ``doc_id``."""
    members = signed.select(explode("buckets").alias("bucket"), "doc_id")
    id_bounds = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    return materialize(
        skew_safe_join(
            members, id_bounds.filter("pivot < last").drop("last"), ["bucket"]
        ),
        "members",
    )


def join_pair_attributes(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """Join document attributes to ``(doc_id, other)`` pairs, prefixing the second document's with ``other_``."""
    other_attrs = facts.toDF(
        *("other" if name == "doc_id" else f"other_{name}" for name in facts.columns)
    )
    return skew_safe_join(
        skew_safe_join(pairs, facts, ["doc_id"]), other_attrs, ["other"]
    )


@dataclass(frozen=True)
class CandidateSearch:
    """Find candidate pairs among bucket members.

    ``texts`` has ``doc_id, text``, and ``sketches`` has ``doc_id, n_shingles, parity`` for all members.
    """

    texts: DataFrame
    sketches: DataFrame
    similarity: Similarity
    tile_rows: int

    def shingle_sets(self, ids: DataFrame) -> DataFrame:
        """Return ``doc_id, shingles`` for ``ids``. Computed on demand because the sets are larger than the texts."""
        shingles_df = semi_join_keys(self.texts, ids).select(
            "doc_id", self.similarity.shingles("text").alias("shingles")
        )
        return materialize(shingles_df, "shingles")

    def pivot_pairs(self, members: DataFrame) -> DataFrame:
        """Pair each document with its closest pivot among those that may meet the similarity threshold."""

        @arrow_udf("bigint")
        def compute_sketch_distance(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                map(
                    _symmetric_difference_lower_bound,
                    left.to_pylist(),
                    right.to_pylist(),
                ),
                pa.int64(),
            )

        pairs = (
            members.filter("doc_id != pivot")
            .selectExpr("doc_id", "pivot AS other")
            .distinct()
        )
        scored_pairs = join_pair_attributes(pairs, self.sketches).withColumn(
            "gap", compute_sketch_distance("parity", "other_parity")
        )
        total_size = col("n_shingles") + col("other_n_shingles")
        candidate = when(
            self.similarity.suffices((total_size - col("gap")) / 2, total_size),
            struct("gap", "other"),
        )
        closest = scored_pairs.groupBy("doc_id").agg(
            F.min(candidate)["other"].alias("other")
        )
        return materialize(closest.filter("other IS NOT NULL"), "pairs")

    def bridging_pairs(self, members: DataFrame) -> DataFrame:
        """Given ``bucket, doc_id, label``, return just enough pairs to connect clusters that may have similar members."""
        label_pair = least("label", "other_label"), greatest("label", "other_label")
        closest = F.min(struct("difference", "doc_id", "other")).alias("pair")
        pairs = (
            self._pairs_across_classes(members, self.tile_rows, spanning=True)
            .groupBy(*label_pair)
            .agg(closest)
        )
        return materialize(pairs.select("pair.doc_id", "pair.other"), "pairs")

    def remaining_pairs(self, members: DataFrame) -> DataFrame:
        """Given ``bucket, doc_id, label``, return the cross-cluster pairs that need a full shingle set comparison."""
        pairs = self._pairs_across_classes(
            members, _MAX_MINORITY_MEMBERS, spanning=False
        )
        ordered = pairs.selectExpr(
            "greatest(doc_id, other) AS doc_id", "least(doc_id, other) AS other"
        )
        return materialize(ordered.distinct(), "pairs")

    def _pairs_across_classes(
        self, members: DataFrame, crowd: int, spanning: bool
    ) -> DataFrame:
        mixed = _find_mixed_buckets(members)
        needs_pruning = col("outsiders") > crowd
        if not mixed.filter(needs_pruning).isEmpty():
            mixed = mixed.filter(~needs_pruning).unionByName(
                _find_mixed_buckets(self._able_to_link(mixed.filter(needs_pruning)))
            )
        compare = partial(_compare_tiles, similarity=self.similarity, spanning=spanning)
        tiles = _tiles(skew_safe_join(mixed, self.sketches, ["doc_id"]), self.tile_rows)
        return tiles.mapInArrow(
            compare, ", ".join(f"{name} bigint" for name in _PAIR_COLUMNS)
        )

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Prune members that provably share too few shingles with any other cluster.

        This eliminates, in linear time, buckets whose documents share only boilerplate. The smaller of two similar
        sets has enough overlap to match a set of its own size, which gives a lower bound on the size of any match
        in the bucket.
        """
        labels = materialize(members.select("doc_id", "label").distinct(), "labels")
        doc_shingles = (
            self.shingle_sets(labels.select("doc_id"))
            .join(labels, "doc_id")
            .selectExpr(
                "doc_id",
                "label",
                "bigint(size(shingles)) AS size",
                "explode(shingles) AS shingle",
            )
        )
        common_shingles = (
            doc_shingles.groupBy("shingle")
            .agg(expr("min(label) < max(label) AS is_common"))
            .filter("is_common")
        )
        overlaps = (
            skew_safe_join(doc_shingles, common_shingles, ["shingle"])
            .groupBy("doc_id", "size")
            .agg(count("*").alias("shared"))
        )
        members = materialize(skew_safe_join(members, overlaps, ["doc_id"]), "members")
        size, shared = col("size"), col("shared")
        candidates = members.filter(self.similarity.suffices(shared, 2 * size))
        min_sizes = candidates.groupBy("bucket").agg(F.min(size).alias("smallest"))
        return skew_safe_join(members, min_sizes, ["bucket"]).filter(
            self.similarity.suffices(shared, size + col("smallest"))
        )


def _symmetric_difference_lower_bound(one: bytes, other: bytes) -> int:
    """Return a lower bound on the size of the symmetric difference of two sketched shingle sets."""
    size = min(len(one), len(other))
    return int(
        np.bitwise_count(fold_sketch(one, size) ^ fold_sketch(other, size)).sum()
    )


def _find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with counts inside and outside the largest (``main``) cluster."""
    members = members.select("bucket", "doc_id", "label")
    bucket_stats = (
        members.groupBy("bucket", "label")
        .agg(count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(n, label)).label AS main"),
            expr("max(n) AS insiders"),
            expr("sum(n) AS total"),
        )
        .selectExpr("bucket", "main", "insiders", "total - insiders AS outsiders")
    )
    return materialize(
        skew_safe_join(members, bucket_stats.filter("outsiders > 0"), ["bucket"]),
        "members",
    )


def _tiles(mixed: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per tile, pairing a block of a bucket's minority members with itself or a later block.

    Blocks of the bucket's largest cluster come last.
    """
    blocked = mixed.withColumns(
        {
            "outer": ceil(col("outsiders") / tile_rows),
            "inner": ceil(col("insiders") / tile_rows),
        }
    ).selectExpr(
        "*",
        "if(label = main, outer + pmod(xxhash64(doc_id), inner), pmod(xxhash64(doc_id), outer)) AS block",
        "explode(sequence(0, outer - 1 + if(label = main, 0, inner))) AS facing",
    )
    side_flags = expr("block <= facing AS asks"), expr("block >= facing AS answers")
    member = struct("n_shingles", "doc_id", "label", *side_flags, "parity")
    tiles = blocked.groupBy(
        "bucket", least("block", "facing"), greatest("block", "facing")
    )
    return (
        tiles.agg(sort_array(collect_list(member)).alias("members"))
        .select("members")
        .filter("size(members) > 1")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [
            column.to_numpy(False) for column in batch["members"].flatten().flatten()
        ]
        stops = np.cumsum(batch["members"].value_lengths().to_numpy()).tolist()
        for start, stop in zip([0, *stops], stops):
            if pairs := list(
                _compare_tile(
                    similarity, spanning, *(column[start:stop] for column in columns)
                )
            ):
                yield pa.record_batch(list(np.hstack(pairs)), names=_PAIR_COLUMNS)


def _compare_tile(
    similarity: Similarity,
    spanning: bool,
    sizes: np.ndarray,
    ids: np.ndarray,
    labels: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    sketches: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield candidate pairs among members sorted by size. If ``spanning``, merge clusters as they are paired."""
    clusters, sketches_by_width = labels.copy(), {}
    for i in np.flatnonzero(is_left):
        size_mask = similarity.suffices(np.minimum(sizes, sizes[i]), sizes + sizes[i])
        candidates = np.flatnonzero(is_right & size_mask & (clusters != clusters[i]))
        if not len(candidates):
            continue
        width = len(sketches[min(i, candidates[0])])
        if width not in sketches_by_width:
            sketches_by_width[width] = np.array(
                [fold_sketch(sketch.ljust(width), width) for sketch in sketches]
            )
        distances = np.bitwise_count(
            sketches_by_width[width][candidates] ^ sketches_by_width[width][i]
        ).sum(axis=1, dtype=np.int64)
        total_sizes = sizes[candidates] + sizes[i]
        selected = np.flatnonzero(
            similarity.suffices((total_sizes - distances) / 2, total_sizes)
        )
        if not len(selected):
            continue
        if spanning:
            selected = selected[np.argsort(distances[selected], kind="stable")]
            matched_clusters, closest = np.unique(
                clusters[candidates[selected]], return_index=True
            )
            selected = selected[closest]
            clusters[np.isin(clusters, matched_clusters)] = clusters[i]
        candidates = candidates[selected]
        yield np.array(
            np.broadcast_arrays(
                ids[i],
                ids[candidates],
                labels[i],
                labels[candidates],
                distances[selected],
            )
        )
