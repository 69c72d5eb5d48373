"""An exact Jaccard similarity join on sets of words, for blocks of any size.

Input rows are ``(id, block, words)``, with distinct words. Only sets in the same block can match, so each block
starts as one bucket, and oversized buckets are split until pairwise comparison is cheap.

With words sorted by ascending frequency, two similar sets must share a word within a short prefix of each (the
prefix filter of Chaudhuri, Ganti and Kaushik, 2006). A bucket is therefore split by assigning each member to one
sub-bucket per prefix word. Titles use a small vocabulary, so many sub-buckets are still oversized, but the same
filter applies recursively to the second and later shared words.

Each word skipped when assigning a set to a bucket counts as a mismatch with the other members. Every set
contributes a mismatch budget to a pair, and ``credit`` is its remaining budget. Two sets can match only if their
credits sum to zero or more, so two sets with negative credit are never compared; this prunes boilerplate titles
that differ only by a serial number. The remaining candidates are filtered by a 64-bit signature (``summary``),
and only the few that pass are verified by comparing their words.

When only links are needed, a block that fits in one task is shuffled once and processed there without splitting.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from estateflow.operators.block_links import link_blocks
from estateflow.operators.joins import skew_safe_join, join_summary
from estateflow.session import task_count
from estateflow.workspace import materialize

# Each word flips one bit, so the Hamming distance between signatures is a lower bound on the differing words.
_BITMAP_SIGNATURE = "aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(1L, hash(word) & 63)) AS summary"
# Appended after each set's last word, so that two sets with no further word in common still share a bucket.
_END_SENTINEL = "0L"
_EMPTY_SKIPPED = "CAST(array() AS ARRAY<BIGINT>) AS skipped"
_MEMBER_COLUMNS = (
    "bucket",
    "members",
    "creditors",
    "id",
    "size",
    "summary",
    "skipped",
    "credit",
)
_TILES_PER_WHOLE_BLOCK = 16
_SETS_PER_BUNDLE = 30_000
_BUNDLES_PER_TASK = 8


def _floor_fraction(count_expr: str, fraction: Fraction) -> str:
    """Return SQL for the integer part of ``count_expr * fraction``, without floating-point error."""
    return f"CAST(({count_expr}) * {fraction.numerator}L DIV {fraction.denominator} AS INT)"


def _with_signatures(sets: DataFrame) -> DataFrame:
    signatures = sets.selectExpr(
        "*", "size(words) AS size", "xxhash64(block) AS bucket", _BITMAP_SIGNATURE
    )
    return materialize(signatures, "sets").filter("size > 0")


@dataclass(frozen=True)
class SetMatcher:
    """Finds pairs of sets with a Jaccard similarity of at least ``threshold``.

    The other settings affect performance only. A bucket is oversized (``is_crowded``) if its members with
    non-negative credit exceed ``crowd`` times the average fan-out of a split. Buckets are split on up to
    ``max_depth`` shared words and compared in tiles of at most about ``tile`` members per side. Blocks no
    larger than a small multiple of ``tile`` are linked without splitting.
    """

    threshold: Fraction = Fraction(4, 5)
    crowd: int = 64
    max_depth: int = 5
    tile: int = 1000

    def pairs(self, sets: DataFrame) -> DataFrame:
        """Return all matching pairs as ``(id_a, id_b, block, shared, total)``, with ``id_a < id_b``."""
        sets = _with_signatures(sets)
        return self._verify(self._screen_buckets(self._file_in_buckets(sets)), sets)

    def links(self, sets: DataFrame) -> DataFrame:
        """Return enough matching pairs ``(id_a, id_b, block)`` to preserve the match graph's connected components.

        A cluster of near-duplicates has quadratically many matches but needs only one link per member.
        """
        sets = materialize(
            sets.selectExpr("id", "block", "words", "xxhash64(block) AS bucket"), "sets"
        )
        block_sizes = sets.groupBy("bucket").count()
        max_block_size = _TILES_PER_WHOLE_BLOCK * self.tile
        large_blocks = materialize(
            block_sizes.filter(f"count > {max_block_size}").select("bucket"), "blocks"
        )
        links = self._link_whole_blocks(
            skew_safe_join(sets, large_blocks, ["bucket"], "left_anti"), sets.count()
        )
        if large_blocks.isEmpty():
            return links
        return links.union(
            self._link_split_blocks(
                skew_safe_join(sets, large_blocks, ["bucket"], "left_semi")
            )
        )

    def _link_whole_blocks(self, sets: DataFrame, max_sets: int) -> DataFrame:
        """Link blocks in batches, since most are small. ``max_sets`` is an upper bound on the input row count."""
        num_tasks = task_count(sets.sparkSession)
        threshold = self.threshold
        num_batches = max(4 * num_tasks, max_sets // _SETS_PER_BUNDLE)
        schema = sets.selectExpr("id AS id_a", "id AS id_b", "block").schema
        return (
            sets.filter("id IS NOT NULL AND size(words) > 0")
            .selectExpr(
                "id", "block", "words", f"pmod(bucket, {num_batches}) AS bundle"
            )
            .repartition(max(num_tasks, num_batches // _BUNDLES_PER_TASK), "bundle")
            .selectExpr(
                "*",
                "dense_rank() OVER (PARTITION BY bundle ORDER BY block) AS block_number",
            )
            .groupBy("bundle")
            .applyInArrow(lambda batch: link_blocks(batch, threshold), schema)
            .selectExpr(
                "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "block"
            )
        )

    def _link_split_blocks(self, sets: DataFrame) -> DataFrame:
        """Find links in blocks of any size by splitting them into buckets.

        Exact duplicates are linked to one representative. Members of a large bucket are first compared with a pivot
        member (``centre``), and two members that both match the pivot are not compared with each other.
        """
        sets = sets.selectExpr("id", "block", "sort_array(words) AS words")
        distinct_sets = sets.groupBy("block", "words").agg(
            expr("min(id) AS id"), expr("count(*) AS copies")
        )
        distinct_sets = _with_signatures(distinct_sets)
        duplicated = distinct_sets.filter("copies > 1").selectExpr(
            "block", "words", "id AS id_a"
        )
        exact_links = (
            skew_safe_join(sets, duplicated, ["block", "words"])
            .filter("id <> id_a")
            .withColumnRenamed("id", "id_b")
        )

        members = self._file_in_buckets(distinct_sets)
        small = members.filter(f"members <= {self.tile}")
        large = members.filter(f"members > {self.tile}")
        link_dfs = [
            exact_links,
            self._verify(self._screen_buckets(small), distinct_sets),
        ]
        if not large.isEmpty():
            link_dfs.append(self._link_through_centres(large, distinct_sets))
        return reduce(
            DataFrame.union,
            (links.selectExpr("id_a", "id_b", "block") for links in link_dfs),
        )

    def _link_through_centres(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        pivots = members.groupBy("bucket").agg(
            expr("min(struct(size(skipped), size, id)).id AS centre")
        )
        members = skew_safe_join(members, pivots, ["bucket"])
        pivot_links = materialize(
            self._verify(members.selectExpr("centre AS id_a", "id AS id_b"), sets),
            "central_links",
        )
        linked_flags = pivot_links.selectExpr(
            "id_a AS centre", "id_b AS id", "true AS is_linked"
        )
        members = materialize(
            members.join(linked_flags, ["centre", "id"], "left"), "tried"
        )

        within_budget = members.filter("credit >= 0")
        over_budget = members.filter("credit < 0")
        candidates = self._screen_sides(
            within_budget.filter("is_linked IS NULL"), members
        ).union(
            self._screen_sides(
                within_budget.filter("is_linked"),
                over_budget.filter("is_linked IS NULL"),
            )
        )
        return pivot_links.union(self._verify(candidates, sets))

    def _file_in_buckets(self, sets: DataFrame) -> DataFrame:
        """Assign sets to buckets, returning ``(bucket, id, ...)`` rows such that any two matching sets share a bucket.

        ``slack`` is the number of additional words a set can skip and still match, ``skipped`` holds the words
        skipped so far, and ``rest`` holds the next words in sort order.
        """
        slack_expr = f"{_floor_fraction('size', 1 - self.threshold)} AS slack"
        bucketed = self._with_credit(sets.selectExpr("*", slack_expr, _EMPTY_SKIPPED))
        sizes = materialize(self._bucket_sizes(bucketed, "slack + 1"), "blocks")
        leaf_buckets = [
            skew_safe_join(bucketed, sizes.filter("NOT is_crowded"), ["bucket"])
        ]
        oversized = sizes.filter("is_crowded")

        if not oversized.isEmpty():
            pending = materialize(
                self._rarest_first(skew_safe_join(bucketed, oversized, ["bucket"])),
                "prefixes",
            )
            for depth in range(1, self.max_depth + 1):
                bucketed = self._with_credit(self._split(pending))
                sizes = self._bucket_sizes(
                    bucketed,
                    "least(slack + 1, size(rest))" if depth < self.max_depth else "0",
                )
                bucketed = materialize(
                    skew_safe_join(bucketed, sizes, ["bucket"]).filter(
                        "credit + most_credit >= 0"
                    ),
                    "buckets",
                )
                leaf_buckets.append(bucketed.filter("NOT is_crowded"))
                if (pending := bucketed.filter("is_crowded")).isEmpty():
                    break
        return reduce(
            DataFrame.union,
            (members.selectExpr(*_MEMBER_COLUMNS) for members in leaf_buckets),
        )

    @property
    def _allowance(self) -> Fraction:
        """Maximum symmetric difference of two matching sets, as a fraction of the sum of their sizes."""
        return (1 - self.threshold) / (1 + self.threshold)

    def _with_credit(self, bucketed: DataFrame) -> DataFrame:
        """Add ``credit``, the remaining mismatch budget scaled to an integer."""
        word_budget, mismatch_cost = self._allowance.as_integer_ratio()
        return bucketed.selectExpr(
            "*", f"size * {word_budget}L - size(skipped) * {mismatch_cost}L AS credit"
        )

    def _bucket_sizes(self, bucketed: DataFrame, fan_out: str) -> DataFrame:
        return (
            bucketed.groupBy("bucket")
            .agg(
                expr("count(*) AS members"),
                expr("count_if(credit >= 0) AS creditors"),
                expr("max(credit) AS most_credit"),
                expr(f"avg({fan_out}) AS fan_out"),
            )
            .filter("members > 1 AND creditors > 0")
            .selectExpr(
                "* EXCEPT (fan_out)",
                f"fan_out > 0 AND creditors > {self.crowd} * fan_out AS is_crowded",
            )
        )

    def _rarest_first(self, sets: DataFrame) -> DataFrame:
        set_columns = ("id", "bucket", "size", "summary", "slack")
        words = sets.selectExpr(*set_columns, "explode(words) AS word").withColumn(
            "word", xxhash64("word")
        )
        return (
            join_summary(words, words.groupBy("word").count(), ["word"])
            .groupBy(*set_columns)
            .agg(
                expr(
                    f"array_append(sort_array(collect_list(struct(count, word))).word, {_END_SENTINEL}) AS ordered"
                )
            )
            .selectExpr(
                *set_columns,
                f"slice(ordered, 1, slack + {self.max_depth}) AS rest",
                _EMPTY_SKIPPED,
            )
        )

    @staticmethod
    def _split(members: DataFrame) -> DataFrame:
        """Assign each member to one sub-bucket per word that could be the next one it shares with a match."""
        return members.selectExpr(
            "*", "posexplode(slice(rest, 1, slack + 1)) AS (at, word)"
        ).selectExpr(
            "id",
            "size",
            "summary",
            "xxhash64(bucket, word) AS bucket",
            "slack - at AS slack",
            "concat(skipped, slice(rest, 1, at)) AS skipped",
            "slice(rest, at + 2, size(rest)) AS rest",
        )

    def _screen_buckets(self, members: DataFrame) -> DataFrame:
        members = members.withColumnsRenamed(
            {"creditors": "lefts", "members": "rights"}
        )
        return self._screen(
            members.filter("credit >= 0"), members, "(b.credit < 0 OR a.id < b.id)"
        )

    def _screen_sides(self, left: DataFrame, right: DataFrame) -> DataFrame:
        left_sizes, right_sizes = (
            side.groupBy("bucket").count() for side in (left, right)
        )
        sizes = materialize(
            left_sizes.toDF("bucket", "lefts").join(
                right_sizes.toDF("bucket", "rights"), "bucket"
            ),
            "sides",
        )
        return self._screen(
            skew_safe_join(left, sizes, ["bucket"]),
            skew_safe_join(right, sizes, ["bucket"]),
            "a.id <> b.id",
        )

    def _screen(self, left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
        """Generate candidate pairs between ``left`` and ``right``, each from its first shared bucket only."""
        num_rows, num_cols = (
            f"ceil({side} / {self.tile})" for side in ("lefts", "rights")
        )
        salt = "pmod(xxhash64(id), {})"
        all_salts = "explode(sequence(0, {} - 1))"
        left = left.selectExpr(
            "*",
            f"{salt.format(num_rows)} AS tile_row",
            f"{all_salts.format(num_cols)} AS tile_column",
        )
        right = right.selectExpr(
            "*",
            f"{all_salts.format(num_rows)} AS tile_row",
            f"{salt.format(num_cols)} AS tile_column",
        )
        join_condition = f"""
            a.bucket = b.bucket AND a.tile_row = b.tile_row AND a.tile_column = b.tile_column
            AND bit_count(a.summary ^ b.summary) <= {_floor_fraction("a.size + b.size", self._allowance)}
            AND {condition} AND NOT arrays_overlap(a.skipped, b.skipped)
        """
        pairs = left.alias("a").join(
            right.alias("b").hint("merge"), expr(join_condition)
        )
        return pairs.selectExpr(
            "least(a.id, b.id) AS id_a", "greatest(a.id, b.id) AS id_b"
        )

    def _verify(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        def alias_sets(suffix: str) -> DataFrame:
            return sets.selectExpr(
                *(
                    f"{column} AS {column}_{suffix}"
                    for column in ("id", "block", "words", "size")
                )
            )

        return (
            skew_safe_join(
                skew_safe_join(candidates.distinct(), alias_sets("a"), ["id_a"]),
                alias_sets("b"),
                ["id_b"],
            )
            .filter("block_a <=> block_b")
            .selectExpr("*", "size(array_intersect(words_a, words_b)) AS shared")
            .selectExpr(
                "id_a",
                "id_b",
                "block_a AS block",
                "shared",
                "size_a + size_b - shared AS total",
            )
            .filter(
                f"shared * {self.threshold.denominator}L >= total * {self.threshold.numerator}L"
            )
        )
