"""Incremental exact deduplication against all previously ingested texts, using only Spark built-in functions.

The index is a Parquet table with one row per distinct text, bucketed and sorted by the text's digest. Incoming
documents are hashed and anti-joined against the index, and the new digests are appended. Only incoming digests are
shuffled: the index, which quickly outgrows any single batch, is read with a bucketed scan.

Each append adds a file to each bucket. Compaction merges those files and can increase the bucket count.
"""

import hashlib
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from estateflow.operators.joins import skew_safe_join
from estateflow.operators.ordering import first_per_group
from estateflow.session import default_settings, task_count
from estateflow.sources.filesystem import (
    hadoop_path,
    make_folder,
    move,
    list_numbered_folders,
    staging,
)
from estateflow.workspace import materialize, short_lived_tables

_WRITE_SETTINGS = {
    # With committer algorithm v1, an append could commit files left by a killed job and duplicate their digests.
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    # Read one bucket per task, and avoid re-sorting the index as long as each bucket is a single sorted file.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 of the full text with ASCII letters lowercased. Null is treated as empty."""
    non_null_text = coalesce(text, lit(""))
    # For ASCII text, ``lower`` is equivalent to ``translate`` and several times faster.
    lowered = when(
        length(non_null_text) == octet_length(non_null_text), lower(non_null_text)
    )
    return unhex(
        sha2(
            lowered.otherwise(
                translate(non_null_text, ascii_uppercase, ascii_lowercase)
            ),
            256,
        )
    )


class DigestIndex:
    """Persistent index mapping each ingested text's ``digest`` to the ``keep_id`` of its canonical document.

    The index is stored at ``path`` and can be reopened by later sessions, with one writer at a time. A new index has
    ``buckets`` buckets, by default one per shuffle partition. Aim for a few million texts per bucket.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.spark, self.path = spark, path
        if not self._generations():
            make_folder(spark, self._folder(0, buckets or task_count(spark)))
        self._open()
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {path} has {self.buckets} buckets, not {buckets}"
            )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Given ``doc_id, digest`` rows, return each digest not in the index with its maximum id as ``keep_id``."""
        # Materialize the aggregate, or Spark may push the anti-join below it and shuffle every duplicate.
        return self._merge(
            materialize(
                digests.groupBy("digest").agg(expr("max(doc_id) AS keep_id")), "new"
            ),
            "anti",
        )

    def add(self, documents: DataFrame, steps: int = 1) -> DataFrame:
        """Index ``doc_id, text`` rows and return ``doc_id, keep_id, group_size, kept, digest`` for each.

        An already indexed text retains its canonical document. For a new text, the row with the highest ``doc_id``
        is ``kept``. ``group_size`` is the number of input rows with that text. The operation is idempotent, so it
        is safe to retry after a failure. A large backfill can be split into ``steps`` batches, highest ids first.
        Each batch has a smaller shuffle and is committed separately; batching does not affect the result.

        Null and empty texts are equal. Null ids sort lowest, and rows with the same id and text get the same
        result. Other columns are ignored, and empty input returns no rows.
        """
        self._open()
        digests = _compute_digests(documents)
        for batch_filter in _descending_ranges(digests, steps):
            with short_lived_tables(self.spark), default_settings(
                self.spark, _WRITE_SETTINGS
            ):
                self.unseen(digests.filter(batch_filter)).write.insertInto(self.table)
        return self._verdicts(digests)

    def known(self, documents: DataFrame) -> DataFrame:
        """Return the same columns as ``add`` for rows whose text is already indexed, without modifying the index."""
        self._open()
        return self._verdicts(_compute_digests(documents))

    def withdraw(self, documents: DataFrame) -> None:
        """Delete the index entries whose canonical document is among these ``doc_id, text`` rows.

        Use this for documents removed from the corpus, so that the next occurrence of their text is treated as new.
        Rows that were dropped as duplicates or never added have no effect; nulls and repeated rows are handled as in
        ``add``. The rewrite also compacts the index, without shuffling it.
        """
        with short_lived_tables(self.spark), default_settings(
            self.spark, _WRITE_SETTINGS
        ):
            to_delete = materialize(
                self.known(documents).filter("kept").select("digest").distinct(),
                "withdrawn",
            )
            if not to_delete.isEmpty():
                to_delete = to_delete.repartition(self.buckets, "digest").hint("merge")
                self._renew(self.read().join(to_delete, "digest", "anti"), self.buckets)

    def compact(self, buckets: int | None = None) -> None:
        """Compact each bucket into one sorted file. Digests are shuffled only if the number of ``buckets`` changes."""
        self._open()
        buckets = buckets or self.buckets
        self._renew(
            (
                self.read()
                if buckets == self.buckets
                else self.read().repartition(buckets, "digest")
            ),
            buckets,
        )

    def superseded(self) -> list[str]:
        """Return the directories of earlier generations, which the caller may delete once no query reads them."""
        return [self._folder(*generation) for generation in self._generations()[1:]]

    def _verdicts(self, digests: DataFrame) -> DataFrame:
        groups = self._merge(
            digests.groupBy("digest").agg(F.count("*").alias("group_size")), "inner"
        )
        joined = skew_safe_join(digests, groups, ["digest"])
        return joined.selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
        )

    def _renew(self, rows: DataFrame, buckets: int) -> None:
        """Stage ``rows`` as the next generation and commit with one rename, so an interrupted write has no effect."""
        with staging(self.spark, self.path) as folder, default_settings(
            self.spark, _WRITE_SETTINGS
        ):
            table = _register_bucketed_table(self.spark, f"{folder}/index", buckets)
            try:
                rows.write.insertInto(table)
            finally:
                self.spark.sql(f"DROP TABLE {table}")
            move(
                self.spark,
                f"{folder}/index",
                self._folder(self._generation + 1, buckets),
            )
        self._open()

    def _folder(self, generation: int, buckets: int) -> str:
        # Encode the bucket count in the path, because reading with the wrong count would silently miss matches.
        return f"{self.path}/{generation:08d}-{buckets}-buckets"

    def _generations(self) -> list[tuple[int, int]]:
        """Return the generation number and bucket count of each generation, newest first."""
        matches = (
            re.fullmatch(r"(\d+)-(\d+)-buckets", name)
            for name in list_numbered_folders(self.spark, self.path)
        )
        return [(int(match[1]), int(match[2])) for match in matches if match]

    def _open(self) -> None:
        """Open the latest generation, which another session may have written."""
        self._generation, self.buckets = self._generations()[0]
        self.table = _register_bucketed_table(
            self.spark, self._folder(self._generation, self.buckets), self.buckets
        )

    def _merge(self, groups: DataFrame, how: str) -> DataFrame:
        """Repartition ``groups`` (one row per digest) to match the index's buckets, then sort-merge join the two."""
        return groups.repartition(self.buckets, "digest").join(
            self.read().hint("merge"), "digest", how
        )


def _compute_digests(documents: DataFrame) -> DataFrame:
    return materialize(
        documents.select(
            col("doc_id").cast("bigint"), text_digest("text").alias("digest")
        ),
        "digests",
    )


def _register_bucketed_table(spark: SparkSession, folder: str, buckets: int) -> str:
    """Register an external table over a digest directory so Spark knows its bucketing, and return the table name."""
    folder = hadoop_path(spark, folder)[1].toString()
    make_folder(spark, folder)
    table = f"digest_index_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'
    """)
    return table


def _descending_ranges(digests: DataFrame, count: int) -> list[Column]:
    """Return predicates that split rows into roughly equal, descending ``doc_id`` ranges, with null ids in the last."""
    if count == 1:
        return [lit(True)]
    (bounds,) = digests.agg(
        percentile_approx("doc_id", [step / count for step in range(1, count)])
    ).first()
    bounds = set(bounds or [])
    range_index = sum(
        (when(col("doc_id") > bound, 1).otherwise(0) for bound in bounds), lit(0)
    )
    return [range_index == i for i in range(len(bounds), -1, -1)]


def drop_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the documents to the index and return the canonical rows unchanged, at most one per text.

    Ties between rows with the same id and text are broken by their other columns, so task retries are deterministic.
    """

    def build_join_key(digest: Column) -> Column:
        return concat(digest, concat_ws("", "doc_id").cast("binary")).alias("key")

    canonical_keys = (
        index.add(documents)
        .filter("kept")
        .select(build_join_key(col("digest")))
        .distinct()
    )
    rows = documents.select(
        build_join_key(text_digest("text")), struct("*").alias("row")
    )
    return (
        first_per_group(rows, ["key"], ["xxhash64(to_json(row))"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
