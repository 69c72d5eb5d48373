"""Near-duplicate document clustering using LSH on min-max signatures, verified against full shingle sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    collect_set,
    explode,
    length,
    max_by,
    size,
    struct,
    to_json,
)

from estateflow.llm.candidates import (
    CandidateSearch,
    join_pair_attributes,
    find_colliding_buckets,
)
from estateflow.llm.corpus import (
    deduplicate_rows,
    find_duplicate_keys,
    semi_join_keys,
    anti_join_keys,
)
from estateflow.llm.minmax import Similarity
from estateflow.operators.components import connected_components
from estateflow.operators.joins import skew_safe_join
from estateflow.workspace import materialize

TILE_ROWS = 512
LINKS_PER_TASK = 500_000


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` row; other columns are ignored.

    Near-duplicate pairs form the edges of a graph. ``component_id`` is the smallest ``doc_id`` in each connected
    component, and that document is marked ``kept``. Rows with a null or blank text or a null ``doc_id`` match
    nothing and are kept. Rows sharing a ``doc_id`` count as one document and get the same cluster; each of its
    distinct texts is compared once. Texts are never truncated, and empty input returns no rows.
    """
    texts = documents.select("doc_id", "text")
    signatures = materialize(
        texts.select("doc_id", similarity.sign("text").alias("s")).select(
            "doc_id", "s.*"
        ),
        "signed",
    )
    valid_docs = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    duplicate_ids = find_duplicate_keys(valid_docs, "doc_id")
    texts = deduplicate_rows(texts, duplicate_ids)
    valid_docs = deduplicate_rows(valid_docs, duplicate_ids)
    exact_links = _link_identical_sets(valid_docs)
    bucket_members = find_colliding_buckets(
        anti_join_keys(valid_docs, exact_links.select("doc_id"))
    )
    sketches = (
        semi_join_keys(valid_docs, bucket_members.select("doc_id"))
        .select("doc_id", "n_shingles", "parity")
        .distinct()
    )
    search = CandidateSearch(
        texts, materialize(sketches, "sketches"), similarity, tile_rows
    )

    # Optimistically treat sketch matches as true links, so each cluster merge needs only one exact comparison.
    pairs = search.pivot_pairs(bucket_members)
    pairs = pairs.union(
        search.bridging_pairs(
            _with_cluster_labels(bucket_members, _compute_cluster_labels(pairs))
        )
    )
    verdicts = _confirm(pairs, search)
    clusters = _compute_cluster_labels(exact_links.union(_links(verdicts)))

    # A false positive may have masked a true link. Any such link joins two clusters involved in rejected pairs.
    unmerged_clusters = _find_unmerged_clusters(verdicts, clusters)
    if not unmerged_clusters.isEmpty():
        pairs = search.remaining_pairs(
            semi_join_keys(
                _with_cluster_labels(bucket_members, clusters), unmerged_clusters
            )
        )
        clusters = _compute_cluster_labels(
            clusters.union(_links(_confirm(pairs, search)))
        )

    return _with_cluster_labels(signatures, clusters).selectExpr(
        "doc_id", "n_shingles", "label AS component_id", "doc_id <=> label AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the input rows that ``cluster_near_duplicates`` marks as kept, unchanged.

    Among rows sharing a ``doc_id``, keep the one with the longest text, breaking ties by the greatest JSON encoding.
    """
    clusters = cluster_near_duplicates(documents, similarity).filter(
        "doc_id IS NOT NULL"
    )
    duplicates = materialize(
        clusters.groupBy("doc_id", "kept").count().filter("count > 1 OR NOT kept"),
        "surplus",
    )
    deduplicated = anti_join_keys(documents, duplicates.select("doc_id"))
    duplicate_ids = duplicates.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        deduplicated = deduplicated.unionByName(
            _deduplicate_by_doc_id(semi_join_keys(documents, duplicate_ids))
        )
    return deduplicated.select(
        [f"`{name.replace('`', '``')}`" for name in documents.columns]
    )


def _deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, selected by content so the result is deterministic across task retries."""
    rows = documents.select("doc_id", struct("*").alias("row"))
    longest_row = max_by("row", struct(length("row.text"), to_json("row")))
    return rows.groupBy("doc_id").agg(longest_row.alias("row")).select("row.*")


def _link_identical_sets(signed: DataFrame) -> DataFrame:
    """Link documents with identical shingle sets to their smallest ``doc_id``; only that one is compared further."""
    groups = signed.groupBy("digest").agg(
        F.min("doc_id").alias("other"), F.max("doc_id").alias("last")
    )
    links = skew_safe_join(
        signed.select("doc_id", "digest"), groups.filter("other < last"), ["digest"]
    )
    return materialize(
        links.filter("doc_id != other").select("doc_id", "other"), "copies"
    )


def _confirm(pairs: DataFrame, search: CandidateSearch) -> DataFrame:
    """Verify candidate pairs against their full shingle sets and record the result in ``is_link``."""
    shingle_sets = search.shingle_sets(
        pairs.selectExpr("explode(array(doc_id, other)) AS doc_id")
    )
    intersection_size = size(array_intersect("shingles", "other_shingles")).cast(
        "bigint"
    )
    is_link = search.similarity.suffices(
        intersection_size, size("shingles") + size("other_shingles")
    )
    return materialize(
        join_pair_attributes(pairs, shingle_sets).select(
            "doc_id", "other", is_link.alias("is_link")
        ),
        "verdicts",
    )


def _links(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter("is_link").select("doc_id", "other")


def _compute_cluster_labels(links: DataFrame) -> DataFrame:
    """Return ``doc_id, label`` for every document whose connected component contains a smaller ``doc_id``."""
    return connected_components(
        links.coalesce(links.count() // LINKS_PER_TASK + 1)
    ).toDF("doc_id", "label")


def _with_cluster_labels(rows: DataFrame, classes: DataFrame) -> DataFrame:
    return skew_safe_join(rows, classes, ["doc_id"], "left").withColumn(
        "label", coalesce("label", "doc_id")
    )


def _find_unmerged_clusters(verdicts: DataFrame, classes: DataFrame) -> DataFrame:
    """Return both cluster labels of each rejected pair whose documents are still in different clusters."""
    endpoints = verdicts.filter("NOT is_link").selectExpr(
        "array(doc_id, other) AS pair"
    )
    endpoints = _with_cluster_labels(
        endpoints.withColumn("doc_id", explode("pair")), classes
    )
    unmerged_pairs = (
        endpoints.groupBy("pair")
        .agg(collect_set("label").alias("labels"))
        .filter("size(labels) > 1")
    )
    return materialize(
        unmerged_pairs.select(explode("labels").alias("label")), "labels"
    )
