"""Tests for exact deduplication against a persistent digest index."""

import random
import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from estateflow.llm import exact_duplicates
from estateflow.llm.exact_duplicates import (
    DigestIndex,
    drop_exact_duplicates,
    text_digest,
)
from tests.llm import brute_force
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents
from tests.support import get_executed_plan, settings, stopping_at


def verdicts(df):
    return sorted((*row[:-1], row.digest.hex()) for row in df.collect())


def get_final_plan(df):
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("steps", [1, 4])
def test_keeps_max_id_per_duplicate_group_regardless_of_steps(spark, tmp_path, steps):
    texts = [
        *EDGE_CASE_TEXTS,
        "SAME Text",
        "same  text",
        "É",
        "é",
        "K",
        "K",
        LONG_TEXT + "!",
        *["hot"] * 40,
    ]
    ids = random.Random(0).sample(range(-100, 100), len(texts))
    result_df = DigestIndex(spark, str(tmp_path)).add(
        documents(spark, texts, ids), steps
    )
    assert verdicts(result_df) == brute_force.group_exact_duplicates(zip(ids, texts))


def test_reopened_index_retains_earlier_batches_and_add_is_idempotent(spark, tmp_path):
    path = f"{tmp_path}/it's 100% here"
    original_index = DigestIndex(spark, path, buckets=3)
    original_index.add(documents(spark, ["old", "OLD"], ids=[1, 2]))
    spark.sql(f"DROP TABLE {original_index.table}")

    for _ in range(2):
        index = DigestIndex(spark, path)
        result_df = index.add(documents(spark, ["Old", "new", "new"], ids=[7, 8, 9]))
        assert [row[:4] for row in verdicts(result_df)] == [
            (7, 2, 1, False),
            (8, 9, 2, False),
            (9, 9, 2, True),
        ]
        assert index.buckets == 3 and sorted(
            row.keep_id for row in index.read().collect()
        ) == [2, 9]
    with pytest.raises(ValueError, match="has 3 buckets, not 5"):
        DigestIndex(spark, path, buckets=5)


def test_bucketed_join_avoids_index_shuffle_and_python_udfs(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.add(documents(spark, map(str, range(200))), steps=2)
    file_digests = [
        pq.read_table(path)["digest"].to_pylist() for path in tmp_path.rglob("part-*")
    ]
    assert len(file_digests) == 6 and all(
        digests == sorted(digests) for digests in file_digests
    )

    unseen_df = index.unseen(
        documents(spark, ["7", "new"]).select(
            "doc_id", text_digest("text").alias("digest")
        )
    )
    plan = get_final_plan(unseen_df)
    assert [row.keep_id for row in unseen_df.collect()] == [1]
    assert re.search(r"SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert "Exchange" not in plan.rsplit("Sort [digest", 1)[1] and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_large_duplicate_group_triggers_skew_join(spark, tmp_path):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS doc_id", "string(id * (id % 2)) AS text"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            DigestIndex(spark, str(tmp_path), buckets=4).add(df)
        )


def test_aggregates_duplicates_before_index_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    index.add(documents(spark, ["old"]))
    digests_df = spark.range(1000).selectExpr(
        "id AS doc_id", "binary(string(id DIV 999)) AS digest"
    )
    assert (
        "Aggregate"
        not in get_final_plan(index.unseen(digests_df)).split("SortMergeJoin")[0]
    )


def test_retry_completes_interrupted_append_without_duplicate_digests(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    df = documents(spark, map(str, range(20)))
    expected = verdicts(index.add(df))
    part_file = next(tmp_path.rglob("part-*"))
    staging_dir = part_file.parent / "_temporary/0/task_1_0001_m_000000"
    staging_dir.mkdir(parents=True)
    shutil.move(part_file, staging_dir)
    assert verdicts(index.add(df)) == expected and index.read().count() == 20


def test_keeps_one_unchanged_row_per_new_text(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    index.add(documents(spark, ["known"], ids=[99]))
    records = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "b"),
        (3, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (4, "known"),
    ]
    df = documents(
        spark, [text for _, text in records], [doc_id for doc_id, _ in records]
    )
    deduplicated_df = drop_exact_duplicates(df, index)
    assert deduplicated_df.columns == df.columns
    assert sorted(deduplicated_df.collect(), key=lambda row: row.text) == [
        df.collect()[i] for i in (1, 4, 6)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path)).add(documents(spark, []), steps=2).collect()
        == []
    )


@pytest.mark.parametrize("buckets", [3, 5])
def test_compaction_writes_one_sorted_file_per_bucket_and_join_skips_index_sort(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    df = documents(spark, map(str, range(200)))
    expected = verdicts(index.add(df, steps=2))
    index.compact(buckets)
    file_digests = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("00000001-*/part-*")
    ]
    assert len(file_digests) == index.buckets == buckets and all(
        digests == sorted(digests) for digests in file_digests
    )
    assert [Path(folder).name for folder in index.superseded()] == [
        "00000000-3-buckets"
    ]

    with settings(spark, exact_duplicates._WRITE_SETTINGS):
        unseen_df = index.unseen(
            documents(spark, ["7", "new"]).select(
                "doc_id", text_digest("text").alias("digest")
            )
        )
        assert get_final_plan(unseen_df).count("Sort [digest") == 1
    assert verdicts(index.add(df)) == expected and index.read().count() == 200


def test_interrupted_compaction_and_stale_handle_do_not_lose_digests(spark, tmp_path):
    stale_index, index = (
        DigestIndex(spark, str(tmp_path), buckets=2) for _ in range(2)
    )
    index.compact()
    index.add(documents(spark, ["a"], ids=[1]))
    with stopping_at(exact_duplicates, "move"):
        index.compact(4)
    assert DigestIndex(spark, str(tmp_path), buckets=2).read().count() == 1
    index.compact(4)
    stale_index.add(documents(spark, ["A", "b"], ids=[2, 3]))
    assert sorted(row.keep_id for row in index.read().collect()) == [1, 3]


def test_lookup_does_not_modify_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    index.add(documents(spark, ["a", None], ids=[1, 2]))
    known_df = index.known(documents(spark, ["A", "a", "", "new"], ids=[1, 5, 6, 7]))
    assert [row[:-1] for row in verdicts(known_df)] == [
        (1, 1, 2, True),
        (5, 1, 2, False),
        (6, 2, 1, False),
    ]
    assert index.read().count() == 2


def test_duplicate_of_deleted_document_is_indexed_as_new(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    other_ids = range(100, 200)
    index.add(
        documents(
            spark,
            ["a", "b", "b", None, *map(str, other_ids)],
            ids=[1, 2, 3, None, *other_ids],
        ),
        steps=2,
    )
    deletes_df = documents(
        spark, ["a", "a", "b", "", "never added"], ids=[1, 1, 2, None, 3]
    )
    with stopping_at(exact_duplicates, "move"):
        index.withdraw(deletes_df)
    assert index.read().count() == 103

    for df in (deletes_df, deletes_df, documents(spark, [])):
        index.withdraw(df)
    assert (
        len(index.superseded()) == 1
        and len(list(tmp_path.glob("00000001-*/part-*"))) == 3
    )
    result_df = index.add(documents(spark, ["A", "b", "", "100"], ids=[7, 8, 9, 10]))
    assert [row[:2] for row in verdicts(result_df)] == [
        (7, 7),
        (8, 3),
        (9, 9),
        (10, 100),
    ]
