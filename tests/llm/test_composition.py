"""Tests that operators can be chained in one query plan. The email addresses and access key are fake."""

import re

import numpy as np
from pyspark.sql.functions import col, lit

from estateflow.llm.corpus import MAX_BROADCAST_BYTES, tokenizer_file, semi_join_keys
from estateflow.llm.fingerprints import fingerprint
from estateflow.llm.near_duplicates import drop_near_duplicates
from estateflow.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from estateflow.llm.periodic_runs import collapse_runs
from estateflow.llm.pii import redact_pii
from estateflow.llm.secret_scan import find_secrets
from estateflow.llm.spans import redact
from estateflow.workspace import materialize
from tests.llm import brute_force
from tests.llm.support import documents, evaluate_column
from tests.support import get_executed_plan


def test_packs_deduplicated_and_redacted_documents(spark):
    df = documents(spark, ["write to kalo@mine.example"] * 2)

    clean_df = drop_near_duplicates(df).withColumn("text", redact_pii(col("text")))
    pieces_df = tokenize_into_pieces(
        clean_df, tokenizer_file("word_bpe_49k.json"), end_id=1, by_word=True
    )
    (sequence,) = assemble_sequences(pack_pieces(pieces_df), pad_id=0).collect()

    (expected,) = brute_force.tokenize_documents(["write to <EMAIL>"])
    assert np.trim_zeros(np.frombuffer(sequence.ids, "<u4"), "b").tolist() == expected


def test_redaction_composes_with_python_udfs(spark):
    redacted = redact_pii(col("text"))
    text = " ".join(f"{name}@mine.example" for name in "abcdef")
    assert evaluate_column(spark, [text], collapse_runs(redacted)) == ["<EMAIL>"]
    assert evaluate_column(
        spark,
        [text],
        fingerprint(redacted) == fingerprint(lit(" ".join(["<EMAIL>"] * 6))),
    ) == [True]
    df = documents(spark, ["a@b.c AKIA" + "X" * 16]).withColumn("text", redacted)
    assert (
        df.select(collapse_runs(redact(col("text"), find_secrets("text")))).first()[0]
        == "<EMAIL> <ACCESS>"
    )


def test_broadcasts_keys_only_when_hash_table_fits_limit(spark):
    def get_broadcast_sizes_mib(num_keys):
        keys_df = materialize(
            spark.range(num_keys).selectExpr("xxhash64(id) AS id"), "keys"
        )
        joined_df = semi_join_keys(spark.range(10), keys_df)
        get_executed_plan(joined_df)
        plan = spark._jvm.PythonSQLUtils.explainString(
            joined_df._jdf.queryExecution(), "formatted"
        )
        return [
            float(size)
            for size in re.findall(
                r"BroadcastQueryStage.*sizeInBytes=([\d.]+) MiB", plan
            )
        ]

    (size,) = get_broadcast_sizes_mib(2**18)
    assert (
        size <= MAX_BROADCAST_BYTES / 2**20 and get_broadcast_sizes_mib(2**18 + 1) == []
    )
