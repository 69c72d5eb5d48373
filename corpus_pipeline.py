"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes all rows of ``docs``; ``sf_dir`` is the input table directory.
All stages except the last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from estateflow.llm.corpus import read_corpus
from estateflow.llm.jobs import token_pieces
from estateflow.llm.language import fit_language_model, filter_identified_languages
from estateflow.llm.near_duplicates import drop_near_duplicates
from estateflow.llm.packing import pack_pieces
from estateflow.llm.pii import CREDENTIAL_RECOGNIZERS, RECOGNIZERS, redact_pii
from estateflow.llm.toxicity import MAX_ROWS_PER_LABEL, drop_toxic, fit_toxicity_model
from estateflow.workspace import run_stages


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language. Drop ambiguous documents and texts that are null or have no letters."""
    return filter_identified_languages(docs, fit_language_model(docs), label="lang")


def filter_toxic(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    max_rows_per_label: int = MAX_ROWS_PER_LABEL,
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        fit_toxicity_model(
            docs, read_corpus(spark, sf_dir, "labels"), max_rows_per_label
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster, linked by 80% five-word shingle similarity."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders and update ``n_chars``. All rows are kept; null text stays null."""
    redacted_df = docs.withColumn(
        "text", redact_pii(col("text"), RECOGNIZERS + CREDENTIAL_RECOGNIZERS)
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of at most 2048 tokens.

    A null or empty text yields one piece containing only the end token. ``assemble_sequences`` concatenates the pieces.
    """
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("language_id", filter_by_language),
    ("toxicity", filter_toxic),
    ("near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, max_rows_per_label: int = MAX_ROWS_PER_LABEL
) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to the shared workspace and read by the next stage.

    Once a stage has written its result, its input and intermediate tables are deleted. ``max_rows_per_label`` caps the
    toxicity classifier's training sample.
    """
    stage_options = {"toxicity": {"max_rows_per_label": max_rows_per_label}}
    stages = {
        name: partial(stage, spark, sf_dir=sf_dir, **stage_options.get(name, {}))
        for name, stage in STAGES
    }
    return run_stages(read_corpus(spark, sf_dir, "documents"), stages)
