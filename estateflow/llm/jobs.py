"""Table-level jobs for the LLM operators. Each job takes ``(spark, data_dir)`` and returns a report DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from estateflow.llm.bpe import BytePairCodec, read_ranks
from estateflow.llm.corpus import read_corpus, tokenizer_file
from estateflow.llm.exact_duplicates import DigestIndex
from estateflow.llm.language import fit_language_model
from estateflow.llm.lexical_search import LexicalIndex
from estateflow.llm.minmax import Similarity
from estateflow.llm.near_duplicates import cluster_near_duplicates
from estateflow.llm.neighbours import ProjectionIndex
from estateflow.llm.packing import tokenize_into_pieces, pack_pieces
from estateflow.llm.periodic_runs import find_runs
from estateflow.llm.pii import find_pii
from estateflow.llm.secret_scan import find_secrets
from estateflow.llm.spans import listing, filter_spans_by_kind
from estateflow.llm.toxicity import MAX_ROWS_PER_LABEL, THRESHOLD, fit_toxicity_model
from estateflow.llm.warc import (
    normalise_archives,
    extract_page_id,
    read_index,
    read_records,
    write_archives,
)
from estateflow.workspace import new_folder

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BACKLOG_STEPS = 3


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return ProjectionIndex(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum instead of token ids."""
    return pack_pieces(
        token_pieces(read_corpus(spark, data_dir, "documents"), tokenizer_dir).drop(
            "ids"
        )
    )


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of at most 2048 word-level tokens, each with its ``ids`` and their checksum."""
    pieces = tokenize_into_pieces(
        documents,
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        by_word=True,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded text."""
    codec = BytePairCodec(spark, read_ranks(tokenizer_file(BYTE_RANKS, tokenizer_dir)))
    round_trips = read_corpus(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return round_trips.selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(coded.ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, with counts of email addresses, IP addresses, cards and phone numbers."""
    documents = read_corpus(spark, data_dir, "documents")
    return _build_span_report(
        documents, find_pii(col("text")), ("email", "ip", "card", "phone")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts of assignments, access keys and hexadecimal strings."""
    return _build_span_report(
        read_corpus(spark, data_dir, "documents"),
        find_secrets("text"),
        ("assign", "access", "hex"),
    )


def _build_span_report(
    documents: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    return documents.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(
            size(filter_spans_by_kind("found", [kind]))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(listing(filter_spans_by_kind("found", base_kinds)), 256).alias(
            "base_sha256"
        ),
        listing("found").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = fit_language_model(documents.filter(~held_out))
    predicted = model.identify(documents).select("row.doc_id", "guess")
    return predicted.select(
        "doc_id",
        held_out.alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_rows_per_label: int = MAX_ROWS_PER_LABEL
) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are ``held_out`` from training for evaluation."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        documents,
        read_corpus(spark, data_dir, "labels").filter(~held_out),
        max_rows_per_label,
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking texts that share 85% of their five-word shingles."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents"), Similarity(percent=85)
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25 over the full corpus."""
    return LexicalIndex(read_corpus(spark, data_dir, "documents")).search(
        read_corpus(spark, data_dir, "benchmark")
    )


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return each document's duplicate group and canonical document, using the index in ``index_dir`` or a new one."""
    index = DigestIndex(spark, index_dir or new_folder(spark, "digest_index"))
    dedup_results = index.add(
        read_corpus(spark, data_dir, "documents"), steps=BACKLOG_STEPS
    )
    return dedup_results.selectExpr(
        "* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256"
    )


def run_report(documents: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run, and digests of all runs and of the collapsed text.

    Ties for the longest run are broken by earliest start, then smallest period. The longest-run columns are null for
    documents with no runs.
    """
    return (
        documents.select("doc_id", find_runs("text").alias("found"))
        .select("doc_id", "found.*")
        .selectExpr(
            "*",
            "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest",
        )
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length DIV longest.period AS exponent_milli",
            r"sha2(concat_ws('', transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n')), 256)"
            " AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and read each record back through the offset index."""
    base_dir = output_dir or new_folder(spark, "warc")
    monolithic_dir = f"{base_dir}/monolithic"
    normalised_dir = f"{base_dir}/normalised"
    report = normalise_archives(
        write_archives(read_corpus(spark, data_dir, "pages"), monolithic_dir),
        normalised_dir,
    )
    if failed_archive := report.filter("error IS NOT NULL").first():
        raise ValueError(f"{failed_archive.path}: {failed_archive.error}")
    return read_records(read_index(spark, normalised_dir), normalised_dir).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )
