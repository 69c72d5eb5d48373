"""Batch BM25 document ranking, using integer arithmetic so that scores do not depend on summation order.

The inverted index stores each term's postings in *segments* of a few thousand documents. Terms are assigned to a few
*stages* by ascending document frequency. Queries (*items*) are processed in batches (*bundles*): each stage cogroups
a bundle's sparse score accumulators with its own postings, adds their contributions and passes the result on. Common
terms match nearly every document, so they are scored in the last stage, where tasks emit only the top-k documents.

Each group covers one bundle and one segment, so its size is bounded regardless of term skew or corpus size. Segments
store no corpus-level statistics, so a stored index can append each new delivery's segments without rewriting any data.
"""

import hashlib
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import or_
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    floor,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    sequence,
    translate,
    xxhash64,
)

from estateflow.llm.batches import (
    limit_arrow_batch_size,
    from_flat_bytes,
    to_flat_bytes,
    lengths_to_offsets,
    sanitize_text,
)
from estateflow.llm.words import extract_words_by_mask
from estateflow.operators.joins import MAX_FILTER_VALUES, skew_safe_join
from estateflow.operators.ordering import top_per_group
from estateflow.sources.filesystem import exists, make_folder, move, move_first, staging
from estateflow.workspace import materialize

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_DOCUMENTS = 8192
SEGMENT_BYTES = 12 * 2**20
BUNDLE_ITEMS = 256
# Document-frequency thresholds between consecutive stages, as fractions of the corpus.
STAGE_BOUNDS = (1 / 128, 1 / 8)

# Stored postings are sorted by term, so small Parquet pages let a search skip most postings of other terms.
_PARQUET_WRITE_OPTIONS = {"parquet.page.row.count.limit": "512"}
# Documents have segment-local numbers. A term's ``postings`` contain one document number per occurrence.
_DOC_NUMBER_DTYPE = np.dtype("<u2")
_LONG_DTYPE = np.dtype("<i8")
# Sentinel term whose row stores the segment's document ids, then their lengths. Sent to every stage of every bundle.
_DOC_LIST_TERM = ""
_INDEX_SCHEMA = (
    "segment {}, term string, documents bigint, occurrences bigint, postings binary"
)
_ACCUMULATORS_SCHEMA = (
    "bundle bigint, segment {}, item_id bigint, numbers binary, scores binary"
)
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


class Postings:
    """A materialized table of segments and its corpus statistics. Implements search for all index types."""

    def __init__(self, postings: DataFrame) -> None:
        self.postings = postings
        doc_lists = self.postings.filter(col("term") == _DOC_LIST_TERM)
        self.n_documents, self.n_terms = (
            doc_lists.agg(F.sum("documents"), F.sum("occurrences")).fillna(0).first()
        )

    def of_terms(self, terms: DataFrame) -> DataFrame:
        """Return the index rows whose ``term`` appears in ``terms``, which should be cheap to read."""
        return self.postings.join(terms, "term", "left_semi")

    def search(
        self,
        queries: DataFrame,
        k: int = 50,
        bundle_size: int = BUNDLE_ITEMS,
        stage_bounds: Sequence[float] = STAGE_BOUNDS,
    ) -> DataFrame:
        """Return ``item_id, rank, doc_id, score`` for the top ``k`` documents of each ``item_id, text`` query.

        Given N documents with L terms in total, the IDF weight of a term with document frequency df is
        ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms has length norm ``m = 50 + 50nN div L``. Each
        distinct query term with term frequency tf contributes its weight times ``10**9 tf div (1000 tf + 20 m)``.
        This is BM25 with k1 = 2 and b = 0.5.

        Accumulators are never pruned, so the ranking is exact. Only positive scores are returned, and ties are broken
        by ascending ``doc_id``. Queries with no terms or a null id return no rows; rows that share an id are merged
        into one query with all their terms. Other columns are ignored.
        """
        query_terms = materialize(_bundle_query_terms(queries, bundle_size), "terms")
        terms = query_terms.select("term").union(
            queries.sparkSession.range(1).select(lit(_DOC_LIST_TERM))
        )
        postings = materialize(self.of_terms(terms), "postings")
        routes = materialize(
            self._routes(query_terms, postings, stage_bounds), "routes"
        )
        scorer = _Scorer(self.n_documents, self.n_terms, k)

        def run_stage(
            stage: int,
            accumulators: DataFrame,
            score_fn: Callable[..., pa.Table],
            schema: str,
        ) -> DataFrame:
            stage_postings = skew_safe_join(
                postings, routes.filter(col("stage") == stage), ["term"]
            ).drop("term", "stage")
            cogrouped = accumulators.groupBy("bundle", "segment").cogroup(
                stage_postings.groupBy("bundle", "segment")
            )
            return cogrouped.applyInArrow(
                lambda left, right: score_fn(scorer, left, right), schema
            )

        accumulator_schema = _ACCUMULATORS_SCHEMA.format(
            dict(self.postings.dtypes)["segment"]
        )
        accumulators = queries.sparkSession.createDataFrame(
            [], accumulator_schema
        ).limit(0)
        for stage in range(len(stage_bounds)):
            accumulators = run_stage(
                stage, accumulators, _Scorer.carry, accumulator_schema
            )
        hits = run_stage(len(stage_bounds), accumulators, _Scorer.select, _HITS_SCHEMA)
        top_hits = top_per_group(hits, ["item_id"], ["score DESC", "doc_id"], k, "rank")
        return top_hits.select("item_id", "rank", "doc_id", "score")

    def _routes(
        self, wanted: DataFrame, postings: DataFrame, stage_bounds: Sequence[float]
    ) -> DataFrame:
        """Assign an IDF ``weight`` and a ``stage`` to each bundle's terms. Document list rows have a null weight."""
        doc_frequencies = postings.groupBy("term").agg(F.sum("documents").alias("df"))
        weight = floor(1000 * ln(lit(2.0 * self.n_documents + 2) / (2 * col("df") + 1)))
        stage = sum(
            (
                (col("df") > fraction * self.n_documents).cast("int")
                for fraction in stage_bounds
            ),
            lit(0),
        )
        terms = skew_safe_join(wanted, doc_frequencies, ["term"]).withColumns(
            {"weight": weight, "stage": stage}
        )
        all_stages = explode(sequence(lit(0), lit(len(stage_bounds))))
        doc_lists = (
            wanted.select("bundle", lit(_DOC_LIST_TERM).alias("term"))
            .distinct()
            .withColumn("stage", all_stages)
        )
        return (
            terms.filter("weight > 0")
            .drop("df")
            .unionByName(doc_lists, allowMissingColumns=True)
        )


class LexicalIndex(Postings):
    """An inverted index over each document's full ``text``, written to the workspace once and reused across searches.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. Null or
    empty texts have no terms and are excluded from all statistics, as are rows with a null ``doc_id``. Every other
    row is a separate document, including duplicates. Other columns are ignored, and empty input gives an empty index.
    """

    def __init__(
        self, documents: DataFrame, segment_documents: int = SEGMENT_DOCUMENTS
    ) -> None:
        super().__init__(
            materialize(_build_postings(documents, segment_documents), "postings")
        )


class _SortedPostings(Postings):
    """Postings stored in files sorted by term, so scans benefit from predicate pushdown on the query terms."""

    def of_terms(self, terms: DataFrame) -> DataFrame:
        rows = super().of_terms(terms)
        filter_terms = [
            term for (term,) in terms.distinct().limit(MAX_FILTER_VALUES + 1).collect()
        ]
        if len(filter_terms) > MAX_FILTER_VALUES:
            return rows
        # An IN list of up to ten values is pushed down to Parquet value by value; a longer one becomes a min/max range.
        return rows.filter(
            reduce(
                or_,
                (col("term").isin(*chunk) for chunk in batched(filter_terms, 10)),
                lit(False),
            )
        )


@dataclass(frozen=True)
class StoredLexicalIndex:
    """An incremental index stored under ``path``. Rankings match a ``LexicalIndex`` built from all its deliveries."""

    spark: SparkSession
    path: str

    def add(
        self,
        documents: DataFrame,
        delivery: str,
        segment_documents: int = SEGMENT_DOCUMENTS,
    ) -> None:
        """Index a named delivery unless it is already indexed, committing it atomically with a single rename."""
        name = _folder_name(delivery)
        if not exists(self.spark, f"{self.path}/{name}"):
            postings = _build_postings(documents, segment_documents).withColumn(
                "segment", expr(f"'{name}-' || segment")
            )
            with staging(self.spark, self.path) as staging_dir:
                postings.sortWithinPartitions("term").write.options(
                    **_PARQUET_WRITE_OPTIONS
                ).parquet(staging_dir)
                move_first(self.spark, staging_dir, f"{self.path}/{name}")

    def withdraw(self, delivery: str) -> None:
        """Move a delivery, if present, to ``_replaced``, excluding it from later reads and their statistics."""
        name = _folder_name(delivery)
        if exists(self.spark, f"{self.path}/{name}"):
            move(
                self.spark,
                f"{self.path}/{name}",
                f"{self.path}/_replaced/{name}-{uuid.uuid4().hex}",
            )

    def read(self) -> Postings:
        """Load the postings of all current deliveries. The result can be reused across searches."""
        make_folder(self.spark, self.path)
        reader = self.spark.read.schema(_INDEX_SCHEMA.format("string"))
        return _SortedPostings(reader.parquet(self.path, recursiveFileLookup=True))


def _folder_name(delivery: str) -> str:
    return hashlib.sha256(delivery.encode()).hexdigest()[:16]


def _build_postings(documents: DataFrame, segment_documents: int) -> DataFrame:
    if not 0 < segment_documents <= np.iinfo(_DOC_NUMBER_DTYPE).max:
        raise ValueError(
            f"a segment holds from 1 to {np.iinfo(_DOC_NUMBER_DTYPE).max} documents"
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, rows in enumerate(
            _iter_segments(batches, segment_documents), first_segment_id
        ):
            yield from _build_inverted_index(segment_id, rows).to_batches(2**15)
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size()
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    ).dropna()
    return texts.mapInArrow(index_partition, _INDEX_SCHEMA.format("bigint"))


def _bundle_query_terms(queries: DataFrame, bundle_size: int) -> DataFrame:
    """Hash queries into bundles of about ``bundle_size`` and collect their ids into ``items`` per bundle and term."""
    text = translate(sanitize_text("text"), ascii_uppercase, ascii_lowercase)
    queries = queries.select(col("item_id").cast("bigint"), text.alias("text")).dropna()
    bundle = pmod(
        xxhash64("item_id"), lit(math.ceil(queries.count() / bundle_size) or 1)
    )
    terms = queries.withColumns(
        {
            "bundle": bundle,
            "term": explode(regexp_extract_all("text", lit(TERM_PATTERN), 0)),
        }
    )
    return terms.groupBy("bundle", "term").agg(collect_set("item_id").alias("items"))


def _iter_segments(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into segments, each ending with the row that reaches ``max_rows`` or ``SEGMENT_BYTES``."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            offsets = n_bytes + to_flat_bytes(batch["text"])[1]
            stop = min(
                len(batch), max_rows - n_rows, np.searchsorted(offsets, SEGMENT_BYTES)
            )
            buffer = [*buffer, batch[:stop]]
            n_rows = n_rows + stop
            n_bytes = offsets[stop]
            batch = batch[stop:]
            if n_rows == max_rows or n_bytes >= SEGMENT_BYTES:
                yield pa.concat_batches(buffer)
                buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)


def _extract_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lowercased ``TERM_PATTERN`` matches across all texts, and the term count of each text."""
    data, offsets = to_flat_bytes(texts)
    translation_table = bytes(
        byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
    ).lower()
    normalised = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    terms, offsets = extract_words_by_mask(normalised, offsets, normalised != 0)
    return terms.dictionary_encode(), np.diff(offsets)


def _build_inverted_index(segment_id: int, rows: pa.RecordBatch) -> pa.Table:
    """Build the inverted index rows for one segment."""
    terms, doc_lengths = _extract_terms(rows["text"])
    keys = terms.indices.to_numpy().astype(np.int64) << 8 * _DOC_NUMBER_DTYPE.itemsize
    keys |= np.repeat(np.arange(len(rows), dtype=_DOC_NUMBER_DTYPE), doc_lengths)
    keys.sort()
    offsets = np.searchsorted(
        keys, np.arange(len(terms.dictionary) + 1) << 8 * _DOC_NUMBER_DTYPE.itemsize
    )
    doc_numbers = keys.astype(_DOC_NUMBER_DTYPE)
    doc_list = {
        "term": [_DOC_LIST_TERM],
        "documents": [np.count_nonzero(doc_lengths)],
        "occurrences": [len(keys)],
        "postings": [
            np.array([rows["doc_id"].to_numpy(), doc_lengths], _LONG_DTYPE).tobytes()
        ],
    }
    posting_lists = {
        "term": terms.dictionary,
        "documents": np.diff(
            np.searchsorted(_posting_boundaries(doc_numbers, offsets), offsets)
        ),
        "occurrences": np.diff(offsets),
        "postings": from_flat_bytes(
            doc_numbers, offsets * _DOC_NUMBER_DTYPE.itemsize, pa.binary()
        ),
    }
    table = pa.concat_tables([pa.table(doc_list), pa.table(posting_lists)])
    return table.add_column(0, "segment", pa.repeat(segment_id, len(table)))


def _posting_boundaries(numbers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets in the concatenated postings where the term or document changes, including the end offset."""
    is_boundary = np.ones(len(numbers) + 1, bool)
    is_boundary[1:-1] = numbers[1:] != numbers[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class _Scorer:
    """Adds the BM25 contributions of one stage's ``postings`` to a segment's incoming ``accumulators``."""

    n_documents: int
    n_terms: int
    k: int

    def carry(self, accumulators: pa.Table, postings: pa.Table) -> pa.Table:
        """Return the updated sparse accumulators for the next stage."""
        query_ids, _, scores = self._accumulate(accumulators, postings)
        rows, doc_numbers = np.nonzero(scores)
        offsets = lengths_to_offsets(np.count_nonzero(scores, axis=1))
        sparse_accumulators = {
            **{
                key: pa.repeat(postings[key][0], len(query_ids))
                for key in ("bundle", "segment")
            },
            "item_id": query_ids,
            "numbers": from_flat_bytes(
                doc_numbers.astype(_DOC_NUMBER_DTYPE),
                offsets * _DOC_NUMBER_DTYPE.itemsize,
                pa.binary(),
            ),
            "scores": from_flat_bytes(
                scores[rows, doc_numbers], offsets * _LONG_DTYPE.itemsize, pa.binary()
            ),
        }
        return pa.table(sparse_accumulators)

    def select(self, accumulators: pa.Table, postings: pa.Table) -> pa.Table:
        """Compute the final scores and return each query's top ``k`` documents in the segment."""
        query_ids, doc_ids, scores = self._accumulate(accumulators, postings)
        kth_index = max(len(doc_ids) - self.k, 0)
        rows, doc_numbers = np.nonzero(
            scores >= np.maximum(np.partition(scores, kth_index)[:, kth_index, None], 1)
        )
        order = np.lexsort((doc_ids[doc_numbers], -scores[rows, doc_numbers], rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k]
        rows = rows[top_k]
        doc_numbers = doc_numbers[top_k]
        return pa.table(
            {
                "item_id": query_ids[rows],
                "doc_id": doc_ids[doc_numbers],
                "score": scores[rows, doc_numbers],
            }
        )

    def _accumulate(
        self, accumulators: pa.Table, postings: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, the document ids and the query-by-document score matrix after this stage."""
        doc_list = postings.filter(postings["weight"].is_null())["postings"][0]
        doc_ids, doc_lengths = np.frombuffer(doc_list.as_py(), _LONG_DTYPE).reshape(
            2, -1
        )
        terms = postings.drop_null()
        queries_by_term = terms["items"].to_pylist()
        query_ids = sorted(
            set(accumulators["item_id"].to_pylist()).union(*queries_by_term)
        )
        scores = np.zeros((len(query_ids), len(doc_ids)), _LONG_DTYPE)
        scores_by_query = dict(zip(query_ids, scores))
        for accumulator in accumulators.to_pylist():
            doc_numbers = np.frombuffer(accumulator["numbers"], _DOC_NUMBER_DTYPE)
            scores_by_query[accumulator["item_id"]][doc_numbers] = np.frombuffer(
                accumulator["scores"], _LONG_DTYPE
            )
        for term_query_ids, (doc_numbers, term_scores) in zip(
            queries_by_term, self._contributions(terms, doc_lengths)
        ):
            for query_id in term_query_ids:
                scores_by_query[query_id][doc_numbers] += term_scores
        return np.array(query_ids, np.int64), doc_ids, scores

    def _contributions(
        self, terms: pa.Table, doc_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each term's matching document numbers and its contribution to their scores."""
        # Use Python ints: in a large corpus the product overflows 64 bits, although the quotient does not.
        norms = np.array(
            [
                50 + 50 * length * self.n_documents // max(self.n_terms, 1)
                for length in doc_lengths.tolist()
            ]
        )
        data, offsets = to_flat_bytes(terms["postings"].combine_chunks())
        occurrences, offsets = (
            data.view(_DOC_NUMBER_DTYPE),
            offsets // _DOC_NUMBER_DTYPE.itemsize,
        )
        boundaries = _posting_boundaries(occurrences, offsets)
        doc_numbers = occurrences[boundaries[:-1]].astype(np.intp)
        term_freqs = np.diff(boundaries)
        offsets = np.searchsorted(boundaries, offsets)
        weights = np.repeat(terms["weight"].to_numpy(), np.diff(offsets))
        term_scores = weights * (
            10**9 * term_freqs // (1000 * term_freqs + 20 * norms[doc_numbers])
        )
        return (
            (doc_numbers[start:stop], term_scores[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        )
