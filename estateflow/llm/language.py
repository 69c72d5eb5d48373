"""Language identification by multinomial naive Bayes over hashed character n-grams.

The matrix of log probabilities is counted and broadcast in blocks of a few dozen languages. Each block gives a text's
best language and the sum of its languages' likelihoods, and these combine to the exact posterior over all of them.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    exp,
    explode_outer,
    greatest,
    least,
    lit,
    log1p,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from estateflow.llm.batches import to_struct_array, apply_scalar_kernel, sanitize_text
from estateflow.llm.letters import count_features, feature_blocks, previous
from estateflow.operators.joins import skew_safe_join

UNDETERMINED = "und"
MAX_ORDER = 4
BLOCK_CELLS = 2**23
MIN_CONFIDENCE = 0.5

# This share of each language's probability is spread evenly over all buckets, whatever the size of the corpus.
_SMOOTHING = 0.1
_MULTIPLIER = 0x9E3779B1
# Logarithms of odds against "none of these": those of the best language, and those of all together.
_EVIDENCE = "struct<lang: string, best: double, total: double>"


@dataclass(frozen=True)
class LanguageBlock:
    """Some languages, their log priors, and the broadcast matrix of log P(bucket | language)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: Broadcast
    bucket_bits: int

    def evidence(self, text: Column | str) -> Column:
        return apply_scalar_kernel(text, self._weigh, _EVIDENCE)

    def _weigh(self, texts: pa.Array) -> pa.Array:
        likelihoods, grams = self._log_likelihoods(texts)
        # Each character is seen once in every order, so the evidence is scaled back by their number.
        odds = (
            likelihoods + grams * self.bucket_bits * np.log(2)
        ) / MAX_ORDER + self.log_priors[:, None]
        odds[
            :,
            [
                not found
                for found in map(regex.compile(r"\p{L}").search, texts.to_pylist())
            ],
        ] = -np.inf
        names = pa.array(self.languages).take(odds.argmax(axis=0))
        return to_struct_array(
            lang=names, best=odds.max(axis=0), total=np.logaddexp.reduce(odds, axis=0)
        )

    def _log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The product of the model with the texts' sparse count matrix, and each text's number of n-grams."""
        matrix = self.log_probabilities.value
        totals = np.zeros((len(matrix), len(texts)))
        grams = np.zeros(len(texts))
        for buckets, offsets in feature_blocks(
            texts, partial(_hashed_ngrams, bits=self.bucket_bits)
        ):
            present = np.flatnonzero(np.diff(offsets))
            indices = buckets.T.astype(np.intp, order="C").ravel()
            row_starts = offsets[present] * MAX_ORDER
            grams += np.diff(offsets) * MAX_ORDER
            for total, row in zip(totals, matrix):
                total[present] += np.add.reduceat(
                    row.take(indices), row_starts, dtype=np.float64
                )
        return totals, grams


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages, in blocks by name."""

    blocks: list[LanguageBlock]

    def predict(self, text: Column | str) -> Column:
        """A struct of the whole text's likeliest ``lang`` and that language's posterior probability, ``score``.

        Evenly spread n-grams compete in the posterior as "none of these", with the prior of the rarest language, so
        a script that was never learned scores near 0. Ties go to the first language by name. A text that is null or
        has no letter is ``und`` with score 0, as is every text if nothing was learned. No other row or column affects
        a prediction. A task holds all blocks at once; for many languages use ``identify``.
        """
        return _predict_from_evidence(
            array(*(block.evidence(text) for block in self.blocks)).cast(
                f"array<{_EVIDENCE}>"
            )
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Each row as the struct ``row``, beside the ``guess`` that ``predict`` makes for its ``text``.

        No task holds more than one block: each block scans the texts by itself, and their evidence meets by digest.
        """
        if len(self.blocks) < 2:
            return documents.select(
                struct("*").alias("row"), self.predict("text").alias("guess")
            )
        digest = unhex(sha2(sanitize_text("text"), 256)).alias("digest")
        scans = (
            documents.select(
                digest,
                lit(number).alias("block"),
                block.evidence("text").alias("evidence"),
            )
            for number, block in enumerate(self.blocks)
        )
        distinct = (
            reduce(DataFrame.union, scans)
            .groupBy("digest", "block")
            .agg(F.min("evidence").alias("evidence"))
        )
        in_order = sort_array(collect_list(struct("block", "evidence")))["evidence"]
        guesses = distinct.groupBy("digest").agg(
            _predict_from_evidence(in_order).alias("guess")
        )
        return skew_safe_join(
            documents.select(struct("*").alias("row"), digest), guesses, ["digest"]
        ).drop("digest")


def _predict_from_evidence(evidence: Column) -> Column:
    """The prediction from an array of the blocks' evidence."""

    def add(seen: Column, block: Column) -> Column:
        high = greatest(seen["total"], block["total"])
        low = least(seen["total"], block["total"])
        leader = when(block["best"] > seen["best"], block).otherwise(seen)
        return leader.withField("total", high + log1p(exp(low - high)))

    def finish(seen: Column) -> Column:
        return struct(
            seen["lang"].alias("lang"), exp(seen["best"] - seen["total"]).alias("score")
        )

    none_of_these = struct(lit(UNDETERMINED), lit(-np.inf), lit(0.0)).cast(_EVIDENCE)
    return aggregate(evidence, none_of_these, add, finish)


def _hashed_ngrams(stream: np.ndarray, bits: int) -> np.ndarray:
    """For each order, the bucket of the n-gram that ends at each position."""
    hashes = np.zeros((MAX_ORDER + 1, len(stream)), np.uint32)
    for order in range(1, MAX_ORDER + 1):
        history = previous(hashes[order - 1], stream)
        hashes[order] = (
            (history ^ history >> 15) + stream + (order << 24)
        ) * _MULTIPLIER
    return hashes[1:] >> 32 - bits


def fit_language_model(documents: DataFrame, bucket_bits: int = 18) -> LanguageModel:
    """Learn from the whole ``text`` of every row with a ``lang``; other columns are ignored.

    Repeated rows count each time, a null text counts only towards the prior, and an empty table teaches no
    language. There may be any number of languages.
    """
    labelled = documents.select("lang", "text").filter("lang IS NOT NULL")
    sizes = dict(labelled.groupBy("lang").count().collect())
    features = partial(_hashed_ngrams, bits=bucket_bits)
    rarest = min(sizes.values(), default=1)

    def fit(languages: tuple[str, ...]) -> LanguageBlock:
        group = array_position(lit(list(languages)), col("lang")) - 1
        texts = labelled.filter(col("lang").isin(*languages)).select(
            group.alias("group"), "text"
        )
        counts = count_features(texts, features, (len(languages), 2**bucket_bits))
        shares = (
            (1 - _SMOOTHING) * row / max(row.sum(), 1) + _SMOOTHING / len(row)
            for row in counts
        )
        matrix = np.array([np.log(row).astype(np.float32) for row in shares])
        priors = np.log([sizes[language] / rarest for language in languages])
        return LanguageBlock(
            languages,
            priors,
            documents.sparkSession.sparkContext.broadcast(matrix),
            bucket_bits,
        )

    return LanguageModel(
        [
            fit(languages)
            for languages in batched(sorted(sizes), max(BLOCK_CELLS >> bucket_bits, 1))
        ]
    )


def filter_identified_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_confidence: float = MIN_CONFIDENCE,
    label: str | None = None,
) -> DataFrame:
    """The rows whose ``text`` is likely enough to be in one learned language, which goes into the column ``label``.

    Other columns are unchanged. A model that has learned no language cannot judge; it rejects only the texts that
    have no letter, and labels the others ``und``.
    """
    is_identified = (
        col("guess.score") >= min_confidence
        if model.blocks
        else col("row.text").rlike(r"\p{L}")
    )
    row = col("row").withField(label, col("guess.lang")) if label else col("row")
    # Coming out of a generator, a guess that both filters and labels is made only once.
    guessed = model.identify(documents).withColumn(
        "guess", explode_outer(array("guess"))
    )
    return guessed.filter(is_identified).select(row.alias("row")).select("row.*")
