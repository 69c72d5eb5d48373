"""Toxicity scoring for deobfuscated text.

Labelled documents are used to learn *cues*: words and stems that appear, or appear repeatedly, in toxic documents
significantly more often than expected by chance. A logistic regression maps a document's strongest cues and their
density to a score. Cues are matched across the full text, so a few insults are still detected in a long and
otherwise harmless document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, pmod, struct, xxhash64

from estateflow.llm.batches import to_list_array, iter_slices, apply_scalar_kernel
from estateflow.llm.deobfuscation import Deobfuscator
from estateflow.llm.minmax import shingle_sets
from estateflow.workspace import materialize

THRESHOLD = 0.5
MAX_ROWS_PER_LABEL = 20_000
STEM_LENGTHS = (3, 4, 5, 6, 7)
MAX_CUES = 2_000_000
# A cue counts as repeated if it occurs more than 1 + word_count // WORDS_PER_ALLOWED_REPEAT times in a document.
WORDS_PER_ALLOWED_REPEAT = 400

# Z-score for the Wilson lower bound on a cue's proportion of toxic documents.
_WILSON_Z = 2.5
_NUM_FEATURES = 3
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    deobfuscator: Deobfuscator
    cues: pa.Array
    strengths: np.ndarray
    coefficients: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that the full text is toxic.

        Null and empty texts score the same as any text without cues. Scores do not depend on other rows or columns.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _extract_features(
                self.deobfuscator.decoder().restore(texts), self.cues, self.strengths
            )
            return pa.array(
                _sigmoid(
                    self.coefficients[0]
                    + (features * self.coefficients[1:]).sum(axis=1)
                )
            )

        return apply_scalar_kernel(text, score_batch, "double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, unchanged."""
    return documents.filter(model.score("text") < threshold)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = MAX_ROWS_PER_LABEL,
) -> ToxicityModel:
    """Fit a model on documents ``doc_id, text`` and labels ``doc_id, toxic``; other columns are ignored.

    The character model is fitted on all documents. The classifier is fitted on an approximately deduplicated
    sample of at most ``max_rows_per_label`` documents per label. Null labels are ignored, and a document with
    multiple labels is toxic if any of them is. If there are no toxic examples, as with empty inputs, all texts
    score 0.
    """
    deobfuscator = Deobfuscator(documents)
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = materialize(
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    label_counts = _label_counts(valid_labels)

    def sample_by_label(label: int) -> DataFrame:
        # Downsample by hash first so the exact limit sorts only modestly more rows than it keeps.
        hash_bucket = pmod(xxhash64("doc_id"), max(int(label_counts[label]), 1))
        downsampled = valid_labels.filter(
            (col("toxic") == label) & (hash_bucket < 2 * max_rows_per_label)
        )
        return downsampled.orderBy(hash_bucket, "doc_id").limit(max_rows_per_label)

    sampled_labels = sample_by_label(0).union(sample_by_label(1))
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = _deduplicate_sample(
        texts.select("doc_id", "toxic", deobfuscator.restore("text").alias("words"))
    )

    sample_counts = _label_counts(sample)
    if not sample_counts.all():
        intercept_only = np.pad(
            [np.inf if sample_counts[1] else -np.inf], (0, _NUM_FEATURES)
        )
        return ToxicityModel(
            deobfuscator, pa.array([], pa.string()), np.empty((0, 2)), intercept_only
        )
    base_rate = sample_counts[1] / sample_counts.sum()
    cues, n_toxic, n_clean = _find_cues(sample, base_rate)

    # Use leave-one-out counts; otherwise a document's own rare words would leak its label.
    def build_training_examples(label: int) -> DataFrame:
        strengths = _compute_cue_strengths(
            np.maximum(n_toxic - label, 0),
            np.maximum(n_clean - (1 - label), 0),
            base_rate,
        )
        features = apply_scalar_kernel(
            "words",
            partial(_extract_feature_lists, cues=cues, strengths=strengths),
            "array<double>",
        )
        return sample.filter(col("toxic") == label).select(
            "doc_id", "toxic", features.alias("evidence")
        )

    examples = (
        build_training_examples(0)
        .union(build_training_examples(1))
        .toArrow()
        .sort_by("doc_id")
    )
    features = pc.list_flatten(examples["evidence"]).to_numpy()
    targets = examples["toxic"].to_numpy()
    sample_weights = np.maximum(label_counts / max_rows_per_label, 1)[targets]
    coefficients = _fit_logistic_regression(
        features.reshape(-1, _NUM_FEATURES),
        targets,
        sample_weights / sample_weights.mean(),
    )
    return ToxicityModel(
        deobfuscator,
        cues,
        _compute_cue_strengths(n_toxic, n_clean, base_rate),
        coefficients,
    )


def _label_counts(df: DataFrame) -> np.ndarray:
    return np.array(
        df.agg(count_if(col("toxic") == 0), count_if(col("toxic") == 1)).first()
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one document per label and minimum shingle, a key that near-duplicates usually share."""

    def get_min_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles[:1].tobytes() for shingles in shingle_sets(texts, 5)], pa.binary()
        )

    sample = materialize(sample, "sample")
    keyed = sample.withColumn(
        "family", apply_scalar_kernel("words", get_min_shingles, "binary")
    )
    deduplicated = keyed.groupBy("toxic", "family").agg(
        F.min(struct("doc_id", "words")).alias("first")
    )
    return materialize(deduplicated.select("toxic", "first.*"), "sample")


def _split(restored: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Tokenize the texts and return each word's document index and vocabulary id, plus the vocabulary's candidate cues.

    The candidates are the word with a trailing space and its stem of each length (null if the word is shorter).
    """
    words = pc.split_pattern(restored, " ")
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary
    lengths = pc.utf8_length(encoded.dictionary)
    forms = {1: pc.binary_join_element_wise(vocabulary, "", " ")}
    forms |= {
        length: pc.utf8_slice_codeunits(vocabulary, 0, length)
        for length in STEM_LENGTHS
    }
    cues = [
        pc.if_else(pc.greater_equal(lengths, length), form, None)
        for length, form in forms.items()
    ]
    return words.value_parent_indices().to_numpy(), encoded.indices.to_numpy(), cues


def _exceeds_repeat_threshold(
    occurrences: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    return occurrences > 1 + word_counts // WORDS_PER_ALLOWED_REPEAT


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            for restored in iter_slices(
                batch["words"].filter(pc.equal(batch["toxic"], label))
            ):
                yield from _count_slice(restored, label)


def _count_slice(restored: pa.Array, label: int) -> Iterator[pa.RecordBatch]:
    """Count documents in a single-label slice that contain (``holding``) or repeat (``dwelling``) each candidate cue."""
    doc_indices, word_ids, forms = _split(restored)
    for form in forms:
        encoded = form.dictionary_encode("encode")
        doc_cue_pairs, occurrences = np.unique(
            doc_indices << 32 | encoded.indices.to_numpy()[word_ids], return_counts=True
        )
        pair_docs, cue_ids = np.divmod(doc_cue_pairs, 2**32)
        repeat_counts = np.bincount(
            cue_ids,
            _exceeds_repeat_threshold(occurrences, np.bincount(doc_indices)[pair_docs]),
        ).astype(np.int64)
        counts = {
            "toxic": np.full_like(repeat_counts, label),
            "holding": np.bincount(cue_ids),
            "dwelling": repeat_counts,
        }
        yield pa.record_batch({"cue": encoded.dictionary, **counts}).drop_null()


def _find_cues(
    sample: DataFrame, base_rate: float
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the cues with their toxic and clean document counts, each as one ``[containing, repeating]`` row per cue."""
    schema = "cue string, toxic bigint, holding bigint, dwelling bigint"
    counts = sample.select("toxic", "words").mapInArrow(_count_cues, schema)
    totals = counts.groupBy("cue").agg(
        expr("array(sum(toxic * holding), sum(toxic * dwelling)) AS toxic"),
        expr("array(sum(holding), sum(dwelling)) AS total"),
    )
    is_significant = f"(t, n) -> t > 1 AND t - n * {base_rate}D > {_WILSON_Z} * sqrt(n * {base_rate * (1 - base_rate)}D)"
    cue_stats = (
        totals.filter(f"array_contains(zip_with(toxic, total, {is_significant}), true)")
        .limit(MAX_CUES + 1)
        .toArrow()
    )
    if cue_stats.num_rows > MAX_CUES:
        raise ValueError(
            f"the sample holds more than {MAX_CUES} cues; lower max_rows_per_label"
        )
    n_toxic, n_total = (
        pc.list_flatten(cue_stats[name]).to_numpy().reshape(-1, 2)
        for name in ("toxic", "total")
    )
    return cue_stats["cue"].combine_chunks(), n_toxic, n_total - n_toxic


def _compute_cue_strengths(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Estimate each cue's minimum increase in toxicity log odds from the Wilson lower bound on its toxic proportion."""
    margin = _WILSON_Z * np.sqrt(
        n_toxic * n_clean / np.maximum(n_toxic + n_clean, 1) + _WILSON_Z**2 / 4
    )
    lower_bound = (n_toxic + _WILSON_Z**2 / 2 - margin) / (
        n_toxic + n_clean + _WILSON_Z**2
    )
    return np.maximum.accumulate(
        np.log(
            np.maximum(lower_bound / (1 - lower_bound) * (1 - base_rate) / base_rate, 1)
        ),
        axis=1,
    )


def _extract_features(
    restored: pa.Array, cues: pa.Array, strengths: np.ndarray
) -> np.ndarray:
    """Return three features per text: the two highest word strengths and the strength-weighted cue density.

    A word's strength is the maximum strength of its cues.
    """
    doc_indices, word_ids, forms = _split(restored)
    word_counts = np.bincount(doc_indices)
    word_strengths = np.zeros(len(word_ids))
    for cue_lookup in (
        pc.index_in(pa.concat_arrays(forms), cues)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(forms), -1)
    ):
        hits = np.flatnonzero((cue_lookup >= 0)[word_ids])
        cue_ids = cue_lookup[word_ids[hits]]
        _, pair_indices, occurrences = np.unique(
            doc_indices[hits] << 32 | cue_ids, return_inverse=True, return_counts=True
        )
        is_repeated = _exceeds_repeat_threshold(
            occurrences[pair_indices], word_counts[doc_indices[hits]]
        ).astype(np.intp)
        word_strengths[hits] = np.maximum(
            word_strengths[hits], strengths[cue_ids, is_repeated]
        )
    hits = np.flatnonzero(word_strengths)
    hits = hits[np.lexsort((-word_strengths[hits], doc_indices[hits]))]
    hit_docs = doc_indices[hits]
    hit_strengths = word_strengths[hits]
    ranks = np.arange(len(hits)) - np.searchsorted(hit_docs, hit_docs)
    features = np.zeros((len(restored), _NUM_FEATURES))
    features[hit_docs[ranks < 2], ranks[ranks < 2]] = hit_strengths[ranks < 2]
    odds = np.bincount(hit_docs, np.expm1(hit_strengths), len(restored))
    features[:, 2] = np.log1p(100 * odds / (word_counts + 10))
    return features


def _extract_feature_lists(
    restored: pa.Array, cues: pa.Array, strengths: np.ndarray
) -> pa.Array:
    return to_list_array(
        _extract_features(restored, cues, strengths).ravel(),
        np.arange(len(restored) + 1) * _NUM_FEATURES,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the intercept and feature coefficients using damped Newton steps with a ridge penalty.

    Features that would get a negative coefficient are excluded, so evidence of toxicity never lowers a score.
    """
    design = np.column_stack((np.ones(len(features)), features))
    penalty = _RIDGE_PENALTY * np.diag(np.arange(design.shape[1]) > 0)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + candidate @ penalty @ candidate / 2
        )

    coefficients, improvement = np.zeros(design.shape[1]), np.inf
    while improvement > 1e-9:
        predicted = _sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (targets - predicted)) - penalty @ coefficients
        step = np.linalg.solve(
            design.T * (weights * predicted * (1 - predicted)) @ design + penalty,
            gradient,
        )
        best = min(
            (coefficients + step / 2**halvings for halvings in range(20)), key=loss
        )
        coefficients, improvement = best, loss(coefficients) - loss(best)
    if coefficients[1:].min() < 0:
        return _fit_logistic_regression(
            features * (coefficients[1:] > coefficients[1:].min()), targets, weights
        )
    return coefficients
