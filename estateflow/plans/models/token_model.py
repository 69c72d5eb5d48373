"""Models for rows with a unique ``id``, an array of ``tokens`` and a few numeric features.

Token parameters are stored in a table keyed by token, and rows are scored by joining to it, so the vocabulary can
grow with the data without dropping tokens. A linear model's table is broadcast instead when it is small enough,
which avoids shuffling the rows in every iteration.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
)

from estateflow.functions.text import normalized_lower
from estateflow.operators.joins import skew_safe_join
from estateflow.workspace import materialize

# Weight of the overall token distribution in each class's smoothed distribution (Jelinek-Mercer smoothing).
CLASS_SMOOTHING = 0.02
MAX_BROADCAST_TOKENS = 100_000

_INTERCEPT_TOKEN = "*"
_DAMPING = 1e-5


def tags(**exprs: str) -> Column:
    """Build an array of ``family=value`` tokens from SQL expressions. Null values also produce a token."""
    tokens = (
        f"concat_ws('=', '{family}', CAST({expr} AS STRING))"
        for family, expr in exprs.items()
    )
    return F.expr(f"array({', '.join(tokens)})")


def title_words() -> Column:
    """Extract the distinct title words, excluding those with digits, such as house numbers and sizes."""
    title = normalized_lower(F.expr("coalesce(title, '')"), "NFC")
    return array_distinct(
        regexp_extract_all(title, lit(r"(?<![\p{L}\d])\p{L}++(?!\d)"), 0)
    )


def deduplicate_examples(rows: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``id`` and assign new ids, so a repeated listing counts as one example."""
    return materialize(
        rows.drop("id").distinct().withColumn("id", monotonically_increasing_id()),
        "examples",
    )


def _join_known_tokens(rows: DataFrame, table: DataFrame) -> DataFrame:
    return skew_safe_join(
        rows.selectExpr("id", "explode(tokens) AS token"), table, ["token"]
    )


def _with_token_sums(
    rows: DataFrame, table: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Add the named columns of ``table``, each summed over a row's tokens. The result is cheap to reuse."""
    table = table.select("token", *names)
    local_table = table.limit(MAX_BROADCAST_TOKENS + 1).toArrow()
    if len(local_table) > MAX_BROADCAST_TOKENS:
        sums = (
            _join_known_tokens(rows, table)
            .groupBy("id")
            .agg(*(F.sum(name).alias(name) for name in names))
        )
        return materialize(rows.join(sums, "id", "left").fillna(0, list(names)), "sums")
    broadcast_table = rows.sparkSession.sparkContext.broadcast(
        local_table.combine_chunks()
    )

    @arrow_udf(table.drop("token").schema.toNullable())
    def sum_token_values(tokens: pa.Array) -> pa.Array:
        encoded = tokens.flatten().dictionary_encode("encode")
        row_indices = pc.list_parent_indices(tokens).to_numpy()
        lookup = broadcast_table.value.filter(
            pc.is_in(broadcast_table.value["token"], encoded.dictionary)
        )
        lookup, codes = lookup.take(
            pc.index_in(encoded.dictionary, lookup["token"])
        ), encoded.indices.to_numpy().astype(np.intp)
        sums = (
            np.bincount(
                row_indices, lookup[name].fill_null(0).to_numpy()[codes], len(tokens)
            )
            for name in names
        )
        return pa.StructArray.from_arrays(
            [pa.array(values, pa.float64()) for values in sums], names
        )

    return rows.withColumn("_sums", sum_token_values("tokens")).select(
        *rows.columns, "_sums.*"
    )


class Loss(NamedTuple):
    """A loss function defined by SQL expressions over ``label`` and ``score``.

    ``pull`` is the negative gradient with respect to the score, and ``firmness`` is the Hessian or its approximation.
    """

    pull: str
    firmness: str


LOGISTIC_LOSS = Loss("label - 1 / (1 + exp(-score))", "1 / (2 + 2 * cosh(score))")


def huber_loss(delta: float) -> Loss:
    """Return the Huber loss, which is quadratic up to ``delta`` and linear beyond it to downweight outliers."""
    weight = f"{delta}D / greatest({delta}D, abs(label - score))"
    return Loss(f"(label - score) * {weight}", weight)


@dataclass(frozen=True)
class LinearModel:
    """Linear model with a ``weight`` per ``token`` and a slope per numeric SQL expression."""

    weights: DataFrame
    slopes: Mapping[str, float]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``score`` column. Tokens not seen in training contribute zero."""
        score = f"weight + {_linear_combination(self.slopes)} AS score"
        return _with_token_sums(rows, self.weights, ["weight"]).selectExpr(
            "* EXCEPT (weight)", score
        )


def fit_linear(
    train: DataFrame,
    families: Sequence[str],
    numbers: Sequence[str],
    loss: Loss,
    penalty: float,
    steps: int,
) -> LinearModel:
    """Fit ``label`` in ``steps`` iterations, with a ridge ``penalty`` that keeps rare token weights near zero.

    Each iteration proposes an update per token: the regularised mean residual of its rows. Tokens from different
    ``families`` explain the same residuals, so a small Newton system solves for each family's step size, a rescaling
    of its current weights, and the slope updates. Training rows are never collected to the driver.
    """
    slopes = dict.fromkeys(["1", *numbers], 0.0)
    terms = {
        f"{name}_{col}": f"if(family = '{name}', {col}, 0)"
        for name in families
        for col in ("old", "new")
    }
    train = materialize(train.select("id", "label", "tokens", *numbers), "examples")
    weights = train.selectExpr("'' AS token", "0D AS weight").limit(0)
    scored = train.withColumn("score", lit(0.0))
    for _ in range(0 if train.isEmpty() else steps):
        proposals = materialize(
            _propose_weight_updates(scored, weights, loss, penalty), "proposals"
        )
        proposals = proposals.selectExpr(
            "token", "old", *(f"{expr} AS {name}" for name, expr in terms.items())
        )
        current_score = _linear_combination(
            slopes | {f"{family}_old": 1.0 for family in families}
        )
        rows = _with_token_sums(train, proposals, list(terms)).withColumn(
            "score", F.expr(current_score)
        )

        # Express the ridge penalty as one pseudo-observation per token that shrinks its weight towards zero.
        loss_rows = rows.selectExpr(*terms, *slopes, loss.pull, loss.firmness)
        penalty_rows = proposals.selectExpr(
            *terms, *["0"] * len(slopes), f"-{penalty}D * old", f"{penalty}D"
        )
        deltas = dict(
            zip([*terms, *slopes], _newton_step(loss_rows.union(penalty_rows)))
        )
        slopes = {name: slope + deltas[name] for name, slope in slopes.items()}
        scales = {name: deltas[name] + name.endswith("_old") for name in terms}
        weights = proposals.selectExpr(
            "token", f"{_linear_combination(scales)} AS weight"
        )
        scored = rows.withColumn("score", F.expr(_linear_combination(slopes | scales)))
    return LinearModel(weights, slopes)


def _propose_weight_updates(
    scored: DataFrame, weights: DataFrame, loss: Loss, penalty: float
) -> DataFrame:
    """Return each token's ``family``, current weight (``old``) and coordinate-wise Newton update (``new``)."""
    derivatives = scored.selectExpr(
        "tokens", f"{loss.pull} AS pull", f"{loss.firmness} AS firmness"
    )
    totals = (
        derivatives.selectExpr(
            "explode(tokens) AS token", "pull", "firmness", "0D AS weight"
        )
        .unionByName(weights, allowMissingColumns=True)
        .groupBy("token")
        .agg(
            F.expr("sum(weight) AS old"),
            F.expr("sum(pull) AS pull"),
            F.expr("sum(firmness) AS firmness"),
        )
    )
    update_expr = f"(pull - {penalty}D * old) / (firmness + {penalty}D) AS new"
    return totals.selectExpr(
        "token", "substring_index(token, '=', 1) AS family", "old", update_expr
    )


def _newton_step(rows: DataFrame) -> list[float]:
    """Compute a damped Newton step over the feature columns.

    The last two columns must hold each row's negative gradient and Hessian, in that order.
    """
    num_features = len(rows.columns) - 2

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_features, num_features + 1))
        for batch in batches:
            *features, neg_gradients, hessians = (
                column.to_numpy() for column in batch.columns
            )
            totals += (
                np.array(features)
                @ np.vstack((np.array(features) * hessians, neg_gradients)).T
            )
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    partials = rows.toDF(*(f"x{i}" for i in range(num_features + 2))).mapInArrow(
        compute_partial_sums, "cell bigint, total double"
    )
    system = np.reshape(
        [total for _, total in sorted(partials.groupBy("cell").sum("total").collect())],
        (num_features, -1),
    )
    hessian = system[:, :-1]
    neg_gradient = system[:, -1]
    return np.linalg.solve(
        hessian + _DAMPING * np.diag(hessian.diagonal() + 1), neg_gradient
    ).tolist()


def _linear_combination(coefficients: Mapping[str, float]) -> str:
    return " + ".join(
        f"{coefficient!r}D * {term}" for term, coefficient in coefficients.items()
    )


@dataclass(frozen=True)
class NaiveBayesClassifier:
    """Naive Bayes classifier with a log-scale ``evidence`` score for each observed (``token``, ``label``) pair."""

    evidence: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the most likely label as ``prediction``, or null if the training set was empty."""
        matched = _join_known_tokens(
            rows.withColumn("tokens", array_append("tokens", _INTERCEPT_TOKEN)),
            self.evidence,
        )
        label_scores = matched.groupBy("id", "label").agg(
            F.expr("sum(evidence) AS evidence")
        )
        predictions = label_scores.groupBy("id").agg(
            F.expr("max(struct(evidence, label)).label AS prediction")
        )
        return rows.join(predictions, "id", "left")


def fit_classifier(train: DataFrame) -> NaiveBayesClassifier:
    """Fit a Naive Bayes classifier from token counts per ``label``.

    Each class is smoothed towards the overall token distribution, so unseen (token, label) pairs contribute zero
    and need not be stored. An intercept token added to every row encodes the class priors. Evidence is stored as
    integers scaled by 1e6, so sums are order-independent and identical rows always get the same label.
    """
    label_tokens = train.select(
        "label", explode(array_append("tokens", _INTERCEPT_TOKEN)).alias("token")
    )
    counts = materialize(label_tokens.groupBy("token", "label").count(), "token_counts")
    token_totals = counts.groupBy("token").agg(F.expr("sum(count) AS of_token"))
    label_totals = counts.groupBy("label").agg(F.expr("sum(count) AS of_label"))
    (total,) = counts.selectExpr("coalesce(sum(count), 0)").first()
    lift = f"count / of_label * {total} / of_token"
    evidence = f"if(token = '{_INTERCEPT_TOKEN}', ln(count), log1p({1 / CLASS_SMOOTHING - 1}D * {lift}))"
    token_stats = skew_safe_join(
        skew_safe_join(counts, token_totals, ["token"]), label_totals, ["label"]
    )
    token_stats = token_stats.selectExpr(
        "token", "label", f"bigint(1e6 * {evidence}) AS evidence"
    )
    return NaiveBayesClassifier(materialize(token_stats, "evidence"))
