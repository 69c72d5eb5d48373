"""Tests for linear models on token features, using broadcast and join-based vocabulary lookups."""

from estateflow.plans.models import token_model
from estateflow.plans.models.token_model import LinearModel, fit_linear, huber_loss
from tests.support import assert_same_rows, get_executed_plan


def test_rows_are_scored_without_a_shuffle(spark):
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 10.0), ("unused", 100.0)], "token string, weight double"
    )
    tokens = [["a", "b"], [], None, ["unseen", None, "b"], ["a", "a"]]
    input_df = spark.createDataFrame(
        list(enumerate(tokens)), "id int, tokens array<string>"
    )
    scored_df = (
        LinearModel(weights_df, {"1": 0.5}).predict(input_df).select("id", "score")
    )
    assert dict(scored_df.collect()) == {0: 11.5, 1: 0.5, 2: 0.5, 3: 10.5, 4: 2.5}
    assert "Exchange" not in get_executed_plan(scored_df)


def test_scores_match_when_vocabulary_exceeds_broadcast_limit(spark, monkeypatch):
    tokens_expr = "array('a=' || id % 7, 'b=' || id % 11) AS tokens"
    train_df = spark.range(500).selectExpr(
        "id",
        tokens_expr,
        "sin(id) AS x",
        "id % 7 / 10 + id % 11 / 20 + sin(id) AS label",
    )

    def fit_and_predict():
        return (
            fit_linear(train_df, "ab", ["x"], huber_loss(0.3), penalty=1, steps=2)
            .predict(train_df)
            .select("id", "score")
        )

    broadcast_scores = fit_and_predict().toArrow()
    monkeypatch.setattr(token_model, "MAX_BROADCAST_TOKENS", 17)
    assert_same_rows(fit_and_predict(), broadcast_scores, tolerance=1e-6)
