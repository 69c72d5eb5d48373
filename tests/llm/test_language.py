"""Test language identification on synthetic languages."""

import random

import pytest

from estateflow.llm import language
from estateflow.llm.language import (
    BLOCK_CELLS,
    fit_language_model,
    filter_identified_languages,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_column,
    generate_words,
)
from tests.support import get_executed_plan

SYLLABLES = {
    "north": "sk ör ny ål ke ta",
    "south": "ci ón lla ra ke ta",
    "east": "ка ли мо ну",
}


def generate_text(lang, n_words, seed=0):
    return " ".join(generate_words(random.Random(seed), n_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 10
    texts = [generate_text(lang, 50, seed) for seed, lang in enumerate(langs, 100)]
    return fit_language_model(
        documents(spark, [*texts, None, "unlabelled"], langs=[*langs, "north", None])
    )


def test_predicts_language_of_unseen_texts_using_all_words(spark, model):
    expected = {
        generate_text(lang, 8, seed).upper(): lang
        for lang in SYLLABLES
        for seed in range(20)
    }
    expected[f"{generate_text('north', 15_000)} {generate_text('south', 40_000)}"] = (
        "south"
    )
    predictions = evaluate_column(spark, expected, model.predict("text"))
    assert [prediction["lang"] for prediction in predictions] == list(expected.values())
    assert all(0.9 < prediction["score"] <= 1 for prediction in predictions)


def test_only_texts_without_letters_are_undetermined_regardless_of_row_order(
    spark, model
):
    predictions = evaluate_column(spark, EDGE_CASE_TEXTS, model.predict("text"))
    assert [
        text
        for text, prediction in zip(EDGE_CASE_TEXTS, predictions)
        if prediction["lang"] == "und"
    ] == [None, "", " \t\n", "1234 !!"]
    assert all(0 <= prediction["score"] <= 1 for prediction in predictions)
    assert (
        evaluate_column(spark, EDGE_CASE_TEXTS[::-1], model.predict("text"))
        == predictions[::-1]
    )


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, model):
    docs_df = documents(
        spark,
        [
            generate_text("east", 9),
            "这种语言从来没有学过",
            None,
            "12345",
            generate_text("north", 9),
        ],
    )
    assert (
        filter_identified_languages(docs_df, model).collect()
        == docs_df.filter("doc_id IN (0, 4)").collect()
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        documents(spark, ["same words"] * 2, langs=["b", "a"])
    )
    assert evaluate_column(spark, ["same words"], tied_model.predict("text")) == [
        dict(lang="a", score=pytest.approx(0.5))
    ]


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs_df = documents(spark, ["words", "123"])
    empty_model = fit_language_model(docs_df)
    assert evaluate_column(spark, ["words"], empty_model.predict("text")) == [
        dict(lang="und", score=0)
    ]
    assert [
        row.text for row in filter_identified_languages(docs_df, empty_model).collect()
    ] == ["words"]


def test_200_languages_in_bounded_blocks_match_reference_naive_bayes(spark):
    rng = random.Random(0)
    syllables = [consonant + vowel for consonant in "kmnrstд" for vowel in "aeiouя"]
    languages = {f"l{i}": " ".join(rng.sample(syllables, 8)) for i in range(200)}
    examples = [
        (lang, " ".join(generate_words(rng, 40, languages[lang])))
        for lang in [*languages, "l7", "l7", "l99"]
    ]
    texts = [
        " ".join(generate_words(rng, rng.choice([1, 2, 9]), lang_syllables))
        for lang_syllables in languages.values()
    ] * 2
    model = fit_language_model(
        documents(
            spark, [text for _, text in examples], langs=[lang for lang, _ in examples]
        )
    )
    assert [len(block.languages) << block.bucket_bits for block in model.blocks] == [
        BLOCK_CELLS
    ] * 6 + [8 << 18]

    docs_df = documents(spark, [*texts, None, "123"])
    results = sorted(model.identify(docs_df).collect())
    expected = [
        (lang, pytest.approx(score, rel=1e-4))
        for lang, score in brute_force.predict_naive_bayes(examples, texts, 18)
    ]
    assert [tuple(result.guess) for result in results] == [
        *expected,
        ("und", 0),
        ("und", 0),
    ]
    assert [result.row for result in results] == docs_df.collect()


def test_ties_across_blocks_are_broken_alphabetically_in_predictions_and_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(language, "BLOCK_CELLS", 1)
    docs_df = documents(
        spark, ["same words", "same words", None], langs=["b", "a", None]
    )
    tied_model = fit_language_model(docs_df)
    assert evaluate_column(spark, ["same words"], tied_model.predict("text")) == [
        dict(lang="a", score=pytest.approx(0.5))
    ]
    labelled_df = filter_identified_languages(
        docs_df, tied_model, min_confidence=0.4, label="lang"
    )
    assert labelled_df.columns == docs_df.columns and [
        row.lang for row in labelled_df.collect()
    ] == ["a", "a"]


def test_filtering_and_labelling_score_each_text_once(spark, model):
    labelled_df = filter_identified_languages(
        documents(spark, [generate_text("east", 9)]), model, label="lang"
    )
    assert (
        get_executed_plan(labelled_df).count("ArrowEvalPython") == 1
        and labelled_df.first().lang == "east"
    )
