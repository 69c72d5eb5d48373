"""Infer new field selectors after a site layout change.

A field's values keep their pattern when its markup changes: areas still match '9m²' and dates '9/9/9'.
For runs with a missing field, every text and attribute inside the cards is a candidate, and the one that best
matches the historical value patterns is selected. The feed's own history is used, falling back to that of all feeds.
If the card's CSS class has also changed, cards are detected as the elements that contain the fields.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import MapType, StringType, StructField, StructType

from estateflow.catalog import job
from estateflow.operators.cards import (
    CARD_SELECTOR,
    CARD_LAYOUT,
    get_latest_captures,
    filter_result_captures,
)
from estateflow.operators.extraction import explode_records, read_documents
from estateflow.operators.joins import skew_safe_join, join_summary, prefilter_by_keys
from estateflow.operators.markup import Document, RecordReader
from estateflow.operators.ordering import first_per_group
from estateflow.plans.crawl.coverage import measure_fill_rates
from estateflow.schemas import CARD_FIELDS, CARD_KEY, RUN_KEY
from estateflow.sources.tables import read_captures
from estateflow.workspace import materialize

# If no candidate reaches this threshold, the field is treated as removed from the site.
MIN_CONFIDENCE = 0.5
# Minimum number of populated fields for an element with an unknown class to count as a card.
MIN_CARD_FIELDS = 2

_LOSS_KEY = [*RUN_KEY, "field"]
_CANDIDATE_KEY = [*_LOSS_KEY, "shortfall", "selector"]

# Short values with digits are classified by exact pattern, others by length bucket and presence of commas.
_VALUE_PATTERN = r"""
    if(length(value) <= 24 AND value RLIKE '[0-9]',
       regexp_replace(regexp_replace(value, r'\p{IsWhite_Space}+', ''), '[0-9][0-9.,]*', '9'),
       concat(floor(log(3, length(value))), if(contains(value, ','), ' with commas', ' plain'))) AS look
"""


class _CardReader(RecordReader):
    """Extracts each card's fields, followed by its CSS class if that differs from the expected one."""

    def __init__(self) -> None:
        super().__init__(CARD_SELECTOR, [CARD_LAYOUT[name] for name in CARD_FIELDS])

    def __call__(self, page: str) -> list[tuple]:
        document = self.scanner.scan(page)
        cards, card_class = self.find_cards(document)
        return [(*self.values(document, card), card_class) for card in cards]

    def find_cards(self, document: Document) -> tuple[list[int], str | None]:
        """Find cards by the known selector, falling back to the class with the most fields, then the smallest span.

        Each field counts once per element, so a wrapper around all cards scores as low as an element within a card.
        """
        if document.selected[0]:
            return document.selected[0], None
        elements: dict[str, list[int]] = {}
        field_counts, spans = Counter(), Counter()
        for element, tag in enumerate(document.tags):
            classes = tag.attributes.get("class", "").split()
            filled_count = (
                sum(map(bool, self.values(document, element))) if classes else 0
            )
            for name in classes if filled_count >= MIN_CARD_FIELDS else ():
                if name not in elements or document.ends[elements[name][-1]] <= element:
                    elements.setdefault(name, []).append(element)
                    field_counts[name] += filled_count
                    spans[name] += document.ends[element] - element
        best_class = min(
            elements,
            key=lambda name: (-field_counts[name], spans[name], name),
            default=None,
        )
        return elements.get(best_class, []), best_class


class _CandidateReader(_CardReader):
    """Extracts each card's candidate values, keyed by selectors of the form ``tag.class.class tag@attribute``."""

    def __call__(self, page: str) -> list[tuple]:
        document = self.scanner.scan(page)
        return [
            (list(self._candidates(document, card).items()),)
            for card in self.find_cards(document)[0]
        ]

    @staticmethod
    def _candidates(document: Document, card: int) -> dict[str, str]:
        values: dict[str, str] = {}
        ancestor_stack = [(document.ends[card], "")]
        for element in range(card + 1, document.ends[card]):
            tag = document.tags[element]
            if tag.nesting <= 0 and not tag.attributes:
                continue
            while ancestor_stack[-1][0] <= element:
                ancestor_stack.pop()
            if classes := tag.attributes.get("class", "").split():
                selector = ".".join([tag.name, *classes])
                ancestor_stack.append((document.ends[element], f"{selector} "))
            else:
                selector = ancestor_stack[-1][1] + tag.name
            values.setdefault(selector, document.text(element))
            for name in tag.attributes.keys() - {"class"}:
                values.setdefault(f"{selector}@{name}", tag.attributes[name])
        return values


def find_lost_fields(cards: DataFrame) -> DataFrame:
    """Find fields whose fill rate in a run is below half the previous peak for the feed or the whole site."""
    fill_counts = materialize(measure_fill_rates(cards), "fill")
    prior_window = "ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    daily = fill_counts.groupBy("field", "run_date").agg(
        expr("sum(filled) / sum(cards) AS rate")
    )
    site_rates = daily.selectExpr(
        "field",
        "run_date",
        f"max(rate) OVER (PARTITION BY field {prior_window}) AS site_rate",
    )
    feed_rate = f"max(filled / cards) OVER (PARTITION BY feed, field {prior_window})"
    return (
        skew_safe_join(fill_counts, site_rates, ["field", "run_date"])
        .selectExpr("*", f"cards * greatest({feed_rate}, site_rate) AS expected")
        .filter("2 * filled < expected")
        .selectExpr(*_LOSS_KEY, "expected - filled AS shortfall")
    )


def _list_candidates(
    captures: DataFrame, values: DataFrame, missing_fields: DataFrame
) -> DataFrame:
    """List every candidate ``selector`` and its non-empty ``value`` for each card affected by a missing field."""
    affected = prefilter_by_keys(
        filter_result_captures(captures), missing_fields.select(*RUN_KEY)
    )
    schema = StructType(
        [StructField("candidates", MapType(StringType(), StringType()))]
    )
    candidates = explode_records(
        get_latest_captures(read_documents(affected, _CandidateReader, schema)),
        "card_pos",
    )
    return (
        skew_safe_join(
            values.filter("coalesce(value, '') = ''").drop("value"),
            missing_fields,
            _LOSS_KEY,
        )
        .join(candidates, list(CARD_KEY))
        .selectExpr(
            *CARD_KEY, "field", "shortfall", "explode(candidates) AS (selector, value)"
        )
        .filter("value <> ''")
    )


def _with_pattern_shares(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the ``total`` count per ``keys`` group and each value pattern's ``share`` of it."""
    counts = materialize(counts, "looks")
    totals = counts.groupBy(*keys).agg(expr("sum(count) AS total"))
    return skew_safe_join(counts, totals, keys).selectExpr(
        *keys, "look", "total", "count / total AS share"
    )


def _get_historical_patterns(values: DataFrame, missing_fields: DataFrame) -> DataFrame:
    """Return the historical distribution of value patterns (``known_share``) for each run's missing fields.

    Uses the feed's own history if available, falling back to that of all feeds.
    """
    history = (
        values.filter("value <> ''")
        .groupBy("feed", "field", expr("run_date AS seen_on"), expr(_VALUE_PATTERN))
        .count()
    )
    history = materialize(history, "looks")

    def compute_shares(keys: list[str]) -> DataFrame:
        daily = history.groupBy(*keys, "seen_on", "look").agg(
            expr("sum(count) AS count")
        )
        prior = skew_safe_join(
            daily, missing_fields.select(*keys, "run_date").distinct(), keys
        ).filter("seen_on < run_date")
        counts = prior.groupBy(*keys, "run_date", "look").agg(
            expr("sum(count) AS count")
        )
        return _with_pattern_shares(counts, [*keys, "run_date"]).selectExpr(
            *keys, "run_date", "look", "share AS known_share"
        )

    feed_shares = compute_shares(["feed", "field"])
    without_history = missing_fields.select(*_LOSS_KEY).join(
        feed_shares, _LOSS_KEY, "left_anti"
    )
    return feed_shares.unionByName(
        skew_safe_join(
            without_history, compute_shares(["field"]), ["field", "run_date"]
        )
    )


def _pick_selectors(candidates: DataFrame, historical_patterns: DataFrame) -> DataFrame:
    """Return the highest-confidence selector per run and missing field, if it meets ``MIN_CONFIDENCE``."""
    scored = (
        _with_pattern_shares(
            candidates.groupBy(*_CANDIDATE_KEY, expr(_VALUE_PATTERN)).count(),
            _CANDIDATE_KEY,
        )
        .join(historical_patterns, [*_LOSS_KEY, "look"])
        .groupBy(*_CANDIDATE_KEY, "total")
        .agg(
            expr(
                "round(sum(least(share, known_share)) * least(1, total / shortfall), 6) AS confidence"
            )
        )
        .filter(f"confidence >= {MIN_CONFIDENCE}")
        .join(
            candidates.groupBy(*_CANDIDATE_KEY).agg(
                expr("avg(length(value)) AS length")
            ),
            _CANDIDATE_KEY,
        )
    )
    # Prefer shorter values, since a wrapper may add text, then the element's own class, which is more reliable.
    tie_breakers = [
        "length",
        "contains(selector, ' ')",
        "length(selector) DESC",
        "selector",
    ]
    return first_per_group(scored, _LOSS_KEY, ["confidence DESC", *tie_breakers])


def recover_fields(captures: DataFrame) -> DataFrame:
    """Recover values missed by extraction, returning one row per card and field with the inferred ``selector``.

    ``confidence`` is the overlap between the candidate and historical pattern distributions, multiplied by the
    fraction of the shortfall that the candidate fills. If the card's class changed, fields that still match their
    original selectors are returned with the new card class as their selector and a confidence of 1.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*CARD_FIELDS, "card_class")]
    )
    pages = get_latest_captures(
        read_documents(filter_result_captures(captures), _CardReader, schema)
    )
    cards = materialize(explode_records(pages, "card_pos"), "cards")
    missing_fields = materialize(find_lost_fields(cards), "losses")
    values = cards.unpivot(
        [*CARD_KEY, "card_class"], list(CARD_FIELDS), "field", "value"
    )
    candidates = materialize(
        _list_candidates(captures, values, missing_fields), "candidates"
    )
    selectors = _pick_selectors(
        candidates, _get_historical_patterns(values, missing_fields)
    )
    recovered = join_summary(candidates, selectors, _CANDIDATE_KEY).select(
        *CARD_KEY, "field", "selector", "confidence", "value"
    )
    new_class_values = values.filter("card_class IS NOT NULL AND value <> ''")
    return recovered.union(
        new_class_values.selectExpr(
            *CARD_KEY, "field", "'.' || card_class", "1D", "value"
        )
    )


@job
def relearn_card_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer new selectors from earlier runs after a layout change and recover the missing values."""
    return recover_fields(read_captures(spark, data_dir))
