"""Infer dates for cards that daily loads reject because their ``day`` cannot be parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, regexp_replace

from estateflow.catalog import job
from estateflow.functions.dates import parse_publication_date, parse_iso_date
from estateflow.functions.text import strip
from estateflow.operators.cards import get_unique_cards
from estateflow.operators.ordering import over
from estateflow.schemas import CARD_KEY, PAGE_KEY
from estateflow.sources.tables import read_table

# The site's labels for "today" and "yesterday", mapped to the number of days before the fetch date.
RELATIVE_DAYS = {"Hôm nay": 0, "Hôm qua": 1}


def with_inferred_dates(cards: DataFrame) -> DataFrame:
    """Flag undated cards as ``was_undated`` and add an inferred ``date`` and its ``evidence`` (both null if unknown).

    ``evidence`` is 'other_format' (padded, yyyy-MM-dd or a two-digit year), 'relative_day', or 'neighbours' if the
    nearest preceding and following dated cards on the page share a date, since pages are sorted newest first.
    """
    days_ago_cases = " ".join(
        f"WHEN '{label}' THEN {days}" for label, days in RELATIVE_DAYS.items()
    )
    prev_date, next_date = (
        f"last(date, true) {over(PAGE_KEY, [order])}"
        for order in ("card_pos", "card_pos DESC")
    )
    with_century = regexp_replace("written", r"/([0-9]{2})\z", "/20$1")
    date_candidates = {
        "other_format": coalesce(
            parse_publication_date(with_century), parse_iso_date("written")
        ),
        "relative_day": expr(
            f"CAST(fetched_at AS DATE) - CASE written {days_ago_cases} END"
        ),
        "neighbours": expr(f"if({prev_date} = {next_date}, {prev_date}, NULL)"),
    }
    evidence_cases = " ".join(
        f"WHEN {column} IS NOT NULL THEN '{column}'" for column in date_candidates
    )
    return (
        cards.withColumn("written", strip("day"))
        .withColumns(date_candidates)
        .selectExpr(
            "*",
            "date IS NULL AS was_undated",
            f"if(date IS NULL, CASE {evidence_cases} END, NULL) AS evidence",
        )
        .withColumn("date", coalesce("date", *date_candidates))
        .drop("written", *date_candidates)
    )


@job
def recover_card_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer dates for cards with an unparseable ``day`` so they can be released from quarantine."""
    cards = with_inferred_dates(
        get_unique_cards(read_table(spark, data_dir, "raw_cards"))
    )
    return cards.filter("was_undated").select(*CARD_KEY, "day", "date", "evidence")
