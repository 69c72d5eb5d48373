"""Jobs that depend on the order of crawled cards."""

from pyspark.sql import DataFrame, SparkSession

from estateflow.catalog import job
from estateflow.operators.cards import get_unique_cards, with_page_block
from estateflow.operators.cutoff import DAILY_CUTOFF
from estateflow.operators.ordering import with_row_number
from estateflow.schemas import CARD_KEY
from estateflow.sources.tables import read_table

KEPT_CARD_COLUMNS = (*CARD_KEY, "lane", "title", "address", "city", "date")


@job
def incremental_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily load cutoff to the raw cards, keeping those before each lane's first stop card."""
    return DAILY_CUTOFF.apply(read_table(spark, data_dir, "raw_cards")).selectExpr(
        *KEPT_CARD_COLUMNS
    )


def rank_by_recency(cards: DataFrame) -> DataFrame:
    """Add each card's ``position`` in its feed, ordered by date and run date descending, then by source order."""
    block_order = ["date DESC NULLS LAST", "run_date DESC", "page_block"]
    ranked = with_row_number(
        with_page_block(cards),
        ["feed"],
        block_order,
        ["page_num", "card_pos"],
        "position",
    )
    return ranked.drop("page_block")


@job
def sort_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each feed's cards newest first, regardless of where the site placed pinned or bumped cards."""
    cards = rank_by_recency(get_unique_cards(read_table(spark, data_dir, "raw_cards")))
    return cards.selectExpr(*CARD_KEY, "position", "date", "title").orderBy(
        "feed", "position"
    )
