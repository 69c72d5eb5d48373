"""Jobs that read captured pages: import, extraction and validation."""

from pyspark.sql import DataFrame, SparkSession

from estateflow.catalog import job
from estateflow.operators.cards import (
    captured_cards,
    flag_invalid_cards,
    parse_card_fields,
    get_latest_captures,
)
from estateflow.operators.extraction import extract_records
from estateflow.operators.joins import join_summary
from estateflow.operators.markup import Field, Selector
from estateflow.schemas import CARD_FIELDS, CARD_KEY, PAGE_KEY
from estateflow.sources.page_files import read_page_files, write_page_files
from estateflow.sources.tables import read_captures, read_table, repartition_small_scan
from estateflow.sources.versioned import publish_table
from estateflow.workspace import new_folder

LIST_ITEM = Selector("li")
LIST_ITEM_FIELDS = {
    "item_text": Field(),
    "link_text": Field((Selector("a"),)),
    "href": Field((Selector("a"),), "href"),
}

_FINGERPRINT = (
    "CAST(octet_length(html) AS BIGINT) AS byte_count",
    "md5(html) AS html_md5",
)


@job
def scan_page_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's latest capture (the one that loads read) with the size and checksum of its HTML."""
    captures = read_table(spark, data_dir, "page_snapshots").filter("html IS NOT NULL")
    return get_latest_captures(
        captures.selectExpr(*PAGE_KEY, "capture_id", "fetched_at", *_FINGERPRINT)
    )


def _drop_superseded_captures(captures: DataFrame) -> DataFrame:
    """Keep each page's latest capture, including duplicates. The few superseded ones are found from key columns alone."""
    keys = captures.select(*PAGE_KEY, "capture_id", "fetched_at")
    superseded_ids = keys.select("capture_id").subtract(
        get_latest_captures(keys).select("capture_id")
    )
    return join_summary(captures, superseded_ids, ["capture_id"], "left_anti")


@job
def import_page_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each page to an HTML file, import the files as a page table, and return each page's size and checksum."""
    folder = output_dir or new_folder(spark, "pages")
    latest_captures = _drop_superseded_captures(
        read_table(spark, data_dir, "page_snapshots").filter("html IS NOT NULL")
    )
    write_page_files(latest_captures.filter("html <> ''"), f"{folder}/page_files")
    pages = publish_table(
        read_page_files(spark, f"{folder}/page_files"), folder, "pages"
    )
    return pages.selectExpr(*PAGE_KEY, *_FINGERPRINT)


@job
def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw fields of every card on every captured result page: '' if missing, null if malformed."""
    return captured_cards(read_captures(spark, data_dir)).selectExpr(
        *CARD_KEY, *CARD_FIELDS
    )


@job
def extract_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every list item, with its text and first link, from another site's pages."""
    pages = repartition_small_scan(
        read_table(spark, data_dir, "pages").select("page_id", "html")
    )
    return extract_records(pages, LIST_ITEM, LIST_ITEM_FIELDS)


@job
def quarantine_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid captured card with its raw fields, reject reason and source capture."""
    cards = flag_invalid_cards(
        parse_card_fields(captured_cards(read_captures(spark, data_dir)))
    )
    validation_columns = (
        *CARD_KEY,
        "capture_id",
        "reject_reason",
        "rejects_first_load",
    )
    invalid_cards = cards.filter("reject_reason IS NOT NULL").selectExpr(
        *validation_columns, *CARD_FIELDS
    )
    return publish_table(invalid_cards, output_dir, "faulty_cards").selectExpr(
        *validation_columns, "title", "day"
    )
