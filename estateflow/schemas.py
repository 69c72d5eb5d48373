"""Table schemas and key columns.

A *feed* is one saved search. A *run* is one crawl of a feed on one day. It reads numbered *pages*, each
containing *cards*. A stored card is a *listing*. The site provides no identifier for an *ad*, so listings with the
same feed, title, address and area are treated as posts of the same ad.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RUN_KEY = ("feed", "run_date")
LANE_KEY = (*RUN_KEY, "lane")
PAGE_KEY = (*RUN_KEY, "page_num")
CARD_KEY = (*PAGE_KEY, "card_pos")
AD_KEY = ("feed", "title", "address", "area")
MARKET_KEY = ("deal", "city")
PLACE_KEY = (*MARKET_KEY, "address")

CARD_FIELDS = (
    "title",
    "location",
    "price",
    "area",
    "price_per_m2",
    "bedrooms",
    "toilets",
    "day",
)
TEXT_COLUMNS = (
    "title",
    "address",
    "price",
    "area",
    "price_per_m2",
    "bedrooms",
    "toilets",
)
LISTING_COLUMNS = (*TEXT_COLUMNS, "date", "id")
CONTENT_COLUMNS = ("feed", *TEXT_COLUMNS, "date")

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()
_TIME = TimestampNTZType()
_CARD_TEXT_TYPES = dict.fromkeys(CARD_FIELDS, _TEXT)
_LISTING_TEXT_TYPES = dict.fromkeys(TEXT_COLUMNS, _TEXT)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SNAPSHOT_RECORD_SCHEMA = _build_schema(**_LISTING_TEXT_TYPES, date=_DATE, id=_TEXT)
FEED_TOTALS_SCHEMA = _build_schema(feed=_TEXT, stored_rows=_LONG, max_date=_DATE)

TABLE_SCHEMAS = {
    "feeds": _build_schema(
        feed=_TEXT, url_template=_TEXT, deal=_TEXT, city=_TEXT, kind=_TEXT
    ),
    "page_snapshots": _build_schema(
        capture_id=_LONG,
        feed=_TEXT,
        run_date=_DATE,
        page_num=_INT,
        fetched_at=_TIME,
        html=_TEXT,
    ),
    "raw_cards": _build_schema(
        feed=_TEXT,
        run_date=_DATE,
        page_num=_INT,
        card_pos=_INT,
        **_CARD_TEXT_TYPES,
        fetched_at=_TIME,
    ),
    "listings": _build_schema(
        id=_TEXT, feed=_TEXT, **_LISTING_TEXT_TYPES, date=_DATE, loaded_at=_TIME
    ),
    "legacy_listings": _build_schema(
        feed=_TEXT, **_LISTING_TEXT_TYPES, author=_TEXT, date=_DATE
    ),
    "snapshot_files": _build_schema(path=_TEXT, content=_TEXT),
    "districts": _build_schema(district_id=_LONG, district=_TEXT, city=_TEXT),
    "pages": _build_schema(page_id=_LONG, url=_TEXT, html=_TEXT),
}


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table``, or raise ``ValueError`` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in TABLE_SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"rows do not fit the {table} schema: {'; '.join(errors)}")
    return df.select(*TABLE_SCHEMAS[table].names)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")
