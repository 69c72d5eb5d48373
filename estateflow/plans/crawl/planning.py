"""Plan the fetcher's next crawl from the current state of the listing store."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from estateflow.catalog import job
from estateflow.functions.feeds import landing_url
from estateflow.operators.cards import get_page_counts
from estateflow.operators.cutoff import Cutoff
from estateflow.plans.ingest.journal import LoadTarget
from estateflow.plans.ingest.loader import (
    load_pages,
    resolve_load_modes,
    with_store_stats,
)
from estateflow.sources.periods import Period
from estateflow.sources.stores import ListingStore
from estateflow.sources.tables import read_captures, read_tables
from estateflow.sources.versioned import publish_table
from estateflow.workspace import get_owner_folder

CARDS_PER_PAGE = 20
LOOKBACK_DAYS = 28


def get_peak_daily_counts(store: ListingStore, run_date: datetime.date) -> DataFrame:
    """Return each feed's highest daily listing count (``peak_rows``) in the lookback window before ``run_date``."""
    recent = store.read(
        Period(
            run_date - datetime.timedelta(LOOKBACK_DAYS),
            run_date - datetime.timedelta(1),
        )
    )
    return (
        recent.groupBy("feed", "date")
        .count()
        .groupBy("feed")
        .agg(F.max("count").alias("peak_rows"))
    )


def plan_runs(
    feeds: DataFrame,
    captures: DataFrame,
    target: LoadTarget,
    run_date: datetime.date,
    lanes: int = 2,
) -> DataFrame:
    """Return each feed's load mode and expected page count for ``run_date``.

    An initial load uses the feed's last reported page count, which may be unknown. An incremental load needs enough
    pages for the recent peak daily volume, plus one per lane to reach a stop card. The store is not modified.
    """
    page_counts = (
        get_page_counts(captures)
        .dropna()
        .groupBy("feed")
        .agg(expr("max_by(total_pages, run_date) total_pages"))
    )
    daily_pages = f"least(peak_rows DIV {CARDS_PER_PAGE} + {lanes}, total_pages)"
    return (
        with_store_stats(
            resolve_load_modes(feeds, target),
            target.store,
            get_peak_daily_counts(target.store, run_date),
        )
        .fillna({"peak_rows": 0})
        .join(page_counts, "feed", "left")
        .withColumns(
            {"run_date": lit(run_date), "landing_url": landing_url("url_template")}
        )
        .select(
            "feed",
            "run_date",
            "max_date",
            "is_initial",
            "landing_url",
            "total_pages",
            "peak_rows",
        )
        .withColumn(
            "expected_pages", expr(f"if(is_initial, total_pages, {daily_pages})")
        )
    )


@job
def plan_next_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: ListingStore | None = None,
    snapshot_dir: str | None = None,
    run_date: datetime.date | None = None,
    lanes: int = 2,
) -> DataFrame:
    """Write each feed's load mode and expected pages for ``run_date`` (default: the day after the last capture).

    The plan is written to ``crawl_plans/<day>``, overwriting any existing plan for that date. If no ``store`` is
    given, the captures are first loaded into the default store. With no date and no captures, the plan is empty.
    """
    feeds, listings = read_tables(spark, data_dir, "feeds", "listings")
    captures = read_captures(spark, data_dir)
    target = LoadTarget.in_folder(spark, output_dir, listings, store, snapshot_dir)
    plan_date = run_date or captures.selectExpr("max(run_date) + 1").first()[0]
    if plan_date is None:
        return plan_runs(feeds.limit(0), captures, target, datetime.date.today())
    if store is None:
        load_pages(captures, target, feeds, cutoff=Cutoff(lanes))
    folder = output_dir or get_owner_folder(spark, "crawl", target.store.address)
    return publish_table(
        plan_runs(feeds, captures, target, plan_date, lanes),
        f"{folder}/crawl_plans",
        plan_date.isoformat(),
    )
