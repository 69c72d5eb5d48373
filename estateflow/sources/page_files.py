"""Read and write pages as individual files named ``feed=<feed>/run_date=<yyyy-MM-dd>/p<page_num>.html``.

The feed is percent-encoded, which leaves ordinary feed names unchanged and makes any other a valid folder name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, try_url_decode

from estateflow.functions.dates import parse_iso_date
from estateflow.schemas import PAGE_KEY
from estateflow.sources.files import read_files, write_files

_PAGE_PATH_PATTERN = r"\Afeed=([^/]*)/run_date=([^/]+)/p(-?[0-9]+)\.html\z"


def write_page_files(pages: DataFrame, root: str) -> None:
    """Write one file per ``(feed, run_date, page_num, html)`` row. Existing files are not overwritten."""
    path_expr = "concat('feed=', url_encode(feed), '/run_date=', run_date, '/p', page_num, '.html') AS path"
    write_files(pages.selectExpr(path_expr, "html AS content"), root)


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Read saved pages as ``(feed, run_date, page_num, html)``, ignoring files that do not match the path pattern."""
    feed, run_date, page_num = (
        regexp_extract("path", _PAGE_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    pages = read_files(spark, root, depth=2).select(
        try_url_decode(feed).alias("feed"),
        parse_iso_date(run_date).alias("run_date"),
        page_num.try_cast("int").alias("page_num"),
        col("content").alias("html"),
    )
    return pages.dropna(subset=PAGE_KEY)
