"""Names and URLs derived from a feed's URL template, ``https://<host>/<slug>/p{}?<query>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    lit,
    replace,
    split_part,
    substring_index,
    translate,
    when,
)

_PAGE_SEGMENT = "/p{}"


def template_slug(url_template: Column | str) -> Column:
    """Return the template's first path segment, or '' if it has none."""
    return split_part(url_template, lit("/"), lit(4))


def feed_slug(feed: Column | str) -> Column:
    """Convert a feed name to its slug."""
    return translate(feed, "_", "-")


def table_name(slug: Column | str) -> Column:
    """Convert a slug to its feed name, which is also the table name."""
    return translate(slug, "-", "_")


def snapshot_name(slug: Column | str, run_date: Column | str) -> Column:
    """Return the directory name for a run's CSV snapshot."""
    return concat_ws(" ", slug, date_format(run_date, "yyyy-MM-dd"))


def landing_url(url_template: Column | str) -> Column:
    """Return the URL of the unnumbered landing page, whose pagination gives the page count."""
    return replace(url_template, lit(_PAGE_SEGMENT))


def page_url(url_template: Column | str, page_num: Column) -> Column:
    """Return the URL of a results page. The site serves page 1 without a page number or query string."""
    first_page_url = substring_index(url_template, _PAGE_SEGMENT, 1)
    numbered_page_url = replace(url_template, lit("{}"), page_num.cast("string"))
    return when(page_num == 1, first_page_url).otherwise(numbered_page_url)
