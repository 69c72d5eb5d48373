"""Date and time expressions. Parsing is strict: anything but a valid date in the exact expected format returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_like, try_to_date, when


def parse_publication_date(text: Column | str) -> Column:
    """Parse a listing card's publication date, formatted as day/month/year with optional zero padding."""
    is_well_formed = regexp_like(
        text, lit(r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z")
    )
    return when(is_well_formed, try_to_date(text, "d/M/yyyy"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd date, as used in snapshots and their directory names."""
    is_well_formed = regexp_like(text, lit(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    return when(is_well_formed, try_to_date(text))


def time_bucket_start(column: str, bucket_seconds: int) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` column to the start of its time bucket of ``bucket_seconds`` seconds.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in a DST gap.
    """
    origin = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    interval = f"INTERVAL '{bucket_seconds}' SECOND"
    return expr(f"{origin} + (({column} - {origin}) DIV {interval}) * {interval}")
