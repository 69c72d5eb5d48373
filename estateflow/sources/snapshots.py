r"""Read and write CSV snapshots: one ``<slug> <yyyy-MM-dd>`` folder per run, containing listing files with headers.

Files use Spark's CSV dialect: ``"`` quotes a field, and inside quotes ``\`` escapes a quote or a backslash.
Snapshots may be truncated or edited by hand, and Spark's CSV reader silently accepts an unterminated quote,
so records are split and validated with regular expressions.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract,
    substring_index,
    to_csv,
)

from estateflow.functions.dates import parse_iso_date
from estateflow.functions.feeds import table_name
from estateflow.operators.cards import with_page_block
from estateflow.operators.ordering import first_per_group
from estateflow.schemas import (
    LISTING_COLUMNS,
    RUN_KEY,
    SNAPSHOT_RECORD_SCHEMA,
    TEXT_COLUMNS,
)
from estateflow.session import task_count
from estateflow.sources.files import (
    escape_path,
    read_files,
    stream_files_with_log,
    stream_files,
    unescape_path,
    write_files,
)

# Sort order for deduplication: the first record for each id is kept.
RECORD_ORDER = ("path", *TEXT_COLUMNS, "date")

_SNAPSHOT_PATH_PATTERN = r"\A([^ /]+) ([^ /]+)/[^/]+\z"

_LENIENT_FIELD = r'(?:"(?:[^"\\]++|\\.?)*+"?)?+[^,\n]*+'
_LENIENT_RECORD = rf"(?s)(?=[^\n]){_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+"
_STRICT_FIELD = r'(?:"((?:[^"\\]++|\\.)*+)"|(?!"))([^,]*+)'
_STRICT_RECORD = rf"(?s)\A{_STRICT_FIELD}(?:,{_STRICT_FIELD}){{{len(SNAPSHOT_RECORD_SCHEMA) - 1}}}+\z"
_NEXT_FIELD = rf"(?s)\G{_STRICT_FIELD},"


def write_snapshots(
    listings: DataFrame, runs: DataFrame, root: str, backup_dir: str | None = None
) -> None:
    """Write the listings of each run, in page order, to the folder named by their ``snapshot_name``.

    A long run is split into one file per page block, and a run without listings gets a header-only file. File
    names are deterministic, so writing the same rows again only adds missing files.

    If ``backup_dir`` is set, files whose rows have changed are backed up there and overwritten. ``runs`` must then
    include a ``page_num`` for each block that may have a file, so that files with no remaining rows are emptied.
    """
    csv_line = to_csv(
        expr(f"struct({', '.join(SNAPSHOT_RECORD_SCHEMA.names)})"),
        {
            "quoteAll": "true",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    )
    lines = with_page_block(listings.withColumn("line", csv_line)).selectExpr(
        "snapshot_name",
        "feed",
        "page_block",
        "struct(page_num, card_pos, line) AS record",
    )
    pages = runs if backup_dir else runs.withColumn("page_num", lit(0))
    headers = with_page_block(pages).select("snapshot_name", "feed", "page_block")
    path_expr = "format_string('%s/part-%05d-%016x.csv', snapshot_name, page_block, xxhash64(feed)) AS path"
    header = ",".join(SNAPSHOT_RECORD_SCHEMA.names)
    files = (
        lines.unionByName(headers, allowMissingColumns=True)
        .selectExpr(path_expr, "record")
        .repartition(task_count(listings.sparkSession), "path")
        .groupBy("path")
        .agg(
            expr(
                rf"concat_ws('\n', '{header}', sort_array(collect_list(record)).line, '') AS content"
            )
        )
    )
    write_files(files, root, backup_dir)


def restore_snapshots(files: DataFrame, root: str) -> None:
    """Restore archived ``(path, content)`` rows as files, skipping paths outside a dated folder."""
    dated_path_pattern = (
        r"\A[^/]* [0-9]{4}-[0-9]{2}-[0-9]{2}(?:/(?!\.\.?(?:/|\z))[^/]+)+\z"
    )
    write_files(files.filter(col("path").rlike(dated_path_pattern)), root)


def unpack_snapshots(files: DataFrame, root: str) -> None:
    """Write archived snapshot files to escaped paths that ``read_snapshots`` and ``stream_snapshots`` can read."""
    write_files(with_run_key(files).withColumn("path", escape_path("path")), root)


def read_snapshots(
    spark: SparkSession, root: str, run_dates: Sequence[datetime.date] | None = None
) -> DataFrame:
    """Read the snapshot files under ``root`` as ``(path, content)``, optionally filtered to ``run_dates``."""
    run_date = substring_index(substring_index("path", "/", 1), " ", -1)
    path_filter = None if run_dates is None else run_date.isin(*map(str, run_dates))
    return read_files(spark, root, depth=1, wanted=path_filter).withColumn(
        "path", unescape_path("path")
    )


def stream_snapshots(
    spark: SparkSession, root: str, log_dir: str | None = None
) -> DataFrame:
    """Stream snapshot files as they arrive, with the same columns as ``read_snapshots``.

    If ``log_dir`` is set, executors discover new files once per call. Otherwise, Spark lists files on every
    trigger and tracks all file names on the driver.
    """
    files = (
        stream_files_with_log(spark, root, depth=1, log=log_dir)
        if log_dir
        else stream_files(spark, root)
    )
    return files.withColumn("path", unescape_path("path"))


def with_run_key(files: DataFrame) -> DataFrame:
    """Keep files directly inside a snapshot folder, adding ``feed`` and ``run_date`` parsed from the folder name."""
    slug, date_str = (
        regexp_extract("path", _SNAPSHOT_PATH_PATTERN, group) for group in (1, 2)
    )
    keyed_files = files.withColumns(
        {"feed": table_name(slug), "run_date": parse_iso_date(date_str)}
    )
    return keyed_files.filter("run_date IS NOT NULL")


def parse_snapshots(files: DataFrame) -> DataFrame:
    """Parse ``(path, content)`` files into one row per record, with its run key, raw ``record`` and listing columns.

    An invalid record has null listing columns and a ``reject_reason``: 'field_count', 'bad_date' or
    'missing_id'.
    """
    records = (
        with_run_key(files)
        .selectExpr(
            "path",
            *RUN_KEY,
            f"posexplode(regexp_extract_all(content, r'{_LENIENT_RECORD}', 0)) AS (n, record)",
        )
        .filter("n > 0")
        .selectExpr(
            "* EXCEPT (n)",
            f"record RLIKE r'{_STRICT_RECORD}' AS is_whole",
            f"regexp_extract_all(record || ',', r'{_NEXT_FIELD}', 1) AS quoted",
            f"regexp_extract_all(record || ',', r'{_NEXT_FIELD}', 2) AS unquoted",
        )
    )
    field_exprs = (
        rf"""regexp_replace(get(quoted, {index}), r'\\(["\\])', '$1') || get(unquoted, {index}) AS {name}"""
        for index, name in enumerate(SNAPSHOT_RECORD_SCHEMA.names)
    )
    validated = (
        records.selectExpr("*", *field_exprs)
        .withColumnRenamed("date", "day")
        .withColumn("date", parse_iso_date("day"))
        .selectExpr(
            "*",
            """CASE WHEN NOT is_whole THEN 'field_count'
                    WHEN day <> '' AND date IS NULL THEN 'bad_date'
                    WHEN id = '' THEN 'missing_id' END AS reject_reason""",
        )
    )
    # Emit the columns through a generator so that downstream filters are not pushed down to repeat the whole parse.
    listing_exprs = ", ".join(
        f"if(reject_reason IS NULL, {name}, NULL) AS {name}" for name in LISTING_COLUMNS
    )
    return validated.selectExpr(
        "path",
        *RUN_KEY,
        "record",
        f"inline(array(struct({listing_exprs}, reject_reason)))",
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their path and raw text, for quarantine."""
    return records.filter("reject_reason IS NOT NULL").select(
        "path", *RUN_KEY, "reject_reason", "record"
    )


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the valid records, deduplicated by id since files may have been copied or edited."""
    valid_records = records.filter("reject_reason IS NULL").drop(
        "reject_reason", "record"
    )
    return first_per_group(valid_records, ["id"], RECORD_ORDER)
