"""Tests that writers are idempotent when every task fails partway through its first attempt and is retried."""

from pyspark import TaskContext
from estateflow.sources.files import read_files, write_files
from estateflow.sources.stores import FileStore
from estateflow.sources.tables import read_table
from estateflow.sources.versioned import publish_table
from tests.support import assert_same_rows


def inject_task_failure(df):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 100)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost, as made up for the test")
            yield batch.slice(100)

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_write_files_is_idempotent_on_task_retry(spark, awkward_dir, tmp_path):
    files_df = read_table(spark, awkward_dir, "listings").selectExpr(
        "feed || '/' || md5(id) AS path", "id AS content"
    )
    write_files(inject_task_failure(files_df), str(tmp_path))
    assert_same_rows(read_files(spark, str(tmp_path), depth=1), files_df)


def test_store_append_and_publish_table_are_idempotent_on_task_retry(
    spark, awkward_dir, tmp_path
):
    listings_df = read_table(spark, awkward_dir, "listings")
    store = FileStore(spark, f"{tmp_path}/store")
    store.append(inject_task_failure(listings_df).selectExpr("*", "feed AS table_name"))
    assert_same_rows(store.read(), listings_df)
    assert_same_rows(
        publish_table(inject_task_failure(listings_df), str(tmp_path), "copy"),
        listings_df,
    )
