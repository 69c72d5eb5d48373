"""Tests for the shared workspace and the CLI."""

import json
from datetime import date
from types import SimpleNamespace

import pytest

from estateflow.cli import main
from estateflow.session import default_settings
from estateflow.workspace import run_stages, materialize, short_lived_tables
from tests.support import settings

FAKE_CLUSTER_SESSION = SimpleNamespace(
    conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
)


def test_tables_use_checkpoint_dir_and_only_temporary_tables_are_removed(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            retained_df = materialize(spark.range(3), "lasting")
            with short_lived_tables(spark):
                assert materialize(retained_df, "brief").count() == 3
    assert [
        path.name.split("-")[0] for path in (tmp_path / "estateflow").iterdir()
    ] == ["lasting"]


def test_each_stage_cleans_up_input_and_intermediate_tables(spark, tmp_path):
    def list_table_labels():
        return sorted(path.name.split("-")[0] for path in tmp_path.glob("estateflow/*"))

    def double_ids(df):
        labels_per_stage.append(list_table_labels())
        return materialize(df, "scratch").selectExpr("2 * id AS id")

    labels_per_stage = []
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert run_stages(
                spark.range(1, 2), dict.fromkeys("abc", double_ids)
            ).collect() == [(8,)]
    assert [*labels_per_stage, list_table_labels()] == [[], ["a"], ["b"], ["c"]]


def test_default_settings_preserve_user_overrides_and_are_unset_on_exit(spark):
    with settings(spark, {"chosen": "by user"}), default_settings(
        spark, {"chosen": "default", "open": "default"}
    ):
        assert (spark.conf.get("chosen"), spark.conf.get("open")) == (
            "by user",
            "default",
        )
    assert spark.conf.get("open", None) is None


def test_cli_lists_jobs(capsys):
    main(["list"])
    assert "Load the captured pages of every configured feed" in capsys.readouterr().out


def test_cli_loads_single_run_date_into_specified_store(
    spark, awkward_dir, tmp_path, capsys
):
    store_args = [
        "--store",
        f"{tmp_path}/store",
        "--store-format",
        "json",
        "--store-option",
        "compression=gzip",
    ]
    run_args = [
        "--snapshot-dir",
        f"{tmp_path}/csv",
        "--run-date",
        "2024-03-10",
        "--lanes",
        "3",
    ]
    main(
        [
            "run",
            "load_card_batches",
            awkward_dir,
            *store_args,
            *run_args,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    loaded_rows = spark.read.parquet(f"{tmp_path}/result").collect()
    assert {row.run_date for row in loaded_rows} == {date(2024, 3, 10)}
    assert {path.name.split()[1] for path in (tmp_path / "csv").iterdir()} == {
        "2024-03-10"
    }
    assert spark.read.json(f"{tmp_path}/store", pathGlobFilter="*.gz").count() == len(
        loaded_rows
    )

    source_args = ["--listings-from", f"{tmp_path}/store", "--store-format", "json"]
    main(
        [
            "run",
            "typed_listings",
            awkward_dir,
            *source_args,
            "--save",
            f"{tmp_path}/typed",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/typed").count() == len(loaded_rows)
    main(["expired", *store_args])
    assert (
        f"{tmp_path}/store/_loads/days/2024-03-10"
        in capsys.readouterr().out.splitlines()
    )


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job", "data"], ["load_mode", "data", "--output-dir", "tables"]],
)
def test_cli_rejects_unknown_jobs_and_unsupported_options(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
