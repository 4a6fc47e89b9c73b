"""End-to-end pipeline tests from landed files: initial run, rerun, restart and the CLI."""

from pathlib import Path

import pytest

from quartermill import cli
from quartermill.plans import bronze
from quartermill.plans.gold import Focus
from quartermill.sources.delimited import write_delimited
from quartermill.sources.tables import OBSERVATION_CELLS, read_table
from quartermill.sourcing.jobs import land_population_json
from tests.building import run_reference_query
from tests.comparing import assert_rows_equal


def land(spark, data_dir, base_dir):
    landing_dir = str(base_dir / "landing")
    dfs_by_file = {
        bronze.OBSERVATIONS_FILE: read_table(spark, data_dir, "observations")[
            OBSERVATION_CELLS
        ],
        bronze.SERIES_FILE: read_table(spark, data_dir, "series_registry"),
    }
    for name, file_name in bronze.LOOKUP_FILES.items():
        dfs_by_file[file_name] = read_table(spark, data_dir, f"{name}_codes")
    for file_name, df in dfs_by_file.items():
        write_delimited(df, f"{landing_dir}/{file_name}")
    land_population_json(spark, data_dir, landing_dir)
    return landing_dir


def test_cli_run_applies_settings_and_publishes_result(awkward_dir, warehouse):
    target_args = ["--warehouse", warehouse.root.path, "--schema", warehouse.schema]
    command = ["run", "best_year_as_of", awkward_dir, *target_args]
    assert cli.main([*command, "--set", "days=2024-01-01"]) == 0
    expected = [
        row
        for row in run_reference_query("best_year_as_of", awkward_dir)
        if row[0].year == 2024
    ]
    assert_rows_equal(warehouse.read("best_year_as_of"), expected)
    with pytest.raises(SystemExit, match="no setting 'day'"):
        cli.main([*command, "--set", "day=2024-01-01"])
    with pytest.raises(SystemExit, match="days cannot be 'soon'"):
        cli.main([*command, "--set", "days=soon"])
    with pytest.raises(SystemExit, match="PATH_NOT_FOUND"):
        cli.main(["refresh", f"{awkward_dir}/nowhere", *target_args])


def test_cli_publishes_multiple_jobs(awkward_dir, warehouse):
    job_names = [
        "best_complete_year",
        "latest_population",
        "population_history",
        "value_outliers",
    ]
    target_args = ["--warehouse", warehouse.root.path, "--schema", warehouse.schema]
    assert cli.main(["publish", awkward_dir, *job_names, *target_args]) == 0
    assert warehouse.tables() == job_names
    for name in job_names:
        assert_rows_equal(warehouse.read(name), run_reference_query(name, awkward_dir))
