"""Tests for file landing and population table schema evolution. All responses are synthetic."""

import json
import os
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quartermill.plans import bronze
from quartermill.sources.landing import list_files, resolve_location
from quartermill.sources.tables import SCHEMAS
from quartermill.sourcing import evolution, jobs
from quartermill.workspace import get_shared_folder
from tests.building import run_reference_query
from tests.comparing import assert_rows_equal


def read_log_table(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_folder_contents(folder):
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_latest_successful_download_per_url_lands_unchanged(spark, data_dir, tmp_path):
    attempts = sorted(
        read_log_table(data_dir, "downloads"),
        key=lambda r: (r["fetched_at"], r["download_id"]),
    )
    latest_by_url = {row["url"]: row for row in attempts if row["status"] == 200}
    landing_dir = tmp_path / "deep" / "landing"

    for _ in range(2):
        report = jobs.land_downloads(spark, data_dir, str(landing_dir)).collect()
        files = read_folder_contents(landing_dir)
        assert files == read_folder_contents(tmp_path) and len(files) == len(
            report
        ) == len(latest_by_url)
        for row in report:
            assert row.download_id == latest_by_url[row.url]["download_id"]
            assert row.file_name == row.url.split("/")[-1]
            assert (
                files[row.landed_path]
                == (latest_by_url[row.url]["body"] or "").encode()
            )
            assert row.size_bytes == len(files[row.landed_path])


def test_landing_report_raises_on_missing_file(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def delete_file_then_list(*args):
        Path(min(read_folder_contents(tmp_path))).unlink()
        return list_files(*args)

    monkeypatch.setattr("quartermill.sources.landing.list_files", delete_file_then_list)
    with pytest.raises(Exception, match="A landed file is gone"):
        jobs.land_downloads(spark, awkward_dir, str(tmp_path)).collect()


def test_distributed_listing_matches_driver_listing(
    spark, awkward_dir, tmp_path, monkeypatch
):
    jobs.land_downloads(spark, awkward_dir, str(tmp_path))
    listings = []
    for folder_threshold in (0, 10_000):
        monkeypatch.setattr("quartermill.sources.landing.FEW_FOLDERS", folder_threshold)
        listings.append(list_files(spark, str(tmp_path), ["pr.data.*", "pr.class"]))
    assert [listing_df.isLocal() for listing_df in listings] == [False, True]
    assert 0 < listings[0].count() < len(read_folder_contents(tmp_path))
    assert_rows_equal(*listings)


def test_landing_accepts_relative_path(spark, awkward_dir, tmp_path):
    report_df = jobs.land_downloads(
        spark, awkward_dir, os.path.relpath(tmp_path / "a b")
    )
    assert (
        {row.landed_path for row in report_df.collect()}
        == set(read_folder_contents(tmp_path))
        != set()
    )


def test_path_without_scheme_resolves_to_default_filesystem(spark, small_dir, tmp_path):
    shared_dir = tmp_path / "shared"
    local_dir = tmp_path / "local"
    shared_dir.mkdir()
    get_shared_folder(spark)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        f"fs.viewfs.mounttable.landing.link.{local_dir}", shared_dir.as_uri()
    )
    hadoop_conf.set("fs.defaultFS", "viewfs://landing/")
    try:
        jobs.land_downloads(spark, Path(small_dir).as_uri(), f"{local_dir}/files")
        sources_df = (
            bronze.read_series(spark, f"{local_dir}/files")
            .select("_source_file")
            .distinct()
        )
        assert_rows_equal(sources_df, [("pr.series",)])
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")
    assert read_folder_contents(shared_dir) and not local_dir.exists()


def test_local_landing_path_requires_file_scheme_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("quartermill.sources.landing.is_local", lambda _: False)
    assert resolve_location(spark, tmp_path.as_uri()) == f"file:{tmp_path}"
    with pytest.raises(ValueError, match="local to each machine"):
        resolve_location(spark, str(tmp_path))


def test_only_well_formed_responses_land(spark, data_dir, tmp_path):
    responses = {
        row["response_id"]: row
        for row in read_log_table(data_dir, "population_responses")
    }
    report = jobs.land_population_json(spark, data_dir, str(tmp_path)).collect()
    files = {
        Path(path).stem: data.decode()
        for path, data in read_folder_contents(tmp_path).items()
    }

    assert sorted(row.response_id for row in report) == sorted(responses)
    for row in report:
        status, body = (
            responses[row.response_id][column] for column in ("status", "body")
        )
        try:
            payload, outcome = json.loads(body or ""), "saved"
        except ValueError:
            outcome = "invalid_json"
        assert row.outcome == (
            outcome if status is not None and status < 400 else "http_error"
        )
        assert row.document == files.pop(str(row.response_id), None)
        if row.outcome == "saved":
            assert (json.loads(row.document), row.size_bytes) == (
                payload,
                len(body.encode()),
            )
        else:
            assert (row.document, row.size_bytes) == (None, None)
    assert not files


def test_manifest_matches_landed_files(spark, data_dir, tmp_path):
    manifest = jobs.landing_manifest(spark, data_dir, str(tmp_path)).collect()
    sizes_by_source = {
        source.name: list(map(len, read_folder_contents(source).values()))
        for source in tmp_path.iterdir()
    }
    expected = [
        (name, len(sizes), sizes.count(0), sum(sizes))
        for name, sizes in sizes_by_source.items()
        if sizes
    ]
    assert_rows_equal(manifest, expected)


def create_response_df(spark, response_id, *records):
    body = json.dumps({"data": records})
    row = (response_id, "https://people.example/", datetime(2024, 1, 1), 200, body)
    return spark.createDataFrame([row], SCHEMAS["population_responses"])


def test_population_schema_evolves_without_rewriting_files(spark, warehouse):
    evolution.load(
        warehouse,
        create_response_df(spark, 1, {"Year": 2013, "Head count": 5, "ok": True}),
        1,
    )
    first_load_files = set(
        warehouse.read(evolution.TABLE).filter("load_no = 1").inputFiles()
    )
    assert dict(evolution.read_widened(warehouse).dtypes)["Head_count"] == "bigint"

    drifted_record = {
        "Year": "n/a",
        "Head count": 2.5,
        "year": {"a": 1},
        "load_no": None,
    }
    for _ in range(2):
        evolution.load(warehouse, create_response_df(spark, 2, drifted_record, None), 2)

    evolved_df = evolution.read_widened(warehouse).select(
        "Year", "Head_count", "ok", "year_2"
    )
    assert [dtype for _, dtype in evolved_df.dtypes] == [
        "string",
        "double",
        "boolean",
        "string",
    ]
    assert_rows_equal(
        evolved_df,
        [("2013", 5.0, True, None), ("n/a", 2.5, None, '{"a":1}'), (None,) * 4],
    )
    assert evolution.read_widened(warehouse).filter("load_no_2 IS NULL").count() == 3
    assert first_load_files == set(
        warehouse.read(evolution.TABLE).filter("load_no = 1").inputFiles()
    )


def test_load_maps_all_fields_or_raises_above_max_columns(spark, warehouse):
    wide_response_df = create_response_df(
        spark, 1, {f"field{i}": i for i in range(201)}
    )
    with pytest.raises(ValueError, match="more than 200 fields"):
        evolution.load(warehouse, wide_response_df, 1, max_columns=200)
    assert warehouse.tables() == []
    evolution.load(warehouse, wide_response_df, 1)
    record = evolution.read_widened(warehouse).first()
    assert all(record[f"field{i}"] == i for i in range(201))


def test_backfill_preserves_all_records_and_values(spark, data_dir):
    records = {
        (row[0], row[2]): json.loads(row[3])
        for row in run_reference_query("population_records", data_dir)
    }
    evolved_rows = jobs.population_schema_evolution(spark, data_dir).collect()
    assert Counter((row.response_id, row.record_no) for row in evolved_rows) == Counter(
        list(records)
    )
    for row in evolved_rows:
        record = records[row.response_id, row.record_no]
        source_values = record.values() if isinstance(record, dict) else []
        assert sum(cell is not None for cell in row[4:]) == sum(
            value is not None for value in source_values
        )
