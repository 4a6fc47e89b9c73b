"""Tests for delimited files, JSON documents and the shared folder. Ragged files are synthetic."""

import random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from quartermill.functions.text import ANY_PADDING
from quartermill.plans import bronze, silver
from quartermill.reports.jobs import quarters_wide
from quartermill.sources.delimited import read_delimited, write_delimited
from quartermill.sources.exports import export
from quartermill.workspace import truncate_lineage, get_shared_folder
from tests.building import run_reference_query
from tests.comparing import assert_rows_equal


def test_delimited_round_trip_with_random_values(spark, tmp_path):
    rng = random.Random(0)

    def generate_cell():
        text = "".join(rng.choices(" \t\"\\#,'a0é\u00a0\U0001f600", k=rng.randrange(5)))
        return rng.choice([text] * 5 + [None])

    rows = [(generate_cell(), generate_cell(), generate_cell()) for _ in range(5000)]
    input_df = spark.createDataFrame(rows, "a string, b string, c string").toDF(
        " a ", "b.1  ", "c`"
    )
    write_delimited(input_df, str(tmp_path / "file"))
    loaded_df = read_delimited(spark, str(tmp_path / "file"))

    trimmed_rows = [
        tuple(text.strip(" ") if text else None for text in row) for row in rows
    ]
    assert loaded_df.columns == ["a", "b.1", "c`"]
    assert_rows_equal(loaded_df, [row for row in trimmed_rows if any(row)])


def test_single_ragged_file_loads_with_lineage_columns(spark, tmp_path):
    header = "series_id   \t year\tperiod\t   value\tfootnote_codes"
    lines = [
        "\ufeff" + header,
        "S  \t2019",
        "",
        " \t ",
        'T\t\t \t 1\t"R\tP"\tsurplus',
        header,
    ]
    (tmp_path / bronze.OBSERVATIONS_FILE).write_bytes("\r\n".join(lines).encode())
    loaded_df = bronze.read_observations(spark, str(tmp_path))

    columns = tuple(header.split())
    assert loaded_df.columns == [*columns, "_source_file", "_ingest_ts"]
    assert_rows_equal(
        loaded_df.select(*columns),
        [("S", "2019", None, None, None), ("T", None, "", "1", "R\tP"), columns],
    )
    [(source_file, ingest_ts)] = (
        loaded_df.select("_source_file", "_ingest_ts").distinct().collect()
    )
    assert source_file == "pr.data.1.AllData" and ingest_ts is not None


def test_headers_are_case_insensitive_and_must_include_required_columns(
    spark, tmp_path
):
    file = tmp_path / bronze.OBSERVATIONS_FILE
    file.write_text("Year\tSeries_ID\tPERIOD\tValue\tFootnote_Codes\tNote\n2019\tS\n")
    loaded_df = bronze.read_observations(spark, str(tmp_path))
    assert loaded_df.columns[:6] == [
        "year",
        "series_id",
        "period",
        "value",
        "footnote_codes",
        "Note",
    ]

    file.write_text("series_id\tyear\tvalue\tfootnote_codes\n")
    with pytest.raises(ValueError, match="lacks .'period'."):
        bronze.read_observations(spark, str(tmp_path))


@pytest.mark.parametrize("few_entries", [1, 100])
def test_validates_header_of_every_file(spark, tmp_path, monkeypatch, few_entries):
    monkeypatch.setattr("quartermill.sources.landing.FEW_ENTRIES", few_entries)
    headers = [
        "series_id   \tyear\tperiod\t  value\tfootnote_codes\t\t\r",
        "\ufeffSeries_ID\t Year \tPeriod\tValue\tFootnote_Codes",
        '\n \n"series_id"\tyear\tperiod\tvalue\tfootnote_codes\tnote',
    ]
    for i, header in enumerate(headers):
        (tmp_path / f"pr.data.{i}").write_text(f"{header}\nS\t{i}\n", encoding="utf-8")
    loaded_df = bronze.read_observations(spark, str(tmp_path))[
        "series_id", "year", "note", "_source_file"
    ]
    assert_rows_equal(
        loaded_df, [("S", str(i), None, f"pr.data.{i}") for i in range(3)]
    )

    (tmp_path / "pr.data.9").write_text(
        "year\tseries_id\tperiod\tvalue\tfootnote_codes\n2020\tB\n"
    )
    with pytest.raises(
        ValueError, match="pr.data.9 has the columns .'year', 'series_id'"
    ):
        bronze.read_observations(spark, str(tmp_path))


def test_empty_source_returns_no_rows_and_missing_source_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        bronze.read_series(spark, str(tmp_path))
    (tmp_path / bronze.SERIES_FILE).write_text("")
    assert_rows_equal(
        bronze.read_series(spark, str(tmp_path)).select("series_id", "end_period"), []
    )


def test_trimming_non_space_padding_is_opt_in(spark, tmp_path):
    file = tmp_path / "file"
    file.write_text('key\n" \tS\u00a0 "\n', encoding="utf-8")
    assert_rows_equal(read_delimited(spark, str(file)), [("\tS\u00a0",)])
    assert_rows_equal(read_delimited(spark, str(file), ANY_PADDING), [("S",)])


def test_lookup_columns_are_read_by_position(spark, tmp_path):
    (tmp_path / "pr.class").write_text(
        "class_name\tclass_code\thint\n01\t Staff \t2\n\t\t3\n"
    )
    loaded_df = bronze.read_lookup(spark, str(tmp_path), "class").drop("_ingest_ts")
    assert loaded_df.columns == ["class_code", "class_name", "_source_file"]
    assert_rows_equal(
        loaded_df, [("01", "Staff", "pr.class"), (None, None, "pr.class")]
    )


def test_read_population_preserves_all_fields(spark, tmp_path):
    (tmp_path / bronze.POPULATION_FILE).write_text("""{"data": [
          {"Nation ID": "N1", "Nation": " \\u00c5s", "Year": "2013.9", "Population": -2.5,
           "Margin": {"low": 1}, "nation": "x"},
          null,
          {"Year": true, "Population": "n/a"}
        ]}""")
    loaded_df = bronze.read_population(spark, str(tmp_path)).drop(
        "_source_file", "_ingest_ts"
    )
    assert [tuple(row) for row in loaded_df.collect()] == [
        ("N1", " Ås", 2013, -2.5, -2, {"Margin": '{"low":1}', "nation": '"x"'}),
        (None, None, None, None, None, None),
        (None, None, None, None, None, {}),
    ]


@pytest.mark.parametrize("text", ['{"data": [', ""])
def test_read_population_raises_on_malformed_json(spark, tmp_path, text):
    (tmp_path / bronze.POPULATION_FILE).write_text(text)
    with pytest.raises(Exception, match="Not well-formed JSON.*population.json"):
        bronze.read_population(spark, str(tmp_path)).collect()


def test_population_counts_are_truncated_without_rounding(spark, tmp_path):
    counts = {
        "9223372036854775807.9": 2**63 - 1,
        "9223372036854775808": None,
        "9007199254740993": 2**53 + 1,
        '"9007199254740993e1"': 10 * (2**53 + 1),
        "0.99999999999999999": 0,
        '" -.5"': 0,
        "1.5e3": 1500,
        '"NaN"': None,
    }
    records = (
        f'{{"Year": {year}, "Population": {count}}}'
        for year, count in enumerate(counts)
    )
    (tmp_path / bronze.POPULATION_FILE).write_text(
        f'{{"data": [{", ".join(records)}]}}'
    )
    typed_df = silver.build_population_candidates(
        bronze.read_population(spark, str(tmp_path))
    )
    assert_rows_equal(
        typed_df.select("year", "population"), list(enumerate(counts.values()))
    )


def test_export_overwrites_previous_export_and_preserves_other_files(
    spark, tmp_path, awkward_dir
):
    (tmp_path / "_notes").write_text("Someone else's file.")
    export(spark.range(9, numPartitions=3), str(tmp_path))
    quarters_wide(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        pq.read_table(tmp_path), run_reference_query("quarters_wide", awkward_dir)
    )
    assert [path.name for path in tmp_path.glob("_*")] == ["_notes"]


def test_truncate_lineage_uses_configured_checkpoint_dir(spark):
    assert truncate_lineage(spark.range(3)).count() == 3
    assert spark.conf.get("spark.checkpoint.dir", "quartermill-") in get_shared_folder(
        spark
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
