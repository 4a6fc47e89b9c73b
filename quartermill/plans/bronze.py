"""Bronze tables: raw landing files ingested with lineage columns and no business rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    map_filter,
    substring_index,
    to_json,
    transform_values,
    trim,
)

from quartermill.functions.json_values import get_field_text, get_object_fields
from quartermill.functions.numbers import finite_or_null
from quartermill.functions.text import parse_double, parse_whole_number
from quartermill.plans.dataset import Dataset
from quartermill.sources.delimited import read_common_header, read_delimited
from quartermill.sources.documents import explode_records, read_documents
from quartermill.sources.folders import Folder
from quartermill.sources.landing import list_files
from quartermill.sources.tables import CODE_LISTS, OBSERVATION_CELLS, REGISTRY_CELLS

# The publisher's file names. In the landing folder, each may be a file or a directory of files.
OBSERVATIONS_FILE = "pr.data.1.AllData"
VALUES_FILES = "pr.data.*"
SERIES_FILE = "pr.series"
LOOKUP_FILES = {lookup: f"pr.{lookup}" for lookup in CODE_LISTS}
POPULATION_FILE = "population.json"
SOURCES = (VALUES_FILES, SERIES_FILE, *LOOKUP_FILES.values(), POPULATION_FILE)

# Display hint columns are read, then dropped, so a line with only hints is not treated as blank.
MAX_CODE_LIST_CELLS = 16

# Population record fields that are extracted into dedicated columns.
POPULATION_FIELDS = ("Nation ID", "Nation", "Year", "Population")
# Additional stored columns: the exact count (not rounded to a double) and all remaining fields.
POPULATION_EXTRAS = ("Whole_Population", "Other_Fields")

OBSERVATIONS = Dataset(
    "bronze_observations", "Every line of the values files, as trimmed text."
)
SERIES = Dataset("bronze_series", "Every line of the series registry, as trimmed text.")
LOOKUPS = {
    lookup: Dataset(
        f"bronze_{lookup}", f"The publisher's {lookup} codes and their descriptions."
    )
    for lookup in CODE_LISTS
}
POPULATION = Dataset(
    "bronze_population", "Every record of the landed population documents."
)


def with_lineage(df: DataFrame, source_file: Column | str) -> DataFrame:
    """Add source file and ingestion timestamp columns."""
    return df.withColumns(
        {"_source_file": lit(source_file), "_ingest_ts": current_timestamp()}
    )


def _read_source_lines(
    spark: SparkSession, landing_dir: str, source: str, required_cols: Sequence[str]
) -> DataFrame:
    """Read all columns of a source, checking its header for `required_cols` case-insensitively."""
    header = read_common_header(spark, landing_dir, source) or required_cols
    columns = [
        name.lower() if name.lower() in required_cols else name for name in header
    ]
    if missing := [column for column in required_cols if column not in columns]:
        raise ValueError(f"The header of {source} lacks {missing}; it has {header}")
    root = Folder(spark, landing_dir).path.rstrip("/")
    raw_df = read_delimited(
        spark, f"{root}/{source}", names=columns, path_column="_path"
    )
    source_path = substring_index("_path", "/", root.count("/") + 2)
    return with_lineage(raw_df, substring_index(source_path, "/", -1)).drop("_path")


def read_observations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all observation files, tagging each row with the publisher's file name."""
    return _read_source_lines(spark, landing_dir, VALUES_FILES, OBSERVATION_CELLS)


def read_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the raw series registry."""
    return _read_source_lines(spark, landing_dir, SERIES_FILE, REGISTRY_CELLS)


def select_code_and_name(code_list: DataFrame, lookup: str) -> DataFrame:
    """Select a code list's first two columns as `<lookup>_code` and `<lookup>_name`.

    Columns are selected by position because the publisher's header names are inconsistent.
    """
    positional_df = code_list.toDF(
        *(f"cell_{i}" for i in range(len(code_list.columns)))
    )
    return positional_df.selectExpr(
        f"cell_0 AS {lookup}_code", f"cell_1 AS {lookup}_name"
    )


def read_lookup(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read the named code list."""
    columns = [f"cell_{i}" for i in range(MAX_CODE_LIST_CELLS)]
    raw_df = read_delimited(spark, f"{landing_dir}/{LOOKUP_FILES[name]}", names=columns)
    return with_lineage(select_code_and_name(raw_df, name), LOOKUP_FILES[name])


def flatten_population_records(records: DataFrame) -> DataFrame:
    """Flatten the `record` variant into top-level columns.

    The four known fields become typed columns, accepting both quoted and unquoted numbers.
    Any other fields are preserved as JSON strings in the `Other_Fields` map.
    """
    record = col("record")
    nation_id, nation, year, count = (
        get_field_text(record, name) for name in POPULATION_FIELDS
    )
    other_fields = map_filter(
        get_object_fields(record), lambda name, _: ~name.isin(*POPULATION_FIELDS)
    )
    trimmed_df = records.withColumns(
        {"year_text": trim(year), "count_text": trim(count)}
    )
    return trimmed_df.withColumns(
        {
            "Nation_ID": nation_id,
            "Nation": nation,
            "Year": parse_whole_number(col("year_text")),
            "Population": finite_or_null(parse_double(col("count_text"))),
            "Whole_Population": parse_whole_number(col("count_text")),
            "Other_Fields": transform_values(
                other_fields, lambda _, value: to_json(value)
            ),
        }
    ).drop("record", "year_text", "count_text")


def read_population(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read and flatten the records in the population JSON documents."""
    if not Folder(spark, landing_dir).exists(POPULATION_FILE):
        raise FileNotFoundError(
            f"[PATH_NOT_FOUND] {landing_dir} has no {POPULATION_FILE}"
        )
    files = list_files(spark, landing_dir, [POPULATION_FILE])
    records = explode_records(read_documents(files, landing_dir))
    return with_lineage(
        flatten_population_records(records).drop("record_no"), POPULATION_FILE
    )
