"""Small input tables that cover many edge cases.

All data here is synthetic, including the corrupted text and the URLs.
"""

from __future__ import annotations

import itertools
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quartermill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_START = datetime(2022, 6, 1)

ODD_IDS = [
    None,
    "",
    "   ",
    "a",
    "A\t",
    "\u00a0A",
    "\t",
    "é",
    "\U0001f600",
    "\uffff",
    "#A",
    '"A',
]
ODD_YEARS = [
    None,
    "",
    "n/a",
    "20l5",
    "2019.0",
    "\t2019",
    "+2019",
    "02019",
    "-3",
    "19",
    "2119",
]
EXTREME_YEARS = ["2147483647", "2147483648", "-2147483648"]
ODD_PERIODS = [None, "", "  ", "Q1", "q01", "M01", "Q01\t", " Q02 "]
ODD_VALUES = [
    None,
    "",
    "-",
    "3,5",
    "1d",
    "0x1p3",
    "1.5\t",
    "+3.5",
    ".5",
    "5.",
    "2e1",
    "-0.0",
    "0",
]
NON_FINITE_VALUES = ["NaN", "Infinity", "-Infinity"]
FOOTNOTES = [
    None,
    "",
    "   ",
    "P",
    "R,P",
    "R, R,",
    " e ,E",
    'N, "quoted" \\ x\ty',
    '\\"',
]


def observations() -> list[tuple]:
    """Generate regular series with random edge-case revisions; a hot key has a third of the rows."""
    rng = random.Random(1)
    records = []
    for series_index, series_id in enumerate(
        ["PRS30006032", "A", "B", "C", "D", "E", "F", "G", "H"]
    ):
        for year in range(2012, 2025):
            for quarter in range(1, 6):
                value = 100 * (series_index % 2) + rng.gauss(
                    quarter * (series_index % 3), 2
                )
                records.append(
                    (
                        f"{series_id}   ",
                        str(year),
                        f"Q0{quarter}",
                        f"{value:8.1f}",
                        None,
                    )
                )
    for series_id, year_range in [
        ("R3", (0, 3)),
        ("R1", (1, 5)),
        ("R2", (3, 7)),
        ("R4", (6, 9)),
    ]:
        for year in range(*year_range):
            records += [
                (series_id, str(2000 + year), f"Q0{q}", str(year * q), "")
                for q in (1, 2, 3, 4)
            ]
    for series_id in ["FLAT1", "FLAT2"]:
        for year in range(2012, 2025):
            records += [
                (series_id, str(year), f"Q0{q}", "0.1", "") for q in (1, 2, 3, 4)
            ]
    records += [
        ("ANNUAL", "2019", "Q05", "1", None),
        ("H", "2021", "Q02", "98765.4", None),
    ]
    records += [("UNREADABLE", year, "Q01", "-", None) for year in ("2019", "2018")]
    records += [(None,) * 5, (" ", "", None, "  ", None)]
    records += [("series_id", "year", "period", "value", "")]
    for _ in range(400):
        records.append(
            (
                rng.choice(["A", "B", "PRS30006032"] * 4 + ODD_IDS),
                rng.choice(["2019", "2020", "2023"] * 5 + ODD_YEARS + EXTREME_YEARS),
                rng.choice(["Q01", "Q02", "Q03", "Q04", "Q05"] * 4 + ODD_PERIODS),
                rng.choice(["1", "2.0", "7.25"] * 4 + ODD_VALUES + NON_FINITE_VALUES),
                rng.choice(FOOTNOTES),
            )
        )
    hot_key_values = ["1", "1.0", "2", "2.000001", "5", "-", "NaN"]
    records += [
        ("HOT", "2020", "Q01", rng.choice(hot_key_values), "R")
        for _ in range(len(records) // 2)
    ]

    file_timestamps = {}
    for file_id in range(1, 41):
        released_at = _START + timedelta(days=45 * rng.randrange(20))
        delay = timedelta(minutes=rng.choice([-30, 0, 59, 60, 3000, 300_000]))
        file_timestamps[file_id] = (released_at, released_at + delay)
    file_timestamps[41] = (datetime(2023, 12, 31), datetime(2024, 1, 1))
    rows = []
    for line_no, record in enumerate(records):
        file_id = rng.choice(list(file_timestamps))
        rows += [(*record, file_id, line_no, *file_timestamps[file_id])] * rng.choice(
            [1] * 9 + [3]
        )
    rng.shuffle(rows)
    # The latest release has a misplaced decimal point in a level series.
    return [
        *rows,
        ("G", "2021", "Q03", "1030.0", None, 42, 1, *[datetime(2025, 2, 1)] * 2),
    ]


def series_registry() -> list[tuple]:
    def make_row(series_id, codes="10 1 01 1 U", period_range="2012 Q01 2024 Q04"):
        fields = [
            None if field == "~" else field.replace("_", " ")
            for field in f"{codes} {period_range}".split()
        ]
        return (series_id, *fields[:5], "-", None, *fields[5:])

    return [
        make_row("PRS30006032  "),
        *[make_row("A", "10 1 02 3 U")] * 3,
        make_row("A", "020 1 01 _3 S", "+2012 Q01 02024 Q04"),
        make_row("B", "_10_ 5 01 1 S", "2020 Q03 2020 Q02"),
        make_row("C", "99 9 99 9 X", "n/a Q01 2020 Q05"),
        make_row("D", "~ ~ ~ ~ ~", "~ ~ ~ ~"),
        make_row("E", "__ 7 01 3 U", "-2147483648 Q01 2147483647 Q04"),
        make_row("F", "20 1 01 1 u", "2015 Q02 2015 Q02"),
        make_row("FLAT1", "10 1 01 3 U"),
        make_row("FLAT2", "10 1 01 3 S"),
        make_row("é"),
        make_row("UNSEEN"),
        make_row(None),
        make_row("   "),
        (None,) * 12,
    ]


CODE_LISTS = {
    "sector_codes": {
        "sector_code": ["10", "020 ", "30"],
        " name.of `it` ": [' Farms, except "fish" ', "Énergie", "Unused"],
        "indent": ["0", None, "1"],
    },
    "class_codes": {
        "a": ["1", "5", "7", None, ""],
        "b": ["Staff", "  ", None, "No code", ""],
    },
    "measure_codes": {
        "code": ["01", "02", "02", "02"],
        "text": ["Hours", "Pay", "Pay", "Wage\\"],
    },
    "duration_codes": {
        "duration_name": ["1", " 3"],
        "duration_code": ["Yearly", "Level"],
    },
    "seasonal_codes": {"seasonal": ["S", "U "], "seasonal_text": ["Adjusted", "Raw"]},
}


def population_responses() -> list[tuple]:
    rng = random.Random(2)

    def make_record():
        fields = {
            "Nation ID": "N1",
            "Nation": rng.choice(
                ["United States"] * 4 + ["united states", " Ås ", "Ås", "", None]
            ),
            "Year": rng.choice(
                [*range(2012, 2021), 2003, 2027, "2016", 2017.9, "n/a", None, 1e12]
            ),
            "Population": rng.choice(
                [rng.randrange(10**9)] * 9 + [0, 0.5, -4, 7.9, "12", 1e30, None]
            ),
            rng.choice(["Margin", "margin", "Final"]): rng.choice(
                [{"a": 1}, [], True, None, "x"]
            ),
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.95
        }
        return rng.choice([sampled_fields] * 30 + [None, 5, "text", [1], {}])

    valid = '{"data": [{"Nation": "Far", "Year": 2147483647, "Population": 5}]}'
    bodies = [
        None,
        "",
        " ",
        "<html>",
        valid[:-2],
        f"{valid} x",
        valid + valid,
        f"{valid},1",
        "1],[2",
    ]
    bodies += [
        "null",
        "7",
        "[]",
        "{ }",
        '{"data": null}',
        '{"data": [ ]}',
        f" {valid}\n",
    ]
    bodies += [f"[{valid}]", "{'data': []}", '{"data": "\\"[]{},: \\\\"}']
    responses = [(200, body) for body in bodies]
    responses += [(status, valid) for status in (None, 304, 400, 503)]
    for _ in range(25):
        payload = {"data": [make_record() for _ in range(rng.randrange(12))]}
        responses.append((200, json.dumps(payload, indent=rng.choice([None, 3]))))
    url = "https://people.example/"
    return [
        (response_id, url, _START + timedelta(days=200 * rng.randrange(4)), *response)
        for response_id, response in enumerate(responses)
    ]


_FOLDERS = [
    "https://a.example/x/pr/",
    "https://a.example/y/pr/",
    "https://b.example",
    "",
]
_NAMES = ["pr.data.1.AllData", "pr.data.0", "pr.series", "pr.class"]
_NAMES += ["pr.résumé", "pr.%2E", "pr.a/.."]


def index_pages() -> list[tuple]:
    rng = random.Random(3)
    templates = [
        '<A HREF="/x/pr/{0}">{0}</A>',
        '<a href="/x/pr/{0}">',
        '<a href="{0}">',
        "9 {0}\n",
    ]
    extras = [
        '<a href="?sort">',
        '<a href="/x/pr/pr.z" id=1>',
        "expr.x _pr.y épr.z -pr.w pr. ",
        "",
    ]
    rows = []
    for page_id in range(60):
        template = rng.choice(templates)
        body = "".join(
            template.format(name) for name in rng.choices(_NAMES, k=rng.randrange(6))
        )
        rows.append(
            (
                page_id,
                rng.choice(_FOLDERS),
                _START + timedelta(days=rng.randrange(6)),
                rng.choice([200] * 6 + [304, 403, None]),
                rng.choice([body + rng.choice(extras)] * 8 + [None, ""]),
            )
        )
    full_listing = "".join(
        templates[0].format(name) for name in [*_NAMES, *_NAMES, "pr.new"]
    )
    # A file that was fetched from the third directory but is missing from its latest listing.
    rows.append((61, _FOLDERS[2], _START, 200, templates[0].format("pr.gone")))
    return [*rows, (60, _FOLDERS[0], _START + timedelta(days=9), 200, full_listing)]


def downloads() -> list[tuple]:
    rng = random.Random(4)
    headers = ["\ufeffseries_id\t year \tperiod", "A\tB\x0b\t\t", "", " \t "]
    lines = [
        "S  \t2019\tQ01\t 1.5\t",
        "S\t2019",
        'S\t\t \t""\t"R\tP"\tmore',
        "",
        "\t \t",
        'S"\t\\',
    ]
    rows = []
    for download_id in range(70):
        newline = rng.choice(["\n", "\r\n"])
        text = newline.join(
            [rng.choice(headers), *rng.choices(lines, k=rng.randrange(6))]
        )
        rows.append(
            (
                download_id,
                rng.choice([1, 1, 2, 3, 999]),
                rng.choice(_FOLDERS)
                + rng.choice([*_NAMES, "", "../../escape", "x" * 300]),
                _START + timedelta(days=rng.randrange(3)),
                rng.choice([200] * 4 + [206, 404, None]),
                rng.choice([text, text + newline] * 4 + [None, ""]),
            )
        )
    # Values files with every line variant, plus keys that also appear in the observations table.
    for i, (header, newline) in enumerate(itertools.product(headers, ["\n", "\r\n"])):
        year = 2013 + i
        overlapping_lines = [
            f"FLAT1\t{year}\tQ01\t0.1",
            f"A\t{year}\tQ01\t{i}",
            f"B\t{year}\tQ02\t-",
        ]
        url = _FOLDERS[0] + _NAMES[1]
        fetched_at = _START + timedelta(days=150 * i)
        rows.append(
            (
                100 + i,
                1,
                url,
                fetched_at,
                200,
                newline.join([header, *lines, *overlapping_lines]),
            )
        )
    return [*rows, (200, 61, f"{_FOLDERS[2]}/x/pr/pr.gone", _START, 200, "")]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using the raw input table's declared schema."""
    fields = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, empty: bool = False) -> str:
    """Write all ten input tables to `data_dir`, with schemas but no rows if `empty` is set."""
    factories = (
        observations,
        series_registry,
        population_responses,
        index_pages,
        downloads,
    )
    tables = {
        factory.__name__: make_arrow_table(factory.__name__, factory())
        for factory in factories
    }
    tables |= {name: pa.table(columns) for name, columns in CODE_LISTS.items()}
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, data_dir / f"{name}.parquet"
        )
    return str(data_dir)
