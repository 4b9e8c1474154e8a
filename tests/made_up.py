"""Small test tables that cover edge cases. All films, names and malformed texts are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from filmloom.schema import CREDIT_FIELDS, TABLE_SCHEMAS
from filmloom.scoring.requests import PAYLOAD_KEYS
from filmloom.sources.tables import table_path

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
NAMES = ["Ada Quorl"] * 6 + [
    "ada quorl",
    " Ada Quorl\xa0",
    "Bo Vintz",
    "Zoë Marn",
    "Éa Tull",
    "Unknown",
    "",
    None,
]
GENRES = ["Drama"] * 5 + [
    "Crime, War",
    "Crime,War",
    "War,  Crime",
    " Drama",
    "drama",
    ",Noir",
    "Épopée",
    "🎬",
    "",
    None,
]
OVERVIEWS = [
    "The ferry pilot finds the crown, the CROWN of the sea.",
    "A déjà-vu: 100 x_1 ferries don't sail\tat\xa0night 🎬 again",
    "Cafe\N{COMBINING ACUTE ACCENT} owner meets the café pilot\nand the crown ",
    "Северный маяк и 青い灯台 in winter",
    "the and of the",
    "           ",
    "ten chars😀",
    "eleven char",
    "",
    None,
]
TEXT_FIELD_VALUES = {
    "series_title": ["Tide", "tide", " Tide\N{IDEOGRAPHIC SPACE}", "Ember", "", None],
    "certificate": ["PG", "R", "UA", "Unknown", " R", "Passed", "", None],
    "genre": GENRES,
    "overview": OVERVIEWS,
    **dict.fromkeys(CREDIT_FIELDS, NAMES),
}
TYPED_FIELD_VALUES = {
    **TEXT_FIELD_VALUES,
    "released_year": [1895, 1995, 1996, 2019, 2020, 2020, 2031, -5, None],
    "runtime": [89.0, 90.0, 120.0, 121.0, 97.0, 97.0, *NON_FINITE_VALUES],
    "rating": [
        -1.0,
        0.0,
        6.5,
        6.9,
        7.5,
        7.99,
        8.0,
        8.0,
        8.5,
        8.5,
        9.1,
        10.0,
        10.1,
        *NON_FINITE_VALUES,
    ],
    "meta_score": [0.0, 0.1, 0.1, 64.0, 100.0, *NON_FINITE_VALUES],
    "no_of_votes": [-3, 0, 1, 1023, 1024, 5000, 5000, 48210, 2**40, None],
    "gross": [
        -1.0,
        -0.0,
        0.0,
        0.25,
        4e7,
        4.5e7,
        5e7,
        5e7,
        5e7 + 1,
        6e7,
        2e8,
        9e9,
        *NON_FINITE_VALUES,
    ],
}
RAW_FIELD_VALUES = {
    **TEXT_FIELD_VALUES,
    "released_year": [
        "1995",
        " 2020\t",
        "2019.0",
        "2e3",
        "+1996",
        "1998.5",
        "PG",
        "99999999999",
        "",
    ],
    "runtime": ["97 min", "2h 10min", "1,020 min", "90", "121min", "n/a", ""],
    "rating": ["7.5", "7.50", "8", " 6.1 ", ".5", "9.", "-0", "7,5", "7.5f", "inf"],
    "meta_score": ["64.0", "64", "31", "tbd", "NAN", " "],
    "no_of_votes": ["48,210", "48210", "1e5", "0", "-1", "1d", "1.2M", "9" * 22],
    "gross": ["5,091,911", "2.5E7", "0.10", "1e22", "-1", "$900", "1e999", "", None],
}
FORM = {
    **TEXT_FIELD_VALUES,
    "released_year": [1899, 1900, 2020, 2020, 2020, 2025, 2026, None],
    "runtime": [0, 1, 120, 120, 120, 500, 501, None],
    "meta_score": [-0.1, 0.0, 70.0, 70.0, 70.0, 70.0, 100.0, 100.5, *NON_FINITE_VALUES],
    "no_of_votes": [0, 1, 100000, 100000, None],
    "gross": RAW_FIELD_VALUES["gross"],
}
MODEL_NAMES = ["forest", "boosted", "tuned", "tuned", "Tuned", "", None]
BAD_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    "7.5",
    "[{}]",
    "{'Genre': 'War'}",
    '{"Genre": "War",}',
    '{"Gen',
    "{} ok",
]
CSV_FILES = [
    ",Series_Title,Certificate,Rating,Overview\n"
    '0,Tide,,7.5,"two\nlines, ""quoted"""\n1, Tide ,NA,7.50,"two lines, ""quoted"""',
    "\N{BYTE ORDER MARK}Rating, series_title ,Poster\r\n7.5,Tide,x\r\n\r\n8,Ember\r\n1,2,3,4\r\n1,2,3,4\r\n",
    'id,Series_Title,Series_Title,Gross\n5,Ember,Other,"1,000"\n6,"cut off, here',
    "Series_Title,Rating\nTide,7.5\n",
    "Series_Title\n",
    "",
    None,
]
# Timestamps span a daylight saving time transition, during which some local times do not exist.
START = datetime(2025, 3, 8, 23, 30)


def make_raw_film(row_id: int, **overrides) -> dict:
    """Build a complete, valid raw film record with optional field overrides."""
    return {
        "row_id": row_id,
        "series_title": f"Film {row_id}",
        "released_year": "2001",
        "certificate": "PG",
        "runtime": "100 min",
        "genre": "Drama",
        "rating": "7.0",
        "overview": f"Plot number {row_id}",
        "meta_score": "60",
        **dict.fromkeys(CREDIT_FIELDS, "Ada Quorl"),
        "no_of_votes": "1,000",
        "gross": "1,000,000",
        **overrides,
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all tables, with nulls, hot keys, ties, duplicates, late-arriving rows and boundary values."""
    rng = random.Random(seed)

    def sample_film(field_values: dict) -> dict:
        return {name: rng.choice(values) for name, values in field_values.items()}

    def sample_timestamp() -> datetime:
        return START + timedelta(hours=rng.randrange(6))

    def sample_payload() -> str | None:
        fields = sample_film(RAW_FIELD_VALUES) | {
            "released_year": rng.choice([1999, "1999", True, [1]]),
            "meta_score": 71.5,
        }
        included_fields = [name for name in PAYLOAD_KEYS if rng.random() < 0.9]
        payload = {
            rng.choice(["", " "]) + PAYLOAD_KEYS[name]: fields[name]
            for name in included_fields
        }
        payload |= rng.choice(
            [
                {},
                {"Director": "Never Seen"},
                {"Genre": "Unheard"},
                {"genre": {"Gross": 1}},
            ]
        )
        return (
            json.dumps(payload)
            if rng.random() < 0.75
            else rng.choice([*BAD_PAYLOADS, "{}"])
        )

    def add_duplicates_and_shuffle(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    raw_films = [sample_film(RAW_FIELD_VALUES) for _ in range(150)]
    raw_films += [
        make_raw_film(0) | {"series_title": title}
        for title in ["Copy"] * 60 + ["Other", None]
    ] + raw_films[:20]
    stored_duplicate = make_raw_film(
        0,
        series_title="Copy",
        released_year=2001,
        runtime=100.0,
        rating=7.0,
        meta_score=60.0,
    )
    movies = [sample_film(TYPED_FIELD_VALUES) for _ in range(300)] + [
        stored_duplicate | {"no_of_votes": 1000, "gross": 1e6},
        {},
    ]
    delays = [
        timedelta(hours=hours, microseconds=offset)
        for hours in (0, 2, 168)
        for offset in (-1, 0, 1)
    ]
    requests = [
        {
            "request_id": key,
            "sent_at": sample_timestamp(),
            "model_name": rng.choice(MODEL_NAMES),
            "payload": sample_payload(),
        }
        for key in range(1, 121)
    ]
    reports = [
        {
            "report_id": key,
            "request_id": request["request_id"] if key % 15 else -1,
            "reported_at": request["sent_at"] + rng.choice(delays),
            "rating": rng.choice(TYPED_FIELD_VALUES["rating"]),
        }
        for key, request in enumerate(rng.choices(requests, k=100) + requests[:1] * 50)
    ]
    updates = [
        sample_film(RAW_FIELD_VALUES)
        | {
            "update_id": key,
            "movie_id": rng.choice([3, key % 40, 5000 + key]),
            "changed_at": sample_timestamp(),
        }
        for key in range(90)
    ]
    entries = [
        sample_film(FORM)
        | {
            "entry_id": key,
            "submitted_at": sample_timestamp(),
            "model_name": rng.choice(MODEL_NAMES),
        }
        for key in range(150)
    ]
    return {
        "movies": [
            row | {"movie_id": 3 * key} for key, row in enumerate(movies + movies[:10])
        ],
        "raw_films": [
            row | {"row_id": key}
            for key, row in zip(rng.sample(range(-50, 950), len(raw_films)), raw_films)
        ],
        "film_files": [
            {"file_id": key, "exported_at": sample_timestamp(), "content": text}
            for key, text in enumerate(CSV_FILES * 2)
        ],
        "film_updates": add_duplicates_and_shuffle(updates),
        "score_requests": add_duplicates_and_shuffle(requests),
        "form_entries": add_duplicates_and_shuffle(entries),
        "rating_reports": add_duplicates_and_shuffle(reports),
        "stop_words": [{"word": word} for word in ("the", "and", "of", "a", "finds")],
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``; missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(spark, table_name: str, rows: list[dict]):
    """Build a DataFrame with the schema of ``table_name``; missing fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(output_dir, tables: dict[str, list[dict]]) -> str:
    """Write all tables to ``output_dir`` as Parquet; omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(output_dir, table_name),
        )
    return str(output_dir)
