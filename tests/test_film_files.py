"""Tests for CSV parsing against Python's ``csv`` module. All file contents are synthetic."""

import csv
import io
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from filmloom.plans import catalogue
from filmloom.schema import FILM_FIELDS
from filmloom.sources import csv_records
from filmloom.sources.film_files import (
    INDEX_COLUMNS,
    MISSING_MARKERS,
    select_raw_fields,
    malformed_records,
    parse_files,
    read_csv_folder,
)
from filmloom.sources.tables import table_path
from tests import made_up
from tests.support import assert_same_rows, records

END_SENTINEL = "\N{SYMBOL FOR END OF TEXT}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def reference_parse_csv(content: str | None) -> tuple[list[str], list[dict]]:
    """Return a file's column names and records. A sentinel line is appended to detect an unclosed quote."""
    text = (content or "").removeprefix(BYTE_ORDER_MARK) + "\n" + END_SENTINEL
    rows = [
        row
        for row in csv.reader(io.StringIO(text, newline=""))
        if row and row != [END_SENTINEL]
    ]
    header = [name.strip().lower() for name in rows[0]] if rows else []
    films = []
    for row in rows[1:]:
        is_malformed = len(row) > len(header) or row[-1].endswith(END_SENTINEL)
        raw_values = {} if is_malformed else dict(reversed(list(zip(header, row))))
        fields = {
            name: (
                None
                if raw_values.get(name) in MISSING_MARKERS
                else raw_values.get(name)
            )
            for name in FILM_FIELDS
        }
        films.append({"malformed": is_malformed, **fields})
    return header, films


def generate_random_csv(rng: random.Random, num_tokens: int) -> str:
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "a",
        "é🎬",
        " ",
        "\\",
        "NA",
    ]
    header = rng.choice(["", BYTE_ORDER_MARK, "\r\n"]) + 'Overview,"Genre", Star1 ,x\n'
    return header + "".join(rng.choices(tokens, k=num_tokens))


def read_stored_files(folder: str) -> list[dict]:
    return pq.read_table(table_path(folder, "film_files")).to_pylist()


def expected_records(files: list[dict]) -> list[dict]:
    return [
        {"file_id": file["file_id"], **film}
        for file in files
        for film in reference_parse_csv(file["content"])[1]
    ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_parsed_records_and_file_audits_match_reference(request, spark, tables):
    folder = request.getfixturevalue(tables)
    files = read_stored_files(folder)
    assert_same_rows(catalogue.read_film_files(spark, folder), expected_records(files))
    expected_audits = [
        {
            "file_id": file["file_id"],
            "missing_columns": sorted(set(FILM_FIELDS) - set(header)),
            "extra_columns": sorted(set(header) - {*FILM_FIELDS, *INDEX_COLUMNS}),
            "records": len(films),
            "malformed_records": sum(film["malformed"] for film in films),
        }
        for file in files
        for header, films in [reference_parse_csv(file["content"])]
    ]
    assert_same_rows(catalogue.file_header_audit(spark, folder), expected_audits)
    quarantined_counts = Counter(
        row["file_id"]
        for row in records(catalogue.malformed_film_records(spark, folder))
    )
    assert quarantined_counts == Counter(
        {audit["file_id"]: audit["malformed_records"] for audit in expected_audits}
    )


def test_malformed_records_preserve_raw_text(spark, odd_dir):
    actual = sorted(
        map(
            tuple,
            catalogue.malformed_film_records(spark, odd_dir)
            .filter("file_id < 3")
            .collect(),
        )
    )
    extra_field_rows = [
        (1, record_number, "too_many_fields", 0, "1,2,3,4") for record_number in (3, 4)
    ]
    assert actual == [
        *extra_field_rows,
        (2, 2, "unclosed_quote", 0, '6,"cut off, here'),
    ]


def test_parsing_matches_csv_module_on_random_input(spark):
    rng = random.Random(3)
    files = [
        {"file_id": file_id, "content": generate_random_csv(rng, rng.randrange(40))}
        for file_id in range(600)
    ]
    parsed_df = parse_files(made_up.make_dataframe(spark, "film_files", files))
    assert_same_rows(select_raw_fields(parsed_df), expected_records(files))


def test_long_fields_are_not_truncated(spark):
    overview = 'a "quoted", word\n' * 100_000
    content = 'Overview\n"' + overview.replace('"', '""') + '"\n'
    [film] = records(
        parse_files(
            made_up.make_dataframe(
                spark, "film_files", [{"file_id": 1, "content": content}]
            )
        )
    )
    assert film["overview"] == overview


def test_block_reads_match_whole_file_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "PIECE_CHARS", 333)
    rng = random.Random(5)
    multi_block_csv = (
        'Overview,Genre\r\n"'
        + "line\r\n" * 400
        + '",War\r\nlast,"never closed\n'
        + "more\n" * 200
    )
    contents = [
        BYTE_ORDER_MARK + multi_block_csv,
        multi_block_csv + "\r\n\né",
        *filter(None, made_up.CSV_FILES),
    ]
    contents += [
        generate_random_csv(rng, num_tokens)
        for num_tokens in (2500, *range(100, 900, 40))
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    parsed_df = read_csv_folder(session, tmp_path, whole_file_bytes=80)
    expected = [
        film for content in contents for film in reference_parse_csv(content)[1]
    ]
    assert_same_rows(select_raw_fields(parsed_df).drop("file"), expected)
    quarantined = records(malformed_records(parsed_df))
    assert_same_rows(quarantined, malformed_records(read_csv_folder(session, tmp_path)))
    chunks = sorted(
        (row["piece"], row["record"])
        for row in quarantined
        if row["file"].endswith("/0.csv")
    )
    assert (
        "".join(text for _, text in chunks) == 'last,"never closed\n' + "more\n" * 200
        and len(chunks) == 4
    )


def test_applies_column_renames(spark):
    files_df = made_up.make_dataframe(
        spark,
        "film_files",
        [{"file_id": 1, "content": "Title,Site_Rating\nTide,7.5\n"}],
    )
    [film] = records(
        parse_files(
            files_df, renames={"Title": "series_title", "SITE_RATING": "rating"}
        )
    )
    assert (film["series_title"], film["rating"]) == ("Tide", "7.5")
