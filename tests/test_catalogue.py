"""Tests for catalogue loading, updates and table state after a failed write."""

import logging

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from filmloom.analysis.report import read_report_table, write_report
from filmloom.catalogue.cleaning import deduplicate_films
from filmloom.catalogue.loading import load_csv_folder, read_raw_films
from filmloom.catalogue.store import read_catalogue
from filmloom.errors import TableError
from filmloom.plans import catalogue, exploration, exploration_sql, overviews_sql
from filmloom.plans.inputs import copy_catalogue
from filmloom.sources.tables import open_table, read_table, table_path
from filmloom.sources.versions import VersionedTable
from tests import made_up
from tests.support import assert_same_rows, index_by_key, records, run_sql


def write_csv_files(output_dir, contents):
    output_dir.mkdir()
    for i, content in enumerate(contents):
        (output_dir / f"{i}.csv").write_bytes((content or "").encode())
    return str(output_dir)


def test_csv_load_is_idempotent(spark, tmp_path):
    csv_dir = write_csv_files(tmp_path / "csv", made_up.CSV_FILES * 2)
    output_dir = str(tmp_path / "new" / "store")
    for _ in range(2):
        films = records(load_csv_folder(spark, csv_dir, output_dir))
        assert sorted(film["movie_id"] for film in films) == [1, 2, 3, 4]
        assert {
            (
                f["series_title"],
                f["certificate"],
                f["rating"],
                f["overview"],
                f["gross"],
            )
            for f in films
        } == {
            ("Tide", "Unknown", 7.5, 'two lines, "quoted"', None),
            ("Tide", None, 7.5, None, None),
            ("Ember", None, 8.0, None, None),
            ("Ember", None, None, None, 1000.0),
        }
    quarantined = records(open_table(spark, f"{output_dir}/quarantine"))
    assert sorted(row["file"].rsplit("/")[-1] for row in quarantined) == [
        f"{n}.csv" for n in (1, 1, 2, 8, 8, 9)
    ]


def test_loading_no_files_returns_empty_catalogue(spark, empty_dir):
    assert records(catalogue.load_catalogue(spark, empty_dir)) == []


def test_csv_row_ids_are_independent_of_file_layout(spark, tmp_path):
    lines = [f"Film {i},{i % 9}\n" for i in range(30)] * 2
    single_file_dir = write_csv_files(
        tmp_path / "one", ["Series_Title,Rating\n" + "".join(lines)]
    )
    multi_file_dir = write_csv_files(
        tmp_path / "two",
        ["Series_Title,Rating\n" + "".join(lines[n::2][::-1]) for n in (0, 1)],
    )
    assert_same_rows(
        read_raw_films(spark, single_file_dir, "csv"),
        read_raw_films(spark, multi_file_dir, "csv"),
    )


def test_compaction_and_replayed_writes_preserve_rows(spark, odd_dir):
    store = copy_catalogue(spark, odd_dir)
    films_df = deduplicate_films(read_table(spark, odd_dir, "raw_films"))
    updates_df = read_table(spark, odd_dir, "film_updates")
    store.apply_updates(updates_df)
    store.append_new(films_df, order=["row_id"])
    expected = index_by_key(store.read(), "movie_id").values()
    store.compact()
    store.apply_updates(updates_df)
    store.append_new(films_df, order=["row_id"])
    assert_same_rows(store.read(), expected)
    assert store.table.read(store.table.current()[1:]).count() == 0
    assert len(store.table.superseded()) == 3


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull()), tag="second"
        )
    assert table.read().count() == 3
    table.replace(spark.range(5), tag="second")
    table.replace(spark.range(6), tag="second")
    assert table.read().count() == 5


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(TableError, match="notes.txt"):
        VersionedTable(spark, tmp_path).replace(spark.range(1))


def test_unreadable_catalogue_raises_table_error(spark, odd_dir, tmp_path):
    (tmp_path / "junk.parquet").write_text("not a table")
    for path in (
        tmp_path / "absent",
        tmp_path / "junk.parquet",
        table_path(odd_dir, "stop_words"),
    ):
        with pytest.raises(TableError, match="table at"):
            read_catalogue(spark, str(path))


def test_report_tables_match_reference_sql(spark, odd_dir, tmp_path):
    manifest = write_report(
        spark,
        table_path(odd_dir, "movies"),
        tmp_path,
        table_path(odd_dir, "stop_words"),
    )
    [film_counts] = run_sql(
        odd_dir,
        """SELECT count(*) AS correlations, count(*) AS recommendations, count(*) FILTER (isfinite(gross)) AS revenue,
                  count(*) FILTER (length(overview) > 10) AS overviews FROM movies""",
    ).to_pylist()
    manifest, statements = index_by_key(manifest, "table_name"), vars(
        exploration_sql
    ) | vars(overviews_sql)
    assert len(manifest) == 16
    for name, entry in manifest.items():
        expected = run_sql(odd_dir, statements[name.upper()])
        assert_same_rows(read_report_table(spark, tmp_path, name), expected)
        assert (entry["films"], entry["table_rows"]) == (
            film_counts[entry["section"]],
            expected.num_rows,
        )


def test_sections_without_films_warn_and_are_still_written(spark, empty_dir, caplog):
    with caplog.at_level(logging.WARNING, "filmloom"):
        manifest = records(exploration.exploration_report(spark, empty_dir))
    assert len(manifest) == 16 and caplog.text.count("no usable films") == 4
    non_empty_tables = {
        entry["table_name"]: entry["table_rows"]
        for entry in manifest
        if entry["table_rows"]
    }
    assert non_empty_tables == {"correlation_matrix": 36, "overview_stats": 1}
