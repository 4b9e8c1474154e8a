"""Test that streaming queries stopped mid-batch and restarted write the same tables as an uninterrupted run."""

from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq

from filmloom.catalogue.loading import load_csv_folder
from filmloom.catalogue.store import read_catalogue
from filmloom.plans import scoring_sql, streams, streams_sql
from filmloom.plans.catalogue import load_catalogue
from filmloom.plans.inputs import copy_catalogue, read_stop_words
from filmloom.sources.tables import open_table, read_table, table_path
from filmloom.sources.versions import VersionedTable
from filmloom.streaming import catalogue, feedback, revenue, serving
from filmloom.streaming.replay import Replay
from filmloom.streaming.runner import StreamOptions, read_csv_feed, read_feed
from tests import made_up
from tests.support import assert_same_rows, index_by_key, records, run_sql


def test_catalogue_load_recovers_after_restart(spark, odd_dir, with_stops):
    replay = Replay.of(spark, odd_dir, "film_files")
    with_stops(
        lambda: catalogue.start_catalogue_load(
            *replay.feeds, replay.output, replay.options
        )
    )
    movies_df = read_catalogue(spark, f"{replay.output}/movies")
    assert set(index_by_key(movies_df, "movie_id")) == {1, 2, 3, 4}
    assert_same_rows(
        movies_df.drop("movie_id"), load_catalogue(spark, odd_dir).drop("movie_id")
    )
    assert open_table(spark, f"{replay.output}/quarantine").count() == 6


def test_streaming_load_matches_batch_load(spark, data_dir, eager_compaction):
    streamed_df = streams.stream_load_catalogue(spark, data_dir)
    batch_df = load_catalogue(spark, data_dir)
    assert (
        set(index_by_key(streamed_df, "movie_id"))
        == set(index_by_key(batch_df, "movie_id"))
        == set(range(1, batch_df.count() + 1))
    )
    assert_same_rows(streamed_df.drop("movie_id"), batch_df.drop("movie_id"))


def test_streaming_load_appends_to_batch_loaded_catalogue(spark, tmp_path):
    input_dir = tmp_path / "csv"
    output_dir = tmp_path / "store"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text("Series_Title\nTide\n")
    load_csv_folder(spark, input_dir, output_dir)
    for file_no, titles in enumerate(["Ember\nTide", "Ember\nAsh"], 2):
        (input_dir / f"{file_no}.csv").write_text(f"Series_Title\n{titles}\n")
        files, _ = read_csv_feed(spark, input_dir)
        catalogue.start_catalogue_load(
            files, output_dir, StreamOptions(state_partitions=1), "file"
        ).awaitTermination()
    stored_df = read_catalogue(spark, output_dir / "movies").select(
        "movie_id", "series_title"
    )
    assert sorted(map(tuple, stored_df.collect())) == [
        (1, "Tide"),
        (2, "Ember"),
        (3, "Ash"),
    ]


def test_large_input_files_are_read_in_blocks(spark, tmp_path, with_stops):
    input_dir = tmp_path / "csv"
    output_dir = tmp_path / "store"
    input_dir.mkdir()
    (input_dir / "small.csv").write_text("Series_Title\nTide\n")
    (input_dir / "large [1].csv").write_text(
        "Series_Title\n" + "Tide\nEmber\n" * 20 + "too,many\n"
    )
    files, large_files = read_csv_feed(spark, input_dir, whole_file_bytes=50)
    options = StreamOptions(state_partitions=1)
    with_stops(
        lambda: catalogue.start_catalogue_load(
            files, output_dir, options, "file", large_files=large_files
        )
    )
    stored_df = read_catalogue(spark, output_dir / "movies").select(
        "movie_id", "series_title"
    )
    assert sorted(map(tuple, stored_df.collect())) == [(1, "Tide"), (2, "Ember")]
    assert open_table(spark, output_dir / "quarantine").select(
        "record_no", "record"
    ).collect() == [(41, "too,many")]


def test_catalogue_upsert_recovers_after_restart(
    spark, odd_dir, with_stops, eager_compaction
):
    replay = Replay.of(spark, odd_dir, "film_updates")
    target = copy_catalogue(spark, odd_dir)
    with_stops(
        lambda: catalogue.start_catalogue_upsert(
            *replay.feeds, target.table.path, replay.options
        )
    )
    assert_same_rows(
        target.read().drop("changed_at"),
        run_sql(odd_dir, streams_sql.STREAM_UPSERT_FILMS),
    )


def test_revenue_tracking_recovers_after_restart(
    spark, odd_dir, with_stops, eager_compaction
):
    replay = Replay.of(spark, odd_dir, "film_updates")
    movies_df = read_table(spark, odd_dir, "movies")
    revenue.open_ledger(movies_df, replay.output)
    with_stops(
        lambda: revenue.start_revenue_tracking(
            *replay.feeds, movies_df, replay.output, replay.options
        )
    )
    summary_df = open_table(spark, f"{replay.output}/summary")
    assert_same_rows(summary_df, run_sql(odd_dir, streams_sql.STREAM_GROSS_BY_DECADE))


def test_overwritten_gross_is_retracted_without_precision_loss(spark, tmp_path):
    films = [
        {"movie_id": 1, "released_year": 1990, "gross": 0.1},
        {"movie_id": 2, "released_year": 1950, "gross": 5.0},
    ]
    movies_df = made_up.make_dataframe(spark, "movies", films)
    (tmp_path / "feed").mkdir()
    for update_id, gross in enumerate(["1e300", "0.2"]):
        update = made_up.make_raw_film(0, released_year="1995", gross=gross)
        update |= {
            "update_id": update_id,
            "movie_id": 2,
            "changed_at": made_up.START + timedelta(hours=update_id),
        }
        pq.write_table(
            made_up.make_arrow_table("film_updates", [update]),
            tmp_path / "feed" / f"{update_id}.parquet",
        )
        update_stream = read_feed(spark, tmp_path / "feed", "film_updates")
        revenue.start_revenue_tracking(
            update_stream, movies_df, tmp_path / "out"
        ).awaitTermination()
    [row] = open_table(spark, tmp_path / "out" / "summary").collect()
    assert (row.decade, row.films, row.total_gross) == (1990, 2, 0.1 + 0.2)


def test_keyword_counting_recovers_after_restart(
    spark, odd_dir, with_stops, eager_compaction
):
    replay = Replay.of(spark, odd_dir, "movies", batches=4)
    stop_words = read_stop_words(spark, odd_dir)
    with_stops(
        lambda: catalogue.start_keyword_counting(
            *replay.feeds, stop_words, replay.output, replay.options
        )
    )
    counts_df = catalogue.keyword_totals(spark, replay.output).read()
    assert_same_rows(counts_df, run_sql(odd_dir, streams_sql.STREAM_KEYWORD_COUNTS))


def test_request_counting_recovers_after_restart(spark, odd_dir, with_stops):
    replay = Replay.of(spark, odd_dir, "score_requests")
    original_conf = spark.conf.getAll
    with_stops(
        lambda: serving.start_request_counting(
            *replay.feeds, replay.output, replay.options
        )
    )
    assert_same_rows(
        open_table(spark, replay.output),
        run_sql(odd_dir, streams_sql.STREAM_REQUEST_COUNTS),
    )
    assert spark.conf.getAll == original_conf


def test_form_validation_recovers_after_restart(spark, odd_dir, with_stops):
    replay = Replay.of(spark, odd_dir, "form_entries")
    with_stops(
        lambda: serving.start_form_validation(
            *replay.feeds, replay.output, replay.options
        )
    )
    valid = index_by_key(open_table(spark, f"{replay.output}/valid"), "entry_id")
    rejected = index_by_key(open_table(spark, f"{replay.output}/rejected"), "entry_id")
    failed_rules = [
        {"entry_id": key, **rule}
        for key, entry in rejected.items()
        for rule in entry["broken_rules"]
    ]
    assert_same_rows(failed_rules, run_sql(odd_dir, scoring_sql.VALIDATE_FORM_ENTRIES))
    entries = records(run_sql(odd_dir, "FROM form_entries"))
    assert Counter([*valid, *rejected]) == Counter(
        {entry["entry_id"] for entry in entries}
    )
    violations_df = open_table(spark, f"{replay.output}/violations")
    assert_same_rows(
        violations_df, run_sql(odd_dir, streams_sql.STREAM_FORM_VIOLATIONS)
    )


def test_labelling_recovers_after_restart(spark, odd_dir, with_stops, eager_compaction):
    replay = Replay.of(spark, odd_dir, "score_requests", "rating_reports")
    with_stops(
        lambda: feedback.start_labelling(*replay.feeds, replay.output, replay.options)
    )
    assert_same_rows(
        open_table(spark, replay.output),
        run_sql(odd_dir, streams_sql.STREAM_LABEL_REQUESTS),
    )
    matcher = feedback.ReportMatcher(spark, replay.output)
    request_ids = set(index_by_key(matcher.requests.read(), "request_id"))
    assert request_ids == set(
        run_sql(odd_dir, "FROM score_requests")["request_id"].to_pylist()
    )
    assert request_ids.isdisjoint(
        report["request_id"] for report in records(matcher.pending.read())
    )
    assert len(VersionedTable(spark, replay.output).current()) == 1


def test_requests_are_deduplicated_before_state_store(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    requests = [
        {"request_id": min(i, 10), "sent_at": made_up.START} for i in range(5000)
    ]
    pq.write_table(
        made_up.make_arrow_table("score_requests", requests),
        tmp_path / "feed" / "1.parquet",
    )
    request_stream = read_feed(spark, tmp_path / "feed", "score_requests")
    query = serving.start_request_counting(
        request_stream, tmp_path / "out", StreamOptions(state_partitions=1)
    )
    query.awaitTermination()
    [state_operator] = query.recentProgress[0].stateOperators
    assert (
        state_operator.numRowsUpdated,
        state_operator.customMetrics["numDroppedDuplicateRows"],
    ) == (11, 0)


def test_multi_file_table_is_replayed_in_place(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "score_requests").repartition(7).write.parquet(
        table_path(tmp_path, "score_requests")
    )
    counts_df = streams.stream_request_counts(spark, tmp_path)
    assert_same_rows(counts_df, run_sql(odd_dir, streams_sql.STREAM_REQUEST_COUNTS))
