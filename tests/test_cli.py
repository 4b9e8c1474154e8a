"""End-to-end CLI tests, from synthetic CSV files to a prediction."""

import csv
import json
import shutil

import pytest

from filmloom.catalogue.store import read_catalogue
from filmloom.cli import main
from filmloom.models.rating_model import RatingModel
from filmloom.schema import TABLE_SCHEMAS
from filmloom.sources.tables import open_table, table_path
from tests import made_up


def filmloom(command: str, *extra_args: str) -> int:
    return main([*command.split(), *extra_args])


@pytest.fixture
def csv_folder(tmp_path):
    rows = [
        made_up.make_raw_film(
            key, rating=str(4 + key % 2 * 5), meta_score=str(20 + key % 2 * 70)
        )
        for key in range(40)
    ]
    (tmp_path / "csv").mkdir()
    with open(
        tmp_path / "csv" / "films.csv", "w", newline="", encoding="utf-8"
    ) as file:
        writer = csv.writer(file)
        writer.writerow(
            ["Site_Rating" if name == "rating" else name for name in rows[0]]
        )
        writer.writerows(row.values() for row in rows)
    return tmp_path / "csv"


def test_train_predict_and_features_from_csv(spark, csv_folder, tmp_path, capsys):
    raw_args = f"--raw {csv_folder} --raw-format csv --rename Site_Rating=rating"
    assert (
        filmloom(f"train {raw_args} --models forest={tmp_path}/forest --trees 3") == 0
    )
    capsys.readouterr()
    assert (
        filmloom(
            f"predict --model {tmp_path}/forest --film",
            '{"Meta_score": 88, "Genre": "Never seen"}',
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {
        "status": "ok",
        "prediction": 9,
        "delta": 4,
        "verdict": "excellent",
    }
    assert (
        filmloom(f"predict --model {tmp_path}/forest --film", '{"Meta_score": 8') == 1
    )
    assert "ends before its JSON is complete, at offset 16" in capsys.readouterr().err
    assert (
        filmloom(f"features {raw_args} --output {tmp_path}/out --as-of-year 2031") == 0
    )
    assert (
        open_table(spark, tmp_path / "out" / "features")
        .filter("movie_age = 30 AND is_classic = 1")
        .count()
        == 40
    )


def test_load_and_append(spark, csv_folder, tmp_path):
    assert filmloom(f"load --csv {csv_folder} --output {tmp_path}/store") == 0
    append_command = f"append --raw {csv_folder} --raw-format csv --catalogue {tmp_path}/store/movies"
    assert (
        filmloom(append_command) == 0
        and filmloom(f"{append_command} --rename Site_Rating=rating") == 0
    )
    movies_df = read_catalogue(spark, tmp_path / "store" / "movies")
    assert movies_df.selectExpr("count(*)", "max(movie_id)").first() == (80, 80)


@pytest.fixture(scope="module")
def paths(spark, odd_dir, tmp_path_factory):
    """Return a source directory for each edge-case table and the path of a small saved random forest."""
    folders = {
        name: tmp_path_factory.mktemp(name) for name in (*TABLE_SCHEMAS, "model")
    }
    for name in TABLE_SCHEMAS:
        shutil.copy(table_path(odd_dir, name), folders[name])
    assert (
        filmloom(
            "train --raw {raw_films} --models forest={model} --trees 2 --depth 2".format(
                **folders
            )
        )
        == 0
    )
    return folders


FEEDBACK_ARGS = "--requests {score_requests} --reports {rating_reports}"

# Commands that print a result, mapped to a column expected in the output.
DISPLAY_COMMANDS = {
    "evaluate --raw {raw_films} --models mine={model}": "top_features",
    "describe --models forest={model}": "top_importances",
}

# Commands that write a table, mapped to its path relative to the output directory.
WRITE_COMMANDS = {
    "experiment --raw {raw_films} --trees 1 --rounds 1 " + FEEDBACK_ARGS: "",
    "tune --raw {raw_films} --broad-trials 1 --narrow-trials 1 --rounds-scale 0.0005": "",
    "score-requests --requests {score_requests} --models forest={model}": "",
    "score-forms --entries {form_entries} --models forest={model}": "",
    "score-catalogue --catalogue {movies} --models forest={model}": "",
    "explain --catalogue {movies} --model {model}": "",
    "stream-revenue --updates {film_updates} --catalogue {movies}": "summary",
    "stream-keywords --movies {movies}": "",
    "stream-scores --requests {score_requests} --models forest={model}": "",
    "stream-traffic --requests {score_requests}": "",
    "stream-forms --entries {form_entries}": "rejected",
    "stream-labels " + FEEDBACK_ARGS: "",
    "stream-errors --models forest={model} " + FEEDBACK_ARGS: "errors",
}


@pytest.mark.parametrize(
    "command", DISPLAY_COMMANDS, ids=lambda command: command.split()[0]
)
def test_display_commands_print_expected_column(paths, capsys, command):
    assert filmloom(command.format(**paths)) == 0
    assert DISPLAY_COMMANDS[command] in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", WRITE_COMMANDS, ids=lambda command: command.split()[0]
)
def test_write_commands_produce_non_empty_table(spark, paths, tmp_path, command):
    assert filmloom(command.format(**paths), "--output", str(tmp_path)) == 0
    assert open_table(spark, tmp_path / WRITE_COMMANDS[command]).count() > 0


def test_retrained_model_is_served_only_after_promotion(spark, paths, tmp_path, capsys):
    model_dir = shutil.copytree(paths["model"], tmp_path / "model")
    assert filmloom(f"promote --model {model_dir}") == 1
    assert (
        filmloom(
            f"retrain --raw {{raw_films}} --model {model_dir} {FEEDBACK_ARGS}".format(
                **paths
            )
        )
        == 0
    )
    assert "is_better" in capsys.readouterr().out
    previous_card = RatingModel.load(spark, model_dir).card
    assert filmloom(f"promote --model {model_dir}") == 0
    assert previous_card == RatingModel.load(spark, paths["model"]).card
    assert RatingModel.load(spark, model_dir).card.fit_films > previous_card.fit_films


def test_evaluate_and_retrain_reject_changed_source_data(
    paths, csv_folder, tmp_path, capsys
):
    raw_args = f"--raw {csv_folder} --raw-format csv --rename Site_Rating=rating"
    model_dir = tmp_path / "forest"
    assert filmloom(f"train {raw_args} --models forest={model_dir} --trees 1") == 0
    assert filmloom(f"evaluate {raw_args} --models forest={model_dir}") == 0
    header, *rows = (csv_folder / "films.csv").read_text().splitlines()
    (csv_folder / "more.csv").write_text(
        "\n".join([header, *(row.replace("Drama", "War") for row in rows[:5])])
    )
    for command in (
        f"evaluate {raw_args} --models forest={model_dir}",
        f"retrain {raw_args} --model {model_dir} {FEEDBACK_ARGS}",
    ):
        assert (
            filmloom(command.format(**paths)) == 1
            and "not those that" in capsys.readouterr().err
        )


def test_adopt_upsert_and_compact(spark, paths, tmp_path, capsys):
    steps = [
        "adopt --movies {movies}",
        "upsert --updates {film_updates}",
        "stream-upsert --updates {film_updates}",
    ]
    for command in (*steps, "compact"):
        assert filmloom(command.format(**paths), "--catalogue", str(tmp_path)) == 0
    assert len(capsys.readouterr().out.split()) == len(steps)
    assert (
        read_catalogue(spark, tmp_path).count()
        > read_catalogue(spark, paths["movies"]).count()
    )


def test_run_writes_plan_output(spark, odd_dir, tmp_path):
    assert (
        filmloom(f"run --plan gross_band_mix --data {odd_dir} --output {tmp_path}") == 0
    )
    assert open_table(spark, tmp_path).count() == 12
    assert (
        filmloom(
            f"run --plan train_boosted --rounds 2 --data {odd_dir} --output {tmp_path}"
        )
        == 0
    )
    assert open_table(spark, tmp_path).first().rounds == 2


def test_invalid_arguments_exit_with_error_message(spark, odd_dir, tmp_path, capsys):
    requests_path = table_path(odd_dir, "score_requests")
    updates_path = table_path(odd_dir, "film_updates")
    missing_dir = tmp_path / "absent"
    expected_errors = {
        f"score-requests --requests {requests_path} --models forest={missing_dir} --output {missing_dir}": "No saved model",
        f"report --catalogue {missing_dir} --stop-words {missing_dir} --output {missing_dir}": "Cannot read the table",
        f"load --csv {missing_dir} --output {missing_dir}": "Cannot read CSV files",
        f"upsert --updates {updates_path} --catalogue {missing_dir}": "No complete table",
        f"run --plan nonsense --data {odd_dir}": "There is no plan",
    }
    for command, message in expected_errors.items():
        assert filmloom(command) == 1 and message in capsys.readouterr().err
    assert not any(tmp_path.iterdir())
