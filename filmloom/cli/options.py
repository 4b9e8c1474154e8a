"""CLI option definitions, as keyword arguments for ``argparse``."""

from __future__ import annotations

import argparse

from filmloom.models.settings import MODEL_NAMES


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number of at least 1, not {text!r}"
        )
    return int(text)


def _count(help_text: str) -> dict:
    return {
        "type": _parse_positive_int,
        "metavar": "N",
        "help": f"{help_text} (default: %(default)s)",
    }


OPTIONS: dict[str, dict] = {
    "csv": {"help": "folder of delivered CSV files"},
    "raw": {"help": "raw film records"},
    "raw_format": {
        "choices": ("parquet", "csv"),
        "help": "format of the raw records (default: %(default)s)",
    },
    "rename": {
        "type": _parse_key_value,
        "nargs": "+",
        "metavar": "HEADER=FIELD",
        "help": "other CSV names of film fields",
    },
    "movies": {"help": "Parquet table or feed of typed films with ids"},
    "catalogue": {"help": "folder of the stored catalogue"},
    "updates": {"help": "Parquet table or feed of film updates"},
    "requests": {"help": "Parquet table or feed of JSON scoring requests"},
    "entries": {"help": "Parquet table or feed of form entries"},
    "reports": {"help": "Parquet table or feed of reported ratings"},
    "stop_words": {
        "help": "Parquet table with the column 'word' (default: Spark's English stop words)"
    },
    "output": {"help": "folder to write to; created if absent"},
    "data": {"help": "data folder with the tables as <name>.parquet"},
    "plan": {
        "help": "name of a function in filmloom.plans, such as top_recommendations"
    },
    "film": {"help": "one film as a JSON object"},
    "model": {"help": "folder of one saved model"},
    "models": {
        "type": _parse_key_value,
        "nargs": "+",
        "metavar": "NAME=FOLDER",
        "help": f"model folders by name; the names that can be trained are {', '.join(MODEL_NAMES)}",
    },
    "as_of_year": _count("year from which ages are counted"),
    "trees": _count("trees of the forest"),
    "depth": _count("depth of the forest's trees"),
    "rounds": _count("trees of the boosted model"),
    "broad_trials": _count("trials of the search's first phase"),
    "narrow_trials": _count("trials of the search's second phase"),
    "rounds_scale": {
        "type": float,
        "help": "factor on the numbers of trees searched (default: %(default)s)",
    },
    "interval": {
        "help": "keep running with this trigger, such as '30 seconds'; by default stop when caught up"
    },
    "files_per_batch": _count("most files in one batch"),
}
