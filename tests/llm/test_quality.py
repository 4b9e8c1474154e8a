import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmloom.llm.quality import (
    COUNT_COLUMNS,
    QualityPolicy,
    binomial_upper_bound,
    calibrate_cutoffs,
    apply_quality_rules,
)
from filmloom.llm.tables import load_corpus_table
from filmloom.sources.tables import literal_table
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import index_by_key, get_physical_plan, records


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, quality int")


def reference_counts(text):
    tokens = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n", "é\t"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        prose(rng, 100_000),
        "again " * 100_000,
    ]
    docs_df = add_conflicting_columns(
        documents(
            spark, [*enumerate(texts), (None, "x"), (3, "word")], lang=lambda _: None
        )
    )
    result_df = apply_quality_rules(
        docs_df,
        calibrate_cutoffs(
            docs_df, make_labels_df(spark, [(None, 1), (1, None), (2, 0), (2, 1)])
        ),
    )
    rows = records(result_df)
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            row["text"]
        )
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert row["kept"] != row["base_failed"]
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"extra"}
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 1), (0, 300), (3, 100), (40, 1000)]
)
def test_binomial_tail_at_upper_bound_equals_significance_level(
    spark, failures, trials
):
    [rate] = (
        spark.range(1)
        .select(binomial_upper_bound(F.lit(failures), F.lit(trials), 0.01))
        .first()
    )
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert 0.00999 < tail <= 0.01


def test_calibrates_cutoffs_per_stratum_only_with_enough_labels(shuffling_spark):
    rng = random.Random(2)
    strata = {"prose": (120, " "), "code": (120, "$ "), "scarce": (70, " ")}
    rows = [
        (
            stratum,
            quality,
            (separator if quality else "*** " if stratum == "code" else "$ ").join(
                words(rng, 80)
            ),
        )
        for stratum, (n_positive, separator) in strata.items()
        for quality in [1] * n_positive + [0] * 10
    ]
    docs_df = documents(
        shuffling_spark,
        [(i, row[2]) for i, row in enumerate(rows)],
        lang=lambda i: rows[i][0],
    )
    labels_df = make_labels_df(
        shuffling_spark, [(i, row[1]) for i, row in enumerate(rows)]
    )
    cutoffs_df = calibrate_cutoffs(docs_df, labels_df)
    cutoffs_by_stratum = index_by_key(cutoffs_df, "stratum")
    assert set(cutoffs_by_stratum) == {"prose", "code"}
    assert (
        cutoffs_by_stratum["prose"]["cutoffs"]["symbols"]
        < cutoffs_by_stratum["code"]["cutoffs"]["symbols"]
    )
    assert cutoffs_by_stratum["prose"]["risk_bound"] == pytest.approx(
        1 - (0.05 / 3) ** (1 / 120)
    )
    results_by_doc = index_by_key(apply_quality_rules(docs_df, cutoffs_df), "doc_id")
    assert [results_by_doc[i]["kept"] for i in range(len(rows))] == [
        quality == 1 or name == "scarce" for name, quality, _ in rows
    ]
    # Seventy positive labels are enough when only one stratum is tested.
    assert calibrate_cutoffs(docs_df.where("lang = 'scarce'"), labels_df).count() == 1


def test_calibration_ignores_duplicate_texts(spark):
    text = prose(random.Random(3), 80)
    docs_df = documents(spark, [(doc_id, text) for doc_id in range(200)])
    assert calibrate_cutoffs(
        docs_df, make_labels_df(spark, [(doc_id, 1) for doc_id in range(200)])
    ).isEmpty()


def test_risk_bound_holds_on_holdout_labels(spark, data_dir):
    docs_df, labels_df = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    policy = QualityPolicy(stratum="everything")
    docs_df = docs_df.withColumn("everything", F.lit(1))
    result_df = apply_quality_rules(
        docs_df,
        calibrate_cutoffs(docs_df, labels_df.where("doc_id % 2 = 0"), policy),
        policy,
    )
    holdout_df = result_df.where("NOT base_failed").join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        holdout_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.2


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert apply_quality_rules(
        docs_df, calibrate_cutoffs(docs_df, make_labels_df(spark, []))
    ).isEmpty()
