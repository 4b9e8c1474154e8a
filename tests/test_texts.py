"""Test word cloud phrase extraction and large stop word lists using synthetic overviews."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from filmloom.analysis import overviews
from filmloom.analysis.phrases import compute_word_cloud_terms
from filmloom.analysis.stop_words import StopWords
from filmloom.plans import overviews_sql
from filmloom.plans.inputs import read_films_with_overview
from filmloom.plans.overviews import word_cloud_phrases
from filmloom.sources.tables import literal_table, read_table
from tests.support import assert_same_rows, records, run_sql


def stem(term: str) -> str:
    return (
        term[:-1]
        if len(term) > 1 and term[-1] == "s" and term[-2] not in "s "
        else term
    )


def merge_plurals(counts: Counter) -> tuple[Counter, dict]:
    """Return the counts with plurals merged, and the canonical spelling of each stem."""
    spellings = {stem(term): term for term in sorted(counts, reverse=True)}
    merged = Counter()
    for term, count in counts.items():
        merged[spellings[stem(term)]] += count
    return merged, spellings


def likelihood_ratio(
    bigram_count: int, first_count: int, second_count: int, total: int
) -> float:
    """Compute Dunning's log-likelihood ratio in its binomial form."""

    def log_likelihood(successes, trials, prob):
        return sum(
            n * math.log(p)
            for n, p in ((successes, prob), (trials - successes, 1 - prob))
            if n > 0
        )

    samples = [
        (bigram_count, first_count),
        (second_count - bigram_count, total - first_count),
    ]
    return 2 * sum(
        log_likelihood(k, n, k / n) - log_likelihood(k, n, second_count / total)
        for k, n in samples
    )


def reference_word_cloud(
    texts: list[str], stop_words: set[str]
) -> list[tuple[str, int]]:
    unigrams, bigrams = Counter(), Counter()
    for text in texts:
        tokens = [
            None if word in stop_words or word.isnumeric() else word
            for word in re.findall(r"\w+", text.lower())
        ]
        unigrams.update(filter(None, tokens))
        bigrams.update(
            f"{first} {second}"
            for first, second in pairwise(tokens)
            if first and second
        )
    unigrams, spellings = merge_plurals(unigrams)
    term_counts = unigrams.copy()
    total = unigrams.total()
    for bigram, count in merge_plurals(bigrams)[0].items():
        first, second = (spellings[stem(word)] for word in bigram.split())
        marginal_counts = unigrams[first], unigrams[second]
        if (
            count * total > math.prod(marginal_counts)
            and likelihood_ratio(count, *marginal_counts, total) > 30
        ):
            term_counts[bigram] += count
            term_counts[first] -= count
            term_counts[second] -= count
    return sorted((+term_counts).items(), key=lambda entry: (-entry[1], entry[0]))[:75]


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "data_dir"), ("shuffling_spark", "odd_dir")]
)
def test_word_cloud_phrases_match_reference(request, session, tables):
    input_dir = request.getfixturevalue(tables)
    stop_words = {row["word"] for row in records(run_sql(input_dir, "FROM stop_words"))}
    texts_by_genre = defaultdict(list)
    for row in records(
        run_sql(
            input_dir, "FROM movies WHERE length(overview) > 10 AND genre IS NOT NULL"
        )
    ):
        texts_by_genre[row["genre"].split(",")[0]].append(row["overview"])
    expected = [
        {
            "main_genre": genre,
            "term": term,
            "is_phrase": " " in term,
            "occurrences": count,
            "weight": count / terms[0][1],
        }
        for genre in run_sql(input_dir, overviews_sql.GENRE_OVERVIEW_STATS)[
            "main_genre"
        ].to_pylist()
        for terms in [reference_word_cloud(texts_by_genre[genre], stop_words)]
        for term, count in terms
    ]
    assert any(row["is_phrase"] for row in expected)
    assert_same_rows(
        word_cloud_phrases(request.getfixturevalue(session), input_dir), expected
    )


def test_bigrams_do_not_span_stop_words_or_films(spark):
    texts = ["night porter"] * 20 + [
        "night porters",
        "night",
        "cat of dog 1999",
        "cats",
        "boss",
        "bos",
    ]
    texts += ["red of sea"] * 30
    films_df = literal_table(
        spark, [("Drama", text) for text in texts], "main_genre string, overview string"
    )
    terms_df = compute_word_cloud_terms(
        films_df, StopWords(literal_table(spark, [("of",)], "word string"))
    )
    expected = {
        "night porter": 21,
        "night": 1,
        "cat": 2,
        "dog": 1,
        "boss": 1,
        "bos": 1,
        "red": 30,
        "sea": 30,
    }
    assert dict(terms_df.select("term", "occurrences").collect()) == expected


def test_large_stop_word_list_falls_back_to_join(spark, odd_dir):
    df = read_films_with_overview(spark, odd_dir)
    stop_words = StopWords(read_table(spark, odd_dir, "stop_words"), max_inline_words=2)
    assert_same_rows(
        overviews.extract_film_keywords(df, stop_words),
        run_sql(odd_dir, overviews_sql.OVERVIEW_KEYWORDS),
    )
    assert_same_rows(
        overviews.count_keyword_usage(df, stop_words),
        run_sql(odd_dir, overviews_sql.KEYWORD_USAGE),
    )
