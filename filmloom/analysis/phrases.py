"""Word-cloud term extraction with plural normalisation and collocation detection.

Bigrams are scored with the log-likelihood ratio from Dunning, "Accurate Methods for the Statistics of Surprise and
Coincidence" (1993).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.analysis.overviews import MAX_CLOUD_TERMS, cloud_weights
from filmloom.analysis.stop_words import StopWords
from filmloom.functions.text import words
from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.sources.workspace import pin

MIN_PHRASE_SCORE = 30.0


def compute_word_cloud_terms(
    films: DataFrame,
    stop_words: StopWords,
    k: int = MAX_CLOUD_TERMS,
    min_score: float = MIN_PHRASE_SCORE,
) -> DataFrame:
    """Return the ``k`` most frequent unigrams and collocations per main genre, with their weights.

    Stop words and numbers are excluded. A term ending in a single 's' is merged with its singular if both occur in
    the genre. A bigram is a collocation if it occurs more often than expected by chance and scores above
    ``min_score``; its occurrences are then subtracted from both unigram counts.
    """
    terms_df = pin(_merge_plurals(_count_terms(films, stop_words)))
    is_bigram = F.col("term").contains(" ")
    unigrams_df = terms_df.filter(~is_bigram)
    collocations_df = _score_bigrams(terms_df.filter(is_bigram), unigrams_df).filter(
        F.col("score") > min_score
    )
    adjustments_df = collocations_df.selectExpr(
        "main_genre",
        "stack(3, term, occurrences, first, -occurrences, second, -occurrences) AS (term, occurrences)",
    )
    totals_df = (
        unigrams_df.unionByName(adjustments_df)
        .groupBy("main_genre", "term")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    weighted_df = cloud_weights(totals_df.filter(F.col("occurrences") > 0), k, "term")
    return weighted_df.select(
        "main_genre", "term", is_bigram.alias("is_phrase"), "occurrences", "weight"
    )


def _count_terms(films: DataFrame, stop_words: StopWords) -> DataFrame:
    """Count overview unigrams and bigrams in one pass, encoding a unigram as a bigram with an empty second word."""
    next_word = F.get("words", F.col("position") + 1)
    ngrams_df = (
        films.select("main_genre", words("overview").alias("words"))
        .select(
            "main_genre",
            "words",
            F.posexplode_outer("words").alias("position", "first"),
        )
        .select(
            "main_genre",
            "first",
            F.explode(F.array(F.lit(""), next_word)).alias("second"),
        )
    )
    for column in ("first", "second"):
        ngrams_df = stop_words.drop_rows(ngrams_df, column).filter(
            ~F.col(column).rlike(r"\A\p{N}++\z")
        )
    term = F.rtrim(F.concat_ws(" ", "first", "second"))
    return ngrams_df.groupBy("main_genre", term.alias("term")).agg(
        F.count("*").alias("occurrences")
    )


def _singularise(term: Column) -> Column:
    return F.regexp_replace(term, r"(?<=[^s ])s\z", "")


def _merge_plurals(terms_df: DataFrame) -> DataFrame:
    """Merge plural and singular counts. The singular sorts first, so ``min`` selects it when both forms occur."""
    grouped = terms_df.groupBy(
        "main_genre", _singularise(F.col("term")).alias("singular")
    )
    return grouped.agg(
        F.min("term").alias("term"), F.sum("occurrences").alias("occurrences")
    ).drop("singular")


def _score_bigrams(bigrams_df: DataFrame, unigrams_df: DataFrame) -> DataFrame:
    """Add each bigram's plural-normalised ``first`` and ``second`` words and its log-likelihood ``score``."""
    vocabulary_df = unigrams_df.select(
        "main_genre", _singularise(F.col("term")).alias("key"), "term", "occurrences"
    )
    vocabulary = Lookup.of_stored(vocabulary_df)
    genre_totals = Lookup.of(
        unigrams_df.groupBy("main_genre").agg(F.sum("occurrences").alias("words"))
    )
    for word_col, word_index in (("first", 1), ("second", -1)):
        word_lookup = Lookup(
            vocabulary.rows.toDF("main_genre", "key", word_col, f"{word_col}_count"),
            vocabulary.size,
        )
        keyed_df = bigrams_df.withColumn(
            "key", _singularise(F.substring_index("term", " ", word_index))
        )
        bigrams_df = join_lookup(
            keyed_df, word_lookup, ["main_genre", "key"], "inner"
        ).drop("key")
    count_cols = [
        F.col(name).cast("double")
        for name in ("occurrences", "first_count", "second_count", "words")
    ]
    return join_lookup(bigrams_df, genre_totals, ["main_genre"], "inner").withColumn(
        "score", _log_likelihood_ratio(*count_cols)
    )


def _log_likelihood_ratio(
    n_bigram: Column, n_first: Column, n_second: Column, n_total: Column
) -> Column:
    """Return the log-likelihood ratio of a bigram's 2x2 contingency table, or zero without positive association."""
    cells = [
        (n_bigram, n_first * n_second),
        (n_first - n_bigram, n_first * (n_total - n_second)),
        (n_second - n_bigram, (n_total - n_first) * n_second),
        (
            n_total - n_first - n_second + n_bigram,
            (n_total - n_first) * (n_total - n_second),
        ),
    ]
    terms = [
        F.zeroifnull(
            observed * F.log(F.try_divide(observed * n_total, marginal_product))
        )
        for observed, marginal_product in cells
    ]
    return F.when(n_bigram * n_total > n_first * n_second, 2 * sum(terms)).otherwise(
        0.0
    )
