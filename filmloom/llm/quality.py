"""Quality rules whose cutoffs are chosen under a guarantee, with SQL functions alone.

The rules tighten together along a fixed ladder of levels. In each stratum, labelled good documents give an exact
binomial (Clopper-Pearson) upper bound on the share of good documents that a level rejects, and only levels whose
bound is within the limit may be used. The chance of error is divided among the strata (Bonferroni). Levels cost
none of it: each rejects all that the one before does, so they are tested in a fixed sequence.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.llm.columns import (
    WORD,
    bind_once,
    fingerprint,
    text_or_empty,
    prefix_scan,
    with_computed_columns,
)
from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.sources.workspace import pin

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BISECTION_STEPS = 30


@dataclass(frozen=True)
class QualityRule:
    """A limit on ``count`` / ``per`` that moves in equal ratios from ``lenient`` to ``strict``.

    It is an upper limit if it falls and a lower limit if it rises.
    """

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, level: Column, levels: int) -> Column:
        """The limit at a level from 1 to ``levels``; null at level 0, where the rule is off."""
        steps = [
            (self.strict / self.lenient) ** (step / max(levels - 1, 1))
            for step in range(levels)
        ]
        return F.get(F.lit([self.lenient * step for step in steps]), level - 1)

    def fails(self, level: Column, levels: int) -> Column:
        """Whether a measured document breaks the rule at that level."""
        value = F.try_divide(self.count, self.per)
        cutoff = self.cutoff(level, levels)
        return F.coalesce(
            value > cutoff if self.strict < self.lenient else value < cutoff,
            F.lit(False),
        )


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", 0.3, 0.01),
    QualityRule("capitals", "n_capitals", "word_chars", 0.9, 0.25),
    QualityRule("letterless_words", "n_letterless_words", "n_words", 0.8, 0.2),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.95, 0.6),
    QualityRule("long_words", "word_chars", "n_words", 30.0, 10.0),
    QualityRule("short_words", "word_chars", "n_words", 1.5, 3.0),
)


@dataclass(frozen=True)
class QualityPolicy:
    """With probability ``confidence``, the rules reject at most ``max_false_rejection`` of the good documents in
    every ``stratum`` at once, provided that the labelled ones were drawn at random.

    Before that, two base rules reject documents with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of their words in repeated three-word windows. The guarantee is for those that pass them.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: tuple[QualityRule, ...] = QUALITY_RULES
    levels: int = 16
    min_words: int = 50
    max_repeat_percent: int = 50


def calibrate_cutoffs(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """A row for each stratum in which a level can be certified, from ``labels`` (doc_id, quality 1 or 0).

    Of the certified levels it takes the one that rejects the most bad documents beyond good ones, and on a tie the
    most lenient. Columns: ``stratum``, ``level``, ``cutoffs`` by rule, ``n_good``, ``good_rejected``,
    ``bad_rejected`` and ``risk_bound``. A null stratum counts as the empty one. Labels that are null or contradict
    each other are ignored, and copies of a text count once, since they are no independent evidence.
    """
    agreed = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    verdicts = Lookup.of(
        agreed.filter("quality = highest").selectExpr(
            "doc_id", "boolean(quality) AS is_good"
        )
    )
    texts = documents.select(
        "doc_id",
        text_or_empty(policy.stratum).alias("stratum"),
        text_or_empty("text").alias("text"),
    )
    holdout = _with_quality_counts(
        join_lookup(texts, verdicts, ["doc_id"], "inner"), policy
    ).filter(~F.col("base_failed"))

    ladder = F.sequence(F.lit(1), F.lit(policy.levels))
    passed = F.size(
        F.filter(ladder, lambda level: F.size(_list_violated_rules(level, policy)) == 0)
    )
    evidence = holdout.select(
        "stratum", fingerprint("text"), "is_good", passed.alias("levels_passed")
    ).distinct()
    cells = (
        evidence.groupBy("stratum", "is_good", "levels_passed")
        .count()
        .withColumn("level", F.explode(ladder))
    )
    outcomes = pin(
        cells.groupBy("stratum", "level").agg(
            F.expr("sum(if(is_good, count, 0)) AS n_good"),
            F.expr(
                "sum(if(is_good AND level > levels_passed, count, 0)) AS good_rejected"
            ),
            F.expr(
                "sum(if(NOT is_good AND level > levels_passed, count, 0)) AS bad_rejected"
            ),
        )
    )

    error = (1 - policy.confidence) / max(
        outcomes.filter("level = 1 AND n_good > 0").count(), 1
    )
    hopeful = outcomes.filter(
        F.col("good_rejected") < policy.max_false_rejection * F.col("n_good")
    )
    bounded = with_computed_columns(
        hopeful,
        risk_bound=binomial_upper_bound(F.col("good_rejected"), F.col("n_good"), error),
    )
    certified = bounded.filter(F.col("risk_bound") <= policy.max_false_rejection)
    by_merit = Window.partitionBy("stratum").orderBy(
        F.col("good_rejected") - F.col("bad_rejected"), "level"
    )
    chosen = (
        certified.withColumn("place", F.row_number().over(by_merit))
        .filter("place = 1")
        .drop("place")
    )
    cutoffs = [
        rule.cutoff(F.col("level"), policy.levels).alias(rule.name)
        for rule in policy.rules
    ]
    return chosen.withColumn("cutoffs", F.struct(*cutoffs))


def apply_quality_rules(
    documents: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Every row with its counts, ``base_failed``, ``broken_rules``, ``kept`` and its stratum's ``risk_bound``.

    These replace columns of the same names. ``cutoffs`` come from :func:`choose_cutoffs` with the same policy; in a
    stratum without any, only the base rules apply. Each row is judged by its own whole text, whatever its id, in one
    pass. A null text has no words and fails the base rules.
    """
    rows = documents.select(
        F.struct("*").alias("row"),
        text_or_empty(policy.stratum).alias("stratum"),
        text_or_empty("text").alias("text"),
    )
    levels = Lookup.of(cutoffs.select("stratum", "level", "risk_bound"))
    judged = _with_quality_counts(join_lookup(rows, levels, ["stratum"]), policy)
    judged = judged.withColumn(
        "broken_rules", _list_violated_rules(F.coalesce("level", F.lit(0)), policy)
    )
    judged = judged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )
    row = F.col("row")
    for name in (*COUNT_COLUMNS, "base_failed", "broken_rules", "kept", "risk_bound"):
        row = row.withField(name, F.col(name))
    return judged.select(row.alias("row")).select("row.*")


def binomial_upper_bound(failures: Column, trials: Column, error: float) -> Column:
    """The rate at which so few ``failures``, which must be fewer than ``trials``, have probability ``error``."""
    counts = F.sequence(F.lit(0).cast("long"), failures)
    steps = F.transform(
        counts,
        lambda count: F.coalesce(
            F.log(F.try_divide(trials - count + 1, count)), F.lit(0.0)
        ),
    )

    def bisected(log_binomials: Column) -> Column:
        def halved(high: Column, step: Column) -> Column:
            rate = high - F.pow(0.5, step)
            terms = F.transform(
                log_binomials,
                lambda c, k: F.exp(c + k * F.log(rate) + (trials - k) * F.log1p(-rate)),
            )
            tail = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
            return F.when(tail <= error, rate).otherwise(high)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), F.lit(1.0), halved
        )

    return bind_once(prefix_scan(steps, add), bisected)


def _list_violated_rules(level: Column, policy: QualityPolicy) -> Column:
    return F.array_compact(
        F.array(
            *[
                F.when(rule.fails(level, policy.levels), rule.name)
                for rule in policy.rules
            ]
        )
    )


def _with_quality_counts(texts: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Add the counts that the rules use, and ``base_failed``."""
    text, words = F.col("text"), F.col("words")
    split = with_computed_columns(
        texts,
        words=F.regexp_extract_all(text, F.lit(WORD), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(
            F.size(words) > 3, _count_words_in_repeated_trigrams(words)
        ).otherwise(0),
    }
    measured = with_computed_columns(
        split, **{name: count.cast("long") for name, count in counts.items()}
    )
    too_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < policy.min_words) | too_repetitive
    return measured.withColumn("base_failed", failed).drop("words", "lines")


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Sorting brings equal three-word windows together, so those that equal a neighbour are the repeated ones."""

    def window(at: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", words[at], words[at + 1], words[at + 2]).alias("text"),
            at.alias("at"),
        )

    def covered(windows: Column) -> Column:
        def with_previous(own: Column, rank: Column) -> Column:
            previous = F.get(windows, rank - 1)
            places = [
                start + step
                for start in (own["at"], previous["at"])
                for step in range(3)
            ]
            return F.when(own["text"] == previous["text"], F.array(*places))

        return F.size(
            F.array_distinct(
                F.flatten(F.array_compact(F.transform(windows, with_previous)))
            )
        )

    return bind_once(
        F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)),
        covered,
    )
