"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a grid of cutoffs from lenient to strict, indexed by a step shared by all rules. An
exact binomial test on a labelled holdout set certifies the steps at which a stratum's false
rejection rate stays within a given limit. All logic is implemented as DataFrame expressions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.corpus import WORD_PATTERN, materialize_to_storage, words
from earshot.operators.joins import lookup

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
CUTOFF_STEPS = 40


@dataclass(frozen=True)
class QualityRule:
    """A cutoff on ``part / whole``: an upper bound if ``strict < lenient``, else a lower bound."""

    name: str
    part: str
    whole: str
    lenient: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        return self.lenient + (self.strict - self.lenient) * step / CUTOFF_STEPS

    def first_failing_step(self) -> Column:
        """Return the first step at which a document fails, or ``CUTOFF_STEPS`` + 1 if none."""
        ratio = F.try_divide(self.part, self.whole)
        last_passed = F.floor(
            (ratio - self.lenient) / (self.strict - self.lenient) * CUTOFF_STEPS
        )
        return F.greatest(F.lit(0), F.least(F.lit(CUTOFF_STEPS), last_passed) + 1)


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.4, 0.05),
    QualityRule("capitals", "n_capitals", "word_chars", 0.5, 0.15),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.6, 0.25),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.6, 0.2),
    QualityRule("long_words", "word_chars", "n_words", 15.0, 9.0),
    QualityRule("short_words", "word_chars", "n_words", 1.5, 3.0),
)


def compute_text_signals(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute the counts used by the quality rules over each full text, without a shuffle.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by 5-grams that occur more than once in the text. Null text is treated as
    empty. ``base_failed`` flags texts with fewer than ten words or more than 20% repeated words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))

    tokenized = docs.select(
        "doc_id",
        F.col(stratum_col).cast("string").alias("stratum"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        count_chars("[#*$%&|<>]").alias("n_symbols"),
        count_chars(r"\p{Lu}").alias("n_capitals"),
        count_chars(r"[^\p{L}\s\p{M}]").alias("n_non_letters"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_capitals": F.col("n_capitals"),
        "n_non_letters": F.col("n_non_letters"),
    }
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        _with_repeat_count(tokenized)
        .select(
            "doc_id",
            "stratum",
            *(n.cast("long").alias(name) for name, n in counts.items()),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
    )


def _with_repeat_count(tokenized: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` in worst-case O(n log n) time per text.

    Sorting makes duplicate n-grams adjacent. All n-grams are first sorted cheaply as packed longs,
    with the hash in the high 32 bits and the position in the low 32; only those with a duplicate
    hash are then sorted as strings. Trailing n-grams are each truncated to a different length, so
    they never match another n-gram.
    """

    def pack_ngram(word: Column, position: Column) -> Column:
        next_words = (
            F.get("words", position + offset) for offset in range(1, REPEAT_WINDOW)
        )
        return F.shiftleft(F.hash(word, *next_words).cast("long"), 32) + position

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        text = F.concat_ws(" ", F.slice("words", position + 1, REPEAT_WINDOW))
        return F.struct(text.alias("text"), position.alias("at"))

    def find_duplicates(sorted_col: str, key) -> Column:
        def matches_adjacent(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_col, i + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_col, matches_adjacent)

    def count_newly_covered(start: Column, i: Column) -> Column:
        return F.least(F.lit(REPEAT_WINDOW), start - F.get("starts", i - 1))

    candidates = find_duplicates("numbers", lambda packed: F.shiftright(packed, 32))
    repeat_count = F.aggregate(
        F.transform("starts", count_newly_covered), F.lit(0), lambda acc, x: acc + x
    )
    return (
        tokenized.withColumn("numbers", F.sort_array(F.transform("words", pack_ngram)))
        .withColumn("suspects", F.sort_array(F.transform(candidates, unpack_ngram)))
        .withColumn(
            "starts",
            F.sort_array(find_duplicates("suspects", lambda ngram: ngram.text).at),
        )
        .withColumn("n_repeat_words", repeat_count)
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact P(X <= ``successes``), summing in log space to avoid underflow."""

    def make_state(term: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"))

    def add_term(acc: Column, i: Column) -> Column:
        term = acc.term + F.log((trials - i + 1) / i) + math.log(rate / (1 - rate))
        abs_diff = F.abs(term - acc.total)
        return make_state(term, F.greatest(term, acc.total) + F.log1p(F.exp(-abs_diff)))

    log_p0 = trials * math.log1p(-rate)
    log_cdf = F.aggregate(
        F.sequence(F.lit(1), successes), make_state(log_p0, log_p0), add_term
    ).total
    return F.exp(F.when(successes > 0, log_cdf).otherwise(log_p0))


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    rules: tuple[QualityRule, ...] = QUALITY_RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the best certified step and its cutoffs for each stratum that has one.

    With probability ``confidence``, simultaneously across these strata, the combined rules reject
    at most ``max_false_rejection`` of the good documents that pass the base rules. A step is
    certified if its exact (Clopper-Pearson) upper bound is within that rate or, equivalently, if
    its binomial p-value is small enough. The significance level is Bonferroni-corrected across
    strata. Steps reject nested sets, so they form a fixed testing sequence and need no further
    correction.

    The certified step with the fewest holdout errors is selected, with ties going to the most
    lenient. Null labels are ignored. A duplicate id counts once, as good if any of its labels is.
    """
    valid_labels = labels.filter(F.col("quality").isNotNull()).select(
        "doc_id", "quality"
    )
    fails_at = F.array_min(F.array(*(rule.first_failing_step() for rule in rules)))
    holdout = (
        signals.filter(~F.col("base_failed"))
        .select("doc_id", "stratum", fails_at.alias("fails_at"))
        .join(
            valid_labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("good")),
            "doc_id",
        )
        .distinct()
    )
    histograms = materialize_to_storage(
        holdout.groupBy("stratum", "fails_at", "good")
        .agg(F.count("*").alias("n"))
        .groupBy("stratum")
        .agg(F.collect_list(F.struct("fails_at", "good", "n")).alias("bins")),
        "holdout",
    )
    alpha = (1 - confidence) / max(histograms.count(), 1)

    def count_docs(predicate) -> Column:
        return F.aggregate(
            F.filter("bins", predicate).n, F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    step = F.col("step")
    n_good = F.col("n_good")
    good_rejected = F.col("good_rejected")
    step_stats = (
        histograms.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(CUTOFF_STEPS)))
        )
        .withColumn("n_good", count_docs(lambda b: b.good))
        .withColumn(
            "good_rejected", count_docs(lambda b: b.good & (b.fails_at <= step))
        )
        .withColumn("bad_kept", count_docs(lambda b: ~b.good & (b.fails_at > step)))
        .filter(good_rejected < max_false_rejection * n_good)
        .withColumn("p_value", binomial_cdf(good_rejected, n_good, max_false_rejection))
    )
    metrics = F.struct("step", "n_good", "good_rejected", "bad_kept", "p_value")
    return (
        step_stats.filter(F.col("p_value") <= alpha)
        .groupBy("stratum")
        .agg(
            F.min_by(metrics, F.struct(good_rejected + F.col("bad_kept"), step)).alias(
                "best"
            )
        )
        .select("stratum", "best.*")
        .withColumn(
            "cutoffs", F.struct(*(rule.cutoff(step).alias(rule.name) for rule in rules))
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: tuple[QualityRule, ...] = QUALITY_RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the signals, stratum step, ``failed_rules`` and ``kept`` for each row of ``docs``.

    A document is kept if it passes the base rules and every certified cutoff; a value equal to a
    cutoff passes. Null is treated as its own stratum. A stratum with too few labels to certify any
    step has a null step, and only the base rules apply to it. Null and empty texts fail the base
    rules. Duplicate rows get identical results, and other columns are ignored.
    """
    signals = materialize_to_storage(compute_text_signals(docs, stratum_col), "signals")
    cutoffs = calibrate_cutoffs(signals, labels, rules, max_false_rejection, confidence)
    steps = materialize_to_storage(cutoffs.select("stratum", "step"), "steps")
    failed = (
        F.when(rule.first_failing_step() <= F.col("step"), rule.name) for rule in rules
    )
    return (
        lookup(signals, steps, ["stratum"], nulls_match=True, spread_by=["doc_id"])
        .withColumn("failed_rules", F.array_compact(F.array(*failed)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
