"""Text cleaning, metrics and tokenization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.numeric import fill_null, sum_columns

# Sentiment lexicon.
POSITIVE_WORDS = ("amazing", "great", "excellent", "fantastic", "awesome", "best")
NEGATIVE_WORDS = ("bad", "terrible", "awful", "worst", "horrible", "disappointing")


def has_text(column: str) -> Column:
    return F.trim(column) != ""


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of the first match, or null if it is missing or empty."""
    return empty_as_null(F.regexp_extract(text, pattern, 1))


def word_count(text: Column) -> Column:
    """Count words separated by Unicode whitespace, including non-breaking spaces."""
    return F.regexp_count(text, F.lit(r"\P{IsWhite_Space}+"))


def lexicon_sentiment(lower_text: Column) -> Column:
    """Return the positive fraction of lexicon words found as substrings, or 0.5 if none match."""
    positive, negative = (
        sum_columns(lower_text.contains(word).cast("int") for word in words)
        for words in (POSITIVE_WORDS, NEGATIVE_WORDS)
    )
    return fill_null(F.try_divide(positive, positive + negative), 0.5)


def tokenize(text: Column, stop_words: Sequence[str]) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores; drop stop words."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}_]{2,}"), 0)
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def append_bigrams(words: Column) -> Column:
    """Append space-separated bigrams to an array of words."""
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.concat(words, F.array_compact(bigrams))
