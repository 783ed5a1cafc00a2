"""Language identification with a linear softmax classifier on averaged hashed subword embeddings.

The model is trained by stochastic gradient descent on a bounded sample and calibrated on a held-out
split of that sample. The rejection threshold is then tuned on all labelled texts not used for
training. Texts are scored in full, without a shuffle.
"""

from dataclasses import dataclass, replace
from typing import Self
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import offsets, concat_ranges, segment_sums
from earshot.llm.batches import map_texts
from earshot.llm.corpus import hash_bucket

UNDETERMINED = "und"
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 18
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Sample only a few words per example so that training and calibration cover short texts.
EXAMPLE_WORD_COUNTS = (1, 2, 4, 8, 16)
BATCH_SIZE = 32
CALIBRATION_FOLDS = 5

# Lower bound for the rejection threshold, which is tuned in whole percentage points.
MIN_PERCENT = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, training and rejection threshold settings.

    The sample has at most ``max_documents`` texts, balanced across languages, each limited to
    ``max_chars`` characters from a deterministic offset. The rejection threshold limits the error
    rate on accepted texts to ``max_error``, unless that would reject more than ``max_loss`` of the
    correctly classified documents. Scores below 0.5 are always rejected.
    """

    max_documents: int = 4000
    max_chars: int = 1000
    dimensions: int = 16
    steps_per_language: int = 300
    learning_rate: float = 1.0
    max_error: float = 0.01
    max_loss: float = 0.002
    seed: int = 0


class _Subwords:
    """Texts encoded as word IDs, with hashed subwords for each distinct word.

    A subword is an n-gram of one to four lowercase letters or word boundaries. Any non-letter
    character counts as a boundary.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        self.words = encoded.indices.to_numpy().astype(np.intp)
        self.text_bounds = offsets(pc.list_value_length(tokens).to_numpy())

        padded = pc.binary_join_element_wise("", encoded.dictionary, "", " ")
        self._code_bounds = offsets(pc.utf8_length(padded).to_numpy())
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
            0
        ].as_py()
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lowercase_map = np.zeros(codes.max(initial=0) + 1, np.uint32)
        self.alphabet = set()
        for code in np.flatnonzero(np.bincount(codes)):
            if category(chr(code))[0] in "LM":
                lowercase_map[code] = ord(chr(code).lower()[0])
            if chr(code).isalpha():
                self.alphabet.add(int(lowercase_map[code]))
        self._codes = lowercase_map[codes]
        self.buckets, self.word_bounds = self._hashed()

    def _hashed(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self._codes)
        padded = np.pad(self._codes, (0, MAX_SUBWORD_LENGTH))
        buckets = np.empty((size, MAX_SUBWORD_LENGTH), np.uint32)
        valid = np.empty((size, MAX_SUBWORD_LENGTH), bool)
        hashes = np.ones(size, np.uint32)
        within_word = True
        counts = np.zeros(size, np.int32)
        for offset in range(MAX_SUBWORD_LENGTH):
            codes = padded[offset : offset + size]
            hashes = ((hashes ^ hashes >> 15) + codes) * HASH_MULTIPLIER
            buckets[:, offset] = hashes >> (32 - BUCKET_BITS)
            # A subword must contain a letter and may have word boundaries only at its ends.
            is_subword = (self._codes | codes) > 0 if offset < 2 else within_word
            within_word = within_word & (codes > 0) if offset else True
            valid[:, offset] = is_subword
            counts += is_subword
        return buckets[valid].astype(np.intp), offsets(
            segment_sums(counts, self._code_bounds)
        )

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values[self.words], self.text_bounds)

    def counts(self) -> np.ndarray:
        return self.per_text(np.diff(self.word_bounds))

    def totals(self, table: np.ndarray) -> np.ndarray:
        """Sum the columns of ``table`` indexed by each text's subword hash buckets."""
        word_sums = (segment_sums(row[self.buckets], self.word_bounds) for row in table)
        return np.column_stack([self.per_text(values) for values in word_sums])

    def letters_in(self, alphabet: set[int]) -> np.ndarray:
        in_alphabet = np.isin(
            self._codes, np.fromiter(alphabet, np.uint32), kind="table"
        )
        return self.per_text(
            segment_sums(in_alphabet.astype(np.int64), self._code_bounds)
        )

    def examples(
        self, text_indices: np.ndarray, n_words: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample ``n_words`` words per text; return their subword buckets and per-text counts."""
        starts = self.text_bounds[text_indices, None]
        ends = self.text_bounds[text_indices + 1, None]
        word_ids = self.words[rng.integers(starts, ends, (len(text_indices), n_words))]
        counts = self.word_bounds[word_ids + 1] - self.word_bounds[word_ids]
        return self.buckets[
            concat_ranges(self.word_bounds[word_ids.ravel()], counts.ravel())
        ], counts.sum(1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose size is bounded by buckets and dimensions (16 MB by default)."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    alphabet: set[int]
    temperature: float = 1.0
    # Pseudocount of neutral subwords, added to smooth the noisy averages of short texts.
    damping: float = 0.0
    threshold: float = 0.0

    def identify(self, text: Column) -> Column:
        """Score each full text and return a struct of ``lang_pred``, ``score`` and ``rejected``."""
        return map_texts(text, self.predict, PREDICTION_TYPE)

    def predict(self, texts: pa.Array) -> pa.Array:
        subwords = _Subwords(texts)
        logits = subwords.totals(self.embeddings.T) @ self.weights
        probs = self.probabilities(logits, subwords.counts())

        n_letters = subwords.letters_in(subwords.alphabet)
        scores = (
            probs.max(axis=1)
            * subwords.letters_in(self.alphabet)
            / np.maximum(n_letters, 1)
        )
        predicted_langs = pa.array(self.languages).take(probs.argmax(axis=1))
        rejected = (n_letters == 0) | (scores < self.threshold)
        columns = [
            pc.if_else(n_letters > 0, predicted_langs, UNDETERMINED),
            scores,
            rejected,
        ]
        return pa.StructArray.from_arrays(columns, fields=list(PREDICTION_TYPE))

    def probabilities(
        self, summed_logits: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        scale = self.temperature * np.maximum(counts + self.damping, 1.0)
        return _softmax(summed_logits / scale[:, None])

    def narrowed(self) -> Self:
        """Return an equivalent model optimized for inference.

        The model is linear, so with fewer languages than dimensions it can sum precomputed logits
        instead of embeddings.
        """
        table, weights = self.embeddings, self.weights
        if len(self.languages) < len(weights):
            table = table @ weights
            weights = np.eye(len(self.languages))
        return replace(self, embeddings=np.asfortranarray(table), weights=weights)


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    If no rows remain, the model always predicts ``und`` and rejects only texts with no letters.
    """
    keyed_df = _with_sampling_keys(labelled_df, config)
    sample = _collect_training_sample(keyed_df, config)
    languages = sorted(set(sample["lang"].to_pylist())) or [UNDETERMINED]
    rng = np.random.default_rng(config.seed)
    model = LanguageModel(
        languages,
        np.zeros((1 << BUCKET_BITS, config.dimensions), np.float32),
        rng.normal(0, 1, (config.dimensions, len(languages))).astype(np.float32),
        set(),
    )
    if not sample.num_rows:
        return model

    subwords = _Subwords(sample["text"].combine_chunks())
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    holdout_mask = sample["is_held_back"].to_numpy()
    # If all of a language's texts were held out, use them for training instead.
    holdout_mask = holdout_mask & np.isin(labels, labels[~holdout_mask])

    _run_sgd(model, subwords, labels, np.flatnonzero(~holdout_mask), config, rng)
    model = replace(model.narrowed(), alphabet=subwords.alphabet)
    if holdout_mask.any():
        model = _calibrate(model, subwords, labels, np.flatnonzero(holdout_mask), rng)
    validation_df = keyed_df.filter(F.col("is_held_back") | (F.col("turn") >= 1))
    return replace(
        model, threshold=_select_rejection_threshold(model, validation_df, config)
    )


def _with_sampling_keys(labelled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Add seeded sampling keys to the labelled rows, independent of partitioning.

    Rows with ``turn`` below 1 are eligible for sampling, with roughly equal counts per language.
    """
    df = labelled_df.select(
        "doc_id", F.col("lang").cast("string"), F.col("text").cast("string")
    )
    df = df.dropna(subset="lang")
    lang_counts = df.groupBy("lang").count().limit(config.max_documents + 1).collect()
    if len(lang_counts) > config.max_documents:
        raise ValueError("there are more languages than max_documents")
    rates = [
        F.lit(x)
        for lang, n in lang_counts
        for x in (lang, config.max_documents / len(lang_counts) / n)
    ]
    rate = F.create_map(*rates)[F.col("lang")] if lang_counts else F.lit(1.0)
    doc_hash = hash_bucket(["doc_id", F.lit(config.seed)], 1 << 52)
    return df.withColumns(
        {
            "turn": doc_hash / float(1 << 52) / rate,
            "is_held_back": doc_hash % CALIBRATION_FOLDS == 0,
        }
    )


def _collect_training_sample(keyed_df: DataFrame, config: TrainingConfig) -> pa.Table:
    max_start = F.greatest(F.length("text") - config.max_chars, F.lit(0)) + 1
    excerpt = F.substr(
        "text", 1 + hash_bucket(["text"], max_start), F.lit(config.max_chars)
    )
    return (
        keyed_df.filter(F.col("turn") < 1)
        .withColumn("text", F.make_valid_utf8(excerpt))
        .filter(F.col("text").rlike(r"\p{L}"))
        .groupBy("lang", "text")
        .agg(F.min("turn").alias("turn"), F.min("is_held_back").alias("is_held_back"))
        .orderBy("turn", "lang", "text")
        .limit(config.max_documents)
        .toArrow()
    )


def _run_sgd(
    model: LanguageModel,
    subwords: _Subwords,
    labels: np.ndarray,
    train_indices: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy in place with mini-batch SGD and linear learning rate decay."""
    n_steps = config.steps_per_language * len(model.languages)
    flat_embeddings = model.embeddings.reshape(-1)
    for step in range(n_steps):
        batch = rng.choice(train_indices, BATCH_SIZE)
        buckets, counts = subwords.examples(
            batch, EXAMPLE_WORD_COUNTS[step % len(EXAMPLE_WORD_COUNTS)], rng
        )
        sizes = np.maximum(counts, 1).astype(np.float32)[:, None]
        mean_embeddings = (
            segment_sums(model.embeddings[buckets], offsets(counts)) / sizes
        )
        logit_grads = _softmax(mean_embeddings @ model.weights)
        logit_grads[np.arange(len(batch)), labels[batch]] -= 1
        logit_grads *= config.learning_rate * (1 - step / n_steps)

        updates = np.repeat(logit_grads @ model.weights.T / sizes, counts, axis=0)
        flat_indices = buckets[:, None] * config.dimensions + np.arange(
            config.dimensions
        )
        np.subtract.at(flat_embeddings, flat_indices.ravel(), updates.ravel())
        model.weights[:] -= mean_embeddings.T @ logit_grads / len(batch)


def _calibrate(
    model: LanguageModel,
    subwords: _Subwords,
    labels: np.ndarray,
    holdout_indices: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    """Tune temperature and damping by log loss on held-out texts and short samples of them."""
    bucket_logits = model.embeddings @ model.weights
    logits, counts = [subwords.totals(bucket_logits.T)[holdout_indices]], [
        subwords.counts()[holdout_indices]
    ]
    for n_words in EXAMPLE_WORD_COUNTS:
        buckets, sizes = subwords.examples(holdout_indices, n_words, rng)
        logits.append(segment_sums(bucket_logits[buckets], offsets(sizes)))
        counts.append(sizes)
    targets = np.tile(labels[holdout_indices], len(logits))
    logits, counts = np.concatenate(logits), np.concatenate(counts)

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, counts)[
            np.arange(len(targets)), targets
        ]
        return -np.log(probs + 1e-6).mean()

    grid = [
        (2 ** (t / 4), damping)
        for t in range(-12, 13)
        for damping in (0, 2, 5, 10, 20, 40)
    ]
    return min(
        (replace(model, temperature=t, damping=d) for t, d in grid), key=log_loss
    )


def _select_rejection_threshold(
    model: LanguageModel, validation_df: DataFrame, config: TrainingConfig
) -> float:
    """Return the lowest threshold that satisfies ``max_error``, subject to ``max_loss``."""
    predictions_df = validation_df.select(
        "lang", model.identify(F.col("text")).alias("found")
    )
    score_pct = F.when(
        F.col("found.lang_pred") != UNDETERMINED, F.floor(F.col("found.score") * 100)
    )
    score_counts = (
        predictions_df.groupBy(score_pct, F.col("found.lang_pred") == F.col("lang"))
        .count()
        .collect()
    )
    incorrect, correct = histogram = np.zeros((2, 101))
    for score, is_correct, count in (row for row in score_counts if row[0] is not None):
        histogram[int(is_correct), score] = count

    for cutoff in range(MIN_PERCENT, 100):
        meets_precision = (
            incorrect[cutoff:].sum() <= config.max_error * histogram[:, cutoff:].sum()
        )
        if (
            meets_precision
            or correct[: cutoff + 1].sum() > config.max_loss * correct.sum()
        ):
            break
    return cutoff / 100


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row of ``docs_df``.

    Predictions depend only on the text. The score is the calibrated probability of the top language
    times the fraction of letters in the model's alphabet, so unknown scripts score near 0. Ties go
    to the language that sorts first. Null texts and texts with no letters are labelled ``und``,
    scored 0 and rejected. Duplicate rows get identical results, and other columns are ignored.
    """
    predictions_df = docs_df.select(
        "doc_id", model.identify(F.col("text")).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")
