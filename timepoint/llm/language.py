"""Language identification with a linear softmax classifier over mean hashed subword embeddings (Joulin et al., 2016)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from timepoint.llm.arrays import (
    blocks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from timepoint.llm.text import TokenizedTexts, annotate, code_points, text_or_empty
from timepoint.llm.training import SampleLimits, Weights, fit_on_sample

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_NUM_BUCKETS = 1 << 17
_PADDING_BUCKET = _NUM_BUCKETS
_PASSAGE_WORDS = (2, 64)
_THRESHOLD_RANGE = (0.5, 0.9)
# Tokenization and subword hashing use up to 100x the text size in memory.
_BYTES_AT_ONCE = 1 << 17
_INFERENCE_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. ``false_rejection`` is the fraction of correctly classified texts that may be rejected."""

    sample: SampleLimits = SampleLimits(rows=10_000, text_bytes=24 << 20)
    dimensions: int = 16
    steps: int = 30_000
    learning_rate: float = 0.1
    false_rejection: float = 0.001
    seed: int = 0


def train_language_model(
    docs: DataFrame, training: LanguageTrainingConfig = LanguageTrainingConfig()
) -> Weights:
    """Fit the model on a bounded sample of the rows that have a ``doc_id``, a ``lang`` and a letter in their text."""
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return fit_on_sample(
        texts, labels, training.sample, partial(_fit, training=training)
    )


def identify_language(docs: DataFrame, model: Weights) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag for low-confidence predictions.

    All three depend only on the full text. Ties go to the language that sorts first. Null texts and texts without
    letters are labelled ``und``, scored 0 and rejected, as is every text if the model is empty. Duplicate rows get
    identical results, empty input returns no rows, and existing columns with these names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(dict(model))
    output_schema = "lang_pred string, score double, rejected boolean"
    return annotate(
        docs,
        lambda: partial(_predict_languages, broadcast_model.value),
        output_schema,
        _INFERENCE_BATCH_BYTES,
    )


def drop_rejected(docs: DataFrame, model: Weights) -> DataFrame:
    """Keep rows with a confident language prediction, unchanged. Duplicate rows are all kept or all dropped."""
    packed = docs.select("text", struct("*").alias("row"))
    return identify_language(packed, model).filter(~col("rejected")).select("row.*")


def _predict_languages(model: Weights, texts: pa.Array) -> dict[str, np.ndarray]:
    language = np.full(len(texts), UNDETERMINED, object)
    score = np.zeros(len(texts))
    if model:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        probs = _softmax(
            _mean_embeddings(model["embeddings"], texts.filter(has_letter))
            @ model["output"]
        )
        language[has_letter], score[has_letter] = model["languages"][
            probs.argmax(axis=1)
        ], probs.max(axis=1)
    return {
        "lang_pred": language,
        "score": score,
        "rejected": score <= model.get("threshold", 0),
    }


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.normalised(texts, r"\pL\pM")


def _mean_embeddings(embeddings: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return the mean subword embedding of each text. ``embeddings`` has one row per dimension."""
    words = _tokenize_words(texts)
    word_totals = np.empty((len(embeddings) + 1, len(words.distinct)))
    for block in blocks(pc.binary_length(words.distinct).to_numpy(), _BYTES_AT_ONCE):
        word_totals[:, block] = _Subwords(words.distinct[block]).totals(embeddings)
    *sums, counts = (
        row_sums(totals[words.codes], words.offsets) for totals in word_totals
    )
    return np.stack(sums, axis=1) / np.maximum(counts, 1)[:, None]


class _Subwords:
    """Hashed character n-grams of words, with each word wrapped in the boundary markers < and >."""

    def __init__(self, words: pa.Array):
        characters, self.offsets = code_points(
            pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
        )
        self.lengths = np.diff(self.offsets)
        remaining_chars = np.repeat(self.offsets[1:], self.lengths) - np.arange(
            len(characters)
        )
        self.buckets = np.empty((_MAX_SUBWORD_LENGTH, len(characters)), np.int32)
        hashes = np.zeros(len(characters), np.uint64)
        for shift in range(_MAX_SUBWORD_LENGTH):
            hashes = mix64(hashes ^ np.roll(characters, -shift))
            self.buckets[shift] = np.where(
                remaining_chars > shift, hashes % _NUM_BUCKETS, _PADDING_BUCKET
            )
        self.buckets[0, self.offsets[:-1]] = self.buckets[0, self.offsets[1:] - 1] = (
            _PADDING_BUCKET
        )

    def shares(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct subword buckets of one passage and their relative frequencies."""
        passage_buckets = self.buckets[
            :, concat_ranges(self.offsets[codes], self.lengths[codes])
        ]
        buckets, counts = np.unique(
            passage_buckets[passage_buckets != _PADDING_BUCKET], return_counts=True
        )
        return buckets, (counts / counts.sum()).astype(np.float32)

    def totals(self, embeddings: np.ndarray) -> list[np.ndarray]:
        """Return per-word sums of subword embeddings for each dimension, followed by per-word subword counts."""

        def sum_by_word(subword_values: np.ndarray) -> np.ndarray:
            return row_sums(subword_values.sum(axis=0), self.offsets)

        buckets = self.buckets.astype(np.intp)
        return [
            *(sum_by_word(dimension.take(buckets)) for dimension in embeddings),
            sum_by_word(buckets != _PADDING_BUCKET),
        ]


def _fit(sample: pa.Table, training: LanguageTrainingConfig) -> Weights:
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
    if not sample.num_rows:
        return {}
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    is_calibration = sample["calibrates"].to_numpy()
    is_calibration = is_calibration & np.isin(labels, labels[~is_calibration])
    texts = [
        (
            words.distinct,
            words[text_idx].astype(np.min_scalar_type(len(words.distinct))),
        )
        for words in map(_tokenize_words, _iter_text_blocks(sample["text"]))
        for text_idx in range(len(words))
    ]
    rng = np.random.default_rng(training.seed)

    def sample_passage(text_idx: int) -> pa.Array:
        """Sample a passage of random length and offset, so the model learns both short and long texts."""
        vocabulary, codes = texts[text_idx]
        length = min(len(codes), round(np.exp(rng.uniform(*np.log(_PASSAGE_WORDS)))))
        return vocabulary.take(codes[rng.integers(len(codes) - length + 1) :][:length])

    embeddings = np.zeros((_NUM_BUCKETS + 1, training.dimensions), np.float32)
    output_weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, len(languages))
    ).astype(np.float32)
    train_indices = rng.choice(np.flatnonzero(~is_calibration), training.steps)
    for step, (buckets, frequencies) in enumerate(
        _iter_subword_frequencies(map(sample_passage, train_indices))
    ):
        hidden = frequencies @ embeddings[buckets]
        error = _softmax(hidden @ output_weights)
        error[labels[train_indices[step]]] -= 1
        error *= training.learning_rate * (1 - step / training.steps)
        # Scale the update so the mean embedding changes by the same amount regardless of the number of subwords.
        embeddings[buckets] -= np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(hidden / (1 + hidden @ hidden), error)

    embeddings_by_dim = np.ascontiguousarray(embeddings.T)
    threshold = _THRESHOLD_RANGE[0]
    if is_calibration.any():
        calibration_labels = labels[is_calibration]
        calibration_blocks = _iter_text_blocks(sample["text"].filter(is_calibration))
        text_embeddings = np.vstack(
            [_mean_embeddings(embeddings_by_dim, block) for block in calibration_blocks]
        )
        passages = map(sample_passage, np.flatnonzero(is_calibration))
        passage_embeddings = [
            frequencies @ embeddings[buckets]
            for buckets, frequencies in _iter_subword_frequencies(passages)
        ]
        output_weights = output_weights / _fit_temperature(
            np.vstack([text_embeddings, passage_embeddings]) @ output_weights,
            np.tile(calibration_labels, 2),
        )
        threshold = _rejection_threshold(
            _softmax(text_embeddings @ output_weights),
            calibration_labels,
            training.false_rejection,
        )
    return {
        "languages": languages,
        "embeddings": embeddings_by_dim,
        "output": output_weights,
        "threshold": np.float64(threshold),
    }


def _iter_text_blocks(texts: pa.ChunkedArray) -> Iterator[pa.Array]:
    for block in blocks(pc.binary_length(texts).to_numpy(), _BYTES_AT_ONCE):
        yield texts[block].combine_chunks()


def _iter_passage_blocks(passages: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
    block, n_bytes = [], 0
    for passage in passages:
        block.append(passage)
        n_bytes += passage.get_total_buffer_size()
        if n_bytes >= _BYTES_AT_ONCE:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


def _iter_subword_frequencies(
    passages: Iterator[pa.Array],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each passage's subword buckets and relative frequencies, hashing one block of passages at a time."""
    for block in _iter_passage_blocks(passages):
        offsets = lengths_to_offsets(np.array([len(passage) for passage in block]))
        words = TokenizedTexts.of_lists(
            pa.ListArray.from_arrays(offsets, pa.concat_arrays(block))
        )
        subwords = _Subwords(words.distinct)
        for passage_idx in range(len(words)):
            yield subwords.shares(words[passage_idx])


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the softmax temperature with the lowest log loss (Guo et al., 2017)."""
    return min(
        np.geomspace(0.25, 4, 33),
        key=lambda temperature: -np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-4
        ).sum(),
    )


def _rejection_threshold(
    probs: np.ndarray, labels: np.ndarray, false_rejection_rate: float
) -> float:
    """Return the conformal quantile of the scores of correct predictions, clipped to ``_THRESHOLD_RANGE``."""
    correct_scores = np.sort(probs.max(axis=1)[probs.argmax(axis=1) == labels])
    n_rejected = int(false_rejection_rate * (len(correct_scores) + 1))
    return float(
        np.clip(correct_scores[n_rejected - 1] if n_rejected else 0, *_THRESHOLD_RANGE)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
