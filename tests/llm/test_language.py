import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, desc

from tests.llm.corpora import SCHEMA, collect_by_doc_id, make_documents, generate_text
from tests.support import assert_same_rows
from timepoint.llm import language, queries
from timepoint.llm.language import (
    LanguageTrainingConfig,
    drop_rejected,
    identify_language,
    train_language_model,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu"),
    "bb": ("ств", "ож", "ни", "ер"),
    "cc": ("sch", "ung", "ei", "pf"),
}
FAST_TRAINING_CONFIG = LanguageTrainingConfig(steps=3000)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_text(i, 40, SYLLABLES[lang]), lang, "s")
        for i, lang in enumerate([*SYLLABLES] * 50)
    ]
    invalid_rows = [
        (200, None, "dd", None),
        (201, "123", "ee", None),
        (202, "kalo", None, None),
        (None, "kalo", "ff", None),
    ]
    return spark.createDataFrame([*rows, *rows[:5], *invalid_rows], SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, FAST_TRAINING_CONFIG)


def generate_diverse_texts(n_texts):
    """Generate 3.5 kB texts in two synthetic languages. Half of the words rarely repeat."""
    labels = ["aa", "bb"] * (n_texts // 2)
    alphabets = {"aa": string.ascii_lowercase[:20], "bb": string.ascii_lowercase[6:]}
    texts = [
        generate_text(seed, 1000, alphabets[label]) for seed, label in enumerate(labels)
    ]
    return pa.table(
        {"text": texts, "label": labels, "calibrates": np.arange(n_texts) % 5 == 0}
    )


def measure_peak_memory(func, *args):
    """Return the peak Python and NumPy memory usage of ``func(*args)``, in bytes."""
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_training_skips_rows_without_id_language_or_letters(model):
    assert list(model["languages"]) == ["aa", "bb", "cc"]


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.orderBy(desc("doc_id")).repartition(5), FAST_TRAINING_CONFIG
    )
    assert all(np.array_equal(retrained_model[name], model[name]) for name in model)


def test_peak_training_memory_grows_less_than_sample_size():
    small_sample = generate_diverse_texts(400)
    large_sample = generate_diverse_texts(1600)
    memory_growth = measure_peak_memory(
        language._fit, large_sample, FAST_TRAINING_CONFIG
    ) - measure_peak_memory(language._fit, small_sample, FAST_TRAINING_CONFIG)
    assert memory_growth < large_sample.nbytes - small_sample.nbytes


def test_chunked_and_unchunked_training_produce_same_weights(monkeypatch):
    sample, models = generate_diverse_texts(40), []
    for chunk_bytes in (1000, 1 << 30):
        monkeypatch.setattr(language, "_BYTES_AT_ONCE", chunk_bytes)
        models.append(language._fit(sample, FAST_TRAINING_CONFIG))
    chunked, unchunked = models
    assert unchunked and all(
        np.array_equal(chunked[name], unchunked[name]) for name in unchunked
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 2_000, SYLLABLES['aa'])} {generate_text(2, 40_000, SYLLABLES['cc'])}"
    assert (
        identify_language(make_documents(spark, [text]), model).first().lang_pred
        == "cc"
    )


def test_texts_without_letters_are_undetermined(odd_docs, model):
    for row in identify_language(odd_docs, model).collect():
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)


def test_rejects_unknown_scripts_and_keeps_short_texts_in_known_languages(spark, model):
    known_texts = [
        generate_text(900, 4, syllables).upper() for syllables in SYLLABLES.values()
    ]
    docs = make_documents(
        spark, [*known_texts, "漢字のテキストです", "αβγδ εζηθ ικλμ", None]
    )
    assert_same_rows(drop_rejected(docs, model), docs.filter("doc_id < 3"))


def test_model_trained_on_empty_input_rejects_all_documents(spark, labelled):
    predictions = collect_by_doc_id(
        identify_language(
            make_documents(spark, ["kalo"]), train_language_model(labelled.limit(0))
        )
    )
    assert (predictions[0].lang_pred, predictions[0].rejected) == ("und", True)


def test_held_out_accuracy_and_calibration(spark, sample, sample_docs):
    held_out_df = (
        queries.languages(spark, sample).filter("held_out").join(sample_docs, "doc_id")
    )
    is_correct = col("lang_pred") == col("lang")
    is_rejected = col("rejected")
    accuracy, confidence, rejection_rate = held_out_df.agg(
        *map(avg, (is_correct.cast("int"), "score", is_rejected.cast("int")))
    ).first()
    assert (
        accuracy > 0.98 and abs(confidence - accuracy) < 0.02 and rejection_rate < 0.01
    )
