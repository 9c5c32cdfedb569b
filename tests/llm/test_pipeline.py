from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import SCHEMA, replace_random_words, generate_text
from tests.llm.test_bpe import round_trip
from tests.support import assert_same_rows
from timepoint.llm import queries
from timepoint.llm.tables import materialize_and_free_shuffles

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ren"),
    "cc": ("sch", "ung", "ei", "pf", "au"),
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang, f"s{n % 3}")
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    low_quality = [
        (100, None, "aa", None),
        (101, "", None, "s0"),
        (102, "1 2 3", "cc", "s1"),
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1].replace(" ", "\n "), None, None),
        (None, *clean[2][1:]),
    ]
    near_duplicates = [
        (300, replace_random_words(clean[3][1], 1, 1), "cc", "s0"),
        (301, clean[4][1].upper(), "aa", "s0"),
    ]
    docs = spark.createDataFrame(
        [*clean, *low_quality, *duplicates, *near_duplicates], SCHEMA
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize_and_free_shuffles(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())
    for actual, expected in zip(
        stage_outputs,
        [[*clean, *duplicates, *near_duplicates], [*clean, *near_duplicates], clean],
    ):
        assert_same_rows(actual, expected)
    # The first source is capped at 40 of the 90 samples. The others split 50 at 1:2, with ties going to the earlier source.
    assert Counter(row.source for row in stage_outputs[3]) == {
        "s0": 40,
        "s1": 17,
        "s2": 33,
    }

    tokenizer = Tokenizer.from_file(str(queries.vocabulary_path(queries.WORD_BPE_FILE)))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_bytes")
    assert_same_rows(
        tokens,
        [(row.doc_id, round_trip(tokenizer, row.text)[0]) for row in stage_outputs[3]],
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
