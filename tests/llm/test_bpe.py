import hashlib
import random
import re
import struct

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents
from tests.support import assert_same_rows
from timepoint.llm import queries
from timepoint.llm.bpe import WordBpe

# Fragments whose boundaries a naive split would handle differently from the tokenizer.
EDGE_CASE_FRAGMENTS = [
    *"aeZÉßÿİΣक़7½'.,!)#<|> \n\t\r\x0b\x1c\x85\xa0 ̸́‍🙂漢",
    *("'s", "'LL", "the", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"),
]


@pytest.fixture(scope="module")
def bpe():
    return WordBpe.from_file(queries.vocabulary_path(queries.WORD_BPE_FILE))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(queries.vocabulary_path(queries.WORD_BPE_FILE)))


def round_trip(tokenizer, text):
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(token_ids)}I", *token_ids), tokenizer.decode(
        token_ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("frequent_words", [0, 40, 500_000])
def test_matches_reference_tokenizer_for_any_broadcast_size(
    spark, many_tasks, bpe, tokenizer, frequent_words
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30)) for _ in range(500)),
    ]
    rows = [
        *enumerate(texts),
        (20, texts[20]),
        (20, texts[21]),
        (None, texts[22]),
        (None, texts[23]),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = [(doc_id, *round_trip(tokenizer, text)) for doc_id, text in rows]
    assert_same_rows(
        bpe.decode(bpe.encode(docs, frequent_words)).drop("n_tokens"), expected
    )
    for write_ids in (False, True):
        assert_same_rows(
            bpe.round_trip(docs, frequent_words, write_ids).drop("n_tokens"), expected
        )


def test_decoding_materialized_ids_uses_one_broadcast_join_and_one_python_operator(
    spark, bpe, capsys
):
    bpe.round_trip(make_documents(spark, ["to be, or not"]), write_ids=True).explain()
    plan = capsys.readouterr().out
    assert re.findall("MapInArrow|ArrowEvalPython|BroadcastHashJoin", plan) == [
        "MapInArrow",
        "BroadcastHashJoin",
    ]


def test_word_table_has_one_row_per_distinct_word(spark, bpe):
    words_df = bpe.word_table(
        make_documents(spark, ["to be, or not", "to be.\nto", None])
    )
    assert_same_rows(
        words_df.drop("ids"),
        [("to", 3), ("be", 2), (",", 1), (".", 1), ("or", 1), ("not", 1)],
    )


def test_decoding_skips_null_and_unknown_ids(spark, bpe):
    rows = [(1, [0, None, 99_999, -1, 49_407], 7), (2, [], 7), (3, None, 7)]
    encoded_df = spark.createDataFrame(
        rows, "id long, token_ids array<int>, decoded int"
    )
    assert_same_rows(bpe.decode(encoded_df), [(1, "! <|endoftext|>"), (2, ""), (3, "")])


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordBpe.from_file(queries.vocabulary_path("byte_bpe_50k.json"))


def test_query_matches_reference_tokenizer(spark, sample, sample_texts, tokenizer):
    rows_by_id = collect_by_doc_id(queries.bpe_round_trip(spark, sample))
    for doc_id, text in enumerate(sample_texts):
        token_bytes, decoded = round_trip(tokenizer, text)
        digests = (
            hashlib.sha256(value).hexdigest()
            for value in (token_bytes, decoded.encode())
        )
        assert tuple(rows_by_id[doc_id]) == (doc_id, len(token_bytes) // 4, *digests)
