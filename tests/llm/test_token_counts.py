import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents
from timepoint.llm import queries
from timepoint.llm.token_counts import (
    WORD_START,
    ScoredTrie,
    UnigramModel,
    count_tokens,
)


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(queries.vocabulary_path(queries.PIECES_FILE))


def enumerate_segmentations(model, word):
    """Return the cost and token count of every possible segmentation of a word."""
    if not word:
        return [(0, 0)]
    prefixes = [
        (len(piece), cost, 1)
        for piece, cost in model.costs.items()
        if word.startswith(piece)
    ]
    if word[0] not in model.costs:
        prefixes.append(
            (1, model.unknown_cost, len(word[0].encode()) if model.byte_fallback else 1)
        )
    return [
        (cost + c, count + n)
        for end, cost, count in prefixes
        for c, n in enumerate_segmentations(model, word[end:])
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.dictionaries(
        st.text(f"ab{WORD_START}", min_size=1, max_size=4),
        st.integers(0, 4),
        max_size=12,
    ),
    st.lists(st.text("abé", min_size=1, max_size=7), max_size=12),
    st.booleans(),
    st.sampled_from([3, 1000]),
)
def test_counts_match_lowest_cost_segmentation(costs, words, byte_fallback, max_nodes):
    model = UnigramModel(costs, byte_fallback)
    trie = ScoredTrie(model, max_nodes)
    assert list(map(trie.count, words)) == [
        min(enumerate_segmentations(model, WORD_START + word))[1] for word in words
    ]


def test_shared_prefix_is_scored_once(model):
    trie = ScoredTrie(model, 100)
    for word in ("token", "tokens", "tokenise", "to", "token"):
        trie.count(word)
    assert len(trie) == len(f"{WORD_START}token") + len("s") + len("ise")


def test_counts_tokens_in_edge_case_texts(spark):
    model = UnigramModel(
        {f"{WORD_START}again": 1, WORD_START: 5, "xx": 2}, byte_fallback=True
    )
    results = collect_by_doc_id(
        count_tokens(make_documents(spark, EDGE_CASE_TEXTS), model, max_nodes=10)
    )
    counts = [
        (results[n].n_pre_tokens, results[n].n_tokens)
        for n in range(len(EDGE_CASE_TEXTS))
    ]
    assert counts[:5] == [(0, 0), (0, 0), (0, 0), (1, 4), (2, 10)]
    assert counts[-4:] == [
        (3, 3 + 21 + 8 + 4),
        (3, 3 + 18),
        (1, 35_001),
        (60_000, 60_000),
    ]


def test_token_counts_match_reference_viterbi(spark, sample, sample_texts, model):
    pieces = [(piece, -float(cost * 1000 + 1)) for piece, cost in model.costs.items()]
    fallback_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    viterbi = Unigram(
        [*((piece, -1e9) for piece in fallback_pieces), *pieces],
        unk_id=0,
        byte_fallback=True,
    )
    results = collect_by_doc_id(queries.token_counts(spark, sample))
    expected = [
        sum(len(viterbi.tokenize(WORD_START + word)) for word in text.split())
        for text in sample_texts
    ]
    assert [results[n].n_tokens for n in range(len(sample_texts))] == expected
