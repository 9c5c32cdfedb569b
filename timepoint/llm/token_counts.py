"""Token counting with a unigram model (Kudo, 2018), using a trie to cache Viterbi scores.

The best segmentation of a prefix does not depend on what follows it. Each distinct pre-token is therefore inserted into
a trie whose nodes store the forward score of their prefix, and only the uncached suffix is scored. Each task keeps one
trie of bounded size, and no shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from timepoint.llm.arrays import row_sums
from timepoint.llm.text import TokenizedTexts, annotate

WORD_START = "▁"

# Costs are negative log probabilities stored as integer thousandths, so that sums can be compared exactly.
_COST_SCALE = 1000
_UNKNOWN_PENALTY = 10 * _COST_SCALE
_COUNT_BITS = 32


@dataclass(frozen=True)
class UnigramModel:
    """Per-piece costs. An out-of-vocabulary character counts as one token, or one per byte with ``byte_fallback``."""

    costs: Mapping[str, int]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, model_file: str | Path) -> UnigramModel:
        """Load a SentencePiece vocabulary. BPE scores are ranks, which are converted to probabilities by Zipf's law."""
        processor = SentencePieceProcessor(model_file=str(model_file))
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = range(processor.vocab_size())
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(scores, 1)
            }
        costs = {piece: round(-score * _COST_SCALE) for piece, score in scores.items()}
        return cls(costs, any(map(processor.is_byte, ids)))

    @property
    def unknown_cost(self) -> int:
        return max(self.costs.values(), default=0) + _UNKNOWN_PENALTY


def count_tokens(
    docs: DataFrame, model: UnigramModel, max_nodes: int = 600_000
) -> DataFrame:
    """Add ``n_pre_tokens`` (words split on ASCII whitespace) and ``n_tokens`` (tokens in their best segmentations).

    Texts are never truncated, and both counts are 0 for null, empty or blank texts. Pre-tokens are prefixed with
    ``WORD_START``, and ties go to the segmentation with the fewest tokens. The trie is cleared when it exceeds
    ``max_nodes``. Duplicate rows get identical results, empty input returns no rows, and existing columns with these
    names are overwritten.
    """
    costs = docs.sparkSession.sparkContext.broadcast(dict(model.costs))
    byte_fallback = model.byte_fallback
    return annotate(
        docs,
        lambda: partial(
            _count_batch_tokens,
            ScoredTrie(UnigramModel(costs.value, byte_fallback), max_nodes),
        ),
        "n_pre_tokens long, n_tokens long",
    )


def _count_batch_tokens(trie: ScoredTrie, texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts.between_spaces(texts)
    counts = np.fromiter(
        map(trie.count, words.distinct.to_numpy(zero_copy_only=False)), np.int64
    )
    return {
        "n_pre_tokens": words.lengths,
        "n_tokens": row_sums(counts[words.codes], words.offsets),
    }


class ScoredTrie:
    """A trie of pre-tokens. Each forward score packs a prefix's minimum cost (high bits) and token count (low bits)."""

    def __init__(self, model: UnigramModel, max_nodes: int):
        self._max_nodes = max_nodes
        self._byte_fallback = model.byte_fallback
        self._unknown = model.unknown_cost << _COUNT_BITS
        # Index every suffix of each piece, so that the search for longer pieces can stop at the first lookup miss.
        self._steps = {
            piece[start:]: None
            for piece in model.costs
            for start in range(1, len(piece))
        }
        self._steps.update(
            (piece, cost << _COUNT_BITS | 1) for piece, cost in model.costs.items()
        )
        self._clear()

    def __len__(self) -> int:
        """Return the number of scored prefixes."""
        return len(self._children)

    def count(self, pre_token: str) -> int:
        return self._terminal_counts.get(pre_token) or self._insert(pre_token)

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._forward = [0]
        self._terminal_counts: dict[str, int] = {}

    def _insert(self, pre_token: str) -> int:
        if len(self._forward) > self._max_nodes:
            self._clear()
        children = self._children
        forward_scores = self._forward
        word = WORD_START + pre_token
        node, prefix_scores = 0, [0]
        for character in word:
            node = children.setdefault(node << 21 | ord(character), len(forward_scores))
            if node == len(forward_scores):
                forward_scores.append(self._best_ending(word, prefix_scores))
            prefix_scores.append(forward_scores[node])
        self._terminal_counts[pre_token] = count = prefix_scores[-1] % (
            1 << _COUNT_BITS
        )
        return count

    def _best_ending(self, word: str, prefix_scores: list[int]) -> int:
        """Compute the forward score of the next prefix of ``word``, given the scores of all shorter prefixes."""
        end = len(prefix_scores)
        piece_scores = self._steps
        last_char = word[end - 1]
        best_score = prefix_scores[-1] + (
            piece_scores.get(last_char)
            or self._unknown + (len(last_char.encode()) if self._byte_fallback else 1)
        )
        for start in range(end - 2, -1, -1):
            piece_score = piece_scores.get(word[start:end], 0)
            if piece_score == 0:
                break
            if (
                piece_score is not None
                and prefix_scores[start] + piece_score < best_score
            ):
                best_score = prefix_scores[start] + piece_score
        return best_score
