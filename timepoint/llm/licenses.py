"""Detect license notices and texts using the Dice coefficient over word bigrams.

A notice is usually a small part of a document, so templates are compared with passages: runs of whole sentences or
lines. For bags of ``a`` and ``b`` bigrams the coefficient is at most ``2 * min(a, b) / (a + b)``. This bound caps the
passage length and prunes most documents, and most templates for each passage, before any comparison.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from timepoint.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from timepoint.llm.text import TokenizedTexts, annotate

# Matches a sentence or line, excluding surrounding whitespace.
_SEGMENT_PATTERN = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.MULTILINE)
# Spelling variants treated as equivalent in license text.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
}
_OUTPUT_SCHEMA = "license string, dice double, licenses array<struct<license: string, start: long, end: long, dice: double>>"


def load_standard_templates() -> dict[str, list[str]]:
    """Load the standard notices of common licenses and the full text of short ones, keyed by SPDX identifier.

    Each license has one file, with variants separated by ``---`` lines.
    """
    template_dir = files(__package__) / "license_templates"
    return {
        path.name.removesuffix(".txt"): path.read_text(encoding="utf-8").split(
            "\n---\n"
        )
        for path in sorted(template_dir.iterdir(), key=lambda path: path.name)
    }


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add ``licenses`` (non-overlapping matches in text order) and the best match's ``license`` and ``dice``.

    The full text is searched, ignoring case, punctuation and line breaks. ``start`` and the exclusive ``end`` are
    zero-based code point offsets. Among overlapping matches, the one whose shared bigrams most outweigh its differences
    is kept; ties go to the earlier passage, then to the name that sorts first. Null, empty and unmatched texts get a
    null ``license`` and a ``dice`` of 0. Duplicate rows get identical results, empty input returns no rows, and
    existing columns with these names are overwritten.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    broadcast_templates = docs.sparkSession.sparkContext.broadcast(
        dict(load_standard_templates() if templates is None else templates)
    )
    return annotate(
        docs,
        lambda: partial(
            _match_licenses, LicenseMatcher(broadcast_templates.value, min_dice)
        ),
        _OUTPUT_SCHEMA,
    )


@dataclass(frozen=True)
class _Template:
    license: str
    bigrams: Counter
    size: int


class LicenseMatcher:
    """Match texts against license templates sorted by size.

    A bigram's id is derived from its two word ids, or is -1 if no template contains it.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]], min_dice: float):
        variants = [(name, text) for name, texts in templates.items() for text in texts]
        words = TokenizedTexts.normalised(
            pa.array([text for _, text in variants], pa.string())
        )
        self._vocabulary = pc.unique(
            pa.concat_arrays(
                [
                    pa.array([*_CANONICAL_SPELLINGS, *_CANONICAL_SPELLINGS.values()]),
                    words.distinct,
                ]
            )
        )
        canonical_words = [
            _CANONICAL_SPELLINGS.get(word, word)
            for word in self._vocabulary.to_pylist()
        ]
        self._word_numbers = np.append(
            pc.index_in(pa.array(canonical_words), self._vocabulary).to_numpy(), -1
        )

        bigram_ids = self._word_pairs(words)
        self._known = np.unique(bigram_ids[bigram_ids >= 0])
        bags = (
            Counter(bigram_ids[start + 1 : end].tolist())
            for start, end in zip(words.offsets, words.offsets[1:])
        )
        nonempty_templates = (
            _Template(name, bag, bag.total())
            for (name, _), bag in zip(variants, bags)
            if bag
        )
        self._templates = sorted(nonempty_templates, key=lambda template: template.size)
        self._holds = np.array(
            [
                np.isin(self._known, list(template.bigrams))
                for template in self._templates
            ]
        ).T
        self._min_dice = min_dice
        # Lower bound on a bag's size, and so on the shared bigram count, as a fraction of the other bag's size.
        self._least_share = min_dice / (2 - min_dice) - 1e-9
        self._least_shared = np.array(
            [
                math.ceil(template.size * self._least_share)
                for template in self._templates
            ]
        )

    def candidates(self, texts: pa.Array) -> Iterator[tuple[int, list[_Template]]]:
        """Yield the index and candidate templates of each text with enough bigram overlap for a possible match."""
        words = TokenizedTexts.normalised(texts)
        bigrams = self._bigrams(words)
        bigram_indices = np.searchsorted(self._known, bigrams[bigrams >= 0])
        offsets = lengths_to_offsets(bigrams >= 0)[words.offsets]
        for text_idx in np.flatnonzero(np.diff(offsets)):
            has_min_overlap = (
                self._holds[
                    bigram_indices[offsets[text_idx] : offsets[text_idx + 1]]
                ].sum(axis=0)
                >= self._least_shared
            )
            if has_min_overlap.any():
                yield text_idx, [
                    self._templates[template_idx]
                    for template_idx in np.flatnonzero(has_min_overlap)
                ]

    def matches(
        self, text: str, templates: list[_Template]
    ) -> list[tuple[str, int, int, float]]:
        """Return non-overlapping matches as ``(license, start, end, dice)`` tuples, best first."""
        spans = [match.span() for match in _SEGMENT_PATTERN.finditer(text)]
        words = TokenizedTexts.normalised(
            pa.array([text[start:end] for start, end in spans], pa.string())
        )
        is_covered = np.zeros(len(spans), bool)
        selected = []
        for _, first, name, last, dice in sorted(
            self._similar_passages(words, templates)
        ):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                selected.append((name, spans[first][0], spans[last][1], dice))
        return selected

    def _similar_passages(
        self, segments: TokenizedTexts, templates: list[_Template]
    ) -> Iterator[tuple]:
        merged_segments = replace(segments, offsets=segments.offsets[[0, -1]])
        bigrams = self._bigrams(merged_segments).tolist()
        offsets = segments.offsets.tolist()
        sizes = [template.size for template in templates]
        for first in range(len(segments)):
            start, bag = offsets[first] + 1, Counter()
            if max(bigrams[start : offsets[first + 1] + 1], default=-1) < 0:
                continue
            for last in range(first, len(segments)):
                size = offsets[last + 1] - start
                if size * self._least_share > sizes[-1]:
                    break
                new_bigrams = [
                    bigram
                    for bigram in bigrams[max(start, offsets[last]) : offsets[last + 1]]
                    if bigram >= 0
                ]
                if not new_bigrams:
                    continue
                bag.update(new_bigrams)
                min_size = size * self._least_share
                max_size = size / self._least_share
                for template in templates[
                    bisect_left(sizes, min_size) : bisect_right(sizes, max_size)
                ]:
                    twice_overlap = 2 * (bag & template.bigrams).total()
                    total_size = size + template.size
                    if twice_overlap / total_size >= self._min_dice:
                        yield total_size - 1.5 * twice_overlap, first, template.license, last, twice_overlap / total_size

    def _word_pairs(self, words: TokenizedTexts) -> np.ndarray:
        """Return the id of the bigram ending at each word."""
        vocab_indices = (
            pc.index_in(words.distinct, self._vocabulary).fill_null(-1).to_numpy()
        )
        word_ids = self._word_numbers[vocab_indices][words.codes]
        prev_ids = np.where(
            np.diff(offsets_to_row_indices(words.offsets), prepend=-1) == 0,
            np.roll(word_ids, 1),
            -1,
        )
        return np.where(
            (prev_ids >= 0) & (word_ids >= 0),
            prev_ids * len(self._vocabulary) + word_ids,
            -1,
        )

    def _bigrams(self, words: TokenizedTexts) -> np.ndarray:
        bigram_ids = self._word_pairs(words)
        valid_indices = np.flatnonzero(bigram_ids >= 0)
        bigram_ids[valid_indices[~np.isin(bigram_ids[valid_indices], self._known)]] = -1
        return bigram_ids


def _match_licenses(matcher: LicenseMatcher, texts: pa.Array) -> dict[str, list]:
    matches_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
    for text_idx, templates in matcher.candidates(texts):
        matches_by_text[text_idx] = matcher.matches(texts[text_idx].as_py(), templates)
    return {
        "license": [matches[0][0] if matches else None for matches in matches_by_text],
        "dice": [matches[0][3] if matches else 0.0 for matches in matches_by_text],
        "licenses": [
            sorted(matches, key=lambda match: match[1]) for matches in matches_by_text
        ],
    }
