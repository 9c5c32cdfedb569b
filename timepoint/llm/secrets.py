"""Secret detection using regexes for known formats and a characters-per-token ratio for other random strings.

A BPE vocabulary has long tokens for human-written text but none for random characters, so a key averages about 1.5
characters per token, while words average three or more.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from timepoint.llm.text import Annotator, annotate

SECRET_KINDS = ("assign", "access", "hex", "random")

# Known secret formats, as (regex, capture group to measure, minimum length of that group).
_DETECTION_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Random-looking but public: UUIDs, hexadecimal digests of the usual lengths, and subresource integrity values.
_DIGEST_PATTERN = re.compile(
    r"(?i)(?<![a-z0-9])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|sha(?:1|256|384|512)-[a-z0-9+/]+=*)(?![a-z0-9])"
)
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_MIN_MEAN_PART_LENGTH = 4
_TOKENIZE_BATCH_SIZE = 1024


def find_secrets(
    docs: DataFrame,
    ranks_file: str | Path,
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) findings, sorted by start, then ``SECRET_KINDS`` order.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Each known format is matched independently,
    leftmost first, so findings of different kinds can overlap. ``random`` covers any other run of at least
    ``min_length`` base64 or base64url characters that the tiktoken vocabulary in ``ranks_file`` compresses poorly,
    excluding known digest formats, identifiers, paths and numbers.

    Texts are never truncated, and null or empty texts have no findings. Duplicate rows get identical results, empty
    input returns no rows, and an existing ``secrets`` column is overwritten.
    """
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = docs.sparkSession.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
    candidate_pattern = f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"

    def create_annotator() -> Annotator:
        encoding = tiktoken.Encoding(
            "secrets",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks.value,
            special_tokens={},
        )
        return partial(
            _scan_texts,
            candidate_pattern,
            partial(_looks_random, encoding, min_length, max_chars_per_token),
        )

    return annotate(
        docs,
        create_annotator,
        "secrets array<struct<kind: string, start: long, end: long>>",
    )


def _scan_texts(
    candidate: str, looks_random: Callable[[str], bool], texts: pa.Array
) -> dict[str, list]:
    findings: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in _DETECTION_RULES.items():
        for text_idx, text in _iter_matching_texts(texts, pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            findings[text_idx] += [
                (kind, *match.span())
                for match in matches
                if len(match[group]) >= min_length
            ]
    for text_idx, text in _iter_matching_texts(texts, candidate):
        is_covered = np.zeros(len(text), bool)
        for _, start, end in findings[text_idx]:
            is_covered[start:end] = True
        matches = (
            match
            for match in re.finditer(candidate, text)
            if not is_covered[slice(*match.span())].all()
        )
        findings[text_idx] += [
            ("random", *match.span()) for match in matches if looks_random(match[0])
        ]
    return {
        "secrets": [
            sorted(
                text_findings,
                key=lambda finding: (finding[1], SECRET_KINDS.index(finding[0])),
            )
            for text_findings in findings
        ]
    }


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (index, text) for matching texts, prefiltering with Arrow's linear-time regex so Python skips the rest."""
    for text_idx in np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    ):
        yield text_idx, texts[text_idx].as_py()


def _looks_random(
    encoding: tiktoken.Encoding, min_length: int, max_chars_per_token: float, run: str
) -> bool:
    run = _DIGEST_PATTERN.sub("", run)
    if len(run) < min_length or _is_identifier(run):
        return False
    chunks = (
        run[start : start + _TOKENIZE_BATCH_SIZE]
        for start in range(0, len(run), _TOKENIZE_BATCH_SIZE)
    )
    return len(run) <= max_chars_per_token * sum(
        len(encoding.encode_ordinary(chunk)) for chunk in chunks
    )


def _is_identifier(run: str) -> bool:
    """Check whether a string looks like an identifier, path or number.

    Identifiers and paths switch case, or between letters and digits, only at word boundaries. Numbers have no letters.
    """
    parts = _IDENTIFIER_PART_PATTERN.findall(run)
    return all(map(str.isdigit, parts)) or sum(
        map(len, parts)
    ) >= _MIN_MEAN_PART_LENGTH * len(parts)
