"""Small synthetic test corpora."""

import random

SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "12 345 !!!",
    "ÉTÉ été été İSTANBUL ΟΔΟΣ, ǅ",
    "no\xa0break wide\x85next\x1cfile \x00 nul",
    "漢字のテキスト 🙂🙂 \U0001d400",
    " leading and trailing ",
    "x" * 70_000,
    "again " * 60_000,
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = [
    *"score digest keep_id kept group key row word words position size document n_tokens license secrets".split(),
    *"label draw weight count a b rejected threshold bucket id piece block".split(),
    "odd.name",
    "odd name",
]


def make_documents(spark, texts, n_partitions=3):
    """Build a documents DataFrame with ids from 0. ``lang`` is null in every third row, ``source`` in every fourth."""
    rows = [
        (i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 4 else None)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(n_partitions)


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sha", "vo", "ek", "bri", "nu"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
