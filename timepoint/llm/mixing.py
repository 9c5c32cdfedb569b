"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989), without Python UDFs.

Each source is a queue of its documents in shuffled order, repeated up to ``max_epochs`` times. A document's virtual
finish time is its source's cumulative word count up to and including it, divided by the source's weight. All queues
are merged by finish time and truncated at the budget. Every contiguous range of the mix therefore has the target
proportions, and an exhausted source's share is redistributed to the others.

Running totals are computed over sorted ranges, so no source is collected into a single task and no text is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    struct,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from timepoint.llm.tables import materialize_and_free_shuffles
from timepoint.llm.text import WORD_PATTERN, text_or_empty
from timepoint.operators.ranking import with_running_totals


@dataclass(frozen=True)
class MixConfig:
    """Data mixing settings. ``budget`` is the size of the mix as a multiple of the corpus word count.

    ``weights`` is either a mapping from source to positive weight, with unlisted sources defaulting to 1, or a sequence
    that is cycled over the sources in code point order, nulls last.
    """

    weights: Mapping[str, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) <= 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs positive weights, a budget that is not negative, and at least one epoch"
            )

    def weight(self, source: Column, source_rank: Column) -> Column:
        if isinstance(self.weights, Mapping):
            weight_map = map_from_arrays(
                lit(list(self.weights)), lit(list(map(float, self.weights.values())))
            )
            return coalesce(try_element_at(weight_map, source), lit(1.0))
        return get(
            lit(list(map(float, self.weights))),
            ((source_rank - 1) % len(self.weights)).cast("int"),
        )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: the ``queue`` of all documents and the ``schedule`` of document occurrences within the budget.

    A ``document`` is a struct of doc_id, source and size; doc_id and source are nullable. Rows that match on all three
    fields are scheduled together, and each counts towards the budget. A null or blank text has size 0.
    """

    queue: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``source``."""
        occurrence_counts = self.schedule.groupBy("document").agg(
            count("*").alias("servings")
        )
        return (
            self.queue.join(occurrence_counts, "document", "left")
            .withColumn("row_no", explode(sequence(lit(1), "n_rows")))
            .withColumn("taken", zeroifnull("servings") * col("document.size"))
            .select(
                "document.doc_id",
                "document.size",
                "source_size",
                "target",
                "taken",
                "document.source",
            )
        )

    def take(self, docs: DataFrame, position: str | None = None) -> DataFrame:
        """Return each row of ``docs`` once per scheduled occurrence.

        If ``position`` is given, the row's position in the mix is written to a column with that name.
        """
        doc_positions = self.schedule.groupBy("document").agg(
            collect_list("position").alias("positions")
        )
        scheduled = docs.select(_document_struct(), struct("*").alias("row")).join(
            materialize_and_free_shuffles(doc_positions), "document"
        )
        exploded = scheduled.withColumn("position", explode("positions"))
        if position:
            exploded = exploded.withColumn(
                "row", col("row").withField(position, col("position"))
            )
        return exploded.select("row.*")


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix from ``doc_id``, ``source`` and the word count of the full ``text``; other columns are ignored.

    The plan is deterministic, and ties in finish time go to the source that sorts first. Empty input produces an
    empty mix. See :class:`MixPlan` for how nulls and duplicate rows are handled.
    """
    documents = materialize_and_free_shuffles(
        docs.select(_document_struct())
        .groupBy("document")
        .agg(count("*").alias("n_rows"))
    )
    documents = documents.withColumns(
        {
            "origin": struct("document.source"),
            "words": col("document.size") * col("n_rows"),
            "draw": xxhash64(lit(config.seed), "document"),
        }
    )
    sources = materialize_and_free_shuffles(
        _compute_source_targets(
            documents.groupBy("origin").agg(F.sum("words").alias("source_size")), config
        )
    )
    sort_keys = ["draw", "document"]
    queue = materialize_and_free_shuffles(
        with_running_totals(
            documents.join(sources, "origin"),
            sort_keys,
            {"sent": col("words")},
            ["source_no"],
        )
    )

    occurrences = queue.withColumn(
        "epoch", explode(sequence(lit(0), lit(config.max_epochs - 1)))
    ).select(
        ((col("epoch") * col("source_size") + col("sent")) / col("weight")).alias(
            "finish"
        ),
        *("source_no", "epoch", *sort_keys, "words", "budget"),
    )
    merged = with_running_totals(
        occurrences,
        ["finish", "source_no", "epoch", *sort_keys],
        {"mixed": col("words"), "position": lit(1)},
    )
    return MixPlan(
        queue,
        merged.filter(col("mixed") <= col("budget")).select(
            "document", "epoch", "finish", "position"
        ),
    )


def _document_struct() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        col("source").cast("string").alias("source"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
    ).alias("document")


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count, assuming documents can be split.

    Sources are exhausted in order of size / weight. For each source, compute the virtual time at which the budget runs
    out if exactly the preceding sources are exhausted and the rest share the remainder. Assuming too few or too many
    exhausted sources underestimates that time, so the maximum is the true end time.
    """
    ranked = with_running_totals(
        sources,
        [asc_nulls_last("origin.source")],
        {"source_no": lit(1), "corpus": col("source_size")},
    )
    weighted = ranked.select(
        *("origin", "source_no", "source_size"),
        config.weight(col("origin.source"), col("source_no")).alias("weight"),
        (col("source_size") * config.max_epochs).alias("supply"),
        (col("corpus_total") * float(config.budget)).alias("budget"),
    )
    supply, weight = col("supply"), col("weight")
    totals = {"dry_words": supply, "dry_weight": weight}
    cumulative = materialize_and_free_shuffles(
        with_running_totals(weighted, [supply / weight, "source_no"], totals)
    )
    remaining_words = col("budget") - (col("dry_words") - supply)
    remaining_weight = col("dry_weight_total") - col("dry_weight") + weight
    end_time = cumulative.agg(F.max(remaining_words / remaining_weight)).scalar()
    target = least(supply.cast("double"), end_time * weight)
    return cumulative.select(
        "origin", "source_no", "source_size", "weight", "budget", target.alias("target")
    )
