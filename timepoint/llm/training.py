"""Train a classifier on a size-limited sample of labelled texts."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from timepoint.llm.tables import materialize_and_free_shuffles
from timepoint.llm.text import release_memory, use_small_buffers

Weights = Mapping[str, np.ndarray]

_CALIBRATION_MODULUS = 5


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a training sample's row count and the total bytes of its untruncated texts."""

    rows: int
    text_bytes: int


def sample_by_label(labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic stratified sample of at most ``max_rows`` (doc_id, label) rows.

    Each label's share is proportional to the square root of its frequency, so rare labels are also learned.
    ``weight`` is the number of input rows that each sampled row represents.
    """
    labels_df = labels_df.select("doc_id", "label").dropna()
    counts = materialize_and_free_shuffles(labels_df.groupBy("label").count())
    share = sqrt("count") / counts.agg(F.sum(sqrt("count"))).scalar()
    weights = counts.select(
        "label", greatest(col("count") / (max_rows * share), lit(1.0)).alias("weight")
    )
    uniform = shiftrightunsigned(xxhash64(col("doc_id").cast("long")), 11) / 2**53
    sampled = (
        labels_df.join(weights, "label")
        .withColumn("draw", uniform * col("weight"))
        .filter(col("draw") < 1)
    )
    return materialize_and_free_shuffles(
        sampled.distinct().orderBy("draw", "doc_id", "label").limit(max_rows)
    )


def fit_on_sample(
    texts: DataFrame,
    labels_df: DataFrame,
    limits: SampleLimits,
    fit: Callable[[pa.Table], Weights],
) -> Weights:
    """Run ``fit`` in a single task on a sample of ``texts`` with ``label``, ``weight`` and ``calibrates`` columns.

    ``calibrates`` flags about 20% of the rows for calibration, and duplicate texts get the same flag. Return an
    empty mapping if the sample is empty.
    """
    use_small_buffers(texts.sparkSession)
    sample = (
        texts.join(broadcast(sample_by_label(labels_df, limits.rows)), "doc_id")
        .filter(octet_length("text") <= limits.text_bytes)
        .withColumn(
            "calibrates", pmod(xxhash64("text"), lit(_CALIBRATION_MODULUS)) == 0
        )
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        remaining_bytes = limits.text_bytes
        for batch in batches:
            keep_mask = []
            for size in pc.binary_length(batch["text"]).to_pylist():
                keep_mask.append(size <= remaining_bytes)
                remaining_bytes -= size * keep_mask[-1]
            buffered_batches.append(batch.filter(pa.array(keep_mask, pa.bool_())))
        if buffered_batches:
            serialized = io.BytesIO()
            np.savez_compressed(
                serialized, **fit(pa.Table.from_batches(buffered_batches))
            )
            buffered_batches.clear()
            release_memory()
            yield pa.record_batch({"weights": [serialized.getvalue()]})

    sorted_sample = sample.repartition(1).sortWithinPartitions("draw", *sample.columns)
    model_rows = sorted_sample.mapInArrow(train, "weights binary").collect()
    return dict(np.load(io.BytesIO(model_rows[0].weights))) if model_rows else {}
