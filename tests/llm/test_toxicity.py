import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from timepoint.llm import convnet
from timepoint.llm.training import SampleLimits, sample_by_label, fit_on_sample

# Nonsense words used as placeholder insults.
INSULTS = ("grobnik", "zzarf", "plonkwit")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        "embeddings": (9, 3),
        "filters": (3, 3, 4),
        "filter_bias": 4,
        "output": 4,
        "output_bias": 1,
    }
    params = {name: rng.normal(size=shape) / 2 for name, shape in shapes.items()}
    buckets = rng.integers(9, size=(2, 7))
    labels = np.array([True, False, True, False])
    windows = convnet.Windows(rng.integers(7, size=12), np.array([0, 6, 6, 7, 12]), 3)

    def compute_loss():
        vectors = np.vstack([params["embeddings"][buckets].sum(axis=0), np.zeros(3)])
        logits = (
            windows.max_pool(params, vectors)[0] @ params["output"]
            + params["output_bias"]
        )
        return np.logaddexp(0, np.where(labels, -logits, logits)).mean()

    for name, (rows, gradient) in convnet.compute_gradients(
        params, windows, buckets, labels
    ).items():
        dense_gradient = np.zeros_like(params[name])
        base_loss = compute_loss()
        dense_gradient[rows] = gradient
        for index in np.ndindex(dense_gradient.shape):
            params[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                dense_gradient[index], abs=1e-5
            ), (name, index)
            params[name][index] -= 1e-7


def test_sample_respects_row_and_byte_limits_and_keeps_rare_labels(spark):
    labels_df = spark.range(20_000).select(
        col("id").alias("doc_id"), (col("id") < 200).cast("int").alias("label")
    )
    sampled_df = sample_by_label(labels_df, 500)
    assert (
        400 < sampled_df.count() <= 500 and sampled_df.filter("label = 1").count() > 25
    )

    texts_df = labels_df.select("doc_id", lit("0123456789").alias("text"))
    fit_result = fit_on_sample(
        texts_df,
        labels_df,
        SampleLimits(500, 1005),
        lambda sample: {"n": np.array(sample.num_rows)},
    )
    assert fit_result["n"] == 100
