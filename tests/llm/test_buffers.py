"""Tests for JVM off-heap memory usage when reading and writing large rows."""

import base64
import multiprocessing
import random
from concurrent.futures import ProcessPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from timepoint.llm.tables import materialize_and_free_shuffles
from timepoint.session import build_session

VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


def settle_and_measure(path, scratch):
    """Materialize the texts and return their total size and the JVM's retained direct buffer memory, in bytes."""
    with build_session("local[1]", {"spark.checkpoint.dir": scratch}) as spark:
        text_bytes = (
            materialize_and_free_shuffles(spark.read.parquet(path))
            .selectExpr("sum(octet_length(text))")
            .first()[0]
        )
        java_lang = spark.sparkContext._jvm.java.lang
        bean_class = java_lang.Class.forName("java.lang.management.BufferPoolMXBean")
        pools = java_lang.management.ManagementFactory.getPlatformMXBeans(bean_class)
        return text_bytes, sum(
            bean_class.getMethod("getMemoryUsed", None).invoke(pool, None)
            for pool in pools
        )


def test_off_heap_buffers_stay_well_below_row_group_size(tmp_path):
    # Write 32 MB of nearly incompressible synthetic text as a single row group with small pages.
    texts = [
        base64.b64encode(random.Random(seed).randbytes(3 << 16)).decode()
        for seed in range(128)
    ]
    pq.write_table(
        pa.table({"text": texts}), tmp_path / "texts.parquet", write_batch_size=1
    )
    # Use a separate JVM so that buffers from other tests are not counted.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        text_bytes, buffer_bytes = pool.submit(
            settle_and_measure, str(tmp_path / "texts.parquet"), str(tmp_path)
        ).result()
    assert text_bytes == 32 << 20
    assert buffer_bytes < 12 << 20


@pytest.mark.parametrize("prefix", ["", "spark.hadoop."])
def test_explicit_session_parquet_config_is_not_overridden(spark, prefix):
    session = spark.newSession()
    session.conf.set(prefix + VECTORED_READS, "true")
    materialize_and_free_shuffles(session.range(1))
    assert session.conf.get(VECTORED_READS, None) == (None if prefix else "true")
