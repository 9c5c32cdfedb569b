import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents


@pytest.fixture
def many_tasks(many_tasks, monkeypatch):
    """Extend the parent fixture to force the code path for tables that are too large to broadcast."""
    monkeypatch.setattr("timepoint.llm.tables.MAX_BROADCAST_ROWS", -1)


@pytest.fixture(scope="session")
def sample_docs(spark, sample):
    return spark.read.parquet(f"{sample}/documents.parquet")


@pytest.fixture(scope="session")
def sample_texts(sample_docs):
    return [row.text for row in sample_docs.orderBy("doc_id").collect()]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents(spark, EDGE_CASE_TEXTS)
