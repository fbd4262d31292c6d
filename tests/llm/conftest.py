import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_corpus_df


@pytest.fixture
def no_documents(spark):
    return make_corpus_df(spark, [])


@pytest.fixture(scope="session")
def sample_documents(sample):
    return pq.read_table(f"{sample}/documents.parquet").to_pandas().set_index("doc_id")


@pytest.fixture(scope="session")
def sample_labels(sample):
    return pq.read_table(f"{sample}/labels.parquet").to_pandas().set_index("doc_id")
