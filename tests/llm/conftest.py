import pyarrow.parquet as pq
import pytest

from tests.llm.samples import with_conflicting_columns


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a function that writes tables to a new directory and returns its path.

    Each table gets extra columns to expose column name collisions.
    """

    def write_corpus(**tables):
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
        return str(data_dir)

    return write_corpus


@pytest.fixture(scope="session")
def sample_texts(sample_archive):
    return pq.read_table(f"{sample_archive}/documents.parquet")["text"].to_pylist()
