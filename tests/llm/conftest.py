import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build a documents table from texts; the ids count from 0."""

    def build(texts, first=0):
        rows = [(first + i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string")

    return build
