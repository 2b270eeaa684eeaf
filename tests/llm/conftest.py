import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts, with extra columns whose names operators use themselves."""

    def make(texts, first=0):
        rows = [(first + i, t, "en", float(i)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, label string, score double")

    return make
