import pytest
from corpora import DOCUMENTS, odd_rows


@pytest.fixture(scope="session")
def odd_documents(spark):
    """:func:`odd_rows` with columns that clash with names the operators use."""
    wide = [(*row, 1, "x", 2.0, True, "y") for row in odd_rows()]
    return spark.createDataFrame(
        wide, DOCUMENTS + ", size int, key string, score double, kept boolean, spans string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
