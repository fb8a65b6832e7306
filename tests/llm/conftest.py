import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table; every text here is made up for the tests."""
    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return make


@pytest.fixture
def odd_documents(documents):
    """Nulls, empty and blank texts, copies, a repeated row and a long text."""
    return documents([
        (1, None, "en", "a", 0), (2, "", None, None, 0), (3, " \t\n", "en", "a", 3), (4, "one", "en", "b", 3),
        (5, "same words here again", "en", "b", 21), (6, "same words here again", "de", None, 21),
        (7, "row twice", "en", "a", 9), (7, "row twice", "en", "a", 9), (8, "long " * 30_000, "en", "b", 150_000)])
