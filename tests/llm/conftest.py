import pytest

#: Made-up rows that every document operator must take: null and empty texts, odd characters,
#: repeated rows, and column names that an operator might use itself.
ODD_ROWS = [
    (1, None, "en", 1, 5), (2, "", None, 2, 5), (3, " \n\t ", "en", 3, 5), (4, "one", "en", 4, 5),
    (5, "The same row twice, word for word.", "en", 5, 5), (5, "The same row twice, word for word.", "en", 5, 5),
    (6, "\U0001F600 中文 İstanbul é \x00 ß", None, 6, 5), (None, "no id", "en", 7, 5),
    (7, "long " * 30_000, "en", None, 5),
]
ODD_SCHEMA = "doc_id long, text string, lang string, score long, fingerprint int"


@pytest.fixture
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
