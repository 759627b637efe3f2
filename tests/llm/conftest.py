import pytest


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Rows made up for the test: nulls, empty and blank texts, copies, a long text, and columns with clashing names."""
    prose = "the cat sat on the mat and looked at " + " ".join(f"bird{k}" for k in range(120))
    rows = [
        (1, prose, "en"), (2, prose, "en"), (3, "new start " + prose, None), (4, None, "en"), (5, "", None), (6, " \n\t ", "de"),
        (7, "ein kurzer Satz", "de"), (8, "ein kurzer Satz", "de"), (9, "123 456", "en"), (10, "word " * 9000, "en"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").coalesce(1)
    return docs.selectExpr("*", "7 AS n_words", "8 AS label", "9 AS kept", "10 AS length")
