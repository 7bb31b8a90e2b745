import pytest


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty texts, texts without words, a repeated row and a clashing extra column."""
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n ", "x"), (4, "!!!", "x"), (5, "one two", "x"), (5, "one two", "x"),
            (6, "word " * 50_000, None), (7, "日本語 текст ñandú", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string")
