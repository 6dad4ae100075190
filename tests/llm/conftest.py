import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, kept string"


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts or (doc_id, text) pairs, with two columns that operators also use."""

    def make(rows, lang="en", source="a"):
        rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        return spark.createDataFrame([(*row[:2], lang, source, None, "x", "y") for row in rows], DOCUMENTS)

    return make
