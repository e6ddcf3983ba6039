import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table of (id, text) or (id, text, source) rows."""
    def make(rows):
        return spark.createDataFrame(
            [(row[0], row[1], "en", row[2] if len(row) > 2 else "web", len(row[1] or "")) for row in rows], DOCUMENTS)
    return make


@pytest.fixture
def crowded(documents):
    """The same with more columns, named like those that operators use themselves."""
    def make(rows):
        docs = documents(rows)
        for name in ("id", "row", "digest", "size", "keep_id", "copy", "_id", "score", "a.b"):
            docs = docs.withColumn(name, docs.doc_id.cast("string"))
        return docs
    return make
