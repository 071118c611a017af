"""Small tables for the text operators; all texts, credentials and pages in these tests are made up."""

import pytest

DOCS = "doc_id long, text string, source string, row_index string"


@pytest.fixture
def docs(spark, tmp_path):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source); row_index clashes with an internal name."""

    def build(rows, name="docs"):
        rows = [(r[0], r[1], r[2] if len(r) > 2 else "s", "x") for r in rows]
        path = str(tmp_path / name)
        spark.createDataFrame(rows, DOCS).write.parquet(path)
        return spark.read.parquet(path)

    return build
