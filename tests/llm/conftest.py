"""Small made-up documents that hold the odd rows every text operator meets."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text, source) rows."""

    def build(rows):
        return spark.createDataFrame([(i, t, None, s, len(t or "")) for i, t, s in rows], DOCS)

    return build
