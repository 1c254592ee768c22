"""Small frames that the tests build."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Rows of (doc_id, text, source), with a column whose name the operators also use."""

    def build(*rows):
        full = [(i, text, source, "kept as it is") for i, text, source in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, score string")

    return build
