from __future__ import annotations

import pytest

from tests.llm.texts import DOCUMENTS_SCHEMA, edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(edge_case_documents(), DOCUMENTS_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)
