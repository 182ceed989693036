from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import COLLIDING_COLUMNS, DOCS_SCHEMA


@pytest.fixture(scope="session")
def cluttered(table):
    """Return a DataFrame factory that adds extra columns whose names collide with those the operators use."""
    return lambda rows, schema=DOCS_SCHEMA: table(schema, rows).withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMNS}
    )
