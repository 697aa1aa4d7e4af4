"""Fixtures for the corpus operator tests."""

import pytest

from depcensus.llm.relations import BROADCAST_SETTING
from depcensus.session import temporary_settings
from tests.llm.corpora import with_conflicting_columns


@pytest.fixture
def documents(table):
    """Return a factory for (doc_id, text) DataFrames with extra, conflicting column names."""
    return lambda rows: with_conflicting_columns(
        table(rows, "doc_id bigint, text string")
    )


@pytest.fixture
def nothing_is_small(spark):
    """Disable broadcast joins so that small inputs exercise the large-table join paths."""
    settings = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with temporary_settings(spark, settings):
        yield
