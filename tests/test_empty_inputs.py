"""Tests that every job handles empty input tables."""

import pytest

from tallyword.catalog import jobs
from tallyword.sources.inputs import INPUT_COLUMNS
from tests.helpers import write_inputs

# These reports return one row per table, scope or view, regardless of the input data.
EXPECTED_ROW_COUNTS = {
    "analytics_views_publish": 20,
    "declared_key_audit": 14,
    "recent_item_coverage": 2,
    "recent_order_summary": 3,
    "recent_orders_append": 2,
    "restaurant_catalog_build": 30,
    "restaurant_fact_load": 4,
}


@pytest.fixture(scope="module")
def no_data(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_COLUMNS, ())
    )


@pytest.mark.parametrize("job", jobs().values())
def test_empty_inputs_produce_expected_row_count(request, result_of, no_data, job):
    assert result_of(
        request.function, job, no_data
    ).num_rows == EXPECTED_ROW_COUNTS.get(job.__name__, 0)
