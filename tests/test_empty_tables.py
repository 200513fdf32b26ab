import pytest

from martkit.jobs import JOBS

# Checks and load reports return a fixed number of rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "check_input_keys": 16,
    "check_mart_constraints": 25,
    "check_purchasing_foreign_keys": 2,
    "check_sales_foreign_keys": 12,
    "load_dim_product_strict": 3,
    "load_mart": 12,
    "load_mart_after_stop": 6,
    "populate_organizations": 100,
    "populate_pharmacy": 12,
    "reconcile_mart": 6,
    "stage_sales_database": 9,
}


@pytest.mark.parametrize("name", JOBS)
def test_every_job_runs_on_empty_tables(spark, empty, name):
    assert len(JOBS[name](spark, empty).collect()) == FIXED_ROW_COUNTS.get(name, 0)
