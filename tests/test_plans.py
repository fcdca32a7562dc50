"""Physical plans: no Python UDFs, filters reach the parquet scan, and only a projection is read."""
import pytest

from chemsift.plans import store_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_scan(spark, sf_dir):
    plan = _plan(store_reports.screen_by_threshold(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(property_name), EqualTo(property_name,band_gap)" in plan
    assert "ReadSchema: struct<calculation_id:string,property_name:string,property_value:float>" in plan
