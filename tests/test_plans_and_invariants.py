"""Plan shape and load invariants."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starloom.operators.checks import check_foreign_key, check_primary_key
from starloom.plans import etl_jobs, quality_jobs, report_jobs
from starloom.plans.jobs_common import fresh_warehouse, read_records
from starloom.plans.loading import (
    create_property_warehouse, load_dim_location, run_property_etl,
)
from starloom.plans.star_schema import build_dim_location, fill_records

PLANNED = [etl_jobs.dim_location_build, etl_jobs.dim_sale_build, etl_jobs.dim_features_build,
           etl_jobs.fact_property_build, quality_jobs.nested_type_census, quality_jobs.nested_json_repair,
           quality_jobs.duplicate_id_report, quality_jobs.approx_distinct_by_column,
           report_jobs.location_variant_groups, report_jobs.late_arrival_report,
           report_jobs.sale_price_quantiles_by_state, report_jobs.loaded_vs_refetched_changes,
           report_jobs.frequent_locations, report_jobs.near_duplicate_properties]


@pytest.mark.parametrize("query", PLANNED, ids=[q.__name__ for q in PLANNED])
def test_plan_has_no_python_and_no_global_window(spark, data_dir, query):
    plan = query(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 4])
            # Only small tables reach one partition: per-bucket or per-file counts, or
            # a one-row global aggregate.
            assert re.search(r"keys=\[_bucket|keys=\[_file|keys=\[\]", below), below


def test_etl_keys_unique_and_resolvable(spark, data_dir):
    folder = f"{data_dir}/odd"
    wh = fresh_warehouse(spark, "invariants")
    fact = run_property_etl(spark, read_records(spark, folder), wh)
    assert check_primary_key(fact, "id", "fact_property").count() == 0
    for table, key in (("dim_location", "location_id"), ("dim_sale", "sales_id"), ("dim_features", "features_id")):
        dim = wh.table(table)
        assert check_primary_key(dim, key, table).count() == 0
        keys = [r[0] for r in dim.select(key).collect()]
        assert sorted(keys) == list(range(1, len(keys) + 1)) or table == "dim_sale"
        loaded = fact.filter(F.col(key).isNotNull())
        assert check_foreign_key(loaded, key, dim.select(key), "fact_property").count() == 0


def test_loading_twice_changes_nothing(spark, data_dir):
    folder = f"{data_dir}/odd"
    wh = fresh_warehouse(spark, "twice")
    create_property_warehouse(wh)
    dim = build_dim_location(fill_records(read_records(spark, folder)))
    load_dim_location(wh, dim)
    first = sorted(map(tuple, wh.table("dim_location").collect()), key=repr)
    load_dim_location(wh, dim)
    assert sorted(map(tuple, wh.table("dim_location").collect()), key=repr) == first
