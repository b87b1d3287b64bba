"""Refused rows: what the quarantine keeps of them, and loading them again from there."""

from __future__ import annotations

import json

import duckdb
import pandas as pd
import pytest

from starloom.plans import loading
from starloom.plans.jobs_common import read_with_position
from starloom.plans.property_model import STAGED_FACT_COLUMNS

COLUMNS = [*STAGED_FACT_COLUMNS, "hoa"]


def test_fact_load_needs_no_shuffle_by_file(spark, data_dir):
    from starloom.plans.loading import convert_fact_rows, fact_candidates
    staged = read_with_position(spark, f"{data_dir}/sf0.001", "staged_property_rows")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fact_candidates(convert_fact_rows(staged, STAGED_FACT_COLUMNS, "row_pos"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("file" in line.split("ENSURE")[0] and "_pos" not in line for line in exchanges)
