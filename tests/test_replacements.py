"""Landings and staged files that replace earlier ones, and datasets left by stopped jobs."""

from __future__ import annotations

import os

import pytest

from starloom.plans import replacements
from starloom.sources.files import read_or_fallback, write_csv_if_absent
from starloom.sources.versions import current_version, new_version
from tests import plain_json_rules as ref


def _usable(page):
    try:
        return page.status_code == 200 and isinstance(ref.strict_loads(page.body), list)
    except ref.ParseError:
        return False


def test_readers_see_finished_versions_only(spark, tmp_path):
    root, one = str(tmp_path / "set"), spark.range(1)
    assert current_version(spark, root) is None
    replacements.replace_staged_files(spark, {"a": one, "b": one}, root)
    first = current_version(spark, root)
    one.write.csv(f"{new_version(spark, root)}/a")  # a run that stopped after its first file
    assert current_version(spark, root) == first
    replacements.replace_staged_files(spark, {"a": one, "b": one}, root)
    assert current_version(spark, root) > first and os.path.isdir(first)


def test_what_a_stopped_job_left_is_not_complete(spark, tmp_path):
    left, fallback = tmp_path / "left", spark.createDataFrame([(7,)], "a int")
    (left / "_temporary").mkdir(parents=True)
    assert read_or_fallback(spark, str(left), fallback) is fallback
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv_if_absent(fallback, str(left))
