"""Physical plans: no Python in the scoring path, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from pkgrisk.jobs import catalog as jc
from pkgrisk.jobs import evidence as je
from pkgrisk.jobs import scores as js

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [js.score_packages, js.score_percentile, js.compare_weightings, js.find_edge_cases, je.assess_packages,
     je.download_totals, jc.snapshot_growth, js.percentile_trend],
)
def test_no_python_evaluation(spark, capsys, job):
    plan = _plan(job(spark, data_dir("sf0.001")), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_run_filter_and_columns_reach_the_scan(spark, capsys):
    plan = _plan(js.score_percentile(spark, data_dir("sf0.001")), capsys)
    scan = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert scan and "run_date" in scan[0]
    plan = _plan(je.assess_yearly_downloads(spark, data_dir("sf0.001")), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "download_id" in line]
    assert schemas and all("country" not in s and "ingested_at" not in s for s in schemas)
    assert any("PushedFilters" in line and "day" in line for line in plan.splitlines())


def test_cleaned_read_has_no_trace(spark, capsys, scratch):
    import os

    out = os.path.join(scratch, "clean-plan")
    df = jc.clean_assessments(spark, data_dir("sf0.001"), out_dir=out)
    plan = _plan(df, capsys)
    assert "trace" not in "".join(line for line in plan.splitlines() if "ReadSchema" in line)


@pytest.mark.parametrize(
    "job",
    [js.score_packages, js.score_trend, js.compare_weightings, js.metric_score_summary, js.package_risk_profile],
)
def test_scoring_scans_skip_traces(spark, capsys, job):
    plan = _plan(job(spark, data_dir("sf0.001")), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "has_news" in line]
    assert schemas and all("trace" not in s and "error" not in s for s in schemas)
