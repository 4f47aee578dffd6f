"""Jobs that try metrics, probes and weightings on assessed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import date_lit
from ..operators import trials as T
from ..operators.scoring import all_scheme_weights
from ..tables import DEFAULT_RUN_DATE, read_table


def _run(spark, root, run_date) -> DataFrame:
    return read_table(spark, root, "assessment_runs").where(F.col("run_date") == date_lit(run_date))


def trial_new_metrics(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """How two further metrics would move each package's score and percentile at a run."""
    evidence = {metric.evidence: read_table(spark, root, metric.evidence) for metric in T.TRIAL_METRICS}
    return T.trial_new_metrics(_run(spark, root, run_date), evidence, run_date=run_date)


def scheme_predictive_power(spark: SparkSession, root: str) -> DataFrame:
    """Whether packages that left by the next run had scored riskier, for each weight scheme."""
    schemes = all_scheme_weights(read_table(spark, root, "weight_schemes"))
    return T.scheme_predictive_power(read_table(spark, root, "assessment_runs"), schemes)


def probe_sensitivity(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """How far each possible choice of the probe package would shift a run's scores."""
    return T.probe_sensitivity(_run(spark, root, run_date))
