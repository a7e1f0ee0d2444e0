"""Plan shape: built-in operators only, pruned scans, one shuffle, broadcast dimension."""

import re
import tempfile

from airlens.operators import readings
from airlens.plans import readings as jobs
from airlens.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python_and_prunes_columns(spark, sf_dir):
    plan = _plan(jobs.clean_readings_frame(spark, sf_dir))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    assert schemas
    for unused in ("sampling_rate", "altitude", "pin", "manufacturer", "exact_location", "indoor"):
        assert all(unused not in s for s in schemas)


def test_cleaning_shuffles_once(spark, sf_dir):
    plan = _plan(readings.clean_readings(read_table(spark, sf_dir, "snapshot_records")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_scoring_broadcasts_the_country_dimension(spark, sf_dir):
    scored = jobs.scored_readings_frame(spark, sf_dir)
    scored.count()
    final = _plan(scored)
    assert "BroadcastHashJoin" in final
    assert "EvalPython" not in final and "CartesianProduct" not in final


def _relations(df):
    """Columns of every relation that a plan reads, subqueries included."""
    plan = df._jdf.queryExecution().optimizedPlan()
    subqueries = plan.subqueriesAll()
    leaves = [p.collectLeaves() for p in (plan, *(subqueries.apply(i) for i in range(subqueries.size())))]
    return [re.findall(r"(\w+)#", found.apply(i).output().mkString(",")) for found in leaves for i in range(found.size())]
