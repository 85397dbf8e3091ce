"""Physical plans: no Python UDFs in the feature plan, one shuffle serves all series windows."""

from __future__ import annotations
from shelfsight.plans.features import build_feature_table
from shelfsight.sources.tables import read_panel


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_is_jvm_only_and_shares_the_series_shuffle(spark, sf0001):
    plan = plan_text(build_feature_table(read_panel(spark, sf0001)))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    series_exchanges = [line for line in plan.splitlines()
                        if "Exchange hashpartitioning(store_id" in line and "item_id" in line
                        and "date" not in line]
    assert len(series_exchanges) == 1, plan
    assert "BroadcastHashJoin" in plan


def test_the_feature_table_deals_whole_rows_once(spark, sf0001):
    plan = plan_text(build_feature_table(read_panel(spark, sf0001)))
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in dealt if "price" in line], plan
    assert plan.count("min(_next_stock") == 1
