"""Physical plan checks: the scan reads only what it needs, the table
operators stay in the JVM, and no window holds a whole key."""

import re

from topicsync.operators.keying import keyed_records
from topicsync.plans.context import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_topic_filter_and_prunes_columns(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = plan_text(keyed_records(t.log, t.spec()))
    assert "PushedFilters: [In(topic" in plan or "PushedFilters: [IsNotNull(topic), In(topic" in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("key:" not in s.split("value")[0] and "timestampType" not in s for s in schemas)


def test_table_operators_run_without_python(spark, sf0001):
    s = Tables(spark, sf0001).sync()
    for df in (s.pairs(), s.alerts(), s.outcomes(), s.orphans(), s.pending()):
        plan = plan_text(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_no_window_over_a_whole_key(spark, sf0001):
    s = Tables(spark, sf0001).sync()
    for df in (s.pairs(), s.alerts(), s.outcomes(), s.orphans(), s.pending()):
        for spec, order in re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan_text(df)):
            parts = [p.split("#")[0].strip() for p in spec.split(",") if p.strip()]
            # A window over a key's records is also cut by a time slice; the
            # only window over a whole key runs over its per-slice maxima.
            if "key" in parts:
                assert "slice" in parts or order.startswith("slice"), (parts, order)
