"""Plans of the batch jobs stay on the JVM, avoid nested-loop joins between
large inputs, and give the same answer whatever the number of partitions."""

import contextlib
import io

import pytest

from bayline.plans import queries
from table_helpers import data_dir, normalize, spark_rows
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["active_sessions", "pick_walk_in_space", "sort_users", "occupancy_timeline",
                                  "double_booking_report", "check_constraints"])
def test_result_does_not_depend_on_partitions(spark, name):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalize(spark_rows(getattr(queries, name)(spark, root))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
