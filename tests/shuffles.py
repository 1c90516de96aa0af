"""Helpers for measuring a query's shuffle volume."""

from pyspark.sql import DataFrame

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
"""Spark settings that disable adaptive query execution and automatic broadcast joins."""


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total shuffle records written. Requires `FORCE_SHUFFLE_CONF`."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        is_shuffle = node.nodeName() == "Exchange"
        return child_total + (metric.get().value() if is_shuffle else 0)

    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return sum_shuffle_records(plan)
