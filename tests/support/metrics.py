"""Runtime metrics, such as output row counts, for the operators of a physical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def collect_plan_metrics(
    df: DataFrame, node_name: str, metric: str = "numOutputRows", carrying: str = ""
) -> list[int]:
    """Execute `df` and return `metric` for each node with `node_name` in its name and `carrying` in its output."""
    df.collect()
    return [
        node.metrics().apply(metric).value()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node_name in node.nodeName()
        and node.metrics().contains(metric)
        and carrying in node.output().toString()
    ]


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
