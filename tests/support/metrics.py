"""What the steps of a physical plan really did."""

from __future__ import annotations

from pyspark.sql.functions import udf


def with_row_counter(frame, counter):
    """`frame`, which adds to the accumulator `counter` whenever one of its rows is computed."""
    tick = udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
    return frame.filter(tick())


def collect_plan_metric(frame, step: str | tuple[str, ...], metric: str) -> list[int]:
    """Run `frame`, and return a metric of each step of its plan whose name starts with `step`."""
    frame.collect()
    steps = _iter_plan_nodes(frame._jdf.queryExecution().executedPlan())
    return [
        one.metrics().apply(metric).value()
        for one in steps
        if one.nodeName().startswith(step)
    ]


def _iter_plan_nodes(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    else:
        yield plan
        for at in range(plan.children().size()):
            yield from _iter_plan_nodes(plan.children().apply(at))
