"""What a query's plan does, for tests of its cost."""

from __future__ import annotations


def exchanges(df) -> list[str]:
    """The shuffles of a query's plan, each with the columns that it moves."""
    plan = df._jdf.queryExecution().executedPlan()
    found, nodes = [], [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            found.append(f"{node.outputPartitioning()} of {node.output()}")
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return found
