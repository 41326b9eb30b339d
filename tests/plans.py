"""Helpers for inspecting the physical plan of a DataFrame after it has been collected."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _get_children(node) -> list:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return [node.executedPlan()]
    if node_type.endswith("QueryStageExec"):
        return [node.plan()]
    children = node.children()
    return [children.apply(i) for i in range(children.size())]


def _paths(node, ancestors: tuple) -> Iterator[tuple]:
    children = _get_children(node)
    if not children:
        yield node, *ancestors
    for child in children:
        yield from _paths(child, (node, *ancestors))


def find_scan_paths(df: DataFrame, folder: str) -> list[tuple]:
    """Return the leaf-to-root plan nodes for each file scan whose location contains ``folder``."""
    return [
        (leaf, *ancestors)
        for leaf, *ancestors in _paths(df._jdf.queryExecution().executedPlan(), ())
        if leaf.getClass().getSimpleName() == "FileSourceScanExec"
        and folder in leaf.relation().location().rootPaths().toString()
    ]


def find_shuffles(nodes: tuple) -> list:
    """Return the shuffle exchanges in ``nodes``."""
    return [
        node
        for node in nodes
        if node.getClass().getSimpleName() == "ShuffleExchangeExec"
    ]


def get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()
