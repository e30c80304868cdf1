"""Helpers for inspecting DataFrame physical plans."""


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.toArrow()
    return physical_plan(df)


def count_shuffles_with_column(df, column: str) -> int:
    """Count the shuffle exchanges in the plan whose schema includes the column."""
    return _count_nodes_with_column(df, "Exchange", column)


def count_sorts_with_column(df, column: str) -> int:
    """Count the sort nodes in the plan whose schema includes the column."""
    return _count_nodes_with_column(df, "Sort", column)


def count_shuffled_rows(df, column: str) -> int:
    """Execute the query and count shuffled rows that include the column. AQE must be disabled."""
    df.collect()
    count = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            count += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return count


def _count_nodes_with_column(df, node_name: str, column: str) -> int:
    count = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        count += node.nodeName() == node_name and column in node.schema().fieldNames()
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return count
