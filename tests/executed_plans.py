"""Helpers for inspecting executed Spark plans and their metrics."""


def count_shuffled_rows(df):
    """Return the total number of shuffle records written when the DataFrame was collected."""

    def sum_subtree(plan):
        name, children = plan.nodeName(), plan.children()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(plan.plan())
        node_rows = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_rows + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def sum_plan_metric(df, metric, node_prefix=""):
    """Sum a metric over the executed plan nodes whose name starts with ``node_prefix``."""

    def sum_subtree(plan):
        name = plan.nodeName()
        children = plan.children()
        metrics = plan.metrics()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(plan.plan())
        is_match = name.startswith(node_prefix) and metrics.contains(metric)
        node_value = metrics.apply(metric).value() if is_match else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def spy_on_action(monkeypatch, spark, action):
    """Patch an action such as ``collect`` and return a list that records each DataFrame it runs on."""
    df_class, captured_dfs = type(spark.range(0)), []
    original = getattr(df_class, action)

    def spy(df):
        captured_dfs.append(df)
        return original(df)

    monkeypatch.setattr(df_class, action, spy)
    return captured_dfs
