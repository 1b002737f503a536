"""Resolve transitive aliases to their canonical names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from panelkit.workspace import materialize_with_metrics


def resolve_alias_chains(aliases_df: DataFrame) -> DataFrame:
    """Resolve each ``alias_name`` to its ``final_state`` and the number of ``hops`` to reach it.

    A name is final if it has no alias or is its own alias. If a chain enters a cycle, both columns are null
    and ``is_loop`` is true.

    Uses pointer jumping: each iteration replaces a name's target with that target's own target, doubling the distance
    covered, so a chain of n aliases takes about log2(n) iterations. Each iteration is checkpointed and joins only
    unresolved chains. Both sides are shuffled, which lets Spark split a skewed join key shared by many chains.
    """
    is_self_alias = col("alias_name") == col("state")
    paths_df = aliases_df.select(
        "alias_name",
        "state",
        (~is_self_alias).cast("long").alias("hops"),
        is_self_alias.alias("ended"),
    )
    prev_unresolved_count = None
    while True:
        paths_df, metrics = materialize_with_metrics(
            _pointer_jump(paths_df), open=count_if(~col("ended"))
        )
        # Every longer chain contains a shorter one, so if an iteration resolves nothing, only cycles remain.
        if metrics["open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["open"]
    return paths_df.select(
        "alias_name",
        when(col("ended"), col("state")).alias("final_state"),
        when(col("ended"), col("hops")).cast("int").alias("hops"),
        (~col("ended")).alias("is_loop"),
    )


def _pointer_jump(paths_df: DataFrame) -> DataFrame:
    successors_df = paths_df.toDF(
        "state", "onward_state", "onward_hops", "onward_ended"
    )
    extended_df = (
        paths_df.filter("NOT ended")
        .join(successors_df, "state", "left")
        .select(
            "alias_name",
            coalesce("onward_state", "state").alias("state"),
            (col("hops") + coalesce("onward_hops", lit(0))).alias("hops"),
            coalesce("onward_ended", lit(True)).alias("ended"),
        )
    )
    return extended_df.union(paths_df.filter("ended"))
