"""Look up statements in a query history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from stagelake.operators.ranking import top_per_group


def find_statements(
    history: DataFrame, group_col: str, prefix: str, among_last: int, latest: bool
) -> DataFrame:
    """Return each group's earliest or latest recent statement that starts with ``prefix``.

    Each group is limited to its last ``among_last`` statements, by start time and then ID, before
    the prefix is matched. The statement columns are null for groups with no match.
    """
    newest_first = [desc("start_time"), desc("query_id")]
    recent = top_per_group(history, [group_col], newest_first, among_last)
    match = when(
        col("query_text").startswith(prefix),
        struct("start_time", "query_id", "query_text"),
    )
    selected = recent.groupBy(group_col).agg(
        (F.max if latest else F.min)(match).alias("chosen")
    )
    return selected.select(
        group_col, "chosen.query_id", "chosen.start_time", "chosen.query_text"
    )
