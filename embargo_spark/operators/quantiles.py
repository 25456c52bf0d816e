"""Exact quantiles of a numeric column without gathering the values in one task.

The column is sorted with Spark's range-partitioned sort.  Every sorted
partition counts its rows; a running sum over those counts (one row per
partition) gives each partition's first rank, and a row's rank is that
offset plus its position inside the partition.  Only the few rows whose
ranks a quantile needs are kept, so the driver and every task see bounded
data whatever the input size.  Quantiles interpolate linearly between the
order statistics at position p·(n − 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embargo_spark.session import cut_lineage

# monotonically_increasing_id puts the partition id above bit 33.
_PARTITION_SHIFT = 1 << 33


def ranked_values(values: DataFrame, col: str) -> DataFrame:
    """``(rank, value)`` with 0-based ranks of ``col`` in ascending order.

    The sorted, tagged values are checkpointed so that both uses of them see
    the same partitions.
    """
    # A random tie-breaker lets range partitioning split a run of equal
    # values (one amount repeated on a third of the rows, say) over several
    # tasks; ranks of equal values are interchangeable, and the sorted copy is
    # checkpointed once, so the draw never changes a result.
    tagged = cut_lineage(
        values.select(F.col(col).cast("double").alias("value"), F.rand(42).alias("_tie"))
        .orderBy("value", "_tie")
        .select(
            "value",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_offset"),
    )
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + F.col("_mid") - F.col("_pid").cast("long") * _PARTITION_SHIFT).alias("rank"),
        "value",
    )


def exact_quantiles(values: DataFrame, col: str, probs: dict[str, float]) -> dict[str, float | None]:
    """Exact quantiles by name; None for every name when there are no values.

    Returns plain numbers: the result is one row of a few doubles, fetched
    once, so later plans use them as literals instead of re-running the
    selection as nested subqueries.
    """
    ranked = ranked_values(values, col)
    n = ranked.count()
    if n == 0:
        return {name: None for name in probs}
    wanted = {}
    for name, p in probs.items():
        pos = (n - 1) * p
        lo = int(pos // 1)
        wanted[name] = (lo, min(lo + 1, n - 1), pos - lo)
    ranks = sorted({r for lo, hi, _ in wanted.values() for r in (lo, hi)})
    found = {
        row["rank"]: row["value"]
        for row in ranked.filter(F.col("rank").isin(ranks)).select("rank", "value").collect()
    }
    return {
        name: found[lo] + (found[hi] - found[lo]) * frac
        for name, (lo, hi, frac) in wanted.items()
    }
