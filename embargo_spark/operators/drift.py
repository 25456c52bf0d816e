"""How far the rows of single months have moved away from those of earlier years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embargo_spark.functions.text import is_valid_month
from embargo_spark.session import stored


def split_periods(report: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of rows with a valid month label, and ``period``: the month in the latest year, null in earlier ones.

    There are no rows if the labels cover one year only.  The rows are stored before
    their years are looked up, so the work behind ``report`` is done once.
    """
    valid = stored(report.filter(is_valid_month(F.col("mes"))).select(*dict.fromkeys(["mes", *columns])), "drift_rows")
    first, last = valid.agg(F.min(F.substring("mes", 1, 4)), F.max(F.substring("mes", 1, 4))).first()
    period = F.when(F.substring("mes", 1, 4) == F.lit(last), F.col("mes"))
    return valid.filter(F.lit(first != last)).select(period.alias("period"), *columns)


def category_drift(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per month and column, half the sum of the differences between its values' shares and the earlier ones.

    ``unseen`` counts the month's rows with a value that earlier years lack.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = stored(rows.select("period", F.explode(values).alias("v")).groupBy("period", "v.column", "v.value").agg(F.count("*").alias("n")), "value_counts")
    share = F.col("n") / F.sum("n").over(Window.partitionBy("period", "column"))
    shares = counts.select("*", share.alias("share"))
    before = shares.filter("period is null").select("column", "value", F.col("share").alias("before"))
    known = F.coalesce("before", F.lit(0.0))
    # The earlier shares sum to 1, so values that the month lacks need no rows of their own.
    drift = (F.sum(F.abs(F.col("share") - known) - known) + 1) / 2
    return shares.filter("period is not null").join(before, ["column", "value"], "left").groupBy(F.col("period").alias("mes"), "column").agg(
        F.sum("n").alias("notices"), _share(drift).alias("drift"), F.coalesce(F.sum(F.when(F.col("before").isNull(), F.col("n"))), F.lit(0)).alias("unseen"),
    )


def _share(value: Column) -> Column:
    """Sums of fractions can leave the range from 0 to 1 by a rounding error."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), value))


def distribution_drift(rows: DataFrame, column: str) -> DataFrame:
    """Per month, the largest difference between its share of values up to any x and the earlier one.

    The distinct values are sorted by range into parts.  Running counts are made
    inside each part and start from the totals of the parts before it, so no task
    has to see all values.
    """
    months = [r[0] for r in rows.filter("period is not null").select("period").distinct().orderBy("period").collect()]
    groups = [F.col("period").isNull(), *[F.coalesce(F.col("period") == m, F.lit(False)) for m in months]]
    names = [f"n{i}" for i in range(len(groups))]
    counts = rows.groupBy(column).agg(*[F.count_if(g).alias(n) for n, g in zip(names, groups, strict=True)])
    counts = stored(counts.repartitionByRange(column).withColumn("part", F.spark_partition_id()), "value_counts")
    totals = counts.groupBy("part").agg(*[F.sum(n).alias(n) for n in names])
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    starts = totals.select("part", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_start") for n in names], *[F.sum(n).over(everything).alias(f"{n}_all") for n in names])
    upto = Window.partitionBy("part").orderBy(column)
    running = counts.select("part", *[F.sum(n).over(upto).alias(n) for n in names])
    share = {n: (F.col(f"{n}_start") + F.col(n)) / F.col(f"{n}_all") for n in names}
    shares = running.join(starts, "part").select(*[s.alias(n) for n, s in share.items()], *[f"{n}_all" for n in names[1:]])
    found = [
        F.struct(F.lit(m).alias("mes"), F.max(f"{n}_all").alias("notices"), F.max(F.abs(F.col(n) - F.col(names[0]))).alias("drift"))
        for m, n in zip(months, names[1:], strict=True)
    ]
    found = F.array(*found) if found else F.array().cast("array<struct<mes:string,notices:bigint,drift:double>>")
    return shares.agg(found.alias("found")).select(F.explode("found").alias("f")).select("f.mes", F.lit(column).alias("column"), "f.notices", "f.drift")


def input_drift(report: DataFrame, categories: list[str], amount: str) -> DataFrame:
    """(mes, column, notices, drift, unseen) of the latest year's months against all earlier years together."""
    rows = split_periods(report, [*categories, amount])
    amounts = distribution_drift(rows, amount).withColumn("unseen", F.lit(None).cast("long"))
    return category_drift(rows, categories).select("mes", "column", "notices", "drift", "unseen").unionByName(amounts)
