"""Keep monthly notice, defendant and amount figures current as notices stream in.

Each micro-batch adds, per bank-date month, its notice count and amount and
its distinct (month, defendant) pairs.  The figures are the sums of the
partial counts and the number of distinct pairs over all batches, so a row
arriving months late simply updates its own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from embargo_spark.functions.calendar import month_start
from embargo_spark.schema import NOTICE_SCHEMA
from embargo_spark.session import read_existing


def start(spark: SparkSession, landing: str, state: str, files_per_batch: int = 100) -> StreamingQuery:
    """Start folding notice files of ``landing`` (a folder or a glob of folders) into the rollup state; stops when caught up."""
    notices = spark.readStream.schema(NOTICE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.filter(F.col("fecha_banco").isNotNull()).withColumn("month", month_start(F.col("fecha_banco")))
        dated = dated.withColumn("batch", F.lit(batch_id).cast("long"))
        counts = dated.groupBy("batch", "month").agg(
            F.count("id").alias("notices"), F.sum("montoaembargar").cast("decimal(38,2)").alias("amount")
        )
        pairs = dated.filter(F.col("identificacion").isNotNull()).select("batch", "month", "identificacion").distinct()
        for name, df in (("counts", counts), ("pairs", pairs)):
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(f"{state}/{name}")
            )

    return (
        notices.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def result(spark: SparkSession, state: str) -> DataFrame:
    """Current per-month figures: notices with an id, distinct defendants, amount."""
    counts = read_existing(spark, f"{state}/counts", "month date, notices long, amount decimal(38,2), batch long")
    pairs = read_existing(spark, f"{state}/pairs", "month date, identificacion string, batch long")
    if counts is None or pairs is None:
        return spark.createDataFrame([], "month date, notices bigint, defendants bigint, amount decimal(38,2)")
    totals = counts.groupBy("month").agg(
        F.sum("notices").cast("long").alias("notices"), F.sum("amount").cast("decimal(38,2)").alias("amount")
    )
    defendants = pairs.groupBy("month").agg(F.count_distinct("identificacion").alias("defendants"))
    return totals.join(defendants, "month", "left").select(
        "month", "notices", F.coalesce("defendants", F.lit(0)).cast("long").alias("defendants"), "amount"
    )


def run(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Fold everything in ``landing`` into ``state`` (resuming from its checkpoint) and return the figures."""
    query = start(spark, landing, state)
    query.awaitTermination()
    return result(spark, state)
