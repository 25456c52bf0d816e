"""Keep the approximate number of distinct defendants current as notices stream in.

Spark's streaming state holds one sketch per bank and bank-date month, of fixed
size however many defendants there are.  Sketches of several months merge into
that of the whole span, in which a defendant seen twice counts once.  No month is
ever closed, so a late notice counts in its own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from embargo_spark.functions.calendar import month_start
from embargo_spark.functions.text import strip
from embargo_spark.schema import NOTICE_SCHEMA
from embargo_spark.session import read_existing

#: 2^14 registers: a standard error of 0.8 %, 16 KB per bank and month at most.
SKETCH_BITS = 14
MONTHLY_DDL = "bank string, month date, defendants binary, batch long"


def start(spark: SparkSession, landing: str, state: str, files_per_batch: int = 100) -> StreamingQuery:
    """Start adding the notice files of ``landing`` to the monthly sketches in ``state``; stops when caught up."""
    notices = spark.readStream.schema(NOTICE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    dated = notices.filter(F.col("fecha_banco").isNotNull())
    bank, month = F.upper(strip(F.col("entidad_bancaria"))).alias("bank"), month_start(F.col("fecha_banco")).alias("month")
    monthly = dated.groupBy(bank, month).agg(F.hll_sketch_agg("identificacion", SKETCH_BITS).alias("defendants"))

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a failure replaces its own partition.
        rows = changed.withColumn("batch", F.lit(batch_id).cast("long")).coalesce(1)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{state}/monthly")

    return (
        monthly.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def monthly_sketches(spark: SparkSession, state: str) -> DataFrame:
    """(bank, month, defendants): the newest sketch of every bank and month."""
    written = read_existing(spark, f"{state}/monthly", MONTHLY_DDL)
    if written is None:
        written = spark.createDataFrame([], MONTHLY_DDL)
    return written.groupBy("bank", "month").agg(F.max_by("defendants", "batch").alias("defendants"))


def distinct_defendants(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Per bank and month, about how many defendants the bank's notices of the last ``months`` months have."""
    ordinal = F.year("month") * 12 + F.month("month")
    span = Window.partitionBy("bank").orderBy(ordinal).rangeBetween(1 - months, 0)
    merged = F.hll_union_agg("defendants").over(span)
    return sketches.select("bank", "month", F.hll_sketch_estimate(merged).alias(f"defendants_{months}m"))


def run(spark: SparkSession, landing: str, state: str, months: int = 12) -> DataFrame:
    """Add everything new in ``landing`` to ``state`` (resuming from its checkpoint) and return the estimates."""
    start(spark, landing, state).awaitTermination()
    return distinct_defendants(monthly_sketches(spark, state), months)
