"""Jobs on deliveries: which file brought each notice, how late it came and what was sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embargo_spark.functions.categories import canonical_status
from embargo_spark.functions.text import category
from embargo_spark.operators import history
from embargo_spark.plans.sql import canonical_status_sql, category_sql
from embargo_spark.session import read_table, stored, table_folder

_PERIOD = r"^([0-9]{4})-S([12])$"


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: notices, dated ones, and those dated before the half-year the file covers."""
    half = F.when(F.regexp_extract("period", _PERIOD, 2) == "1", F.lit("-01-01")).otherwise(F.lit("-07-01"))
    start = F.when(F.col("period").rlike(_PERIOD), F.concat(F.substring("period", 1, 4), half).try_cast("timestamp_ntz"))
    files = read_table(spark, data_dir, "delivery_files").select("file_id", "bank", "period", start.alias("_start"))
    rows = read_table(spark, data_dir, "deliveries").select("file_id", "fecha_banco")
    counts = rows.join(files.select("file_id", "_start"), "file_id").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("notices"), F.count("fecha_banco").alias("dated"),
        F.count_if(F.col("fecha_banco") < F.col("_start")).alias("late"),
    )
    out = files.join(counts, "file_id", "left").fillna(0, ["notices", "dated", "late"])
    out = out.withColumn("late", F.when(F.col("_start").isNotNull(), F.col("late")))
    return out.select(
        "file_id", "bank", "period", "notices", "dated", "late",
        F.try_divide(F.col("late").cast("double"), F.col("dated")).alias("late_share"),
    )


LATE_ARRIVALS_SQL = r"""
WITH f AS (
    SELECT file_id, bank, period, CASE WHEN regexp_matches(period, '^[0-9]{4}-S[12]$') THEN
        make_timestamp(CAST(period[1:4] AS BIGINT), CASE WHEN period[7:7] = '1' THEN 1 ELSE 7 END, 1, 0, 0, 0) END AS start
    FROM delivery_files
), c AS (
    SELECT f.file_id, f.bank, f.period, count(d.file_id) AS notices, count(d.fecha_banco) AS dated,
        CASE WHEN f.start IS NOT NULL THEN count(*) FILTER (WHERE d.fecha_banco < f.start) END AS late
    FROM f LEFT JOIN deliveries d ON d.file_id = f.file_id GROUP BY f.file_id, f.bank, f.period, f.start
)
SELECT *, CASE WHEN dated > 0 THEN late / dated END AS late_share FROM c
"""


def resent_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notice ids delivered in several files with a changed status: first and latest status, and the files.

    Rows are first reduced to one per id and file, so that the lists kept for
    an id grow with the number of files, not of deliveries.
    """
    raw = F.col("estado_embargo")
    rows = read_table(spark, data_dir, "deliveries").filter(F.col("id").isNotNull()).select(
        "id", "file_id", "line_no", F.coalesce(canonical_status(raw), category(raw)).alias("status")
    )
    per_file = rows.groupBy("id", "file_id").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("status", "line_no").alias("first"), F.max_by("status", "line_no").alias("last"),
        # A struct keeps a null status in the set.
        F.collect_set(F.struct("status")).alias("statuses"),
    )
    files = read_table(spark, data_dir, "delivery_files").select("file_id", "received_at", F.lit(False).alias("known"))
    order = F.struct(F.coalesce("known", F.lit(True)), "received_at", "file_id")
    per_id = per_file.join(files, "file_id", "left").withColumn("order", order).groupBy("id").agg(
        F.sum("n").alias("deliveries"), F.min_by("first", "order").alias("first_status"), F.max_by("last", "order").alias("latest_status"),
        F.sort_array(F.collect_list("order"))["file_id"].alias("files"),
        F.size(F.array_distinct(F.flatten(F.collect_list("statuses")))).alias("changes"),
    )
    return per_id.filter((F.size("files") > 1) & (F.col("changes") > 1)).drop("changes")


RESENT_NOTICES_SQL = f"""
WITH s AS (
    SELECT d.id, d.file_id, coalesce({canonical_status_sql('d.estado_embargo')}, {category_sql('d.estado_embargo')}) AS status,
        row_number() OVER (PARTITION BY d.id ORDER BY f.file_id IS NULL, f.received_at, d.file_id, d.line_no) AS place
    FROM deliveries d LEFT JOIN delivery_files f ON f.file_id = d.file_id WHERE d.id IS NOT NULL
), firsts AS (SELECT id, file_id, min(place) AS place FROM s GROUP BY id, file_id
), listed AS (SELECT id, list(file_id ORDER BY place) AS files FROM firsts GROUP BY id
), g AS (
    SELECT id, count(*) AS deliveries, arg_min_null(status, place) AS first_status, arg_max_null(status, place) AS latest_status
    FROM s GROUP BY id HAVING count(DISTINCT coalesce(status, '')) > 1
)
SELECT g.*, files FROM g JOIN listed USING (id) WHERE len(files) > 1
"""


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each status of a notice held, from a stored history that takes in further files."""
    table = table_folder(spark, "status_history", data_dir)
    history.merge(read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "delivery_files"), table)
    return stored(history.periods(spark, table), "status_periods")


STATUS_HISTORY_SQL = f"""
WITH s AS (
    SELECT d.id, f.received_at, coalesce({canonical_status_sql('d.estado_embargo')}, {category_sql('d.estado_embargo')}) AS status,
        row_number() OVER (PARTITION BY d.id, f.received_at ORDER BY d.file_id DESC, d.line_no DESC) AS place
    FROM deliveries d JOIN delivery_files f ON f.file_id = d.file_id WHERE d.id IS NOT NULL
), m AS (
    SELECT id, status, received_at, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS new
    FROM s WHERE place = 1 WINDOW w AS (PARTITION BY id ORDER BY received_at)
)
SELECT id, status, received_at AS valid_from, lead(received_at) OVER (PARTITION BY id ORDER BY received_at) AS valid_to FROM m WHERE new
"""
