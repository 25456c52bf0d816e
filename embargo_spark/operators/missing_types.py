"""Fill in unusable garnishment types with a classifier that is trained once and stored.

Senders and statuses enter the model by how often their notices were judicial in
training, kept as small tables beside it, so a value never seen there counts
like the average and no list of values has to fit in the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embargo_spark.functions.calendar import month_cos, month_sin
from embargo_spark.functions.categories import TYPE_ORDER, canonical_type
from embargo_spark.session import stored

RATED = ["entidad_remitente", "estado_embargo"]
#: Rows of the average type that each sender or status starts with, so that few rows say little.
PRIOR_ROWS = 10.0
INPUTS = [*[f"{c}_odds" for c in RATED], "mes_sin", "mes_cos", "importe", "es_cliente"]


@dataclass
class TypeModel:
    """``rates`` has (column, value, odds); ``average`` is the log odds of a judicial notice in training."""

    rates: DataFrame
    average: float
    regression: LogisticRegressionModel

    def save(self, path: str) -> None:
        """Write the model to an empty or new folder."""
        spark = self.rates.sparkSession
        self.rates.write.parquet(f"{path}/rates")
        spark.createDataFrame([(self.average,)], "average double").coalesce(1).write.parquet(f"{path}/average")
        self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TypeModel:
        """Read a stored model."""
        rates = spark.read.schema("column string, value string, odds double").parquet(f"{path}/rates")
        average = spark.read.schema("average double").parquet(f"{path}/average").first()["average"]
        return cls(rates, average, LogisticRegressionModel.load(f"{path}/regression"))


def _inputs(notices: DataFrame, rates: DataFrame, average: float) -> DataFrame:
    """Add the model's inputs; undated notices have no season and a missing sender or status counts as average."""
    out = notices
    for c in RATED:
        known = rates.filter(F.col("column") == c).select(F.col("value").alias(c), F.col("odds").alias(f"{c}_odds"))
        out = out.join(known, c, "left").withColumn(f"{c}_odds", F.coalesce(f"{c}_odds", F.lit(average)))
    month = F.month("fecha_banco")
    amount = F.col("montoaembargar").cast("double")
    out = out.withColumns({
        "mes_sin": F.coalesce(month_sin(month), F.lit(0.0)), "mes_cos": F.coalesce(month_cos(month), F.lit(0.0)),
        "importe": F.signum(amount) * F.log1p(F.abs(amount)), "es_cliente": F.coalesce(F.col("es_cliente"), F.lit(0)).cast("double"),
    })
    return VectorAssembler(inputCols=INPUTS, outputCol="_features").transform(out)


def fit(notices: DataFrame) -> TypeModel | None:
    """Train on the normalised notices that have a canonical type; None if they have fewer than two types."""
    used = [*RATED, "fecha_banco", "montoaembargar", "es_cliente"]
    judicial = (canonical_type(F.col("tipo_embargo")) == TYPE_ORDER[0]).cast("double").alias("judicial")
    known = stored(notices.select(*used, judicial).filter("judicial is not null"), "type_training")
    rows, share = known.agg(F.count("*"), F.avg("judicial")).first()
    if not rows or share in (0.0, 1.0):
        return None
    long = known.select("judicial", *RATED).unpivot(["judicial"], RATED, "column", "value").filter("value is not null")
    counts = long.groupBy("column", "value").agg(F.sum("judicial").alias("yes"), F.count("*").alias("n"))
    odds = F.log((F.col("yes") + PRIOR_ROWS * share) / (F.col("n") - F.col("yes") + PRIOR_ROWS * (1 - share)))
    rates = stored(counts.select("column", "value", odds.alias("odds")), "type_rates")
    average = math.log(share / (1 - share))
    regression = LogisticRegression(featuresCol="_features", labelCol="judicial", maxIter=50, regParam=1e-4)
    return TypeModel(rates, average, regression.fit(_inputs(known, rates, average).select("_features", "judicial")))


def fill(model: TypeModel, notices: DataFrame) -> DataFrame:
    """The normalised notices without a canonical type, with the likelier ``tipo`` and its ``probability``."""
    missing = notices.filter(canonical_type(F.col("tipo_embargo")).isNull())
    scored = model.regression.transform(_inputs(missing, model.rates, model.average))
    yes = vector_to_array("probability")[1]
    return scored.select(
        "id", "entidad_remitente", F.when(yes >= 0.5, TYPE_ORDER[0]).otherwise(TYPE_ORDER[1]).alias("tipo"), F.greatest(yes, 1 - yes).alias("probability"),
    )
