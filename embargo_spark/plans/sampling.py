"""Sampling jobs over the normalised notices, grouped by month label (null is one group)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from embargo_spark.operators import sampling
from embargo_spark.operators.cleaning import normalize_categories
from embargo_spark.session import read_table


def _normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_categories(read_table(spark, data_dir, "notices"))


def sample_month_fraction(spark: SparkSession, data_dir: str, frac: float = 0.3, seed: int = 42) -> DataFrame:
    """Exactly round-half-even(frac·n) notices of each month label, without replacement."""
    return sampling.sample_fraction(_normalized(spark, data_dir), ["mes"], frac, seed)


def sample_month_fraction_approx(spark: SparkSession, data_dir: str, frac: float = 0.3, seed: int = 42) -> DataFrame:
    """Each notice kept independently with probability ``frac`` (seeded, partition-independent)."""
    return sampling.sample_fraction_approx(_normalized(spark, data_dir), frac, seed)


def sample_month_cap(spark: SparkSession, data_dir: str, cap: int = 50, seed: int = 42) -> DataFrame:
    """At most ``cap`` notices of each month label, without replacement."""
    return sampling.sample_cap(_normalized(spark, data_dir), ["mes"], cap, seed)
