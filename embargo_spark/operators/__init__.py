"""DataFrame-to-DataFrame building blocks of the jobs in ``embargo_spark.plans``."""
