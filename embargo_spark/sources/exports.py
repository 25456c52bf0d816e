"""Exports of report rows as CSV or JSON Lines, with the counts written."""

from __future__ import annotations

from pyspark.sql import DataFrame

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

_CSV = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: A CSV file whose values may hold line breaks is read by one task, so no file has more rows than this.
ROWS_PER_FILE = 500_000


def _counts(df: DataFrame, rows: int) -> DataFrame:
    return df.sparkSession.createDataFrame([(rows, len(df.columns))], "rows bigint, columns int")


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 CSV with a header; return one row of rows and columns written.

    Values with commas, quotes or line breaks are quoted with quotes
    doubled; timestamps are ISO text and nulls empty fields.  Rows are
    counted by reading the written files back as CSV, which also proves
    they parse.
    """
    (
        df.write.mode("overwrite")
        .options(**_CSV)
        .option("timestampNTZFormat", ISO_TIMESTAMP)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )
    rows = df.sparkSession.read.options(**_CSV).option("multiLine", True).csv(path).count()
    return _counts(df, rows)


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines with ISO timestamps and numeric amounts; return rows and columns.

    Line breaks inside values are escaped, so every line of the files is one row
    and the lines are counted without parsing them.
    """
    df.write.mode("overwrite").option("timestampNTZFormat", ISO_TIMESTAMP).json(path)
    rows = df.sparkSession.read.text(path).count()
    return _counts(df, rows)
