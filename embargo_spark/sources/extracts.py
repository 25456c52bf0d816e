"""Raw bank extracts: decode, split and repair lines, audit files and headers.

Extracts arrive as one row per physical line (``file_id``, ``line_no``,
``raw`` bytes).  Everything here is a narrow projection over those rows, so
a file's lines are processed wherever they sit, with no shuffle until the
per-file audit counts (one small partial aggregation per file).

Parsing rules:

- A line is UTF-8 when its bytes are valid UTF-8, else Latin-1; one
  trailing carriage return is dropped.
- Line 1 of every file is its header; it and empty lines carry no notice.
- Fields split at commas outside double quotes; quoted fields lose their
  quotes and doubled quotes become one.
- Short rows are padded with empty fields.  A row with 23+k fields has
  unquoted commas in its address: fields 5 to 5+k are joined back with
  commas into the address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embargo_spark.functions.text import strip
from embargo_spark.schema import ADDRESS_POSITION, NOTICE_COLUMNS, NOTICE_WIDTH
from embargo_spark.session import stored

# A field: a quoted run (followed by a comma or the end) or any run without commas.
# Possessive repeats keep long quoted fields from using the stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"$'


def read_lines(spark: SparkSession, paths: str | list[str], pattern: str = "*.csv") -> DataFrame:
    """(file_id, line_no, raw) for every line of the uncompressed extract files at ``paths``.

    ``paths`` is a folder, a path, a glob or a list of them; inside folders,
    only names matching ``pattern`` are read.  Files are named by their number
    (``17.csv``); another name gives the hash of its path as ``file_id``.  Lines
    end at newline bytes alone and keep all other bytes.  Raises when no file
    matches.

    Large files are read in blocks by many tasks.  A line's number is its place
    in its block plus the lines of earlier blocks, which takes one row per block.
    Spark's text reader drops a UTF-8 byte-order mark at the start of a file;
    the file is then three bytes longer than its lines, and the mark is put back.
    """
    files = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(paths)
    if not files.inputFiles():
        raise FileNotFoundError(f"no extract file matches {paths}")
    place = F.monotonically_increasing_id().alias("_place")
    staged = stored(
        files.select(
            F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"),
            F.col("_metadata.file_block_start").alias("_block"), place, F.col("value").cast("binary").alias("raw"),
        ),
        "extract_lines",
    )
    blocks = staged.groupBy("_path", "_block").agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"),
        F.max("_size").alias("_size"), F.sum(F.length("raw") + F.lit(1)).alias("_bytes"),
    )
    file = Window.partitionBy("_path")
    blocks = blocks.select(
        "_path", "_block",
        (F.sum("_n").over(file.orderBy("_block")) - F.col("_n") - F.col("_first") + 1).alias("_shift"),
        # A missing last newline makes the difference one smaller.
        (F.col("_size") - F.sum("_bytes").over(file) >= 2).alias("_marked"),
    )
    line_no = (F.col("_place") + F.col("_shift")).cast("int")
    number = F.regexp_extract("_path", r"/(\d+)\.[^/]*$", 1).try_cast("bigint")
    marked = F.col("_marked") & (line_no == 1)
    return staged.drop("_size").join(blocks, ["_path", "_block"]).select(
        F.coalesce(number, F.xxhash64("_path")).alias("file_id"),
        line_no.alias("line_no"),
        F.when(marked, F.concat(F.lit(b"\xef\xbb\xbf"), F.col("raw"))).otherwise(F.col("raw")).alias("raw"),
    )


def decoded_text(raw: Column) -> Column:
    """Text of a line: UTF-8 when valid, else Latin-1, minus one trailing CR."""
    utf8 = F.try_validate_utf8(raw.cast("string"))
    text = F.coalesce(utf8, F.decode(raw, "ISO-8859-1"))
    return F.regexp_replace(text, r"\r\z", "")


def decode_lines(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, text, encoding) for every line, header and empty lines included."""
    utf8 = F.try_validate_utf8(F.col("raw").cast("string"))
    return lines.select(
        "file_id", "line_no",
        decoded_text(F.col("raw")).alias("text"),
        F.when(utf8.isNotNull(), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
    )


def split_fields(text: Column) -> Column:
    """Fields of a CSV line as an array, quotes removed from quoted fields."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    return F.transform(
        raw_fields,
        lambda f: F.when(
            f.rlike(_QUOTED),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def repair_fields(fields: Column, width: int = NOTICE_WIDTH, absorb: int = ADDRESS_POSITION) -> Column:
    """Exactly ``width`` fields: pad short rows, fold surplus fields into the address."""
    n = F.size(fields)
    extra = n - F.lit(width)
    padded = F.concat(fields, F.array_repeat(F.lit(""), F.greatest(F.lit(width) - n, F.lit(0))))
    folded = F.concat(
        F.slice(fields, 1, absorb),
        F.array(F.array_join(F.slice(fields, F.lit(absorb + 1), extra + 1), ",")),
        F.slice(fields, extra + F.lit(absorb + 2), F.lit(width - absorb - 1)),
    )
    return F.when(n > width, folded).otherwise(padded)


def parse_rows(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row of 23 repaired text fields per data line, with field count and repair kind.

    ``keep`` names further columns of ``lines`` to carry along.
    """
    place = ["file_id", "line_no", *(keep or [])]
    decoded = lines.select(*place, decoded_text(F.col("raw")).alias("text"))
    data = decoded.filter((F.col("line_no") > 1) & (F.col("text") != ""))
    fields = data.select(*place, split_fields(F.col("text")).alias("_f"))
    n = F.size("_f")
    repaired = fields.select(
        *place,
        n.cast("int").alias("n_fields"),
        F.when(n < NOTICE_WIDTH, F.lit("padded")).when(n > NOTICE_WIDTH, F.lit("folded")).otherwise(F.lit("none")).alias("repair"),
        repair_fields(F.col("_f")).alias("_r"),
    )
    return repaired.select(
        *place, "n_fields", "repair",
        *[F.col("_r")[i].alias(c) for i, c in enumerate(NOTICE_COLUMNS)],
    )


def repair_counts(rows: DataFrame) -> DataFrame:
    """Per file of ``parse_rows``: data rows read, padded and folded."""
    return rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("repair") == "padded").alias("padded"),
        F.count_if(F.col("repair") == "folded").alias("folded"),
    )


def ingest_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: lines read, data rows, padded rows, folded rows and rows kept (zeros when empty)."""
    per_line = lines.select(
        "file_id",
        decoded_text(F.col("raw")).alias("text"),
        "line_no",
        F.when(F.col("line_no") > 1, split_fields(decoded_text(F.col("raw")))).alias("_f"),
    )
    is_row = (F.col("line_no") > 1) & (F.col("text") != "")
    counts = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_row).alias("rows"),
        F.count_if(is_row & (F.size("_f") < NOTICE_WIDTH)).alias("padded"),
        F.count_if(is_row & (F.size("_f") > NOTICE_WIDTH)).alias("folded"),
    )
    zero = F.lit(0).cast("long")
    return files.select("file_id", "file_name").join(counts, "file_id", "left").select(
        "file_id", "file_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("lines", "rows", "padded", "folded")],
        F.coalesce(F.col("rows"), zero).alias("kept"),
    )


def header_audit(files: DataFrame, lines: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Per file: required column names its header lacks (case and padding ignored)."""
    required = [c.lower() for c in (required or NOTICE_COLUMNS)]
    header = lines.filter(F.col("line_no") == 1).select(
        "file_id", F.regexp_replace(decoded_text(F.col("raw")), "^\ufeff", "").alias("_h")
    )
    names = header.select(
        "file_id",
        F.transform(F.split(F.col("_h"), ","), lambda x: F.lower(strip(x))).alias("_names"),
    )
    req = F.array(*[F.lit(c) for c in required])
    joined = files.select("file_id", "file_name").join(names, "file_id", "left")
    missing = F.when(
        F.col("_names").isNull(), req
    ).otherwise(F.filter(req, lambda c: ~F.array_contains(F.col("_names"), c)))
    return joined.select("file_id", "file_name", missing.alias("missing")).withColumn(
        "ok", F.size("missing") == 0
    )
