"""Reader and parser for ERP extracts: one invoice line per text line, with 47 unquoted fields delimited by ';'."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, size, split, trim, when

from billstrata.functions.parsing import parse_value
from billstrata.operators.checkpoints import checkpoint
from billstrata.operators.joins import summary_join
from billstrata.session import cache_per_spark_context
from billstrata.sources.schemas import RAW_BUSINESS_FIELDS

SEPARATOR = ";"
LINE_STATUSES = LOADED, BAD_FIELD_COUNT, BAD_VALUE = (
    "loaded",
    "bad_field_count",
    "bad_value",
)


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read UTF-8 text files as numbered extract lines. `received_at` is the file modification time in UTC.

    Spark splits large files into blocks. Each line number is the line's position within its block plus the line
    count of the preceding blocks, which avoids processing a whole file in a single task.
    """
    block_keys = ["file_path", "file_block_start"]
    lines = checkpoint(
        spark.read.text(path, recursiveFileLookup=True).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_file",
            "timestampadd(SECOND, unix_seconds(_metadata.file_modification_time), TIMESTAMP_NTZ '1970') AS received_at",
            "value AS line_text",
            "monotonically_increasing_id() AS place",
            *(f"_metadata.{name}" for name in block_keys),
        )
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - col("lines")
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.min("place").alias("first_place"))
        .select(
            *block_keys, (preceding_line_count + 1 - col("first_place")).alias("shift")
        )
    )
    lines_with_offsets = summary_join(lines, block_offsets, block_keys, "place")
    return lines_with_offsets.selectExpr(
        "source_file", "place + shift AS line_no", "received_at", "line_text"
    )


def _raw_field(index: int) -> Column:
    return expr(f"get(_fields, {index})")


@cache_per_spark_context
def _parsed_columns() -> tuple[Column, ...]:
    return tuple(
        (
            _raw_field(index)
            if field.is_text
            else parse_value(_raw_field(index), field.type)
        )
        for index, field in enumerate(RAW_BUSINESS_FIELDS)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a `status` column to each line. Only the format is validated: empty dates and numbers are accepted as null."""
    parse_failures = (
        _parsed_columns()[index].isNull() & (trim(_raw_field(index)) != "")
        for index, field in enumerate(RAW_BUSINESS_FIELDS)
        if not field.is_text
    )
    status = (
        when(size("_fields") != len(RAW_BUSINESS_FIELDS), BAD_FIELD_COUNT)
        .when(reduce(or_, parse_failures), BAD_VALUE)
        .otherwise(LOADED)
    )
    return (
        lines.withColumn("_fields", split("line_text", SEPARATOR))
        .withColumn("status", status)
        .drop("_fields")
    )


def parse_lines(validated_lines: DataFrame) -> DataFrame:
    """Replace `line_text` with Bronze's business columns. Strings are kept as is; malformed lines yield all nulls."""
    raw_fields = when(col("status") == LOADED, split("line_text", SEPARATOR))
    columns = (
        column.alias(field.name)
        for column, field in zip(_parsed_columns(), RAW_BUSINESS_FIELDS)
    )
    return (
        validated_lines.withColumn("_fields", raw_fields)
        .select("*", *columns)
        .drop("_fields", "line_text")
    )
