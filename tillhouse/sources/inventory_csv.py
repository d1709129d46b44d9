"""Parse the daily inventory CSV files line by line, so no record is silently dropped."""

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import (
    parse_text,
    is_blank,
    string_struct_type,
    with_parsed,
)
from tillhouse.sources.schemas import STOCK_COUNT

FILE_PATTERN = "inventory_*.csv"
POSITION_TYPE = "struct<part string, block_start bigint, line bigint>"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "corrupt"}


def file_name(file_date: date) -> str:
    """Return the inventory file name for a date."""
    return FILE_PATTERN.replace("*", file_date.isoformat())


def date_of(name: str) -> date | None:
    """Parse the date from a file name, or return None if it has no valid date."""
    with suppress(ValueError):
        return datetime.strptime(name, FILE_PATTERN.replace("*", "%Y-%m-%d")).date()


def format_file_name(file_date: Column) -> Column:
    """Build the inventory file name from a date column."""
    return F.format_string(FILE_PATTERN.replace("*", "%s"), file_date.cast("string"))


def parse_file_date(path: Column) -> Column:
    """Extract the date from a file path column."""
    return parse_text(F.regexp_extract(path, r".*/inventory_([\d-]+)\.csv", 1), "date")


def line_position() -> Column:
    """Return a line's file position as `POSITION_TYPE`. Text has no line numbers, but each block is read in order."""
    part = F.regexp_extract("file_path", r".*/inventory_[\d-]+\.csv(.*)", 1)
    return F.struct(
        part.alias("part"), "block_start", F.monotonically_increasing_id().alias("line")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `line` into a `fields` struct of strings, skipping blank lines and headers anywhere in the file."""
    line = F.regexp_replace("line", r"\r\z", "")
    schema = F.lit(string_struct_type(*STOCK_COUNT, "corrupt"))
    parsed_df = with_parsed(
        lines_df.filter(~is_blank(F.col("line"))),
        "fields",
        F.from_csv(line, schema, _CSV_OPTIONS),
    )
    return parsed_df.filter(~F.col("fields.sku_id").eqNullSafe("sku_id"))


def split_records(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into valid records and rejected lines, which don't have exactly the eight declared fields.

    All other input columns are passed through to both outputs.
    """
    is_valid = F.col("fields.corrupt").isNull()
    passthrough_cols = parsed_df.drop("line", "fields").columns
    valid_df = parsed_df.filter(is_valid).select(
        *passthrough_cols, *(f"fields.{name}" for name in STOCK_COUNT)
    )
    rejected_df = parsed_df.filter(~is_valid).select(
        *passthrough_cols, "line", F.lit("wrong_field_count").alias("reason")
    )
    return valid_df, rejected_df


def cast_stock_counts(df: DataFrame) -> DataFrame:
    """Cast the stock count columns to their declared types. Invalid values become null."""
    return df.withColumns(
        {
            name: parse_text(F.col(name), data_type)
            for name, data_type in STOCK_COUNT.items()
        }
    )
