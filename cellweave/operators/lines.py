"""Validation and parsing of raw text lines from source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.cells import CELL
from cellweave.functions.clock import DAY, bin_offset, utc_day
from cellweave.functions.rows import with_pushdown_barrier

# Source file format for packet events: the header, timestamp format and field validation patterns.
FACT_HEADER = "ts,identificator,code,lac,cellid"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}\z"
NUMBER_PATTERN = r"\A\d{1,18}\z"


def parse_fact_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header ``line_text`` into typed fact columns and a validation ``status``.

    The status is the first validation error, or 'ok'. Fact columns are null for invalid lines.
    Lines are split on every comma, with no trimming or quote handling. Malformed lines never fail
    the job.
    """
    field_names = FACT_HEADER.split(",")
    raw_fields = {
        name: F.get("_fields", index) for index, name in enumerate(field_names)
    }
    utc_timestamp = F.try_to_timestamp(
        F.concat(raw_fields["ts"], F.lit("Z")), F.lit(f"{TIME_FORMAT}X")
    )
    parsed_fields = {
        "ts": F.when(raw_fields["ts"].rlike(TIME_PATTERN), utc_timestamp),
        "identificator": F.nullif(raw_fields["identificator"], F.lit("")),
        **{
            name: F.when(
                raw_fields[name].rlike(NUMBER_PATTERN),
                raw_fields[name].try_cast("bigint"),
            )
            for name in CELL
        },
    }
    status = (
        F.when(F.col("_n_fields") != len(field_names), "bad_field_count")
        .when(F.isnull("ts"), "bad_time")
        .when(F.isnull("identificator"), "no_identificator")
        .when(F.isnull("code") | F.isnull("lac") | F.isnull("cellid"), "bad_cell")
        .otherwise("ok")
    )
    validated_cols = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in field_names
    ]
    return (
        lines.filter(F.col("line_text") != FACT_HEADER)
        .withColumn("_fields", F.split("line_text", ","))
        .select(
            *lines.columns,
            with_pushdown_barrier(_n_fields=F.size("_fields"), **parsed_fields),
        )
        .withColumn("status", status)
        .select(*lines.columns, "status", *validated_cols)
    )


def format_fact_line() -> Column:
    """Serialize a fact row in the source file format, without zero-padding the cell fields."""

    def format_time_part(unit_micros: int, modulus: int, width: int) -> Column:
        value = (
            F.call_function("div", bin_offset("ts", DAY), F.lit(unit_micros)) % modulus
        )
        return F.lpad(value.cast("string"), width, "0")

    seconds = F.concat_ws(
        ".", format_time_part(10**6, 60, 2), format_time_part(10**3, 1000, 3)
    )
    time_of_day = F.concat_ws(
        ":",
        format_time_part(3600 * 10**6, 24, 2),
        format_time_part(60 * 10**6, 60, 2),
        seconds,
    )
    timestamp = F.concat_ws(" ", utc_day().cast("string"), time_of_day)
    return F.concat_ws(
        ",", timestamp, "identificator", *(F.col(name).cast("string") for name in CELL)
    )


def audit_lines(lines: DataFrame, by: str = "file_path") -> DataFrame:
    """Return total, empty and distinct line counts, and total and maximum length, for each file."""
    length = F.length("line_text").cast("bigint")
    occurrences = F.col("count")
    return (
        lines.groupBy(by, "line_text")
        .count()
        .groupBy(by)
        .agg(
            F.sum(occurrences).alias("n_lines"),
            F.sum(F.when(length == 0, occurrences).otherwise(0)).alias("n_empty"),
            F.count("*").alias("n_distinct"),
            F.sum(length * occurrences).alias("n_chars"),
            F.max(length).alias("longest"),
        )
    )
