"""Schema validation for raw pipe-delimited lines.

Spark's CSV reader pads short lines, trims numbers and does not report why a line was rejected.
This module either parses each line into typed values or assigns it a single reject reason, so
malformed lines never fail the job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from buyerscore.distributed.codegen import break_codegen_method
from buyerscore.functions.dates import format_date_labels, try_parse_timestamp
from buyerscore.functions.fields import (
    DATE_PATTERN,
    TIMESTAMP_PATTERN,
    parse_field_sql,
    full_match_sql,
)
from buyerscore.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    QUARANTINE,
    RATINGS,
    STRING,
    TIMESTAMP,
    WAYBILLS,
)

# Matches a fully double-quoted first field. Possessive quantifiers avoid a regex stack overflow
# on long lines.
_QUOTED_KEY = r'\A"(?:[^"]++|"")*+"(?=\||\z)'


@dataclass(frozen=True)
class LineFormat:
    """A line's schema, with the key column first, and the validation regex for each data type."""

    schema: StructType
    forms: Mapping[DataType, str]
    key_may_be_quoted: bool = False

    def is_header(self) -> Column:
        """Return a boolean column that is true for header lines."""
        return F.expr(
            f"coalesce(startswith(raw_line, '{self.schema.names[0]}|'), false)"
        )

    def line_form(self) -> str:
        """Build a regex matching lines in which every field is empty or well formed."""
        patterns = {STRING: "[^|]+", **self.forms}
        return r"\|".join(f"(?:{patterns[field.dataType]})?" for field in self.schema)


SHIPMENT_LINES = LineFormat(
    WAYBILLS,
    {
        INT: "-?[0-9]{1,9}",
        LONG: "-?[0-9]{1,18}",
        DOUBLE: r"-?[0-9]{1,18}(\.[0-9]+)?",
        TIMESTAMP: TIMESTAMP_PATTERN,
    },
)

# These files come from data frames that write integer columns with nulls as floats, e.g. 12.0.
RATING_LINES = LineFormat(
    RATINGS,
    {
        LONG: r"-?[0-9]{1,18}(\.0)?",
        DOUBLE: r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
        DATE: DATE_PATTERN,
        TIMESTAMP: TIMESTAMP_PATTERN,
    },
    key_may_be_quoted=True,
)


def _split_fields(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Add ``bare`` (the line minus any quoted key), its ``fields`` and the unquoted ``key_text``."""
    quoted_key = F.lit("")
    if line_format.key_may_be_quoted:
        quoted_key = F.regexp_extract("raw_line", _QUOTED_KEY, 0)
    unquoted_key_sql = """replace(substr(quoted, 2, length(quoted) - 2), '""', '"')"""
    return (
        lines_df.withColumn("quoted", quoted_key)
        .selectExpr(
            "*",
            "IF(quoted = '', raw_line, substr(raw_line, length(quoted) + 1)) AS bare",
        )
        .selectExpr("*", r"split(bare, r'\|') AS fields")
        .selectExpr(
            "*", f"IF(quoted = '', get(fields, 0), {unquoted_key_sql}) AS key_text"
        )
    )


def _reject_reason(line_format: LineFormat) -> Column:
    schema = line_format.schema
    checks = [full_match_sql("bare", line_format.line_form())]
    for position, field in enumerate(schema):
        if field.dataType in (DATE, TIMESTAMP):
            expr = f"get(fields, {position})"
            checks.append(
                f"({expr} = '' OR {parse_field_sql(expr, field.dataType)} IS NOT NULL)"
            )
    return F.expr(f"""
        CASE WHEN {line_format.key_may_be_quoted} AND contains(bare, '"') THEN 'bad_quote'
             WHEN raw_line IS NULL OR size(fields) <> {len(schema)} THEN 'field_count'
             WHEN key_text = '' THEN 'missing_key'
             WHEN NOT ({" AND ".join(checks)}) THEN 'bad_value'
        END""")


def validate_lines(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Drop headers, parse valid lines into typed columns and flag invalid lines.

    Invalid lines keep their raw text and get the first applicable ``reject_reason``:
    ``bad_quote``, ``field_count``, ``missing_key`` or ``bad_value``. Empty fields become null, and
    whitespace is not trimmed.
    """
    schema = line_format.schema
    validated_df = _split_fields(
        lines_df.filter(~line_format.is_header()), line_format
    ).withColumn("reject_reason", _reject_reason(line_format))
    projected_df = break_codegen_method(
        validated_df.selectExpr(
            "line_id",
            "file_name",
            "IF(reject_reason IS NULL, NULL, raw_line) AS raw_line",
            "reject_reason",
            "IF(reject_reason IS NULL, key_text, NULL) AS key_text",
            "IF(reject_reason IS NULL, transform(fields, f -> nullif(f, '')), NULL) AS fields",
        )
    )
    raw_exprs = [
        "key_text",
        *(f"get(fields, {position})" for position in range(1, len(schema))),
    ]
    typed_exprs = [
        f"{parse_field_sql(expr, field.dataType)} AS {field.name}"
        for expr, field in zip(raw_exprs, schema, strict=True)
    ]
    return projected_df.selectExpr(*QUARANTINE.names, *typed_exprs)


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation, with their source line ID and file name."""
    return validated_df.filter("reject_reason IS NULL").drop(
        "raw_line", "reject_reason"
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their file name, raw text and reject reason."""
    return validated_df.filter("reject_reason IS NOT NULL").selectExpr(
        *QUARANTINE.names
    )


def parse_shipment_dates(lines_df: DataFrame) -> DataFrame:
    """Leniently parse the date of every shipment line, even if the line is otherwise invalid."""
    position = WAYBILLS.names.index("assigned_date_time") + 1
    labels = format_date_labels("moment")
    return (
        lines_df.filter(~SHIPMENT_LINES.is_header())
        .selectExpr(
            "line_id", f"nullif(split_part(raw_line, '|', {position}), '') AS date_text"
        )
        .withColumn("moment", try_parse_timestamp("date_text"))
        .select(
            "line_id",
            "date_text",
            F.col("moment").cast("date").alias("assigned_date"),
            labels["day_key"].alias("day_key"),
            labels["minute_label"].alias("minute_label"),
        )
    )
