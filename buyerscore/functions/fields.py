"""Strict parsing of string fields. Spark's casts are too permissive for bulk loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
TIMESTAMP_PATTERN = f"{DATE_PATTERN} {TIME_OF_DAY_PATTERN}"


def full_match_sql(text: str, pattern: str) -> str:
    """Build SQL for a full regex match. Unlike ``$``, the end anchor rejects a trailing newline."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def parse_field_sql(text: str, data_type: DataType) -> str:
    """Build SQL to cast a well-formed field. Invalid values such as February 30 become null."""
    value = (
        f"substring_index({text}, '.', 1)"
        if isinstance(data_type, IntegralType)
        else text
    )
    return f"try_cast({value} AS {data_type.simpleString()})"


def canonical_phone(phone: str, num_digits: int = 10) -> Column:
    """Extract the national number as the last ``num_digits`` ASCII digits. Null if too short."""
    digits = f"regexp_replace({phone}, '[^0-9]+', '')"
    return F.expr(
        f"CASE WHEN length({digits}) >= {num_digits} THEN right({digits}, {num_digits}) END"
    )
