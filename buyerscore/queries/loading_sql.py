"""DuckDB SQL for the ingestion, validation and export queries."""

from buyerscore.queries.shared_sql import TODAY
from buyerscore.schemas import RATINGS, WAYBILLS

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DATETIME_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp": f"{_DATE_PATTERN} {_TIME_PATTERN}",
}


def _validate_lines_sql(
    split_lines_sql: str, column_types: dict[str, str], numeric_patterns: dict[str, str]
) -> str:
    """Build SQL to parse and validate lines with a ``fields`` array and a ``bad_quote`` flag."""
    validity_checks, select_exprs = [], []
    for position, (name, data_type) in enumerate(column_types.items(), start=1):
        raw_field = f"fields[{position}]"
        cast_input = (
            f"split_part({raw_field}, '.', 1)" if data_type == "bigint" else raw_field
        )
        cast_expr = f"try_cast(nullif({cast_input}, '') AS {data_type})"
        select_exprs.append(f"if(reject_reason IS NULL, {cast_expr}, NULL) AS {name}")
        if data_type in numeric_patterns:
            validity_checks.append(
                f"regexp_full_match({raw_field}, '({numeric_patterns[data_type]})?')"
            )
        elif data_type in _DATETIME_PATTERNS:
            format_check = (
                f"regexp_full_match({raw_field}, '{_DATETIME_PATTERNS[data_type]}')"
            )
            validity_checks.append(
                f"({raw_field} = '' OR {format_check} AND year({cast_expr}) >= 1)"
            )
    return f"""
        SELECT line_id,
               CASE WHEN bad_quote THEN 'bad_quote'
                    WHEN len(fields) IS DISTINCT FROM {len(column_types)} THEN 'field_count'
                    WHEN fields[1] = '' THEN 'missing_key'
                    WHEN ({" AND ".join(validity_checks)}) IS NOT TRUE THEN 'bad_value' END AS reject_reason,
               {", ".join(select_exprs)}
        FROM {split_lines_sql}"""


_FEED_LINES = """(
    SELECT line_id, string_split(raw_line, '|') AS fields, false AS bad_quote
    FROM shipment_feed WHERE starts_with(raw_line, 'awb_id|') IS NOT TRUE)"""

_RATING_LINES = r"""(
    SELECT line_id, regexp_extract(raw_line, '^("(?:[^"]|"")*")(?:\||$)', 1) AS quoted,
           raw_line[length(quoted) + 1:] AS rest, contains(rest, '"') AS bad_quote,
           if(quoted <> '', [replace(quoted[2:-2], '""', '"')] || string_split(rest, '|')[2:],
              string_split(rest, '|')) AS fields
    FROM rating_lines WHERE starts_with(raw_line, 'customer_phone|') IS NOT TRUE)"""

INGEST_SHIPMENT_FEED = _validate_lines_sql(
    _FEED_LINES,
    {
        field.name: field.dataType.simpleString().removesuffix("_ntz")
        for field in WAYBILLS
    },
    {"int": r"-?\d{1,9}", "bigint": r"-?\d{1,18}", "double": r"-?\d{1,18}(\.\d+)?"},
)

LOAD_RATINGS_DELIMITED = _validate_lines_sql(
    _RATING_LINES,
    {
        field.name: field.dataType.simpleString().removesuffix("_ntz")
        for field in RATINGS
    },
    {"bigint": r"-?\d{1,18}(\.0)?", "double": r"-?\d+(\.\d+)?([eE][-+]?\d+)?"},
)

LATEST_CORRECTIONS = f"""(
    SELECT * EXCLUDE (line_id, reject_reason), TIMESTAMP '2024-08-31 18:00:00' AS loaded_at
    FROM ({INGEST_SHIPMENT_FEED}) WHERE reject_reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY awb_id))"""

MERGE_SHIPMENT_FEED = f"""
    WITH winners AS {LATEST_CORRECTIONS}
    SELECT * FROM shipments ANTI JOIN winners USING (awb_id) UNION ALL SELECT * FROM winners"""

NORMALIZE_SHIPMENT_DATES = f"""
    WITH parsed AS (
        SELECT line_id, nullif(fields[3], '') AS date_text, trim(date_text, ' ') AS bare,
               regexp_full_match(bare, '{_DATE_PATTERN}([ T]{_TIME_PATTERN})?')
                   AND year(try_cast(bare[:10] AS DATE)) >= 1 AS readable
        FROM {_FEED_LINES})
    SELECT line_id, date_text, if(readable, try_cast(bare[:10] AS DATE), NULL) AS assigned_date,
           if(readable, replace(bare[:10], '-', ''), NULL) AS day_key,
           if(readable, bare[:10] || ' ' || (bare || ' 00:00')[12:16], NULL) AS minute_label
    FROM parsed"""

DEDUPE_SHIPMENTS = """
    SELECT *, count(*) OVER waybill AS copies, count(DISTINCT loaded_at) OVER waybill AS versions
    FROM shipments WINDOW waybill AS (PARTITION BY awb_id)
    QUALIFY row_number() OVER (PARTITION BY awb_id ORDER BY loaded_at DESC) = 1"""

PROFILE_SHIPMENT_LOADS = """
    SELECT loaded_at::DATE AS load_date, count(*) AS total_rows,
           count(*) - count(DISTINCT shipments) AS repeated_rows,
           count(*) FILTER (regexp_full_match(coalesce(customer_phone, ''), ' *')) AS no_phone,
           count(*) - count(assigned_date_time) AS no_time,
           count(*) FILTER (coalesce(shipment_status_id, 8) = 8) AS excluded_status,
           count(*) FILTER (coalesce(shipment_total, 0) <= 0 OR isnan(shipment_total)) AS bad_total,
           count(*) - count(*) FILTER (is_return IN (0, 1) AND cod IN (0, 1)) AS bad_flag,
           count(*) FILTER (assigned_date_time::DATE > loaded_at::DATE) AS future_rows,
           count(*) FILTER (epoch(loaded_at - assigned_date_time) > 86400) AS late_rows
    FROM shipments GROUP BY load_date"""

VALIDATE_FEATURE_TABLE = f"""
    WITH found AS (
        SELECT customer_phone, unnest([
            if(customer_phone IS NULL, 'no_phone', NULL),
            if(isnan(last_30_days_value) OR isnan(revenue_ltv) OR isnan(last_30_days_recency)
               OR isnan(last_5months_value) OR isnan(last_5months_revenue_ltv)
               OR isnan(last_5months_recency), 'not_a_number', NULL),
            if(last_assigned_date IS NULL OR last_30_days_recency + last_30_days_shipment
                   + last_30_days_company_count + last_30_days_is_return_shipment
                   + last_30_days_prepaid_orders IS NULL, 'missing_recent', NULL),
            if(least(last_30_days_shipment, last_5months_shipment) < 1
               OR least(last_30_days_is_return_shipment, last_30_days_prepaid_orders,
                        last_5months_is_return_shipment, last_5months_prepaid_orders) < 0
               OR greatest(last_30_days_is_return_shipment, last_30_days_prepaid_orders)
                   > last_30_days_shipment
               OR greatest(last_5months_is_return_shipment, last_5months_prepaid_orders)
                   > last_5months_shipment, 'bad_count', NULL),
            if((last_5months_shipment IS NULL) <> (last_5months_last_assigned_date IS NULL)
               OR (last_5months_shipment IS NULL) <> (last_5months_recency IS NULL),
               'partial_prior', NULL),
            if(first_shipment_date IS NULL, 'no_first_date', NULL),
            if(last_assigned_date > {TODAY}, 'future_date', NULL)]) AS defect
        FROM customer_features)
    SELECT * FROM found WHERE defect IS NOT NULL"""

EXPORT_RATINGS_DELIMITED = "SELECT * FROM staged_ratings"
