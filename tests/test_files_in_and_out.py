"""Tests for readers, line validation and delimited export. The malformed lines are synthetic."""

from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerscore import build_features, rate_customers, schemas
from buyerscore.plans.loading import load_lines, merge_feed, validate_and_store_features
from buyerscore.sources.export import export_delimited
from buyerscore.sources.lines import (
    RATING_LINES,
    SHIPMENT_LINES,
    validate_lines,
    parse_shipment_dates,
)
from buyerscore.sources.shipment_store import ShipmentStore
from buyerscore.sources.stored_table import StoredTable
from buyerscore.sources.tables import read_shipments, create_small_dataframe
from tests.builders import RUN, days_ago, lines, shipment, shipments
from tests.support import assert_same_rows, collect_by_key, session_settings

VALID_LINE = "7|0012|2024-08-01 10:00:00|3|12.50|0|1|7"


def replace_field(position, text):
    fields = VALID_LINE.split("|")
    fields[position] = text
    return "|".join(fields)


def collect_validation_results(spark, raw_lines, line_format):
    return (
        validate_lines(lines(spark, raw_lines), line_format)
        .orderBy("line_id")
        .collect()
    )


@pytest.fixture
def tables(spark, tmp_path):
    return [
        StoredTable(spark, str(tmp_path / name)) for name in ("table", "quarantine")
    ]


def test_shipment_lines_get_first_matching_reject_reason(spark):
    invalid_timestamps = (
        "2023-02-29 10:00:00",
        "2024-08-01 24:00:00",
        "0000-01-01 00:00:00",
        "2024-08-01",
    )
    expected = {
        None: [
            VALID_LINE,
            "-7|||||||",
            replace_field(1, ' "x" '),
            replace_field(0, "9" * 18),
        ],
        "field_count": [None, "", VALID_LINE + "|", "|x", VALID_LINE.replace("|", ",")],
        "missing_key": ["|||||||", "|x|junk|||||"],
        "bad_value": [
            *(replace_field(0, text) for text in (" 7", "+7", "7.0", "७", "9" * 19)),
            *(replace_field(2, text) for text in invalid_timestamps),
            *(replace_field(4, text) for text in ("1.", ".5", "1e3", "NaN")),
            *(replace_field(7, text) for text in ("7\n", "1" * 10)),
        ],
    }
    for reason, raw_lines in expected.items():
        rows = collect_validation_results(
            spark, ["awb_id|customer_phone", *raw_lines], SHIPMENT_LINES
        )
        assert [row.reject_reason for row in rows] == [reason] * len(raw_lines)
        assert all((row.awb_id is None) == bool(reason) for row in rows)


def test_quotes_must_enclose_entire_phone_field(spark):
    long_phone = 'x"' * 50_000
    expected = {
        '"a|b"': (None, "a|b"),
        '"say ""hi"""': (None, 'say "hi"'),
        '""""': (None, '"'),
        '"{}"'.format(long_phone.replace('"', '""')): (None, long_phone),
        '""': ("missing_key", None),
        '"open': ("bad_quote", None),
        '"a""': ("bad_quote", None),
        '"a"b': ("bad_quote", None),
        'a|"b"': ("bad_quote", None),
        "a|b": ("field_count", None),
    }
    rows = collect_validation_results(
        spark, [phone + "|" * 35 for phone in expected], RATING_LINES
    )
    assert [(row.reject_reason, row.customer_phone) for row in rows] == list(
        expected.values()
    )


def test_rating_lines_accept_decimal_counts_and_scientific_notation(spark):
    line = "a|0001-01-01|999999999999999999.0||1.5e-07" + "|" * 31
    (row,) = collect_validation_results(spark, [line], RATING_LINES)
    actual = row.last_assigned_date, row.last_30_days_shipment, row.last_30_days_value
    assert actual == (date(1, 1, 1), 999999999999999999, 1.5e-07)


def test_load_stores_valid_rows_and_quarantines_invalid_lines(spark, tables):
    for _ in range(2):
        load_lines(
            lines(spark, [VALID_LINE, "junk"], "monday"), SHIPMENT_LINES, *tables
        )
    assert tables[0].read().collect() == [
        (7, "0012", datetime(2024, 8, 1, 10), 3, 12.5, 0, 1, 7)
    ]
    assert tables[1].read().collect() == [(1, "monday", "junk", "field_count")]


def test_merge_feed_upserts_by_waybill_and_rewrites_only_affected_months(spark, tables):
    existing_rows = [shipment("old", days, awb_id=7) for days in (40, 40, 100)]
    store = ShipmentStore(spark, tables[0].folder.path)
    store.adopt(
        shipments(spark, existing_rows + [shipment("other", 400, awb_id=8)] * 2)
    )
    parts_before = store.table.latest().parts
    feed = lines(spark, [VALID_LINE, replace_field(1, "new"), replace_field(3, "junk")])
    for _ in range(2):
        merged = merge_feed(feed, store, tables[1], loaded_at=days_ago(0))
    assert_same_rows(
        merged.select("awb_id", "customer_phone"), [(7, "new"), *[(8, "other")] * 2]
    )
    assert tables[1].read().count() == 1
    parts_after = store.table.latest().parts
    assert parts_after.keys() == {"2023-07-01", "2024-08-01"}
    assert parts_after["2023-07-01"] == parts_before["2023-07-01"]


def test_feature_validation_quarantines_invalid_rows_and_enforces_schema(spark, tables):
    features = build_features(
        shipments(spark, [shipment("sound", 1), shipment("early", -1)]), RUN
    )
    violations = validate_and_store_features(features, RUN, *tables)
    assert_same_rows(violations, [("early", "no_first_date"), ("early", "future_date")])
    assert [list(collect_by_key(table.read())) for table in tables] == [
        ["sound"],
        ["early"],
    ]
    wrong_type_df = features.withColumn(
        "shipments_ltv", features.shipments_ltv.cast("double")
    )
    with pytest.raises(
        schemas.SchemaError, match="shipments_ltv is double, expected bigint"
    ):
        validate_and_store_features(wrong_type_df, RUN, *tables)


def test_lenient_date_parsing_ignores_session_time_zone(spark):
    date_strings = [
        " 2024-03-10T02:30:59 ",
        "0001-01-01",
        "\t2024-03-10",
        "2024-03-10 02:30",
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        rows = parse_shipment_dates(
            lines(spark, [f"1|x|{text}" for text in date_strings])
        ).collect()
    assert [row[2:] for row in rows] == [
        (date(2024, 3, 10), "20240310", "2024-03-10 02:30"),
        (date(1, 1, 1), "00010101", "0001-01-01 00:00"),
        (None, None, None),
        (None, None, None),
    ]


EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "|",
    "\n",
    "\r",
    "a\r\nb",
    "\\N",
    "NA",
    "null",
]
EDGE_CASE_STRINGS += [
    "#x",
    "\ufeffx",
    "\0",
    "x\0 ",
    "\u00a0",
    "\u2028",
    "text",
    ' "x',
    'x" ',
    "x\r",
]
EDGE_CASE_NUMBERS = [
    None,
    -0.0,
    5e-324,
    0.1 + 0.2,
    1e23,
    float("inf"),
    float("-inf"),
    float("nan"),
]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text() | st.text('a |"\\\r\n'),
            st.floats(),
            st.none() | st.datetimes(datetime(1, 1, 2)),
            st.none() | st.dates(),
        ),
        min_size=20,
    )
)
def test_export_round_trip_is_lossless(spark, tmp_path_factory, generated_rows):
    rows = [
        (text, number, None, None)
        for text in EDGE_CASE_STRINGS
        for number in EDGE_CASE_NUMBERS
    ] + generated_rows
    schema = schemas.build_schema(
        text=schemas.STRING,
        number=schemas.DOUBLE,
        stamp=schemas.TIMESTAMP,
        day=schemas.DATE,
    )
    source_df = create_small_dataframe(spark, rows, schema)
    reloaded_df = export_delimited(
        source_df, str(tmp_path_factory.mktemp("export"))
    ).read()
    assert sorted(map(repr, reloaded_df.collect())) == sorted(
        map(repr, source_df.collect())
    )


def test_export_round_trips_all_short_special_character_combinations(spark, tmp_path):
    strings = [
        "".join(chars) for n in range(6) for chars in product('a |"\\\0\r\n', repeat=n)
    ]
    schema = schemas.build_schema(text=schemas.STRING, number=schemas.LONG)
    source_df = create_small_dataframe(
        spark, [(text, n) for n, text in enumerate(strings)], schema
    )
    assert_same_rows(export_delimited(source_df, str(tmp_path)).read(), source_df)


def test_export_overwrites_previous_export_and_can_be_bulk_loaded(spark, tmp_path):
    rows = [shipment(phone, 1) for phone in ("0012", "a|b", 'say "hi"')]
    ratings = rate_customers(build_features(shipments(spark, rows), RUN), RUN)
    export_delimited(ratings.union(ratings), str(tmp_path))
    folder = export_delimited(ratings, str(tmp_path)).files_folder()
    raw_lines = [row.value for row in spark.read.text(folder).collect()]
    assert raw_lines[0] == "|".join(schemas.RATINGS.names)
    loaded = validate_lines(lines(spark, raw_lines), RATING_LINES)
    assert_same_rows(loaded.select(*schemas.RATINGS.names), ratings)


@pytest.mark.parametrize("source_format", ["parquet", "orc", "json", "csv", "table"])
def test_reads_shipments_from_each_supported_format(spark, tmp_path, source_format):
    df = shipments(spark, [shipment("0012", 1), shipment(None, None, cod=None)])
    if source_format == "table":
        source = "shipments_in_the_catalog"
        df.createOrReplaceTempView(source)
    else:
        source = str(tmp_path / "shipments")
        df.write.format(source_format).option("header", True).save(source)
    actual = read_shipments(spark, source, source_format)
    assert actual.schema == schemas.SHIPMENTS
    assert_same_rows(actual, df.select(*schemas.SHIPMENTS.names))
