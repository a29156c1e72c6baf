"""Generate a small dataset with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted lines. Nulls, NaN, duplicates, window
boundaries and scorecard thresholds occur in every combination that the tables allow.
"""

from __future__ import annotations

import random
from datetime import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from buyerscore import schemas
from buyerscore.scorecard import BIN_LABELS
from buyerscore.sources.tables import INPUT_SCHEMAS, table_path
from tests.builders import RUN, days_ago

NAN = float("nan")

PHONES = [
    *(
        "",
        " ",
        "NA",
        "null",
        "a|b",
        'say "hi"',
        "back\\slash",
        "two\nlines",
        "é",
        "e\u0301",
    ),
    *("0000000001", " 0000000001", "+99 00000-00001", "००००००००००", "\uffff0000000002"),
    "\U0001f4de0000000002",
    *(f"00000001{number:02d}" for number in range(90)),
]
SKEWED_PHONE = "0000000000"

FUTURE_DAYS = [-4000, -70, -2, -1]
BOUNDARY_DAYS = [
    *FUTURE_DAYS,
    0,
    1,
    29,
    30,
    31,
    61,
    62,
    92,
    93,
    155,
    156,
    183,
    184,
    185,
    213,
    214,
]
TIMES_OF_DAY = [time(0), time(2, 30), time(17, 30), time(23, 59, 59, 999999)]
COUNTS = [
    None,
    -1,
    0,
    1,
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    10,
    11,
    16,
    19,
    20,
    49,
    50,
    90,
    91,
    180,
    365,
    366,
]
NUMBERS = [
    None,
    NAN,
    -250.0,
    0.0,
    0.4,
    0.5,
    0.55,
    0.7,
    0.8,
    0.81,
    10.0,
    20.0,
    30.0,
    30.01,
    99999.0,
]
RATINGS = [
    None,
    NAN,
    -1.0,
    -0.5,
    0.0,
    1.0,
    2.5,
    3.0,
    3.0000000000000004,
    4.0,
    4.2,
    4.6,
    5.0,
    5.5,
]
RATINGS += [4.6000000000000005, 5.0000001, 1e300, float("-inf")]
BAD_FIELDS = [
    *(
        "",
        " 4",
        "+4",
        "4.",
        ".5",
        "1e3",
        "12.0",
        "NaN",
        "४",
        "7\n",
        "9" * 19,
        'a"b',
        "a|b",
    ),
    *(
        "2024-02-30",
        "2024-8-5",
        "0000-01-01",
        "2024-08-01 24:00:00",
        "2024-08-01 10:00:60",
    ),
    *("2024-08-01T10:00:00", " 2024-03-10 02:30:00 ", "2024-08-01"),
]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def moment(self):
        days = (
            self.pick(BOUNDARY_DAYS)
            if self.random.random() < 0.4
            else self.random.randrange(420)
        )
        return days_ago(days, self.pick(TIMES_OF_DAY))

    def phone(self):
        return self.pick(
            [SKEWED_PHONE, None, self.pick(PHONES[:20]), self.pick(PHONES)]
        )

    def waybill(self, id_upper_bound):
        return {
            "awb_id": self.random.randrange(id_upper_bound),
            "customer_phone": self.phone(),
            "assigned_date_time": (
                self.moment() if self.random.random() < 0.95 else None
            ),
            "company_id": self.pick(
                [None, 1, self.random.randrange(6), self.random.randrange(60)]
            ),
            "shipment_total": self.pick(NUMBERS),
            "is_return": self.pick([None, 0, 1, 1, 1, 2]),
            "cod": self.pick([None, -1, 0, 0, 0, 0, 1]),
            "shipment_status_id": self.pick([None, 7, 7, 7, 7, 8, 10, 10]),
        }

    def figures(self, schema, phone):
        values_by_type = {schemas.LONG: COUNTS, schemas.DOUBLE: NUMBERS}
        values_by_column = {
            "customer_phone": [phone],
            "customer_rating": RATINGS,
            "rating_category": [
                None,
                "Good",
                "Fine",
                "Bad",
                "good",
                "absent",
                "unknown",
            ],
            "bins_rating": [None, "nan", *BIN_LABELS],
            "updated_at": [None, RUN.stamp, *[self.stamp()] * 8],
        }
        dates = [None, *(self.moment().date() for _ in range(9))]
        choices = {
            f.name: values_by_column.get(f.name, values_by_type.get(f.dataType, dates))
            for f in schema
        }
        return {name: self.pick(values) for name, values in choices.items()}

    def stamp(self):
        return days_ago(self.pick([1, 2, 3, 5, 6, 14, 15, 16]), self.pick(TIMES_OF_DAY))

    def with_copies(self, rows, *key_columns):
        unique_rows = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        duplicates = (
            self.random.choices(unique_rows, k=len(unique_rows) // 10)
            + unique_rows[:1] * 50
        )
        all_rows = unique_rows + duplicates
        return self.random.sample(all_rows, len(all_rows))

    def lines(self, rows):
        raw_lines = []
        for row in rows:
            fields = ["" if value is None else str(value) for value in row.values()]
            if self.random.random() < 0.3:
                fields[0] = '"{}"'.format(fields[0].replace('"', '""'))
            if self.random.random() < 0.4:
                fields[self.random.randrange(len(fields))] = self.pick(BAD_FIELDS)
            line = "|".join(fields).replace("nan", "").replace(".999999", "")
            raw_lines.append(
                self.pick([None, "", "|".join(row), line[:20], *[line] * 16])
            )
        return [
            {"line_id": line_id, "file_name": f"file {line_id % 7}", "raw_line": text}
            for line_id, text in enumerate(raw_lines)
        ]


def write_edge_case_tables(data_dir, seed=1):
    generator = _EdgeCaseGenerator(seed)

    def make_customer_rows(schema, *required_phones):
        return [
            generator.figures(schema, phone)
            for phone in [*required_phones, *generator.random.sample(PHONES, 80)]
        ]

    loaded_waybills = [
        generator.waybill(2500) | {"loaded_at": generator.moment()} for _ in range(3000)
    ]
    snapshots = [
        generator.figures(schemas.HISTORY, generator.phone() or "") for _ in range(1200)
    ]
    requests = [
        {
            "request_id": request_id,
            "customer_phone": generator.phone(),
            "requested_at": generator.pick([None, *[generator.stamp()] * 9]),
            "amount": generator.pick(NUMBERS),
        }
        for request_id in range(600)
    ]
    tables = {
        "shipments": generator.with_copies(loaded_waybills, "awb_id", "loaded_at"),
        "shipment_feed": generator.lines([generator.waybill(3000) for _ in range(600)]),
        "customer_features": make_customer_rows(
            schemas.FEATURES, None, *map(str, range(500))
        ),
        "staged_ratings": make_customer_rows(schemas.RATINGS, *map(str, range(400))),
        "rating_lines": generator.lines(
            make_customer_rows(schemas.RATINGS, *PHONES * 3)
        ),
        "rating_history": make_customer_rows(
            schemas.HISTORY, SKEWED_PHONE, *map(str, range(200, 600))
        ),
        "rating_snapshots": generator.with_copies(
            snapshots, "customer_phone", "updated_at"
        ),
        "benefit_requests": generator.with_copies(requests, "request_id"),
    }
    write_tables(data_dir, tables)


def write_tables(data_dir, tables):
    """Write all input tables. Any table missing from ``tables`` is written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, table_path(data_dir, name), write_statistics=False)
