"""Small edge-case input tables. All rows, including the corrupt ones, are synthetic test data."""

import json
import math
import random
from dataclasses import astuple
from datetime import timedelta

from tests.support import jan, utc
from tidegust.catalog import STANDARD_CATALOG
from tidegust.functions.times import DAY, HOUR, MINUTE, epoch_millis

AS_OF = jan(31)
MICROSECOND = timedelta(microseconds=1)
STATIONS = ["a", "A", "a ", None, "ø" * 210]
FLOATS = ["a", "f2", "", None]

_BOUNDARY_TIMES = [
    AS_OF,
    AS_OF + MICROSECOND,
    AS_OF - 30 * DAY,
    AS_OF - 30 * DAY - MICROSECOND,
    AS_OF - 365 * DAY,
]
_BAD_TEXTS = [
    None,
    "",
    "  ",
    "calm",
    "NaN",
    "Infinity",
    "41F",
    "7,5",
    "２１",
    "1e999",
    "21\n",
    "5d",
]
_BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, -9999.0, 0.0, -0.0]
_GAP_MINUTE_WEIGHTS = {20: 9, 45: 9, 60: 9, 90: 2, 120: 2, 121: 1, 420: 0.3, 480: 0.3}
_DELAY_WEIGHTS = {
    -HOUR: 1,
    -MINUTE: 3,
    MICROSECOND: 9,
    HOUR: 3,
    HOUR + MICROSECOND: 3,
    7 * DAY: 5,
    400 * DAY: 1,
}
_EDGE_CASE_MILLIS = [None, -1, 0, 253402300799999, 253402300800000]
_POINT_VALUES = [
    "1.5",
    "-2",
    " 0.4in",
    "",
    "  ",
    "1e2x",
    "3e",
    None,
    "NaN",
    "~3",
    "1e999",
]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "measure_catalog": [astuple(entry) for entry in STANDARD_CATALOG][::-1],
        "weather_data": _with_gusts(
            _generate_feed(rng, STATIONS, _weather_values, _as_text)
        ),
        "temp_logger": _generate_feed(rng, FLOATS, _logger_values, _as_number),
        "water_quality": _generate_feed(rng, FLOATS, _probe_values, _as_number),
        "detection_rules": RULES,
        "stored_events": _stored_events(rng),
        "pending_points": _pending_points(rng),
        "result_pages": _result_pages(),
        "result_lines": [(n, n // 4, "wind", line) for n, line in enumerate(LINES)] * 2,
        "series_cells": CELLS,
    }


def make_extreme_value_tables():
    """Return the edge-case tables plus readings with extreme values and timestamps."""
    tables = make_edge_case_tables()
    values = [1.7e308, 1.7e308, -1.7e308, 1e300, -1e155, 1e19, 5e-324]
    times = [
        utc("0002-01-01"),
        utc("1969-12-31 23:59:59.5"),
        utc("9998-12-31"),
        jan(16),
        jan(24, 3),
    ]
    for name, encode in [
        ("weather_data", repr),
        ("temp_logger", float),
        ("water_quality", float),
    ]:
        tables[name] += [
            (time + i // 2 * HOUR, "a", measure_name, encode(value), jan(24))
            for measure_name in sorted({row[2] for row in tables[name]})
            for time in times
            for i, value in enumerate(values)
        ]
    return tables


def _weighted_choice(rng, weights):
    return rng.choices(list(weights), weights.values())[0]


def _weather_values(rng, hours):
    return {
        "wind": (
            20 + 4 * math.sin(hours / 5)
            if rng.random() < 0.7
            else rng.choice([20, 20.005])
        ),
        "rain": 15 * (int(hours) % 24) + rng.choice([0, 0, 0.1, 20]),
        "temp": rng.choice([37.995, 38, 37, -0.125, 101]),
        "Wind": 50,
    }


def _with_gusts(rows):
    """Append copies of the morning wind readings as "gust", a measure not in the catalog."""
    morning_wind = (row for row in rows if row[2] == "wind" and row[0].hour < 12)
    return rows + [(*row[:2], "gust", *row[3:]) for row in morning_wind]


def _logger_values(rng, hours):
    light = max(0, 900 * math.sin(hours * math.pi / 12)) * rng.random()
    stuck_overnight = not 3 <= hours % 24 <= 19
    return {"tempf": 38.5 if stuck_overnight else rng.gauss(38, 1), "lumensft2": light}


def _probe_values(rng, hours):
    salinity = 17500 + 900 * math.sin(hours / 2) + rng.gauss(0, 50)
    return {
        "tempf": rng.gauss(39, 0.5),
        "salinity": salinity,
        "ec": 1.05 * salinity + rng.gauss(0, 40),
        "tds": 2 * salinity + rng.gauss(0, 90),
    }


def _as_text(rng, value):
    if rng.random() < 0.08:
        return rng.choice([*_BAD_TEXTS, "-9999", "-0", "20.0000005", "21.", ".5"])
    return rng.choice(["{:.3f}", " {:.3f} ", "{:+.3f}", "{:.6e}"]).format(value)


def _as_number(rng, value):
    return rng.choice(_BAD_NUMBERS) if rng.random() < 0.02 else round(value, 7)


def _generate_feed(rng, devices, generate_values, encode):
    rows = []
    for device in devices:
        times = [*_BOUNDARY_TIMES, utc("2000-01-01 00:00:07")]
        # The middle burst of readings crosses the boundary between two 10,000-hour blocks.
        for start in (jan(1) - 10 * HOUR, utc("2023-08-13"), jan(15), jan(23), jan(29)):
            time = start
            while time < start + 56 * HOUR:
                times.append(time)
                time += _weighted_choice(rng, _GAP_MINUTE_WEIGHTS) * MINUTE
        for time in times:
            for name, value in generate_values(rng, time.timestamp() / 3600).items():
                delay = _weighted_choice(rng, _DELAY_WEIGHTS)
                row = (time, device, name, encode(rng, value), time + delay)
                rows += [row] * rng.choice([1, 1, 2])
                if rng.random() < 0.05:
                    rows.append(
                        (time, device, name, encode(rng, value + 1), time + delay)
                    )
    rng.shuffle(rows)
    return rows


RULES = [
    (1, "sustained", "wind", "1h", "30d", "20", "threshold", "high"),
    (2, "rate", "rain", "1h", "365d", " 1.5e1 ", "rateofchange", "high"),
    (3, "sustained", "wind", "1s", "99999d", "+20.005", "threshold", "severe"),
    (4, "rate", "rain", "7h", "00400d", "-.1", "rateofchange", "low"),
    (5, "sustained", "watertemp", "7d", "365d", "0", "threshold", "high"),
    (6, "rate", "watertemprt", "90m", "500h", "0.1", "threshold", "high"),
    (7, "rate", "wind", "1h", "30d", "1", "threshold", "high"),
    (-1, "Rate", "wind", "1h", "30d", "1", "threshold", "high"),
    (9, "rate", None, "1h", "30d", "1", "a", "b"),
    (10, "rate", "ec", "0m", "30d", "1", "a", "b"),
    (11, "rate", "ec", "1h\n", "30d", "1", "a", "b"),
    (12, "rate", "ec", "1h", "100000d", "1", "a", "b"),
    (13, "rate", "ec", "1h", "1d", "1e999", "a", "b"),
    (14, "rate", "ec", "1h", "1d", "1", "", "b"),
    (15, None, None, None, None, None, None, None),
]

_EVENT_KINDS = [
    ("threshold", "high", "wind", "wind"),
    ("rateofchange", "high", "rain", "rain"),
    ("threshold", "high", "watertemp", "tempf"),
    ("threshold", "high", "watertemprt", "tempf"),
    ("threshold", "high", "humidity", "humidity"),
]
_EVENT_TIMES = [
    jan(1),
    jan(2),
    jan(16),
    jan(23, 7, 31),
    jan(31),
    utc("2023-01-31"),
    utc("2023-06-01"),
]


def _stored_events(rng):
    rows = {}
    for _ in range(900):
        *event_kind, measure_name = rng.choice(_EVENT_KINDS)
        key = (*event_kind, rng.choice(STATIONS), rng.choice(_EVENT_TIMES))
        version = epoch_millis(AS_OF) + rng.choice(
            [-(10**9), -(10**8), -70_000, -3, -2, -1, -1, 0, 1]
        )
        value = rng.choice([1.0, 1.0, 1.0, 2.5, 0.1234565, 1e21, math.nan, math.inf])
        rows[key, version] = (
            *key,
            measure_name,
            value,
            rng.choice(["1", "1", "NaN"]),
            "0",
            version,
        )
    return [*rows.values(), *list(rows.values())[::5]]


def _pending_points(rng):
    rows = []
    for i in range(700):
        event_type, classification, measure, _ = rng.choice(_EVENT_KINDS)
        x = epoch_millis(rng.choice(_EVENT_TIMES + [jan(9)]))
        rows.append(
            (
                i * 997 - 5000,
                rng.choice([1, 1, 1, 2, i]),
                *_weighted_choice(
                    rng,
                    {
                        (event_type, classification): 20,
                        ("", "high"): 1,
                        (event_type, None): 1,
                    },
                ),
                _weighted_choice(rng, {measure: 30, None: 1}),
                rng.choice(STATIONS),
                _weighted_choice(rng, {x: 30, **dict.fromkeys(_EDGE_CASE_MILLIS, 1)}),
                rng.choice(_POINT_VALUES),
                rng.choice(["1", "NaN"]),
                "0",
                AS_OF + rng.choice([-2000, -1, 0, 999, 1000]) * MICROSECOND,
            )
        )
    return rows + rows[::7]


def make_column_info(name=None, **column_type):
    name_field = {} if name is None else {"Name": name}
    return {**name_field, "Type": column_type or {"ScalarType": "VARCHAR"}}


def make_cell(value):
    if value is None:
        return {"NullValue": True}
    return value if isinstance(value, dict) else {"ScalarValue": value}


def make_result_page(columns, rows, next_token=None, **json_kwargs):
    document = {
        "Rows": [{"Data": [make_cell(value) for value in row]} for row in rows],
        "ColumnInfo": [
            make_column_info(column) if isinstance(column, str) else column
            for column in columns
        ],
    }
    return json.dumps(
        document if next_token is None else {**document, "NextToken": next_token},
        **json_kwargs,
    )


def _result_pages():
    event_rows = [
        ["1704067200000", "2.5", "2 13:00:00.000000000", 'ø"q'],
        ["0", "1e1", "-2.5", None, "beyond the last column"],
        ["5", "1", None],
        ["-1", "1", "1"],
        ["1.5", "1", "1"],
        ["5", "NaN", "1"],
        ["5"],
        [],
    ]
    event_columns = ["x", "y", "eventParm1", "source"]
    reading_rows = [
        ["2024-01-31 00:00:00.000000000", "a", "1"],
        ["2024-01-31 00:00:00.000000000", None, "1"],
        ["2022-05-01 00:00:00.123456789", None, "calm"],
        ["2022-05-01 00:00:00.123456789", None, "2"],
        ["2022-05-01 00:00:00.123456000", None, "3"],
        ["2022-02-30 00:00:00.000000000", "a", "4"],
    ]
    reading_columns = ["time", "sensorid", "measure_value::double"]
    points = [
        {"Time": "2023-05-14 15:00:00.000000999", "Value": make_cell("1.5")},
        {"Time": "yesterday", "Value": make_cell(None)},
        {"Time": "2023-05-14 16:00:00.000000000", "Value": make_cell("NaN")},
    ]
    trend_column = make_column_info(
        "trend", TimeSeriesMeasureValueColumnInfo=make_column_info()
    )
    trend_rows = [
        [{"TimeSeriesValue": points}, "a"],
        [{"TimeSeriesValue": points}],
        [None],
        [{"TimeSeriesValue": []}],
    ]
    grid_column = make_column_info(
        "grid", ArrayColumnInfo=make_column_info(ArrayColumnInfo=make_column_info())
    )
    nested_columns = [
        grid_column,
        make_column_info("r", RowColumnInfo=[make_column_info("p"), grid_column]),
        make_column_info(),
    ]
    grid_value = {
        "ArrayValue": [
            {"ArrayValue": [make_cell("1"), make_cell(None)]},
            make_cell(None),
            {"ArrayValue": []},
        ]
    }
    nested_rows = [
        [grid_value, {"RowValue": {"Data": [make_cell("a, b=c"), grid_value]}}, "7"],
        [None] * 3,
    ]

    def make_linked_page(row_count, next_token):
        return make_result_page(
            ["x", "x", "y"], [["1", "2", "3"]] * row_count, next_token
        )

    pages = [
        (1, "threshold", "wind", None, '{"ColumnInfo": [], "Rows": [{"Da'),
        (1, "threshold", "wind", None, make_result_page(event_columns, [], "t1")),
        (
            1,
            "threshold",
            "wind",
            "t1",
            make_result_page(event_columns, event_rows, "", indent=1),
        ),
        (1, "threshold", "wind", "t1", make_result_page(event_columns, event_rows[:1])),
        (2, "rateofchange", "fog", None, make_result_page(event_columns, event_rows)),
        (
            3,
            "readings",
            "salinity",
            None,
            make_result_page(reading_columns, reading_rows, "lost"),
        ),
        (
            3,
            "readings",
            "salinity",
            "later",
            make_result_page(reading_columns, reading_rows[::-1]),
        ),
        (
            4,
            "series",
            "wind",
            None,
            make_result_page([trend_column, "source"], trend_rows),
        ),
        (5, "summary", "tds", "", make_result_page(nested_columns, nested_rows)),
        (6, "rateofchange", "rain", None, make_linked_page(1, "0")),
        *(
            (6, "rateofchange", "rain", str(n), make_linked_page(n % 3, str(n + 1)))
            for n in range(8)
        ),
        (6, "rateofchange", "rain", "8", make_linked_page(2, "3")),
        (6, "rateofchange", "rain", "stray", make_linked_page(2, "5")),
        (8, "rateofchange", "rain", None, MALFORMED_BODY),
        *((7, "threshold", "wind", None, body) for body in UNPARSEABLE_BODIES),
    ]
    rows = [(i, *page) for i, page in enumerate(pages)]
    return rows + rows[::2]


# Parseable, although some of its columns, rows and cells are not JSON objects.
MALFORMED_BODY = json.dumps(
    {
        "ColumnInfo": [7, make_column_info("x"), make_column_info("y")],
        "Rows": [
            1,
            None,
            {"Data": {}},
            {"Data": ["text", make_cell("5"), make_cell("6")]},
        ],
    }
)

UNPARSEABLE_BODIES = [
    None,
    " \n",
    '{"message": "too many requests"}',
    '{"ColumnInfo": [], "Rows": {}}',
    '{"ColumnInfo": [], "Rows": []} and more',
    '{"ColumnInfo": [], "Rows": []}}',
    '{"ColumnInfo": [], "Rows": []',
    "{'ColumnInfo': [], 'Rows': []}",
    '[{"ColumnInfo": [], "Rows": []}]',
    '{"ColumnInfo": [], "Rows": [{"Data": [{"ScalarValue": oops}]}]}',
    # Bodies with trailing content after the top-level JSON object.
    make_result_page(["x"], [["1"]]) + ',"NextToken":"t"',
    make_result_page(
        [make_column_info(ArrayColumnInfo=make_column_info())], [[{"ArrayValue": []}]]
    )
    + ',"NextToken":"t"',
    make_result_page(["x"], [["1"]]) + ',"closed":true}',
    make_result_page(["x"], [["1"]]) + "]",
]

LINES = [
    None,
    "",
    " , ,=3",
    "x=1, y=2.5, eventParm1=2 03:00:00",
    "x=17.9,\ty = 12.5mph ,eventParm1=NULL\r\n",
    "x=+5, y=12.5, eventParm1=-2.5",
    "x=6, y=-1e1, eventParm1=-0.4",
    "x=7, y=-10, eventParm1",
    "x=9223372036854775808, y=1",
    "x=-9223372036854775808, y=1e999, eventParm1=1e20",
    "x=1, Y=2, xx=3, a=b=c, x",
    "y=1, y=2, x=3, x=4, note=x=5, y=, y=.5e",
    "x=3, " + "filler=z, " * 3000 + "y=4",
]

CELLS = [
    (1, "wind", None, None, None, None, None),
    (2, "wind", "a, b=ø", [], [], [[], None, [None, -0.0, 100.0]], (None, None)),
    (
        3,
        "rain",
        "",
        [
            (jan(2), 2.0),
            None,
            (None, 1.0),
            (jan(1), math.nan),
            (jan(1, 0, 30), 5.0),
            (jan(2), -1.0),
        ],
        ["", None],
        [[0.0000005, -0.0000004, 1e21, 1.5e300, math.nan, math.inf, -math.inf]],
        ("Velk 2", (40, True)),
    ),
    (
        4,
        "rain",
        "a",
        [(jan(1), None), (jan(3), math.inf), (jan(4), 1.0)],
        ["x"],
        [],
        ("", (None, False)),
    ),
]
