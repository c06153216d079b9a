"""Test text rendering of tables and pages with Python reference implementations and round trips."""

import json
import math
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path

from tests.odd_network import (
    MALFORMED_BODY,
    UNPARSEABLE_BODIES,
    make_cell,
    make_column_info,
    make_result_page,
)
from tests.support import (
    executed_plan,
    jan,
    collect_records,
    sql_records,
    collect_tuples,
    view_records,
)
from tidegust.functions.times import epoch_millis
from tidegust.operators.lines import parse_fields, with_rendered_line
from tidegust.operators.page_lines import render_page_rows
from tidegust.operators.pages import summarize_page_layouts
from tidegust.plans.imports import PageImport
from tidegust.queries import pages, text
from tidegust.runtime import create_local_dataframe
from tidegust.sources.pages import (
    outline_pages,
    parse_outer_cells,
    parse_pages,
    filter_valid_pages,
)


def shown(value):
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return str(epoch_millis(value))
    if isinstance(value, list):
        return f"[{', '.join(map(shown, value))}]"
    if isinstance(value, float) and math.isfinite(value):
        rounded = Decimal(repr(value)).quantize(
            Decimal("1e-6"), ROUND_HALF_UP, Context(prec=400)
        )
        return f"{rounded:f}".rstrip("0").rstrip(".") if rounded else "0"
    return value if isinstance(value, str) else json.dumps(value)


def fields(row):
    return ", ".join(
        fields(value) if isinstance(value, dict) else f"{name}={shown(value)}"
        for name, value in row.items()
    )


def read_lines(output_dir):
    part_files = Path(output_dir).glob("part-*")
    return sorted(
        line for path in part_files for line in path.read_text("utf-8").split("\n")[:-1]
    )


def test_render_nested_rows_matches_reference(spark, data_dir, tmp_path):
    cells = sql_records(
        data_dir, "SELECT * EXCLUDE (points) FROM series_cells ORDER BY cell_id"
    )
    expected = [(row.pop("cell_id"), fields(row)) for row in cells]
    assert (
        collect_tuples(text.render_nested_rows(spark, data_dir, f"{tmp_path}/out"))
        == expected
    )
    assert read_lines(tmp_path / "out") == sorted(line for _, line in expected)


def test_render_series_matches_reference(spark, data_dir, tmp_path):
    expected = []
    for row in sql_records(data_dir, "SELECT cell_id, points FROM series_cells"):
        points = [point and "{" + fields(point) + "}" for point in row["points"] or []]
        line = "points=NULL" if row["points"] is None else shown(points)
        expected.append((row["cell_id"], len(points), line))
    assert collect_tuples(
        text.render_series(spark, data_dir, f"{tmp_path}/out")
    ) == sorted(expected)
    assert read_lines(tmp_path / "out") == sorted(line for *_, line in expected)


def test_renders_arbitrary_schema(spark):
    schema = "`a.b` int, tags map<string,double>, ps array<struct<n:int,at:timestamp>>, raw binary"
    df = create_local_dataframe(
        spark,
        [(1, {"k": 2.50, "none": None}, [{"n": 3, "at": jan(1)}, None], b"\xff")],
        schema,
    )
    expected_line = (
        "a.b=1, tags=[k=2.5, none=NULL], ps=[n=3, at=1704067200000, NULL], raw=FF"
    )
    assert collect_tuples(with_rendered_line(df), "line") == [(expected_line,)]


def test_flat_rows_round_trip_through_render_and_parse(spark):
    df = create_local_dataframe(
        spark, [(1, "wx-ø", 0.25, None)], "id int, source string, y double, x bigint"
    )
    parsed_df = parse_fields(with_rendered_line(df), ["id"])
    expected = [
        (1, "id", "1"),
        (2, "source", "wx-ø"),
        (3, "y", "0.25"),
        (4, "x", "NULL"),
    ]
    assert (
        collect_tuples(parsed_df, "field_no", "field_name", "field_value") == expected
    )


def test_events_round_trip_through_text_files(spark, data_dir):
    expected = []
    for event in view_records(data_dir, "SELECT * FROM current_events"):
        x = epoch_millis(event["time"])
        y = event["value"]
        event_parm1 = event["event_parm1"]
        series_key = {key: event[key] for key in ("measure", "series_id")}
        line = fields({**series_key, "x": x, "y": y, "eventParm1": event_parm1})
        expected.append(
            (line, x, float(shown(y)) if math.isfinite(y) else None, event_parm1)
        )
    assert collect_tuples(text.event_text_round_trip(spark, data_dir)) == sorted(
        expected
    )


def page_value(info, datum):
    """Render a cell based on its value type; the library uses the declared column type instead."""
    ((kind, content),) = datum.items()
    (child_info,) = info["Type"].values()
    label = f"{info['Name']}=" if "Name" in info else ""
    match kind:
        case "RowValue":
            return ", ".join(map(page_value, child_info, content["Data"]))
        case "TimeSeriesValue":
            return shown(
                [
                    f"{{time={p['Time']}, value={page_value(child_info, p['Value'])}}}"
                    for p in content
                ]
            )
        case "ArrayValue":
            return label + shown([page_value(child_info, item) for item in content])
    return label + shown(None if kind == "NullValue" else content)


def expected_page_lines(body):
    if body == MALFORMED_BODY:
        return ["", "", "", "NULL, x=5, y=6"]
    document = json.loads(body)
    columns = document["ColumnInfo"]
    return [
        ", ".join(map(page_value, columns, row["Data"])) for row in document["Rows"]
    ]


def test_render_result_rows_matches_reference(spark, data_dir, tmp_path):
    expected = []
    for page in view_records(
        data_dir, "SELECT page_id, doc FROM readable_pages ORDER BY page_id"
    ):
        expected += [
            (page["page_id"], *numbered_line)
            for numbered_line in enumerate(expected_page_lines(page["doc"]), 1)
        ]
    assert (
        collect_tuples(pages.render_result_rows(spark, data_dir, f"{tmp_path}/out"))
        == expected
    )
    assert len(read_lines(tmp_path / "out")) == len(expected)


def test_renders_deeply_nested_page_columns(spark):
    info, value = make_column_info(), make_cell("7")
    for _ in range(40):
        info = make_column_info(ArrayColumnInfo=info)
        value = {"ArrayValue": [value]}
    pages_df = create_local_dataframe(
        spark, [(1, make_result_page([info], [[value]]))], "page_id int, body string"
    )
    rendered_df = render_page_rows(pages_df, [])
    assert collect_tuples(rendered_df, "line") == [("[" * 40 + "7" + "]" * 40,)]


def random_column(rng, depth):
    name = rng.choice([None, "a", "é{"])
    kind = rng.choice(["scalar", "array", "row", "series"]) if depth else "scalar"
    children = [
        random_column(rng, depth - 1)
        for _ in range(rng.randint(1, 3) * (kind != "scalar"))
    ]
    type_keys = {
        "array": "ArrayColumnInfo",
        "series": "TimeSeriesMeasureValueColumnInfo",
    }
    if kind in type_keys:
        return make_column_info(name, **{type_keys[kind]: children[0]})
    return (
        make_column_info(name, RowColumnInfo=children)
        if children
        else make_column_info(name)
    )


def random_cell(rng, info):
    ((kind, child_info),) = info["Type"].items()
    indices = range(rng.randrange(4))
    if rng.random() < 0.15:
        return make_cell(None)
    match kind:
        case "RowColumnInfo":
            cells = [random_cell(rng, field) for field in child_info] + [
                make_cell("unpaired")
            ]
            return {"RowValue": {"Data": cells[: len(indices)]}}
        case "ArrayColumnInfo":
            return {"ArrayValue": [random_cell(rng, child_info) for _ in indices]}
        case "TimeSeriesMeasureValueColumnInfo":
            points = [
                {"Time": f"t{i}", "Value": random_cell(rng, child_info)}
                for i in indices
            ]
            return {"TimeSeriesValue": points}
    return make_cell(rng.choice(["", "1.50", '[{"q": "\\"}]', "ø, 🙂=\n"]))


def test_random_nested_pages_render_in_jvm_without_shuffle(spark):
    rng, bodies = random.Random(7), []
    for _ in range(150):
        columns = [random_column(rng, 4) for _ in range(rng.randrange(4))]
        bodies.append(
            make_result_page(
                columns, [[random_cell(rng, column) for column in columns]] * 2
            )
        )
    pages_df = create_local_dataframe(
        spark, list(enumerate(bodies)), "page_id int, body string"
    )
    rendered_df = render_page_rows(pages_df, ["page_id"])
    assert collect_tuples(rendered_df) == [
        (page_id, *numbered_line)
        for page_id, body in enumerate(bodies)
        for numbered_line in enumerate(expected_page_lines(body), 1)
    ]
    assert not re.search("Python|Arrow|Exchange", executed_plan(rendered_df))


def test_malformed_array_element_does_not_affect_other_elements(spark):
    array_column = make_column_info("a", ArrayColumnInfo=make_column_info())
    array_values = [[make_cell("1"), 5, None, make_cell("2")], make_cell("1"), None]
    body = make_result_page(
        [array_column], [[{"ArrayValue": value}] for value in array_values]
    )
    rendered_df = render_page_rows(
        create_local_dataframe(spark, [(body,)], "body string"), []
    )
    assert collect_tuples(rendered_df) == [
        (1, "a=[1, NULL, NULL, 2]"),
        (2, "a=[]"),
        (3, "a=[]"),
    ]


def test_page_is_valid_only_if_body_is_a_single_json_value(spark):
    """The bodies are deliberately truncated or extended with extra content."""
    complete_bodies = [
        make_result_page([make_column_info("a")], [[make_cell("1")]]),
        MALFORMED_BODY,
    ]
    suffixes = [
        "",
        " ",
        "x",
        "]",
        "}",
        "]}",
        ",",
        ",{}",
        ',"a":1',
        '],"a":[{}',
        ',{"NextToken":""}]}',
    ]
    bodies = {
        body[:end] + suffix
        for body in complete_bodies
        for end in range(len(body) + 1)
        for suffix in suffixes
    }
    bodies |= {f"{body},{body}" for body in complete_bodies} | {
        f"[{body}]" for body in complete_bodies
    }

    def is_valid_page(body):
        try:
            value = json.loads(body)
            return all(isinstance(value[name], list) for name in ("ColumnInfo", "Rows"))
        except (ValueError, LookupError, TypeError):
            return False

    pages_df = create_local_dataframe(
        spark, [(body,) for body in bodies], "body string"
    )
    for parse in (parse_pages, parse_outer_cells, outline_pages):
        actual = {
            body
            for (body,) in collect_tuples(filter_valid_pages(parse(pages_df)), "body")
        }
        assert actual == set(filter(is_valid_page, bodies))


def test_page_import_summarizes_layouts_and_quarantines_invalid_lines(spark, tmp_path):
    invalid_bodies = UNPARSEABLE_BODIES[2:] * 2
    valid_bodies = [
        make_result_page(
            ["x", make_column_info(ArrayColumnInfo=make_column_info())], [["1"]] * 3
        )
    ] * 2 + [make_result_page([], [])]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "pages.json").write_text(
        "\n".join(invalid_bodies + valid_bodies)
    )

    for _ in range(2):
        page_import = PageImport(spark, f"{tmp_path}/import")
        layouts_df = summarize_page_layouts(page_import.load_files(f"{tmp_path}/files"))
        assert collect_tuples(layouts_df) == [
            ("", 1, 0),
            ("unreadable", len(invalid_bodies), 0),
            ("x:scalar,:array", 2, 6),
        ]
        quarantined_bodies = [
            row["body"] for row in collect_records(page_import.unreadable_lines.read())
        ]
        assert sorted(quarantined_bodies) == sorted(invalid_bodies)
