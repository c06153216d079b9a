import json

import pytest

from tests.support import jan, collect_tuples, write_rows, write_tables
from tidegust.catalog import STANDARD_CATALOG
from tidegust.cli import main
from tidegust.plans.writes import now
from tidegust.queries import all_queries
from tidegust.streaming.monitors import LatestReadingStream


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split("(")[0] for line in lines[::2]] == list(all_queries())
    assert all(line.endswith(".") for line in lines[1::2])


def test_run_applies_settings_and_saves_result(spark, tmp_path):
    data_path = write_tables(
        tmp_path,
        weather_data=[(jan(5, hour), "a", "temp", "9", jan(6)) for hour in (1, 2)],
    )
    setting_args = [
        "--set",
        "measure=temp",
        "--set",
        "threshold=8.5",
        "--set",
        "as_of=2024-01-06",
    ]
    save_args = ["--save", f"{data_path}/out", "--format", "json"]
    main(
        [
            "run",
            "sustained_threshold_events",
            "--data",
            data_path,
            *setting_args,
            *save_args,
        ]
    )
    (output_file,) = (tmp_path / "out").glob("*.json")
    assert json.loads(output_file.read_text())["y"] == 9


def test_as_of_defaults_to_current_time(spark, tmp_path, capsys):
    rows = [
        (jan(30), "old", "wind", "1", jan(30)),
        (now(), "recent", "wind", "1", now()),
    ]
    main(["run", "scan_measure", "--data", write_tables(tmp_path, weather_data=rows)])
    output = capsys.readouterr().out
    assert "recent" in output and "old" not in output


@pytest.mark.parametrize("setting", ["colour=red", "lookback=soon", "threshold"])
def test_invalid_setting_exits_with_usage_error(spark, tiny_dir, capsys, setting):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "rate_of_change_events", "--data", tiny_dir, "--set", setting])
    assert "error:" in capsys.readouterr().err


def test_follow_processes_available_feed_data(spark, tmp_path):
    wind_catalog = STANDARD_CATALOG.only("wind")
    data_path = write_tables(
        tmp_path, measure_catalog=collect_tuples(wind_catalog.to_frame(spark))
    )
    write_rows(
        f"{data_path}/weather_data.parquet/1.parquet",
        "weather_data",
        [(jan(5), "a", "wind", "9", jan(5))],
    )
    main(["follow", "board", "--data", data_path, "--output", f"{data_path}/job"])
    latest_df = LatestReadingStream(spark, f"{data_path}/job", wind_catalog).read(
        jan(5)
    )
    assert collect_tuples(latest_df, "value", "silent") == [(9, False)]
