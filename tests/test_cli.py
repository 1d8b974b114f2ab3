from __future__ import annotations

import json

import pytest

from barloom.cli import main
from tests.builders import HEADER, make_csv_lines
from tests.support import collect_sorted_rows


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "import" in capsys.readouterr().out


def test_csv_import_to_report_end_to_end(spark, tmp_path, capsys):
    store_path, csv_path, output_path = (
        str(tmp_path / name) for name in ("store", "es.csv", "report")
    )
    (tmp_path / "es.csv").write_text(
        "\n".join([HEADER, *make_csv_lines("2025-01-02 09:30", 60)])
    )
    assert main(["init", store_path, "--shards", "2"]) == 0

    assert main(["import", store_path, csv_path, "ES", "--zone", "Not/AZone"]) == 1
    assert json.loads(capsys.readouterr().out)["error_code"] == "BAD_ZONE"
    assert (
        main(["import", store_path, csv_path, "ES", "--zone", "America/New_York"]) == 0
    )
    assert json.loads(capsys.readouterr().out)["row_count_inserted"] == 60

    assert main(["maintain", store_path]) == 0
    assert (
        main(
            [
                "report",
                store_path,
                "window_metrics_daily",
                "--symbols",
                "ES",
                "--start",
                "20250101",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "open", "close", "bar_count", "is_complete"
    ) == [(100, 159.5, 60, True)]


def test_missing_store_or_file_is_usage_error(store, tmp_path, capsys):
    for location, message in (
        (str(tmp_path / "nowhere"), "no store"),
        (store.location, "no file"),
    ):
        with pytest.raises(SystemExit, match="2"):
            main(["import", location, str(tmp_path / "absent.csv"), "ES"])
        assert message in capsys.readouterr().err
