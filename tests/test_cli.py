from datetime import datetime, timedelta
from pathlib import Path

import pytest

from loopmart.cli import main
from loopmart.functions.clock import sample_date
from tests.builders import write_landing_file, raw_readings
from tests.compare import collect_rows


def test_end_to_end_from_landing_files_to_reports(spark, landing, tmp_path, capsys):
    def run_cli(*argv):
        main(argv)
        return capsys.readouterr().out

    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "result")
    for year in (2023, 2024):
        line = f"01/01/{year} 07:00:00,101,11,5,N,ML,1,360,100,1300,.1,26"
        write_landing_file(
            landing, f"hourly/d11_text_station_hour_{year}_01.txt.gz", line
        )

    assert "hourly|2023" in run_cli("files", landing)
    assert "2023|12" in run_cli("missing", landing)
    run_cli("seed", warehouse_dir)
    assert "2024" not in run_cli(
        "backfill", landing, warehouse_dir, "2023", "--batch-id", "b1"
    )
    run_cli("load", landing, warehouse_dir)
    run_cli("compact", warehouse_dir)
    run_cli("recluster", warehouse_dir, "--max-dates", "1")
    run_cli("correct", warehouse_dir)
    assert "2024" in run_cli("report", warehouse_dir, "load_check_by_year")
    assert "New Year's Day" in run_cli(
        "sql", warehouse_dir, "SELECT * FROM holiday_vs_normal"
    )
    assert "60.000" in run_cli(
        "sql", warehouse_dir, "SELECT sum(delay_veh_hours) FROM hourly_facts"
    )
    assert "60.000" in run_cli("publish", warehouse_dir, str(tmp_path / "extracts"))
    run_cli(
        "report",
        warehouse_dir,
        "yearly_delay",
        "--start",
        "2024-01-01",
        "--output",
        output_dir,
    )
    assert [row[:3] for row in spark.read.parquet(output_dir).collect()] == [
        (2024, 1, 30)
    ]


def test_custom_seeds_rebuild_and_maintenance_commands(
    spark, landing, tmp_path, capsys
):
    def run_cli(*argv):
        main(argv)
        return capsys.readouterr().out

    source_dir, target_dir, holidays_path = (
        str(tmp_path / name) for name in ("old", "new", "holidays.csv")
    )
    header = "holiday_date,holiday_name,holiday_type,is_travel_heavy"
    Path(holidays_path).write_text(f"{header}\n2031-03-04,Town Fair,STATE,true\n")
    for name in ("a.txt", "_b.txt"):
        write_landing_file(
            landing,
            f"hourly/{name}",
            "03/04/2031 07:00:00,101,11,5,N,ML,1,360,100,1300,.1,26",
        )

    run_cli(
        "seed",
        source_dir,
        "--start",
        "2031-01-01",
        "--end",
        "2031-12-31",
        "--holidays",
        holidays_path,
    )
    run_cli("load", landing, source_dir)
    assert "Town Fair" in run_cli("report", source_dir, "holiday_vs_normal")
    assert run_cli("skipped", landing).endswith("/hourly/_b.txt\n")
    assert (
        run_cli("recover", source_dir) == ""
        and run_cli("superseded", source_dir) == "\n"
    )
    run_cli("rebuild", source_dir, target_dir, "--free-flow-mph", "52")
    assert "25.000" in run_cli(
        "sql", target_dir, "SELECT delay_veh_hours FROM hourly_facts"
    )


def test_trained_models_forecast_beyond_latest_reading(spark, warehouse, tmp_path):
    def run_and_collect(*argv):
        main([*argv, "--output", str(tmp_path / argv[0])])
        return collect_rows(spark.read.parquet(str(tmp_path / argv[0])))

    timestamps = [
        datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(14 * 24 + 7)
    ]
    readings = [
        {"sample_datetime": ts, "avg_speed_mph": 20 if ts.hour == 7 else 60}
        for ts in [*timestamps, datetime(2036, 1, 1)]
    ]
    warehouse.staging.append(
        raw_readings(spark, readings).withColumn("sample_date", sample_date())
    )
    model_dir = str(tmp_path / "models")
    run_time_args = ("--run-time", "2024-01-15T06:30")
    with pytest.raises(FileNotFoundError, match="no model"):
        run_and_collect("outlook", model_dir, "2024-03-10")
    main(["train", warehouse.root, model_dir, *run_time_args])

    [(_, ts, previous, predicted)] = run_and_collect(
        "forecast", warehouse.root, model_dir, *run_time_args
    )
    assert (ts, previous) == (datetime(2024, 1, 15, 7), 60)
    assert predicted == pytest.approx(20, abs=0.1)
    risks = {
        ts.hour: risk
        for _, ts, risk in run_and_collect("outlook", model_dir, "2024-03-10")
    }
    assert risks == {hour: float(hour == 7) for hour in range(24)}


def test_built_in_job_is_listed_and_runs_by_name(spark, sample_tables, capsys):
    main(["jobs"])
    assert "stage_inventory\n    Count and size" in capsys.readouterr().out
    main(["query", sample_tables, "stage_inventory"])
    assert "empty_files" in capsys.readouterr().out


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["query", "anywhere", "no_such_job"])
    assert "invalid choice" in capsys.readouterr().err
