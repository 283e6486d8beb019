"""Tests for the command-line interface."""

import json

import pytest

from stationlake.cli import build_parser, main
from stationlake.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_values
from tests.support.expected import JOBS

pytestmark = pytest.mark.usefixtures("spark")

FORECAST = {
    "stationId": 1,
    "predictionTime": "2026-03-20T21:00:00+08:00",
    "horizon": "1h",
    "predictedLoad": 0.5,
    "predictedAvailableCount": 1,
    "peakLevel": "MEDIUM",
    "modelName": "by-hand",
    "generatedAt": "2026-03-20T20:00:00+08:00",
}


def run(command: str, **options) -> int:
    return main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_every_job_has_a_subcommand():
    parser = build_parser()
    for name, job in JOBS.items():
        assert parser.parse_args([name, "--data-dir", "tables"]).job is job


@pytest.mark.parametrize(
    ("command", "options", "complaint"),
    [
        ("revenue_trend", {"ranges": 14}, "trend ranges"),
        ("user_order_pages", {"page_size": 51}, "page size"),
        ("stream_topic_latest", {"source_format": "xml"}, "source format"),
    ],
)
def test_invalid_arguments_print_error_and_exit_with_status_1(
    awkward, capsys, command, options, complaint
):
    assert run(command, data_dir=awkward.dir, **options) == 1
    assert complaint in capsys.readouterr().err


def test_foreign_key_audit_with_must_pass_fails_on_violations(awkward, make_tables):
    valid_tables = make_tables(charging_station=[{}], charging_pile=[{}])
    assert (
        main(["foreign_key_audit", "--data-dir", valid_tables.dir, "--must-pass"]) == 0
    )
    assert main(["foreign_key_audit", "--data-dir", awkward.dir, "--must-pass"]) == 1


def test_forecast_import_is_atomic_and_idempotent(spark, make_tables, tmp_path, output):
    tables = make_tables(charging_station=[{}], charging_pile=[{}])
    document_path = tmp_path / "forecast.json"

    def import_predictions(*predictions: dict) -> int:
        document_path.write_text(
            json.dumps(
                {"schemaVersion": "1.0", "batchId": "b", "predictions": predictions},
                indent=2,
            )
        )
        return run(
            "import_forecast",
            data_dir=tables.dir,
            output_dir=output,
            document_path=document_path,
        )

    assert (
        import_predictions(
            FORECAST, FORECAST | {"horizon": "6h", "predictedAvailableCount": 2}
        )
        == 1
    )
    assert Warehouse(spark, output).version == 0
    assert (
        import_predictions(FORECAST)
        == import_predictions(FORECAST | {"predictedLoad": 0.6})
        == 0
    )

    assert (
        run(
            "read_published",
            published_dir=output,
            table="prediction",
            result=tmp_path / "plain",
        )
        == 0
    )
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "plain")), "prediction_id", "predicted_load"
    ) == [(1, 0.5)]
