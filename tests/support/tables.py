"""Helpers for writing source tables and reading them from Spark, DuckDB and plain Python."""

import json
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stationlake.sources.schemas import SCHEMAS

NOON = datetime(2026, 3, 20, 12, tzinfo=UTC)

_DISTANT_PAST = NOON - timedelta(days=400)
_TARIFF = {"price_fen_per_kwh": 120, "service_fee_fen_per_kwh": 30}
_DEFAULT_VALUES = {
    "raw_session": {
        "delivery_no": 1,
        "address_1": "Kiln Quay",
        "zip_postal_code": "04817",
        "energy_kwh": "1",
    },
    "station_mapping": {
        "source_key": "KILN QUAY|04817",
        "station_id": 1,
        "source_port_count": 2,
        "project_pile_count": 4,
    },
    "load_history": {
        "station_id": 1,
        "batch_no": "B1",
        "total_pile_count": 4,
        "session_starts": 1,
        "energy_kwh": 2.0,
    },
    "charging_station": {
        "station_no": "ST1",
        "station_name": "Depot",
        "address": "Kiln Quay",
        "longitude": 116.4,
        "latitude": 39.9,
        **_TARIFF,
        "status": "NORMAL",
        "created_at": _DISTANT_PAST,
    },
    "charging_pile": {
        "station_id": 1,
        "pile_no": "P001",
        "pile_type": "FAST",
        "power_kw": 60.0,
        "status": "AVAILABLE",
        "created_at": _DISTANT_PAST,
    },
    # All phone numbers in the tests are synthetic.
    "app_user": {
        "phone": "10000000000",
        "nickname": "n",
        "balance_fen": 0,
        "status": "NORMAL",
        "created_at": _DISTANT_PAST,
    },
    "charging_order": {
        "order_no": "O",
        "user_id": 1,
        "station_id": 1,
        "pile_id": 1,
        "status": "COMPLETED",
        **_TARIFF,
        "charge_minutes": 0,
        "energy_kwh": 0.0,
        "amount_fen": 0,
        "discount_rate": 100,
        "created_at": NOON - timedelta(hours=1),
    },
    "coupon": {
        "user_id": 1,
        "discount_rate": 80,
        "status": "AVAILABLE",
        "issued_by": 1,
        "issued_at": _DISTANT_PAST,
    },
    "wallet_record": {
        "record_no": "R",
        "user_id": 1,
        "kind": "RECHARGE",
        "status": "SUCCESS",
        "created_at": _DISTANT_PAST,
    },
    "prediction": {
        "batch_id": "stored",
        "station_id": 1,
        "prediction_time": NOON,
        "horizon": "1h",
        "predicted_load": 0.5,
        "generated_at": NOON,
        "created_at": NOON,
    },
    "api_message": {"request_id": "r", "received_at": NOON, "payload": "{}"},
    "device_frame": {"pile_id": 1, "connection_id": 1, "logged_at": NOON},
    "pile_status_history": {"pile_id": 1, "action": "DEVICE_FAULT", "created_at": NOON},
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the snapshot time."""
    return NOON + timedelta(seconds=seconds)


def make_message(
    message_type: str, seconds: float = 0, body: object = None, **columns
) -> dict:
    """Build an ``api_message`` log row."""
    return {
        "message_type": message_type,
        "received_at": at(seconds),
        "payload": json.dumps(body or {}),
        **columns,
    }


def make_frame(
    frame_id: int, seconds: float, frame_type: str, pile_id: int = 1, **fields
) -> dict:
    """Build a ``device_frame`` row for the gateway log."""
    line = json.dumps({"type": f"DEVICE_{frame_type}", "pileId": pile_id, **fields})
    return {
        "frame_id": frame_id,
        "pile_id": pile_id,
        "logged_at": at(seconds),
        "line": line,
    }


@cache
def arrow_schema(name: str) -> pa.Schema:
    """Convert a table's declared schema to Arrow so the table can be written without Spark."""
    ddl = (
        SCHEMAS[name]
        .replace("array<double>", "double[]")
        .replace("timestamp", "timestamptz")
    )
    connection = _connect()
    connection.execute(
        f"CREATE TABLE t ({ddl.translate(str.maketrans('<>', '()', ':'))})"
    )
    return connection.table("t").to_arrow_table().schema


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling in defaults. Missing ids default to the 1-based row number."""
    schema = arrow_schema(name)
    records = [
        {schema.names[0]: row_number, **_DEFAULT_VALUES[name], **row}
        for row_number, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class Tables:
    """A directory with one Parquet dataset per source table."""

    def __init__(self, directory: Path | str):
        self.dir = str(directory)

    @classmethod
    def write(cls, directory: Path, **rows: list[dict]) -> "Tables":
        for name in SCHEMAS:
            write_rows(directory / f"{name}.parquet", name, rows.get(name, []))
        return cls(directory)

    def rows(self, name: str) -> list[dict]:
        """Return a fresh copy of a table's rows."""
        return pq.read_table(f"{self.dir}/{name}.parquet").to_pylist()

    def by_id(self, name: str) -> dict:
        """Return a fresh copy of a table's rows, keyed by the first column."""
        return {next(iter(row.values())): row for row in self.rows(name)}

    def query(self, statement: str) -> pa.Table:
        """Run a DuckDB query against the tables and return the result."""
        with _connect() as connection:
            for name in SCHEMAS:
                path = Path(self.dir) / f"{name}.parquet"
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
            return connection.sql(statement).to_arrow_table()


def read_part_files(directory: str) -> str:
    """Concatenate the text of a directory's part files in filename order."""
    return "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(Path(directory).glob("part-*"))
    )


def _connect():
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    return connection
