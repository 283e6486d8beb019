"""Expected job results from independent reference implementations: companion SQL, or plain Python as a fallback."""

import importlib
import importlib.util
from pathlib import Path

from pyspark.sql import DataFrame

from stationlake.jobs import discover_jobs
from tests.support import readings, replays
from tests.support.tables import Tables

JOBS = discover_jobs()

# The output schema of each job, which downstream consumers depend on.
RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def _get_reference_impl(job_name: str):
    sql_module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(sql_module_name):
        if query := getattr(
            importlib.import_module(sql_module_name), f"{job_name.upper()}_SQL", None
        ):
            return lambda tables: tables.query(query)
    for module in (replays, readings):
        if python_impl := getattr(module, job_name, None):
            return lambda tables: list(python_impl(tables))
    return None


EXACT_JOBS = [name for name in JOBS if _get_reference_impl(name)]


def expected_rows(job_name: str, tables: Tables):
    return _get_reference_impl(job_name)(tables)


def validate_result_schema(job_name: str, result_df: DataFrame) -> DataFrame:
    """Assert that a job's result matches its expected schema, if one is listed, and return the result."""
    actual_schema = ", ".join(" ".join(column) for column in result_df.dtypes)
    assert actual_schema == RESULT_COLUMNS.get(job_name, actual_schema)
    return result_df
