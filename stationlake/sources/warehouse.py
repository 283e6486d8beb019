"""Atomic publishing of multiple tables and file sets to one output directory.

Spark stages each change in a new subdirectory, which is invisible to readers until a versioned JSON
manifest lists it. Creating that manifest is the only commit point, so a failed or interrupted
run leaves the previous version current. Nothing is ever overwritten or deleted.

A table consists of the plain Parquet directories and files ("parts") listed in the manifest. Updates
are copy-on-write: only the files containing the affected rows are rewritten.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake import concurrency
from stationlake.errors import PublishConflictError
from stationlake.functions.columns import null_as_false, union_all, filter_by_key_range
from stationlake.sources.filesystem import Location
from stationlake.sources.schemas import SCHEMAS
from stationlake.sources.scratch import WRITE_OPTIONS, materialize, new_scratch_path
from stationlake.sources.tables import read_table

# Streams produce small files. Every CHANGES_PER_MERGE changes to a table, compact files below the size threshold.
CHANGES_PER_MERGE = 32
_SMALL_FILE_BYTES = 8 * 2**20


class Warehouse:
    """Published tables in an output directory, layered over the read-only source tables in ``data_dir``.

    A source table is copied to the warehouse on first write and read from the warehouse afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        data_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.root = str(output_dir or new_scratch_path(spark))
        self.version = 0
        self._manifest = {"tables": {}, "files": {}, "marks": {}}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version. Until refreshed, all reads use the same snapshot."""
        latest_version = self._latest_version()
        if latest_version != self.version:
            manifest = json.loads(self._manifest_file(latest_version).read_text())
            if any("changes" not in table for table in manifest["tables"].values()):
                raise ValueError(
                    f"{self.root} was written by version 0.1; export its tables with that version"
                )
            self.version, self._manifest = latest_version, manifest

    def has(self, name: str) -> bool:
        """Return whether a table or file set with this name has been published."""
        return name in self._manifest["tables"] or name in self._manifest["files"]

    def table_names(self) -> list[str]:
        """Return the sorted names of the published tables."""
        return sorted(self._manifest["tables"])

    def can_read(self, name: str) -> bool:
        """Return whether a table has been published or is a source table."""
        return name in self._manifest["tables"] or self._is_source(name)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table, falling back to the source table."""
        if name in self._manifest["tables"]:
            return self._rows(self._manifest["tables"][name])
        if self._is_source(name):
            return read_table(self.spark, self.data_dir, name)
        raise KeyError(f"no table {name} in {self.root}")

    def read_if_published(self, name: str) -> DataFrame | None:
        """Read the current version of a table, or return None if it has not been published."""
        return self.read(name) if self.has(name) else None

    def unanswered(self, response_table: str) -> DataFrame:
        """Return the API messages with no row in ``response_table``, so that reruns are idempotent."""
        messages = self.read("api_message")
        return (
            messages.join(self.read(response_table), "message_id", "left_anti")
            if self.has(response_table)
            else messages
        )

    def path(self, name: str) -> str:
        """Return the directory containing the current version of a file set."""
        if name not in self._manifest["files"]:
            raise KeyError(f"no files {name} in {self.root}")
        return f"{self.root}/{self._manifest['files'][name]}"

    def mark(self, name: str, default=None):
        """Return a metadata value committed with the tables, such as a stream's progress."""
        return self._manifest["marks"].get(name, default)

    def folders(self) -> dict[str, list[str]]:
        """Return the directories and files referenced by the current version. Retention may delete all others."""
        paths_by_name = {
            name: table["parts"] for name, table in self._manifest["tables"].items()
        }
        paths_by_name |= {
            name: [folder] for name, folder in self._manifest["files"].items()
        }
        return {
            name: [f"{self.root}/{path}" for path in paths]
            for name, paths in paths_by_name.items()
        }

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage changes and commit them atomically if the block and all its writes succeed."""
        changes = Transaction(self)
        try:
            yield changes
        finally:
            changes.wait()
        if not self._manifest_file(self.version + 1).create_text(
            json.dumps(changes.manifest)
        ):
            raise PublishConflictError(
                f"another run has published to {self.root}; run the job again"
            )
        self.version += 1
        self._manifest = changes.manifest

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table and return its published rows."""
        with self.transaction() as changes:
            changes.replace(name, rows)
        return self.read(name)

    def _is_source(self, name: str) -> bool:
        return self.data_dir is not None and name in SCHEMAS

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing every manifest."""
        version, step = self.version, 1
        while step:
            if self._manifest_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _rows(self, table: dict, parts: Sequence[str] | None = None) -> DataFrame:
        return self._scan(StructType.fromJson(table["schema"]), parts or table["parts"])

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{path}" for path in paths)
        )


class Transaction:
    """Uncommitted changes to a warehouse. Writes run concurrently."""

    def __init__(self, warehouse: Warehouse):
        self.manifest = {
            section: dict(entries) for section, entries in warehouse._manifest.items()
        }
        self.warehouse = warehouse
        self._tables = self.manifest["tables"]
        self._writes: dict[str, list[Future]] = {}

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the entire contents of a table with ``rows``."""
        self.wait(name)
        self._tables.pop(name, None)
        self._add_part(name, rows.schema, self._write_rows(name, rows))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table."""
        if not self._holds(name) and self.warehouse._is_source(name):
            self.replace(name, self.warehouse.read(name))
        if name in self._tables:
            rows = _conform_to_schema(
                rows, StructType.fromJson(self._tables[name]["schema"]), name
            )
        self._add_part(name, rows.schema, self._write_rows(name, rows))

    def append_where(
        self, name: str, rows: DataFrame, condition: Column, without: Sequence[str] = ()
    ) -> DataFrame:
        """Append the rows matching ``condition`` to an append-only table and return the remaining rows.

        Each row is computed and written only once. Columns in ``without`` are excluded from the table.
        """
        writer = rows.withColumn("_kept", null_as_false(condition)).write.partitionBy(
            "_kept"
        )
        folder = self._write(name, writer.options(**WRITE_OPTIONS).parquet)
        self.wait(name)
        matched_part = f"{folder}/_kept=true"
        unmatched_part = f"{folder}/_kept=false"
        for part in (matched_part, unmatched_part):
            Location(
                self.warehouse.spark, f"{self.warehouse.root}/{part}"
            ).make_folder()
        self._add_part(name, rows.drop(*without).schema, matched_part)
        return self.warehouse._scan(rows.schema, [unmatched_part])

    def insert_new(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows whose key is not already in the table."""
        if self._holds(name) or self.warehouse._is_source(name):
            rows = rows.join(self.read(name).select(*key), list(key), "left_anti")
        self.append(name, rows)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key, and delete any other keys listed in ``deleted``.

        Only the files containing an affected key are rewritten.
        """
        if self._holds(name) or self.warehouse._is_source(name):
            self._start(name, lambda: self._upsert(name, rows, list(key), deleted))
        else:
            self.replace(name, rows)

    def replace_subset(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        subset: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Replace the table rows selected by ``subset`` with ``rows`` and return the materialized new rows."""
        if not self._holds(name):
            self.replace(name, rows)
            return self.written(name)
        rows = materialize(rows)
        self.upsert(
            name,
            rows,
            key,
            deleted=subset(self.read(name)).join(rows, list(key), "left_anti"),
        )
        return rows

    def update(self, name: str, updates: DataFrame, key: str) -> None:
        """Update existing rows matched on ``key`` with the columns in ``updates``."""
        base_rows = self.read(name).drop(
            *(column for column in updates.columns if column != key)
        )
        self.upsert(name, base_rows.join(updates, key), [key])

    def files(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Replace a file set of any format. ``write_fn`` is called with the new output directory."""
        self.manifest["files"][name] = self._write(name, write_fn)

    def mark(self, name: str, value) -> None:
        """Set a small JSON metadata value to commit with the tables."""
        self.manifest["marks"][name] = value

    def read(self, name: str) -> DataFrame:
        """Read a table including uncommitted changes, for validation or to derive further changes."""
        return (
            self.warehouse._rows(self._tables[name])
            if self._holds(name)
            else self.warehouse.read(name)
        )

    def written(self, name: str) -> DataFrame:
        """Read back the rows from the most recent write to a table."""
        self.wait(name)
        return self.warehouse._rows(
            self._tables[name], self._tables[name]["parts"][-1:]
        )

    def path(self, name: str) -> str:
        """Return the directory of a file set, reflecting uncommitted changes."""
        self.wait(name)
        return f"{self.warehouse.root}/{self.manifest['files'][name]}"

    def wait(self, name: str | None = None) -> None:
        """Block until the writes to ``name`` (all writes by default) finish, and raise the first error, if any."""
        targets = list(self._writes) if name is None else [name]
        concurrency.gather_results(
            [future for target in targets for future in self._writes.get(target, [])]
        )

    def _holds(self, name: str) -> bool:
        self.wait(name)
        return name in self._tables

    def _upsert(
        self, name: str, rows: DataFrame, key: list[str], deleted: DataFrame | None
    ) -> None:
        warehouse = self.warehouse
        table = self._tables.get(name)
        existing = warehouse._rows(table) if table else warehouse.read(name)
        new_part = self._write_now(
            name, _conform_to_schema(rows, existing.schema, name)
        )
        affected_keys = warehouse._scan(existing.schema, [new_part]).select(*key)
        if deleted is not None:
            affected_keys = union_all(
                affected_keys, materialize(deleted.select(*key), spark=warehouse.spark)
            )

        def drop_affected_rows(df: DataFrame) -> DataFrame:
            return df.join(affected_keys, key, "left_anti").select(*df.columns)

        if table:
            keys_with_file = filter_by_key_range(
                existing.select(*key, _row_file_path(name)), affected_keys, key
            )
            self._swap(
                name,
                keys_with_file.join(affected_keys, key, "left_semi"),
                drop_affected_rows,
            )
        else:
            self._add_part(
                name,
                existing.schema,
                self._write_now(name, drop_affected_rows(existing)),
            )
        self._add_part(name, existing.schema, new_part)

    def _add_part(self, name: str, schema: StructType, part: str) -> None:
        table = self._tables.setdefault(
            name, {"schema": schema.jsonValue(), "parts": [], "changes": 0}
        )
        if (table["changes"] + 1) % CHANGES_PER_MERGE == 0:
            small_file_rows = self.warehouse._rows(table).where(
                F.col("_metadata.file_size") < _SMALL_FILE_BYTES
            )
            self._swap(
                name,
                small_file_rows.select(_row_file_path(name)),
                lambda rows: rows.hint("rebalance"),
            )
        self._tables[name] = {
            **table,
            "parts": [*self._tables[name]["parts"], part],
            "changes": table["changes"] + 1,
        }

    def _swap(
        self,
        name: str,
        affected_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the files containing ``affected_rows`` as one new part, applying ``transform`` to their contents."""
        table = self._tables[name]
        files = {file for (file,) in affected_rows.select("_file").distinct().collect()}
        if not files:
            return
        affected_dirs, parts = {posixpath.dirname(file) for file in files}, []
        for part in table["parts"]:
            part_files = (
                self.warehouse._rows(table, [part]).inputFiles()
                if part in affected_dirs
                else []
            )
            parts += [f"{part}/{posixpath.basename(file)}" for file in part_files] or [
                part
            ]
        rewritten_part = self._write_now(
            name, transform(self.warehouse._rows(table, sorted(files)))
        )
        self._tables[name] = {
            **table,
            "parts": [*(part for part in parts if part not in files), rewritten_part],
        }

    def _write_now(self, name: str, rows: DataFrame) -> str:
        folder = self._new_folder(name)
        rows.write.options(**WRITE_OPTIONS).parquet(f"{self.warehouse.root}/{folder}")
        return folder

    def _write_rows(self, name: str, rows: DataFrame) -> str:
        return self._write(name, rows.write.options(**WRITE_OPTIONS).parquet)

    def _write(self, name: str, write_fn: Callable[[str], None]) -> str:
        folder = self._new_folder(name)
        self._start(name, lambda: write_fn(f"{self.warehouse.root}/{folder}"))
        return folder

    def _start(self, name: str, action: Callable[[], None]) -> None:
        self._writes.setdefault(name, []).append(
            concurrency.start(self.warehouse.spark, action)
        )

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{self.warehouse.version + 1}-{uuid.uuid4().hex[:12]}"


def _row_file_path(table: str) -> Column:
    """Return a ``_file`` column with each row's file path, relative to the warehouse root as in the manifest."""
    return F.concat(
        F.lit(f"{table}/"), F.substring_index("_metadata.file_path", f"/{table}/", -1)
    ).alias("_file")


def _conform_to_schema(rows: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Cast ``rows`` to the table schema, filling missing columns with null and rejecting unknown columns."""
    if unknown_columns := set(rows.columns) - set(schema.names):
        raise ValueError(f"table {table} has no columns {sorted(unknown_columns)}")
    column_exprs = {
        name: f"`{name}`" if name in rows.columns else "NULL" for name in schema.names
    }
    return rows.selectExpr(
        *(
            f"CAST({column_exprs[field.name]} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )
