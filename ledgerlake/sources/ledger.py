"""Input tables for all jobs, read with their declared schemas."""

from __future__ import annotations

import copy
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import model
from ledgerlake.sources.files import Folder

# Supported file formats, with the options needed for a lossless write/read round trip.
_STRICT_TEXT_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
FILE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _STRICT_TEXT_OPTIONS,
    "csv": {
        **_STRICT_TEXT_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def _table_property(table: model.Table) -> property:
    return property(
        lambda ledger: ledger.table(table.name), doc=f"The ``{table.name}`` table."
    )


class Ledger:
    """Resolve tables by name from ``tables``, falling back to ``<folder>/<name>.<file_format>``.

    Each path may be a single file or a folder. A table's file listing is cached on first read, so
    all jobs that share a ledger see the same snapshot.
    """

    countries = _table_property(model.COUNTRIES)
    banks = _table_property(model.BANKS)
    stocks = _table_property(model.STOCKS)
    users = _table_property(model.USERS)
    accounts = _table_property(model.ACCOUNTS)
    cards = _table_property(model.CARDS)
    holdings = _table_property(model.HOLDINGS)
    transactions = _table_property(model.TRANSACTIONS)
    details = _table_property(model.DETAILS)
    audit_logs = _table_property(model.AUDIT_LOGS)
    transfer_requests = _table_property(model.TRANSFER_REQUESTS)
    load_rows = _table_property(model.LOAD_ROWS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        *,
        tables: Mapping[str, DataFrame] | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = None if folder is None else os.fspath(folder).rstrip("/")
        self.file_format = file_format
        self._options = FILE_OPTIONS[file_format]
        self._tables = dict(tables or {})
        # Versions of the tables that aren't read from the folder (None if unknown).
        self._versions: dict[str, str | None] = dict.fromkeys(self._tables)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Ledger:
        """Return ``source`` if it is already a ledger; otherwise create a ledger for that folder."""
        return source if isinstance(source, Ledger) else cls(spark, source)

    def with_tables(
        self, tables: Mapping[str, DataFrame], versions: Mapping[str, str] | None = None
    ) -> Ledger:
        """Return a copy of this ledger with the given table overrides and their optional ``versions``."""
        updated = copy.copy(self)
        updated._tables = {**self._tables, **tables}
        updated._versions = {
            **self._versions,
            **dict.fromkeys(tables),
            **(versions or {}),
        }
        return updated

    def version(self, name: str) -> str | None:
        """Return a fingerprint that changes with the table, or None for a DataFrame supplied without a version."""
        if name in self._versions:
            return self._versions[name]
        files = self.spark.read.load(
            self._path_of(name), "binaryFile", recursiveFileLookup=True
        )
        return str(
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def parents(self, table: model.Table) -> dict[str, DataFrame]:
        """Map each of the table's foreign key columns to its parent table."""
        return {
            column: self.table(parent) for column, parent in table.foreign_keys.items()
        }

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a file stream, in file arrival order."""
        if name in self._versions:
            raise ValueError(
                f"{name} is a stored or supplied table here, and a stream can only follow a source folder"
            )
        reader = self.spark.readStream.schema(model.TABLES[name].ddl).option(
            "maxFilesPerTrigger", files_per_batch
        )
        folder = self._folder_of(name)
        entry = f"{name}.{self.file_format}"
        if Folder(self.spark, folder).is_file(entry):
            # The file source rejects a path to a single file, but accepts a glob that matches one.
            entry = "{" + entry + "}"
        return reader.load(f"{folder}/{entry}", self.file_format, **self._options)

    def _read(self, name: str) -> DataFrame:
        if name == model.TRANSACTION_TYPES.name:
            values_sql = ", ".join(
                f"({type_id}L, '{label}')"
                for type_id, label in model.TYPE_NAMES.items()
            )
            return self.spark.sql(f"VALUES {values_sql} AS types(id, name)")
        return self.spark.read.load(
            self._path_of(name),
            self.file_format,
            model.TABLES[name].ddl,
            **self._options,
        )

    def _path_of(self, name: str) -> str:
        return f"{self._folder_of(name)}/{name}.{self.file_format}"

    def _folder_of(self, name: str) -> str:
        if self.folder is None:
            raise LookupError(f"the ledger has no folder from which to read {name}")
        return self.folder


Source = str | os.PathLike | Ledger
