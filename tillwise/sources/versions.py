"""Versioned storage in which each numbered version holds Parquet tables and their settings.

Saved models store a full snapshot per version. Incremental jobs store one batch of new or changed
rows per version. Tables are written to a new folder and the manifest is published last, so commits
are atomic and existing data is never overwritten.
"""

import json
import logging
import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tillwise.execution import run_concurrently
from tillwise.frames import semi_join, anti_join
from tillwise.joins import shuffle_if_large
from tillwise.sources import files

# Number of uncompacted versions required to trigger compaction of a keyed or append-only table.
COMPACT_AFTER = 64

_MANIFESTS_DIR = "manifests"
_COMPACTED = "compacted"

_log = logging.getLogger(__name__)


class VersionNotFoundError(LookupError):
    """Raised when there is no committed version, or none contains the requested table."""


class CorruptVersionError(ValueError):
    """Raised when a saved version cannot be read back correctly."""


class VersionedFolder:
    """A versioned table store rooted at one path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifests: dict[int, dict] = {}

    def versions(self) -> list[int]:
        names = files.list_names(self.spark, files.join(self.path, _MANIFESTS_DIR))
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def draft(self, version: int | None = None) -> "Draft":
        """Start an uncommitted version, defaulting to the next version number."""
        return Draft(
            self, max(self.versions(), default=-1) + 1 if version is None else version
        )

    def commit(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        settings: Mapping | None = None,
        version: int | None = None,
    ) -> None:
        """Write and commit a version. Committing an existing version number is a no-op."""
        if version not in self.versions():
            draft = self.draft(version)
            run_concurrently(
                self.spark,
                *(partial(draft.write, *item) for item in (tables or {}).items()),
            )
            draft.commit(settings)

    def settings(self, version: int | None = None) -> dict:
        """Return the settings of ``version``, defaulting to the latest."""
        return self._manifest(self._saved()[-1] if version is None else version)[
            "settings"
        ]

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """Return the rows written by ``version``, defaulting to the latest."""
        versions = self._saved()[-1:] if version is None else [version]
        return self._read(name, versions).drop("_version")

    def appended(self, name: str) -> DataFrame:
        """Return the union of the table's rows across all versions."""
        return self._appended(name, self._saved())

    def upserted(
        self, name: str, key: str, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``among``.

        The base snapshot (the first version or latest compaction) usually holds most of the rows,
        so it is filtered rather than aggregated. Keys of large batches are never collected to the
        driver.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if among is None else semi_join(df, key, shuffle_if_large(among))

        base, delta_versions = self._base_and_later(name)
        if not delta_versions:
            return filter_by_keys(base)
        base = filter_by_keys(base)
        changes = filter_by_keys(self._read(name, delta_versions))
        latest_changes = changes.groupBy(key).agg(
            max_by(struct(*base.columns), "_version").alias("row")
        )
        return anti_join(base, key, shuffle_if_large(changes)).unionByName(
            latest_changes.select("row.*")
        )

    def compact(self, name: str, key: str) -> None:
        """Write a full snapshot of a keyed table once ``COMPACT_AFTER`` versions have accumulated.

        Readers start from the snapshot, so calling this after each batch bounds the number of
        folders read, regardless of how long the job has been running.
        """
        last_compacted = max(self._compacted(name).versions(), default=0)
        if (
            len(
                uncompacted_versions := [
                    v for v in self.versions() if v > last_compacted
                ]
            )
            >= COMPACT_AFTER
        ):
            self._compacted(name).commit(
                {name: self.upserted(name, key)}, version=uncompacted_versions[-1]
            )

    def bundle(self, name: str, sort_column: str) -> None:
        """Compact an append-only table, sorting each file by ``sort_column``.

        Unlike :meth:`compact`, only new versions are copied, and the output is itself compacted
        recursively. Both the number of folders read and the write amplification therefore grow
        logarithmically with the number of batches.
        """
        compacted_store = self._compacted(name)
        last_compacted = max(compacted_store.versions(), default=-1)
        if (
            len(
                uncompacted_versions := [
                    v for v in self.versions() if v > last_compacted
                ]
            )
            >= COMPACT_AFTER
        ):
            sorted_df = (
                self._read(name, uncompacted_versions)
                .drop("_version")
                .sortWithinPartitions(sort_column)
            )
            compacted_store.commit({name: sorted_df}, version=uncompacted_versions[-1])
            compacted_store.bundle(name, sort_column)

    def _appended(self, name: str, versions: list[int]) -> DataFrame:
        compacted_store = self._compacted(name)
        compacted_versions = [
            v for v in compacted_store.versions() if v <= versions[-1]
        ]
        dfs = (
            [compacted_store._appended(name, compacted_versions)]
            if compacted_versions
            else []
        )
        if uncompacted_versions := [
            v for v in versions if not compacted_versions or v > compacted_versions[-1]
        ]:
            dfs.append(self._read(name, uncompacted_versions).drop("_version"))
        return reduce(DataFrame.unionByName, dfs)

    def _compacted(self, name: str) -> "VersionedFolder":
        return VersionedFolder(self.spark, files.join(self.path, _COMPACTED, name))

    def _base_and_later(self, name: str) -> tuple[DataFrame, list[int]]:
        """Return the latest full snapshot of a keyed table and the versions committed after it."""
        compacted_store = self._compacted(name)
        compacted_versions = compacted_store.versions()
        committed_versions = self._saved()
        base_store, base_version = (
            (compacted_store, compacted_versions[-1])
            if compacted_versions
            else (self, committed_versions[0])
        )
        return base_store.table(name, base_version), [
            version for version in committed_versions if version > base_version
        ]

    def _saved(self) -> list[int]:
        versions = self.versions()
        if not versions:
            raise VersionNotFoundError(f"nothing is saved in {self.path}")
        return versions

    def _manifest(self, version: int) -> dict:
        if version not in self._manifests:
            path = files.join(self.path, _MANIFESTS_DIR, f"{version:012d}.json")
            try:
                manifest = json.loads(files.read_bytes(self.spark, path))
                self._manifests[version] = {
                    field: manifest[field]
                    for field in ("folder", "schemas", "settings")
                }
            except Exception as error:
                raise CorruptVersionError(f"cannot read {path}") from error
        return self._manifests[version]

    def _read(self, name: str, versions: list[int]) -> DataFrame:
        manifests = [m for m in map(self._manifest, versions) if name in m["schemas"]]
        if not manifests:
            raise VersionNotFoundError(f"no table {name!r} is saved in {self.path}")
        schema = StructType.fromJson(manifests[-1]["schemas"][name]).add(
            "_version", "long"
        )
        paths = [
            files.join(self.path, name, manifest["folder"]) for manifest in manifests
        ]
        return self.spark.read.schema(schema).parquet(*paths)


class Draft:
    """An uncommitted version. Tables already written can be used to compute later ones."""

    def __init__(self, folder: VersionedFolder, version: int):
        self.spark = folder.spark
        self.path = folder.path
        self.version = version
        self._folder = f"{version:012d}-{uuid.uuid4().hex}"
        self._schemas: dict[str, dict] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table and return a DataFrame that reads the written files."""
        path = files.join(self.path, name, self._folder)
        df.withColumn("_version", lit(self.version).cast("bigint")).write.parquet(path)
        self._schemas[name] = df.schema.jsonValue()
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, settings: Mapping | None = None) -> None:
        manifest = {
            "folder": self._folder,
            "schemas": self._schemas,
            "settings": settings or {},
        }
        folder = files.join(self.path, _MANIFESTS_DIR)
        name = f"{self.version:012d}.json"
        files.write_atomically(self.spark, folder, name, json.dumps(manifest).encode())
        _log.info("committed version %d of %s", self.version, self.path)
