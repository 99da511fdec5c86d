"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes the old files before the new ones exist, and a retried append
duplicates its rows. Instead, each change is written to a new folder and then committed by writing
a versioned manifest that lists the table's folders. Readers never see a partial write.

Committed files are immutable. Each table assumes a single writer at a time.
"""

import json
import logging
import re
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lit, rank
from pyspark.sql.types import StructType

from storefront.operators.skew import get_shuffle_partitions
from storefront.sources import files
from storefront.sources.layouts import PARTITION_LAYOUTS, PartitionLayout
from storefront.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Small commits slow down every read, so compaction runs once this many are pending. Compaction
# does not modify any rows and is not reported by ``changed_since``.
MAX_PENDING_CHANGES = 32

_MAX_BUCKETS = 4096
_PARTITION = "partition"


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after this one opened it. Nothing was committed."""


class RowCountMismatchError(RuntimeError):
    """A write produced an unexpected number of rows. Nothing was committed."""


def require_row_count(df: DataFrame, expected: int) -> None:
    """Raise ``RowCountMismatchError`` unless ``df`` has exactly ``expected`` rows."""
    if (actual := df.count()) != expected:
        raise RowCountMismatchError(f"Expected {expected} rows but wrote {actual}")


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: the rows in ``partitions`` and ``folders``, with ``upserts`` applied."""

    version: int = 0
    # The operation that created this version: 'overwrite', 'append', 'upsert' or 'compact'.
    change: str = "overwrite"
    schema: dict | None = None
    buckets: int = 1
    partitions: dict[str, list[str]] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    upsert_keys: list[str] = field(default_factory=list)
    # The writer's offset in its input, such as the id of the last micro-batch applied.
    progress: Any = -1

    @property
    def base(self) -> list[str]:
        """All data folders except the upsert folders."""
        return [*chain.from_iterable(self.partitions.values()), *self.folders]

    def within(self, values: set[str]) -> "Manifest":
        """Return a copy with ``partitions`` pruned to the given partition values."""
        return replace(
            self, partitions={v: p for v, p in self.partitions.items() if v in values}
        )


class Table:
    """A snapshot of a table at the time it was opened, plus commits made through this instance.

    Each write can record a ``progress`` marker. The marker is committed atomically with the data,
    so a restarted job knows exactly which input has already been applied.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: PartitionLayout | None = None
    ):
        self.spark = spark
        self.location = location
        self._layout = layout
        self.manifest = self._read_manifest(self._latest_version())

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.manifest.version > 0

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self.manifest.version

    @property
    def progress(self) -> Any:
        """The latest ``progress`` marker committed since the last overwrite, or -1."""
        return self.manifest.progress

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        self._require_published()
        return self._rows(self.manifest)

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty copy of ``template_df`` if it does not exist yet."""
        return self.read() if self.exists else template_df.limit(0)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the table, pruning the partitions that none of ``rows`` map to."""
        if len(self.manifest.partitions) < 2:
            return self.read()
        return self._rows(self.manifest.within(self._partitions_of(rows)))

    def has_changed_since(self, version: int) -> bool:
        """Return whether there are commits after ``version``, ignoring compactions."""
        return version < 1 or bool(self._changes_since(version))

    def changed_since(self, version: int) -> DataFrame | None:
        """Return the rows added or removed after ``version``.

        Return None if the table has since been overwritten or the required files have expired.
        """
        if version < 1:
            return None
        previous = self._read_manifest(version)
        current = self.manifest
        commits = self._changes_since(version)
        appends = [
            commit.folders[-1] for commit in commits if commit.change == "append"
        ]
        compatible = (
            commit for commit in commits if commit.upsert_keys == current.upsert_keys
        )
        upserts = [
            commit.upserts[-1] for commit in compatible if commit.change == "upsert"
        ]
        required = {
            *appends,
            *upserts,
            *(previous.base + previous.upserts if upserts else ()),
        }
        superseded = self._paths(required - {*current.base, *current.upserts})
        is_expired = not all(files.path_exists(self.spark, path) for path in superseded)
        if is_expired or len(appends) + len(upserts) < len(commits):
            return None
        changed = self._scan(current, appends)
        if upserts:
            removed = self._match(self._rows(previous), current, upserts, "left_semi")
            changed = changed.unionByName(removed).unionByName(
                self._upserted(current, upserts)
            )
        return changed

    def overwrite(
        self,
        rows: DataFrame,
        *,
        progress: Any = None,
        partitioned: bool = False,
        expected_rows: int | None = None,
    ) -> None:
        """Replace all rows. Unless ``partitioned``, defer partitioning to the next compaction."""
        manifest = self._blank(rows.schema)
        if partitioned and self._layout:
            manifest = replace(
                manifest, partitions=self._write_partitions(rows, manifest)
            )
        else:
            manifest = replace(manifest, folders=[self.draft(rows)])
        if expected_rows is not None:
            require_row_count(self._rows(manifest), expected_rows)
        self._publish(manifest, progress)

    def clone_from(self, parquet_path: str, schema: StructType) -> None:
        """Create a shallow clone of existing Parquet data. The source is never modified."""
        source = files.qualify_path(self.spark, parquet_path)
        self._publish(replace(self._blank(schema), folders=[source]))

    def draft(self, rows: DataFrame, **options) -> str:
        """Stage rows without committing them and return the folder name for ``append_draft``."""
        path = files.generate_unique_path(self.location, f"data-{self.version + 1}-")
        rows.write.parquet(path, **options)
        return path.removeprefix(f"{self.location}/")

    def append(self, rows: DataFrame, *, progress: Any = None) -> None:
        """Append rows, creating the table if it does not exist."""
        if self.exists:
            self.append_draft(self.draft(rows), rows.schema, progress=progress)
        else:
            self.overwrite(rows, progress=progress, partitioned=True)

    def append_draft(
        self, staged_folder: str, schema: StructType, *, progress: Any = None
    ) -> None:
        """Commit a folder staged by ``draft`` as an append."""
        if self.manifest.upserts:
            # Compact first, or the pending upserts would also replace the appended rows.
            self.compact()
        manifest = self.manifest if self.exists else self._blank(schema)
        folders = [*manifest.folders, staged_folder]
        self._publish(replace(manifest, change="append", folders=folders), progress)
        self._compact_if_due()

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        deleted_keys: DataFrame | None = None,
        progress: Any = None,
    ) -> None:
        """Replace all existing rows whose key is in ``rows`` or ``deleted_keys`` with ``rows``.

        Key matching is null-safe. Only the changes are written, so cost scales with their size.
        """
        if not self.exists:
            self.overwrite(rows, progress=progress, partitioned=True)
            return
        if self.manifest.upserts and self.manifest.upsert_keys != list(keys):
            self.compact()
        changes = rows.withColumn("_deleted", lit(False))
        if deleted_keys is not None:
            tombstones = deleted_keys.select(*keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", lit(self.version).cast("bigint"))
        upserts = [*self.manifest.upserts, self.draft(changes)]
        manifest = replace(
            self.manifest, change="upsert", upserts=upserts, upsert_keys=list(keys)
        )
        self._publish(manifest, progress)
        self._compact_if_due()

    def compact(self) -> None:
        """Merge pending changes into the table's partitions, consolidating small files.

        A partition is rewritten only if an upsert replaces rows in it or it is heavily fragmented.
        """
        self._require_published()
        old = self.manifest
        if not old.folders and not old.upserts:
            return
        stale = {
            v
            for v, folders in old.partitions.items()
            if len(folders) >= MAX_PENDING_CHANGES
        }
        if old.upserts and old.partitions:
            replaced = self._match(
                self._scan(old, old.base), old, old.upserts, "left_semi"
            )
            stale |= self._partitions_of(replaced)
        rows = self._rows(old.within(stale))
        written = self._write_partitions(rows, old)
        require_row_count(
            self._scan(old, chain.from_iterable(written.values())), rows.count()
        )
        retained = old.within(old.partitions.keys() - stale).partitions
        partitions = {
            v: retained.get(v, []) + written.get(v, []) for v in retained | written
        }
        self._publish(
            replace(
                old, change="compact", partitions=partitions, folders=[], upserts=[]
            )
        )

    def superseded_folders(self) -> list[str]:
        """List the folders the table no longer references, excluding in-progress writes."""
        referenced = {*self.manifest.base, *self.manifest.upserts}
        partition_roots = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        candidates = []
        for name in files.glob_names(self.spark, f"{self.location}/data-*"):
            if name in partition_roots:
                subdirs = files.glob_names(
                    self.spark, f"{self.location}/{name}/{_PARTITION}=*"
                )
                candidates += (f"{name}/{subdir}" for subdir in subdirs)
            elif (m := re.fullmatch(r"data-(\d+)-\w{32}", name)) and int(
                m[1]
            ) <= self.version:
                candidates.append(name)
        return self._paths(sorted(set(candidates) - referenced))

    def _compact_if_due(self) -> None:
        if (
            len(self.manifest.folders) + len(self.manifest.upserts)
            >= MAX_PENDING_CHANGES
        ):
            self.compact()

    def _require_published(self) -> None:
        if not self.exists:
            raise FileNotFoundError(f"No table at {self.location}")

    def _blank(self, schema: StructType) -> Manifest:
        buckets = min(get_shuffle_partitions(self.spark.range(0)), _MAX_BUCKETS)
        return Manifest(schema=schema.jsonValue(), buckets=buckets)

    def _changes_since(self, version: int) -> list[Manifest]:
        commits = map(self._read_manifest, range(version + 1, self.version + 1))
        return [commit for commit in commits if commit.change != "compact"]

    def _partition(self, manifest: Manifest) -> Column:
        value = self._layout(manifest.buckets) if self._layout else lit(None)
        return coalesce(value.cast("string"), lit("none")).alias(_PARTITION)

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values, bounded by the bucket count or date range."""
        return {
            row[0]
            for row in rows.select(self._partition(self.manifest)).distinct().collect()
        }

    def _write_partitions(
        self, rows: DataFrame, manifest: Manifest
    ) -> dict[str, list[str]]:
        # Rebalancing co-locates each partition's rows and splits any too large for a single file.
        rebalanced = rows.select("*", self._partition(manifest)).hint(
            "rebalance", _PARTITION
        )
        folder = self.draft(rebalanced, partitionBy=_PARTITION)
        subdirs = files.glob_names(
            self.spark, f"{self.location}/{folder}/{_PARTITION}=*"
        )
        return {subdir.partition("=")[2]: [f"{folder}/{subdir}"] for subdir in subdirs}

    def _rows(self, manifest: Manifest) -> DataFrame:
        rows = self._scan(manifest, manifest.base)
        if not manifest.upserts:
            return rows
        unchanged = self._match(rows, manifest, manifest.upserts, "left_anti")
        return unchanged.unionByName(self._upserted(manifest, manifest.upserts))

    def _upserted(self, manifest: Manifest, upserts: list[str]) -> DataFrame:
        """Return the latest rows for each key in the given upserts, excluding tombstones."""
        changes = self._scan(manifest, upserts, _deleted="boolean", _version="long")
        if len(upserts) > 1:
            newest_first = Window.partitionBy(*manifest.upsert_keys).orderBy(
                desc("_version")
            )
            changes = changes.withColumn("_age", rank().over(newest_first)).filter(
                "_age = 1"
            )
        return changes.filter(~col("_deleted")).drop("_deleted", "_version", "_age")

    def _match(
        self, rows: DataFrame, manifest: Manifest, upserts: list[str], how: str
    ) -> DataFrame:
        """Semi- or anti-join ``rows`` against the keys in the given upserts.

        Both sides are plain scans, so adaptive query execution can split skewed keys automatically.
        """
        keys = manifest.upsert_keys
        keys_df = (
            self._scan(manifest, upserts)
            .select(*keys)
            .toDF(*(f"_{key}" for key in keys))
        )
        return rows.join(
            keys_df, [col(key).eqNullSafe(col(f"_{key}")) for key in keys], how
        )

    def _paths(self, folders: Iterable[str]) -> list[str]:
        """Resolve folder names against the table location. Clone sources are already full paths."""
        return [
            f"{self.location}/{name}" if name.startswith("data-") else name
            for name in folders
        ]

    def _scan(
        self, manifest: Manifest, folders: Iterable[str], **extra_columns: str
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        for name, data_type in extra_columns.items():
            schema.add(name, data_type)
        paths = self._paths(folders)
        return self.spark.read.load(paths, "parquet", schema, recursiveFileLookup=True)

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:012d}.json"

    def _latest_version(self) -> int:
        """Binary search the contiguous versions for the latest, to avoid listing every manifest."""

        def is_uncommitted(version: int) -> bool:
            return not files.path_exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_uncommitted
        )

    def _read_manifest(self, version: int) -> Manifest:
        if version < 1:
            return Manifest()
        text = files.read_small_file(self.spark, self._manifest_path(version))
        return Manifest(**json.loads(text))

    def _publish(self, manifest: Manifest, progress: Any = None) -> None:
        progress = manifest.progress if progress is None else progress
        manifest = replace(manifest, version=self.version + 1, progress=progress)
        path = self._manifest_path(manifest.version)
        try:
            files.create_file_atomically(self.spark, path, json.dumps(asdict(manifest)))
        except FileExistsError as error:
            raise ConcurrentWriteError(self.location) from error
        self.manifest = manifest
        logger.info("Published version %d of %s", manifest.version, self.location)


class Warehouse:
    """A collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark))

    def table(self, name: str) -> Table:
        """Open the latest version of a table, which may not exist yet."""
        return Table(self.spark, f"{self.location}/{name}", PARTITION_LAYOUTS.get(name))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(name)
        table.overwrite(rows)
        return table.read()

    def superseded_folders(self) -> list[str]:
        """List the unreferenced folders of all tables."""
        tables = map(self.table, files.glob_names(self.spark, f"{self.location}/*"))
        return [path for table in tables for path in table.superseded_folders()]

    def expire(self) -> list[str]:
        """Delete superseded folders written by this run and return those written by other runs."""
        return files.remove_owned_paths(self.spark, self.superseded_folders())
