"""Publish tables for downstream applications as plain directories at stable paths.

``spark.read.parquet("<location>/<name>")`` reads a table's current snapshot without this package.
Each new snapshot is staged and then renamed into place, so the table path never holds partial or
mixed snapshots. Everything else is stored in directories that Spark ignores::

    <name>/          the current snapshot
    _drafts/         staged snapshots, including those left by interrupted runs
    _superseded/     previous snapshots

The table path is briefly missing between the two renames. If a run is interrupted there, the path
stays missing until the next run.
"""

from pyspark.sql import DataFrame, SparkSession

from storefront.sources import files
from storefront.sources.warehouse import require_row_count

# Marks a directory as a published snapshot and stores the name to archive it under once superseded.
_MARKER = "_publication"


class Publication:
    """A directory of published tables. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def address(self, name: str) -> str:
        """Return the path of a table's current snapshot."""
        return f"{self.location}/{name}"

    def draft(
        self,
        rows: DataFrame,
        expected_rows: int | None = None,
        file_format: str = "parquet",
        **options,
    ) -> str:
        """Stage an unpublished snapshot and return its path, passing ``options`` to the writer."""
        snapshot_id = files.generate_unique_path(
            f"{self.location}/_superseded"
        ).rpartition("/")[2]
        path = f"{self.location}/_drafts/{snapshot_id}"
        rows.write.save(path, file_format, **options)
        if expected_rows is not None:
            require_row_count(
                self.spark.read.load(path, file_format, rows.schema), expected_rows
            )
        files.create_file_atomically(self.spark, f"{path}/{_MARKER}", snapshot_id)
        return path

    def publish(self, name: str, staging_path: str) -> None:
        """Make a staged snapshot current. Fails if an unmanaged directory is at the table path."""
        table_path = self.address(name)
        if files.path_exists(self.spark, marker := f"{table_path}/{_MARKER}"):
            archive_path = f"{self.location}/_superseded/{files.read_small_file(self.spark, marker)}"
            files.rename(self.spark, table_path, archive_path)
        files.rename(self.spark, staging_path, table_path)

    def superseded_folders(self) -> list[str]:
        """List the paths of superseded snapshots across all tables."""
        folder = f"{self.location}/_superseded"
        paths = (
            f"{folder}/{name}" for name in files.glob_names(self.spark, f"{folder}/*")
        )
        return [
            path for path in paths if files.path_exists(self.spark, f"{path}/{_MARKER}")
        ]

    def expire(self) -> list[str]:
        """Delete superseded snapshots written by this run and return those from other runs."""
        return files.remove_owned_paths(self.spark, self.superseded_folders())
