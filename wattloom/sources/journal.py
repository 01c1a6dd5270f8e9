"""Append-only datasets written in atomic, labelled batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wattloom.session import use_wide_row_settings
from wattloom.sources.files import Location
from wattloom.sources.scratch import temporary_folder


class Journal:
    """An append-only Parquet dataset that supports batch and streaming reads.

    Each batch is staged and then renamed into place, so readers never see a partial batch. Writes are
    idempotent per label, so it is safe to retry a batch after a crash.
    """

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema
        self._batches = (location / "batches").make_folder()

    def has(self, label: str) -> bool:
        return (self._batches / label).exists()

    def add(self, df: DataFrame, label: str) -> None:
        if not self.has(label):
            with temporary_folder(
                self.location
            ) as staging_folder, use_wide_row_settings(df.sparkSession):
                df.selectExpr(*self.schema.names).write.parquet(
                    (staging_folder / label).uri
                )
                self.take_over(staging_folder / label, label)

    def take_over(self, folder: Location, label: str) -> None:
        """Commit a fully written folder of Parquet files as the next batch by renaming it into place."""
        folder.rename_to(self._batches / label)

    def read(self, label: str | None = None) -> DataFrame:
        folder = self._batches if label is None else self._batches / label
        return self.location.spark.read.schema(self.schema).parquet(
            folder.uri, recursiveFileLookup=True
        )

    def stream(self, bytes_per_trigger: int | None = None) -> DataFrame:
        """Stream files in write order. Files beyond `bytes_per_trigger` are deferred to a later trigger."""
        options = (
            {}
            if bytes_per_trigger is None
            else {"maxBytesPerTrigger": bytes_per_trigger}
        )
        reader = self.location.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(self._batches.uri, recursiveFileLookup=True)
