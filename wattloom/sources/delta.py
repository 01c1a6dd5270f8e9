"""Delta Lake backend for lake tables. Requires a session with Delta Lake installed.

Delta merges are atomic, rewrite individual files rather than whole partitions and allow concurrent readers,
which makes this the better backend for a large fleet's live stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.functions.epochs import in_time_range
from wattloom.functions.readings import reading_time
from wattloom.operators.pruning import build_batch_predicate
from wattloom.schemas import KEY
from wattloom.sources.files import Location

# These must be set at session creation to use Delta tables.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


class DeltaTable:
    """A Delta table clustered by time and device, so that reads and merges benefit from data skipping."""

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema
        self._name = f"delta.`{location.uri.replace('`', '``')}`"

    def ensure(self) -> None:
        self.location.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({self.schema.toDDL()}) "
            "USING delta CLUSTER BY (collection_time, device_sn)"
        )

    def read(self) -> DataFrame:
        return self.location.spark.read.load(self.location.uri, format="delta")

    def read_between(self, start: int, end: int | None = None) -> DataFrame:
        return self.read().where(in_time_range(reading_time(), start, end))

    def high_water_mark(self) -> int:
        return self.read().agg(F.max(reading_time())).first()[0] or 0

    def upsert(self, df: DataFrame) -> None:
        self._merge(df, replace=True)

    def insert_absent(self, df: DataFrame) -> None:
        self._merge(df, replace=False)

    def merge_statement(
        self, source: str, pruning_predicate: str, replace: bool
    ) -> str:
        join_condition = " AND ".join(f"stored.{name} = offered.{name}" for name in KEY)
        return (
            f"MERGE INTO {self._name} stored USING {source} offered "
            f"ON ({pruning_predicate}) AND {join_condition} "
            f"{'WHEN MATCHED THEN UPDATE SET * ' if replace else ''}WHEN NOT MATCHED THEN INSERT *"
        )

    def _merge(self, df: DataFrame, replace: bool) -> None:
        statement = self.merge_statement(
            "{rows}", build_batch_predicate(df, "stored.collection_time"), replace
        )
        df.sparkSession.sql(statement, rows=df.selectExpr(*self.schema.names))
