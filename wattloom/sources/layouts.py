"""Table partition layouts. Partition values are derived from key columns only."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from wattloom.functions.epochs import DAY, HOUR, to_utc_date, floor_div
from wattloom.schemas import INT, schema

_EPOCH = date(1970, 1, 1)

# Out-of-range timestamps from faulty clocks are clamped into the first or last chunk. This keeps chunk names
# lexicographically sortable and bounds the number of chunks.
_FIRST_DAY = (date(1600, 1, 1) - _EPOCH).days
_LAST_DAY = (date(9980, 1, 1) - _EPOCH).days

# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionLayout(ABC):
    """Base class for layouts. `fields` defines the partition columns, one per folder level."""

    fields: ClassVar[StructType]

    @abstractmethod
    def partition(self) -> dict[str, Column]:
        """Return the expression for each partition column, keyed by column name."""

    def folder_name(self) -> Column:
        """Build a row's partition path from its partition columns, relative to the table root."""
        levels = (
            F.expr(f"concat('{name}=', coalesce(string({name}), '{_NULL_PARTITION}'))")
            for name in self.fields.names
        )
        return F.concat_ws("/", *levels)

    def pattern(self) -> str:
        """Return a glob pattern that matches all partition folders."""
        return "/".join(f"{name}=*" for name in self.fields.names)


@dataclass(frozen=True)
class HashBuckets(PartitionLayout):
    """Hash partitioning for tables without a time dimension, such as those with one row per device."""

    column: str
    count: int
    fields = schema(bucket=INT)

    def partition(self) -> dict[str, Column]:
        return {"bucket": F.pmod(F.hash(self.column), F.lit(self.count))}


@dataclass(frozen=True)
class TimeChunks(PartitionLayout):
    """Partitioning by UTC time ranges (chunks), each named by its start date.

    `time` is a SQL expression for a row's time since the Unix epoch, in units of `unit` seconds.
    """

    length: int
    time: str = "collection_time"
    unit: int = 1
    fields = schema(chunk_start=DateType())

    def partition(self) -> dict[str, Column]:
        day = floor_div(F.expr(self.time), DAY // self.unit)
        clamped_day = (
            F.when(day < _FIRST_DAY, _FIRST_DAY)
            .when(day > _LAST_DAY, _LAST_DAY)
            .otherwise(day)
        )
        return {
            "chunk_start": self._start(F.date_from_unix_date(clamped_day.cast("int")))
        }

    def span_start(self, epoch_seconds: Column) -> Column:
        """Return the start date of the time range containing the timestamp, without clamping."""
        return self._start(to_utc_date(epoch_seconds))

    def holding(self, epoch_seconds: int) -> date:
        """Return the start date of the chunk containing the timestamp."""
        return self._start_of(
            _EPOCH
            + timedelta(days=min(max(epoch_seconds // DAY, _FIRST_DAY), _LAST_DAY))
        )

    @abstractmethod
    def end(self, start: Column) -> Column:
        """Return the chunk's exclusive end date."""

    @abstractmethod
    def _start(self, day: Column) -> Column: ...

    @abstractmethod
    def _start_of(self, day: date) -> date: ...


class DayChunks(TimeChunks):
    """Chunks of `length` days, aligned to 1970-01-01."""

    def end(self, start: Column) -> Column:
        return F.date_add(start, self.length)

    def _start(self, day: Column) -> Column:
        return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(self.length)))

    def _start_of(self, day: date) -> date:
        return day - timedelta(days=(day - _EPOCH).days % self.length)


@dataclass(frozen=True)
class SubdividedDayChunks(DayChunks):
    """Daily chunks subpartitioned every `hours` hours, so that a correction never rewrites a whole day."""

    length: int = 1
    hours: int = 6
    fields = schema(DayChunks.fields, first_hour=INT)

    def partition(self) -> dict[str, Column]:
        hour = F.pmod(
            floor_div(F.expr(self.time), HOUR // self.unit), F.lit(DAY // HOUR)
        )
        return super().partition() | {
            "first_hour": (hour - hour % self.hours).cast("int")
        }


class YearChunks(TimeChunks):
    """Chunks of `length` calendar years, starting in years divisible by `length`."""

    def end(self, start: Column) -> Column:
        return F.add_months(start, 12 * self.length)

    def _start(self, day: Column) -> Column:
        return F.make_date(F.year(day) - F.year(day) % self.length, F.lit(1), F.lit(1))

    def _start_of(self, day: date) -> date:
        return date(day.year - day.year % self.length, 1, 1)
