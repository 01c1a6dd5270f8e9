"""Materialized views updated incrementally from the live topic.

Readings may arrive days late and must still be counted, which rules out watermarks. Without watermarks,
Spark's state store would grow without bound. Each view therefore keeps its state in its own tables and updates
only the hours affected by a batch. Applying a batch is idempotent for every view.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from wattloom.catalog import ALARM, DAILY_PRODUCTION, METRIC_COLUMNS, POWER
from wattloom.functions.columns import fingerprint
from wattloom.functions.epochs import (
    DAY,
    EARLIEST,
    HOUR,
    QUARTER_HOUR,
    floor_to,
    epoch_day_to_date,
    saturating_add,
    floor_div,
)
from wattloom.functions.numbers import finite_or_null, is_finite
from wattloom.functions.readings import (
    latest_non_null,
    reading_time,
    device_type_or_unknown,
)
from wattloom.operators.frames import union_all
from wattloom.operators.keyed import latest_per_key, earliest_per_key
from wattloom.operators.messages import decode, valid_messages
from wattloom.operators.series import (
    Series,
    running_max,
    find_runs,
    quantile_boundaries,
    bucketize,
    with_preceding_aggregates,
)
from wattloom.schemas import BIGINT, DOUBLE, INT, KEY, STRING, schema
from wattloom.sources.files import Location
from wattloom.sources.layouts import (
    DayChunks,
    SubdividedDayChunks,
    HashBuckets,
    PartitionLayout,
)
from wattloom.sources.scratch import cached, staged
from wattloom.sources.tables import ParquetTable
from wattloom.sources.topics import MessageSource
from wattloom.streaming import runner
from wattloom.tiers import INTRADAY, LIVE_TOPIC

_KEY_SCHEMA = schema(device_sn=STRING, collection_time=BIGINT)
_DEVICE_HOUR_KEY = ("device_sn", "hour_no")
_DEVICE_DAY_KEY = ("device_sn", "day_no")
_READING_TIME_LAYOUT = SubdividedDayChunks()
_HOUR_INDEX_LAYOUT = SubdividedDayChunks(time="hour_no", unit=HOUR)


def _hour_index() -> Column:
    return floor_div(reading_time(), HOUR).alias("hour_no")


def _read_surrounding_buckets(
    table: ParquetTable, readings: DataFrame, width: int, neighbours: int = 0
) -> DataFrame:
    """Read stored rows in each `width`-second bucket containing a reading, plus `neighbours` buckets on each side."""
    bucket_start = F.coalesce(floor_to(reading_time(), width), F.lit(EARLIEST))
    bounds = (bucket_start, saturating_add(bucket_start, width - 1))
    times = (
        saturating_add(bound, offset * width)
        for bound in bounds
        for offset in range(-neighbours, neighbours + 1)
    )
    return table.read_near(
        table.footprint(
            readings.select(F.explode(F.array(*times)).alias("collection_time"))
        )
    )


@dataclass(frozen=True, eq=False)
class MessageBatch:
    """A batch of `count` valid, decoded messages. `slice_no` assigns each to a quantile bucket of `message_id`."""

    readings: DataFrame
    batch_id: int
    count: int
    slice_no: Column

    @classmethod
    def of(cls, readings: DataFrame, batch_id: int) -> MessageBatch:
        count, boundaries = readings.agg(
            F.count("*"), quantile_boundaries(readings, "message_id")
        ).first()
        return cls(
            readings, batch_id, count, bucketize(readings, "message_id", boundaries)
        )


class LiveView(ABC):
    """Base class for a materialized view whose tables and streaming checkpoint are stored under `root`."""

    topics: tuple[str, ...] = (LIVE_TOPIC,)
    metrics: tuple[str, ...] = (POWER,)
    # Number of batches between small-file compactions. A view compacts its own tables because it is their only writer.
    merge_every = 120

    def __init__(self, root: Location):
        self.root = root
        self._tables: list[ParquetTable] = []

    @abstractmethod
    def apply(self, batch: MessageBatch) -> None:
        """Update the view with a non-empty batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last applied batch."""

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        with cached(valid_messages(decode(messages, self.metrics))) as readings:
            batch = MessageBatch.of(readings, batch_id)
            if batch.count:
                self.apply(batch)
        if (batch_id + 1) % self.merge_every == 0:
            for table in self._tables:
                table.merge_small_files()

    def catch_up(self, source: MessageSource) -> None:
        runner.catch_up(self._stream(source), self, self.root / "checkpoint")

    def follow(
        self, source: MessageSource, every_seconds: float = 30
    ) -> StreamingQuery:
        return runner.follow(
            self._stream(source), self, self.root / "checkpoint", every_seconds
        )

    def _stream(self, source: MessageSource) -> DataFrame:
        return union_all(source.stream(topic) for topic in self.topics)

    def _table(
        self,
        name: str,
        table_schema: StructType,
        layout: PartitionLayout = _READING_TIME_LAYOUT,
        key: tuple[str, ...] = KEY,
    ) -> ParquetTable:
        table = ParquetTable(self.root / name, table_schema, layout, key)
        table.ensure()
        self._tables.append(table)
        return table


class ReadingVersions(LiveView):
    """Version history per key: the first live message and every correction, without consecutive duplicates."""

    metrics = METRIC_COLUMNS
    _CONTENT = ("device_type", "device_state", *METRIC_COLUMNS)

    def __init__(self, root: Location):
        super().__init__(root)
        content_schema = schema(
            device_type=STRING,
            device_state=INT,
            **dict.fromkeys(METRIC_COLUMNS, DOUBLE),
        )
        version_schema = schema(version_no=INT, fingerprint=ArrayType(BIGINT))
        table_schema = schema(
            schema(message_id=BIGINT), _KEY_SCHEMA, version_schema, content_schema
        )
        self.versions = self._table("versions", table_schema, key=(*KEY, "version_no"))

    def apply(self, batch: MessageBatch) -> None:
        """Append a version for each content change, using each key's last version before the batch as the baseline."""
        incoming = batch.readings.withColumn("fingerprint", fingerprint(self._CONTENT))
        first_ids = incoming.groupBy(*KEY).agg(F.min("message_id").alias("first_id"))
        stored = self.versions.read_near(self.versions.footprint(incoming)).join(
            first_ids, list(KEY)
        )

        compare_cols = [*KEY, "message_id", "fingerprint"]
        baseline = latest_per_key(
            stored.where(F.col("message_id") < F.col("first_id")).select(
                *compare_cols, "version_no"
            )
        )
        combined = baseline.select(compare_cols).union(incoming.select(compare_cols))
        runs = find_runs(
            combined, Series(KEY, "message_id", batch.slice_no), F.col("fingerprint")
        )
        version_no = (
            F.coalesce("version_no", F.lit(1)) + F.col("run_no").cast("int") - 1
        )
        versioned = runs.join(baseline, list(KEY), "left").select(
            "first.message_id", version_no.alias("version_no")
        )
        self.versions.append(
            incoming.join(
                versioned.join(stored, "message_id", "left_anti"), "message_id"
            )
        )

    def read(self) -> DataFrame:
        return self.versions.read().drop("fingerprint")


class DeviceStatus(LiveView):
    """The latest reading per device, with total and late message counts. Late messages never overwrite the reading."""

    metrics = (POWER, DAILY_PRODUCTION)
    _CURRENT = (*KEY, "device_state", *metrics)

    def __init__(self, root: Location, buckets: int = 8):
        super().__init__(root)
        reading_schema = schema(
            _KEY_SCHEMA, device_state=INT, **dict.fromkeys(self.metrics, DOUBLE)
        )
        table_schema = schema(
            reading_schema,
            messages=BIGINT,
            late_messages=BIGINT,
            message_id=BIGINT,
            batch_id=BIGINT,
        )
        self.status = self._table(
            "status", table_schema, HashBuckets("device_sn", buckets), ("device_sn",)
        )

    def apply(self, batch: MessageBatch) -> None:
        """Update each device's status, treating the stored status as its earliest message.

        Every poll covers all devices, so the whole table is rewritten. Each status row records the last batch it
        counted, since message IDs are not guaranteed to increase across batches.
        """
        incoming = batch.readings.select(
            *self._CURRENT, "message_id", F.lit(1).alias("messages")
        )
        slice_no = F.when(F.isnotnull("batch_id"), -1).otherwise(batch.slice_no)
        rows_to_merge = with_preceding_aggregates(
            self.status.read().unionByName(incoming, allowMissingColumns=True),
            Series(["device_sn"], "message_id", slice_no),
            counted_through=running_max(F.col("batch_id")),
            newest_before=running_max(reading_time()),
        ).where(
            F.isnull("counted_through") | (F.col("counted_through") < batch.batch_id)
        )
        late_count = F.coalesce(
            "late_messages",
            (reading_time() < F.col("newest_before")).cast("bigint"),
            F.lit(0),
        )
        agg_exprs = [
            F.sum("messages").alias("all"),
            F.sum(late_count).alias("late"),
            F.max("batch_id").alias("last"),
        ]
        sort_key = F.struct("collection_time", F.isnull("batch_id"), "message_id")
        output_exprs = (
            "all as messages",
            "late as late_messages",
            f"greatest(last, {batch.batch_id}) as batch_id",
        )
        latest = latest_per_key(rows_to_merge, sort_key, ["device_sn"], agg_exprs)
        self.status.replace_partitions(
            latest.selectExpr(*self._CURRENT, "message_id", *output_exprs)
        )

    def read(self) -> DataFrame:
        return self.status.read().drop("message_id", "batch_id")


class PowerWindows(LiveView):
    """Power per device type in one-hour windows that slide by 15 minutes. Uses only the first message per key."""

    _WINDOW_KEY = ("window_start", "device_type")

    def __init__(self, root: Location):
        super().__init__(root)
        self.firsts = self._table(
            "first_readings", schema(_KEY_SCHEMA, device_type=STRING, power=DOUBLE)
        )
        stats_schema = schema(
            readings=BIGINT, device_count=BIGINT, mean_power=DOUBLE, max_power=DOUBLE
        )
        table_schema = schema(
            schema(window_start=BIGINT, device_type=STRING), stats_schema
        )
        self.windows = self._table(
            "windows",
            table_schema,
            SubdividedDayChunks(time="window_start"),
            self._WINDOW_KEY,
        )

    def apply(self, batch: MessageBatch) -> None:
        incoming = batch.readings.select(
            "message_id", *KEY, device_type_or_unknown(), F.col(POWER).alias("power")
        )
        self.firsts.insert_absent(earliest_per_key(incoming))

        affected_windows = incoming.select(self._window_starts()).distinct()
        window_stats = (
            _read_surrounding_buckets(
                self.firsts, incoming, QUARTER_HOUR, neighbours=HOUR // QUARTER_HOUR - 1
            )
            .where(is_finite("power"))
            .select("*", self._window_starts())
            .join(affected_windows, "window_start", "left_semi")
            .groupBy(*self._WINDOW_KEY)
            .agg(
                F.count("*").alias("readings"),
                F.count_distinct("device_sn").alias("device_count"),
                F.avg("power").alias("mean_power"),
                F.max("power").alias("max_power"),
            )
        )
        self.windows.replace_matching(affected_windows, window_stats)

    def read(self) -> DataFrame:
        return self.windows.read()

    @staticmethod
    def _window_starts() -> Column:
        """Explode a reading into the start times of its four windows, skipping any that underflow a 64-bit integer."""
        latest_start = floor_to(reading_time(), QUARTER_HOUR)
        starts = (
            F.try_subtract(latest_start, F.lit(offset))
            for offset in range(0, HOUR, QUARTER_HOUR)
        )
        return F.explode(F.array_compact(F.array(*starts))).alias("window_start")


class ReportingSessions(LiveView):
    """Per-device sessions of readings less than an hour apart by default. A late reading may merge two sessions.

    Sessions are split at hour boundaries and stored with that hour's reading times, so a batch recomputes only the
    hours it affects. The segments are merged on read.
    """

    metrics = ()

    def __init__(self, root: Location, gap_seconds: int = HOUR):
        super().__init__(root)
        self.silence_seconds = gap_seconds
        sessions_type = ArrayType(
            schema(start_time=BIGINT, end_time=BIGINT, readings=INT)
        )
        table_schema = schema(
            device_sn=STRING,
            hour_no=BIGINT,
            times=ArrayType(BIGINT),
            sessions=sessions_type,
        )
        self.hours = self._table(
            "sessions", table_schema, _HOUR_INDEX_LAYOUT, _DEVICE_HOUR_KEY
        )

    def apply(self, batch: MessageBatch) -> None:
        incoming = batch.readings.select(
            "device_sn", _hour_index(), F.array(reading_time()).alias("times")
        )
        self.hours.merge(incoming, self._sessions_of_hours)

    def _sessions_of_hours(self, hourly_times: DataFrame) -> DataFrame:
        times = F.col("times")
        boundaries = F.col("borders")

        def is_session_boundary(index: Column) -> Column:
            return F.coalesce(
                F.get(times, index) - F.get(times, index - 1) >= self.silence_seconds,
                F.lit(True),
            )

        def build_session(end: Column, session_index: Column) -> Column:
            start = boundaries[session_index]
            return F.struct(
                times[start].alias("start_time"),
                times[end - 1].alias("end_time"),
                (end - start).alias("readings"),
            )

        # The collected set is bounded: an hour has at most 3,600 distinct timestamps.
        return (
            hourly_times.select(*_DEVICE_HOUR_KEY, F.explode(times).alias("time"))
            .groupBy(*_DEVICE_HOUR_KEY)
            .agg(F.sort_array(F.collect_set("time")).alias("times"))
            .withColumn(
                "borders",
                F.filter(F.sequence(F.lit(0), F.size(times)), is_session_boundary),
            )
            .withColumn(
                "sessions", F.transform(F.array_remove(boundaries, 0), build_session)
            )
        )

    def read(self) -> DataFrame:
        """Merge hourly segments into complete sessions.

        With the default gap, a device's window partition has at most one row per hour, however often it reports.
        """
        device_window = Window.partitionBy("device_sn").orderBy("start_time")
        is_same_session = saturating_add(
            F.col("start_time"), -self.silence_seconds
        ) < F.lag("end_time").over(device_window)
        return (
            self.hours.read()
            .select("device_sn", F.inline("sessions"))
            .withColumn("opens", F.when(is_same_session, 0).otherwise(1))
            .withColumn("session_no", F.sum("opens").over(device_window))
            .groupBy("device_sn", "session_no")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                F.sum("readings").alias("readings"),
            )
            .drop("session_no")
        )


class LiveHistoryMatch(LiveView):
    """Reconciliation of the first live and first history message per key, however far apart they arrive."""

    topics = (LIVE_TOPIC, INTRADAY.topic)
    _SIDES = {"live": LIVE_TOPIC, "history": INTRADAY.topic}

    def __init__(self, root: Location):
        super().__init__(root)
        pair_schema = schema(
            live_message_id=BIGINT,
            history_message_id=BIGINT,
            live_power=DOUBLE,
            history_power=DOUBLE,
        )
        self.pairs = self._table("pairs", schema(_KEY_SCHEMA, pair_schema))

    def apply(self, batch: MessageBatch) -> None:
        side_cols, agg_exprs = {}, []
        for side, topic in self._SIDES.items():
            id_col = f"{side}_message_id"
            power_col = f"{side}_power"
            matches_topic = F.col("topic") == topic
            side_cols |= {
                id_col: F.when(matches_topic, F.col("message_id")),
                power_col: F.when(matches_topic, F.col(POWER)),
            }
            agg_exprs += [
                F.min(id_col).alias(id_col),
                F.min_by(power_col, id_col).alias(power_col),
            ]
        incoming = batch.readings.withColumns(side_cols).select(self.pairs.schema.names)
        self.pairs.merge(incoming, lambda df: df.groupBy(*KEY).agg(*agg_exprs))

    def read(self) -> DataFrame:
        status = (
            F.when(F.isnull("history_message_id"), "live_only")
            .when(F.isnull("live_message_id"), "history_only")
            .when(F.col("live_power").eqNullSafe(F.col("history_power")), "agree")
            .otherwise("differ")
        )
        return self.pairs.read().select(
            *KEY, status.alias("status"), *self.pairs.schema.names[len(KEY) :]
        )


class DailySummary(LiveView):
    """A summary per device and UTC day. A corrected reading replaces its earlier version in the aggregates.

    Only the columns needed for the summary are logged, once per key and batch. Each batch recomputes the affected
    hourly summaries from that log, then rolls up at most 24 hourly rows per affected device and day.
    """

    metrics = (POWER, DAILY_PRODUCTION)

    def __init__(self, root: Location):
        super().__init__(root)
        reading_schema = schema(
            _KEY_SCHEMA,
            message_id=BIGINT,
            device_state=INT,
            **dict.fromkeys(self.metrics, DOUBLE),
        )
        self.log = self._table("readings", reading_schema, key=(*KEY, "message_id"))
        stats_schema = schema(
            readings=BIGINT,
            alarm_readings=BIGINT,
            power_readings=BIGINT,
            power_sum=DOUBLE,
        )
        stats_schema = schema(
            stats_schema, peak_power=DOUBLE, production_kwh=DOUBLE, device_sn=STRING
        )
        self.hours = self._table(
            "hours",
            schema(stats_schema, hour_no=BIGINT),
            _HOUR_INDEX_LAYOUT,
            _DEVICE_HOUR_KEY,
        )
        self.summary = self._table(
            "summary",
            schema(stats_schema, day_no=BIGINT),
            DayChunks(1, "day_no", DAY),
            _DEVICE_DAY_KEY,
        )

    def apply(self, batch: MessageBatch) -> None:
        with staged(
            latest_per_key(batch.readings.select(self.log.schema.names))
        ) as incoming:
            self.log.insert_absent(incoming)
            affected_hours = incoming.select("device_sn", _hour_index()).distinct()
            self._update_hours(
                affected_hours, _read_surrounding_buckets(self.log, incoming, HOUR)
            )
            self._update_days(affected_hours)

    def _update_hours(self, affected_hours: DataFrame, readings: DataFrame) -> None:
        latest = latest_per_key(
            readings.select("*", _hour_index()).join(
                affected_hours, list(_DEVICE_HOUR_KEY), "left_semi"
            )
        )
        summaries = latest.groupBy(*_DEVICE_HOUR_KEY).agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("device_state") == ALARM).alias("alarm_readings"),
            F.count(finite_or_null(POWER)).alias("power_readings"),
            F.sum(finite_or_null(POWER)).alias("power_sum"),
            F.max(finite_or_null(POWER)).alias("peak_power"),
            latest_non_null(finite_or_null(DAILY_PRODUCTION)).alias("production_kwh"),
        )
        self.hours.replace_matching(affected_hours, summaries)

    def _update_days(self, affected_hours: DataFrame) -> None:
        day_no = floor_div(F.col("hour_no"), DAY // HOUR).alias("day_no")
        affected_days = affected_hours.select("device_sn", day_no).distinct()
        hours_to_read = (
            affected_days.select("day_no")
            .distinct()
            .selectExpr("explode(sequence(24 * day_no, 24 * day_no + 23))")
        )
        stored = self.hours.read_near(
            self.hours.footprint(hours_to_read.toDF("hour_no"))
        ).select("*", day_no)
        summaries = (
            stored.join(affected_days, list(_DEVICE_DAY_KEY), "left_semi")
            .groupBy(*_DEVICE_DAY_KEY)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in (
                        "readings",
                        "alarm_readings",
                        "power_readings",
                        "power_sum",
                    )
                ),
                F.max("peak_power").alias("peak_power"),
                F.max_by(
                    "production_kwh",
                    F.when(F.isnotnull("production_kwh"), F.col("hour_no")),
                ).alias("production_kwh"),
            )
        )
        self.summary.replace_matching(affected_days, summaries)

    def read(self) -> DataFrame:
        return self.summary.read().select(
            "device_sn",
            epoch_day_to_date(F.col("day_no")).alias("reading_day"),
            "readings",
            "alarm_readings",
            F.try_divide("power_sum", "power_readings").alias("mean_power"),
            "peak_power",
            "production_kwh",
        )
