"""Poll the device fleet at a fixed interval."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattloom.schemas import LIVE_POLL
from wattloom.sources.device_api import DEVICES_PER_POLL, DeviceApi
from wattloom.sources.files import Location
from wattloom.sources.journal import Journal
from wattloom.streaming import runner

POLL_INTERVAL_SECONDS = 60


class Poller:
    """Polls the fleet once per trigger (a *sweep*), lands the raw responses, then passes them to `on_landed`.

    The fleet is reloaded for every sweep. A sweep that has landed is never fetched again, so downstream
    consumers see the same responses after a restart.
    """

    def __init__(
        self,
        root: Location,
        api: DeviceApi,
        load_fleet: Callable[[], DataFrame],
        on_landed: runner.BatchHandler | None = None,
        group_size: int = DEVICES_PER_POLL,
    ):
        self.api = api
        self.fleet = load_fleet
        self.on_landed = on_landed
        self.group_size = group_size
        self.landed = poll_journal(root)
        self._checkpoint = root / "checkpoints" / "poller"
        self._ticks = root.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )

    def start(self, every_seconds: float = POLL_INTERVAL_SECONDS) -> StreamingQuery:
        return runner.follow(self._ticks, self._sweep, self._checkpoint, every_seconds)

    def sweep_once(self) -> None:
        runner.catch_up(self._ticks, self._sweep, self._checkpoint)

    def _sweep(self, trigger_df: DataFrame, batch_id: int) -> None:
        batch_label = f"sweep-{batch_id}"
        self.landed.add(
            self.api.poll(self.fleet(), batch_id, self.group_size), batch_label
        )
        if self.on_landed:
            self.on_landed(self.landed.read(batch_label), batch_id)


def poll_journal(root: Location) -> Journal:
    """Return the journal of raw live poll responses, which has one batch per sweep."""
    return Journal(root / "live_polls", LIVE_POLL)
