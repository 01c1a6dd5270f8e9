"""Daily, monthly and yearly energy queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import energy
from wattloom.sources.snapshot import Snapshot
from wattloom.tiers import DAILY, MONTHLY, YEARLY


def daily_energy_from_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily energy from the four lifetime counters, accounting for counter resets."""
    return energy.compute_energy_from_counters(Snapshot(spark, folder).lake())


def reconcile_intraday_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compare reported daily production with the daily counter and the integral of measured power."""
    snapshot = Snapshot(spark, folder)
    return energy.reconcile_intraday_with_daily(snapshot.lake(), snapshot.lake(DAILY))


def reconcile_period_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare reported monthly and yearly totals with the sums of their daily and monthly totals, respectively."""
    snapshot = Snapshot(spark, folder)
    monthly = energy.reconcile_with_finer_tier(
        MONTHLY, snapshot.lake(MONTHLY), snapshot.lake(DAILY)
    )
    return monthly.unionByName(
        energy.reconcile_with_finer_tier(
            YEARLY, snapshot.lake(YEARLY), snapshot.lake(MONTHLY)
        )
    )


def energy_balance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate production, feed-in, consumption and purchased energy by device type and month, with subtotals."""
    snapshot = Snapshot(spark, folder)
    return energy.roll_up_energy_balance(
        snapshot.table("devices"), snapshot.lake(DAILY)
    )


def rolling_production(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily production per device with rolling averages, the month-to-date total and the prior-year value."""
    return energy.compute_rolling_production(Snapshot(spark, folder).lake(DAILY))


def daily_yield_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank devices by daily specific yield (production per rated kilowatt) and include the fleet median."""
    snapshot = Snapshot(spark, folder)
    return energy.rank_by_yield(snapshot.lake(), snapshot.lake(DAILY))


def outage_energy_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each device's energy loss over consecutive zero-production days, with fleet output as a weather proxy."""
    return energy.estimate_outage_losses(Snapshot(spark, folder).lake(DAILY))
