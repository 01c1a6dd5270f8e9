"""Catalog of inverter metrics. Every schema and name mapping in the library is derived from it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Metric:
    """A metric's device API name, column name and unit, and whether it is required in live readings."""

    api_name: str
    column: str
    unit: str
    required: bool = False


def _build_metric_family(
    api_template: str,
    column_template: str,
    unit: str,
    channels: Iterable,
    required: bool = True,
) -> list[Metric]:
    """Build one metric per input or phase. Only the first can be required, as small inverters have no others."""
    return [
        Metric(
            api_template.format(channel),
            column_template.format(channel).lower(),
            unit,
            required and index == 0,
        )
        for index, channel in enumerate(channels)
    ]


PV_INPUTS = range(1, 9)
_PHASES = ("RUA", "SVB", "TWC")

# Device API metric names with their columns and units, in column order.
METRICS = (
    Metric("RatedPower", "rated_power", "W", required=True),
    *_build_metric_family("DCVoltagePV{}", "dc_voltage_pv{}", "V", PV_INPUTS),
    *_build_metric_family("DCCurrentPV{}", "dc_current_pv{}", "A", PV_INPUTS),
    *_build_metric_family("DCPowerPV{}", "dc_power_pv{}", "W", PV_INPUTS),
    *_build_metric_family("ACVoltage{}", "ac_voltage_{}", "V", _PHASES),
    *_build_metric_family("ACCurrent{}", "ac_current_{}", "A", _PHASES),
    Metric("ACOutputFrequencyR", "ac_output_frequency_r", "Hz", required=True),
    Metric(
        "TotalActiveACOutputPower", "total_active_ac_output_power", "W", required=True
    ),
    *_build_metric_family("{}LineVoltage", "{}_line_voltage", "V", ("AB", "BC", "AC")),
    Metric("TotalActiveProduction", "total_active_production", "kWh", required=True),
    Metric("DailyActiveProduction", "daily_active_production", "kWh", required=True),
    *_build_metric_family(
        "InverterOutputPowerL{}",
        "inverter_output_power_l{}",
        "W",
        (1, 2, 3),
        required=False,
    ),
    Metric("TotalGridFeedIn", "total_grid_feed_in", "kWh"),
    Metric("TotalEnergyPurchased", "total_energy_purchased", "kWh"),
    Metric("TotalConsumptionPower", "total_consumption_power", "W", required=True),
    Metric("TotalConsumption", "total_consumption", "kWh"),
)

# API names for daily, monthly and yearly energy totals. They share their columns with the
# lifetime counters of intraday readings, so those columns must never be summed across tiers.
PERIOD_METRICS = (
    Metric("Production", "total_active_production", "kWh"),
    Metric("GridFeed-in", "total_grid_feed_in", "kWh"),
    Metric("Consumption", "total_consumption", "kWh"),
    Metric("ElectricityPurchasing", "total_energy_purchased", "kWh"),
)

HISTORY_METRICS = METRICS + PERIOD_METRICS

API_NAMES = tuple(metric.api_name for metric in METRICS)
METRIC_COLUMNS = tuple(metric.column for metric in METRICS)
TOTAL_COLUMNS = tuple(metric.column for metric in PERIOD_METRICS)
DC_POWER_COLUMNS = tuple(f"dc_power_pv{pv_input}" for pv_input in PV_INPUTS)

POWER = "total_active_ac_output_power"
PRODUCTION = "total_active_production"
DAILY_PRODUCTION = "daily_active_production"
GRID_VOLTAGE = "ac_voltage_rua"
GRID_FREQUENCY = "ac_output_frequency_r"

# Values of `device_state`, which is null for backfilled readings.
NORMAL, ALARM, OFFLINE = 1, 2, 3

# An intraday history request is limited to five metrics, so each day is fetched as groups 1 to 9.
_GROUP_SIZE = 5
METRIC_GROUPS = {
    group_id: METRICS[start : start + _GROUP_SIZE]
    for group_id, start in enumerate(range(0, len(METRICS), _GROUP_SIZE), start=1)
}
