"""Model an inverter's AC output from its other measurements."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.catalog import DC_POWER_COLUMNS, POWER
from wattloom.functions.columns import all_of
from wattloom.functions.numbers import finite_or_null, is_finite, safe_divide, total
from wattloom.functions.readings import dc_input, has_plausible_power
from wattloom.operators.keyed import keyed
from wattloom.sources.files import Location

_FALLBACK_PROXY = "dc_input"


def fit_conversion_lines(readings: DataFrame) -> DataFrame:
    """Regress AC output on DC input per device. The slope is marginal efficiency and the intercept is fixed loss."""
    valid_readings = keyed(readings).where(
        all_of(map(is_finite, DC_POWER_COLUMNS)) & has_plausible_power()
    )
    points = valid_readings.select(
        "device_sn", dc_input().alias("x"), F.col(POWER).alias("y")
    ).where(F.col("x") > 0)
    x_varies, y_varies = (F.min(name) < F.max(name) for name in "xy")
    r_squared = safe_divide(F.covar_pop("x", "y") ** 2, F.var_pop("x") * F.var_pop("y"))
    return points.groupBy("device_sn").agg(
        F.count("*").alias("readings"),
        F.when(x_varies, F.regr_slope("y", "x")).alias("slope"),
        F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(x_varies & y_varies, r_squared).alias("r_squared"),
    )


def _output_proxies() -> dict[str, Column]:
    """Return expressions roughly proportional to AC output that use no columns from its metric group.

    The phase 3 current belongs to that group, so the phase 2 current is used instead.
    """
    phase_sum = total(
        finite_or_null(f"inverter_output_power_l{phase}") for phase in (1, 2, 3)
    )
    other_phases = (
        finite_or_null("ac_voltage_svb") + finite_or_null("ac_voltage_twc")
    ) * finite_or_null("ac_current_svb")
    return {
        "phase_sum": F.when(phase_sum > 0, phase_sum),
        "volt_amperes": finite_or_null("ac_voltage_rua")
        * finite_or_null("ac_current_rua")
        + F.coalesce(other_phases, F.lit(0.0)),
        _FALLBACK_PROXY: dc_input(),
    }


@dataclass(frozen=True)
class PowerImputer:
    """Imputes AC output by scaling a reading's most accurate available proxy. `scales` is in priority order."""

    scales: dict[str, float]

    @classmethod
    def fit(cls, training_data: DataFrame) -> PowerImputer:
        """Calibrate each proxy, keeping it only if its error is lower than DC input's on readings that have both."""
        power, proxies = F.col(POWER), _output_proxies()

        def sum_where_present(name: str, value: Column) -> Column:
            return F.sum(F.when(proxies[name].isNotNull(), value))

        fitted = training_data.agg(
            *(
                safe_divide(sum_where_present(name, power), F.sum(proxy)).alias(name)
                for name, proxy in proxies.items()
            )
        )
        scales = {
            name: 1.0 if scale is None else scale
            for name, scale in fitted.first().asDict().items()
        }
        errors = {
            name: F.abs(proxy * scales[name] - power) for name, proxy in proxies.items()
        }
        error_ratios = training_data.agg(
            *(
                safe_divide(
                    F.sum(error), sum_where_present(name, errors[_FALLBACK_PROXY])
                ).alias(name)
                for name, error in errors.items()
            )
        ).first()
        selected = [
            name
            for name in proxies
            if error_ratios[name] is not None and error_ratios[name] < 1
        ]
        return cls(
            {
                name: scales[name]
                for name in [
                    *sorted(selected, key=error_ratios.asDict().get),
                    _FALLBACK_PROXY,
                ]
            }
        )

    def estimate(self) -> Column:
        """Return the estimated AC output, which is always finite and non-negative."""
        proxies = _output_proxies()
        scaled = (proxies[name] * scale for name, scale in self.scales.items())
        return F.greatest(
            F.coalesce(*(F.when(is_finite(value), value) for value in scaled)),
            F.lit(0.0),
        )

    def save(self, location: Location) -> None:
        location.create_text(json.dumps(self.scales))

    @classmethod
    def load(cls, location: Location) -> PowerImputer:
        return cls(json.loads(location.read_text()))
