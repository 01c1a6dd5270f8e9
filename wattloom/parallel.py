"""Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from wattloom.tiers import Tier

log = logging.getLogger(__name__)

TierFailures = dict[Tier, Exception]


def parallel_map[T, R](
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run `job` concurrently on a small number of inputs, in the caller's job group, and wait for all results."""
    inputs = list(inputs)
    with ThreadPoolExecutor(max(len(inputs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs concurrently and return their results. The first failure is raised after all jobs finish."""
    return parallel_map(spark, operator.call, jobs)


def for_each_tier(
    spark: SparkSession, job: Callable[[Tier], object], tiers: Iterable[Tier]
) -> TierFailures:
    """Run `job` for all tiers concurrently. Failures are logged and returned so that they do not stop other tiers."""
    failures: TierFailures = {}

    def run_tier(tier: Tier) -> None:
        try:
            job(tier)
        except Exception as error:
            log.exception("tier %s failed", tier.name)
            failures[tier] = error

    parallel_map(spark, run_tier, tiers)
    return failures


def raise_on_failures(failures: Mapping[Tier, Exception]) -> None:
    if failures:
        raise ExceptionGroup(
            f"failed tiers: {', '.join(tier.name for tier in failures)}",
            list(failures.values()),
        )
