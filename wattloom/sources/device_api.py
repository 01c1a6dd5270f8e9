"""HTTP client for the device service, called from Spark tasks.

Tasks only fetch raw response text; Spark expressions validate it downstream. API calls cannot be replayed,
so the DataFrames returned here must be written once and then read back from storage.
"""

from __future__ import annotations

import hashlib
import http.client
import json
import math
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.schemas import HISTORY_RESPONSE, LIVE_POLL, REQUEST_KEY

# Pickle this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ApiResponse = tuple[int | None, str | None]
Transport = Callable[[str, Mapping[str, str], Mapping[str, object]], ApiResponse]
# Sends a request, given the endpoint, request body and attempt number.
Session = Callable[[str, Mapping[str, object], int], ApiResponse]

DEVICES_PER_POLL = 40

_TIMEOUT_SECONDS = 30
_MAX_LOGIN_ATTEMPTS = 4
_REQUESTS_PER_TOKEN = 256
_REQUESTS_PER_TASK = 1_024
_GROUPS_PER_BUCKET = 64


def post_json(
    url: str, headers: Mapping[str, str], body: Mapping[str, object]
) -> ApiResponse:
    """POST a JSON body and return the response status and text, or (None, None) if no response is received."""
    request = urllib.request.Request(
        url, json.dumps(body).encode(), {"Content-Type": "application/json", **headers}
    )
    try:
        try:
            response = urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


def _is_retryable(status: int | None) -> bool:
    return (
        status is None or status == http.HTTPStatus.TOO_MANY_REQUESTS or status >= 500
    )


@dataclass(frozen=True)
class Credentials:
    app_id: str
    email: str
    app_secret: str = field(repr=False)
    password_sha256: str = field(repr=False)

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] | None = None
    ) -> Credentials:
        environment = os.environ if environment is None else environment
        names = [
            f"WATTLOOM_API_{name}"
            for name in ("APP_ID", "EMAIL", "APP_SECRET", "PASSWORD")
        ]
        if missing := [name for name in names if not environment.get(name)]:
            raise ValueError(
                f"set {', '.join(missing)} to sign in to the device service"
            )
        app_id, email, secret, password = (environment[name] for name in names)
        return cls(app_id, email, secret, hashlib.sha256(password.encode()).hexdigest())


@dataclass(frozen=True)
class DeviceApi:
    """A client that calls the service from Spark tasks, with up to `threads` concurrent requests per task.

    Tasks are small by default, so a task retry repeats few requests. Set `tasks` to fix the task count and limit
    load on the service. After a retryable failure, a thread backs off for `pause_seconds`, doubled per attempt.
    """

    base_url: str
    credentials: Credentials
    transport: Transport = post_json
    tasks: int | None = None
    threads: int = 4
    pause_seconds: float = 1.0

    def poll(
        self, devices: DataFrame, sweep_no: int, group_size: int = DEVICES_PER_POLL
    ) -> DataFrame:
        """Fetch the current snapshot of every device. Poll IDs increase with `sweep_no`."""
        groups = group_devices(devices, group_size)
        requests = groups.select(
            (F.col("group_no") + (sweep_no << 32)).alias("poll_id"), "device_list"
        )
        return self._call_for_each(requests, ["poll_id"], self._latest, LIVE_POLL)

    def fetch(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """Send each history request once. The response ID is its arrival time in epoch nanoseconds."""
        return self._call_for_each(
            requests, REQUEST_KEY, partial(self._history, attempt), HISTORY_RESPONSE
        )

    def sign_in(self) -> str | None:
        """Return a new access token, or None if retries are exhausted. Raise PermissionError on invalid credentials."""
        credentials = self.credentials
        url = f"{self.base_url}/v1.0/account/token?{urllib.parse.urlencode({'appId': credentials.app_id})}"
        body = {
            "appSecret": credentials.app_secret,
            "email": credentials.email,
            "password": credentials.password_sha256,
        }
        for attempt in range(1, _MAX_LOGIN_ATTEMPTS + 1):
            status, text = self._post(url, {}, body, attempt)
            if not _is_retryable(status):
                break
        else:
            return None
        try:
            token = json.loads(text)["accessToken"]
        except (ValueError, KeyError, TypeError):
            token = None
        if not token:
            raise PermissionError(
                f"the device service granted no access token (status {status})"
            )
        return token

    def _post(
        self,
        url: str,
        headers: Mapping[str, str],
        body: Mapping[str, object],
        attempt: int,
    ) -> ApiResponse:
        status, text = self.transport(url, headers, body)
        if _is_retryable(status):
            time.sleep(self.pause_seconds * 2 ** (attempt - 1))
        return status, text

    def _session(self) -> Session:
        """Create an authenticated session. If sign-in fails, every call returns the failure so that it is recorded."""
        try:
            token = self.sign_in()
        except PermissionError as error:
            error_response = (
                int(http.HTTPStatus.UNAUTHORIZED),
                f"sign-in failed: {error}",
            )
            return lambda *request: error_response
        if token is None:
            return lambda *request: (
                None,
                "sign-in failed: the device service is unavailable",
            )
        headers = {"Authorization": f"bearer {token}"}
        return lambda path, body, attempt: self._post(
            f"{self.base_url}/v1.0/device/{path}", headers, body, attempt
        )

    @staticmethod
    def _latest(session: Session, group: dict) -> dict:
        return group | _to_response_record(
            session("latest", {"deviceList": group["device_list"]}, 1)
        )

    @staticmethod
    def _history(attempt: int, session: Session, request: dict) -> dict:
        period = {"startAt": request["period_label"], "endAt": request["period_label"]}
        body = {
            "deviceSn": request["device_sn"],
            "granularity": request["granularity"],
            **period,
        }
        if request["measure_points"]:
            body["measurePoints"] = request["measure_points"].split(",")
        return (
            request
            | _to_response_record(session("history", body, attempt))
            | {"response_id": time.time_ns()}
        )

    def _call_for_each(
        self,
        requests: DataFrame,
        key_columns: Sequence[str],
        send: Callable[[Session, dict], dict],
        schema: StructType,
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending_requests = (
                request for batch in batches for request in batch.to_pylist()
            )
            with ThreadPoolExecutor(self.threads) as pool:
                for request_batch in batched(pending_requests, _REQUESTS_PER_TOKEN):
                    responses = pool.map(partial(send, self._session()), request_batch)
                    yield pa.RecordBatch.from_pylist(list(responses), arrow_schema)

        parallelism = requests.sparkSession.sparkContext.defaultParallelism
        num_partitions = self.tasks or max(
            parallelism, math.ceil(requests.count() / _REQUESTS_PER_TASK)
        )
        return requests.repartition(num_partitions, *key_columns).mapInArrow(
            fetch_partition, schema
        )


def _to_response_record(response: ApiResponse) -> dict:
    status, text = response
    return {"fetched_at": datetime.now(UTC), "http_status": status, "payload": text}


def group_devices(devices: DataFrame, group_size: int = DEVICES_PER_POLL) -> DataFrame:
    """Batch device serial numbers into groups of at most `group_size`. Nearly all groups are full.

    Row numbers are assigned within hash buckets of a few thousand devices to avoid a single-task global sort.
    """
    num_buckets = max(1, math.ceil(devices.count() / (group_size * _GROUPS_PER_BUCKET)))
    bucket = F.pmod(F.xxhash64("device_sn"), F.lit(num_buckets))
    row_index = F.row_number().over(Window.partitionBy(bucket).orderBy("device_sn")) - 1
    grouped = devices.select(
        "device_sn",
        (F.floor(row_index / group_size) * num_buckets + bucket).alias("group_no"),
    )
    return grouped.groupBy("group_no").agg(
        F.sort_array(F.collect_list("device_sn")).alias("device_list")
    )
