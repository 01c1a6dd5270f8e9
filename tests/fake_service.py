"""A fake device API that is called in-process instead of over the network. All credentials are dummy values."""

from __future__ import annotations

import hashlib
import json
import sys
import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

from tests import builders
from tests.builders import MIDNIGHT, entry, history_payload, live_payload, point, record
from wattloom.sources.device_api import Credentials, DeviceApi

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(builders)

ENVIRONMENT = {
    "WATTLOOM_API_APP_ID": "test app",
    "WATTLOOM_API_EMAIL": "nobody@example.invalid",
    "WATTLOOM_API_APP_SECRET": "not-a-secret",
    "WATTLOOM_API_PASSWORD": "not-a-password",
}
_VALID_ENTRY = entry()


@dataclass(frozen=True)
class FakeService:
    """Fake transport that records every request in the `log` directory.

    History requests for the `flaky` period fail `failures` times. Token requests after the first `tokens` return 401.
    """

    log: Path
    flaky: str | None = None
    failures: int = 0
    tokens: int = sys.maxsize

    def api(
        self, environment: dict[str, str] = ENVIRONMENT, tasks: int = 2
    ) -> DeviceApi:
        credentials = Credentials.from_environment(environment)
        return DeviceApi(
            "https://example.invalid", credentials, self, tasks, pause_seconds=0
        )

    def calls(self, endpoint: str) -> list[dict]:
        return [json.loads(path.read_text()) for path in self.log.glob(f"{endpoint}-*")]

    def __call__(self, url: str, headers: dict, body: dict) -> tuple[int, str]:
        endpoint = url.rpartition("/")[2].partition("?")[0]
        request_key = (
            f"{endpoint}-{hashlib.sha256(json.dumps(body).encode()).hexdigest()}"
        )
        (self.log / f"{request_key}-{uuid.uuid4().hex}").write_text(json.dumps(body))
        if endpoint == "token" and len(list(self.log.glob("token-*"))) > self.tokens:
            return 401, "{}"
        if endpoint == "token":
            authenticated = body["password"] == hashlib.sha256(
                b"not-a-password"
            ).hexdigest() and url.endswith("appId=test+app")
            return 200, json.dumps(
                {"accessToken": "made-up"} if authenticated else {"success": False}
            )
        if headers != {"Authorization": "bearer made-up"}:
            return 401, "{}"
        if endpoint == "latest":
            return 200, live_payload(
                *(_VALID_ENTRY | {"deviceSn": serial} for serial in body["deviceList"])
            )
        if (
            body["startAt"] == self.flaky
            and len(list(self.log.glob(f"{request_key}-*"))) <= self.failures
        ):
            return 503, "busy"
        record_time = (
            str(MIDNIGHT - 86_400 * (3 - int(body["startAt"][-2:])))
            if body["granularity"] == 1
            else body["startAt"]
        )
        items = (point(name, "2") for name in body.get("measurePoints", ["Production"]))
        return 200, history_payload(
            record(record_time, *items),
            deviceSn=body["deviceSn"],
            granularity=body["granularity"],
        )
