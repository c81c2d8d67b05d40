"""Transports that send a single request to a service. Each maps request text to (HTTP status, body) or raises.

Transports run inside Spark tasks. The offline transports are stubs for dry runs and need no network access.
"""

from __future__ import annotations

import base64
import hashlib
import json
import sys
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable

from pyspark import cloudpickle

Transport = Callable[[str], tuple[int, str]]

# Serialize this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_transport(url: str, method: str, time_limit: float) -> Transport:
    """Create a transport that sends JSON bodies and times out if a response takes longer than `time_limit` seconds."""
    if not url.startswith(("http://", "https://")):
        raise ValueError(f"not an HTTP address: {url}")

    def send(request: str) -> tuple[int, str]:
        deadline = time.monotonic() + time_limit
        http_request = urllib.request.Request(
            url, request.encode(), {"Content-Type": "application/json"}, method=method
        )
        try:
            response = urllib.request.urlopen(http_request, timeout=time_limit)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = bytearray()
            # The socket timeout resets whenever data arrives, so a slow response needs an overall deadline.
            while chunk := response.read1(2**16):
                if time.monotonic() > deadline:
                    raise TimeoutError(f"no complete reply within {time_limit} s")
                body += chunk
            return response.status, body.decode(errors="replace")

    return send


def offline_metadata_service(request: str) -> tuple[int, str]:
    """Return stub metadata, using the path's digest as the hash and its bytes as the preview.

    One in 16 paths returns an error, and another one in 16 times out.
    """
    path = json.loads(request)["path"].encode()
    digest = hashlib.sha256(path).hexdigest()
    if digest.startswith("0"):
        return 500, json.dumps({"error": "rehearsed failure"})
    if digest.startswith("1"):
        raise TimeoutError("rehearsed timeout")
    return 200, json.dumps(
        {"hash": digest, "exif": None, "preview": base64.b64encode(path).decode()}
    )


def offline_caption_model(request: str) -> tuple[int, str]:
    """Return a stub caption made of the model name and the image's MD5. Images under 100 bytes are rejected."""
    payload = json.loads(request)
    image = base64.b64decode(payload["images"][0], validate=True)
    if len(image) < 100:
        return 500, json.dumps({"error": "image too small"})
    return 200, json.dumps(
        {
            "response": f"{payload['model']}:{hashlib.md5(image, usedforsecurity=False).hexdigest()}"
        }
    )


def offline_outage(request: str) -> tuple[int, str]:
    """Simulate a service outage by returning HTTP 503."""
    return 503, json.dumps({"error": "rehearsed outage"})


def make_flaky_transport(transport: Transport) -> Transport:
    """Wrap an offline transport to return HTTP 503 for the first 0, 1 or 2 attempts per subject.

    The number of failures depends on the length of the path or image. The next attempt is delegated to `transport`,
    with timeouts converted to HTTP 500.
    """
    failure_counts = {}

    def send(request: str) -> tuple[int, str]:
        payload = json.loads(request)
        subject = (
            payload["path"].encode()
            if "path" in payload
            else base64.b64decode(payload["images"][0])
        )
        # Different content hashes may share a preview, but a subject's attempts run sequentially on one thread.
        key = threading.get_ident(), request
        if (attempts := failure_counts.pop(key, 0)) < len(subject) % 3:
            failure_counts[key] = attempts + 1
            return offline_outage(request)
        try:
            return transport(request)
        except TimeoutError:
            return 500, json.dumps({"error": "rehearsed failure"})

    return send
