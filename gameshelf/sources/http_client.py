"""HTTP client with rate limiting and retries. Each fetch task runs its own instance."""

import gzip
import http.client
import json
import math
import re
import time
import zlib
from base64 import b64encode
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from email.utils import mktime_tz, parsedate_tz
from io import BufferedIOBase, BytesIO
from typing import NamedTuple, Protocol
from urllib.parse import (
    SplitResult,
    quote,
    quote_plus,
    unquote,
    urljoin,
    urlsplit,
    urlunsplit,
)
from urllib.request import getproxies, proxy_bypass

from gameshelf import __version__

KEY_PARAMETER = "key"
REDACTED_KEY = "REDACTED"
HEADERS = {
    "User-Agent": f"gameshelf/{__version__}",
    "Accept": "application/json",
    "Accept-Encoding": "gzip",
}

TOO_MANY_REQUESTS = 429
# Status codes that indicate a transient failure.
RETRY_STATUSES = frozenset({408, TOO_MANY_REQUESTS, 500, 502, 503, 504})
REDIRECT_STATUSES = frozenset({301, 302, 303, 307, 308})
MAX_REDIRECTS = 10
# Quotas reset at least monthly, and a malformed header must not block all future jobs.
MAX_RETRY_AFTER_SECONDS = 31 * 86_400.0
# An unbounded body would crash its task on every retry and fail the whole batch.
MAX_BODY_BYTES = 64 << 20
# Body read deadline as a multiple of the timeout. The socket timeout resets on every byte.
BODY_TIMEOUT_MULTIPLIER = 10


class HttpResponse(NamedTuple):
    """The result of a request. ``status`` and ``body`` are None if no response was received."""

    status: int | None
    body: str | None
    retry_after: float = 0.0


Transport = Callable[[str, float], HttpResponse]


def is_final(status: int | None) -> bool:
    """Return whether the status is terminal, meaning the request should not be retried."""
    return status is not None and status not in RETRY_STATUSES


class KeepAliveTransport:
    """A transport that reuses one connection to avoid per-request handshakes."""

    def __init__(self) -> None:
        self._origin: tuple[str, str] | None = None
        self._connection: http.client.HTTPConnection | None = None

    def __reduce__(self):
        """Pickle without the connection, so each task opens its own."""
        return KeepAliveTransport, ()

    def __call__(self, url: str, timeout: float) -> HttpResponse:
        """Send a GET request and follow redirects. Raise if the response is missing or incomplete.

        Also raise if the body misses its deadline or exceeds ``MAX_BODY_BYTES`` once decompressed.
        """
        for _ in range(MAX_REDIRECTS + 1):
            response, body = self._get(urlsplit(url), timeout)
            if (
                response.status not in REDIRECT_STATUSES
                or "Location" not in response.headers
            ):
                break
            url = urljoin(url, response.headers["Location"])
        if response.headers.get("Content-Encoding", "").strip().lower() == "gzip":
            body = _read_bounded(gzip.GzipFile(fileobj=BytesIO(body)))
        delay = min(
            _parse_retry_after(response.headers.get("Retry-After", "").strip()),
            MAX_RETRY_AFTER_SECONDS,
        )
        return HttpResponse(
            response.status, body.decode("utf-8", errors="replace"), delay
        )

    def close(self) -> None:
        if self._connection:
            self._connection.close()

    def _get(
        self, url_parts: SplitResult, timeout: float
    ) -> tuple[http.client.HTTPResponse, bytes]:
        if self._origin != url_parts[:2]:
            self.close()
            self._connection, self._origin = (
                _create_connection(url_parts, timeout),
                url_parts[:2],
            )
        may_be_stale = self._connection.sock is not None
        try:
            self._connection.request(
                "GET", urlunsplit(("", "", *url_parts[2:4], "")), None, HEADERS
            )
            response = self._connection.getresponse()
            may_be_stale = False
            body = _read_bounded(
                response, time.monotonic() + BODY_TIMEOUT_MULTIPLIER * timeout
            )
            if response.length:
                raise http.client.IncompleteRead(body, response.length)
            response.close()
            return response, body
        except Exception as exc:
            self.close()
            if may_be_stale and isinstance(exc, ConnectionError):
                # The server had closed the idle connection, so it never received the request.
                return self._get(url_parts, timeout)
            raise


def _read_bounded(stream: BufferedIOBase, deadline: float = math.inf) -> bytes:
    body = bytearray()
    while chunk := stream.read1(1 << 16):
        body += chunk
        if len(body) > MAX_BODY_BYTES:
            raise ValueError("the body is too large")
        if time.monotonic() > deadline:
            raise TimeoutError("the body takes too long")
    return bytes(body)


def _create_connection(
    url_parts: SplitResult, timeout: float
) -> http.client.HTTPConnection:
    """Create a lazily opened connection, using the environment's proxy if one is configured."""
    connection_classes = {
        "http": http.client.HTTPConnection,
        "https": http.client.HTTPSConnection,
    }
    if url_parts.scheme not in connection_classes:
        raise ValueError("not an HTTP address")
    proxy = getproxies().get(url_parts.scheme)
    if not proxy or proxy_bypass(url_parts.netloc):
        return connection_classes[url_parts.scheme](url_parts.netloc, timeout=timeout)
    userinfo, _, host = urlsplit(
        proxy if "//" in proxy else f"//{proxy}"
    ).netloc.rpartition("@")
    headers = {
        "Proxy-Authorization": f"Basic {b64encode(unquote(userinfo).encode()).decode()}"
    }
    connection = connection_classes[url_parts.scheme](host, timeout=timeout)
    connection.set_tunnel(url_parts.netloc, headers=headers if userinfo else None)
    return connection


def _parse_retry_after(retry_after: str) -> float:
    """Parse a Retry-After header (seconds or an HTTP date) into a delay in seconds."""
    if retry_after.isdecimal():
        return float(retry_after)
    try:
        retry_at = parsedate_tz(retry_after)
        return max(mktime_tz(retry_at) - time.time(), 0.0) if retry_at else 0.0
    except (OverflowError, ValueError):
        return 0.0


class Cooldown(Protocol):
    """Tracks the earliest time, in epoch seconds, at which the service allows another request."""

    def until(self) -> float: ...

    def extend(self, until: float) -> None: ...


class LocalCooldown:
    """A single-client cooldown. The previous one has always expired by the time it is extended."""

    _until = 0.0

    def until(self) -> float:
        return self._until

    def extend(self, until: float) -> None:
        self._until = until


@dataclass
class HttpClient:
    """Sends requests with the access key, at least ``interval`` seconds apart, with retries.

    The retry delay starts at ``backoff`` seconds and doubles up to ``max_backoff``. Retry-After is
    honored in full, before any request, by all clients that share the ``pause`` cooldown. A 429
    without Retry-After uses the backoff delay as its cooldown. If more than ``max_wait`` seconds
    of cooldown remain, the client returns without sleeping or sending.
    """

    access_key: str = field(repr=False)
    timeout: float = 30.0
    attempts: int = 4
    backoff: float = 1.0
    max_backoff: float = 120.0
    max_wait: float = math.inf
    interval: float = 0.0
    transport: Transport = field(default_factory=KeepAliveTransport)
    pause: Cooldown = field(default_factory=LocalCooldown)
    sleep: Callable[[float], None] = time.sleep
    _next_turn: float = field(default=float("-inf"), init=False, repr=False)
    _paused_until: float = field(default=0.0, init=False, repr=False)

    def __post_init__(self) -> None:
        if not self.access_key:
            raise ValueError("the access key is empty")
        if self.attempts < 1:
            raise ValueError("a request needs at least one attempt")

    def tries(
        self,
        url: str,
        prior_attempts: int = 0,
        before_send: Callable[[], None] = lambda: None,
    ) -> Iterator[HttpResponse]:
        """Yield a response for each attempt at ``url``, resuming after ``prior_attempts``.

        Attempts are sent lazily, and one that gets no response yields an empty ``HttpResponse``.
        Iteration stops early if the remaining cooldown exceeds ``max_wait``.
        """
        encoded_key = quote_plus(self.access_key)
        url_with_key = f"{url}{'&' if '?' in url else '?'}{KEY_PARAMETER}={encoded_key}"
        for attempt in range(prior_attempts, self.attempts):
            if not self._wait(self._backoff_before(attempt)):
                return
            before_send()
            response = self._send(url_with_key)
            if response.retry_after or response.status == TOO_MANY_REQUESTS:
                delay = response.retry_after or self._backoff_before(attempt + 1)
                self.pause.extend(time.time() + delay)
            if response.body:
                response = response._replace(body=self._without_key(response.body))
            yield response
            if is_final(response.status):
                return

    def close(self) -> None:
        """Disconnect and wait out the rate-limit interval, since the next client can't see it."""
        if isinstance(self.transport, KeepAliveTransport):
            self.transport.close()
        if (delay := self._next_turn - time.monotonic()) > 0:
            self.sleep(delay)

    def _without_key(self, body: str) -> str:
        """Redact the access key. Services echo it in various encodings, e.g. in next-page links."""
        key = self.access_key
        variants = {
            key,
            quote(key),
            quote(key, ""),
            quote_plus(key),
            json.dumps(key)[1:-1],
        }
        variants |= {variant.replace("/", r"\/") for variant in variants}
        longest_first = sorted(variants, key=len, reverse=True)
        return re.sub("|".join(map(re.escape, longest_first)), REDACTED_KEY, body)

    def _backoff_before(self, attempt: int) -> float:
        return (
            min(self.backoff * 2 ** (attempt - 1), self.max_backoff) if attempt else 0.0
        )

    def _wait(self, backoff: float) -> bool:
        """Sleep until a request is allowed, or return False if the cooldown exceeds ``max_wait``.

        Other clients may extend the cooldown, so it is checked again after each sleep.
        """
        delay = max(self._next_turn - time.monotonic(), backoff)
        while True:
            if (until := self.pause.until()) != self._paused_until:
                if (remaining := until - time.time()) > self.max_wait:
                    return False
                delay, self._paused_until = max(delay, remaining), until
            if delay <= 0:
                return True
            self.sleep(delay)
            delay = 0.0

    def _send(self, url: str) -> HttpResponse:
        self._next_turn = time.monotonic() + self.interval
        try:
            return self.transport(url, self.timeout)
        except (OSError, ValueError, EOFError, zlib.error, http.client.HTTPException):
            return HttpResponse(None, None)
