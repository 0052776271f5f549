"""Circuit breaker that blocks requests to a host that is down or rejects the access key.

Without it, a revoked key or an outage would exhaust the retries of every pending request.
"""

import math
from collections import Counter
from collections.abc import Iterable

from gameshelf.sources.http_client import is_final

AUTH_FAILURE_STATUSES = frozenset({401, 402, 403})


def host_of(url: str) -> str:
    """Return the host and port of a URL, tolerating malformed input."""
    return url.partition("://")[2].partition("/")[0].lower()


class CircuitBreaker:
    """Opens the circuit for a host after ``patience`` consecutive failures.

    A failure is a missing response, a transient error or an authentication error. Any other
    response, including a 404, resets the count. Each host is tracked independently.
    """

    def __init__(self, patience: float = math.inf, blocked_hosts: Iterable[str] = ()):
        self._patience = patience
        self._troubles = Counter(dict.fromkeys(blocked_hosts, patience))

    def admits(self, url: str) -> bool:
        """Return whether requests to the URL's host are allowed."""
        return self._troubles[host_of(url)] < self._patience

    def note(self, url: str, status: int | None) -> None:
        """Record the outcome of a request attempt."""
        if is_final(status) and status not in AUTH_FAILURE_STATUSES:
            del self._troubles[host_of(url)]
        else:
            self._troubles[host_of(url)] += 1
