"""Access shared storage from Python tasks, where Spark's filesystems are unavailable."""

import re
from functools import cache

from pyarrow.fs import FileSystem, LocalFileSystem

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?=/)(?://(?P<host>[^/]*))?", re.IGNORECASE
)


def resolve_uri(base_uri: str, location: str) -> str:
    """Return the full URI of ``location``, which may be absolute or relative to ``base_uri``."""
    if _URI_PATTERN.match(location):
        return location
    return (
        _URI_PATTERN.match(base_uri)[0] if location.startswith("/") else f"{base_uri}/"
    ) + location


def get_filesystem_and_path(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a full URI. As in Spark, it is not percent-decoded."""
    prefix = _URI_PATTERN.match(uri)
    filesystem, root = _storage(prefix["scheme"].lower(), prefix["host"] or "")
    return filesystem, root.rstrip("/") + uri[prefix.end() :]


@cache
def _storage(scheme: str, host: str) -> tuple[FileSystem, str]:
    if scheme == "file":
        return LocalFileSystem(), ""
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/")
