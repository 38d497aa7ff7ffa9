"""Access to Spark paths from Python tasks, which can't use Hadoop file systems."""

from __future__ import annotations

import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Location.uri` to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
