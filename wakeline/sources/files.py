"""Executor-side access to files in shared storage, using the same paths as Spark."""

import os
import re

from pyarrow import fs

from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or a plain path on a shared mount to a PyArrow file system and a path within it."""
    local_path = re.sub(r"^file:(//)?", "", uri)
    if "://" not in local_path:
        return fs.LocalFileSystem(), os.path.abspath(local_path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))
