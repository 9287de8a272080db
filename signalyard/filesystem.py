"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import logging
import os
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


class Folder:
    """File access relative to a base path. An instance can only delete paths it has reserved."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path("").getFileSystem(hadoop_conf)
        self._own: set[str] = set()

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def children(self, name: str, prefix: str) -> list[str]:
        """List the entries of a subfolder whose names start with ``prefix``."""
        statuses = self._files.globStatus(self._path(f"{name}/{prefix}*"))
        return [status.getPath().getName() for status in statuses or ()]

    def file_sizes(self, name: str, suffix: str) -> list[int]:
        statuses = self._files.globStatus(self._path(f"{name}/*{suffix}"))
        return [status.getLen() for status in statuses or ()]

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically; return False if it already exists."""
        temp_name = self.reserve(f"{name}.draft-")
        with closing(self._files.create(self._path(temp_name), False)) as stream:
            stream.write(text.encode())
        try:
            return self._claim(temp_name, name) and self.read_text(name) == text
        finally:
            self.remove(temp_name)

    def _claim(self, temp_name: str, name: str) -> bool:
        """Publish a temporary file under its final name.

        Prefer a hard link on local file systems: it fails if the target exists, whereas a rename
        would overwrite a concurrent writer's file.
        """
        paths = self._path(temp_name), self._path(name)
        if self._files.getScheme() == "file":
            try:
                os.link(
                    *(
                        self._files.makeQualified(path).toUri().getPath()
                        for path in paths
                    )
                )
                return True
            except FileExistsError:
                return False
            except OSError:
                logger.debug("%s has no hard links", self.location)
        return not self.exists(name) and self._files.rename(*paths)

    def reserve(self, prefix: str) -> str:
        """Reserve a unique path that this instance is allowed to delete later."""
        name = f"{prefix}{uuid4().hex}"
        self._own.add(name)
        return name

    def owns(self, name: str) -> bool:
        """Check whether this instance reserved the path or its immediate parent."""
        return name in self._own or name.rpartition("/")[0] in self._own

    def remove(self, name: str) -> None:
        self._require_own(name)
        self._files.delete(self._path(name), True)
        self._own.discard(name)

    def remove_on_exit(self, name: str) -> None:
        """Create a reserved folder and mark it for deletion when the application exits."""
        self._require_own(name)
        self._files.mkdirs(self._path(name))
        self._files.deleteOnExit(self._path(name))

    def _require_own(self, name: str) -> None:
        if not self.owns(name):
            raise PermissionError(f"{self.location}/{name} was not made by this run")
