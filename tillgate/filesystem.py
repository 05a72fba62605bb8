"""File operations missing from the DataFrame API, for any file system Spark can access."""

import os
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def discard(self, path: str) -> None:
        """Recursively delete a file or folder created by this application."""
        self._hadoop.delete(self._path(path), True)

    def discard_on_exit(self, path: str) -> None:
        """Mark a folder created by this application for deletion on exit."""
        self._hadoop.deleteOnExit(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically, without overwriting an existing one.

        With concurrent writers, exactly one succeeds on HDFS (via rename) and on a mounted disk
        (via hard link), as both operations fail if the target exists. Object stores without an
        atomic rename can only detect a file that already existed.
        """
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        source, target = (
            self._hadoop.makeQualified(self._path(p)).toUri() for p in (temp_path, path)
        )
        try:
            if target.getScheme() == "file":
                os.link(source.getPath(), target.getPath())
            else:
                self.rename(temp_path, path)
        finally:
            self.discard(temp_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
        if not self.exists(target) and self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            return
        if self.exists(target):
            raise FileExistsError(target)
        raise OSError(f"could not rename {source} to {target}")
