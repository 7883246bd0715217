"""File system operations that DataFrame readers and writers do not provide."""

import re

from pyspark.sql import SparkSession


class StoragePath:
    """A path on the file system resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = uri
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has_match(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        return bool(self._files.globStatus(self._path))

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the URI scheme is not ``file``."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def describe(self) -> tuple[str, int, int]:
        """Return the file's URI as reported by a scan, size, and modification time in epoch ms."""
        if not self.exists():
            raise FileNotFoundError(self.uri)
        status = self._files.getFileStatus(self._path)
        return (
            status.getPath().toUri().toString(),
            status.getLen(),
            status.getModificationTime(),
        )

    def expect_only(self, pattern: str) -> list[str]:
        """Return this directory's non-hidden entry names, raising unless all match ``pattern``.

        Writers call this first so that a mistyped path cannot overwrite unrelated data.
        """
        statuses = self._files.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        visible_names = [name for name in names if not name.startswith(("_", "."))]
        for name in visible_names:
            if not re.fullmatch(pattern, name):
                raise ValueError(f"{self.uri} holds other data, such as {name}")
        return visible_names

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit, raising if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.create_folder()
        self._files.deleteOnExit(self._path)

    def remove_folder(self) -> None:
        """Recursively delete this directory. Use only on directories that the caller created."""
        self._files.delete(self._path, True)

    def rename_to(self, target: "StoragePath") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")
