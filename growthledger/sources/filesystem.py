"""Read and write small control files on any Hadoop-compatible file system."""

from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the folder's total size in bytes, including subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def holds_file(self, name: str) -> bool:
        """Return whether the folder contains a file (not a subfolder) with the given name."""
        return self._files.isFile(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._new_path(self._path, f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )

    def create_temporary_subfolder(
        self, prefix: str, cleanup: ExitStack | None = None
    ) -> str:
        """Create a unique subfolder, deleted when ``cleanup`` closes or else on application exit."""
        subfolder = self._new_path(self._path, f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(subfolder)
        if cleanup is None:
            self._files.deleteOnExit(subfolder)
        else:
            cleanup.callback(self._files.delete, subfolder, True)
        return subfolder.toString()
