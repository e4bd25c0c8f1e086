"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def change_times(self, pattern: str) -> dict[str, float]:
        """Map each relative path matching a glob to its modification time in epoch seconds."""
        prefix = f"{self.qualified()}/"
        return {
            status.getPath()
            .toString()
            .removeprefix(prefix): status.getModificationTime()
            / 1000
            for status in self._fs.globStatus(self._hadoop_path(self / pattern))
        }

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self / name))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._hadoop_path(self / name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Write a small temporary text file, then rename it to ``name``, which must not exist."""
        self.write_bytes(temp_name, text.encode())
        temp_path = self._hadoop_path(self / temp_name)
        target_path = self._hadoop_path(self / name)
        self._fs.mkdirs(target_path.getParent())
        if self.exists(name) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"another job has written {self / name}")

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder that the caller has written."""
        self._fs.delete(self._hadoop_path(self / name), True)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list file ``path``, ``length`` and ``modificationTime`` without opening files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(paths)).drop("content")


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of all files under ``paths``."""
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    summary = list_files(spark, paths).agg(F.count("*"), F.sum("length"), digest)
    return "{}:{}:{}".format(*summary.first())
