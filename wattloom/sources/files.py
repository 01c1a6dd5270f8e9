"""Path operations for any file system available to the session: HDFS, an object store or local disk."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the same Hadoop file system that Spark uses for reads and writes."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified_uri(self) -> str:
        """The fully qualified URI, for programs that do not know the session's default file system."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> Location:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = self.file_system.globStatus((self / pattern).hadoop_path)
        if not statuses:
            return []
        # Fetch all paths as a single "{path,path}" string to avoid an expensive JVM round trip per path.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        folder = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(f",{listing[1:-1]}".split(f",{folder}/")[1:])

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def rename_to(self, target: Location) -> None:
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot rename {self} to {target}")

    def create(self, content: bytes) -> None:
        """Write a new small file. Fail if it already exists."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
