"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession

FILE_SAMPLE_COUNT = 8


def estimate_stored_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files from a sample. Return 0 if it has none."""
    spark = df.sparkSession
    uris = df._jdf.inputFiles()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    java_uri = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_count = len(uris)
    sample_paths = [
        hadoop_path(java_uri(uris[i]))
        for i in range(0, file_count, file_count // FILE_SAMPLE_COUNT + 1)
    ]
    sample_sizes = [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        for path in sample_paths
    ]
    return file_count * sum(sample_sizes) // max(len(sample_sizes), 1)


class StorageDirectory:
    """A directory on local disk, HDFS or an object store. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against its own directory."""
        return self._file_system.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._root)

    def create(self) -> None:
        self._file_system.mkdirs(self._root)

    def stamp(self) -> str:
        """Return a fingerprint that changes when files are added, removed or rewritten."""
        mtime_ms = self._file_system.getFileStatus(self._root).getModificationTime()
        return f"{self.uri()} {mtime_ms} {self._file_system.getContentSummary(self._root).getLength()}"

    def names(self) -> list[str]:
        """Return the sorted names of the files and subdirectories directly under this directory."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str, temp_name: str) -> bool:
        """Create a small file atomically by writing ``temp_name`` and renaming it. Return False if ``name`` exists."""
        temp_path, target_path = (
            self._hadoop_path(self._root, file_name) for file_name in (temp_name, name)
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._file_system.exists(target_path) and self._file_system.rename(
            temp_path, target_path
        )

    def create_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted when the application exits."""
        child = self._hadoop_path(self._root, name)
        if self._file_system.exists(child):
            raise FileExistsError(f"{self.path}/{name}")
        self._file_system.mkdirs(child)
        self._file_system.deleteOnExit(child)
        return f"{self.path}/{name}"
