"""Read and write small table metadata files through Spark's Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A folder at a path or URI. A path without a scheme lies on ``fs.defaultFS``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._java = spark.sparkContext._jvm
        hadoop_path = self._java.org.apache.hadoop.fs.Path(path)
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, without URL encoding."""
        return self._path.toString()

    def _entry(self, name: str):
        return self._java.org.apache.hadoop.fs.Path(self._path, name)

    def modified(self) -> dict[str, float]:
        """Map entry names to mtimes in seconds (storage clock); empty for a missing directory."""
        if not self._system.isDirectory(self._path):
            return {}
        entries = self._system.listStatus(self._path)
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str = "") -> None:
        """Write a file, creating the directory if needed."""
        stream = self._system.create(self._entry(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        self.write(f"{name}.draft", text)
        if not self._system.rename(self._entry(f"{name}.draft"), self._entry(name)):
            raise OSError(f"Could not publish {name} in {self.uri}")

    def withdraw(self, name: str) -> None:
        """Delete a single file written by the caller."""
        self._system.delete(self._entry(name), False)

    def withdraw_at_exit(self) -> None:
        """Mark a temporary directory that the caller just created for deletion on JVM exit."""
        self._system.deleteOnExit(self._path)
