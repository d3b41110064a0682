"""Driver-side access to directories in shared storage."""

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A wrapper around the session's Hadoop FileSystem for listing a directory and managing small text files in it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path(path)
        self._system = self._folder.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(self._folder, name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the files and directories that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def files(self, pattern: str) -> dict[str, int]:
        """Map the URI of each matching non-empty file to its modification time in milliseconds."""
        non_empty_files = (
            status
            for status in self._matches(pattern)
            if status.isFile() and status.getLen()
        )
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in non_empty_files
        }

    def read(self, name: str) -> str:
        stream = self._system.open(self._path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(self._folder, f"{name}.draft")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(self._folder, name)):
            raise OSError(f"Could not publish {name} in {self._folder.toString()}")

    def move(self, name: str, target: str) -> None:
        """Move a fully written file to `target`, overwriting any existing file. Fails if `target` is a directory."""
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._path(self._folder, name), self._path(target), options)

    def discard(self) -> None:
        """Delete the directory recursively. Use only on a uniquely named temp directory the caller just created."""
        self._system.delete(self._folder, True)

    def discard_at_exit(self) -> None:
        """Like `discard`, but defer the deletion until the application exits."""
        self._system.deleteOnExit(self._folder)

    def _matches(self, pattern: str) -> list:
        return list(self._system.globStatus(self._path(self._folder, pattern)) or ())
