"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df``, without running a Spark job."""
    spark = df.sparkSession
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    uri_class = getattr(spark._jvm, "java.net.URI")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (path_class(uri_class(file)) for file in df.inputFiles())
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


class Folder:
    """A directory on shared storage. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._storage = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._storage.mkdirs(self._locate("."))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted non-hidden names in ``subdir``, or an empty list if it is missing."""
        dir_path = self._locate(subdir)
        if not self._storage.exists(dir_path):
            return []
        entry_names = (
            entry.getPath().getName() for entry in self._storage.listStatus(dir_path)
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def qualified_path(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._storage.makeQualified(self._path_class(self.path)).toString()

    def data_files(self) -> list[str]:
        """Recursively list the qualified paths of the non-hidden files at or below this path."""
        paths = []
        pending_dirs = [self._path_class(self.path)]
        while pending_dirs:
            for entry in self._storage.listStatus(pending_dirs.pop()):
                if not entry.getPath().getName().startswith((".", "_")):
                    (paths if entry.isFile() else pending_dirs).append(entry.getPath())
        return sorted(path.toString() for path in paths)

    def exists(self, name: str) -> bool:
        return self._storage.exists(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._storage.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to ``name``, which must not already exist."""
        if self.exists(name) or not self._storage.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def remove_own(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths created by the current run."""
        self._storage.delete(self._locate(name), True)

    def remove_own_at_exit(self, name: str) -> None:
        """Like ``remove_own``, but defer the deletion until the Spark application exits."""
        self._storage.deleteOnExit(self._locate(name))
