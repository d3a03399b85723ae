"""Directory listings and small marker files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def qualified_path(self) -> str:
        """The absolute path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the names of the directory's immediate children in sorted order."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def data_names(self) -> list[str]:
        """List the entries visible to Spark, excluding names that start with ``_`` or ``.``."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def holds(self, name: str) -> bool:
        """Return whether the directory contains the named file or subdirectory."""
        return self._files.exists(self._path_type(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file in place. An interrupted write can leave a partial file."""
        stream = self._files.create(self._path_type(self._path, name))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def add_file(self, name: str, text: str = "") -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f".{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. ``new_name`` may be a path and must not already exist."""
        source, target = (
            self._path_type(self._path, child) for child in (name, new_name)
        )
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(
                f"Could not rename {name} to {new_name} in {self.qualified_path}"
            )

    def discard(self) -> None:
        """Recursively delete the directory. Use only on staging directories the caller created."""
        self._files.delete(self._path, True)

    def parquet_schema(self, name: str) -> str:
        """Read the schema from a Parquet file's footer as a Parquet message type string."""
        parquet = self._jvm.org.apache.parquet.hadoop
        path = self._path_type(self._path, name)
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(path, self._files.getConf())
        )
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()
