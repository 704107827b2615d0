"""File utilities for any file system that Spark can read: HDFS, object stores or local disk."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file. The path must exist."""
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def sub_folder_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each immediate subfolder, keyed by name."""
        folders = [
            status.getPath()
            for status in self._fs.listStatus(self._path)
            if status.isDirectory()
        ]
        return dict(
            sorted(
                (path.getName(), self._fs.getContentSummary(path).getLength())
                for path in folders
            )
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files at the path are added, removed or replaced."""
        status = self._fs.getFileStatus(self._path)
        if status.isFile():
            return f"{self.uri()}:{status.getLen()}:{status.getModificationTime()}"
        # Spark lists large folders in parallel and reads these metadata columns without opening the files.
        files_df = self._spark.read.load(
            self.uri(), "binaryFile", recursiveFileLookup=True
        )
        return f"{self.uri()}:{files_df.selectExpr('bit_xor(xxhash64(path, length, modificationTime))').first()[0]}"

    def parquet_rows(self) -> int:
        """Return the row count from a Parquet file's footer."""
        jvm = self._spark._jvm
        hadoop_conf = self._fs.getConf()
        input_file = getattr(
            jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._path, hadoop_conf)
        options = (
            getattr(jvm, "org.apache.parquet.HadoopReadOptions")
            .builder(hadoop_conf)
            .build()
        )
        reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file, options
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._make_path(self._path.getParent(), f".{uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.uri())


class ManagedFolder(SharedPath):
    """A folder with a unique random name. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._fs.delete(self._path, True)

    def keep_only(self, names: set[str]) -> None:
        """Delete the folder's contents except for the subfolders in ``names``."""
        for path in [status.getPath() for status in self._fs.listStatus(self._path)]:
            if path.getName() not in names:
                self._fs.delete(path, True)

    def remove_on_exit(self) -> None:
        """Create the folder now and delete it when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
