"""File operations that DataFrame readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any location that Spark can read,
with the same credentials.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

FILE_STATUS_SCHEMA = "location string, modified_millis bigint, size bigint"

_NAMES_PER_TASK = 10_000


def list_input_files(scan_df: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame with the ``uri`` of each input file of a scan, and its partition count.

    The URIs are neither collected into Python nor embedded in a plan, which the driver would process serially.
    """
    spark = scan_df.sparkSession
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        scan_df._jdf.inputFiles()
    ).toVector()
    num_partitions = input_files.size() // _NAMES_PER_TASK + 1
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_rdd = spark._jsc.sc().parallelize(
        input_files, num_partitions, string_encoder.clsTag()
    )
    return (
        DataFrame(
            spark._jsparkSession.createDataset(uris_rdd, string_encoder).toDF(), spark
        ).toDF("uri"),
        num_partitions,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_empty_file(self, path: str) -> bool:
        if not self.exists(path):
            return False
        status = self._fs.getFileStatus(self._path(path))
        return status.isFile() and status.getLen() == 0

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        children = self._fs.listStatus(self._path(folder))
        return sorted(children[i].getPath().getName() for i in range(len(children)))

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def modified_millis(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        with closing(self._fs.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)
