"""Folder operations on any file system that Spark is configured for."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._created: set[str] = set()

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def encoded_name(self) -> str:
        """Return the folder's URI-encoded base name, as it appears in the URIs of its files."""
        return (
            self._files.makeQualified(self._entry(""))
            .toUri()
            .getRawPath()
            .rstrip("/")
            .rpartition("/")[2]
        )

    def has(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the folder itself if no name is given."""
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. A missing folder gives an empty list."""
        if not self.has(subfolder):
            return []
        statuses = self._files.listStatus(self._entry(subfolder))
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString(
            "\n"
        )  # avoid a Py4J call per entry
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(
        self,
        name: str,
        writer: DataFrameWriter,
        at_once: bool = False,
        if_empty: DataFrameWriter | None = None,
    ) -> None:
        """Write Parquet files to a new subfolder, then add the success marker.

        With ``at_once``, files go to a hidden staging folder that is then renamed, atomically if the file system
        supports it. An empty partitioned write leaves no file to read the schema from, so the ``if_empty``
        writer is used to create one. If the subfolder already exists, raise an error and leave it unchanged.
        """
        output_name = f"_writing-{uuid.uuid4().hex}" if at_once else name
        writer.option(_SUCCESS_MARKER_OPTION, False).mode("errorifexists").parquet(
            self.child(output_name)
        )
        if if_empty and not self.names(output_name):
            if_empty.option(_SUCCESS_MARKER_OPTION, False).mode("append").parquet(
                self.child(output_name)
            )
        if at_once and (
            self.has(name)
            or not self._files.rename(self._entry(output_name), self._entry(name))
        ):
            raise FileExistsError(f"Could not create {self.child(name)}")
        self._files.createNewFile(self._entry(f"{name}/{_SUCCESS_MARKER}"))
        self._created.add(name)

    def is_complete(self, name: str) -> bool:
        """Return whether a subfolder has the success marker of a completed write."""
        return self.has(f"{name}/{_SUCCESS_MARKER}")

    def discard(self, name: str) -> None:
        """Delete a subfolder or a path within it. Do nothing unless this instance created the subfolder."""
        if name.split("/")[0] in self._created:
            self._files.delete(self._entry(name), True)
            self._created.discard(name)

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))
