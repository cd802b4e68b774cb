"""Small-file I/O and renames on any file system Spark can write to."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on a Hadoop file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so every node interprets it the same way."""
        return (
            self._files.makeQualified(self._new_path(self.path)).toUri().toASCIIString()
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._at(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def replace_text(self, name: str, text: str) -> None:
        """Overwrite a file atomically, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        if self._files.getUri().getScheme() == "file" and self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            return
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._at(temp_name), self._at(name), options)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. Raise `FileExistsError` if the target exists or the rename fails."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{name} cannot be renamed to {new_name}")


def read_first_and_last_file_columns(df: DataFrame) -> dict[str, set[str]]:
    """Return the lowercase column names of the first and last files of a Parquet scan, in path order.

    Reading two footers is much cheaper than the Spark job that schema inference would trigger.
    """
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    # Fetch the paths as one string, because reading a Java array costs one JVM call per element.
    files = jvm.org.apache.hadoop.util.StringUtils.join(
        "\r\n", df._jdf.inputFiles()
    ).splitlines()
    columns = {}
    for file in {min(files), max(files)} if files else ():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        parquet = jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(path, hadoop_conf)
        )
        try:
            schema = reader.getFileMetaData().getSchema()
        finally:
            reader.close()
        columns[file] = {
            schema.getFieldName(index).lower()
            for index in range(schema.getFieldCount())
        }
    return columns
