"""Sink for named objects: one file per row, under exactly the row's name.

Spark's own writers name files ``part-*``; exported graphs need exact names.
:class:`NamedObjects` is a Spark data source for that.  Its tasks write each
object into a staging folder of the job, and only when all of them have
succeeded are the objects moved to their names.  A job that fails before that
leaves the earlier objects as they were.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from skyroutes.session import resolved_path, ship_package

REMOVAL_ATTEMPTS = 5


def _filesystem(root: str):
    """The pyarrow filesystem of a path from :func:`resolved_path`, and the path in it."""
    from pyarrow import fs as pafs

    scheme, _, rest = root.partition(":") if ":/" in root else ("file", "", root)
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/") if rest.startswith("/") else rest
    # Spark's names for object stores, where pyarrow has another.
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return pafs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@?=&%')}")


@dataclass
class Staged(WriterCommitMessage):
    """Objects that one task has written: their names, and the staged files holding them."""

    files: list[tuple[str, str]]


class ObjectWriter(DataSourceWriter):
    """Writes into ``staging``, a folder under ``root`` that exists already: a task that outlives its job must not bring it back."""

    def __init__(self, root: str, staging: str, name_col: str, body_col: str):
        self.root, self.staging, self.name_col, self.body_col = root, staging, name_col, body_col

    def write(self, iterator) -> Staged:
        filesystem, base = _filesystem(self.root)
        files = []
        for row in iterator:
            temp = f"{self.staging}/{uuid.uuid4().hex}"
            with filesystem.open_output_stream(f"{base}/{temp}") as out:
                out.write((row[self.body_col] or "").encode("utf-8"))
            files.append((row[self.name_col], temp))
        return Staged(files)

    def commit(self, messages) -> None:
        filesystem, base = _filesystem(self.root)
        for message in messages:
            for name, temp in message.files if message else []:
                filesystem.move(f"{base}/{temp}", f"{base}/{name}")
        self._remove_staging()

    def abort(self, messages) -> None:
        self._remove_staging()

    def _remove_staging(self) -> None:
        filesystem, base = _filesystem(self.root)
        folder = f"{base}/{self.staging}"
        for attempt in range(REMOVAL_ATTEMPTS):
            if filesystem.get_file_info(folder).type.name != "Directory":
                return
            try:
                filesystem.delete_dir(folder)
            except OSError:  # a task of a failed job has just added a file
                if attempt == REMOVAL_ATTEMPTS - 1:
                    raise


class NamedObjects(DataSource):
    """``df.write.format("named_objects")`` with the options ``root``, ``staging``, ``name_col`` and ``body_col``."""

    @classmethod
    def name(cls) -> str:
        return "named_objects"

    def writer(self, schema, overwrite: bool) -> ObjectWriter:
        return ObjectWriter(*(self.options[name] for name in ("root", "staging", "name_col", "body_col")))


def check_unique_names(objects: DataFrame, name_col: str = "file_name") -> None:
    """Fail when two rows share an object name (the later one would silently win)."""
    clash = objects.groupBy(name_col).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"two objects share the name {clash[0][name_col]!r}")


def register_objects(spark: SparkSession) -> None:
    """Make the format known to a session and to the streams started from it afterwards.

    A stream runs its batches in a copy of the session, made when it starts, and
    Spark looks formats up there even for frames of the original session.
    """
    ship_package(spark)
    spark.dataSource.register(NamedObjects)


def write_objects(objects: DataFrame, root: str, name_col: str = "file_name", body_col: str = "body") -> None:
    """Write each row's body (text, UTF-8) to ``root/<name>``, replacing existing objects."""
    check_unique_names(objects, name_col)
    spark = objects.sparkSession
    register_objects(spark)
    target = resolved_path(spark, root)
    filesystem, base = _filesystem(target)
    staging = f".staging-{uuid.uuid4().hex}"
    filesystem.create_dir(f"{base}/{staging}", recursive=True)
    rows = objects.select(name_col, body_col)
    rows.write.format(NamedObjects.name()).options(root=target, staging=staging, name_col=name_col, body_col=body_col).mode("append").save()


def delete_objects(spark, root: str, names: list[str]) -> None:
    """Remove objects this sink wrote earlier and that a newer name has superseded."""
    filesystem, base = _filesystem(resolved_path(spark, root))
    for name in names:
        path = f"{base}/{name}"
        info = filesystem.get_file_info(path)
        if info.type.name == "File":
            filesystem.delete_file(path)


def read_objects(spark, root: str) -> DataFrame:
    """Read back every object under ``root`` as (file_name, body)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!.]*").load(root)
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.decode("content", "UTF-8").alias("body"),
    )
