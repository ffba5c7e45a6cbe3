"""Folders of export files and of workbooks as Spark data sources.

Spark's own readers pass over files whose names start with ``_`` or ``.`` and read signs such as
``*`` in a path as a pattern.  These list a folder through its file system and open each file by
its exact name, on any storage that Arrow can open.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from quietfeed.session import ship_code
from quietfeed.sources.xlsx import decode_workbook, sheet_names

#: A task reads small files until they reach this size together.
TASK_BYTES = 32 << 20
CELLS = ("path string, sheet string, is_active_sheet boolean, address string, row int, col int, value_type string, "
         "literal string, formula string, cached string, error string")


@dataclass
class FileGroup(InputPartition):
    """Files for one task; ``sheet`` names the only sheet to read of a large workbook."""

    names: list[str]
    sheet: str | None = None


class FolderReader(DataSourceReader):
    """Reads the files of ``root`` and its subfolders, named relative to it."""

    suffix = ""

    def __init__(self, root: str, task_bytes: int):
        self.root, self.task_bytes = root, task_bytes

    def _storage(self) -> tuple[fs.FileSystem, str]:
        storage, path = fs.FileSystem.from_uri(self.root)
        return storage, path.rstrip("/") + "/"

    def _large(self, name: str) -> list[FileGroup]:
        return [FileGroup([name])]

    def partitions(self) -> list[FileGroup]:
        storage, path = self._storage()
        files = sorted((f.path[len(path):], f.size) for f in storage.get_file_info(fs.FileSelector(path, recursive=True)) if f.type == fs.FileType.File)
        groups, names, filled = [], [], 0
        for name, size in files:
            if not name.endswith(self.suffix):
                continue
            if size >= self.task_bytes:
                groups += self._large(name)
                continue
            if names and filled + size > self.task_bytes:
                groups.append(FileGroup(names))
                names, filled = [], 0
            names, filled = [*names, name], filled + size
        return [*groups, FileGroup(names)]


class ExportReader(FolderReader):
    def read(self, partition: FileGroup) -> Iterator[tuple]:
        storage, path = self._storage()
        for name in partition.names:
            with storage.open_input_stream(path + name, compression=None) as file:
                yield name, file.read().decode("utf-8", "replace")


class WorkbookReader(FolderReader):
    suffix = ".xlsx"

    def _large(self, name: str) -> list[FileGroup]:
        storage, path = self._storage()
        try:
            with storage.open_input_file(path + name) as file:
                return [FileGroup([name], sheet) for sheet in sheet_names(file)]
        except Exception:  # the task that reads the file reports what is wrong with it
            return [FileGroup([name])]

    def read(self, partition: FileGroup) -> Iterator[tuple]:
        storage, path = self._storage()
        for name in partition.names:
            try:
                with storage.open_input_file(path + name) as file:
                    for kind, *record in decode_workbook(file, partition.sheet):
                        if kind == "cell":
                            yield name, *record, None
            except Exception as exc:
                yield name, *[None] * 9, f"{type(exc).__name__}: {exc}"


class ExportFolder(DataSource):
    """Every file of a folder tree as (file_name, body)."""

    reads = ExportReader

    @classmethod
    def name(cls) -> str:
        return "export_folder"

    def schema(self) -> str:
        return "file_name string, body string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return self.reads(self.options["path"], int(self.options.get("taskBytes", TASK_BYTES)))


class WorkbookFolder(ExportFolder):
    """The cells of every workbook of a folder tree, each sheet of a large workbook in a task of its own.

    A workbook that can't be read, or not to its end, has a row with only its path and ``error``.
    """

    reads = WorkbookReader

    @classmethod
    def name(cls) -> str:
        return "workbook_folder"

    def schema(self) -> str:
        return CELLS


def read_folder(spark: SparkSession, source: type[ExportFolder], path: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The table that ``source`` makes of the folder at ``path``."""
    ship_code()
    spark.dataSource.register(source)
    return spark.read.format(source.name()).option("taskBytes", task_bytes).load(path)
