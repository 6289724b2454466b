"""A stream of the lines that programs append to text files, read again exactly where a stopped job left off.

Spark's own file stream takes each file once and misses what is appended later; a socket forgets what it sent. This
source remembers how many bytes of each file were worked on. A batch repeated after a failure covers the same bytes.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: A task reads the lines that begin within so many bytes, and gives them on in groups of so many lines.
TASK_BYTES, GROUP = 32 << 20, 10_000
BLOCK = 1 << 16


def complete_bytes(files: fs.FileSystem, path: str, size: int) -> int:
    """The bytes of a file up to the end of its last complete line, looked for from the end."""
    with files.open_input_file(path) as f:
        while size:
            start = max(0, size - BLOCK)
            f.seek(start)
            found = f.read(size - start).rfind(b"\n")
            if found >= 0:
                return start + found + 1
            size = start
    return 0


@dataclass
class Stretch(InputPartition):
    """Part of a file: the lines that begin in ``start`` to ``stop``."""

    name: str
    start: int
    stop: int


class AppendedLinesReader(DataSourceStreamReader):
    def __init__(self, folder: str, task_bytes: int) -> None:
        self.folder, self.task_bytes = folder, task_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, root = fs.FileSystem.from_uri(self.folder)
        found = [f for f in files.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.File and f.base_name[0] not in "._"]
        return {f.base_name: complete_bytes(files, f.path, f.size) for f in sorted(found, key=lambda f: f.base_name)}

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        out = []
        for name, stop in end.items():
            if stop < start.get(name, 0):
                raise ValueError(f"{name} is shorter than what was read of it; append to files, or give new content a new name")
            for at in range(start.get(name, 0), stop, self.task_bytes):
                out.append(Stretch(name, at, min(stop, at + self.task_bytes)))
        return out

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(self.folder)
        with io.BufferedReader(files.open_input_file(f"{root}/{partition.name}")) as f:
            at = partition.start
            if at:  # a line that begins before this part belongs to the part before
                f.seek(at - 1)
                at += len(f.readline()) - 1
            places, lines = [], []
            while at < partition.stop:
                line = f.readline()
                places.append(at)
                lines.append(line.removesuffix(b"\n").removesuffix(b"\r").decode("utf-8", "replace"))
                at += len(line)
                if len(lines) == GROUP or at >= partition.stop:
                    names = pa.array([partition.name] * len(lines), pa.string())
                    yield pa.RecordBatch.from_arrays([names, pa.array(places, pa.int64()), pa.array(lines, pa.string())], names=["stream", "position", "value"])
                    places, lines = [], []

    def commit(self, end: dict) -> None:
        """Nothing to do: the files stay as they are."""


class AppendedLines(DataSource):
    """``stream`` (the file's name), ``position`` (the byte at which the line begins) and ``value``."""

    @classmethod
    def name(cls) -> str:
        return "appended_lines"

    def schema(self) -> str:
        return "stream string, position long, value string"

    def streamReader(self, schema) -> AppendedLinesReader:
        return AppendedLinesReader(self.options["path"], int(self.options.get("taskbytes", TASK_BYTES)))


def stream_appended_lines(spark: SparkSession, folder: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """A stream of complete lines of all files directly in ``folder``, which every executor can reach.

    Files whose names begin with a dot or an underscore are left out. A line counts once its line end is written; bytes
    that aren't UTF-8 are replaced. A file that shrinks stops the stream with an error.
    """
    spark.dataSource.register(AppendedLines)
    return spark.readStream.format("appended_lines").option("taskBytes", task_bytes).load(folder)
