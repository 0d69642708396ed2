"""A streaming source of lines appended to growing log files.

The stream's offset remembers how many bytes of each file were read, so a
micro-batch reads no byte twice. Only lines that are complete are read; the rest
waits for its line end. A file that got shorter, or whose first line changed, was
replaced and is read from its start. Folders may lie on any file system that
pyarrow knows by its address.
"""

from __future__ import annotations

import datetime as dt
import io
import json
from collections.abc import Iterator
from hashlib import sha256

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from runaudit.functions import patterns as P

#: Bytes of a file that one task reads, and that one step looks back for a line end.
CHUNK, STEP = 64 << 20, 1 << 16


def _open(path: str) -> io.BufferedReader:
    system, inner = fs.FileSystem.from_uri(path)
    return io.BufferedReader(system.open_input_file(inner), 1 << 20)


def complete_end(file, start: int, end: int) -> int:
    """Where the last complete line before ``end`` ends; ``start`` if there is none after it."""
    while end > start:
        at = max(start, end - STEP)
        file.seek(at)
        found = file.read(end - at).rfind(b"\n")
        if found >= 0:
            return at + found + 1
        end = at
    return start


class Part(InputPartition):
    """The lines of a file that start in a range of bytes; ``first`` is where this micro-batch's lines start."""

    def __init__(self, path: str, modified_at: int, first: int, start: int, end: int):
        self.path, self.modified_at, self.first, self.start, self.end = path, modified_at, first, start, end


class TailReader(DataSourceStreamReader):
    def __init__(self, folders: list[str]):
        self.folders = folders

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """Per file: the end of its complete lines, a hash of its first line, and its time in microseconds."""
        found = {}
        for folder in self.folders:
            system, inner = fs.FileSystem.from_uri(folder)
            prefix = folder[: len(folder.rstrip("/")) - len(inner.rstrip("/"))]
            for info in system.get_file_info(fs.FileSelector(inner, allow_not_found=True)):
                if info.is_file and info.path.endswith(tuple(P.LOG_EXTENSIONS)):
                    with system.open_input_file(info.path) as file:
                        end = complete_end(file, 0, info.size)
                        file.seek(0)
                        head = sha256(file.read(min(end, STEP)).split(b"\n")[0]).hexdigest()[:16]
                    if end:
                        found[prefix + info.path] = [end, head, info.mtime_ns // 1000]
        return found

    def partitions(self, start: dict, end: dict) -> list[Part]:
        parts = []
        for path, (last, head, modified_at) in end.items():
            read, known, _ = start.get(path, (0, head, 0))
            first = read if known == head and read <= last else 0
            parts += [Part(path, modified_at, first, at, min(at + CHUNK, last)) for at in range(first, last, CHUNK)]
        return parts

    def read(self, part: Part) -> Iterator[tuple]:
        modified_at = dt.datetime.fromtimestamp(part.modified_at / 1e6, dt.timezone.utc)
        with _open(part.path) as file:
            # a line belongs to the range that it starts in
            at = part.start
            if at > part.first:
                file.seek(at - 1)
                at += len(file.readline()) - 1
            file.seek(at)
            place = 0
            while at < part.end:
                line = file.readline()
                if not line:
                    return  # the file was cut meanwhile
                at += len(line)
                yield part.path, modified_at, part.first, part.start, place, line.rstrip(b"\r\n").decode(errors="replace")
                place += 1


class TailSource(DataSource):
    """``log_tail``, with the option ``folders``: a JSON array of folders."""

    @classmethod
    def name(cls) -> str:
        return "log_tail"

    def schema(self) -> str:
        return "file_path string, modified_at timestamp, first bigint, chunk bigint, place bigint, line string"

    def streamReader(self, schema) -> TailReader:
        return TailReader(json.loads(self.options["folders"]))


def appended_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Stream of the lines that log files directly inside ``folders`` get.

    ``place`` counts the lines of one ``chunk`` of a file from 0; ``first`` is the
    byte at which the micro-batch's lines of the file start, 0 for a new one.
    """
    spark.dataSource.register(TailSource)
    return spark.readStream.format("log_tail").option("folders", json.dumps(folders)).load()
