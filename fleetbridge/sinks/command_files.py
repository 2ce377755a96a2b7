"""A Spark data source that writes device files, all of them or none.

Rows are pieces of file content. Each task puts its files together in a hidden
folder that belongs to the job, and writes a manifest of them there. When all
tasks are done, the job's commit moves the hidden folder to its final place in
one step. So a file shows under its final name only when it is complete, and a
failed job publishes no file. The driver only handles the names of the tasks'
manifests.

The published folder has ``files/<area>/<device_id>/<command_id>/<file_name>``,
the same files under ``archive`` with the time of sending in their names, and
``manifest``, a Parquet table of the files.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from fleetbridge.session import ship_package, shuffles_removed

CONTENT = ["area", "device_id", "file_name", "command_ids", "lines", "content"]
MANIFEST = pa.schema([
    ("command_id", pa.int64()), ("area", pa.string()), ("device_id", pa.string()), ("file_name", pa.string()),
    ("path", pa.string()), ("lines", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])


@dataclass
class TaskManifest(WriterCommitMessage):
    """The name of the manifest that a successful task wrote."""

    name: str


def share(store: fs.FileSystem, source: str, target: str) -> None:
    """Give a finished file a second name, or copy it where the store has no links.

    Files are never written again, so both stay as they are, and either may be removed.
    """
    if isinstance(store, fs.LocalFileSystem):
        with suppress(OSError):
            os.link(source, target)
            return
    store.copy_file(source, target)


class CommandFilesWriter(DataSourceArrowWriter):
    """Writes files below ``path``; ``sent_at`` goes into the names of archived copies."""

    def __init__(self, path: str, sent_at: str):
        self.final, self.sent_at = path.rstrip("/"), sent_at
        folder, name = self.final.rsplit("/", 1)
        self.hidden = f"{folder}/_{name}-{uuid.uuid4().hex}"

    def _place(self, path: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
            fs.LocalFileSystem(), path)

    def write(self, batches: Iterator[pa.RecordBatch]) -> TaskManifest:
        store, root = self._place(self.hidden)
        attempt, found = uuid.uuid4().hex, []

        def complete(source: str, target: str, move: bool) -> None:
            """Put a finished file in its place; another attempt of the task may have done so before."""
            store.create_dir(target.rsplit("/", 1)[0], recursive=True)
            if move:
                store.move(source, target)
            else:
                share(store, source, f"{target}.{attempt}")
                store.move(f"{target}.{attempt}", target)

        store.create_dir(f"{root}/attempts", recursive=True)
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in CONTENT], strict=True))
        for (area, device_id, name, command_ids), pieces in groupby(rows, lambda row: row[:4]):
            checksum, size, lines, draft = hashlib.sha256(), 0, 0, f"{root}/attempts/{attempt}"
            with store.open_output_stream(draft) as out:
                for *_, counted, content in pieces:
                    data = content.encode()
                    out.write(data)
                    checksum.update(data)
                    size, lines = size + len(data), lines + counted
            for k, command_id in enumerate(command_ids):
                path = f"{area}/{device_id}/{command_id}/{name}"
                complete(draft, f"{root}/archive/{area}/{device_id}/{self.sent_at}_{command_id}_{name}", False)
                complete(draft, f"{root}/files/{path}", k == len(command_ids) - 1)
                found.append((command_id, area, device_id, name, path, lines, size, checksum.hexdigest()))
        store.create_dir(f"{root}/manifest", recursive=True)
        columns = zip(*found, strict=True) if found else [[]] * len(MANIFEST)
        table = pa.table([pa.array(c, f.type) for c, f in zip(columns, MANIFEST, strict=True)], schema=MANIFEST)
        pq.write_table(table, f"{root}/manifest/{attempt}.parquet", filesystem=store)
        return TaskManifest(f"{attempt}.parquet")

    def commit(self, messages: list[TaskManifest | None]) -> None:
        store, root = self._place(self.hidden)
        valid = {message.name for message in messages if message}
        # What attempts left that weren't counted.
        for item in store.get_file_info(fs.FileSelector(f"{root}/manifest")):
            if item.base_name not in valid:
                store.delete_file(item.path)
        store.delete_dir(f"{root}/attempts")
        store.move(root, self._place(self.final)[1])

    def abort(self, messages: list[TaskManifest | None]) -> None:
        store, root = self._place(self.hidden)
        if store.get_file_info(root).type != fs.FileType.NotFound:
            store.delete_dir(root)


class CommandFiles(DataSource):
    """``df.write.format("command_files")`` with the options ``path`` and ``sent_at``."""

    @classmethod
    def name(cls) -> str:
        return "command_files"

    def writer(self, schema: StructType, overwrite: bool) -> CommandFilesWriter:
        return CommandFilesWriter(self.options["path"], self.options["sent_at"])


def write_command_files(content: DataFrame, path: str, sent_at: str) -> DataFrame:
    """Write the files now and return their manifest.

    ``content`` has ``area``, ``device_id``, ``file_name``, ``command_ids``
    (the commands that the same file is for), ``line_no`` (order of the
    pieces), ``content`` and ``lines`` (data lines in the piece). None may be
    null. ``path`` must not exist.
    """
    spark = content.sparkSession
    ship_package(spark)
    spark.dataSource.register(CommandFiles)
    file = ["area", "device_id", "file_name", "command_ids"]
    pieces = content.repartition(*file).sortWithinPartitions(*file, "line_no").select(*CONTENT)
    with shuffles_removed(spark):
        pieces.write.format("command_files").mode("append").option("path", path).option("sent_at", sent_at).save()
    return spark.read.schema("command_id long, area string, device_id string, file_name string, path string, "
                             "lines long, bytes long, sha256 string").parquet(f"{path}/manifest")
