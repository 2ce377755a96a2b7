"""Writing one exactly named file per device (and batch) from rendered lines.

Spark's file writers choose their own file names and cannot add a byte-order
mark or keep a per-file line order, so device files are written by the
executors themselves:

* rows are hash-partitioned by file, so every file is written by one task,
  and sorted by (file, line_no) within each partition;
* each task streams its files one at a time through ``mapInArrow`` into an
  attempt-unique temporary name, then moves it to the final name, so a file
  appears whole or not at all and a retried task simply rewrites it;
* the result is a manifest DataFrame (path, lines, bytes, SHA-256) and the
  files are written when the manifest is computed.

Paths go through ``pyarrow.fs``, so the output root may be a shared local
folder, HDFS or an object store (where the final move is a copy).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
])


def _writer(root: str, preamble: bytes, encoding: str, newline: str, body_mode: bool):
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root) if "://" in root else (
            pafs.LocalFileSystem(), root)
        out = {"file_key": [], "path": [], "lines": [], "size_bytes": [], "sha256": []}
        state = {"key": None, "stream": None, "tmp": None, "final": None, "n": 0, "size": 0,
                 "hash": None}

        def close():
            if state["stream"] is None:
                return
            state["stream"].close()
            filesystem.move(state["tmp"], state["final"])
            out["file_key"].append(state["key"])
            out["path"].append(state["final"])
            out["lines"].append(state["n"])
            out["size_bytes"].append(state["size"])
            out["sha256"].append(state["hash"].hexdigest())
            state["stream"] = None

        def emit(data: bytes):
            state["stream"].write(data)
            state["size"] += len(data)
            state["hash"].update(data)

        for batch in batches:
            cols = batch.to_pydict()
            for key, rel, text in zip(cols["_file_key"], cols["_rel_path"], cols["_text"]):
                if key != state["key"]:
                    close()
                    final = f"{base.rstrip('/')}/{rel}"
                    folder = final.rsplit("/", 1)[0]
                    filesystem.create_dir(folder, recursive=True)
                    tmp = f"{folder}/.{final.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.tmp"
                    state.update(key=key, stream=filesystem.open_output_stream(tmp), tmp=tmp,
                                 final=final, n=0, size=0, hash=hashlib.sha256())
                    if preamble:
                        emit(preamble)
                if text is not None:
                    emit(text.encode(encoding) if body_mode
                         else (text + newline).encode(encoding))
                    state["n"] += 1
        close()
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("file_key", pa.string()), ("path", pa.string()), ("lines", pa.int64()),
            ("size_bytes", pa.int64()), ("sha256", pa.string())]))

    return write_partition


def write_device_files(rows: DataFrame, root: str, folder_cols: list[str], name_col: str,
                       text_col: str, order_col: str | None = "line_no",
                       preamble: bytes = b"", encoding: str = "utf-8", newline: str = "\n",
                       body_mode: bool = False) -> DataFrame:
    """Write each file ``<root>/<folder_cols...>/<name_col>`` and return its manifest.

    ``text_col`` holds one line per row (written with ``newline``), or with
    ``body_mode`` the whole body of a file (written as is; an empty body
    gives an empty file). ``preamble`` opens every file (the bom dialect's
    byte-order mark and LF). Files with no rows are not written.
    """
    from fleetbridge.session import ship_package

    ship_package(rows.sparkSession)
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("_")) for c in folder_cols]
    rel = F.concat_ws("/", *parts, F.col(name_col))
    prepared = rows.select(rel.alias("_rel_path"), rel.alias("_file_key"),
                           F.col(text_col).alias("_text"),
                           *([F.col(order_col).alias("_order")] if order_col else []))
    order = ["_file_key"] + (["_order"] if order_col else [])
    arranged = prepared.repartition("_file_key").sortWithinPartitions(*order)
    return arranged.mapInArrow(_writer(root, preamble, encoding, newline, body_mode),
                               MANIFEST_SCHEMA)


def publish_device_files(rows: DataFrame, root: str, manifest_path: str, **kwargs) -> DataFrame:
    """Write the files now, keeping their manifest as a Parquet table at ``manifest_path``.

    Writing the manifest runs the file writers exactly once; the returned
    DataFrame reads the stored manifest and writes nothing again.
    """
    manifest = write_device_files(rows, root, **kwargs)
    manifest.write.mode("errorifexists").parquet(manifest_path)
    return rows.sparkSession.read.parquet(manifest_path)
