"""One file per row, written as a Spark data source with commit and abort."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage


def filesystem(path: str):
    """The Arrow filesystem of a path (local, HDFS or an object store) and the path in it."""
    from pyarrow import fs
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


@dataclass
class TaskFiles(WriterCommitMessage):
    """The folder in which a task left its files, named by number, and the paths they are meant for."""
    folder: str
    paths: list[str]


class DocumentWriter(DataSourceArrowWriter):
    """Tasks write to folders of their own in a hidden staging folder; the commit moves the files into place.

    Only files of tasks that finished are moved, each in one step, so a lost or
    repeated task leaves nothing behind. An aborted write removes the staging folder.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.staging = f"{self.root}/_staging-{uuid.uuid4().hex}"
        store, staging = filesystem(self.staging)
        store.create_dir(staging, recursive=True)

    def write(self, iterator: Iterator) -> TaskFiles:
        folder, paths = f"{self.staging}/{uuid.uuid4().hex}", []
        store, base = filesystem(folder)
        # No folder is made below this one, so a task that outlives an aborted write can't bring it back.
        store.create_dir(base, recursive=False)
        for batch in iterator:
            for path, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_output_stream(posixpath.join(base, str(len(paths)))) as out:
                    out.write(body.encode("utf-8"))
                paths.append(path)
        return TaskFiles(folder, paths)

    def commit(self, messages: list) -> None:
        store, root = filesystem(self.root)
        moves = [(posixpath.join(filesystem(m.folder)[1], str(i)), posixpath.join(root, path)) for m in messages if m for i, path in enumerate(m.paths)]
        for folder in {posixpath.dirname(target) for _, target in moves}:
            store.create_dir(folder, recursive=True)
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda move: store.move(*move), moves))
        self._clear()

    def abort(self, messages: list) -> None:
        self._clear()

    def _clear(self) -> None:
        from pyarrow.fs import FileType
        store, staging = filesystem(self.staging)
        if store.get_file_info(staging).type == FileType.Directory:
            store.delete_dir(staging)


class Documents(DataSource):
    """The data source ``documents``: rows of (path, body) saved as UTF-8 files below a folder."""

    @classmethod
    def name(cls) -> str:
        return "documents"

    def schema(self) -> str:
        return "path string, body string"

    def writer(self, schema, overwrite: bool) -> DocumentWriter:
        return DocumentWriter(self.options["path"])


def write_documents(docs: DataFrame, root: str, path_col: str, body_col: str) -> int:
    """Write each row's ``body_col`` text as one UTF-8 file at ``root/<path_col>``; returns the number of files.

    Files appear only after every task has finished. Those with the path of an
    earlier file replace it; if the write fails, earlier files stay as they were.
    """
    docs.sparkSession.dataSource.register(Documents)
    written = Observation()
    rows = docs.select(F.col(path_col).alias("path"), F.col(body_col).alias("body")).observe(written, F.count(F.lit(1)).alias("files"))
    rows.write.format("documents").mode("append").save(root)
    return written.get["files"]
