"""Stage outputs that are reused when complete and rebuilt when not.

A pipeline stage writes its DataFrame as Parquet under

    <root>/<stage>/<key>/attempt-<time>-<uuid>/

where ``key`` fingerprints everything the stage depends on: the input files
(path, size, modification time) for the first stage, the committed attempt of
the upstream stage for the others. Spark's file committer writes ``_SUCCESS``
only after every task output has been moved into place, so an attempt with
``_SUCCESS`` is complete and one without it is ignored: a partial output is
never read, and a retried write goes to a fresh attempt folder, so no row is
doubled. A rebuilt upstream stage changes the key of every later stage, which
therefore rebuilds too.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import scratch_dir

STAGE_FORMAT_VERSION = "2"


class StageStore:
    """Materialise-or-reuse of Parquet stage outputs in a shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        root = (root or f"{scratch_dir(spark)}/vitrine-stages").rstrip("/")
        # Listings name files with their scheme. Keys of later stages hold these paths, so new attempts are named alike.
        self.root = self._fs(root).makeQualified(self._path(root)).toString()

    # -- file system helpers -------------------------------------------------
    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def fingerprint(self, paths: Iterable[str], salt: str = "") -> str:
        """Hash of (file, size, modification time) of every file under the paths."""
        digest = hashlib.sha256(f"{STAGE_FORMAT_VERSION}|{salt}".encode())
        for path in sorted(paths):
            fs = self._fs(path)
            hpath = self._path(path)
            if not fs.exists(hpath):
                raise FileNotFoundError(path)
            files = fs.listFiles(hpath, True)
            entries = []
            while files.hasNext():
                status = files.next()
                entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
            for entry in sorted(entries):
                digest.update(entry.encode())
        return digest.hexdigest()[:24]

    # -- stages ----------------------------------------------------------------
    def committed(self, stage: str, key: str) -> str | None:
        """Path of the newest complete attempt of ``stage`` under ``key``."""
        folder = f"{self.root}/{stage}/{key}"
        fs = self._fs(folder)
        hfolder = self._path(folder)
        if not fs.exists(hfolder):
            return None
        attempts = sorted(
            (status.getPath().toString() for status in fs.listStatus(hfolder) if status.isDirectory()),
            reverse=True,
        )
        for attempt in attempts:
            if fs.exists(self._path(f"{attempt}/_SUCCESS")):
                return attempt
        return None

    def materialise(
        self,
        stage: str,
        key: str,
        build: Callable[[], DataFrame],
        force: bool = False,
        partition_by: list[str] | None = None,
    ) -> tuple[DataFrame, str, bool]:
        """Return (stage DataFrame read back, attempt path, rebuilt?)."""
        attempt = None if force else self.committed(stage, key)
        rebuilt = attempt is None
        if rebuilt:
            attempt = f"{self.root}/{stage}/{key}/attempt-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
            writer = build().write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(attempt)
            if not self.exists(f"{attempt}/_SUCCESS"):
                raise RuntimeError(f"stage {stage} did not commit: {attempt}")
        return self.spark.read.parquet(attempt), attempt, rebuilt


def stage_key(*parts: str) -> str:
    return hashlib.sha256("|".join((STAGE_FORMAT_VERSION, *parts)).encode()).hexdigest()[:24]


def materialise_folder(store: StageStore, stage: str, key: str, build: Callable[[str], None],
                       marker: str, force: bool = False) -> tuple[str, bool]:
    """Like :meth:`StageStore.materialise` for a folder of several outputs.

    ``build(folder)`` writes everything under a fresh attempt folder and its
    last write produces ``marker`` (a path relative to the folder, such as a
    table's ``_SUCCESS``); only attempts holding the marker count as complete.
    """
    folder_root = f"{store.root}/{stage}/{key}"
    if not force and store.exists(folder_root):
        fs = store._fs(folder_root)
        attempts = sorted((s.getPath().toString() for s in fs.listStatus(store._path(folder_root)) if s.isDirectory()),
                          reverse=True)
        for attempt in attempts:
            if store.exists(f"{attempt}/{marker}"):
                return attempt, False
    attempt = f"{folder_root}/attempt-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    build(attempt)
    if not store.exists(f"{attempt}/{marker}"):
        raise RuntimeError(f"stage {stage} did not complete: {attempt}")
    return attempt, True
