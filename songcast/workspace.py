"""Where jobs write their tables, models and streaming progress.

Every written artefact lives under the shared folder the cluster names in
``spark.checkpoint.dir``, in a sub-folder per input dataset, so a later run
(or a run on another executor set after a failure) finds what an earlier run
wrote. The folder is read from the session. Only a local-mode session with no
such setting gets a fresh private folder; a cluster session without it is an
error, because a machine-local folder is invisible to other executors.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import threading
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from songcast import __version__

_LOCAL_ROOTS: dict[str, str] = {}

# The raw tables that written tables are built from.
DERIVED_FROM = ["song_info", "download_stats", "jam_links", "play_triplets"]

# Session setting naming the environment whose outputs a job reads and writes.
NAMESPACE_SETTING = "songcast.namespace"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder that every "
                "executor can read and write (for example on HDFS or object storage)"
            )
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="songcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd-checkpoints"))
    return _LOCAL_ROOTS[app]


def kept(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared folder, so that later steps neither
    repeat its work nor depend on a single executor."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def dataset_tag(tables_dir: str) -> str:
    """A readable, collision-free folder name for an input dataset."""
    norm = tables_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9.]+", "_", os.path.basename(norm)) or "data"
    return f"{base}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


def work_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for the artefacts a job derives from the tables in `tables_dir`.

    The library version is part of the path, so tables written by another
    version of the jobs are never mistaken for current ones. The session
    setting `songcast.namespace` (default `default`) separates independent
    environments, such as test runs and production, in one shared folder.
    """
    version = "v" + __version__
    namespace = spark.conf.get(NAMESPACE_SETTING, "default")
    return "/".join([shared_root(spark), "songcast", namespace, version, dataset_tag(tables_dir), *parts])


def table_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder of a table derived from the raw tables as they are now.

    The path names the state of the raw files (their paths, sizes and times), so
    after any change a job builds its table anew instead of reading an old one.
    """
    paths = [f"{tables_dir.rstrip('/')}/{t}.parquet" for t in DERIVED_FROM]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    state = files.agg(F.count("*"), F.bit_xor(each)).first()
    return work_dir(spark, tables_dir, "tables", f"{state[0]}-{state[1] & (2**64 - 1):016x}", name)


_PATH_LOCKS: dict[str, threading.RLock] = {}
_LOCKS_GUARD = threading.Lock()


@contextmanager
def exclusive(path: str):
    """Serialise jobs of this process that build or check the same output,
    so two threads never write one table at the same time."""
    with _LOCKS_GUARD:
        lock = _PATH_LOCKS.setdefault(path, threading.RLock())
    with lock:
        yield


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a finished Spark write (its `_SUCCESS` marker)."""
    try:
        spark.read.text(path.rstrip("/") + "/_SUCCESS")
        return True
    except AnalysisException:
        return False
