"""Session helpers: where jobs keep their outputs and streaming progress.

Reports, checkpoints and result tables go below the shared folder the cluster
names in ``spark.checkpoint.dir``, so any executor can read what another one
wrote and a restarted job finds its progress again.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; keep its
        # outputs in a fresh folder of its own.
        import tempfile

        folder = tempfile.mkdtemp(prefix="stationkit-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs need a shared folder for reports, "
        "checkpoints and streaming progress"
    )


def output_path(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unused folder path for one output of one job run."""
    return f"{shared_dir(spark)}/{kind}/{name}-{uuid.uuid4().hex}"


def state_path(spark: SparkSession, kind: str, name: str) -> str:
    """A stable folder path for state that must survive restarts of a job."""
    return f"{shared_dir(spark)}/{kind}/{name}"


def folder_tag(data_dir: str) -> str:
    """A short name for a data folder, the same in every run."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"dir"``, ``"file"`` or ``None`` (missing), through the Hadoop file system.

    Works for any file system the cluster is configured for, not only the
    local one.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return "dir" if fs.getFileStatus(hpath).isDirectory() else "file"


def numbered_children(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the sub-folders ``<path>/<prefix>=<n>``, if any."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            tail = name[len(prefix) + 1 :]
            if tail.isdigit():
                found.append(int(tail))
    return sorted(found)
