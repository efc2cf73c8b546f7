"""Where jobs keep the files they write.

Checkpoints, warehouse tables, zones, models and stream state belong in the
shared folder the cluster names in ``spark.checkpoint.dir``. The setting is read
from the session. Only when it is unset (a local run) is a fresh local folder
taken; it becomes the SparkContext's checkpoint folder for the rest of the run.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"
_TABLES = ("financials", "ratios", "bankruptcies", "profiles", "field_mappings", "trial_configs")
_local_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder (a new local folder only when none is set)."""
    sc = spark.sparkContext
    path = spark.conf.get(_CONF, None)
    if not path:
        path = _local_dirs.get(sc.applicationId)
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"{_CONF} must name a folder that all executors share")
        path = tempfile.mkdtemp(prefix="riskwell-")
        _local_dirs[sc.applicationId] = path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def input_version(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = _TABLES) -> str:
    """A tag of the tables' files: their paths, sizes and modification times in whatever store holds them."""
    parts = [tables_dir.rstrip("/")]
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{parts[0]}/{name}.parquet")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True) if fs.exists(path) else None
        found = []
        while files is not None and files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        parts += [name, *sorted(found)]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def dataset_dir(spark: SparkSession, purpose: str, tables_dir: str) -> str:
    """A stable folder for what a job derives from one version of the input tables."""
    return _join(shared_dir(spark), purpose, input_version(spark, tables_dir))


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run of a job."""
    return _join(shared_dir(spark), purpose, uuid.uuid4().hex[:12])


def _join(root: str, *parts: str) -> str:
    return root.rstrip("/") + "/" + "/".join(parts)
