"""Session-level helpers: where jobs put intermediate and output tables.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only a session that runs on this machine alone may do without: it gets a
private folder. On a cluster a missing setting is an error, since no other
machine would see such a folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only when unset."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc._jsc.sc().conf().get(CHECKPOINT_CONF, "")
    if not path and not re.match(r"local(\[|$)", sc.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
    if not path:
        path = tempfile.mkdtemp(prefix="drawmart-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/drawmart/{name}-{uuid.uuid4().hex[:12]}"
