"""Where jobs write what they publish, checkpoint or stream into.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir``, never into a machine-local folder, so that any
executor can read what another wrote and lost executors lose nothing.  Only
when a local session names no such folder (a laptop or a test) does this module
create one, and then it also registers it as the session's checkpoint folder.
A cluster session without the setting is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a new folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="cartera-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/cartera/{purpose}-{uuid.uuid4().hex}"
