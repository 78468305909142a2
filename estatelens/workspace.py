"""Where jobs store their outputs and intermediate tables.

Jobs write to a shared folder so that results survive the loss of an
executor and lineage stays short.  The folder is the one the cluster names in
``spark.checkpoint.dir``; ``estatelens.output.dir`` overrides it.  On a
local-mode session with neither set, a fresh temporary folder is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "estatelens.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for this session, failing on a cluster without one."""
    configured = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or estatelens.output.dir) to a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="estatelens-")
        spark.conf.set(OUTPUT_CONF, configured)
    return configured.rstrip("/")


def output_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other's results."""
    run = uuid.uuid4().hex[:12]
    return "/".join((shared_dir(spark), "estatelens", job, run) + parts)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, for the Python UDFs and readers.

    The driver may run from any directory, so executors cannot rely on
    finding the package on their own path.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="estatelens-pyfiles-"), "estatelens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
