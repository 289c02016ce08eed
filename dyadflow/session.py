"""Where jobs keep durable intermediate data.

Jobs cut long lineages with reliable checkpoints and keep resumable state in
the shared folder the cluster names in ``spark.checkpoint.dir``.  On a local
session without that setting a private temporary folder is used instead; on
a cluster the setting is required, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext as well."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="dyadflow-checkpoints-")
        spark.conf.set(_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared folder (not created)."""
    return os.path.join(shared_dir(spark), "dyadflow", *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared folder for one run's output."""
    return work_path(spark, name, uuid.uuid4().hex)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read
    it back, cutting the lineage.

    Several branches of a job then read the small stored table instead of
    recomputing it (Catalyst does not share subplans), a lost executor costs
    no recomputation, and the optimizer sees the table's real size.  This
    computes ``df`` once, where an eager ``checkpoint()`` computes it a
    second time to write the checkpoint files."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, work: Callable, items: Iterable, at_once: int = 8) -> list:
    """``[work(item) for item in items]`` with up to ``at_once`` calls at a time, for
    independent Spark jobs that are each too small to fill the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        # Each call gets its own copy of the session's job properties.
        calls = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
        return [c.result() for c in calls]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files``
    would: zip it once per application and add it with ``addPyFile``.

    Jobs that run Python code on executors (archive parsing, explanations)
    call this first, so they also work where the package is only on the
    driver's path."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="dyadflow-pyfiles-")
    archive = os.path.join(folder, "dyadflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.join("dyadflow", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


# Largest side a job broadcasts on its own initiative (rows).  Dimension
# tables here (country codes, days of the calendar, rule lists) are far
# below it; anything larger is left to the adaptive planner, which
# broadcasts only what it measured small at run time.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking it has at most
    ``max_rows`` rows; otherwise return it unchanged for a shuffled join.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the answer is no."""
    from pyspark.sql import functions as F
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
