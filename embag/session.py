"""Session helpers: building a session, shipping this package to Python workers,
choosing job output folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PKG_DIR = os.path.dirname(os.path.abspath(__file__))

_BUILDING = threading.Lock()

# Largest table (in estimated bytes) this package broadcasts on its own accord.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def build_session(master: str = "local[*]", app_name: str = "embag", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect: AQE on, UTC, Arrow on, UI off,
    unreferenced checkpoints cleaned."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Checkpoint files of DataFrames that are no longer referenced are deleted.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``embag`` importable in Python workers by adding it as a zip once per context."""
    sc = spark.sparkContext
    if getattr(sc, "_embag_shipped", False):
        return
    zip_dir = tempfile.mkdtemp(prefix="embag-pyfiles-")
    zip_path = os.path.join(zip_dir, "embag.zip")
    root = os.path.dirname(_PKG_DIR)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(_PKG_DIR):
            if "__pycache__" in dirpath:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(zip_path)
    sc._embag_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage. Only a local-mode session
    without the setting gets a fresh folder of its own, which is then also installed as
    the context's checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="embag-checkpoints-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Install ``spark.checkpoint.dir`` as the context checkpoint directory if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def job_dir(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for a job's outputs under the shared checkpoint root.

    With ``key`` the folder is stable, so reruns on the same input overwrite the same
    files; without it every call gets a new folder.
    """
    tag = key if key is not None else uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/embag-jobs/{job}/{tag}"


def built_once(spark: SparkSession, folder: str, build) -> str:
    """Call ``build()`` to write ``folder`` at most once per Spark application.

    Jobs that share an intermediate (a dataset bundle for the same settings, say) build
    it the first time and then read what was written. The record lives in the context,
    so a new application always rebuilds from its current inputs.
    """
    sc = spark.sparkContext
    with _BUILDING:
        if not hasattr(sc, "_embag_built"):
            sc._embag_built = {}
        # Threads that need the same folder wait for the one that builds it.
        own = sc._embag_built.setdefault(folder, {"lock": threading.RLock(), "done": False})
    with own["lock"]:
        if not own["done"]:
            build()
            own["done"] = True
    return folder


def stable_key(*parts: str) -> str:
    """A short stable key for output folders derived from input locations."""
    import hashlib

    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of executors, unlike a cached copy.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int | None, row_bytes: int,
                       limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Hint a broadcast only when a proven row bound times the row width fits ``limit``.

    ``max_rows`` is a bound that holds by construction (for example a vocabulary cap).
    Without a bound, or above the limit, the join is left to the planner and AQE,
    which broadcast at run time only when the measured size is small.
    """
    if max_rows is not None and max_rows * row_bytes <= limit:
        return F.broadcast(df)
    return df
