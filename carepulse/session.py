"""Session settings and the shared work folder.

Jobs that write intermediate or published tables (warehouse builds, merges,
streams, model fits) write under the folder named by ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach.  The setting is
read from the session; only a local session without it gets a private
temporary folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Private folders of local applications started without the setting, by application id.
_LOCAL_FOLDERS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared work folder: the session's checkpoint folder.

    The setting is a core Spark setting that cannot be changed on a running
    session, so a local application without it gets one private temporary
    folder for its lifetime; a cluster application without it is an error.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        return root.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder on shared storage")
    app = spark.conf.get("spark.app.id", "local")
    if app not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="carepulse-")
    return _LOCAL_FOLDERS[app]


def table_folder(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of the tables that ``job`` keeps for the data in ``source``; every run finds it again."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/carepulse/{job}/{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/carepulse/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the work folder and read back.

    This cuts the lineage at a table that every executor can reach, and Spark
    knows its size when it plans the joins that follow.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over ``spark.sql.shuffle.partitions`` tasks, however few files it lies in.

    What a task then holds follows that setting alone: Spark does not merge
    partitions whose number was asked for.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "carepulse") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
