"""Session settings and the shared checkpoint folder.

``build_session`` is a convenience for scripts and tests; jobs accept any
session. Iterative jobs (page chains, brand learning, category trees) cut their
lineage with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import sys
import tempfile

from pyspark.sql import SparkSession

# Settings that suit these jobs: adaptive execution for join choice, skew and
# partition coalescing; UTC for the hour buckets; small Arrow batches because
# page bodies run to about 100 KB each.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "shelfspark",
                  conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext.

    Uses ``spark.checkpoint.dir`` from the session. Only a local-mode session
    without that setting gets a fresh temporary folder; a cluster must name a
    shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="shelfspark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def kept_folder(spark: SparkSession, name: str) -> str:
    """A folder that outlasts the session, below the one that ``spark.checkpoint.dir`` names."""
    own = checkpoint_dir(spark)
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or own).rstrip('/')}/{name}"


def ship_code() -> None:
    """Lets Python workers run this package's helpers without installing it.

    Functions of this package are pickled by value, so executors need no copy of
    the source tree.
    """
    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass
