"""Session setup: time zone and shipping the package to Python workers."""

from __future__ import annotations

import io
import os
import tempfile
import time
import uuid
import zipfile
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from transitlens.sources.storage import ensure_checkpoint_dir, shared_dir


def configure(spark: SparkSession) -> None:
    """Instants are handled in UTC; the model's local-time logic takes explicit zones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _package_zip() -> bytes:
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("transitlens", os.path.relpath(full, pkg)))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make ``transitlens`` importable in Python workers (``mapInArrow`` decoders).

    On a cluster, prefer ``--py-files`` or an installed wheel.  Otherwise this
    writes the package as a zip into the shared ``spark.checkpoint.dir`` (via
    Hadoop's FileSystem) and adds it with ``addPyFile``, once per SparkContext.
    """
    sc = spark.sparkContext
    if getattr(sc, "_transitlens_shipped", False):
        return
    target = f"{shared_dir(spark)}/transitlens-pyfiles/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}/transitlens.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    try:
        out.write(bytearray(_package_zip()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._transitlens_shipped = True


def prepare(spark: SparkSession) -> None:
    """Set what every job relies on: UTC, a shared checkpoint folder, the package on the workers."""
    configure(spark)
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="transitlens-"))
    ensure_checkpoint_dir(spark)
    ship_package(spark)


def job(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A function of ``(spark, tables_dir, ...)`` that prepares its session first."""

    @wraps(run)
    def prepared(spark: SparkSession, *args, **kwargs) -> DataFrame:
        prepare(spark)
        return run(spark, *args, **kwargs)

    return prepared
