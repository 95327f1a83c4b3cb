"""What the jobs need from the cluster: this library's code on every executor, and a shared
folder to cut long plans."""

from __future__ import annotations

import gc
import os
import shutil
import tempfile

from pyspark.sql import SparkSession

from ..storage import shared_dir

PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_shipped: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Send this library to the session's Python workers, once, and set the checkpoint folder
    if the session names none."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        _shipped.add(context.applicationId)
        shared_dir(spark)
        if os.path.isdir(PACKAGE):
            name = os.path.join(tempfile.mkdtemp(prefix="ledgerflow-code-"), "ledgerflow-code")
            context.addPyFile(shutil.make_archive(name, "zip", os.path.dirname(PACKAGE), os.path.basename(PACKAGE)))
    return spark


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.  It does so when the objects that
    stand for them are collected, which a driver with free memory may put off for long."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
