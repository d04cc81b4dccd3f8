"""Makes this package importable in the Python workers of any cluster."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


#: Rows that Spark hands to a Python worker at once; its own default suits short rows.
BATCH_ROWS = "arrow.maxRecordsPerBatch"
SPARK_DEFAULT, LONG_TEXTS = "10000", "1000"


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's source once per application through Spark's own file service.

    Also lowers the session's batch size for long texts, unless it was set to something else.
    """
    if spark.conf.get(f"spark.sql.execution.{BATCH_ROWS}", SPARK_DEFAULT) == SPARK_DEFAULT:
        spark.conf.set(f"spark.sql.execution.{BATCH_ROWS}", LONG_TEXTS)
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(__file__).resolve().parent.parent
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{root.name}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(root.rglob("*.py")):
            out.write(path, path.relative_to(root.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
