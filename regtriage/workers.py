"""Make this package importable by the Python workers of a Spark application.

Functions that run Python on executors (Arrow UDFs, ``mapInPandas``) refer to
this package's code.  The package is zipped once per application and shipped
with ``addPyFile``, as ``spark-submit --py-files`` would; where it is already
installed on the workers this is harmless.
"""

from __future__ import annotations

import importlib
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: str = "regtriage") -> None:
    """Add ``package`` (its .py files) to the Python path of the application's workers."""
    sc = spark.sparkContext
    key = (sc.applicationId, package)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(importlib.import_module(package).__file__))
    parent = os.path.dirname(root)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{package}-pyfiles-"), f"{package}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, dirnames, filenames in os.walk(root):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
