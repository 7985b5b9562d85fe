"""Distribute this package to the executors."""

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from castline.sources import storage

_PACKAGE = Path(__file__).resolve().parents[1]
_supplied_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was imported from an archive they already have."""
    sc = spark.sparkContext
    if sc in _supplied_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    path = f"{storage.create_scratch_folder(spark, 'code')}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _supplied_contexts.add(sc)
