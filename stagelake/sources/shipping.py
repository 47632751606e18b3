"""Make this library importable in tasks without installing it on the executors."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from stagelake.sources.scratch import scratch_path
from stagelake.sources.storage import Folder

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _lock:
        # If the library runs from a zip file, it was already distributed when the job was submitted.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, scratch_path(spark, "code"))
        zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        folder.write_bytes(zip_name, buffer.getvalue())
        sc.addPyFile(folder.path(zip_name))
        _shipped_app_ids.add(sc.applicationId)
