"""Make this package importable in Python workers, whether or not it is installed there."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from gameshelf.scratch import output_folder
from gameshelf.sources.folders import write_file

_PACKAGE_DIR = Path(__file__).parent
_shipped_apps: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the source files to all current and future executors, once per application."""
    context = spark.sparkContext
    with _ship_lock:
        if context.applicationId not in _shipped_apps:
            path = f"{output_folder(spark)}/{_PACKAGE_DIR.name}.zip"
            write_file(spark, path, _zipped_sources())
            context.addPyFile(path)
            _shipped_apps.add(context.applicationId)


def _zipped_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
