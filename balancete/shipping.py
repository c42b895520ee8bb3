"""Make this package importable in the executors' Python workers, regardless of how the application was started."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from balancete.sources import files
from balancete.sources.scratch import scratch_location

_shipped_applications: set[str] = set()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors via the shared scratch directory, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_applications:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        archive_path = f"{scratch_location(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(files.to_qualified_uri(spark, archive_path))
        _shipped_applications.add(sc.applicationId)
