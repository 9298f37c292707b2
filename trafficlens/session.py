"""SparkSession configuration and distribution of this package to executors."""

import io
import os
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from trafficlens.execution import is_local, get_shared_folder

LIBRARY_ARCHIVE = "trafficlens-library.zip"
_ship_lock = threading.Lock()

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, resources and shared folders come from the cluster config."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed.

    If the package is running from an archive, it is assumed to have been shipped at job submission.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).absolute().parent
    if is_local(spark):
        paths = [
            *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
            str(package_dir.parent),
        ]
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, dict.fromkeys(paths))
        )
        return
    with _ship_lock:
        if package_dir.is_dir() and not any(
            name.endswith(LIBRARY_ARCHIVE) for name in sc.listFiles
        ):
            target = (
                get_shared_folder(spark).application_folder("library") / LIBRARY_ARCHIVE
            )
            target.create_file(_zip_package(package_dir))
            sc.addPyFile(target.path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()
