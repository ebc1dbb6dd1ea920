"""Create and configure Spark sessions, and distribute this package to the executors."""

import io
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from tallyword.sources import storage
from tallyword.sources.workspace import new_folder

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_to = WeakSet()
_ship_lock = Lock()

# Maps (session, setting name) to the original value, followed by the active overrides in the order they were applied.
_active_overrides = {}
_settings_lock = Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session for command-line runs and tests. The library itself works with any session."""
    builder = SparkSession.builder.appName("tallyword")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a `with` block. Contexts in different threads may exit in any order."""
    token = object()
    try:
        with _settings_lock:
            for name, value in settings.items():
                _active_overrides.setdefault(
                    (spark, name), {None: spark.conf.get(name, None)}
                )[token] = value
                spark.conf.set(name, value)
        yield
    finally:
        with _settings_lock:
            for name in settings:
                if token in (overrides := _active_overrides.get((spark, name), {})):
                    del overrides[token]
                    if (value := next(reversed(overrides.values()))) is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)
                    if len(overrides) == 1:
                        del _active_overrides[spark, name]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """A block whose actions hand Python workers a few megabytes at a time.

    By default they get up to 10,000 rows, which for files, texts and vectors is tens of megabytes in several copies.
    """
    prefix = "spark.sql.execution.arrow"
    return temporary_settings(
        spark,
        {f"{prefix}.maxRecordsPerBatch": 2_048, f"{prefix}.maxBytesPerBatch": 4 << 20},
    )


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application, so that they need not have it installed."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_to:
            return
        archive_path = f"{new_folder(spark, 'code')}/tallyword-modules.zip"
        storage.write_new_file(spark, archive_path, _zip_package())
        context.addPyFile(storage.to_uri(spark, archive_path))
        _shipped_to.add(context)


def _zip_package() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
