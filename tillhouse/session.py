"""Session configuration helpers and a local SparkSession factory. On a cluster, supply your own session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_lock = Lock()
# The session and the values to restore for each active `session_settings` context, oldest first.
_active_overrides: dict[object, tuple[SparkSession, dict[str, str | None]]] = {}


def _restore_settings(token: object) -> None:
    """Restore a context's previous settings, or defer to a newer context that overrides the same key."""
    newer_overrides = list(_active_overrides.values())[
        list(_active_overrides).index(token) + 1 :
    ]
    spark, previous_values = _active_overrides.pop(token)
    for key, value in previous_values.items():
        newer_snapshots = [
            snapshot
            for session, snapshot in newer_overrides
            if session is spark and key in snapshot
        ]
        if newer_snapshots:
            newer_snapshots[0][key] = value
        elif value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Contexts opened by concurrent jobs may exit in any order."""
    token = object()
    with _lock:
        _active_overrides[token] = spark, {
            key: spark.conf.get(key, None) for key in settings
        }
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
        except BaseException:
            _restore_settings(token)
            raise
    try:
        yield
    finally:
        with _lock:
            _restore_settings(token)


def resolve_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults, overridden by any values set on the session."""
    return {key: spark.conf.get(key, None) or value for key, value in defaults.items()}


def create_local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Create a local SparkSession with `cores` threads and a driver heap of size `memory`."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tillhouse")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        # Allow a file of only a few megabytes to be split across all cores.
        .config("spark.sql.files.openCostInBytes", "256k")
        # Recording the Python call site of every column costs more than planning the query.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A single query roughly fills the default codegen cache, and queries share most generated classes.
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
