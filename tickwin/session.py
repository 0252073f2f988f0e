"""Spark session setup. Library functions work with any session and never modify its config."""

from pyspark.sql import SparkSession

# Settings that must be in place before Spark starts.
STARTUP_CONFIG = {
    # Avoid opening a UI port per job; use the event log for monitoring.
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only to keys that neither the cluster nor the caller has set.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state on disk rather than on the heap, regardless of the number of symbols.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str) -> SparkSession:
    """Get or create the CLI session. Setting the master is always left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name).config(map=STARTUP_CONFIG).getOrCreate()
    )
    existing_config = spark.conf.getAll
    for key, value in DEFAULT_CONFIG.items():
        if key not in existing_config:
            spark.conf.set(key, value)
    return spark


def derive_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Create a session with the parent's config plus ``overrides``; the parent is unchanged."""
    session = spark.newSession()
    inherited_config = session.conf.getAll
    for key, value in (spark.conf.getAll | overrides).items():
        if inherited_config.get(key) != value:
            session.conf.set(key, value)
    return session
