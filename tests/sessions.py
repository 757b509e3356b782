"""Local SparkSession and configuration overrides for the test suite."""

from pathlib import Path

from pyspark.sql import SparkSession

from payloom.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING

# Force large-table query plans on small inputs: disable broadcasts and lower the hot key threshold.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_SETTING: "-1",
    HOT_KEY_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Disable ANSI mode so invalid casts do not raise, and use a time zone with daylight saving time.
LENIENT_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}

# Thousands of tiny jobs run faster without the optimising JIT compiler and with a larger code cache.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def local_session(base_dir: Path) -> SparkSession:
    """Get or create a local session tuned for small tables, storing its files under `base_dir`."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.leafNodeDefaultParallelism", "3")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.buffer.pageSize", "2m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .getOrCreate()
    )
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return spark
