"""SparkSession builders with the configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Write loaded and rejected lines to their partitions without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Capturing the call site of every column operation costs more than the operation itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many small queries, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def cluster_session(app_name: str = "paylens") -> SparkSession:
    """Return a session using the master, resources and shared directory from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def create_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Start Spark in local mode, with one shuffle partition per core and one retry per task."""
    return (
        SparkSession.builder.appName("paylens")
        .master(f"local[{cores},2]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
