"""Local SparkSession setup for tests."""

from reelmill.session import build_session


def create_local_session(checkpoint_dir):
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny stages, so startup time matters more than peak throughput.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose jobs whose timestamps depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
