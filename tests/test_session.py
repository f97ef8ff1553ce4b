from pyspark.sql import SparkSession

from termlake.session import new_session_with_settings


def test_new_session_inherits_modifiable_settings_from_reused_session(spark, settings):
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    assert spark.conf.get("spark.executor.memory") == "3g"
    with settings({"spark.sql.shuffle.partitions": "3", "spark.termlake.note": "kept"}):
        new_session = new_session_with_settings(
            spark, {"spark.sql.files.maxPartitionBytes": 4096}
        )
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.termlake.note",
        "spark.sql.files.maxPartitionBytes",
    )
    assert list(map(new_session.conf.get, config_keys)) == ["3", "kept", "4096"]
