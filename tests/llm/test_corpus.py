from orderlake.llm.corpus import enable_small_arrow_batches, small_arrow_batches
from orderlake.session import override_conf

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_small_arrow_batches_are_scoped_to_context_or_session(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    with small_arrow_batches(spark):
        enable_small_arrow_batches(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    enable_small_arrow_batches(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "2m"


def test_preserves_explicitly_configured_batch_size(spark):
    with override_conf(spark, {MAX_BATCH_BYTES_KEY: "9m"}):
        enable_small_arrow_batches(spark)
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "9m"
