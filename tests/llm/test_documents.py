import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from signalyard.llm.documents import TEXT_BATCH_SETTINGS, use_small_batches
from tests.support import session_settings


def test_limits_arrow_batch_size_for_long_texts(spark):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    use_small_batches(spark)
    texts = spark.range(300, numPartitions=1).selectExpr(
        "rpad(id, 100000, 'x') AS text"
    )
    assert texts.select(F.max(batch_bytes("text"))).first()[0] < 5 * 2**20


def test_preserves_user_configured_batch_sizes(spark):
    overrides = dict.fromkeys(TEXT_BATCH_SETTINGS, "777")
    with session_settings(spark, overrides):
        use_small_batches(spark)
        assert {name: spark.conf.get(name) for name in overrides} == overrides
