"""Tests that long texts reach Python workers in Arrow batches of bounded size."""

import pyarrow as pa

from cellgauge.llm.frames import BATCH_BYTES, limit_arrow_batch_size

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(300, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    batch_sizes = [
        row.size for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) >= 30_000_000 and max(batch_sizes) < 1.1 * BATCH_BYTES


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "1m")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "1m"
