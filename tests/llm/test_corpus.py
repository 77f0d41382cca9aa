import pyarrow as pa

from blocktime.llm.corpus import ARROW_BATCH_BYTES_KEY, SMALL_BATCH_BYTES, read_table

TEXT_BYTES = 100_000


def test_long_texts_use_small_arrow_batches_without_truncation(spark, tmp_path):
    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        f"repeat('a', {TEXT_BYTES}) AS text"
    )
    texts_df.write.parquet(str(tmp_path / "documents.parquet"))

    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    sizes_df = read_table(spark, str(tmp_path), "documents").mapInArrow(
        measure_batch_sizes, "size long"
    )
    sizes = [row.size for row in sizes_df.collect()]
    assert sum(sizes) == 200 * TEXT_BYTES
    assert max(sizes) <= SMALL_BATCH_BYTES + TEXT_BYTES


def test_read_table_preserves_configured_batch_size(spark, configure, small_source):
    configure(ARROW_BATCH_BYTES_KEY, 12345)
    read_table(spark, small_source, "documents")
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "12345"
