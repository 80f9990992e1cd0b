"""Rule texts that only seem to be predicates are set aside; tables of many files can be streamed."""

import pytest
from pyspark.sql import types as T

from segmint.operators.rules import check_predicates
from segmint.streaming.jobs import file_stream, table_glob

SCHEMA = T.StructType([T.StructField("test_keys", T.IntegerType())])


@pytest.mark.parametrize(("text", "valid"), [
    ("test_keys = 1", True), ("test_keys = 1 -- holdout", True), ("test_keys = 1) OR (test_keys = 2", False),
    ("SELECT true", False), ("test_keys = 1 AND", False), ("test_keys + 1", False),
])
def test_rule_text(spark, text, valid):
    assert (check_predicates(spark, SCHEMA, [text])[text] is None) == valid


@pytest.mark.parametrize("as_folder", [True, False])
def test_stream_reads_single_files_and_folders(spark, scratch, as_folder):
    rows = spark.range(10).repartition(3)
    if as_folder:
        rows.write.parquet(f"{scratch}/table.parquet")
    else:
        rows.toPandas().to_parquet(f"{scratch}/table.parquet")
    schema = spark.read.parquet(table_glob(scratch, "table.parquet")).schema
    stream = file_stream(spark, scratch, "table.parquet", schema).writeStream.format("memory").queryName(f"t{as_folder}")
    stream.trigger(availableNow=True).start().awaitTermination()
    assert spark.table(f"t{as_folder}").count() == 10
