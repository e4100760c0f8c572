"""A file that lacks a declared column fails the read, wherever it stands in the folder and whenever it arrives."""

import os

import pytest
from pyspark.errors import PySparkException

from rfmkit.sources.ledger import LEDGER_COLUMNS, LEDGER_SCHEMA, SchemaMismatch, load_ledger, read_ledger
from rfmkit.streaming.ledger_streams import read_stream


@pytest.fixture()
def folder(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "ledger")
    load_ledger(spark, small_dir).limit(20).coalesce(1).write.parquet(path)
    return path


def test_every_file_is_checked(spark, folder):
    ledger = read_ledger(spark, folder)
    assert ledger.count() == 20 and ledger.columns == LEDGER_COLUMNS
    ledger.drop("unit_price").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="unit_price"):
        read_ledger(spark, folder)
    with pytest.raises(SchemaMismatch, match="unit_price"):
        read_stream(spark, folder, LEDGER_SCHEMA)


@pytest.mark.parametrize("column", ["invoice_ts", "ingested_at"])
def test_missing_times_fail_when_they_are_read(spark, folder, column):
    read_ledger(spark, folder).drop(column).write.mode("append").parquet(folder)
    with pytest.raises((PySparkException, SchemaMismatch), match=column):
        read_ledger(spark, folder).select(column).collect()


@pytest.mark.parametrize("column", ["description", "quantity", "ingested_at"])
def test_a_file_that_arrives_while_a_stream_runs_is_checked(spark, folder, scratch_dir, column):
    ledger = read_ledger(spark, folder)
    stream = read_stream(spark, folder, LEDGER_SCHEMA)
    ledger.drop(column).write.mode("append").parquet(folder)
    writer = stream.writeStream.option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True)
    with pytest.raises(PySparkException, match=f"missing column {column}"):
        writer.start(f"{scratch_dir}/out", format="parquet").awaitTermination()
