"""JDBC option building (no database is started in tests)."""

from tickwise.sources import jdbc


def test_partitioned_read_options():
    opts = jdbc.read_options("jdbc:postgresql://h/db", "marts.mart_pipeline_monitoring", "total_runs", 0, 1000, 4)
    assert opts["partitionColumn"] == "total_runs" and opts["numPartitions"] == "4"
    assert opts["lowerBound"] == "0" and opts["upperBound"] == "1000"


def test_write_batches_of_one_hundred():
    assert jdbc.write_options("jdbc:postgresql://h/db", "raw.crypto_prices_raw")["batchsize"] == "100"
