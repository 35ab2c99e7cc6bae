"""Seed CSV parsing on small hand-made files."""

import pytest

from tickwise.sources import seeds

# Made-up seed content for the test.
GOOD = '''id,run_id,stage,status,records_processed,error_message,started_at,completed_at
a1,r1,extract,failed,0,"line one, with comma
line ""two""",2026-03-01T00:00:00.000000Z,
a2,r1,load,success,5,"",2026-03-01T00:00:01.500000Z,2026-03-01T00:00:02.000000Z
a3,r2,extract,running,, padded ,2026-03-01T01:00:00.000000Z,
'''

BAD = '''id,run_id,stage,status,records_processed,error_message,started_at,completed_at
b1,r1,extract,success,not-a-number,,2026-03-01T00:00:00.000000Z,
'''


def _write(tmp_path, text):
    p = tmp_path / "seed.csv"
    p.write_text(text)
    return str(p)


def test_run_seed_keeps_text_and_nulls(spark, tmp_path):
    rows = {r.id: r for r in seeds.read_run_seed(spark, _write(tmp_path, GOOD)).collect()}
    assert rows["a1"].error_message == 'line one, with comma\nline "two"'
    assert rows["a1"].completed_at is None
    assert rows["a2"].error_message == ""
    assert rows["a3"].error_message == " padded "
    assert rows["a3"].records_processed is None


def test_malformed_record_fails_the_load(spark, tmp_path):
    with pytest.raises(Exception):
        seeds.read_run_seed(spark, _write(tmp_path, BAD)).collect()
