"""Table comparison and broker bookkeeping."""
from edgelens.plans import batch


def test_streamed_vs_archived(spark, sf):
    diff = batch.table_diff(spark, sf)
    rows = diff.collect()
    assert len(rows) == len(set(tuple(r) for r in rows))
    eq = batch.table_equals(spark, sf).first()["equal"]
    assert eq == (len(rows) == 0)
