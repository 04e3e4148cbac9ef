"""Deliveries that come one after another give the duplicates of one run over all of them."""

import pytest
from pyspark.sql import functions as F

from transitlens.llm import exact_dedup

FIRST = [(5, "same text"), (9, "other"), (4, None), (8, "alone"), (None, "nameless")]
SECOND = [(3, "same\t text"), (7, "same text"), (9, "other"), (6, ""), (10, "new"), (10, "new"), (11, "nameless"), (12, "rehto")]
COLUMNS = "doc_id long, text string"


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_a_later_delivery_is_looked_up_in_the_earlier_ones(spark, scratch, digest):
    """The second digest collides for different texts, which only their bytes tell apart."""
    first, second = spark.createDataFrame(FIRST, COLUMNS), spark.createDataFrame(SECOND, COLUMNS)
    kept = exact_dedup.Deliveries(spark, scratch, digest)
    assert rows(kept.add(first, "monday")) == rows(exact_dedup.exact_duplicates(first, digest))

    # A new object knows the first delivery from the folder alone.
    kept = exact_dedup.Deliveries(spark, scratch, digest)
    later = kept.add(second, "tuesday")
    both = exact_dedup.exact_duplicates(first.union(second), digest)
    assert rows(kept.duplicates()) == rows(both)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in later.collect()} == {
        (3, 3, 3), (7, 3, 3), (9, 9, 2), (6, 4, 2), (10, 10, 2), (11, 11, 2), (12, 12, 1)}
    assert later.count() == len(SECOND)

    # The same delivery again, as after a failure, counts once.
    assert rows(kept.add(second, "tuesday")) == rows(later)


def test_an_empty_delivery_changes_nothing(spark, scratch):
    nothing, first = spark.createDataFrame([], COLUMNS), spark.createDataFrame(FIRST, COLUMNS)
    kept = exact_dedup.Deliveries(spark, scratch)
    assert kept.add(nothing, "none").count() == 0
    assert rows(kept.add(first, "some")) == rows(exact_dedup.exact_duplicates(first))
    assert kept.add(nothing, "none again").count() == 0
