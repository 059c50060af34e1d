"""Test that ``explode_copies`` emits one row per copy, for any number of copies."""

from pyspark.sql import functions as F

from returnscope.llm.documents import COPIES_PER_BATCH, explode_copies
from tests.comparison import assert_same_rows


def test_copies_are_numbered_across_batches(spark):
    counts = [1, 2, COPIES_PER_BATCH, COPIES_PER_BATCH + 1, 2 * COPIES_PER_BATCH + 5]
    copies = explode_copies(
        spark.range(1).select(F.explode(F.lit(counts)).alias("n_rows"))
    )
    result = copies.groupBy("n_rows").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    )
    assert_same_rows(result, [(count,) * 4 for count in counts])
