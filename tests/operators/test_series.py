from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import create_df, collect_rows
from tillhouse.operators.series import expand_range


def test_large_range_is_fully_expanded_across_partitions(spark):
    last = 5 * 2**20
    expanded_df = expand_range(
        create_df(spark, [(1, last)], first="bigint", last="bigint"),
        "n",
        col("first"),
        col("last"),
    )
    partition_stats = collect_rows(
        expanded_df.groupBy(spark_partition_id()).agg(F.count("*"), F.sum("n"))
    )
    assert len(partition_stats) > 1
    assert sum(count for _, count, _ in partition_stats) == last
    assert sum(subtotal for _, _, subtotal in partition_stats) == last * (last + 1) // 2
