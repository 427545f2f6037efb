from tests.support import get_physical_plan, collect_rows
from tillhouse.operators.numbering import assign_surrogate_keys, assign_row_numbers


def test_row_numbers_are_consecutive_across_partitions(spark, no_broadcasts):
    ids_df = spark.range(0, 1000, 1, 5).selectExpr("id * 7919 % 1009 AS id")
    row_numbers = dict(
        collect_rows(assign_row_numbers(ids_df, "number", order_by=["id"], after=-3))
    )
    assert [row_numbers[key] for key in sorted(row_numbers)] == list(range(-2, 998))


def test_surrogate_keys_are_new_unique_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        assign_surrogate_keys(
            spark.range(0, 9000, 1, num_partitions), "key", identity=["id"], after=50
        )
        for num_partitions in (1, 7)
    )
    keys = dict(collect_rows(single_partition_df))
    assert keys == dict(collect_rows(multi_partition_df))
    assert len(set(keys.values())) == 9000
    assert min(keys.values()) > 50
    assert "SinglePartition" not in get_physical_plan(multi_partition_df)
