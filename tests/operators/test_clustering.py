import pytest

from tests.support import collect_rows
from tillhouse.operators.clustering import with_cluster


@pytest.mark.parametrize(("points", "blobs"), [(0, 0), (2, 2), (6, 3), (900, 3)])
def test_clustering_recovers_blobs_regardless_of_size_and_partitioning(
    spark, points, blobs
):
    def get_cluster_assignments(num_partitions):
        df = spark.range(0, points, 1, num_partitions)
        df = df.selectExpr(
            "id % 3 AS blob", "id % 3 * 5 + sin(id) AS x", "cos(id) AS y"
        )
        return set(
            collect_rows(
                with_cluster(df, "found", ["x", "y"], clusters=3, seed=1, passes=9),
                "blob",
                "found",
            )
        )

    assignments = get_cluster_assignments(1)
    assert len(assignments) == len({cluster for _, cluster in assignments}) == blobs
    assert get_cluster_assignments(5) == assignments
