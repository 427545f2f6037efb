from itertools import pairwise
from random import Random

from tests.support import create_df, collect_rows
from tillhouse.operators.components import connected_components


def test_finds_components_in_shuffled_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(-20, 40), 60)
    star = list(range(100, 400))
    cycle = [500, 502, 501, 500]
    edges = [
        *pairwise(chain),
        *((star[-1], node) for node in star),
        *pairwise(cycle),
        (600, 600),
        (601, None),
    ]

    actual = collect_rows(
        connected_components(
            create_df(spark, edges + edges[:5], one="bigint", other="bigint")
        )
    )
    expected = {
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    }
    assert sorted(actual) == sorted(expected)
