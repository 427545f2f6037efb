from fractions import Fraction
from hashlib import md5
from math import ceil

import pytest

from tests.support import create_df, collect_rows
from tillhouse.operators.sampling import stratified_sample


@pytest.mark.parametrize("share", [Fraction(1, 100), Fraction(2, 3)])
def test_stratified_sample_selects_lowest_hashes_per_stratum(spark, share):
    strata = {
        1: range(3000),
        2: range(3000, 3100),
        3: range(3100, 3201),
        4: range(-1, 0),
    }
    df = create_df(
        spark,
        [(key, stratum) for stratum, keys in strata.items() for key in keys],
        id="bigint",
        stratum="int",
    )

    def sample_by_hash(keys):
        sorted_keys = sorted(
            keys, key=lambda key: (md5(f"{key}:7".encode()).hexdigest()[:8], key)
        )
        return sorted_keys[: ceil(share * len(keys))]

    sample_df = stratified_sample(
        df, stratum="stratum", row_id="id", share=share, seed=7
    )
    expected = [
        (key, len(keys)) for keys in strata.values() for key in sample_by_hash(keys)
    ]
    assert sorted(collect_rows(sample_df, "id", "stratum_rows")) == sorted(expected)
