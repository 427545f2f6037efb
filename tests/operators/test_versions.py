import pytest

from tests.support import create_df
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.operators.versions import Scd2Config, validate_single_current_version


def test_rejects_keys_with_zero_or_multiple_current_versions(spark):
    rows = [(1, True), (1, False), (2, False), (3, True), (3, True)]
    with pytest.raises(ConstraintViolation) as exc_info:
        validate_single_current_version(
            create_df(spark, rows, id="bigint", is_current="boolean"),
            Scd2Config("id", "key", ()),
        )
    assert exc_info.value.failures == {"one current version per id": 2}
