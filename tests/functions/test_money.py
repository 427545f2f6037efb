from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql.functions import col

from tests.support import create_df, money, collect_rows
from tillhouse.functions.money import growth_pct, mean_amount


def test_mean_rounds_half_up_without_double_rounding(spark):
    randint = Random(1).randint
    just_below_half_cent = (money("100.00"), 20_001)
    cases = [
        just_below_half_cent,
        (money("0.01"), 2),
        (money("-0.01"), 2),
        (money("99999999999999999999.99"), 7),
    ]
    cases += [(Decimal(randint(-999, 999)) / 100, randint(1, 12)) for _ in range(300)]
    df = create_df(spark, cases, amount="decimal(22,2)", parts="bigint")

    for amount, count, mean in collect_rows(
        df, "amount", "parts", mean_amount(col("amount"), col("parts"))
    ):
        assert mean == (amount / count).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_growth_pct_handles_null_zero_negative_and_tiny_baselines(spark):
    cases = {
        ("12.00", "9.00"): "33.3",
        ("19.99", "20.00"): "-0.1",
        ("5.00", "-5.00"): "-200.0",
        ("10000000000000000000.01", "0.01"): "100000000000000000000000.0",
        ("5.00", "0.00"): None,
        ("5.00", None): None,
    }
    df = create_df(
        spark,
        [tuple(map(money, pair)) for pair in cases],
        now="decimal(22,2)",
        before="decimal(22,2)",
    )
    assert collect_rows(df, growth_pct(col("now"), col("before"))) == [
        (money(pct),) for pct in cases.values()
    ]
