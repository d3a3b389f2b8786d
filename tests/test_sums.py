import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from linewright.distributed.sums import rounded_sum
from tests.support import table


def compute_rounded_sum(spark, texts):
    return (
        spark.range(1)
        .select(rounded_sum(table(spark, "text string", zip(texts))))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("texts", "wanted"),
    [
        (["0.004999999999999999999"], "0.00"),
        (["1e21", "-999999999999999999995"], "5.00"),
        (["1e30", "5"], None),
        (["1e99999", "5", "-10E+99998"], "5.00"),
        (["0.005", "-1e-99999"], "0.00"),
        (["-0.005", "1e-99999"], "0.00"),
        (["-0.005"], "-0.01"),
        (["+5", ".5", ".5", " 1e3\n", "5.", "n/a", ".", "1e", "５", None], "1011.00"),
        (["1", "-1"], "0.00"),
        (["n/a"], None),
    ],
)
def test_rounded_sum_matches_expected_values(spark, texts, wanted):
    assert compute_rounded_sum(spark, texts) == (wanted and Decimal(wanted))


def test_rounded_sum_is_exact_for_random_numeric_strings(spark):
    rng = random.Random(1)
    texts = [
        f"{rng.randint(-(10**30), 10**30)}e-{rng.randint(15, 60)}" for _ in range(300)
    ]
    texts += [f"{rng.uniform(-1e6, 1e6):.{rng.randint(0, 16)}f}" for _ in range(300)]
    with localcontext(prec=200, rounding=ROUND_HALF_UP):
        assert compute_rounded_sum(spark, texts) == sum(map(Decimal, texts)).quantize(
            Decimal("0.01")
        )
