from collections import Counter

import pytest

from gravida.functions.seeded import pad_with_random_digits, random_integer
from tests.support import rows


def test_random_integer_is_uniform_over_range(spark):
    random_df = spark.range(13_000).select(random_integer("id", 1, 18, 30))
    counts = Counter(value for (value,) in random_df.collect())
    assert counts == {age: pytest.approx(1000, rel=0.15) for age in range(18, 31)}


def test_random_integer_depends_on_seed_not_partitioning(spark):
    def generate_values(df, seed):
        return rows(df.select("id", random_integer("id", seed, 0, 1000)))

    ids_df = spark.range(200)
    assert generate_values(ids_df, 1) == generate_values(ids_df.repartition(5), 1)
    assert len(set(generate_values(ids_df, 1)) & set(generate_values(ids_df, 2))) < 5


def test_padding_digits_are_uniform_at_every_position(spark):
    padded_rows = (
        spark.range(10_000, 20_000)
        .select("id", pad_with_random_digits("id", 3, 24))
        .collect()
    )
    assert all(
        len(code) == 24 and code.startswith(str(key)) for key, code in padded_rows
    )
    for position in range(5, 24):
        counts = Counter(code[position] for _, code in padded_rows)
        assert counts == {
            digit: pytest.approx(1000, rel=0.15) for digit in "0123456789"
        }


def test_padding_does_not_truncate_long_keys(spark):
    keys_df = spark.createDataFrame([(1234,), (123456,)], "id long")
    assert rows(keys_df.select(pad_with_random_digits("id", 0, 4))) == [
        ("1234",),
        ("123456",),
    ]
