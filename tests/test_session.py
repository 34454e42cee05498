import pytest

from gravida.session import map_concurrently, shuffle_width, unless_set


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "tests")
    results = map_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("owner")), range(20)
    )
    assert results == [(n, "tests") for n in range(20)]


def test_map_concurrently_completes_remaining_actions_after_failure(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: completed.append(1 / n), range(20))
    assert len(completed) == 19


def test_shuffle_partition_count_prefers_aqe_initial_partition_num(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    assert shuffle_width(session) == 5
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "900")
    assert shuffle_width(session) == 900


def test_temporary_config_lasts_until_last_context_exits_and_preserves_existing_values(
    spark,
):
    session = spark.newSession()
    session.conf.set("own", "kept")
    first_context, second_context = (
        unless_set(session, {"own": "lent", "other": "lent"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert (session.conf.get("own"), session.conf.get("other")) == ("kept", "lent")
    assert (session.conf.get("own"), session.conf.get("other", None)) == ("kept", None)
