"""Test the size threshold for broadcast joins."""

from tests.llm.corpus import get_physical_plan
from wardmill.llm.joins import MAX_BROADCAST_BYTES, broadcast_if_small


def test_uses_shuffle_join_above_broadcast_threshold(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for n_rows, expect_broadcast in ((4, True), (5, False)):
        right_df = broadcast_if_small(session.range(n_rows), MAX_BROADCAST_BYTES // 4)
        assert (
            "Broadcast"
            in get_physical_plan(session.range(9).join(right_df, "id"), capsys)
        ) == expect_broadcast
