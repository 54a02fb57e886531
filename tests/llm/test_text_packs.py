"""Tests for partitioning texts for near-duplicate search."""

from millrace.llm.near_duplicates import partition_texts
from millrace.session import overridden
from tests.support import assert_rows


def test_texts_are_shuffled_once_when_ids_cannot_be_broadcast(spark, frame, capsys):
    docs = frame("doc_id bigint, text string", (1, "a"), (1, "a"), (2, "b"), (3, None))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partitioned = partition_texts(docs, frame("doc_id bigint", 1, 3), packs=11)
        partitioned.explain()
        assert_rows(partitioned.drop("pack"), [(1, "a"), (3, None)])
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert len(shuffles) == 2 and all("REPARTITION_BY_NUM" in line for line in shuffles)
