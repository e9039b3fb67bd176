from pyspark.sql.functions import length

from tests.llm.corpus import sort_rows, documents
from tests.support import LARGE_INPUT_CONF, settings
from tillworks.llm.crowds import find_skewed_ids, salt_skewed_rows

SKEWED_ROWS = [(None, "a")] * 5 + [(None, "b"), (None, None), (None, "")]
UNSKEWED_ROWS = [(0, "a"), (1, "a"), (1, "a"), (2, "a" * 50)]


def salted(docs):
    return salt_skewed_rows(docs, find_skewed_ids(docs, limit=2))


def test_only_skewed_ids_are_salted_and_salts_are_unique(spark):
    docs = documents(spark, SKEWED_ROWS + UNSKEWED_ROWS)
    rows = salted(docs).collect()
    assert sort_rows([row for row, _ in rows]) == sort_rows(docs)
    assert all((salt is None) == (row.doc_id is not None) for row, salt in rows)
    assert len({salt for _, salt in rows} - {None}) == len(SKEWED_ROWS)
    with settings(spark, LARGE_INPUT_CONF):
        assert sort_rows(
            salted(documents(spark, UNSKEWED_ROWS + SKEWED_ROWS[::-1]).repartition(5))
        ) == sort_rows(rows)


def test_single_large_row_is_not_flagged_as_skew(spark):
    docs = documents(spark, UNSKEWED_ROWS)
    assert find_skewed_ids(docs, 2, length("text")).isEmpty()
    assert find_skewed_ids(docs, 1, length("text")).count() == 1
