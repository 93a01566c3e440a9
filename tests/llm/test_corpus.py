from reelstitch.llm import corpus
from reelstitch.llm.corpus import MAX_DOC_RANK, prefilter_documents
from tests.llm.corpora import make_documents
from tests.support import assert_same_rows, make_df

ROWS = [(1, "one"), (2, "two"), (2, "two"), (3, None), (None, "last")]


def ranks(spark, *values):
    return make_df(spark, "doc_rank long", [(value,) for value in values])


def test_prefilter_keeps_each_matching_row_once(spark):
    ranks_df = ranks(spark, 2, 2, 3, 99, MAX_DOC_RANK)
    assert_same_rows(
        prefilter_documents(make_documents(spark, ROWS), ranks_df), ROWS[1:]
    )


def test_prefilter_keeps_all_documents_when_ids_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 1)
    assert_same_rows(
        prefilter_documents(make_documents(spark, ROWS), ranks(spark, 2, 3)), ROWS
    )
