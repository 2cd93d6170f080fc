"""Merged spellings, withdrawn posts and replayed lines."""

import pytest

from tests.conftest import assert_same_rows
from topicflow.plans import spelling
from topicflow.sources import feeds as fd


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_trends_with_merged_spellings(spark, root):
    assert_same_rows(spelling.trends_with_merged_spellings(spark, root), root, spelling.DAILY_TOP5_MERGED_SPELLINGS_SQL)


def test_misspellings_lead_to_the_word_at_the_end(spark):
    totals = {"trending": 5000, "trendinq": 400, "trandinq": 3, "trendin": 20, "trend": 900, "trenb": 91, "abcd": 1000, "abce": 1, "other": 1}
    links = spelling.misspellings(spark.createDataFrame(list(totals.items()), "topic STRING, total BIGINT"))
    assert {r.topic: r.word for r in links.collect()} == {"trendinq": "trending", "trandinq": "trending", "trendin": "trending"}
