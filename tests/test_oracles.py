"""Every query with a plain-SQL statement of its result is compared, row for row
(as a multiset), with DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from helpers import duck, rows_of, same_bag, sql_rows
from loglens.plans import ( search,
                           text, topics)
from loglens.streaming import archive, funnel
from loglens.streaming import jobs as streams

STREAMS = {
    "dedupe_replayed_records": (streams.dedupe_replayed_records,
                                streams.DEDUPE_REPLAYED_RECORDS_SQL),
    "stream_batch_word_count": (streams.stream_batch_word_count,
                                streams.STREAM_BATCH_WORD_COUNT_SQL),
    "stream_running_word_count": (streams.stream_running_word_count,
                                  streams.STREAM_RUNNING_WORD_COUNT_SQL),
    "stream_ad_click_blacklist": (streams.stream_ad_click_blacklist,
                                  topics.STREAM_AD_CLICK_BLACKLIST_SQL),
    "stream_sliding_search_count": (streams.stream_sliding_search_count,
                                    streams.STREAM_SLIDING_SEARCH_COUNT_SQL),
    "stream_hot_keywords": (streams.stream_hot_keywords, streams.STREAM_HOT_KEYWORDS_SQL),
    "live_hot_keywords": (streams.live_hot_keywords, streams.STREAM_HOT_KEYWORDS_SQL),
    "stream_hot_products": (streams.stream_hot_products, streams.STREAM_HOT_PRODUCTS_SQL),
    "archive_bus_messages": (archive.archive_bus_messages, archive.ARCHIVE_LEDGER_SQL),
    "searches_without_click": (funnel.searches_without_click, funnel.SEARCHES_WITHOUT_CLICK_SQL),
}


def _check(spark, data_dir, job, sql):
    got = rows_of(job(spark, data_dir))
    expected = sql_rows(duck(data_dir), sql)
    assert len(got) == len(expected)
    assert same_bag(got, expected)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_query_matches_sql(spark, sf001, name):
    _check(spark, sf001, *STREAMS[name])


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, *STREAMS[name])
