"""Every named query against its SQL statement, run by DuckDB on the same tables."""

import os

import pytest

from adlens.operators import  reports, tags
from adlens.plans import queries as q
from tests.compare import assert_same_rows

ORDERED = {
    "region_volume_preview": (q.region_volume_preview, reports.REGION_VOLUME_PREVIEW_SQL),
    "top_keyword_tags": (q.top_keyword_tags, tags.TOP_KEYWORD_TAGS_SQL),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_results(spark, odd, name):
    fn, sql = ORDERED[name]
    assert assert_same_rows(fn(spark, odd), odd, sql, ordered=True) > 0
