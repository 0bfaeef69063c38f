"""Every job with a reference SQL query must return the same bag of rows as DuckDB, on the smallest
scale and on the small tables with nulls, repeated rows and repeated keys."""

import inspect
import os

import pytest

from eventide.plans import ( boards, clicks, joins, load
                            )
from tests.conftest import data_root
from tests.oracle import assert_same, duck_connect


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    base = os.path.join(data_root(), request.param)
    return base, duck_connect(base)


def test_reported_profile_with_hot_players_salted(spark, scale):
    base, con = scale
    df = joins.report_reported_profile(spark, base, hot_rows=3)
    assert_same(df, con, joins.REPORT_REPORTED_PROFILE_SQL)


@pytest.mark.parametrize("busy", [1, 3, 12])
def test_related_products_with_busy_users_by_class(spark, scale, busy):
    base, con = scale
    assert_same(clicks.related_products(spark, base, busy=busy), con, clicks.RELATED_PRODUCTS_SQL)
