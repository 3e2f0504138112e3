"""Every catalog query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from featurekiln.plans import catalog
from featurekiln.plans.oracles import reference_sql, reference_sql_names
from featurekiln.streaming import catalog as streaming_catalog
from tests.rowcompare import diff_rows, duckdb_over


def _query(name):
    return getattr(catalog, name, None) or getattr(streaming_catalog, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    got = [tuple(r) for r in _query(name)(spark, tables).collect()]
    expected = duckdb_over(tables).execute(reference_sql(name)).fetchall()
    assert diff_rows(got, expected) == []


def test_columns_follow_declared_order(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert catalog.window_rates(spark, tables).columns == [
        "property_id", "ctr", "fav_rate", "inquiry_rate", "popularity_score"
    ]
    assert catalog.build_daily_features(spark, tables).dtypes[:3] == [
        ("event_date", "date"), ("feature_timestamp", "timestamp"), ("property_id", "string")
    ]
