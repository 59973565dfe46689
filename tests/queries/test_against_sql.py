"""Check that every query with reference SQL returns the same result as DuckDB."""

import pytest

from passagework.queries import load_expected_sql
from passagework.queries.catalog import all_queries
from tests.support import assert_same_rows

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if load_expected_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data, name):
    expected_columns, expected_rows = data.sql(
        load_expected_sql(QUERIES_WITH_SQL[name])
    )
    result_df = QUERIES_WITH_SQL[name](spark, data.folder)
    assert result_df.columns == expected_columns
    map_indices = [
        i for i, (_, dtype) in enumerate(result_df.dtypes) if dtype.startswith("map")
    ]

    def with_sorted_maps(rows):
        return [
            [
                sorted(value.items()) if i in map_indices else value
                for i, value in enumerate(row)
            ]
            for row in rows
        ]

    assert_same_rows(
        with_sorted_maps(result_df.collect()), with_sorted_maps(expected_rows)
    )
