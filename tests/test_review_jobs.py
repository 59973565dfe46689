"""Tests for the review jobs. All reviews and customers are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from passagework.plans import reviews, sample_data
from passagework.sources.datasets import SCHEMAS
from passagework.sources.scratch import materialize
from passagework.sources.tables import from_rows
from tests.support import FixedModel


@pytest.fixture
def written(spark):
    rows = [
        (1, 1, "Stale tea"),
        (2, 1, "Great"),
        (3, 1, None),
        (4, 9, "Awful, from a stranger"),
    ]
    return from_rows(
        spark,
        [(key, None, customer, text, None) for key, customer, text in rows],
        SCHEMAS["reviews"],
    )


def test_annotate_ignores_surrounding_text_and_nulls_only_invalid_fields(written):
    reply = 'Sure!\n```json\n{"product_name": ["Tea"], "entity_sentiment": "NEGATIVE", "followup": "Y"}\n```'
    assert reviews.annotate(written.limit(1), FixedModel(reply)).first()[-4:] == (
        None,
        "NEGATIVE",
        "Y",
        None,
    )


def test_models_are_isolated_between_concurrent_jobs(written):
    def get_annotated_product(name):
        return (
            reviews.annotate(
                written.limit(1), FixedModel(f'{{"product_name": "{name}"}}')
            )
            .first()
            .product_name
        )

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(get_annotated_product, "abcd")) == list("abcd")


@pytest.mark.parametrize(
    ("kind", "comment"),
    [
        (sample_data.REVIEWS, "Raw Review Data"),
        (sample_data.CUSTOMERS, "Raw customers"),
    ],
)
def test_sample_tables_are_replaced_and_commented(spark, schema, kind, comment):
    for reply in ("[{}, {}]", "[{}]"):
        df = sample_data.store_samples(
            from_rows(spark, [(1, reply)], "request_id int, reply string"), kind, schema
        )
    assert (
        df.count() == 1
        and spark.catalog.getTable(f"{schema}.{kind.table}").description == comment
    )
