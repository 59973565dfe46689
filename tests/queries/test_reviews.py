"""Test the review queries that have no SQL equivalent against plain Python reference implementations."""

import re
from collections import Counter, defaultdict
from functools import partial

from passagework.queries import documents, model_functions, reviews, expand_shared_sql
from tests import brute_force
from tests.brute_force import extract_json, json_field
from tests.support import EchoModel, assert_same_rows

WEIGHTS = dict.fromkeys("great tasty fresh perfect love".split(), 1) | dict.fromkeys(
    "stale broken awful late leaking".split(), -1
)


def get_latest_successful_replies(data, task):
    successes = [
        row for row in data.model_replies if row.task == task and row.status == 200
    ]
    return brute_force.latest_per_key(successes, "request_id", "attempt").values()


def expected_sample_rows(data, task, fields, is_in_range):
    for response in get_latest_successful_replies(data, task):
        for pos, record in enumerate(extract_json(response.reply, "[") or []):
            values = [
                json_field(record, name, data_type)
                for name, data_type in fields.items()
            ]
            yield response.request_id, pos, *values, None not in values and is_in_range(
                *values
            )


def test_generate_reviews(spark, data):
    fields = {
        "review_date": "date",
        "review_id": "bigint",
        "customer_id": "bigint",
        "review": "text",
    }
    expected = expected_sample_rows(
        data,
        "reviews",
        fields,
        lambda date, _, customer_id, __: date.year == 2022 and 1 <= customer_id <= 100,
    )
    assert_same_rows(reviews.generate_reviews(spark, data.folder), expected)


def test_generate_customers(spark, data):
    fields = {
        "customer_id": "bigint",
        "firstname": "text",
        "lastname": "text",
        "order_count": "int",
    }
    expected = expected_sample_rows(
        data,
        "customers",
        fields,
        lambda key, _, __, orders: 1 <= key <= 10 and 1 <= orders <= 199,
    )
    assert_same_rows(reviews.generate_customers(spark, data.folder), expected)


def test_parse_annotations(spark, data):
    expected = []
    for response in get_latest_successful_replies(data, "annotation"):
        record = extract_json(response.reply, "{")
        values = [
            json_field(record, name, "text")
            for name in (
                "product_name",
                "entity_sentiment",
                "followup",
                "followup_reason",
            )
        ]
        matches_schema = values[1] in ("POSITIVE", "NEUTRAL", "NEGATIVE") and values[
            2
        ] in ("Y", "N")
        expected.append(
            (
                response.request_id,
                *values,
                (
                    "unparsed"
                    if record is None
                    else "ok" if matches_schema else "off_schema"
                ),
            )
        )
    assert_same_rows(reviews.parse_annotations(spark, data.folder), expected)


def test_generate_from_seeds(spark, data):
    rows = reviews.generate_from_seeds(spark, data.folder).collect()
    products = {p.product_id: p for p in data.products}
    labels = ("POSITIVE", "NEUTRAL", "NEGATIVE")
    expected = [
        (key, label, pos, product.category)
        for key, product in products.items()
        for label in labels
        for pos in range(5)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert len({row.review_id for row in rows} - {None}) == len(rows)
    for row in rows:
        assert row.review_date.year == 2022 and 1 <= row.customer_id <= 100
        assert products[row.product_id].product_name in row.review


def test_generate_and_answer_reviews(spark, data):
    rows = reviews.generate_and_answer_reviews(spark, data.folder).collect()
    customers = {customer.customer_id: customer for customer in data.review_customers}
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, pos) for key in customers for pos in range(10)],
    )
    assert len({row.review_id for row in rows} - {None}) == len(rows)
    sentiment_counts = Counter(row.entity_sentiment for row in rows)
    assert len(sentiment_counts) == 3 and sentiment_counts["NEGATIVE"] > len(rows) / 2
    for row in rows:
        score = sum(WEIGHTS.get(token, 0) for token in brute_force.tokens(row.review))
        assert (
            row.review_date.year == 2022
            and row.product_name.lower() in row.review.lower()
        )
        assert (
            (score < 0)
            == (row.followup == "Y")
            == (row.prompt is not None)
            == (row.response_draft is not None)
        )
        details = (
            customers[row.customer_id].lastname or "",
            row.product_name,
            row.followup_reason,
        )
        assert row.prompt is None or all(detail in row.prompt for detail in details)


def test_annotate_entities(spark, data):
    products = {
        p.product_name.lower(): p
        for p in sorted(data.products, key=lambda p: -p.product_id)
    }
    product_pattern = re.compile(
        "(" + "|".join(map(re.escape, sorted(products, key=len, reverse=True))) + ")"
    )
    expected = []
    for review_id, text in {
        review.review_id: review.review or "" for review in data.reviews
    }.items():
        parts = product_pattern.split(text.lower())
        sentiment_scores = Counter()
        for name, segment in zip(parts[1::2], parts[2::2]):
            sentiment_scores[name] += sum(
                WEIGHTS.get(token, 0) for token in brute_force.tokens(segment)
            )
        for name, score in sentiment_scores.items():
            product = products[name]
            mentions = parts[1::2].count(name)
            labels = (
                ("NEGATIVE", "Y")
                if score < 0
                else ("POSITIVE" if score else "NEUTRAL", "N")
            )
            expected.append(
                (
                    review_id,
                    product.product_id,
                    product.product_name,
                    product.category,
                    mentions,
                    *labels,
                )
            )
    assert_same_rows(reviews.annotate_entities(spark, data.folder), expected)


def test_review_trend_approximate(spark, data):
    counts_sql = """WITH\n{annotated}
        SELECT date_trunc('month', review_date)::DATE, category, count(*), count(DISTINCT customer_id),
            count(DISTINCT customer_id) FILTER (followup = 'Y')
        FROM annotated GROUP BY ALL"""
    expected = {row[:3]: row[3:] for row in data.sql(expand_shared_sql(counts_sql))[1]}
    rows = reviews.review_trend_approximate(spark, data.folder).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    for row in rows:
        assert all(
            abs(approx - exact) <= max(2, 0.05 * exact)
            for approx, exact in zip(row[3:], expected[row[:3]])
        )


def test_ai_mask(spark, data):
    patterns = (
        r"[\w.%+-]+@[a-z\d-]+(\.[a-z\d-]+)+",
        r"(?<!\d)\d{3}-\d{3}-\d{4}(?!\d)",
        r"(?<!\d)\d{16}(?!\d)",
    )
    expected = []
    for review in data.reviews:
        text, total = review.review, None
        for pattern in patterns if text is not None else ():
            text, count = re.subn(
                pattern, "[MASKED]", text, flags=re.ASCII | re.IGNORECASE
            )
            total = (total or 0) + count
        expected.append((review.review_id, text, total))
    assert_same_rows(model_functions.ai_mask(spark, data.folder), expected)


def test_rewrites_preserve_rows_and_nulls(spark, data):
    for query, replaced_pattern in (
        (model_functions.ai_fix_grammar, r"\bThese is\b"),
        (model_functions.ai_translate, r"\bThe\b"),
    ):
        rows = query(spark, data.folder).collect()
        assert_same_rows(
            [row[:2] for row in rows],
            [(review.review_id, review.review) for review in data.reviews],
        )
        assert all(
            (new is None) == (old is None)
            and not re.search(replaced_pattern, new or "")
            for _, old, new in rows
        )


def test_clean_text_with_model_only_drops_lines(spark, data):
    pages = defaultdict(str)
    for doc in data.parsed_docs:
        for page_number, text in enumerate(brute_force.page_texts(doc.pages), 1):
            pages[doc.doc_path, page_number] = text or ""
    rows = documents.clean_text_with_model(spark, data.folder).collect()
    assert_same_rows([row[:2] for row in rows], pages)
    for row in rows:
        remaining_lines = iter(pages[row[:2]].split("\n"))
        assert not row.text or all(
            line in remaining_lines for line in row.text.split("\n")
        )
        assert row.removed_chars == len(pages[row[:2]]) - len(row.text)
    assert any(row.removed_chars for row in rows)


def test_rewrite_replies_align_with_input_rows(spark, sample, monkeypatch):
    monkeypatch.setattr(
        model_functions,
        "_with_call",
        partial(model_functions._with_call, model=EchoModel()),
    )
    for query, instruction in (
        (
            model_functions.ai_fix_grammar,
            "Correct the grammar of the text. Reply with the text only.",
        ),
        (
            model_functions.ai_translate,
            "Translate the text into the language fr. Reply with the translation only.",
        ),
    ):
        rows = query(spark, sample.folder).dropna(subset="review").collect()
        assert rows and all(
            reply == f"[{instruction}\n\nText:\n{review}]" for _, review, reply in rows
        )
