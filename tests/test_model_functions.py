"""Tests for the model functions. All prompts, replies and tokens are synthetic."""

import json
import sys
import threading
from dataclasses import dataclass
from datetime import date

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from passagework.functions import ai
from passagework.functions.batched import batched_udf
from passagework.functions.calls import as_messages, complete
from passagework.functions.embeddings import embed
from passagework.functions.prompts import PromptTemplate
from passagework.functions.text import TOKEN, WHITE_SPACE
from passagework.functions.token_arrays import Tokenizer
from passagework.models.base import ChatModel, Embedder
from passagework.models.http import HttpChatModel, HttpEmbedder
from passagework.models.lexical import HashingEmbedder
from passagework.models.settings import from_json, to_json
from passagework.operators.prompting import compare_endpoints
from passagework.sources.tables import from_rows
from tests import brute_force
from tests.support import FixedModel, SpyEmbedder, fake_session, read_recorded_calls

TOKENIZER = Tokenizer()
SAMPLES = [
    None,
    "",
    "These is stale! A refund, please: 555-010-0100 or me@mail.example.",
    "The Tea was great {text}",
]
# Arguments that follow the text column in each function call, as (SQL, Python) pairs.
CALLS = {
    "ai_gen": ("", ()),
    "ai_fix_grammar": ("", ()),
    "ai_translate": (", 'fr'", ("fr",)),
    "ai_summarize": (", 4", (4,)),
    "ai_classify": (", array('Tea', 'Refund')", (["Tea", "Refund"],)),
    "ai_analyze_sentiment": ("", ()),
    "ai_extract": (", array('email', 'card')", (["email", "card"],)),
    "ai_mask": (", array('phone')", (["phone"],)),
    "ai_predicate": (", 'About tea?'", ("About tea?",)),
}


def table(spark, texts):
    return from_rows(spark, [(text,) for text in texts], "text string").coalesce(1)


@dataclass(frozen=True)
class WrongDimensionEmbedder(Embedder):
    dimension: int = 3

    def open(self):
        return lambda texts: np.zeros((len(texts), 2))


@dataclass(frozen=True)
class BarrierModel(ChatModel):
    """Stub chat model that blocks until `concurrency` requests are in flight."""

    concurrency: int = 4
    attempts: int = 1

    def open(self):
        barrier = threading.Barrier(self.concurrency, timeout=20)

        def handle_request(request):
            barrier.wait()
            return request.prompt

        return handle_request


@dataclass(frozen=True, kw_only=True)
class EchoChatService(HttpChatModel):
    def open_session(self, connections, retries):
        def handle_request(request):
            echoed = json.dumps(
                [
                    request.url,
                    request.headers["Authorization"].split()[0],
                    json.loads(request.body),
                ]
            )
            return (
                200,
                "application/json",
                json.dumps(
                    {
                        "choices": [
                            {"message": {"content": echoed}, "finish_reason": "length"}
                        ]
                    }
                ).encode(),
            )

        return fake_session(handle_request)


@dataclass(frozen=True, kw_only=True)
class ShufflingEmbeddingService(HttpEmbedder):
    def open_session(self, connections, retries):
        def handle_request(request):
            items = [
                {"index": i, "embedding": [len(text)]}
                for i, text in enumerate(json.loads(request.body)["input"])
            ]
            return 200, "application/json", json.dumps({"data": items[::-1]}).encode()

        return fake_session(handle_request)


def test_invalid_replies_return_null(spark):
    text = col("text")
    model = FixedModel("Perhaps.")
    columns = (
        ai.ai_classify(text, ["a"], model),
        ai.ai_predicate(text, "?", model),
        ai.ai_extract(text, ["a"], model),
    )
    assert table(spark, ["x"]).select(
        *columns, ai.ai_classify(text, ["no", "PERHAPS"], model)
    ).first() == (None, None, None, "PERHAPS")


@pytest.mark.parametrize(
    ("reply", "returns", "expected"),
    [
        ("True.", "boolean", True),
        ('"42"', "int", 42),
        ("3000000000", "int", None),
        (".5", "double", 0.5),
        ("2022-03-04.", "date", date(2022, 3, 4)),
        (" As is. ", "string", " As is. "),
        ('```json\n[1, 2.5, "3"]\n```', "array<double>", [1.0, 2.5, None]),
        (
            'Here: {"a": true, "b c": [1]} Done.',
            "a boolean, `b c` array<int>",
            (True, [1]),
        ),
    ],
)
def test_typed_replies(spark, reply, returns, expected):
    assert (
        ai.ai_query_typed(
            table(spark, ["x"]), "value", col("text"), FixedModel(reply), returns
        )
        .first()
        .value
        == expected
    )


def test_concurrent_requests_preserve_order(spark):
    prompts = list("abcdefgh")
    assert [
        row[0]
        for row in table(spark, prompts)
        .select(ai.ai_query(col("text"), BarrierModel()))
        .collect()
    ] == prompts


@pytest.mark.parametrize(
    ("count", "requests"), [(0, []), (1, [1]), (150, [150]), (301, [1, 150, 150])]
)
def test_embed_limits_batch_size_and_initializes_once(spark, tmp_path, count, requests):
    texts = [text for i in range(count) for text in (f"Text {i}", None)]
    vectors = (
        table(spark, [*texts, None])
        .select(embed(col("text"), SpyEmbedder(str(tmp_path))))
        .collect()
    )
    assert [row[0] for row in vectors] == [
        text and brute_force.embed(text, 32) for text in [*texts, None]
    ]
    assert (
        sorted(len(request["texts"]) for request in read_recorded_calls(tmp_path))
        == requests
    )
    assert len({request["setup"] for request in read_recorded_calls(tmp_path)}) <= 1


def test_wrong_result_shape_fails_job(spark):
    with pytest.raises(Exception, match="must return 3 finite numbers"):
        table(spark, ["x"]).select(
            embed(col("text"), WrongDimensionEmbedder())
        ).collect()
    with pytest.raises(Exception, match="Got 0 results for 1 rows"):
        table(spark, ["x"]).select(
            batched_udf(lambda: lambda texts: [], "int")("text")
        ).collect()


def test_similarity_on_columns(spark):
    scores_df = table(spark, ["Red apple", "...", None]).select(
        ai.ai_similarity(lit("apple red"), col("text"), HashingEmbedder())
    )
    assert [row[0] for row in scores_df.collect()] == [pytest.approx(1), 0, None]


@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs"]) | st.sampled_from("ab _\0"),
            max_size=30,
        ),
        max_size=8,
    )
)
def test_array_tokenizer_matches_regex(texts):
    tokens = TOKENIZER.lower_case_tokens(texts)
    expected = [
        (row, token)
        for row, text in enumerate(texts)
        for token in TOKEN.findall(text.lower())
    ]
    assert [
        (row, tokens.distinct[index])
        for row, index in zip(tokens.row, tokens.which, strict=True)
    ] == expected
    assert TOKENIZER.counts(texts).tolist() == [
        len(TOKEN.findall(text)) for text in texts
    ]


def test_white_space_matches_unicode_property():
    assert WHITE_SPACE == "".join(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(sys.maxunicode))))
    )


def test_templates_insert_values_verbatim(spark):
    template = PromptTemplate("{{it's}} ${{x}} \\n {text}/{text}")
    value = "{text} $1 \\ '"
    rendered = (
        table(spark, [value, None])
        .select(template.fill(), expr(template.sql()))
        .collect()
    )
    assert rendered == [(template.text.format(text=value),) * 2, (None, None)]
    for malformed in ("{}", "{a.b}", "{a:5}", "{"):
        with pytest.raises(ValueError):
            PromptTemplate(malformed)


def test_http_clients_use_openai_compatible_protocol(spark):
    pytest.importorskip("requests")
    # Any environment variable set on the workers can serve as a dummy API token.
    chat = EchoChatService(base_url="https://models.example/v1/", token_variable="PATH")
    embedder = ShufflingEmbeddingService(
        base_url="https://models.example/v1", endpoint="e", dimension=1
    )
    columns = complete(as_messages(col("text")), chat, "large", temperature=0.0), embed(
        col("text"), embedder
    )
    first, second = table(spark, ["a", "bcd"]).select(*columns).collect()
    body = {
        "model": "large",
        "messages": [{"role": "user", "content": "a"}],
        "temperature": 0.0,
    }
    assert json.loads(first[0].reply) == [
        "https://models.example/v1/chat/completions",
        "Bearer",
        body,
    ]
    assert (first[0].finish_reason, first[1], second[1]) == ("length", [1.0], [3.0])
    assert (
        HttpEmbedder.open_session(embedder, 1, 2)
        .get_adapter(embedder.base_url)
        .max_retries.total
        == 2
    )
