"""Small versions of all input tables, covering edge cases and skewed keys.

All data is synthetic, including the sites, people, chat turns, card numbers and corrupt files.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NO_BREAK, EMOJI = chr(0xA0), chr(0x1F642)
WORDS = [
    "apple",
    "Brot",
    "café",
    "дом",
    "雨",
    "x1",
    "42",
    "{context}",
    "a_b",
    "it's",
    EMOJI,
    "$1",
    "\\n",
    "STRASSE",
]
TEAMS = (
    ["shared-services"] * 4
    + ["sales"] * 3
    + ["Sales", "", "o'neil ${x}", "1:sales", None]
)
INT = pa.int32()
LONG = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
VECTOR = pa.list_(pa.float32())
PAGES_TYPE = pa.list_(pa.struct({"page_number": LONG, "text": TEXT}))
PASSAGE_FIELDS = {"pdf_name": TEXT, "dept": TEXT, "content": TEXT, "embedding": VECTOR}

START_PAGE = """<!DOCTYPE html><A HREF = 'a.pdf'>x</A><a href=sub/b.PDF><a title="1>2" href="/empty.pdf#p">
<!-- <a href="hidden.pdf"> --><script>let s = '<a href="script.pdf">'</script ><style>/*<a href=s.pdf>*/</style>
<a data-href="no.pdf"><abbr href="no.pdf"><a href=""><a href="  "><a href><img alt='<a href="alt.pdf">'>
<a href="next?x=1&amp;y=2&copy=3"><a href="caf&eacute;&#46;pdf"><a href="&#32;deep/../deep/./1&#x20;">
<a href="&amp;lt;"><a href="first" href="second"><a\nclass=x\nhref=/bare/><a href="mailto:a@one.test">
<a href="//OTHER.test/a.pdf"><a href="HTTP://docs.ONE.test:8080/x"><a href="../../../gone.pdf"><a href="?">
<a href="#top"><a href="a.pdf?v=2"><a href="html.pdf"><a href="error.pdf"><a href="silent.pdf"><a href="bad.pdf">
<a href="http:///nohost"><a href="https://u:p@one.test/login"><a href="x//y/.."><a href="two words.pdf">
<a href="never closed"""


def write(folder: Path) -> Path:
    """Write each table as a Parquet file in `folder` and return the folder."""
    for builder in (_web, _files, _passages, _questions, _reviews, _replies, _others):
        for name, (columns, rows) in builder(random.Random(builder.__name__)).items():
            table = pa.Table.from_pylist(
                [dict(zip(columns, row, strict=True)) for row in rows],
                pa.schema(columns),
            )
            pq.write_table(table, folder / f"{name}.parquet", row_group_size=40)
    return folder


def _make_timestamp(hours: int) -> datetime:
    return datetime(2022, 3, 13) + timedelta(hours=hours)


def _random_prose(rng, num_words: int) -> str:
    separators = [" "] * 12 + [
        ". ",
        "!\n",
        "\n\n",
        "\r\n",
        "\t",
        NO_BREAK,
        f"?{NO_BREAK} ",
    ]
    return "".join(rng.choice(WORDS) + rng.choice(separators) for _ in range(num_words))


def _random_text(rng) -> str | None:
    return rng.choice(
        [
            None,
            "",
            f" {NO_BREAK}",
            "...",
            "apple Brot",
            "apple Brot",
            *(_random_prose(rng, n) for n in (2, 6, 9, 50)),
        ]
    )


def _vector(rng) -> list | None:
    if rng.random() < 0.3:
        return [0.5, -1.25] * 32
    edge_cases = [
        None,
        [],
        [1.0] * 63,
        [0.0] * 64,
        *([x] + [1.0] * 63 for x in (None, float("nan"), float("-inf"))),
        [1.0, -2.5] * 32,
    ]
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.25
        else [rng.gauss(0, 1) * 300 for _ in range(64)]
    )


def _make_page_texts(rng) -> list[list[str]]:
    boilerplate_page = (
        f"Intro ... 3\r\n PAGE 2 of 9{NO_BREAK}\npage  2\nend.. 4\nkept\nPage 7"
    )
    long_pages = [
        "x" * 1200,
        "y" * 500,
        "z " * 250,
        _random_prose(rng, 700),
        "word " * 1300 + "end. Next.",
    ]
    return [
        [],
        [""],
        [" \n", NO_BREAK],
        long_pages,
        [boilerplate_page, "", "page 1"],
        [EMOJI * 600],
        [_random_prose(rng, 90)],
    ]


def _encode_document(pages: list[str], header: str = "") -> bytes:
    return ("%DOC\n" + header + "".join("\f" + page for page in pages)).encode()


def _web(rng):
    site = "https://www.one.test/dir"
    pdf = "Application/PDF; x"
    html = "Text/HTML"
    rows = [
        (f"{site}/start", 9, True, 200, html, START_PAGE.encode() + b"\xff"),
        (f"{site}/start", 1, False, 200, html, b'<a href="old.pdf">'),
        (f"{site}/was-start", 1, True, 200, html, b'<a href="old.pdf">'),
        (
            f"{site}/was-start",
            2,
            False,
            200,
            html,
            b'<a href="\xc3(.pdf"><a href=nowhere>',
        ),
        (
            "https://one.test",
            1,
            True,
            203,
            html,
            f'<a href="{site}/deep/1"><a href=rel><a href="{site}/a.pdf">'.encode(),
        ),
        ("https://down.test/", 1, True, None, None, None),
        ("https://null.test/", 1, True, 200, html, None),
        ("https://error.test/", 1, True, 500, html, b'<a href="no.pdf">'),
        *(
            (
                f"{site}/deep/{i}",
                1,
                False,
                200,
                html,
                f"<a href={i + 1}><a href=../start><a href=../{i}.pdf>".encode(),
            )
            for i in (1, 2, 3)
        ),
        (f"{site}/a.pdf", 5, False, 200, pdf, _encode_document(["short"])),
        (f"{site}/2.pdf", 1, False, 200, pdf, _encode_document(["was long. " * 200])),
        (
            f"{site}/sub/b.PDF",
            1,
            False,
            200,
            pdf,
            _encode_document(_make_page_texts(rng)[3], "Title: B\n"),
        ),
        (
            "https://OTHER.test/a.pdf",
            1,
            False,
            200,
            pdf,
            _encode_document(["", "other"]),
        ),
        ("https://www.one.test/empty.pdf", 1, False, 200, pdf, None),
        (f"{site}/café.pdf", 1, False, 200, pdf, _encode_document([])),
        (f"{site}/two words.pdf", 1, False, 200, pdf, _encode_document(["two"])),
        (f"{site}/html.pdf", 1, False, 200, None, _encode_document(["untyped"])),
        (
            f"{site}/error.pdf",
            1,
            False,
            200,
            pdf,
            _encode_document(["before the error"]),
        ),
        (f"{site}/error.pdf", 2, False, 404, pdf, _encode_document(["error"])),
        (f"{site}/silent.pdf", 1, False, None, pdf, _encode_document(["silent"])),
        (f"{site}/bad.pdf", 1, False, 200, pdf, b"%DOC\n\f\xff"),
    ]
    rows += [rows[0]] * 10 + [
        (
            f"{site}/a.pdf",
            4,
            False,
            200,
            pdf,
            _encode_document(["late and older " * 90, "gone"]),
        ),
        (f"{site}/2.pdf", 2, False, 200, pdf, _encode_document([" "])),
    ]
    columns = {
        "url": TEXT,
        "fetched_at": TIME,
        "is_start": pa.bool_(),
        "status": INT,
        "content_type": TEXT,
        "body": pa.binary(),
    }
    return {
        "web_responses": (
            columns,
            [(url, _make_timestamp(hours), *rest) for url, hours, *rest in rows],
        )
    }


def _files(rng):
    texts = _make_page_texts(rng)
    numbered_pages = [
        [{"page_number": 9 - i, "text": text} for i, text in enumerate(pages)]
        for pages in texts
    ]
    header = "Subtitle: no\nAuthor: É \r\nTitle: First\nTitle: Second"
    contents = {
        f"doc {i}.v1.pdf": _encode_document(pages, header * (i % 2))
        for i, pages in enumerate(texts)
    }
    for i, pages in enumerate(numbered_pages):
        record = {
            "filename": f"j{i}",
            "title": "é\n",
            "num_pages": 1,
            "pages": pages,
            "extra": {"pages": 1},
        }
        contents[f"j{i}.json"] = json.dumps(
            record, indent=2, ensure_ascii=bool(i % 2)
        ).encode()
    contents |= {
        "a/b=1/deep.pdf": _encode_document(["deep"]),
        "a/100% [x]+#?.pdf": _encode_document(["signs"]),
        "folder.pdf/no-extension": _encode_document(["Title: not a header"]),
        "UPPER.PDF": _encode_document(["upper"]),
        "packed.gz": _encode_document(["not compressed"]),
        "empty.pdf": b"",
        "empty.json": b"",
        "html.pdf": b"<html>",
        "crlf.pdf": b"%DOC\r\n\fx",
        "invalid.pdf": b"%DOC\n\f\xed\xa0\x80",
        "a/deep.json": b'{"filename": "deep"}',
        "sparse.json": b'{"filename": null, "pages": [null, {}, {"text": null}, {"text": "fourth"}]}',
        "title.json": b'{"title": 7, "pages": [{"text": "only the title is wrong"}]}',
    }
    malformed = [
        '{"pages": [',
        "[{}]",
        "null",
        '"x"',
        " ",
        "{} {}",
        "{}]",
        "{},{}",
        "{'a': 1}",
        '{"filename": 1}',
    ]
    malformed += [
        '{"num_pages": "1"}',
        '{"num_pages": 1.0}',
        '{"pages": {}}',
        '{"pages": [1]}',
        '{"pages": [{"text": 1}]}',
    ]
    contents |= {
        f"malformed{i}.json": text.encode() for i, text in enumerate(malformed)
    }
    contents["bytes.json"] = b'{"filename": "\xff"}'

    raw_files = [
        (path, _make_timestamp(i), len(content), content)
        for i, (path, content) in enumerate(contents.items())
    ]
    raw_files.append(
        ("a/late.pdf", datetime(2001, 1, 1), 10, _encode_document(["late"]))
    )
    parsed_docs = [
        (f"p/{i}.pdf", "same", "", None, len(pages), pages)
        for i, pages in enumerate(numbered_pages * 2)
    ]
    parsed_docs += [
        ("none", None, None, None, None, None),
        ("É", None, None, None, 9, [None, {"text": None}, {"text": "apple"}]),
    ]
    return {
        "raw_files": (
            {
                "path": TEXT,
                "modification_time": TIME,
                "length": LONG,
                "content": pa.binary(),
            },
            raw_files,
        ),
        "parsed_docs": (
            {
                "doc_path": TEXT,
                "filename": TEXT,
                "title": TEXT,
                "author": TEXT,
                "num_pages": LONG,
                "pages": PAGES_TYPE,
            },
            parsed_docs,
        ),
    }


def _passages(rng):
    def random_passage():
        return (
            rng.choice([None, "a.pdf", "a.pdf", "A.pdf", "é.pdf"]),
            rng.choice(TEAMS),
            _random_text(rng),
            _vector(rng),
        )

    passages = [(key, *random_passage()) for key in [*range(-3, 240, 2), (1 << 53) + 1]]
    passages.append((500, "long.pdf", "sales", "token " * 501, [1.0] * 64))
    changes = []
    for version in rng.sample(range(1, 1000), 90):
        key, change_type = rng.choice(
            [7, rng.randrange(60), rng.randrange(200, 300)]
        ), rng.choice(["insert", "update", "delete", "?"])
        changes.append(
            (
                key,
                version,
                _make_timestamp(version),
                change_type,
                *([None] * 4 if change_type == "delete" else random_passage()),
            )
        )
    for key, name, team, content, vector in passages[40:80]:
        rotated_vector = vector and vector[1:] + vector[:1]
        updates = [
            (name, team, content, vector),
            (team, name, content, vector),
            (name, team, content or "", rotated_vector or []),
        ]
        changes.append((key, 1000, _make_timestamp(0), "update", *updates[key % 3]))
    change_columns = {
        "id": LONG,
        "commit_version": LONG,
        "commit_time": TIME,
        "change_type": TEXT,
        **PASSAGE_FIELDS,
    }
    return {
        "passages": ({"id": LONG, **PASSAGE_FIELDS}, passages),
        "passage_changes": (change_columns, changes + changes[:30]),
    }


def _questions(rng):
    many_ids = [str(key) for key in range(150)]
    exclusions = [
        None,
        [],
        [None, "x", "-3", "+1", " 3", "5\n", "9" * 30],
        ["0" * 30 + "1", "003", "003"],
        many_ids,
    ]
    questions = [
        (key, _random_text(rng), _vector(rng), rng.choice(exclusions))
        for key in range(30)
    ]
    users = [None, "", "a.b@c.example", "A@b.example", "nobody", f"{EMOJI}é", ".x"]
    question_log = [
        (
            key,
            _make_timestamp(-key),
            rng.choice(users),
            rng.choice([*TEAMS, "unknown"]),
            _random_text(rng),
            _vector(rng),
        )
        for key in range(-5, 55)
    ]
    judgments = [
        (
            rng.choice([3, rng.randrange(60), rng.randrange(60)]),
            rng.randrange(120),
            rng.choice([0, 1, 1, None]),
        )
        for _ in range(900)
    ]
    question_fields = {"question": TEXT, "embedding": VECTOR}
    return {
        "questions": (
            {"query_id": LONG, **question_fields, "exclude_ids": pa.list_(TEXT)},
            questions,
        ),
        "question_log": (
            {
                "question_id": LONG,
                "asked_at": TIME,
                "user_email": TEXT,
                "dept": TEXT,
                **question_fields,
            },
            question_log,
        ),
        "judgments": (
            {"question_id": LONG, "passage_id": LONG, "relevant": INT},
            judgments,
        ),
    }


def _reviews(rng):
    names = [
        "Oat Tea",
        "Oat Tea Biscuits",
        "OAT TEA",
        "Crème (No. 5)+",
        "Tea",
        'Say "Hi"\\',
        "Tea",
    ]
    products = list(
        zip(
            [5, 2, 3, 4, 7, 6, 1],
            names,
            ["dairy", "snacks", "beverages", None, "frozen", "bakery", "pantry"],
        )
    )
    phrases = [
        *names,
        "GREAT",
        "great_",
        "love",
        "chocolate",
        "late",
        "stale!",
        "éstale",
        "Tealate",
        "refund",
        "sickly",
        "\n",
    ]
    phrases += [
        "a.b+c@mail.example.",
        "x@y",
        "555-010-0100",
        "1555-010-0100",
        "0000111122223333",
        "00001111222233334",
    ]
    phrases += [
        "ORD-12",
        "ord-3",
        "[MASKED]",
        '{"followup": "Y"}',
        "\n\nText:\n",
        "555-010-0100@mail.example",
    ]
    reviews = []
    for review_id in rng.sample(range(-10, 900), 150):
        text = rng.choice(
            [
                None,
                "",
                "long " * 401,
                *(" ".join(rng.choices(phrases, k=n)) for n in range(1, 14)),
            ]
        )
        review_date = rng.choice(
            [None, date(2022, 1, 31), date(2022, 2, 1), date(2021, 12, 31)]
        )
        reviews.append(
            (
                review_id,
                review_date,
                rng.choice([1, 1, 1, 2, 3, 4, 99, None]),
                text,
                rng.choice([None, "POSITIVE", "NEGATIVE", "bad"]),
            )
        )
    customers = [
        (1, "Guest", None, None),
        (2, " {lastname} ", "O'Neil", 0),
        (3, None, "", 199),
        (4, "", "É", -1),
        (5, "Quiet", "One", 1),
    ]
    return {
        "products": (
            {"product_id": LONG, "product_name": TEXT, "category": TEXT},
            products,
        ),
        "reviews": (
            {
                "review_id": LONG,
                "review_date": pa.date32(),
                "customer_id": LONG,
                "review": TEXT,
                "hand_label": TEXT,
            },
            reviews + reviews[:9] + [min(reviews, key=lambda review: review[0])] * 80,
        ),
        "review_customers": (
            {
                "customer_id": LONG,
                "firstname": TEXT,
                "lastname": TEXT,
                "order_count": INT,
            },
            customers,
        ),
    }


def _replies(rng):
    review = {
        "review_date": "2022-02-28",
        "review_id": 1 << 40,
        "customer_id": 100,
        "review": 'a ] "b" }',
    }
    customer = {"customer_id": 10, "firstname": "", "lastname": "É", "order_count": 199}
    annotation = {
        "product_name": "Tea {",
        "entity_sentiment": "NEUTRAL",
        "followup": "N",
        "followup_reason": "",
    }
    edge_case_values = [
        None,
        True,
        0,
        -1,
        200,
        5.0,
        1e3,
        1 << 31,
        1 << 63,
        "7",
        "Y",
        [1],
        {},
        "2022-02-30",
        "2022-2-3",
        "2023-01-01",
        "2022-01-01 ",
    ]
    malformed_replies = [
        None,
        "",
        "no",
        "[",
        "{",
        "[1,]",
        "[NaN]",
        "{'a': 1}",
        "[see] [1]",
        "{see} {}",
        "[]",
        "{}",
        "[null, 1, [], {}]",
    ]
    scalar_replies = [
        None,
        "",
        "YES.",
        f'{NO_BREAK}"no"! ',
        "t",
        "0",
        "true story",
        "+7",
        "-007.",
        "1 000",
        "1.5",
        "9" * 19,
        "٣",
        '"Not Urgent."',
        "not  urgent",
    ]

    def make_variants(record):
        return [
            record,
            {key.upper(): value for key, value in record.items()},
            *(record | {key: value} for key in record for value in edge_case_values),
        ]

    replies = [
        ("answer", text)
        for text in (
            None,
            NO_BREAK,
            "I LACK THE FACTS TO ANSWER THIS. Sorry",
            "I lack the facts to answer this",
        )
    ]
    replies += [
        (task, text)
        for task in ("yes_no", "number", "label")
        for text in scalar_replies
    ]
    replies += [
        (task, text)
        for task in ("reviews", "customers", "annotation")
        for text in malformed_replies
    ]
    replies += [
        ("reviews", f"Sure:\n```json\n{json.dumps(make_variants(review))}\n``` [done]"),
        ("customers", json.dumps(make_variants(customer))),
    ]
    replies += [
        ("annotation", f"[{json.dumps(variant)}] {{name}}")
        for variant in make_variants(annotation)
    ]
    rows = []
    for request_id, (task, reply) in enumerate(replies):
        endpoint = rng.choice(["small", "large"])
        rows += [
            (request_id, attempt, _make_timestamp(0), endpoint, task, status, text)
            for attempt, status, text in (
                (2, 200, reply),
                (3, None, "late"),
                (1, 200, "1"),
                (2, 200, reply),
            )
        ]
    columns = {
        "request_id": LONG,
        "attempt": INT,
        "called_at": TIME,
        "endpoint": TEXT,
        "task": TEXT,
        "status": INT,
        "reply": TEXT,
    }
    return {"model_replies": (columns, rows)}


def _others(rng):
    texts = [
        *(_random_text(rng) for _ in range(25)),
        *_make_page_texts(rng)[3],
        "one " * 49 + "end. more",
        "Short. " + "on " * 60,
    ]
    turns = [
        (
            rng.choice([1, 1, rng.randrange(30)]),
            rng.choice([None, *range(60)]),
            rng.choice([None, "user", "user", "User", "assistant"]),
            _random_text(rng),
        )
        for _ in range(300)
    ]
    turns += [
        *turns[:20],
        (99, 0, "user", "word " * 251),
        (98, 0, "user", "word " * 250),
        (97, 0, "system", "alone"),
    ]
    events = [
        (
            rng.randrange(20),
            rng.choice([None, _make_timestamp(1), _make_timestamp(2)]),
            rng.choice([None, 1, 1, rng.randrange(40)]),
        )
        for _ in range(90)
    ]
    return {
        "documents": (
            {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT},
            [(i - 4, text, None, "made up") for i, text in enumerate(texts)],
        ),
        "benchmark": (
            {"item_id": LONG, "text": TEXT},
            list(
                enumerate(
                    [
                        "apple Brot",
                        "pple B",
                        "absent",
                        "",
                        "apple Brot",
                        texts[-4][900:1100],
                    ]
                )
            ),
        ),
        "conversations": (
            {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT},
            turns,
        ),
        "events": ({"event_id": LONG, "ts": TIME, "user_id": LONG}, events),
    }
