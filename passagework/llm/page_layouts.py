"""Generate synthetic labelled pages from an unlabelled crawl by rendering its text in common page layouts.

Layout sections are marked with semantic tags, descriptive class names, opaque class names or not
at all, so that a model has to learn from structure as well as from names.
"""

import random
from collections.abc import Iterable, Iterator
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from passagework.llm.columns import text_or_empty
from passagework.llm.page_tree import parse
from passagework.operators.partitioning import get_parallelism
from passagework.sources.tables import from_rows

# Maps each page section to its semantic tag and commonly used class names.
_PARTS = {
    "page": ("div", "wrapper container page row site-content has-sidebar layout"),
    "main": ("main", "main content primary column main-content"),
    "article": ("article", "post entry article story content post_has-comments"),
    "heading": ("header", "entry-header post-head title"),
    "body": ("div", "entry-content article-body text prose"),
    "section": ("section", "section chapter part"),
    "byline": ("footer", "byline post-meta author"),
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "menu nav navbar main-menu breadcrumbs"),
    "notice": ("dialog", "cookie-notice consent alert banner notice"),
    "advert": ("aside", "ad advert ad-slot sponsored promo"),
    "sidebar": ("aside", "sidebar side widget-area"),
    "related": ("aside", "related related-posts share social"),
    "form": ("form", "newsletter subscribe search login"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article", "comment comment-body reply item"),
    "footer": ("footer", "footer site-footer legal copyright"),
}
_STYLES = (
    "semantic",
    "semantic",
    "named",
    "named",
    "opaque",
    "opaque",
    "bare",
    "table",
)
_PROSE_WORDS = 3000


def generate_labelled_pages(
    pages: DataFrame, num_pages: int = 1500, html_column: str = "html"
) -> DataFrame:
    """Generate `num_pages` rows of `(html, main_text)` using words from a hash sample of at most that many pages.

    The result is empty if no input page has any markup or text.
    """
    source_pages = pages.select(text_or_empty(html_column).alias("html")).where(
        col("html") != ""
    )
    source_pages = source_pages.withColumn("draw", xxhash64("html"))
    hashes = [
        page_hash
        for (page_hash,) in source_pages.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(num_pages)
        .collect()
    ]
    seeds = [
        (hashes[seed % len(hashes)], seed) for seed in range(num_pages if hashes else 0)
    ]
    seeds = broadcast(from_rows(pages.sparkSession, seeds, "draw bigint, seed int"))

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            generators = [
                _PageGenerator(html.as_py(), seed.as_py())
                for html, seed in zip(batch["html"], batch["seed"])
            ]
            html = [generator.page() for generator in generators]
            yield pa.record_batch(
                {
                    "html": html,
                    "main_text": [
                        "\n".join(generator.main) for generator in generators
                    ],
                }
            )

    sample = (
        source_pages.join(seeds, "draw", "left_semi").distinct().join(seeds, "draw")
    )
    return sample.repartition(get_parallelism(pages), "seed").mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _PageGenerator:
    """Generates one random page and records the text blocks of its article in `main`."""

    def __init__(self, source: str, seed: int):
        self.words = " ".join(node.text for node in parse(source)).split()[
            :_PROSE_WORDS
        ] or ["text"]
        self.random = random.Random(seed)
        self.main = []
        self.written = 0
        self.style = self.random.choice(_STYLES)

    def page(self) -> str:
        top = self.some(
            (0.3, self.notice), (0.6, self.header), (0.7, self.menu), (0.4, self.advert)
        )
        after_article = self.some(
            (0.3, self.related),
            (0.2, self.advert),
            (0.5, self.comments),
            (0.2, self.form),
        )
        bottom = self.some((0.15, self.advert), (0.9, self.footer), (0.2, self.notice))
        if self.style == "table":
            cells = [
                f"<td>{self.article()}</td>",
                f"<td>{self.some((0.7, self.sidebar))}</td>",
            ]
            top, bottom = (
                self.text(2, 25) if self.chance(0.4) else part for part in (top, bottom)
            )
            middle = "".join(self.random.sample(cells, 2))
            return f"<table><tr><td>{top}<tr>{middle}<tr><td>{after_article}<tr><td>{bottom}</table>"
        columns = self.random.sample(
            [
                self.maybe_in("main", self.article() + after_article),
                self.some((0.5, self.sidebar)),
            ],
            2,
        )
        return self.maybe_in(
            "page", top + self.maybe_in("page", "".join(columns)) + bottom
        )

    def article(self) -> str:
        heading = (
            self.content("h1" if self.chance(0.85) else "h2", 1, 12)
            if self.chance(0.9)
            else ""
        )
        if self.is_marked():
            heading = self.maybe_in(
                "heading", heading + self.some((0.3, self.byline)), 0.3
            )
        paragraph_tag = "p" if self.chance(0.85) else "div"
        if self.chance(0.15):
            class_name = self.name("section")
            sections = (
                self.content("h2", 1, 8) + self.passage(paragraph_tag)
                for _ in range(self.random.randint(2, 4))
            )
            body = "".join(
                self.part("section", section, class_name) for section in sections
            )
        elif self.chance(0.3 if self.style == "table" else 0.07):
            body = self.content("span", 30, 400)
        else:
            body = self.passage(paragraph_tag)
        boilerplate = self.some(
            (0.15, self.related),
            (0.1, self.form),
            (0.1 * self.is_marked(), self.comments),
        )
        if self.style == "table" or self.is_marked() and self.chance(0.07):
            return heading + body + boilerplate
        if self.chance(0.1):
            return self.part("main", heading + self.part("article", body + boilerplate))
        return self.part(
            "article", heading + self.maybe_in("body", body, 0.35) + boilerplate
        )

    def passage(self, paragraph_tag: str) -> str:
        blocks = [self.content(paragraph_tag, 1, 150)]
        for _ in range(self.random.choice((0, 1, 2, 3, 5, 8, 12))):
            blocks.append(
                self.some(
                    (0.1, lambda: self.content(self.random.choice(("h2", "h3")), 1, 8)),
                    (
                        0.05,
                        lambda: f"<ul>{self.several(lambda: self.content('li', 1, 25))}</ul>",
                    ),
                    (
                        0.04,
                        lambda: f"<blockquote>{self.content('p', 3, 60)}</blockquote>",
                    ),
                    (
                        0.04,
                        lambda: self.content(
                            self.random.choice(("pre", "blockquote")), 2, 60
                        ),
                    ),
                    (0.02, lambda: f"<table>{self.several(self.table_row)}</table>"),
                    (0.08 * (self.style != "bare"), self.advert),
                    (0.9, lambda: self.content(paragraph_tag, 1, 150)),
                )
            )
        return "".join(blocks)

    def table_row(self) -> str:
        return f"<tr>{self.content('td', 1, 6)}{self.content('td', 1, 12)}</tr>"

    def content(self, tag: str, min_words: int, max_words: int) -> str:
        words = self.draw(min_words, max_words)
        self.main.append(" ".join(words))
        words = [escape(word) for word in words]
        for i in (
            range(0, len(words) - 3, self.random.randint(4, 40))
            if self.chance(0.3)
            else ()
        ):
            words[i], words[i + 1] = f'<a href="/">{words[i]}', f"{words[i + 1]}</a>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def header(self) -> str:
        tag = self.random.choice(("div", "div", "p", "h1"))
        logo = (
            f"<{tag}>{self.link(1, 3) if self.chance(0.6) else self.text(1, 3)}</{tag}>"
        )
        return self.part(
            "header",
            logo + self.some((0.4, lambda: self.prose(3, 15)), (0.5, self.menu)),
        )

    def menu(self) -> str:
        return self.part("menu", self.links(1, 2))

    def byline(self) -> str:
        return self.part("byline", f"{self.link(1, 2)} {self.text(1, 5)}")

    def notice(self) -> str:
        button = self.random.choice(("", "<button>OK</button>", self.link(1, 2)))
        return self.part("notice", self.prose(6, 60) + button)

    def advert(self) -> str:
        return self.part(
            "advert", self.link(2, 15) if self.chance(0.3) else self.prose(2, 50)
        )

    def sidebar(self) -> str:
        def render_widget() -> str:
            inner_html = self.links(1, 8) if self.chance(0.6) else self.prose(8, 90)
            return self.some((0.6, lambda: f"<h3>{self.text(1, 3)}</h3>")) + inner_html

        return self.part("sidebar", self.several(render_widget, 1))

    def related(self) -> str:
        return self.part(
            "related",
            self.some((0.5, lambda: f"<h3>{self.text(1, 3)}</h3>")) + self.links(1, 10),
        )

    def form(self) -> str:
        fields = (
            self.some((0.7, lambda: self.prose(3, 30)))
            + f"<label>{self.text(1, 3)}</label><input><button>"
        )
        return self.maybe_in("form", f"<form>{fields}OK</button></form>")

    def comments(self) -> str:
        class_name = self.name("comment")
        has_author = self.chance(0.8)
        has_author_link = self.chance(0.4)

        def render_comment() -> str:
            author = (
                f"<div>{self.link(1, 2) if has_author_link else self.text(1, 4)}</div>"
                if has_author
                else ""
            )
            return self.part("comment", author + self.prose(3, 150), class_name)

        heading = self.some((0.6, lambda: f"<h3>{self.text(1, 2)}</h3>"))
        return self.part("comments", heading + self.several(render_comment, 1))

    def footer(self) -> str:
        return self.part(
            "footer", self.some((0.4, lambda: self.links(1, 3))) + self.prose(3, 60)
        )

    def part(self, role: str, inner_html: str, class_name: str | None = None) -> str:
        class_name = self.name(role) if class_name is None else class_name
        tag = (
            _PARTS[role][0]
            if self.style == "semantic" and (not class_name or self.chance(0.4))
            else "div"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def name(self, role: str) -> str:
        if self.style == "bare" or self.style == "semantic" and self.chance(0.5):
            return ""
        if self.style == "opaque" or self.chance(0.15):
            return f"x{self.random.randrange(10**6)}"
        return self.random.choice(_PARTS[role][1].split())

    def is_marked(self) -> bool:
        return self.style in ("semantic", "named")

    def maybe_in(self, role: str, inner_html: str, probability: float = 0.5) -> str:
        return self.part(role, inner_html) if self.chance(probability) else inner_html

    def links(self, min_words: int, max_words: int) -> str:
        if self.chance(0.3):
            return self.several(lambda: f"{self.link(min_words, max_words)} | ")
        return f"<ul>{self.several(lambda: f'<li>{self.link(min_words, max_words)}</li>')}</ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.text(min_words, max_words)}</a>'

    def prose(self, min_words: int, max_words: int) -> str:
        return (
            f"<p>{self.text(min_words, max_words)}</p>"
            if self.chance(0.6)
            else self.text(min_words, max_words)
        )

    def text(self, min_words: int, max_words: int) -> str:
        return escape(" ".join(self.draw(min_words, max_words)))

    def draw(self, min_words: int, max_words: int) -> list[str]:
        """Sample consecutive words, favouring short spans. A counter appended to the last word makes each block unique."""
        num_words = min_words + round(
            (max_words - min_words) * self.random.random() ** 2
        )
        start, self.written = self.random.randrange(len(self.words)), self.written + 1
        words = [
            self.words[(start + i) % len(self.words)][:20] for i in range(num_words)
        ]
        return [*words[:-1], f"{words[-1]}{self.written}"]

    def several(self, render, min_count: int = 2) -> str:
        return "".join(render() for _ in range(self.random.randint(min_count, 4)))

    def some(self, *choices) -> str:
        return "".join(
            render() for probability, render in choices if self.chance(probability)
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
