"""Parse a web page into a tree of block elements and text blocks, and extract categorical features for each node."""

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level tags, grouped by kind. All other tags are treated as inline.
_TAG_GROUPS = (
    "div center details",
    "section",
    "article",
    "main",
    "header hgroup",
    "nav menu aside footer dialog address",
    "form fieldset",
    "h1",
    "h2 h3 h4 h5 h6 summary",
    "p",
    "blockquote pre figure figcaption caption",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot",
    "tr",
    "td th",
)
_ROOT, _TEXT = 0, 1
_TAG_TO_KIND = {
    tag: kind for kind, tags in enumerate(_TAG_GROUPS, 2) for tag in tags.split()
}
# Tags whose text is not part of the visible page content, followed by form control tags.
_IGNORED_TAGS = set(
    "script style title noscript template svg iframe object video audio select textarea button".split()
)
_CONTROL_TAGS = set("input select textarea button label".split())
# Maps a start tag to the elements it implicitly closes; any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": "p li",
    "dt": "p dt dd",
    "dd": "p dt dd",
    "tr": "p td th tr",
    "td": "p td th",
    "th": "p td th",
}

# Keywords in class names, ids and roles that indicate an element's purpose, from lowest to highest priority.
_HINT_WORDS = (
    "article body content entry main post prose story text",
    "author byline head header masthead meta tags",
    "ad ads adv advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright discussion foot footer gdpr legal login menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond responses "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget",
)
_WORD_TO_HINT = {
    word: hint for hint, words in enumerate(_HINT_WORDS, 1) for word in words.split()
}
_FURNITURE = len(_HINT_WORDS)
_HIDDEN = len(_HINT_WORDS) + 1
_ATTRIBUTE_WORD_PATTERN = re.compile(
    r"[A-Z]?[a-z]+(?![a-z\d])|[A-Z]+(?![a-zA-Z\d])|[a-z]{4,}"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Position of a node relative to a landmark node on the same page.
_ABSENT, _ABOVE, _SAME, _INSIDE, _SIBLING_BEFORE, _SIBLING_AFTER, _BEFORE, _AFTER = (
    range(8)
)
_RATIO_BIN_EDGES = (0.01, 0.05, 0.15, 0.3, 0.5, 0.7, 0.9, 0.99)
_PARAGRAPH_KINDS = {
    _TEXT,
    *(_TAG_TO_KIND[tag] for tag in ("h1", "h2", "p", "pre", "ul", "li")),
}

# Categorical node features, each encoded as an integer below `NUM_FEATURE_VALUES`.
FEATURE_NAMES = "kind parent_kind hint named size links share blocks controls twins title lead core".split()
NUM_FEATURE_VALUES = 18


@dataclass
class Node:
    """An element or a text block. Nodes are indexed in document order; `last` is the final index in this node's subtree."""

    tag: str
    kind: int
    parent: int
    name: str = ""
    hint: int = 0
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    controls: int = 0
    last: int = 0


class _TreeBuilder(HTMLParser):
    """A lenient HTML parser that auto-closes unclosed elements and ignores unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node("", _ROOT, -1)]
        self.path = [0]
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        self.unseen = None

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if self.unseen:
            return
        if tag in _TAG_TO_KIND:
            self._open(tag, dict(attributes))
        elif tag == "a":
            self.in_link = any(name == "href" for name, _ in attributes)
        elif tag in ("br", "hr"):
            self.pieces.append(" ")
        else:
            self.nodes[self.path[-1]].controls += tag in _CONTROL_TAGS
            self.unseen = tag if tag in _IGNORED_TAGS else None

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = None if tag == self.unseen else self.unseen
        elif tag == "a":
            self.in_link = False
        elif self.open_tags[tag]:
            self.end_block()
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            self.link_chars += len(data) if self.in_link else 0

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            link_chars = min(self.link_chars, len(text))
            self.nodes.append(
                Node(
                    "",
                    _TEXT,
                    self.path[-1],
                    text=text,
                    chars=len(text),
                    link_chars=link_chars,
                    blocks=1,
                )
            )
        self.pieces, self.link_chars = [], 0

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.end_block()
        while self.nodes[self.path[-1]].tag in _IMPLIED_END_TAGS.get(tag, "p").split():
            self._close()
        hint = _get_attribute_hint(attributes) if attributes else 0
        self.nodes.append(
            Node(
                tag,
                _TAG_TO_KIND[tag],
                self.path[-1],
                attributes.get("class") or "",
                hint,
            )
        )
        self.path.append(len(self.nodes) - 1)
        self.open_tags[tag] += 1

    def _close(self) -> str:
        tag = self.nodes[self.path.pop()].tag
        self.open_tags[tag] -= 1
        return tag


def _get_attribute_hint(attributes: dict[str, str | None]) -> int:
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return _HIDDEN
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return max(
        (
            _WORD_TO_HINT.get(word.lower(), 0)
            for word in _ATTRIBUTE_WORD_PATTERN.findall(attribute_text)
        ),
        default=0,
    )


def parse(html: str) -> list[Node]:
    """Parse a page into nodes, each with counts aggregated over its subtree. Character references are decoded."""
    builder = _TreeBuilder()
    # Treat marked sections as comments, as browsers do; the standard library parser can fail on them.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    nodes = builder.nodes
    for i in range(len(nodes) - 1, 0, -1):
        node, parent = nodes[i], nodes[nodes[i].parent]
        node.last = max(node.last, i)
        parent.last = max(parent.last, node.last)
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.blocks += node.blocks
        parent.controls += node.controls
    return nodes


def describe(nodes: list[Node]) -> list[tuple[int, ...]]:
    """Return the feature values of each node, in `FEATURE_NAMES` order."""
    sibling_counts = Counter((node.parent, node.kind, node.name) for node in nodes)
    total_non_link_chars = max(nodes[0].chars - nodes[0].link_chars, 1)
    relations = zip(
        *(
            _get_landmark_relations(nodes, landmark_idx)
            for landmark_idx in _find_landmarks(nodes)
        )
    )
    return [
        (
            node.kind,
            nodes[max(node.parent, 0)].kind,
            node.hint,
            bool(node.name),
            min(node.chars.bit_length(), 12),
            bisect(_RATIO_BIN_EDGES, node.link_chars / (node.chars or 1)),
            bisect(
                _RATIO_BIN_EDGES, (node.chars - node.link_chars) / total_non_link_chars
            ),
            min(node.blocks, 4),
            min(node.controls, 2),
            min(sibling_counts[node.parent, node.kind, node.name], 4),
            *node_relations,
        )
        for node, node_relations in zip(nodes, relations)
    ]


def _find_landmarks(nodes: list[Node]) -> tuple[int | None, int | None, int | None]:
    """Find the likeliest title, its nearest ancestor with more non-link text, and the node with the most paragraph text.

    A candidate's score is penalized for each enclosing element that looks like boilerplate.
    """
    weights = [1.0]
    containers = [0]
    content_scores = Counter()
    heading_scores = Counter()
    for i, node in enumerate(nodes[1:], 1):
        is_boilerplate = node.hint >= _FURNITURE or node.kind == _TAG_TO_KIND["nav"]
        weights.append(weights[node.parent] * (0.02 if is_boilerplate else 1))
        is_paragraph = (
            node.kind in _PARAGRAPH_KINDS
            or node.blocks == 1
            and node.tag == "div"
            and not node.name
        )
        containers.append(containers[node.parent] if is_paragraph else i)
        if node.text:
            content_scores[containers[i]] += (node.chars - node.link_chars) * weights[i]
        elif node.tag in ("h1", "h2") and node.chars:
            heading_scores[i] = (
                weights[i]
                * min(node.chars - node.link_chars / 2, 40)
                * (5 if node.tag == "h1" else 1)
            )
    title = ancestor = max(heading_scores, key=heading_scores.get, default=None)
    if title is not None:
        title_len = nodes[title].chars - nodes[title].link_chars
        while ancestor and (
            nodes[ancestor].chars - nodes[ancestor].link_chars == title_len
            or _is_heading_group(nodes[ancestor])
        ):
            ancestor = nodes[ancestor].parent
    return title, ancestor, max(content_scores, key=content_scores.get, default=None)


def _is_heading_group(node: Node) -> bool:
    return node.kind == _TAG_TO_KIND["header"] or node.hint == _WORD_TO_HINT["header"]


def _get_landmark_relations(nodes: list[Node], landmark_idx: int | None) -> list[int]:
    if landmark_idx is None:
        return [_ABSENT] * len(nodes)
    landmark = nodes[landmark_idx]
    before = [
        (
            _ABOVE
            if node.last >= landmark_idx
            else _SIBLING_BEFORE if node.parent == landmark.parent else _BEFORE
        )
        for node in nodes[:landmark_idx]
    ]
    after = [
        _SIBLING_AFTER if node.parent == landmark.parent else _AFTER
        for node in nodes[landmark.last + 1 :]
    ]
    return [*before, _SAME, *[_INSIDE] * (landmark.last - landmark_idx), *after]
