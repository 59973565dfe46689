"""Brute-force reference implementations that share no code with the library."""

import datetime
import hashlib
import html
import html.entities
import json
import math
from collections import defaultdict

import numpy as np
import regex

SPACE = r"\p{White_Space}"


def tokens(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def strip(text):
    return regex.sub(rf"\A{SPACE}+|{SPACE}+\Z", "", text)


def jaccard_similarity(left, right):
    left = set(tokens(left))
    right = set(tokens(right))
    return len(left & right) / len(left | right) if left | right else 0.0


def embed(text, dimension=1024):
    vector = [0.0] * dimension
    for token in tokens(text):
        digest = hashlib.md5(token.encode()).digest()
        vector[int.from_bytes(digest[:4], "big") % dimension] += (
            -1 if digest[4] % 2 else 1
        )
    return vector


def is_valid(vector, dimension=64):
    return (
        vector is not None
        and len(vector) == dimension
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def cosine_similarities(query, matrix):
    """Return the cosine similarity between `query` and each row of `matrix`, rounded to 6 decimal places."""
    query = np.asarray(query, float)
    norm_products = np.sqrt(np.einsum("ij,ij->i", matrix, matrix) * (query @ query))
    scores = np.divide(
        matrix @ query,
        norm_products,
        out=np.zeros(len(matrix)),
        where=norm_products > 0,
    )
    return np.sign(scores) * np.floor(np.abs(scores) * 1e6 + 0.5) / 1e6


class Ranker:
    """Ranks entries by cosine similarity. `entries` maps sortable keys to vectors."""

    def __init__(self, entries):
        self.keys = sorted(entries)
        self.matrix = np.array([entries[key] for key in self.keys], float)

    def best(self, query, k=None):
        if not self.keys:
            return []
        scores = cosine_similarities(query, self.matrix)
        return [
            (self.keys[i], float(scores[i]))
            for i in np.argsort(-scores, kind="stable")[:k]
        ]


def latest_per_key(rows, key_col, version_col):
    return {
        getattr(row, key_col): row
        for row in sorted(rows, key=lambda row: getattr(row, version_col))
    }


def apply_changes(passages, changes):
    merged = {passage.id: passage for passage in passages} | latest_per_key(
        changes, "id", "commit_version"
    )
    return {
        key: row
        for key, row in merged.items()
        if getattr(row, "change_type", None) != "delete"
    }


def build_tagged_prompt(question, texts):
    if question is None:
        return None
    context = "\n\n".join(text for text in texts if text is not None)
    instruction = (
        "Use the following pieces of context to answer the question at the end:"
    )
    return f"{instruction}\n\n<context>\n{context}\n</context>\n\nQuestion: {question}\n\nAnswer:\n"


def _merge_into_chunks(splits, length_fn, size, shared):
    chunks, buffer, buffer_length = [], [], 0
    for split in splits:
        if buffer and buffer_length + length_fn(split) > size:
            chunks.append("".join(buffer))
            while buffer and (
                buffer_length > shared or buffer_length + length_fn(split) > size
            ):
                buffer_length -= length_fn(buffer.pop(0))
        buffer.append(split)
        buffer_length += length_fn(split)
    return [chunk for chunk in map(strip, [*chunks, "".join(buffer)]) if chunk]


def character_chunks(text, size=500, shared=50, separators=("\n\n", "\n", " ")):
    matched_separators = [
        separator for separator in separators if separator in (text or "")
    ]
    if not matched_separators:
        return _merge_into_chunks(text or "", len, size, shared)
    first, *rest = text.split(matched_separators[0])
    chunks, pending_splits = [], []
    for split in [first, *(matched_separators[0] + part for part in rest)]:
        if len(split) < size:
            pending_splits.append(split)
        else:
            remaining_separators = separators[
                separators.index(matched_separators[0]) + 1 :
            ]
            chunks += _merge_into_chunks(
                pending_splits, len, size, shared
            ) + character_chunks(split, size, shared, remaining_separators)
            pending_splits = []
    return chunks + _merge_into_chunks(pending_splits, len, size, shared)


def count_tokens(text):
    return len(regex.findall(r"[\p{L}\p{N}]+", text))


def sentence_chunks(text, size=500, shared=50):
    splits = []
    for sentence in regex.findall(rf"(?s).*?(?:[.!?]{SPACE}+|\Z)", text or ""):
        words = regex.findall(r"[^\p{L}\p{N}]*[\p{L}\p{N}]+[^\p{L}\p{N}]*", sentence)
        splits += words if len(words) > size else [sentence]
    return _merge_into_chunks(splits, count_tokens, size, shared)


def chunk_pages(texts):
    """Chunk a document's page texts into `(page_idx, chunk_idx, text)` tuples."""
    return [
        (page, i, chunk)
        for page, text in enumerate(texts, 1)
        for i, chunk in enumerate(character_chunks(text))
    ]


def page_texts(pages):
    return [page and page.get("text") for page in pages or []]


def read_document(content):
    """Parse bytes into `(title, author, pages)`, or return None if they are not a valid document."""
    try:
        header, *pages = (content or b"").decode().split("\f")
    except UnicodeDecodeError:
        return None
    if not header.startswith("%DOC\n"):
        return None
    header_values = (
        [line[len(prefix) :] for line in header.split("\n") if line.startswith(prefix)]
        for prefix in ("Title: ", "Author: ")
    )
    return *(matches[0] if matches else "" for matches in header_values), pages


def stem(path):
    name = path.rpartition("/")[2]
    return name.rpartition(".")[0] if "." in name else name


def chunk_files(raw_files):
    """Return the sentence chunks of every parseable file, keyed by path and chunk index."""
    parsed_docs = ((file.path, read_document(file.content)) for file in raw_files)
    return {
        (path, i): chunk
        for path, doc in parsed_docs
        if doc
        for i, chunk in enumerate(sentence_chunks("\n".join(doc[2])))
    }


def _reject_json_constant(constant):
    raise ValueError(constant)


STRICT_JSON = json.JSONDecoder(parse_constant=_reject_json_constant)


def extract_json(reply, open_bracket):
    try:
        return STRICT_JSON.raw_decode(reply or "", (reply or "").index(open_bracket))[0]
    except ValueError:
        return None


def json_field(record, name, data_type):
    """Return a field as `data_type` (`text`, `date`, `int` or `bigint`), or None if it is missing or invalid."""
    value = record.get(name) if isinstance(record, dict) else None
    if data_type in ("int", "bigint"):
        limit = 1 << (31 if data_type == "int" else 63)
        return value if type(value) is int and -limit <= value < limit else None
    if not isinstance(value, str) or data_type == "text":
        return value if isinstance(value, str) else None
    try:
        return (
            datetime.date.fromisoformat(value)
            if regex.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value)
            else None
        )
    except ValueError:
        return None


def _decode(value):
    def decode_entity(match):
        name = match.group(1)
        if name.startswith("#"):
            return html.unescape(match.group())
        followed_by_equals = (
            not name.endswith(";")
            and match.string[match.end() : match.end() + 1] == "="
        )
        return (
            match.group()
            if followed_by_equals
            else html.entities.html5.get(name, match.group())
        )

    return regex.sub(
        r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+;?)", decode_entity, value
    )


def _read_tag(page, pos):
    """Parse the tag whose name starts at `pos` into its name, attributes and end offset (None if unclosed)."""
    whitespace = " \t\n\f\r"

    def skip(pos, characters, matching=True):
        while pos < len(page) and (page[pos] in characters) == matching:
            pos += 1
        return pos

    end = skip(pos, whitespace + "/>", matching=False)
    name, attributes, pos = page[pos:end].lower(), {}, skip(end, whitespace + "/")
    while pos < len(page) and page[pos] != ">":
        end = skip(pos + 1, whitespace + "/>=", matching=False)
        key, value, pos = page[pos:end].lower(), "", skip(end, whitespace)
        if page[pos : pos + 1] == "=":
            pos = skip(pos + 1, whitespace)
            quoted = page[pos : pos + 1] in ('"', "'")
            end = skip(
                pos + quoted, page[pos] if quoted else whitespace + ">", matching=False
            )
            value, pos = page[pos + quoted : end], end + quoted
        attributes.setdefault(key, value)
        pos = skip(pos, whitespace + "/")
    return name, attributes, pos + 1 if pos < len(page) else None


def hrefs(page):
    links, pos = [], 0
    while pos is not None and (pos := page.find("<", pos)) >= 0:
        if page.startswith("<!--", pos):
            end = page.find("-->", pos + 2)
            pos = end if end >= 0 else None
        elif regex.match("[A-Za-z]", page[pos + 1 : pos + 2]):
            name, attributes, pos = _read_tag(page, pos + 1)
            if pos and name == "a":
                links.append(_decode(attributes.get("href", "")).strip(" \t\n\f\r"))
            if pos and name in ("script", "style"):
                closing_tag = regex.compile(rf"(?i)</{name}[ \t\n\f\r/>]").search(
                    page, pos
                )
                pos = closing_tag and closing_tag.end()
        else:
            pos += 1
    return [href for href in links if href]


def _split_url(url):
    return regex.match(
        r"(?s)(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?",
        url,
    ).groups()


def _remove_dot_segments(path):
    output = ""
    while path:
        segment = regex.match("/?[^/]*", path).group()
        path = path[len(segment) :]
        if segment in ("/.", "/.."):
            output = output.rpartition("/")[0] if segment == "/.." else output
            path = path or "/"
        else:
            output += segment
    return output


def host(url):
    authority = (_split_url(url)[1] or "").rpartition("@")[2]
    return regex.match(r"\[.*\]|[^:]*", authority).group().lower()


def resolve(base_url, href):
    base_scheme, base_authority, base_path, base_query = _split_url(base_url)
    scheme, authority, path, query = _split_url(href)
    if scheme is None and authority is None:
        authority = base_authority
        if not path:
            path = base_path
            query = base_query if query is None else query
        else:
            path = _remove_dot_segments(
                path
                if path.startswith("/")
                else base_path.rpartition("/")[0] + "/" + path
            )
    else:
        path = _remove_dot_segments(path)
    scheme = scheme or base_scheme or ""
    url = f"{scheme}://{authority or ''}{path}" + ("" if query is None else f"?{query}")
    return (
        url if scheme.lower() in ("http", "https") and authority and host(url) else None
    )


class Web:
    """Link graph built from the latest response for each URL."""

    def __init__(self, responses):
        self.responses = latest_per_key(responses, "url", "fetched_at")
        self.starts = sorted(
            url for url, response in self.responses.items() if response.is_start
        )
        pages = (
            response
            for response in self.responses.values()
            if self.is_a(response, "text/html")
        )
        self.hrefs = {
            page.url: hrefs((page.body or b"").decode(errors="replace"))
            for page in pages
        }
        self.links = defaultdict(
            list,
            {
                url: [self._link(url, href) for href in page_hrefs]
                for url, page_hrefs in self.hrefs.items()
            },
        )

    @staticmethod
    def is_a(response, media_type):
        return (
            response.status is not None
            and response.status < 400
            and media_type in (response.content_type or "").lower()
        )

    @staticmethod
    def _link(page_url, href):
        if (url := resolve(page_url, href)) is None:
            return None, False, False
        return (
            url,
            url.lower().endswith(".pdf"),
            host(url).split(".")[-2:] == host(page_url).split(".")[-2:],
        )

    def status(self, url):
        return self.responses[url].status if url in self.responses else None

    def outcome(self, url):
        if self.status(url) is None:
            return "unreachable"
        if self.status(url) >= 400:
            return "http_error"
        return (
            "downloaded"
            if self.is_a(self.responses[url], "application/pdf")
            else "not_pdf"
        )

    def download(self, url):
        return (
            self.responses[url].body or b""
            if self.outcome(url) == "downloaded"
            else None
        )

    def documents(self, *pages):
        return {
            url
            for page_url in pages
            for url, is_pdf, _ in self.links[page_url]
            if is_pdf
        }

    def onward(self, page_url):
        return {
            url
            for url, is_pdf, same_domain in self.links[page_url]
            if same_domain and not is_pdf
        }

    def crawl(self):
        """Crawl breadth-first and return the depth and start page of every reachable URL."""
        visited = {url: (0, url) for url in self.starts}
        queue = list(visited)
        for page_url in queue:
            for url in self.onward(page_url) - visited.keys():
                visited[url] = visited[page_url][0] + 1, visited[page_url][1]
                queue.append(url)
        return visited


def pairwise_win_rate(positive_scores, negative_scores):
    """Return the fraction of all pairs in which the positive score is higher, counting ties as half (ROC AUC)."""
    negative_scores = np.sort(negative_scores)
    return float(
        np.mean(
            np.searchsorted(negative_scores, positive_scores, "left")
            + np.searchsorted(negative_scores, positive_scores, "right")
        )
        / 2
        / len(negative_scores)
    )
