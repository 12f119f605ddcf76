"""Reading stored review pages.

A review page pairs author blocks with review blocks. The only step that
needs Python is reading the markup itself: a page is parsed once, in
Arrow batches on the executors (``mapInArrow``), into a compact per-page
record. Every audit and every rating table is then ordinary DataFrame work
on that record.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class PageSelectors:
    """CSS classes that identify the parts of a review page."""

    author_tag: str = "ul"
    author_class: str = "user-passport-info"
    user_link_tag: str = "a"
    user_link_class: str = "user-display-name"
    anonymous_tag: str = "span"
    anonymous_class: str = "ghost-qype-user"
    review_tag: str = "div"
    review_class: str = "review-content"
    rating_tag: str = "div"
    rating_class: str = "rating-large"
    pager_tag: str = "div"
    pager_class: str = "page-of-pages"


DEFAULT_SELECTORS = PageSelectors()

# Elements that never have content or an end tag in HTML.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INT_TOKEN = re.compile(r"[+-]?[0-9]+", re.ASCII)


class _PageReader(HTMLParser):
    """Collects author blocks, review blocks and the pager of one page.

    Script and style content is raw text to ``HTMLParser`` and comments are
    dropped, so markup inside them never counts.
    """

    def __init__(self, sel: PageSelectors):
        super().__init__(convert_charrefs=True)
        self.sel = sel
        self.stack: list[tuple[str, str | None]] = []  # (tag, role)
        self.authors: list[dict] = []
        self.reviews: list[dict] = []
        self.pager_text: list[str] | None = None
        self._in_pager = 0
        self._open_roles = {"author": 0, "review": 0, "pager": 0}
        self.attr_tags = frozenset({sel.author_tag, sel.review_tag, sel.user_link_tag, sel.anonymous_tag,
                                    sel.rating_tag, sel.pager_tag})

    @staticmethod
    def _classes(attrs) -> set[str]:
        for name, value in attrs:
            if name == "class" and value:
                return set(value.split())
        return set()

    def _open(self, role: str) -> bool:
        return self._open_roles[role] > 0

    @property
    def wants_text(self) -> bool:
        return self._in_pager > 0 and self.pager_text is not None

    def handle_starttag(self, tag, attrs):
        sel = self.sel
        classes = self._classes(attrs)
        role = None
        if tag == sel.author_tag and sel.author_class in classes:
            role = "author"
            self.authors.append({"href": None, "has_link": False, "anonymous": False})
        elif tag == sel.review_tag and sel.review_class in classes:
            role = "review"
            self.reviews.append({"title": None, "has_rating": False})
        elif tag == sel.pager_tag and sel.pager_class in classes and self.pager_text is None:
            role = "pager"
            self.pager_text = []
        if self.authors and self._open("author"):
            block = self.authors[-1]
            if tag == sel.user_link_tag and sel.user_link_class in classes and not block["has_link"]:
                block["has_link"] = True
                block["href"] = dict(attrs).get("href")
            elif tag == sel.anonymous_tag and sel.anonymous_class in classes:
                block["anonymous"] = True
        if self.reviews and self._open("review"):
            block = self.reviews[-1]
            if tag == sel.rating_tag and sel.rating_class in classes and not block["has_rating"]:
                block["has_rating"] = True
                block["title"] = dict(attrs).get("title")
        if tag not in _VOID:
            self.stack.append((tag, role))
            if role is not None:
                self._open_roles[role] += 1
            if role == "pager":
                self._in_pager += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.stack and self.stack[-1][0] == tag:
            self._pop()

    def _pop(self):
        _, role = self.stack.pop()
        if role is not None:
            self._open_roles[role] -= 1
        if role == "pager":
            self._in_pager -= 1

    def handle_endtag(self, tag):
        if not any(t == tag for t, _ in self.stack):
            return
        while self.stack:
            top = self.stack[-1][0]
            self._pop()
            if top == tag:
                break

    def handle_data(self, data):
        if self._in_pager and self.pager_text is not None:
            self.pager_text.append(data)


_COMMENT = re.compile(r"<!--.*?(?:-->|\Z)", re.S)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\t\n\r\f />\x00]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""")
_ATTR = re.compile(r"""([^\t\n\r\f />=\x00][^\t\n\r\f />=\x00]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW_TEXT = ("script", "style")
_RAW_END = {t: re.compile(r"</%s(?=[\s/>])" % t, re.I) for t in _RAW_TEXT}


def _attrs(text: str) -> list[tuple[str, str | None]]:
    out = []
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if m.group(2) is not None:
            value = m.group(2)
        elif m.group(3) is not None:
            value = m.group(3)
        else:
            value = m.group(4)
        out.append((name, None if value is None else unescape(value)))
    return out


def _scan(html: str, reader: "_PageReader") -> None:
    """Feed a page to a reader: a regular-expression tag scan with the same
    reading rules as the standard parser (comments dropped, script and style
    content taken as raw text, entities decoded)."""
    pos, n = 0, len(html)
    while pos < n:
        lt = html.find("<", pos)
        if lt < 0:
            if reader.wants_text:
                reader.handle_data(unescape(html[pos:]))
            return
        if lt > pos and reader.wants_text:
            reader.handle_data(unescape(html[pos:lt]))
        if html.startswith("<!--", lt):
            m = _COMMENT.match(html, lt)
            pos = m.end()
            continue
        m = _TAG.match(html, lt)
        if m is None:
            if html.startswith("<!", lt) or html.startswith("<?", lt):
                end = html.find(">", lt)
                pos = n if end < 0 else end + 1
            else:
                if reader.wants_text:
                    reader.handle_data("<")
                pos = lt + 1
            continue
        closing, tag, rest = m.group(1), m.group(2).lower(), m.group(3)
        pos = m.end()
        if closing:
            reader.handle_endtag(tag)
            continue
        self_closing = rest.rstrip().endswith("/")
        attrs = _attrs(rest[:-1] if self_closing else rest) if tag in reader.attr_tags else []
        if self_closing:
            reader.handle_startendtag(tag, attrs)
        else:
            reader.handle_starttag(tag, attrs)
            if tag in _RAW_TEXT:
                end = _RAW_END[tag].search(html, pos)
                if end is None:
                    return
                close = html.find(">", end.end())
                pos = n if close < 0 else close + 1
                reader.handle_endtag(tag)


def user_key_from_href(href: str | None) -> str | None:
    """The text between the first and second '=' of a profile link."""
    if href is None:
        return None
    parts = href.split("=")
    if len(parts) < 2:
        return None
    return parts[1]


def stars_from_title(title: str | None) -> int | None:
    """Integer part of the first word of a rating title ('4.5 star rating' -> 4)."""
    if not title:
        return None
    words = title.split()
    if not words:
        return None
    try:
        value = float(words[0])
    except ValueError:
        return None
    if value != value or value in (float("inf"), float("-inf")):
        return None
    return int(value)


def pager_count(text: str | None) -> int | None:
    """The fourth whitespace-separated token of a pager text, as an integer."""
    if text is None:
        return None
    tokens = text.split()
    if len(tokens) < 4 or not _INT_TOKEN.fullmatch(tokens[3]):
        return None
    value = int(tokens[3])
    return value if -(2**31) <= value < 2**31 else None


def read_page(html: str | None, sel: PageSelectors = DEFAULT_SELECTORS, max_blocks: int = 20,
              reader: str = "scan", on_anonymous: str = "stop") -> dict:
    """Parse one page into block counts, flags, pager count and ratings.

    reader='scan' uses the fast tag scan; reader='parser' uses the standard
    library's HTMLParser. Both apply the same reading rules. An anonymous
    author ends the page's ratings (on_anonymous='stop') or only its own
    pair (on_anonymous='skip').
    """
    page = _PageReader(sel)
    if html:
        if reader == "scan":
            _scan(html, page)
        else:
            try:
                page.feed(html)
                page.close()
            except Exception:  # malformed markup: whatever was read so far stands
                pass
    reader = page
    authors, reviews = reader.authors, reader.reviews
    unknown = any(not a["has_link"] and not a["anonymous"] for a in authors)
    anonymous = any(a["anonymous"] for a in authors)
    too_many = len(authors) > max_blocks or len(reviews) > max_blocks
    unequal = len(authors) != len(reviews)
    ratings = []
    if not (too_many or unequal or unknown):
        for pos, (author, review) in enumerate(zip(authors, reviews), start=1):
            if author["anonymous"]:
                if on_anonymous == "stop":
                    break
                continue
            ratings.append({
                "position": pos,
                "user_key": user_key_from_href(author["href"]),
                "stars": stars_from_title(review["title"]),
            })
    text = None if reader.pager_text is None else "".join(reader.pager_text)
    return {
        "n_authors": len(authors),
        "n_reviews": len(reviews),
        "too_many": too_many,
        "unequal": unequal,
        "unknown_author": unknown,
        "anonymous": anonymous,
        "has_pager": reader.pager_text is not None,
        "pager_count": pager_count(text),
        "ratings": ratings,
    }


RATING_STRUCT = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("user_key", T.StringType()),
    T.StructField("stars", T.IntegerType()),
])

PARSED_FIELDS = [
    T.StructField("n_authors", T.IntegerType()),
    T.StructField("n_reviews", T.IntegerType()),
    T.StructField("too_many", T.BooleanType()),
    T.StructField("unequal", T.BooleanType()),
    T.StructField("unknown_author", T.BooleanType()),
    T.StructField("anonymous", T.BooleanType()),
    T.StructField("has_pager", T.BooleanType()),
    T.StructField("pager_count", T.IntegerType()),
    T.StructField("ratings", T.ArrayType(RATING_STRUCT)),
]

_ARROW_RATING = pa.struct([("position", pa.int32()), ("user_key", pa.string()), ("stars", pa.int32())])
_ARROW_TYPES = {
    "n_authors": pa.int32(), "n_reviews": pa.int32(), "too_many": pa.bool_(),
    "unequal": pa.bool_(), "unknown_author": pa.bool_(), "anonymous": pa.bool_(),
    "has_pager": pa.bool_(), "pager_count": pa.int32(), "ratings": pa.list_(_ARROW_RATING),
}


def parse_pages(pages: DataFrame, html_col: str = "html", sel: PageSelectors = DEFAULT_SELECTORS,
                max_blocks: int = 20, keep_html: bool = False, on_anonymous: str = "stop") -> DataFrame:
    """One parsed record per page row (copies included), html dropped unless kept.

    Runs as a single Arrow-batched map over the page table: no shuffle, and
    the other columns pass through untouched.
    """
    passthrough = [f for f in pages.schema.fields if f.name != html_col or keep_html]
    out_schema = T.StructType(passthrough + PARSED_FIELDS)
    names = [f.name for f in passthrough]

    def parse_batches(batches):
        for batch in batches:
            # One page at a time: as Python strings, a batch of pages takes several times its stored size.
            parsed = [read_page(h.as_py(), sel, max_blocks, on_anonymous=on_anonymous) for h in batch.column(html_col)]
            arrays = [batch.column(n) for n in names]
            for field in PARSED_FIELDS:
                arrays.append(pa.array([p[field.name] for p in parsed], type=_ARROW_TYPES[field.name]))
            yield pa.RecordBatch.from_arrays(arrays, names=names + [f.name for f in PARSED_FIELDS])

    return pages.mapInArrow(parse_batches, out_schema)
