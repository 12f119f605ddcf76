"""Labelled page layouts to train the main-text extractor on.

Pages come without labels, so the extractor learns from made layouts: an
article among menus, notices, adverts and the like, in the tags and attribute
names that sites use for them. The attribute data-main tells what is main text.
"""

from __future__ import annotations

import random

# Tags and class or id names in use for each part of a page.
CONTENT = (["article", "main", "section", "div"], ["article", "content", "post", "entry", "story", "text", "article-body", "post-content", "main", ""])
OTHERS = {
    "links": (["nav", "div", "ul"], ["menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "tags", "toc", ""]),
    "header": (["header", "div"], ["header", "site-header", "masthead", "topbar", "logo", "branding"]),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", "legal", "colophon"]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "side", "related", "widget", "recommended", "popular", "trending", "more"]),
    "notice": (["div", "section", "p"], ["notice", "cookie", "cookie-banner", "consent", "alert", "banner", "gdpr", "popup", "modal", "message"]),
    "advert": (["div", "section", "aside", "p"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor", "ad-slot"]),
    "form": (["form", "div"], ["search", "newsletter", "subscribe", "login", "signup", "form"]),
    "comments": (["section", "div", "ol", "ul"], ["comments", "comment", "comment-list", "discussion", "replies", "responses", "disqus"]),
    "share": (["div", "ul"], ["share", "social", "sharing", "follow", "buttons"]),
}
_PARTS = ["on", "ta", "re", "li", "ve", "mo", "sen", "ka", "du", "pri", "el", "an", "tor", "is"]


def _words(r: random.Random, low: int, high: int) -> str:
    words = ["".join(r.choices(_PARTS, k=r.randint(1, 4))) for _ in range(r.randint(low, high))]
    text = " ".join(w + (r.choice([",", ".", ""]) if r.random() < 0.15 else "") for w in words)
    return text[:1].upper() + text[1:] + r.choice([".", ".", ".", ""])


def _links(r: random.Random, n: int) -> str:
    return "".join(f'<li><a href="#">{_words(r, 1, 4)}</a></li>' for _ in range(n))


def _open(r: random.Random, tags: list[str], names: list[str], main: int) -> tuple[str, str]:
    tag, name = r.choice(tags), r.choice(names)
    if tag in ("div", "section", "p", "ul", "ol") or r.random() < 0.3:
        attribute = f' {r.choice(["class", "class", "id"])}="{name}"' if name else ""
    else:
        attribute = ""
    return f'<{tag}{attribute} data-main="{main}">', f"</{tag}>"


def _other(r: random.Random, kind: str) -> str:
    begin, end = _open(r, *OTHERS[kind], 0)
    if kind in ("links", "share"):
        inside = f"<ul>{_links(r, r.randint(2, 12))}</ul>" if r.random() < 0.7 else _words(r, 2, 12)
    elif kind == "comments":
        inside = "".join(f'<div class="{r.choice(["comment", "reply", "user"])}"><p>{_words(r, 3, 60)}</p></div>'
                         for _ in range(r.randint(1, 6)))
    elif kind == "form":
        inside = f"<label>{_words(r, 1, 5)}</label><p>{_words(r, 2, 20)}</p>"
    elif kind == "sidebar":
        inside = f"<h3>{_words(r, 1, 4)}</h3><ul>{_links(r, r.randint(1, 8))}</ul>" * r.randint(0, 2) + f"<p>{_words(r, 3, 40)}</p>"
    else:
        inside = _words(r, 2, 40) if r.random() < 0.6 else f"<p>{_words(r, 2, 40)}</p>"
    return begin + inside + end


def _article(r: random.Random) -> str:
    begin, end = _open(r, *CONTENT, 1)
    parts = [f"<h1>{_words(r, 2, 12)}</h1>"] if r.random() < 0.8 else []
    for _ in range(r.choice([1, 2, 4, 8, 16])):
        kind = r.random()
        if kind < 0.8:
            parts.append(f"<p>{_words(r, 1, r.choice([5, 40, 150]))}")
        elif kind < 0.86:
            parts.append(f"<h2>{_words(r, 1, 8)}</h2>")
        elif kind < 0.92:
            parts.append("<ul>" + "".join(f"<li>{_words(r, 1, 20)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
        elif kind < 0.96:
            parts.append(f"<blockquote><p>{_words(r, 5, 50)}</p></blockquote>")
        else:
            parts.append(f'<table><tr><td>{_words(r, 1, 6)}</td><td>{_words(r, 1, 6)}</td></tr></table>')
    for kind in OTHERS:
        if kind not in ("header", "footer") and r.random() < 0.12:
            parts.insert(r.randint(0, len(parts)), _other(r, kind))
    return begin + "".join(parts) + end


def labelled_page(seed: int) -> str:
    """A made page whose parts are marked data-main 1 (main text) or 0."""
    r = random.Random(seed)
    before = [_other(r, k) for k in ("notice", "header", "links", "advert", "form", "sidebar") if r.random() < 0.5]
    after = [_other(r, k) for k in ("share", "advert", "comments", "sidebar", "links", "form", "notice", "footer")
             if r.random() < 0.5]
    r.shuffle(before)
    body = "".join([*before, _article(r), *after])
    for _ in range(r.randint(0, 2)):
        body = f'<div{r.choice(["", " class=wrapper", " id=page", " class=container"])}>{body}</div>'
    return f"<html><head><title>{_words(r, 2, 8)}</title></head><body>{body}</body></html>"
