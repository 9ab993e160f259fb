"""Labelled pages to train the page model on.

Pages are composed from the layouts and names that web pages commonly use, with
random words.  Elements of the main text carry the attribute data-main, which the
model never sees as a feature.
"""

from __future__ import annotations

import random

#: Containers of the main text: tag and class or id.
MAIN = [
    ("article", ""), ("article", "post"), ("article", "story"), ("main", ""), ("main", "content"), ("div", "content"),
    ("div", "entry-content"), ("div", "post-body"), ("div", "article-body"), ("div", "story-text"), ("section", "article"), ("div", ""),
]
#: Everything else: tag, class or id, and what it holds.
OTHER = [
    ("nav", "", "links"), ("nav", "main-menu", "links"), ("div", "menu", "links"), ("ul", "navbar", "links"), ("div", "breadcrumbs", "links"),
    ("nav", "pagination", "links"), ("header", "", "lines"), ("div", "header", "lines"), ("header", "masthead", "links"), ("div", "logo", "lines"),
    ("footer", "", "lines"), ("footer", "site-footer", "text"), ("div", "footer", "text"), ("div", "copyright", "lines"), ("div", "legal", "text"),
    ("aside", "", "text"), ("aside", "sidebar", "links"), ("div", "sidebar", "text"), ("div", "widget", "links"), ("section", "sidebar widget", "lines"),
    ("div", "cookie-notice", "text"), ("div", "cookie-banner consent", "text"), ("div", "notice", "text"), ("div", "alert", "lines"), ("div", "popup modal", "text"), ("dialog", "", "text"),
    ("div", "ad", "text"), ("div", "ads", "lines"), ("div", "advert", "text"), ("div", "advertisement", "lines"), ("aside", "sponsored promo", "text"), ("div", "banner", "lines"),
    ("form", "", "form"), ("form", "search", "form"), ("div", "newsletter subscribe", "form"), ("form", "login", "form"), ("form", "signup", "text"),
    ("div", "comments", "text"), ("section", "comments", "text"), ("ol", "comment-list", "items"), ("div", "comment", "text"), ("div", "respond reply", "form"), ("ul", "discussion", "items"),
    ("div", "related", "links"), ("section", "recommended", "links"), ("div", "share social", "links"), ("ul", "tags", "links"),
]
INSIDE = ("ad", "ads", "advert", "advertisement", "sponsored promo", "newsletter subscribe", "share social", "related", "comments", "comment", "notice", "")


def _words(r: random.Random, n: int) -> str:
    text = " ".join("".join(r.choices("abcdefghilmnoprstu", k=r.randint(1, 9))) for _ in range(n))
    return text.capitalize() + r.choice([".", ".", ".", "", "!", "?"])


def _length(r: random.Random) -> int:
    return int(2 ** r.uniform(0, 7.5))


def _element(r: random.Random, tag: str, name: str, inner: str, more: str = "") -> str:
    named = f' {r.choice(["class", "class", "id"])}="{name}"' if name else ""
    return f"<{tag}{named}{more}>{inner}</{tag}>"


def _other(r: random.Random, tag: str, name: str, holds: str) -> str:
    if holds == "links":
        inner = "".join(f"<li><a href='/{i}'>{_words(r, r.randint(1, 6))}</a></li>" for i in range(r.randint(1, 8)))
        inner = inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>"
    elif holds == "form":
        inner = f"<label>{_words(r, 2)}</label><input name='q'><button>{_words(r, 1)}</button><p>{_words(r, _length(r))}</p>"
    elif holds == "items":
        inner = "".join(f"<li><p>{_words(r, _length(r))}</p></li>" for _ in range(r.randint(1, 5)))
    elif holds == "text":
        inner = "".join(f"<p>{_words(r, _length(r))}</p>" for _ in range(r.randint(1, 4))) if r.random() < 0.6 else _words(r, _length(r))
    else:
        inner = r.choice(["", "&copy; "]) + _words(r, r.randint(1, 12)) + r.choice(["", " &middot; " + _words(r, _length(r))])
    return _element(r, tag, name, inner)


def _main(r: random.Random, tag: str, name: str) -> str:
    parts = [f"<h1>{_words(r, r.randint(1, 12))}</h1>"] if r.random() < 0.8 else []
    for _ in range(r.randint(1, 12)):
        kind = r.random()
        text = _words(r, _length(r))
        if kind < 0.75:
            parts.append(f"<p>{text}</p>")
        elif kind < 0.8:
            parts.append(f"<p><b>{text}<br><p>{_words(r, _length(r))}</p>")
        elif kind < 0.85:
            parts.append(f"<h2>{_words(r, r.randint(1, 8))}</h2>")
        elif kind < 0.9:
            parts.append("<ul>" + "".join(f"<li>{_words(r, _length(r))}</li>" for _ in range(r.randint(1, 5))) + "</ul>")
        elif kind < 0.93:
            parts.append(f"<blockquote>{text}</blockquote>")
        elif kind < 0.96:
            parts.append(f"<table><tr><td>{_words(r, 2)}</td><td>{_words(r, 3)}</td></tr></table>")
        else:
            parts.append(f"<p><a href='/x'>{_words(r, r.randint(1, 9))}</a> {text}</p>")
    for _ in range(r.choice([0, 0, 1, 2])):
        other = r.choice([o for o in OTHER if o[1] in INSIDE and o[0] not in ("header", "dialog")])
        parts.insert(r.randint(0, len(parts)), _other(r, *other).replace(">", " data-other>", 1))
    return _element(r, tag, name, "".join(parts), " data-main")


def labelled_pages(n: int, seed: int = 0) -> list[str]:
    """n pages; data-main marks the main text and data-other what is not part of it inside."""
    r = random.Random(seed)
    pages = []
    for _ in range(n):
        before = [_other(r, *r.choice(OTHER)) for _ in range(r.randint(0, 5))]
        after = [_other(r, *r.choice(OTHER)) for _ in range(r.randint(0, 5))]
        body = "".join([*before, _main(r, *r.choice(MAIN)), *after])
        for wrapper in r.sample(["page", "wrapper", "container", "row"], r.choice([0, 0, 1, 2])):
            body = _element(r, "div", wrapper, body)
        pages.append(f"<!DOCTYPE html><html><head><title>{_words(r, 5)}</title><style>p{{}}</style></head><body>{body}</body></html>")
    return pages
