"""Made-up pages with a known main text, to train the extraction of main texts.

Every page mixes parts from common site layouts: semantic elements or plain
``div`` elements, telling or meaningless class names, closed or open tags.
The words are invented; only structure and lengths matter.
"""

from __future__ import annotations

import random

#: Class and id words of parts that hold an article.
MAIN_TOKENS = ["article", "body", "content", "entry", "main", "page", "post", "story", "text"]
#: Class and id words of each kind of part around an article.
OTHER_TOKENS = {
    "menu": ["nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "toolbar", "topbar", "tabs"],
    "footer": ["footer", "copyright", "legal", "bottom"],
    "sidebar": ["aside", "sidebar", "widget", "related", "recommended", "popular", "tags", "share", "social", "promo", "teaser"],
    "notice": ["notice", "cookie", "cookies", "consent", "banner", "alert", "popup", "modal", "overlay", "gdpr"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsor", "sponsored"],
    "form": ["form", "login", "newsletter", "search", "signup", "subscribe"],
    "comments": ["comment", "comments", "commentlist", "disqus", "discussion", "replies", "reply", "respond"],
}
_TAGS = {"menu": ["nav", "header"], "footer": ["footer"], "sidebar": ["aside"], "form": ["form"]}


def _words(r: random.Random, low: int, high: int) -> str:
    words = ["".join(r.choice("abcdefghilmnoprstu") for _ in range(r.randint(1, 9))) for _ in range(r.randint(low, high))]
    for i in range(r.randint(4, 12), len(words), r.randint(5, 14)):
        words[i] += r.choice([".", ".", ","])
    return " ".join(words).capitalize() + r.choice([".", ".", ""])


def _links(r: random.Random) -> str:
    return "<ul>" + "".join(f'<li><a href="/x">{_words(r, 1, 4)}</a></li>' for _ in range(r.randint(2, 12))) + "</ul>"


def _around(r: random.Random, kind: str, plain: bool) -> str:
    tag = r.choice(_TAGS.get(kind, ["div"])) if not plain and r.random() < 0.7 else r.choice(["div", "section"])
    token = r.choice(OTHER_TOKENS[kind])
    name = f' {r.choice(["class", "id"])}="{token}{r.choice(["", "", "-box", " x1", "_2"])}"' if tag in ("div", "section") or r.random() < 0.3 else ""
    if kind == "menu":
        inner = _links(r) if r.random() < 0.8 else f"<p>{_words(r, 1, 6)}</p>"
    elif kind == "sidebar":
        inner = f"<h3>{_words(r, 1, 4)}</h3>" + (_links(r) if r.random() < 0.6 else f"<p>{_words(r, 5, 60)}</p>")
    elif kind == "form":
        inner = f"<label>{_words(r, 1, 3)}</label><input name=q><button>{_words(r, 1, 2)}</button>" + (f"<p>{_words(r, 3, 20)}</p>" if r.random() < 0.4 else "")
    elif kind == "comments":
        inner = f"<h3>{_words(r, 1, 3)}</h3>" + "".join(
            f'<{t}{n}><p>{_words(r, 2, 80)}</p></{t}>' for t, n in [(r.choice(["div", "li", "article"]), r.choice(["", ' class="comment"']))
                                                                     for _ in range(r.randint(1, 6))])
    else:
        inner = r.choice([_words(r, 2, 40), f"<p>{_words(r, 2, 40)}</p>", f'{_words(r, 1, 8)} <a href="/y">{_words(r, 1, 3)}</a>'])
    return f"<{tag}{name}>{inner}</{tag}>"


def _article(r: random.Random) -> str:
    close = "</p>" if r.random() < 0.7 else ""
    parts = [f"<h1>{_words(r, 2, 12)}</h1>"] if r.random() < 0.8 else []
    for _ in range(r.randint(1, 12)):
        kind = r.random()
        if kind < 0.75:
            text = _words(r, *r.choice([(1, 3), (3, 15), (15, 60), (60, 250)]))
            parts.append(f"<p>{'<b>' if r.random() < 0.1 else ''}{text}{'<br>' if r.random() < 0.1 else ''}{close}")
        elif kind < 0.83:
            parts.append(f"<h2>{_words(r, 1, 8)}</h2>")
        elif kind < 0.9:
            parts.append("<ul>" + "".join(f"<li>{_words(r, 2, 25)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
        elif kind < 0.95:
            parts.append(f"<blockquote><p>{_words(r, 5, 50)}</p></blockquote>")
        else:
            parts.append(f"<table><tr><td>{_words(r, 1, 5)}</td><td>{_words(r, 1, 5)}</td></tr></table>")
    return "".join(parts)


def labelled_page(seed: int) -> tuple[str, tuple[int, int], list[tuple[int, int]]]:
    """A page, where its article lies, and where parts inside the article lie that do not belong to it."""
    r = random.Random(seed)
    plain = r.random() < 0.4
    before = [_around(r, k, plain) for k in ["menu", "notice", "advert", "form", "sidebar"] if r.random() < (0.8 if k == "menu" else 0.35)]
    after = [_around(r, k, plain) for k in ["comments", "sidebar", "advert", "form", "notice", "footer"] if r.random() < (0.8 if k == "footer" else 0.4)]
    r.shuffle(before)
    tag = "div" if plain else r.choice(["article", "main", "article", "section", "div"])
    name = f' class="{r.choice(MAIN_TOKENS)}"' if r.random() < (0.6 if tag in ("div", "section") else 0.3) else ""
    if tag in ("article", "main") and r.random() < 0.4:       # states of the whole page are often noted on its article
        other = r.choice(OTHER_TOKENS[r.choice(list(OTHER_TOKENS))])
        name = f' class="{r.choice(["", "post ", "entry "])}{r.choice(["has-", "no-", "with-", ""])}{other}{r.choice(["", "-open"])}"'
    article, inside = f"<{tag}{name}>" + _article(r), []
    for kind in ["advert", "sidebar", "comments", "form"]:
        if r.random() < 0.12:
            start = len(article)
            article += _around(r, kind, plain)
            inside.append((start, len(article)))
            if r.random() < 0.6:
                article += f"<p>{_words(r, 5, 80)}</p>"
    article += f"</{tag}>"
    wrap = r.random() < 0.4
    head = "<html><head><title>t</title></head><body>" + ('<div id="page">' if wrap else "") + "".join(before)
    page = head + article + "".join(after) + ("</div>" if wrap else "") + ("</body></html>" if r.random() < 0.9 else "")
    return page, (len(head), len(head) + len(article)), [(len(head) + a, len(head) + b) for a, b in inside]
