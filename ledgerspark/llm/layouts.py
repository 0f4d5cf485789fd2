"""Labelled page layouts to learn main-text extraction from.

Pages are composed at random from the parts that web pages have: an article
with headings, paragraphs, lists and tables, and menus, headers, footers, side
bars, notices, adverts, forms and comments around and inside it. Text of the
article is written in ``MAIN`` letters, all other text in other letters, so
every node of the parsed page has a known label.
"""

from __future__ import annotations

import random

MAIN, OTHER = "m", "o"
#: Names that page authors give to the parts, and the tags they use for them.
PARTS = {
    "article": ("article content post entry story main body text", "article main div section"),
    "menu": ("nav menu navbar navigation breadcrumb tabs", "nav div ul"),
    "header": ("header masthead topbar banner branding logo", "header div"),
    "footer": ("footer bottom copyright legal colophon", "footer div"),
    "side": ("sidebar aside related recommended popular widget trending", "aside div section"),
    "notice": ("cookie notice consent banner alert popup modal gdpr", "div section"),
    "advert": ("ad ads advert advertisement sponsor sponsored promo", "div aside ins"),
    "form": ("newsletter subscribe signup search login form", "form div"),
    "comments": ("comments comment replies discussion disqus responses", "section div ol"),
    "share": ("share social follow tags meta byline", "div ul"),
}


class _Page:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, letter: str, least: int, most: int) -> str:
        words = [letter * self.rng.randint(2, 9) for _ in range(self.rng.randint(least, most))]
        for k in range(self.rng.randint(4, 14), len(words), 11):
            words[k] += self.rng.choice(".,")
        return " ".join(words) + self.rng.choice(["", ".", "."])

    def opened(self, part: str) -> tuple[str, str]:
        names, tags = (x.split() for x in PARTS[part])
        tag = self.rng.choice([tags[0], *tags])
        plain = tag in ("div", "section", "ul", "ol", "ins")
        named = self.rng.random() < (0.92 if plain and part != "article" else 0.45)
        name = self.rng.choice(names) + self.rng.choice(["", "", "-box", "-wrap", " clearfix", "_1"])
        return f"<{tag}" + (f' {self.rng.choice(["class", "class", "id"])}="{name}"' if named else "") + ">", f"</{tag}>"

    def links(self, least: int, most: int) -> str:
        link = lambda: f'<a href="/x">{self.words(OTHER, 1, 4)}</a>'
        items = [link() for _ in range(self.rng.randint(least, most))]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if self.rng.random() < 0.7 else " | ".join(items)

    def other(self, part: str) -> str:
        rng, (start, end) = self.rng, self.opened(part)
        text = self.words(OTHER, 2, 30)
        body = {
            "menu": lambda: self.links(3, 12),
            "header": lambda: rng.choice([f"<h1>{self.words(OTHER, 1, 4)}</h1>", text]) + rng.choice(["", self.links(2, 6)]),
            "footer": lambda: rng.choice([text, f"<p>{text}</p>"]) + rng.choice(["", self.links(2, 8)]),
            "side": lambda: f"<h3>{self.words(OTHER, 1, 4)}</h3>" + rng.choice([self.links(3, 9), f"<p>{text}</p>"]),
            "notice": lambda: f"<p>{text}</p><button>{self.words(OTHER, 1, 2)}</button>",
            "form": lambda: f'<label>{self.words(OTHER, 1, 5)}</label><input type="text"><button>{self.words(OTHER, 1, 2)}</button>',
            "comments": lambda: "".join(f'<div class="{rng.choice(["comment", "reply", "item"])}"><b>{self.words(OTHER, 1, 2)}</b><p>{self.words(OTHER, 3, 80)}</p></div>' for _ in range(rng.randint(1, 6))),
            "share": lambda: self.links(2, 5),
        }.get(part, lambda: rng.choice([text, f"<p>{text}</p>", f'<a href="/x">{text}</a>']))()
        return start + body + end

    def article(self) -> str:
        rng = self.rng
        long = rng.choice([5, 40, 120, 300])
        blocks = []
        for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 14, 25])):
            text = self.words(MAIN, 1, long)
            kind = rng.random()
            if kind < 0.78:
                blocks.append(rng.choice([f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>", f'<p>{text} <a href="/y">{self.words(MAIN, 1, 3)}</a> {text}</p>']))
            elif kind < 0.84:
                blocks.append("<ul>" + "".join(f"<li>{self.words(MAIN, 2, 20)}</li>" for _ in range(rng.randint(2, 7))) + "</ul>")
            elif kind < 0.88:
                blocks.append("<table>" + "".join(f"<tr><td>{self.words(MAIN, 1, 3)}</td><td>{self.words(MAIN, 1, 3)}</td></tr>" for _ in range(4)) + "</table>")
            elif kind < 0.94:
                blocks.append(f"<{(t := rng.choice(['h2', 'h3', 'blockquote', 'pre', 'figcaption']))}>{self.words(MAIN, 1, 12)}</{t}>")
            else:
                blocks.append(self.other(rng.choice(["advert", "share", "side", "form"])))
        title = f"<h1>{self.words(MAIN, 1, 14)}</h1>"
        title = rng.choice([title, title, title, f"<header>{title}</header>"])
        start, end = self.opened("article")
        inner = title + "".join(blocks)
        if rng.random() < 0.25:
            inner = title + f'<div class="{rng.choice(["content", "text", "body", "inner"])}">' + "".join(blocks) + "</div>"
        return start + inner + end

    def html(self) -> str:
        rng = self.rng
        above = [self.other(p) for p in ("notice", "header", "menu", "advert", "menu", "form") if rng.random() < 0.45]
        below = [self.other(p) for p in ("share", "advert", "comments", "side", "side", "form", "footer") if rng.random() < 0.45]
        middle = "".join(above) + self.article() + "".join(below)
        for _ in range(rng.choice([0, 0, 1, 2])):
            middle = f'<div class="{rng.choice(["wrapper", "container", "page", "row", "site"])}">{middle}</div>'
        return f"<!DOCTYPE html><html><head><title>{self.words(OTHER, 1, 9)}</title></head><body>{middle}</body></html>"


def labelled_page(seed: int) -> str:
    """The page that belongs to a seed."""
    return _Page(seed).html()
