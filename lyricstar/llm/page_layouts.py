"""Labelled web pages to learn from: layouts with main text and with everything else around it."""

from __future__ import annotations

import random

#: Elements around main text and around other text, outermost first; a dot gives the class.
MAIN = """article|main|main article|div.content|div.post-body|div.entry-content article|section.story|div.article-body|
div.page div.text|td.main|div""".replace("\n", "").split("|")
MAIN_BLOCKS = ("h1", "h2", "p", "p", "p", "p", "p b", "li", "blockquote p", "pre", "td", "div", "figcaption")
OTHER = {
    "before": """nav ul li a|header div.logo|header h1|div.menu a|div.navbar ul li a|div.ad|div.advert p|div.banner|
div.cookie-notice p|div.breadcrumb a|form.search label|header p|div.topbar span|div.notice p|div.alert""",
    "within": """div.ad|aside p|aside div p|aside h3|aside ul li a|aside|div.sponsored p|div.related ul li a|div.share a|form.newsletter p|
form p|form label|form button|div.promo|div.sidebar p|nav a|nav ul li a|footer p|div.newsletter p|div.subscribe p|
section.comments p|section.comments h3|section.comments div.comment p|div.comments p|div.comments div.comment p|
div.comments ul li p|ol.comments li p|section.responses p""",
    "after": """section.comments div.comment p|div.comments ul li p|div.comment p|aside div.widget|aside.sidebar ul li a|div.sidebar p|
div.related ul li a|div.ad|form.reply label|form.login button|footer p|footer|div.footer a|div.copyright|
div.newsletter p|div.cookie-banner p|div.subscribe p""",
}
PAGES = 400


def _text(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words)]
    for k in range(0, words, 9):
        made[k] = made[k].capitalize() + rng.choice([",", "", "", "."])
    return " ".join(made) + rng.choice([".", ".", ".", ""])


def _element(path: str, inner: str) -> str:
    for part in reversed(path.split()):
        tag, _, name = part.partition(".")
        inner = f'<{tag} class="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"
    return inner


def labelled_pages() -> list[tuple[str, set[str]]]:
    """PAGES pages of HTML, each with the texts of its main blocks."""
    rng = random.Random(7)
    pages = []
    for _ in range(PAGES):
        main: set[str] = set()

        def other(where: str, rng: random.Random = rng) -> str:
            paths = OTHER[where].replace("\n", "").split("|")
            out = ""
            for path in rng.sample(paths, rng.randint(1, 4 if where != "within" else 1)):
                wide = path.endswith(" a") or path.endswith("label")
                for _ in range(rng.randint(1, 6) if wide or "comment" in path else 1):
                    text = _text(rng, rng.randint(1, 3) if wide else rng.choice([3, 8, 15, 40]))
                    legal = ("footer" in path or "copyright" in path) and rng.random() < 0.6
                    out += _element(path, "© " + text if legal else text)
            return out

        inner = ""
        for k in range(rng.randint(1, 12)):
            text = _text(rng, rng.choice([1, 5, 12, 30, 60, 120]))
            main.add(text)
            inner += _element("h1" if k == 0 and rng.random() < 0.7 else rng.choice(MAIN_BLOCKS), text)
            if rng.random() < 0.15:
                inner += other("within")
        body = other("before") + _element(rng.choice(MAIN), inner) + other("after")
        if rng.random() < 0.5:
            body += _element("footer", "© " + _text(rng, rng.choice([3, 8, 15])))
        pages.append((f"<html><body>{body}</body></html>", main))
    return pages
