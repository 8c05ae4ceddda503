"""Example pages of many layouts, with the main text marked, to learn extraction from.

The layouts and names below are the common ones of news sites, blogs, forums and
shops; words are random, so that only structure can be learned.  ``data-main``
marks elements of the main text and ``data-drop`` what stands inside it without
belonging to it.
"""

from __future__ import annotations

import random

MAIN = "article content post entry story main body text post-content entry-content article-body main-content page-content story-body".split()
CHROME = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs main-menu topnav pagination".split(),
    "header": "header masthead banner site-header top branding".split(),
    "footer": "footer site-footer bottom copyright legal".split(),
    "aside": "sidebar aside widget related recommended popular trending more-stories left-col right-col tags author-bio".split(),
    "advert": "ad ads advert advertisement sponsored sponsor promo banner-ad adsbygoogle".split(),
    "notice": "cookie cookies notice consent gdpr popup modal alert cookie-banner newsletter-popup paywall".split(),
    "comments": "comments comment-list discussion replies disqus_thread respond reader-comments responses".split(),
    "form": "newsletter subscribe search login signup search-form contact".split(),
    "share": "share social sharing share-buttons follow".split(),
}
TAGS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "comments": "section", "form": "form"}
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo xu ya ze ко ми на 中 文 ä é".split()


class PageMaker:
    """Makes one marked page after another."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        pick = self.random
        words = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) + pick.choice(["", "", "", "", ",", "."]) for _ in range(pick.randint(low, high))]
        return " ".join(words)

    def element(self, tag: str, inside: str, names: list[str] = (), mark: str = "") -> str:
        kind = self.random.choice(["class", "class", "id"])
        other = self.random.choice(["", "", " row", " col-8", " clearfix", " wrap"])
        names = f' {kind}="{self.random.choice(names)}{other if kind == "class" else ""}"' if names else ""
        return f"<{tag}{names}{mark}>{inside}</{tag}>"

    def links(self) -> str:
        items = [f'<a href="/">{self.words(1, 4)}</a>' for _ in range(self.random.randint(2, 9))]
        return self.random.choice([lambda: f"<ul><li>{'</li><li>'.join(items)}</li></ul>", lambda: " | ".join(items), lambda: f"<p>{' '.join(items)}</p>"])()

    def chrome(self, kind: str, mark: str = "") -> str:
        pick = self.random
        prose = lambda: "".join(f"<p>{self.words(2, 40)}</p>" for _ in range(pick.randint(1, 3)))
        inside = {
            "nav": self.links,
            "header": lambda: f"<h1>{self.words(1, 4)}</h1>" + pick.choice(["", self.links(), prose()]),
            "footer": lambda: pick.choice([self.words(3, 25), prose(), self.links() + self.words(2, 9)]),
            "aside": lambda: f"<h3>{self.words(1, 4)}</h3>" + pick.choice([self.links(), prose(), self.words(4, 30)]),
            "advert": lambda: pick.choice([self.words(2, 30), prose(), f'<a href="/">{self.words(2, 12)}</a>']),
            "notice": lambda: pick.choice([self.words(4, 40), prose()]),
            "comments": lambda: f"<h3>{self.words(1, 3)}</h3>" + "".join(
                self.element(pick.choice(["div", "li", "article"]), pick.choice([prose(), self.words(3, 60)]), ["comment", "reply", "comment-body"]) for _ in range(pick.randint(1, 5))
            ),
            "form": lambda: f"<label>{self.words(1, 5)}</label><input>" + pick.choice(["", prose()]),
            "share": self.links,
        }[kind]()
        own = TAGS.get(kind, "div")
        if own != "div" and pick.random() < 0.5:
            return self.element(own, inside, CHROME[kind] if pick.random() < 0.5 else [], mark)
        return self.element(pick.choice(["div", "div", "section", "aside"]), inside, CHROME[kind], mark)

    def prose(self, mark: str = "") -> str:
        pick = self.random
        parts = [f"<h1{mark}>{self.words(2, 12)}</h1>"] if pick.random() < 0.8 else []
        for _ in range(pick.choice([1, 1, 2, 4, 8, 15])):
            part = pick.choices(["p", "h2", "ul", "blockquote", "pre", "table", "figure", "div"], [12, 2, 1, 1, 1, 1, 1, 1])[0]
            text = self.words(1, pick.choice([6, 40, 150]))
            link = f' <a href="/">{self.words(1, 3)}</a> ' if pick.random() < 0.2 else ""
            inside = {
                "ul": f"<li>{text}</li><li>{self.words(1, 20)}</li>", "blockquote": f"<p>{text}</p>", "figure": f"<img><figcaption>{text}</figcaption>",
                "table": f"<tr><th>{self.words(1, 2)}</th><td>{self.words(1, 5)}</td></tr><tr><td>{text}</td></tr>",
            }.get(part, text + link)
            parts.append(f"<{part}{mark}>{inside}</{part}>")
        return "".join(parts)

    def page(self) -> str:
        pick, main = self.random, " data-main"
        layout = pick.choices(["article", "named", "main", "bare", "plain"], [5, 6, 2, 2, 0.3])[0]
        if layout == "plain":
            return pick.choice([self.words(1, 80), self.prose(main)])
        body = self.prose(main if layout == "bare" else "")
        if layout != "bare":
            for _ in range(pick.choice([0, 0, 0, 1, 2])):
                kind = pick.choice(["advert", "aside", "share", "form", "notice", "comments", "nav"])
                extra = self.chrome(kind, " data-drop")
                cut = pick.choice([0, len(body), *[i for i in range(len(body)) if body.startswith("<p>", i)]])
                body = body[:cut] + extra + body[cut:]
            tag = "div" if layout == "named" else layout
            body = self.element(pick.choice([tag, tag, "section"]) if layout == "named" else tag, body, MAIN if layout == "named" or pick.random() < 0.3 else [], main)
        some = lambda kinds: "".join(self.chrome(k) for k in kinds if pick.random() < 0.5)
        beside, after = some(["aside"]), some(["share", "aside", "comments", "advert", "form"])
        body = pick.choice([beside + body, body + beside]) + after
        if pick.random() < 0.5:
            body = self.element(pick.choice(["div", "div", "main"]), body, ["container", "wrapper", "page", "layout", "site"])
        before = [self.chrome(k) for k in ("notice", "header", "nav", "advert") if pick.random() < 0.55]
        pick.shuffle(before)
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>{''.join(before)}{body}{some(['advert', 'notice', 'footer', 'footer'])}</body></html>"
