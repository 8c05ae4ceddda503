"""HTML pages as trees of block elements with their text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
SILENT = set("script style template iframe object svg select textarea button noscript noframes audio video canvas".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: A start tag ends an open element of these kinds, unless one of the second kinds was opened in between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
ENDS |= {"tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
SPACE = re.compile(r"[ \t\n\r\f\v ]+")


@dataclass
class Node:
    """One block element; ``parent`` is the index of its parent, -1 for the page."""

    tag: str
    parent: int
    depth: int
    attributes: dict[str, str | None] = field(default_factory=dict)


class PageTree(HTMLParser):
    """``nodes`` in page order, and ``texts``: (node, block, in a link, text) in page order."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", -1, 0)]
        self.texts: list[tuple[int, int, bool, str]] = []
        self._open: list[tuple[str, int]] = [("page", 0)]
        self._count: dict[str, int] = {}
        self._block = 0
        self.feed(html)
        self.close()

    def _pop_to(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is open inside it."""
        if not any(self._count.get(tag) for tag in tags):
            return
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] in within:
                return
            if self._open[at][0] in tags:
                for tag, _ in self._open[at:]:
                    self._count[tag] -= 1
                del self._open[at:]
                self._block += 1
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._pop_to({"p"})
            if tag in ENDS:
                self._pop_to(*ENDS[tag])
            if tag == "body":
                self._pop_to({"head"})
            self._block += 1
            parent = self._open[-1][1]
            self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, dict(attrs)))
        if tag == "br":
            self.handle_data(" ")
        if tag not in EMPTY:
            self._count[tag] = self._count.get(tag, 0) + 1
            self._open.append((tag, len(self.nodes) - 1 if tag in BLOCKS else self._open[-1][1]))

    def handle_endtag(self, tag: str) -> None:
        block = self._block
        self._pop_to({tag}, frozenset() if tag in BLOCKS else BLOCKS)
        if tag not in BLOCKS:
            self._block = block

    def handle_data(self, data: str) -> None:
        if not any(self._count.get(tag) for tag in SILENT):
            self.texts.append((self._open[-1][1], self._block, self._count.get("a", 0) > 0, data))

    def text_of(self, kept: list[bool]) -> str:
        """The text of the kept nodes: white space as one space within a block, an empty line between blocks."""
        blocks: dict[int, list[str]] = {}
        for node, block, _, data in self.texts:
            if kept[node]:
                blocks.setdefault(block, []).append(data)
        trimmed = (SPACE.sub(" ", "".join(parts)).strip() for parts in blocks.values())
        return "\n\n".join(text for text in trimmed if text)
