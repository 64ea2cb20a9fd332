"""A web page as a tree of its blocks, with figures about each of them.

Only elements that start a block are nodes; each run of text between them is a leaf.
Nodes are numbered in page order, so a node's descendants are the ones from its own
number up to ``end``.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np

#: A comment, a start or end tag with its attributes, or a declaration. Each may also end with the page.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+|["'])*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""display\s*:\s*none|(?<![\w-])hidden(?![\w-])|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 pre".split())
BLOCKS = TEXT_BLOCKS | set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup html legend li main menu nav ol search section summary table tbody td tfoot th thead tr ul""".split())
#: Their content is never shown as text: up to the end tag it isn't even markup, or it belongs to a control or a drawing.
UNPARSED = set("script style textarea title iframe noscript noembed noframes xmp".split())
NOT_TEXT = set("audio button canvas datalist head object option select svg template video".split())
#: An element of the first kind ends an open one of the second, unless one of the third lies between.
LISTS, TABLE = {"ul", "ol", "menu", "dl", "table", "td", "th"}, {"table"}
ENDS_OPEN = {"li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, LISTS), "dd": ({"dt", "dd"}, LISTS), "td": ({"td", "th"}, TABLE),
             "th": ({"td", "th"}, TABLE), "tr": ({"tr"}, TABLE), "tbody": ({"thead", "tbody", "tfoot"}, TABLE), "tfoot": ({"thead", "tbody"}, TABLE)}
STOPS = re.compile(r"[.!?…。！？](?=\s|$)")


def name_parts(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag and the words of an element's class, id and role."""
    words = {word.lower() for names in NAMES.findall(attributes) for word in NAME_PARTS.findall(names)}
    if attributes and HIDDEN.search(attributes):
        words.add("hidden")
    return (f"<{tag}>", *sorted(words))


@dataclass
class Page:
    """``text`` is None for elements. ``chars``, ``linked`` (of these, within links),
    ``stops`` and ``controls`` count what stands directly in a node."""
    parent: list[int]
    end: list[int]
    element: list[tuple[str, str]]
    text: list[str | None]
    linked: list[int]
    controls: list[int]

    @classmethod
    def parse(cls, html: str | None) -> Page:
        page = cls([-1], [0], [("html", "")], [None], [0], [0])
        stack, opened = [0], Counter()  # open blocks; only the first is always there
        pieces: list[str] = []
        in_link, linked, unseen, at, html = False, 0, 0, 0, html or ""

        def add(element, text, linked=0):
            page.parent.append(stack[-1])
            page.end.append(len(page.parent))
            page.element.append(element)
            page.text.append(text)
            page.linked.append(linked)
            page.controls.append(0)

        def end_text():
            nonlocal linked
            if pieces:
                text = " ".join("".join(pieces).split())
                if text:
                    add(("", ""), text, min(linked, len(text)))
                pieces.clear()
            linked = 0

        def close(count):
            nonlocal unseen
            end_text()
            for node in stack[len(stack) - count:]:
                page.end[node] = len(page.parent)
                tag = page.element[node][0]
                opened[tag] -= 1
                unseen -= tag in NOT_TEXT
            del stack[len(stack) - count:]

        def close_nearest(tags, within):
            """Ends the innermost open element of these, if none of ``within`` is open inside it."""
            if any(opened[tag] for tag in tags):
                for count, node in enumerate(reversed(stack), 1):
                    tag = page.element[node][0]
                    if tag in tags:
                        return close(count)
                    if tag in within:
                        return None

        while at < len(html):
            found = MARKUP.search(html, at)
            until = found.start() if found else len(html)
            if until > at and not unseen:
                piece = html[at:until]
                piece = unescape(piece) if "&" in piece else piece
                pieces.append(piece)
                linked += in_link and len(piece.strip())
            if not found:
                break
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                if tag == "a":
                    in_link = False
                elif tag in BLOCKS or tag in NOT_TEXT:
                    end_text()
                    close_nearest({tag}, set() if tag in ENDS_OPEN or tag == "table" else {"td", "th", "table"})
            elif tag in UNPARSED:
                page.controls[stack[-1]] += tag == "textarea"
                found = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                at = found.start() if found else len(html)
            elif tag in BLOCKS or tag in NOT_TEXT:
                end_text()
                if tag in BLOCKS and page.element[stack[-1]][0] in TEXT_BLOCKS:
                    close(1)
                if tag in ENDS_OPEN:
                    close_nearest(*ENDS_OPEN[tag])
                add((tag, found[3]), None)
                page.controls[-1] += tag in ("button", "select")
                stack.append(len(page.parent) - 1)
                opened[tag] += 1
                unseen += tag in NOT_TEXT
            elif tag == "br" or tag == "hr":
                pieces.append(" ")
            elif tag == "a":
                in_link = True
            elif tag == "input":
                page.controls[stack[-1]] += 1
        end_text()
        close(len(stack))
        return page

    def figures(self, score: list[float]) -> np.ndarray:
        """A row for each node: what its names say (``score`` has a number for each
        node), how much text it and its neighbours have, how dense that is, and where it stands."""
        n = len(self.parent)
        node, parent, end = np.arange(n), np.array(self.parent), np.array(self.end)
        parent[0] = 0
        own, low, high, depth = np.array(score), list(score), list(score), [0] * n
        for i in range(1, n):
            above = self.parent[i]
            low[i], high[i], depth[i] = min(low[i], low[above]), max(high[i], high[above]), depth[above] + 1
        chars = [len(text) if text else 0 for text in self.text]
        direct = np.array([chars, self.linked, [text is not None for text in self.text],
                           [len(STOPS.findall(text)) if text else 0 for text in self.text], self.controls], float)
        upto = np.concatenate([np.zeros((5, 1)), direct.cumsum(axis=1)], axis=1)
        size, links, leaves, stops, controls = upto[:, end] - upto[:, node]
        siblings = np.bincount(parent[1:], minlength=n)[parent]
        place = np.zeros(n)
        order = np.argsort(parent[1:], kind="stable") + 1
        first = np.searchsorted(parent[order], parent[order])
        place[order] = np.arange(n - 1) - first
        total, around = max(size[0], 1), np.maximum(size[parent], 1)
        return np.column_stack([
            own, own[parent], low, high, np.log1p(size), links / np.maximum(size, 1), np.log1p(size / (end - node)), size / total,
            size / around, depth, np.log1p(siblings), place / np.maximum(siblings, 1), np.log1p(around / np.maximum(siblings, 1)),
            upto[0, node] / total, stops / np.maximum(leaves, 1), np.log1p(controls), direct[2], links[parent] / around,
            np.log1p(size / np.maximum(leaves, 1)), np.log1p(around)])
