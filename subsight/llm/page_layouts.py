"""Invented web pages whose main text is known, to learn page layouts from.

Each page has an article in one of many usual structures, and around or within it the
furniture that pages have: menus, headers, footers, sidebars, notices, adverts, forms and
comments. Elements have telling tags, telling names, both or neither. Words are random
letters, so that nothing depends on a language or on the pages to be read later.
"""

from __future__ import annotations

from random import Random

#: Stands at the start of every block of main text.
MARK = "\ue000"

MAIN_NAMES = """article content post entry story text body main page single prose markdown blog news detail
    document reader wiki chapter lesson copy description""".split()
NEUTRAL_NAMES = """wrapper container row col column inner outer grid block box section site layout left right center
    wrap area clearfix flex primary holder module""".split()
#: Tags and names of each kind of furniture.
FURNITURE = {
    "menu": ("nav ul div", "nav menu navigation navbar breadcrumb breadcrumbs links topbar tabs toc pagination pager skip categories"),
    "header": ("header div", "header masthead top logo brand banner head hero title branding"),
    "footer": ("footer div", "footer bottom copyright legal colophon foot credits imprint"),
    "sidebar": ("aside div section", "sidebar side widget related recommended popular trending recent archive tags more teaser secondary rail"),
    "notice": ("div aside section dialog", "cookie cookies consent gdpr notice alert popup modal overlay message privacy warning paywall hidden disclaimer"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored sponsor promo promotion adsense outbrain taboola commercial"),
    "form": ("form", "form newsletter subscribe search login signup contact register subscription"),
    "share": ("div ul aside", "share social sharing follow buttons like tools toolbar"),
    "comments": ("section div ol ul", "comments comment replies reply responses discussion disqus respond commentlist thread feedback"),
}


class LayoutWriter:
    """Writes one page for each seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def words(self, most: int) -> str:
        """Between one and ``most`` words, short texts as often as long ones; some with stops."""
        n = int(most ** self.random.random())
        every = self.random.choice([5, 9, 14, 1000])
        letters = "".join(self.random.choices("aeinorstlduhcmg", k=4 * n + 8))
        out, at = [], 0
        for i in range(n):
            size = self.random.randint(1, 7)
            at = (at + size) % (len(letters) - 7)
            out.append(letters[at:at + size] + ("." if i % every == every - 1 or i == n - 1 and every < 1000 else ""))
        return " ".join(out)

    def links(self, separator: str = "") -> str:
        link = lambda: f'<a href="/{self.words(2)}">{self.words(4)}</a>'
        if self.chance(0.7):
            return "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(self.random.randint(1, 12))) + "</ul>"
        return separator.join(link() for _ in range(self.random.randint(1, 12)))

    def element(self, tag: str, names: list[str], inner: str, named: float = 0.85) -> str:
        """An element with one or two of the names as its class or id, or without."""
        attributes = ""
        if names and self.chance(named):
            chosen = self.random.sample(names, min(len(names), self.random.choice([1, 1, 2])))
            joined = self.random.choice(["-", "_", " "]).join([*chosen, *self.random.sample(NEUTRAL_NAMES, self.random.choice([0, 0, 1]))])
            attributes = f' {self.random.choice(["class", "class", "id"])}="{joined}"'
        return f"<{tag}{attributes}>{inner}</{tag}>"

    def furniture(self, kind: str) -> str:
        tags, names = (words.split() for words in FURNITURE[kind])
        tag = self.random.choice(tags)
        prose = lambda most: self.element("p", [], self.words(most)) if self.chance(0.5) else self.words(most)
        title = self.element(self.random.choice(["h2", "h3", "h4", "div"]), [], self.words(5)) if self.chance(0.5) else ""
        if kind == "menu":
            inner = self.links(" | ")
        elif kind == "header":
            inner = self.element(self.random.choice(["h1", "div", "p"]), [], self.words(5)) + (self.links(" ") if self.chance(0.5) else "")
        elif kind == "footer":
            inner = f"&copy; {prose(25)}" + (self.links(" &middot; ") if self.chance(0.5) else "")
        elif kind == "form":
            inner = f'{title}{prose(12)}<input name="q">' + ("<button>Go</button>" if self.chance(0.6) else "")
        elif kind == "comments":
            one = lambda: self.element(self.random.choice(["div", "li", "article"]), names, f"<b>{self.words(2)}</b>{prose(80)}", 0.6)
            inner = title + "".join(one() for _ in range(self.random.randint(1, 8)))
        elif kind == "sidebar":
            inner = title + (self.links() if self.chance(0.6) else "".join(prose(40) for _ in range(self.random.randint(1, 4))))
        elif kind == "share":
            inner = title + self.links(" ")
        else:
            inner = title + prose(30) + (f'<a href="/x">{self.words(4)}</a>' if self.chance(0.4) else "") + ("<button>OK</button>" if self.chance(0.3) else "")
        telling = tag in ("nav", "header", "footer", "aside", "form")
        return self.element(tag, names, inner, 0.5 if telling else 0.97)

    def passage(self) -> str:
        """A block of main text."""
        text = lambda most=150: MARK + self.words(most)
        kind = self.random.random()
        if kind < 0.7:
            return f"<p>{text()}</p>"
        if kind < 0.76:
            return f"<p><b>{text()}<br>"  # left open, as many pages do
        if kind < 0.84:
            return f"<h{self.random.randint(2, 4)}>{text(12)}</h2>"
        if kind < 0.9:
            return "<ul>" + "".join(f"<li>{text(30)}</li>" for _ in range(self.random.randint(1, 6))) + "</ul>"
        if kind < 0.93:
            return f"<blockquote>{text()}</blockquote>"
        if kind < 0.95:
            return "<table>" + "".join(f"<tr><td>{text(4)}</td><td>{text(4)}</td></tr>" for _ in range(3)) + "</table>"
        if kind < 0.97:
            return f'<p>{text(40)} <a href="/x">{self.words(6)}</a> {self.words(40)}</p>'
        return f"<div>{text()}</div>"

    def page(self) -> str:
        blocks = [self.passage() for _ in range(int(self.random.choice([40, 40, 300]) ** self.random.random()))]
        if self.chance(0.08):
            blocks = [f"{MARK}{self.words(150)}<br>" for _ in blocks]
        if self.chance(0.7):
            blocks.insert(0, f"<h1>{MARK}{self.words(12)}</h1>")
        for kind in ("advert", "share", "form", "sidebar", "notice"):
            if self.chance(0.12):
                blocks.insert(self.random.randint(1, len(blocks)), self.furniture(kind))
        if self.chance(0.1):
            blocks.append(self.furniture("comments"))
        tag = self.random.choice(["article", "article", "main", "div", "div", "section", "td"])
        inner = self.element(tag, MAIN_NAMES, "".join(blocks), 0.4 if tag in ("article", "main") else 0.85)
        around = lambda inner, kinds: "".join(parts) if (parts := [self.furniture(k) for k in kinds if self.chance(0.35)]) else ""
        for _ in range(self.random.choice([0, 0, 1, 2, 3])):
            inner = around(inner, ("menu", "advert", "notice")) + inner + around(inner, ("sidebar", "comments", "share", "advert", "form"))
            inner = self.element(self.random.choice(["div", "div", "main", "section"]), NEUTRAL_NAMES + MAIN_NAMES[:6], inner, 0.7)
        before = [self.furniture(k) for k in ("notice", "header", "menu", "advert", "form") if self.chance(0.5)]
        after = [self.furniture(k) for k in ("comments", "sidebar", "advert", "menu", "notice") if self.chance(0.25)]
        after += [self.furniture("footer")] * self.chance(0.8)
        body = "".join([*before, inner, *after])
        if self.chance(0.08):  # a bare text
            body = "".join(self.passage() for _ in range(self.random.randint(1, 6)))
        if self.chance(0.03):
            body = f'<form action="/">{body}</form>'
        return f"<!DOCTYPE html><html><head><title>{self.words(8)}</title></head><body>{body}</body></html>"
