"""Text blocks of an HTML page, each with the elements around it."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s
samp small span strike strong sub sup time tt u var wbr""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(("article", "main"))
# Elements that hold no part of an article, and words of class names and ids that suggest so.
ASIDE = frozenset("""nav header footer aside script style noscript template menu dialog button select textarea iframe
svg canvas object head title""".split())
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related
reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
SPACE = re.compile(r"\s+")


class PageBlocks(HTMLParser):
    """Reads a page into ``blocks``: (path of element signatures, text, suspects) in page order.

    A signature is the tag name and its class and id.  Text in elements of ``ASIDE`` is left out; of a header within an
    article the headings stay.  Suspects are the paths of the forms and elements with a name of ``ASIDE_NAMES`` around
    the text: most stand beside the article, but some are wrappers of the whole page (``has-sidebar``).
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, tuple[str, ...]]] = []
        self.paths: list[str] = []
        self.blocks: list[tuple[str, str, tuple[str, ...]]] = []
        self.words: list[str] = []
        self.at: tuple[str, tuple[str, ...]] = ("", ())
        self.heads: Counter[tuple[str, str]] = Counter()
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.words)).strip()
        if text:
            self.blocks.append((self.at[0], text, self.at[1]))
        self.words = []

    def article_blocks(self, fixed: set[tuple[str, str]]) -> list[tuple[str, str]]:
        """Path and text of the blocks that are neither ``fixed`` nor beside the article.

        A suspect is a wrapper, and its text stays, if it outweighs the text outside all suspects and has the page's
        main heading or article in it, or if it outweighs that text ninefold.
        """
        blocks, wrappers = [b for b in self.blocks if b[:2] not in fixed], set()
        while True:
            free, held = 0, Counter()
            for _, text, suspects in blocks:
                left = set(suspects) - wrappers
                free += 0 if left else len(text)
                held.update(dict.fromkeys(left, len(text)))
            headed = {s for s in held if any(self.heads[s, tag] == 1 for tag in ("h1", *ARTICLES))}
            found = [s for s in held if held[s] > free * (1 if s in headed else 9)]
            if not found:
                return [(path, text) for path, text, suspects in blocks if wrappers.issuperset(suspects)]
            wrappers.add(max(found, key=lambda s: (s in headed, held[s], s)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()
        named = dict(attrs)
        label = f"{named.get('class') or ''} {named.get('id') or ''}".lower().strip()
        names = set(re.split(r"[^a-z]+", label))
        above = self.open[-1] if self.open else ("", "", False, ())
        in_article = any(o[0] in ARTICLES for o in self.open)
        path = f"{above[1]}/{tag}.{label}" if label else f"{above[1]}/{tag}"
        aside = tag in ASIDE or (named.get("role") or "").lower() in ASIDE_ROLES or "hidden" in named
        called_aside = not names.isdisjoint(ASIDE_NAMES)
        suspect = tag == "form" or called_aside and tag not in ARTICLES and tag not in ("html", "body")
        if tag == "h1" or tag in ARTICLES and not called_aside:
            self.heads.update((s, tag) for s in set(above[3]))
        if tag in HEADINGS and in_article and above[0] in ("header", "hgroup") and not aside and not suspect:
            self.open.append((tag, path, False, ()))
        else:
            self.open.append((tag, path, above[2] or aside, (*above[3], path) if suspect else above[3]))
        self.paths.append(path)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            if not self.words:
                self.at = (next((o[1] for o in reversed(self.open) if o[0] not in INLINE), ""),
                           self.open[-1][3] if self.open else ())
            self.words.append(data)
