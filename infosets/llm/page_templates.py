"""Main text of web pages by the template that the pages of a host share.

Element signatures that occur equally often on every page form an equivalence class.  Those that occur once on
each are the host's template; being paths, they nest.  Elements that say the same on nearly all pages belong to the
template too and are dropped wherever they stand.  The article is the slot of the template that holds the other text,
found by following the template inwards for as long as that text stays together.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.llm.columns import small_side, written
from infosets.llm.page_blocks import ARTICLES, HEADINGS, PageBlocks
from infosets.session import table

# Pages that are compared at once; larger hosts are split at random.
PAGES = 64


def equivalence_classes(pages: list[PageBlocks]) -> dict[tuple[int, ...], set[str]]:
    """Element signatures by how often they occur on each page."""
    counts = [Counter(p.paths) for p in pages]
    classes = defaultdict(set)
    for path in set().union(*counts):
        classes[tuple(c[path] for c in counts)].add(path)
    return classes


def fixed_slots(pages: list[PageBlocks]) -> set[tuple[str, tuple[str, ...]]]:
    """Element signatures with the texts that they hold on at least three pages and four fifths of all.

    A slot of the template that always says the same is part of it.  All texts under one signature are compared together: a
    paragraph that recurs among others which differ belongs to the articles.  So do headings, as articles may
    share a title.  Copies of one article prove nothing: only pages of which more than a quarter is new count.
    """
    slots = []
    for page in pages:
        held = defaultdict(list)
        for path, text, _ in page.blocks:
            if path.rpartition("/")[2].partition(".")[0] not in HEADINGS:
                held[path].append(text)
        slots.append(sorted((path, tuple(texts)) for path, texts in held.items()))
    size = lambda found: sum(len(text) for _, texts in found for text in texts)
    seen, times, n = set(), Counter(), 0
    for held in sorted(slots, key=lambda found: (-size(found), found)):
        if 4 * size(s for s in held if s not in seen) > size(held):
            n += 1
            times.update(held)
            seen.update(held)
    return {slot for slot, k in times.items() if k >= 3 and 5 * k >= 4 * n}


def article_slot(pages: list[PageBlocks], blocks: list[list[tuple[str, str]]]) -> str:
    """The template element that holds the given blocks of these pages; empty if that is the whole page."""
    template = equivalence_classes(pages).get((1,) * len(pages), set())
    held: Counter[str] = Counter()
    for page in blocks:
        for path, text in page:
            parts = path.split("/")
            for i in range(2, len(parts) + 1):
                held["/".join(parts[:i])] += len(text)
    articles = [p for p in template if p.rpartition("/")[2].partition(".")[0] in ARTICLES and held[p]]
    if articles:
        return max(articles, key=lambda p: (p.rpartition("/")[2].startswith("article"), held[p], p))
    slot, total = "", sum(len(text) for page in blocks for _, text in page)
    while inner := [p for p in template if p.rpartition("/")[0] == slot and held[p] == total]:
        slot = max(inner)
    return slot


def page_texts(htmls: list[str]) -> list[str]:
    """The articles of pages that share a template, blocks joined by an empty line."""
    pages = [PageBlocks(h) for h in htmls]
    fixed = {(path, text) for path, texts in fixed_slots(pages) for text in texts}
    blocks = [p.article_blocks(fixed) for p in pages]
    full = [i for i, page in enumerate(blocks) if page]
    slot = article_slot([pages[i] for i in full], [blocks[i] for i in full])
    return ["\n\n".join(text for path, text in page if not slot or path == slot or path.startswith(f"{slot}/"))
            for page in blocks]


def extract_articles(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, to the pages; an existing column of that name is replaced.

    Pages are compared with others of their host, without its port and in lower case; pages without a host are compared
    with each other.  Null html gives an empty text, as does a page without an article.
    """
    own = pages.drop("text")
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))
    sizes = written(own.select(host.alias("_host")).groupBy("_host").agg(F.ceil(F.count("*") / PAGES).alias("_parts")))
    # The row number deals out equal pages too.
    dealt = F.xxhash64(url_col, html_col, F.monotonically_increasing_id())
    split = (own.withColumn("_host", host).withColumn("_part", dealt).join(small_side(sizes), "_host")
             .withColumn("_part", F.pmod("_part", "_parts")).drop("_parts"))
    schema = own.select("*", F.lit(None).cast("string").alias("text")).schema

    def extract(group: pd.DataFrame) -> pd.DataFrame:
        return group[own_columns].assign(text=page_texts([h or "" for h in group[html_col]]))

    own_columns = own.columns
    return split.groupBy("_host", "_part").applyInPandas(extract, schema)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page and its length."""
    texts = extract_articles(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
