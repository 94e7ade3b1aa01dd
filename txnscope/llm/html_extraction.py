"""Main text of web pages by consensus of their hosts.

Pages of one host share a layout. Every page scores its own containers by the running text in them, widens the best
one to the whole article, and votes for the path of tags and classes to it. Each host's most-voted path is then read from all its pages. A page
without that path falls back on its own article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from txnscope.llm.page_structure import Page, read_page
from txnscope.llm.url_filters import url_host
from txnscope.sources.sinks import checkpointed

#: Up to this many hosts, the winning paths (about 100 bytes each) are broadcast; beyond it they are joined.
BROADCAST_HOSTS = 200_000
#: Lines that stand below a page, not in its article.
PAGE_NOTICE = re.compile(r"©|all rights reserved", re.IGNORECASE)


def best_container(page: Page) -> int:
    """The container with most running text: a block counts in full where it stands and half one level up; links don't count."""
    scores = [0.0] * len(page.containers)
    for container, text, linked in page.blocks:
        running = max(0, len(text) - linked)
        scores[container] += running
        if (parent := page.containers[container][0]) >= 0:
            scores[parent] += running / 2
    return max(range(len(scores)), key=scores.__getitem__)


def container_totals(page: Page) -> list[list[int]]:
    """For each container with all inside it: its characters, those in links, and its page notices."""
    totals = [[0, 0, 0] for _ in page.containers]
    for container, text, linked in page.blocks:
        for k, n in enumerate((len(text), linked, PAGE_NOTICE.search(text) is not None)):
            totals[container][k] += n
    for k in range(len(totals) - 1, 0, -1):  # a parent comes before its children
        for j, n in enumerate(totals[k]):
            totals[page.containers[k][0]][j] += n
    return totals


def article_container(page: Page) -> int:
    """The container of the whole article around the best one.

    That is the enclosing article or main element. From there it is the highest container, up to the outermost such
    element, that adds mostly running text and no page notice. Without such an element, the search goes up to the page.
    """
    totals = container_totals(page)
    around = [best_container(page)]
    while (parent := page.containers[around[-1]][0]) >= 0:
        around.append(parent)
    marked = [k for k, container in enumerate(around) if page.tag(container) in ("article", "main")] or [0, len(around) - 1]
    chosen = around[marked[0]]
    for wider in around[marked[0] + 1 : marked[-1] + 1]:
        characters, linked, notices = (a - b for a, b in zip(totals[wider], totals[chosen], strict=True))
        if characters > 2 * linked and not notices:
            chosen = wider
    return chosen


def containers_at(page: Page, path: str) -> set[int]:
    """The containers with ``path`` that hold the article: the one with most running text, and its likes.

    Where an article's layout gives it no class of its own, a page notice or a list of links can have the same path.
    """
    found, totals = page.at_path(path), container_totals(page)
    running = lambda k: totals[k][0] - totals[k][1]
    most = max(found, key=running, default=None)
    return {k for k in found if k == most or totals[k][0] > 2 * totals[k][1] and not totals[k][2]}


def main_text(page: Page, path: str | None) -> str:
    """The blocks of the article at ``path``, one per line; those of the page's own article if nothing stands there."""
    chosen = containers_at(page, path) if path is not None else set()
    chosen = chosen or {article_container(page)}
    for k, (parent, _) in enumerate(page.containers):  # a parent comes before its children
        if parent in chosen:
            chosen.add(k)
    return "\n".join(text for container, text, _ in page.blocks if container in chosen)


@F.pandas_udf(StringType())
def best_path(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for sources in batches:
        pages = (read_page(source or "") for source in sources)
        yield pd.Series([page.path(article_container(page)) if page.blocks else None for page in pages], dtype="object")


@F.pandas_udf(StringType())
def text_at_path(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for sources, paths in batches:
        yield pd.Series([main_text(read_page(source or ""), path) for source, path in zip(sources, paths, strict=True)], dtype="object")


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The most-voted container path of every host, null without votes; ties go to the first path in order."""
    votes = pages.select(url_host(F.col(url_col)).alias("host"), best_path(F.col(html_col)).alias("path"))
    counted = votes.groupBy("host", "path").count()
    # Pages without text don't vote. A filter on the path would read every page twice.
    vote = F.when(F.col("path").isNotNull(), F.struct(-F.col("count"), "path"))
    return counted.groupBy("host").agg(F.min(vote)["path"].alias("path"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return the id, URL and main text of every page; ``text`` is empty where there is none.

    Character references are decoded, white space inside a block becomes one space, and blocks stand in page
    order, one per line. Null HTML counts as empty. Pages without a host share a layout vote. Repeated rows are
    extracted alike, other columns are not read, and an empty table gives an empty result.
    """
    winners = checkpointed(host_paths(pages, url_col, html_col))
    if winners.count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)
    own = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("source"), url_host(F.col(url_col)).alias("host"))
    return own.join(winners, "host", "left").select(id_col, url_col, text_at_path("source", "path").alias("text"))
