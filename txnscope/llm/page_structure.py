"""A page's text blocks and the containers they stand in, read tolerantly from HTML."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

#: A quote begins a value only after "=". A tag, like a comment, that never ends takes the rest of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup; all of it is left out.
RAW = frozenset("script style title textarea iframe noscript template svg".split())
CONTAINERS = frozenset("body main article section div td blockquote".split())
#: Elements that stand in a line of text, whether their own content is kept or not.
INLINE = RAW | frozenset(
    "a abbr acronym area audio b bdi bdo big button canvas cite code data del dfn em embed font i img input ins kbd label link map mark meta meter "
    "nobr object output param picture progress q rb rp rt ruby s samp select small source span strike strong sub sup time track tt u var video wbr".split())
#: Start tags that end an open element of the same kind first.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("html body main article section div table ul ol dl blockquote td th nav aside header footer form".split())

BOILERPLATE_TAGS = frozenset("nav footer aside button select dialog menu".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu modal nav navbar "
    "navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split())


@dataclass
class Page:
    """``blocks`` are (container, text, link characters); ``containers`` are (parent, kind), the first being the page.

    The kind is the tag with its first class, or None for boilerplate. A parent comes before its children.
    """

    containers: list[tuple[int, str | None]] = field(default_factory=lambda: [(-1, "")])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)

    def tag(self, container: int) -> str:
        return (self.containers[container][1] or "").partition(".")[0]

    def path(self, container: int) -> str | None:
        """The kinds from the page down to a container, each after a slash; None for boilerplate."""
        kinds = []
        while container:
            container, kind = self.containers[container]
            if kind is None:
                return None
            kinds.append(f"/{kind}")
        return "".join(reversed(kinds))

    def at_path(self, path: str) -> list[int]:
        """The containers with a path."""
        kinds = path.split("/")[1:]
        depths = [0]  # how far down the path a container is, or -1 beside it
        for parent, kind in self.containers[1:]:
            above = depths[parent]
            depths.append(above + 1 if 0 <= above < len(kinds) and kinds[above] == kind else -1)
        return [k for k, depth in enumerate(depths) if depth == len(kinds)]


def has_boilerplate_word(name: str) -> bool:
    return not BOILERPLATE_NAMES.isdisjoint(re.split(r"[^a-z]+", name))


def is_plain(name: str) -> bool:
    """Whether a name says what the element is ("sidebar", "comments-area"), not what it has or wraps ("with-sidebar")."""
    return name in BOILERPLATE_NAMES or name.startswith(("comment", "disqus"))


def suspect_names(tag: str, attributes: str) -> list[str]:
    """The names in class, id and role that hint at menus, notices, adverts and the like; a form is a hint by itself."""
    if tag in ("body", "html", "article", "main"):
        return []
    names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split() if attributes else []
    return [name for name in names if has_boilerplate_word(name)] + ["<form>"] * (tag == "form")


def boilerplate_elements(page: Page, suspects: list[tuple[int, list[str]]], block_suspects: list[int], container_suspects: list[int]) -> list[bool]:
    """Which suspects are boilerplate; ``suspects`` are (parent, names), the first standing for none.

    Layouts use the same words for what wraps the article. So a suspect stays if it holds the main element or the
    article, or if its names are layout names: those whose elements together hold most of the page's running text.
    """
    chains: list[frozenset[str]] = [frozenset()]  # the names of a suspect and of those around it
    for parent, names in suspects[1:]:
        chains.append(chains[parent] if chains[parent].issuperset(names) else chains[parent].union(names))
    running = [max(0, len(text) - linked) for _, text, linked in page.blocks]
    plain = [any(map(is_plain, chain)) for chain in chains]
    if not any(n for n, s in zip(running, block_suspects, strict=True) if not plain[s]):
        plain = [False] * len(suspects)  # nothing else has text

    held: dict[str, int] = {}
    whole = unsuspected = 0
    sizes = [0] * len(page.containers)
    for (container, *_), n, s in zip(page.blocks, running, block_suspects, strict=True):
        sizes[container] += n
        unsuspected += 0 if s else n
        if not plain[s]:
            whole += n
            for name in chains[s]:
                held[name] = held.get(name, 0) + n
    layout = tuple(name for name, n in held.items() if 2 * n > whole)

    for k in range(len(sizes) - 1, 0, -1):  # a parent comes before its children
        sizes[page.containers[k][0]] += sizes[k]
    tags = [page.tag(k) for k in range(len(sizes))]
    kept = [k for k, tag in enumerate(tags) if tag == "main"]
    if articles := [k for k, tag in enumerate(tags) if tag == "article"]:
        largest = max(articles, key=lambda k: (not plain[container_suspects[k]], sizes[k]))
        kept += [largest] * (sizes[largest] >= unsuspected)
    wrappers = set()
    for k in kept:
        s = container_suspects[k]
        while s and s not in wrappers:
            wrappers.add(s)
            s = suspects[s][0]

    def is_layout(name: str) -> bool:
        """Also for longer names: "a-widget-title" is one if "a-widget" is, but "a-widget-share" is not."""
        return name in layout or any(name.startswith(known) and not has_boilerplate_word(name[len(known) :]) for known in layout)

    left_out = [False]
    for k, (parent, names) in enumerate(suspects[1:], 1):
        left_out.append(left_out[parent] or k not in wrappers and not all(is_layout(name) for name in names))
    return left_out


def read_page(source: str) -> Page:
    """Split a page into blocks of running text; boilerplate, scripts and markup are left out."""
    page = Page()
    open_: list[tuple[str, int, bool, int, bool]] = [("", 0, False, 0, False)]  # tag, container, left out, suspect, in an article
    open_tags: Counter[str] = Counter()
    suspects: list[tuple[int, list[str]]] = [(-1, [])]
    block_suspects: list[int] = []
    container_suspects = [0]
    text: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if joined := " ".join("".join(text).split()):
            page.blocks.append((open_[-1][1], joined, linked))
            block_suspects.append(open_[-1][3])
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not open_[-1][2]:
            text.append(html.unescape(piece))
            if any(tag == "a" for tag, *_ in open_[-3:]):
                linked += len(piece)

    def close(tags: set[str], scoped: bool) -> None:
        """End the innermost open element of ``tags``, with all inside it."""
        if not any(open_tags[tag] for tag in tags):
            return
        for k in range(len(open_) - 1, 0, -1):
            if open_[k][0] in tags:
                open_tags.subtract(tag for tag, *_ in open_[k:])
                del open_[k:]
                return
            if scoped and open_[k][0] in SCOPES:
                return

    while found := MARKUP.search(source, at):
        add(source[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        if found["end"]:
            close({tag}, scoped=tag in INLINE or tag in SIBLINGS)
        elif tag in RAW:
            ending = re.compile(rf"</{re.escape(tag)}(?![^\s/>])", re.IGNORECASE).search(source, at)
            at = ending.start() if ending else len(source)
        elif tag not in VOID:
            if tag in SIBLINGS or tag not in INLINE:
                close(SIBLINGS.get(tag, {"p"}), scoped=True)
            _, container, left_out, suspect, in_article = open_[-1]
            # A main element inside a menu or the like means that an end tag is missing.
            left_out = tag != "main" and (left_out or tag in BOILERPLATE_TAGS or tag == "header" and not in_article)
            if not left_out and (names := suspect_names(tag, found["attributes"])):
                suspects.append((suspect, names))
                suspect = len(suspects) - 1
            if tag in CONTAINERS and not left_out:
                named = CLASS.search(found["attributes"])
                # Numbers in a class differ from page to page of one layout.
                kind = re.sub(r"[\d/]+", "", "".join(filter(None, named.groups())).lower().split(" ")[0]) if named else ""
                page.containers.append((container, f"{tag}{'.' * bool(kind)}{kind}"))
                container = len(page.containers) - 1
                container_suspects.append(suspect)
            open_.append((tag, container, left_out, suspect, in_article or tag in ("article", "main")))
            open_tags[tag] += 1
    add(source[at:])
    end_block()
    if len(suspects) > 1:
        dropped = boilerplate_elements(page, suspects, block_suspects, container_suspects)
        page.blocks = [block for block, s in zip(page.blocks, block_suspects, strict=True) if not dropped[s]]
        page.containers = [(parent, None if dropped[s] else kind) for (parent, kind), s in zip(page.containers, container_suspects, strict=True)]
    return page
