"""Parse an HTML page into text blocks and score the candidate containers for its article."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, groupby

import xxhash

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
CONTAINER_TAGS = {"article", "div", "main", "section", "td"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that are never part of an article, identified by tag or by a word in class, id or role.
BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form header iframe label menu nav noscript object
    script select style svg template textarea title video""".split()
)
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog discussion disqus footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)

# Maps a start tag to the tags it implicitly closes when they are the innermost open block.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Class names such as "has-sidebar" or "tag-cookies" describe a page rather than their element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DIGITS_PATTERN = re.compile(r"\d+")
# Link density at which a container, list or table with two or more links is treated as a menu.
_MENU_LINK_DENSITY = 0.8
# Score multiplier, applied once for an <article> tag and once for containing the headline.
_ARTICLE_BONUS = 3
# Longer paths are replaced by their hash, so the cost of deep nesting stays linear in tag count.
_MAX_PATH_LENGTH = 200


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    # Range of block ids: start is inclusive, end is exclusive.
    start: int
    end: int = 1 << 62
    name: str = ""
    # Reason it is flagged as boilerplate: "tag", "hint", or "header" for an article header.
    suspicion: str = ""
    in_link: bool = False
    in_heading: bool = False
    has_landmark: bool = False
    dropped: str = ""
    chars: int = 0
    link_chars: int = 0
    heading_chars: int = 0
    links: int = 0
    container: _Container | None = None


@dataclass(eq=False)
class _Container:
    element: _Element
    parent: _Container | None
    path: str
    has_headline: bool = False
    unnamed_children: int = 0
    own_prose: int = 0
    prose_by_child_path: Counter = field(default_factory=Counter)

    def prose(self) -> int:
        """Return the number of non-link characters across all of the container's blocks."""
        return self.own_prose + self.prose_by_child_path.total()

    def score(self) -> float:
        """Score by non-link text length, penalising mixed child paths unless it is an article."""
        article_signals = (self.element.tag == "article") + (
            self.has_headline and self.parent is not None
        )
        child_lengths = self.prose_by_child_path.values()
        if article_signals:
            return (
                self.own_prose + sum(child_lengths)
            ) * _ARTICLE_BONUS**article_signals
        penalised_score = max(
            self.own_prose + 2 * max(child_lengths, default=0) - sum(child_lengths),
            self.own_prose,
            1,
        )
        return penalised_score if self.parent else penalised_score / 2


def outline(html: str) -> dict:
    """Return a page's non-boilerplate ``blocks`` and its ``containers`` by descending score.

    Each container has a generalised ``path``, ``size`` blocks from ``start``, a ``score`` relative
    to the highest, and a ``digest`` of its text. If it has less than half of its parent's non-link
    text, ``context`` is the parent's digest. ``votes`` is true unless it overlaps a higher-ranked
    voting container. On tied scores, the innermost container comes first.
    """
    page = _Page()
    page.read(html)
    _drop_boilerplate(page.elements)
    containers = _find_containers(page.elements)
    block_ids, blocks = _join_blocks(page.pieces)
    for container in reversed(containers[1:]):
        container.parent.prose_by_child_path[container.path] += container.prose()
    prose_lengths = {container: container.prose() for container in containers}
    hash_prefix_sums = [
        0,
        *accumulate(xxhash.xxh3_64_intdigest(block.encode()) for block in blocks),
    ]

    def get_span_and_digest(container: _Container) -> tuple[int, int, int]:
        start = bisect_left(block_ids, container.element.start)
        end = bisect_left(block_ids, container.element.end)
        return (
            start,
            end - start,
            (hash_prefix_sums[end] - hash_prefix_sums[start]) % (1 << 63),
        )

    ranked = sorted(reversed(containers), key=_Container.score, reverse=True)
    max_score, records = max(ranked[0].score(), 1), []
    covered_blocks = bytearray(len(blocks))
    voter_ancestors = set()
    for container in ranked:
        start, size, digest = get_span_and_digest(container)
        is_minor = (
            container.parent
            and 2 * prose_lengths[container] < prose_lengths[container.parent]
        )
        context = get_span_and_digest(container.parent)[-1] if is_minor else None
        if not size:
            continue
        # Containers overlap only by nesting, so each block and each container is marked once.
        if can_vote := not covered_blocks[start] and container not in voter_ancestors:
            covered_blocks[start : start + size] = b"\1" * size
            ancestor = container.parent
            while ancestor and ancestor not in voter_ancestors:
                voter_ancestors.add(ancestor)
                ancestor = ancestor.parent
        records.append(
            (
                container.path,
                start,
                size,
                container.score() / max_score,
                digest,
                context,
                can_vote,
            )
        )
    return {"blocks": blocks, "containers": records}


def _join_blocks(
    pieces: list[tuple[int, _Element, str]],
) -> tuple[list[int], list[str]]:
    """Return the ids and texts of the content blocks, updating their containers' statistics."""
    title = " ".join(
        "".join(text for _, element, text in pieces if element.tag == "title").split()
    )
    block_ids, blocks = [], []
    for block_id, group in groupby(
        filter(_is_content, pieces), key=lambda piece: piece[0]
    ):
        _, elements, texts = zip(*group)
        if block := " ".join("".join(texts).split()):
            block_ids.append(block_id)
            blocks.append(block)
            container = elements[0].container
            link_chars = sum(
                len(text) for element, text in zip(elements, texts) if element.in_link
            )
            container.own_prose += max(0, len(block) - link_chars)
            container.has_headline |= (
                elements[0].in_heading and not link_chars and title.startswith(block)
            )
    return block_ids, blocks


def _is_content(piece: tuple[int, _Element, str]) -> bool:
    element = piece[1]
    return not element.dropped or element.dropped == "header" and element.in_heading


def _drop_boilerplate(elements: list[_Element]) -> None:
    for element in reversed(elements[1:]):
        if element.suspicion != "tag":
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.heading_chars += element.heading_chars
            element.parent.links += element.links + (element.tag == "a")
            element.parent.has_landmark |= element.has_landmark or element.tag in (
                "main",
                "h1",
            )
    page_prose_length = elements[0].chars - elements[0].link_chars
    for element in elements[1:]:
        # Some sites wrap the whole page in a form, or name the main column after its sidebar.
        contains_article = (
            element.has_landmark
            and 2 * (element.chars - element.link_chars) > page_prose_length
        )
        is_grouping_tag = element.tag in CONTAINER_TAGS or element.tag in (
            "ul",
            "ol",
            "dl",
            "table",
        )
        is_link_dense = element.link_chars >= _MENU_LINK_DENSITY * (
            element.chars - element.heading_chars
        )
        if (
            is_grouping_tag
            and element.links > 1
            and is_link_dense
            and not element.has_landmark
        ):
            element.suspicion = "tag"
        drop_reason = (
            ""
            if element.suspicion == "hint" and contains_article
            else element.suspicion
        )
        element.dropped = max(
            element.parent.dropped, drop_reason, key=("", "header", "hint", "tag").index
        )


def _find_containers(elements: list[_Element]) -> list[_Container]:
    """Assign each element its nearest container. Plain one-block wrappers count as paragraphs."""
    elements[0].container = _Container(elements[0], None, "body")
    containers = [elements[0].container]
    for element in elements[1:]:
        element.container = parent = element.parent.container
        is_landmark = element.tag in ("article", "main")
        is_distinct = (
            element.name or element.end - element.start > 1 and element.tag != "section"
        )
        if element.dropped or element.tag not in CONTAINER_TAGS:
            continue
        if is_landmark or is_distinct and element.chars > element.heading_chars:
            segment = f"{element.tag}.{element.name}" if element.name else element.tag
            if not (element.name or is_landmark):
                parent.unnamed_children += 1
                segment += f":{parent.unnamed_children}"
            is_too_long = len(parent.path) > _MAX_PATH_LENGTH
            prefix = (
                xxhash.xxh3_64_hexdigest(parent.path.encode())
                if is_too_long
                else parent.path
            )
            element.container = _Container(element, parent, f"{prefix}>{segment}")
            containers.append(element.container)
    return containers


class _Page(HTMLParser):
    """Parser collecting elements (parents first) and text pieces with their block and element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("body", None, 0)]
        self.pieces: list[tuple[int, _Element, str]] = []
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._open_tags: Counter = Counter()
        self._block = 0

    def read(self, html: str) -> None:
        # Older parsers raise on an unknown "<![" section, which browsers treat as a comment.
        self.feed(html.replace("<![", "<!-["))
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            tags_to_close = (
                {"p", *_IMPLICITLY_CLOSED_BY.get(tag, ())} if tag != "br" else ()
            )
            while self._open_blocks[-1].tag in tags_to_close:
                self.handle_endtag(self._open_blocks[-1].tag)
            self._block += 1
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        element = _Element(tag, parent, self._block)
        element.in_link = parent.in_link or tag == "a" and "href" in dict(attrs)
        element.in_heading = parent.in_heading or tag in HEADING_TAGS
        if attrs or tag in BOILERPLATE_TAGS:
            self._describe(element, {name: value or "" for name, value in attrs})
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in BLOCK_TAGS
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self._block += element.tag != tag
            element.end = self._block
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        char_count = len(data.strip())
        self.pieces.append((self._block, element, data))
        element.chars += char_count
        element.link_chars += char_count * element.in_link
        element.heading_chars += char_count * (
            element.in_heading and not element.in_link
        )

    def _describe(self, element: _Element, attrs: dict[str, str]) -> None:
        names = [*attrs.get("class", "").split(), *attrs.get("id", "").split()]
        names = [name for name in names if not _MODIFIER_CLASS_PATTERN.search(name)]
        element.name = _DIGITS_PATTERN.sub("", names[0]).lower() if names else ""
        # Heading ids are derived from the heading text, and highlighted code has "comment" classes.
        ignore_labels = (
            element.in_heading or self._open_tags["pre"] or self._open_tags["code"]
        )
        labels = "" if ignore_labels else " ".join([*names, attrs.get("role", "")])
        hints = {
            word.lower() for word in _NAME_WORD_PATTERN.findall(labels)
        } & BOILERPLATE_WORDS
        hints |= {element.tag} & BOILERPLATE_TAGS
        if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
            element.suspicion = "tag"
        elif hints == {"header"} and (
            self._open_tags["article"] or self._open_tags["main"]
        ):
            element.suspicion = "header"
        elif hints:
            element.suspicion = (
                "tag" if element.tag in BOILERPLATE_TAGS - {"form"} else "hint"
            )
