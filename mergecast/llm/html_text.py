"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and few links. Each element gets a density that rewards text and
penalizes links, and a *density sum* over its children, which peaks at the element containing the
paragraphs. That subtree is content. The minimum density on its path from the body is the threshold
for including additional content. A title or an ``<article>`` is only a hint about where to search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from mergecast.llm.corpus import select_with_valid_id, sanitize_text
from mergecast.llm.html_tree import BREAK, CONTAINERS, HEADINGS, TEXT, Node, parse

# A title's container is treated as a teaser or masthead unless it has this fraction of the page's text and this
# many characters. <article> elements are exempt from the character minimum.
_MIN_ARTICLE_RATIO = 0.02
_MIN_ARTICLE_CHARS = 200
# A container within the content is treated as a link list if more than this fraction of its characters is in links.
_MAX_LINK_DENSITY = 0.7


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_density: float
) -> float:
    """Compute characters per tag, scaled by a log factor that penalizes link characters and link tags."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_density * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(
            chars / max(link_chars, 1) * tags / max(link_tags, 1), max(base, 1.5)
        )
    )


class _PageDensity:
    """The density and density sum of each node in a page. Text nodes count as separate children."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.chars, self.link_chars, tags, link_tags = (
            [0] * len(nodes) for _ in range(4)
        )
        included = [
            index
            for index, node in enumerate(nodes)
            if not node.excluded and node.tag != BREAK
        ]
        for index in reversed(included[1:]):
            node = nodes[index]
            if node.tag == TEXT:
                self.chars[index] = len(node.text.strip())
                self.link_chars[index] = self.chars[index] * node.in_link
            self.chars[node.parent] += self.chars[index]
            self.link_chars[node.parent] += self.link_chars[index]
            tags[node.parent] += tags[index] + (node.tag != TEXT)
            link_tags[node.parent] += link_tags[index] + (node.tag == "a")

        link_density = self.link_chars[0] / max(self.chars[0], 1)
        self.density = [0.0] * len(nodes)
        self.density_sum = [0.0] * len(nodes)
        for index in included:
            counts = (
                self.chars[index],
                self.link_chars[index],
                tags[index],
                link_tags[index],
            )
            self.density[index] = composite_density(*counts, link_density)
            if index:
                self.density_sum[nodes[index].parent] += self.density[index]
        self.containers = [
            index
            for index in included
            if nodes[index].tag in CONTAINERS and self.chars[index]
        ]

    def path_to(self, index: int) -> Iterator[int]:
        """Yield a node and its ancestors, up to the body."""
        yield index
        while index:
            index = self.nodes[index].parent
            yield index

    def _titled_articles(self) -> Iterator[int]:
        """For each ``<h1>``, yield the nearest ancestor below the body with enough other text to be an article."""
        visited = {0}
        for title in (
            index
            for index, node in enumerate(self.nodes)
            if node.tag == "h1" and self.chars[index]
        ):
            for index in takewhile(
                lambda ancestor: ancestor not in visited, self.path_to(title)
            ):
                visited.add(index)
                tag = self.nodes[index].tag
                prose_chars = (
                    self.chars[index] - self.link_chars[index] - self.chars[title]
                )
                is_long = tag == "article" or prose_chars >= _MIN_ARTICLE_CHARS
                if (
                    tag in CONTAINERS
                    and is_long
                    and prose_chars >= _MIN_ARTICLE_RATIO * self.chars[0]
                ):
                    yield index
                    break

    def _densest(self, root: int) -> int:
        """Return the container with the highest density sum in a subtree. Ties go to the later or inner one."""
        subtree = range(root, self.nodes[root].end)
        containers = (
            index
            for index in subtree
            if self.nodes[index].tag in CONTAINERS and self.chars[index]
        )
        return max(containers, key=lambda index: (self.density_sum[index], index))

    def _blocks(self, parent: int, without: int = 0) -> Iterator[list[int]]:
        """Yield groups of children with text: each block element alone, and adjacent text and inline nodes together."""
        children, index = [], parent + 1
        while index < self.nodes[parent].end:
            children.append(index)
            index = self.nodes[index].end
        for is_separator, run in groupby(
            children, lambda child: self.nodes[child].tag == BREAK or child == without
        ):
            if not is_separator and (
                block := [child for child in run if self.chars[child]]
            ):
                yield block

    def _span(self, *block: int) -> tuple[int, int]:
        return block[0], self.nodes[block[-1]].end

    def _weight(self, *block: int) -> float:
        """Score a block by the greater of density and density sum, so a heading never lowers a container's score."""
        return sum(max(self.density[index], self.density_sum[index]) for index in block)

    def _same_make(self, index: int, other_index: int) -> bool:
        node = self.nodes[index]
        other_node = self.nodes[other_index]
        return node.tag == other_node.tag and (
            node.tag == "article" or node.classes == other_node.classes
        )

    def _is_named(self, index: int) -> bool:
        return bool(self.nodes[index].classes) or self.nodes[index].tag in (
            "article",
            "section",
        )

    def _is_prose(self, *block: int) -> bool:
        tag = self.nodes[block[0]].tag
        link_chars, chars = (
            sum(counts[index] for index in block)
            for counts in (self.link_chars, self.chars)
        )
        return (
            tag in HEADINGS
            or tag == "p"
            or tag not in CONTAINERS
            and link_chars <= _MAX_LINK_DENSITY * chars
        )

    def _parts_within(
        self, article: int, densest: int, threshold: float
    ) -> list[tuple[int, int]]:
        """Return the spans of an article's densest subtree and of related content elsewhere in the article.

        Content runs from the title to the last prose block or matching container (same tag and classes) that meets
        the threshold. Prose in between is kept regardless of length. In an ``<article>``, so are other dense containers.
        """
        subtree = range(article, self.nodes[article].end)
        is_article_tag = self.nodes[article].tag == "article"
        titles = [
            index
            for index in range(article, densest)
            if self.nodes[index].tag == "h1" and self.chars[index]
        ]
        accepted = [self._span(index) for index in (*titles[:1], densest)]
        candidates = []
        path = set(takewhile(lambda index: index > article, self.path_to(densest)))
        for ancestor in path:
            for block in self._blocks(self.nodes[ancestor].parent, without=ancestor):
                is_dense = self._weight(*block) >= threshold
                is_prose = self._is_prose(*block)
                if is_dense and (is_prose or self._same_make(block[0], ancestor)):
                    accepted.append(self._span(*block))
                elif is_prose or is_dense and is_article_tag:
                    candidates.append(self._span(*block))
        if self._is_named(densest):
            matches = (
                index
                for index in subtree[1:]
                if self.chars[index] and self._same_make(index, densest)
            )
            for index in set(matches) - path:
                (
                    accepted
                    if is_article_tag or self._weight(index) >= threshold
                    else candidates
                ).append(self._span(index))
        return _bridge_content_ranges(accepted, candidates)

    def _parts_beside(
        self,
        article: int,
        densest: int,
        threshold_before: float,
        threshold_after: float,
    ) -> list[tuple[int, int]]:
        """Return the content spans among an article's siblings, using a separate threshold for each side.

        If the article is itself the densest subtree, all dense prose and dense matching containers qualify. Otherwise
        a dense match must also have a class or a semantic tag. Prose between the spans is kept regardless of length.
        """
        accepted, candidates = [self._span(densest)], []
        # If a wrapper adds no text, treat its siblings as siblings of the wrapped element.
        for ancestor in takewhile(
            lambda index: index and self.chars[index] == self.chars[article],
            self.path_to(article),
        ):
            for block in self._blocks(self.nodes[ancestor].parent, without=ancestor):
                index, is_prose = block[0], self._is_prose(*block)
                is_dense = self._weight(*block) >= (
                    threshold_before if index < article else threshold_after
                )
                is_match = self._same_make(index, ancestor) or self._same_make(
                    index, article
                )
                if is_dense and is_match and self.nodes[index].tag == "article":
                    accepted += self._parts_within(
                        index, self._densest(index), threshold_after
                    )
                elif is_dense and (
                    is_prose or is_match
                    if article == densest
                    else is_match and self._is_named(index)
                ):
                    accepted.append(self._span(*block))
                elif is_prose:
                    candidates.append(self._span(*block))
        return _bridge_content_ranges(accepted, candidates)

    def content_spans(self) -> list[tuple[int, int]]:
        """Return the node ranges of the main content, searching for the densest subtree around the title, if any."""
        scope = max(self._titled_articles(), key=self.chars.__getitem__, default=0)
        densest = self._densest(scope)
        path = list(self.path_to(densest))
        # On a page without links, density grows with size, so the body can be denser than any of its paragraphs.
        # Cap the threshold at half the mean block density to allow for normal variation between paragraphs.
        block_threshold = (
            self.density_sum[densest] / len(list(self._blocks(densest))) / 2
        )
        threshold = min(block_threshold, *(self.density[index] for index in path))
        article = min(
            scope or densest,
            next(
                (index for index in path if self.nodes[index].tag == "article"), densest
            ),
        )
        # Text above the title is mostly notices, so it must meet the stricter block threshold.
        sibling_spans = self._parts_beside(
            article, densest, block_threshold if scope else threshold, threshold
        )
        spans = sorted(
            [*self._parts_within(article, densest, threshold), *sibling_spans]
        )
        return spans if scope else [*self._heading_before(*spans[0]), *spans]

    def _heading_before(self, start: int, end: int) -> list[tuple[int, int]]:
        """Return the span of the heading preceding untitled content, unless a paragraph or list separates them."""
        if self.nodes[start].tag not in HEADINGS and all(
            node.tag != "h1" for node in self.nodes[start:end]
        ):
            for index in reversed(range(start)):
                tag = self.nodes[index].tag
                if self.chars[index] and (tag in HEADINGS or tag in ("p", "li")):
                    return [self._span(index)] if tag in HEADINGS else []
        return []

    def content(self) -> Iterator[Node]:
        """Yield the content nodes and breaks in document order, skipping nested link lists."""
        index = 0
        for start, end in self.content_spans():
            index = max(index, start)
            while index < end:
                node = self.nodes[index]
                is_nested_container = index > start and node.tag in (
                    "div",
                    "section",
                    "ul",
                    "ol",
                )
                if (
                    node.excluded
                    or is_nested_container
                    and self.link_chars[index] > _MAX_LINK_DENSITY * self.chars[index]
                ):
                    index = node.end
                else:
                    yield node
                    index += 1
            yield Node(BREAK, start, index)


def _bridge_content_ranges(
    accepted: list[tuple[int, int]], candidates: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return the accepted spans plus any candidate spans that lie between them."""
    first, last = min(accepted), max(accepted)
    return [*accepted, *(span for span in candidates if first < span < last)]


def html_to_text(html: str) -> str:
    """Extract a page's main text, one line per block or line break, with entities decoded and whitespace collapsed."""
    page = _PageDensity(parse(html))
    if not page.containers:
        return ""
    runs = groupby(page.content(), lambda node: node.tag == BREAK)
    blocks = (" ".join("".join(node.text for node in run).split()) for _, run in runs)
    return "\n".join(filter(None, blocks))


def main_text_column(column: str = "html") -> Column:
    """Apply ``html_to_text`` to a column, returning an empty string for nulls."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([html_to_text(page.as_py()) for page in pages], pa.string())

    return extract(sanitize_text(column))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` (in code points) for every row, without a shuffle.

    The full ``html`` is parsed, even if very long or malformed. A null page or one without content yields empty
    text, a null ``url`` stays null, and duplicate rows are preserved.
    """
    extracted_df = select_with_valid_id(pages, "page_id", "url", "html").select(
        "page_id", "url", main_text_column().alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))
