"""Main text extraction from HTML using tag-path ratios (Wu et al., 2013 and 2016).

An article's blocks share a few root-to-leaf tag paths that contain long, punctuated text. Each path is scored by
combining its text length and punctuation features. Scores are smoothed over the tag tree to boost headings and lists
next to the paragraphs, and paths that score close enough to the maximum are classified as content.

Each page is processed independently, so there is no shuffle and no skew from sites with many pages.
"""

import re
from collections import Counter, defaultdict
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from quarterbook.llm.html_blocks import HEADINGS, Block, Element, extract_blocks

THRESHOLD = 0.5

# Tags and class, id or role tokens that indicate an element's purpose.
_CONTENT_TAGS = frozenset({"article", "main"})
_CONTAINER_TAGS = _CONTENT_TAGS | {"div", "section", "td"}
_CONTENT_NAMES = frozenset({"article", "content", "entry", "main", "post", "story"})
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？।،؟]")

# Score multipliers for paths inside an element marked as content, and for paths under the parent of an `h1`.
_ANNOUNCED, _HEADLINED = 10.0, 2.5
# Score decay factors for leaving a container within an article, leaving a page-level container, entering a nested
# `div`, and text directly inside a `div`.
_ACROSS_ARTICLE = 0.9
_ACROSS_PAGE = 0.3
_INTO_WRAPPER = 0.8
_BARE_TEXT = 0.45
_MAX_LINK_DENSITY = 0.7


class _PathStep(NamedTuple):
    name: str
    tag: str
    weight: float


Path = tuple[_PathStep, ...]


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add a `text` column with the content blocks of the full `html`, in page order and separated by blank lines.

    The text is empty for null or boilerplate-only pages. The threshold is inclusive.
    """

    @arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "", threshold) for page in markup],
            pa.string(),
        )

    return pages.withColumn("text", extract(make_valid_utf8("html")))


def extract_page_text(page: str, threshold: float = THRESHOLD) -> str:
    """Extract the blocks whose smoothed path score is at least `threshold` times the maximum, plus their headings."""
    path_blocks = _assign_tag_paths(extract_blocks(page))
    by_path = defaultdict(list)
    for path, block in path_blocks:
        by_path[path].append(block)
    scores = _smoothed_scores(
        {
            path: blocks
            for path, blocks in by_path.items()
            if not _has_high_link_density(blocks)
        }
    )
    min_score = threshold * max(scores.values(), default=0)

    content_texts, next_path = [], None
    for path, block in reversed(path_blocks):
        is_content_heading = (
            next_path and path in scores and _is_heading_of(path, next_path)
        )
        next_path = (
            path if scores.get(path, -1) >= min_score or is_content_heading else None
        )
        if next_path is not None:
            content_texts.append(block.text)
    return "\n\n".join(reversed(content_texts))


def _assign_tag_paths(blocks: list[Block]) -> list[tuple[Path, Block]]:
    """Return (tag path, block) pairs, excluding blocks inside boilerplate elements."""
    wrappers = _find_content_wrappers(blocks)
    region_names = _label_unnamed_regions(blocks)
    h1_parents = {
        block.elements[-2]
        for block in blocks
        if len(block.elements) > 1 and block.elements[-1].tag == "h1"
    }
    path_blocks = []
    for block in blocks:
        path, in_content, in_h1_parent = [], False, False
        for element in block.elements:
            if element not in wrappers and _is_boilerplate(element, in_content):
                break
            in_content |= element.tag in _CONTENT_TAGS or bool(
                element.names & _CONTENT_NAMES
            )
            in_h1_parent |= element in h1_parents
            weight = _ANNOUNCED**in_content * _HEADLINED**in_h1_parent
            path.append(
                _PathStep(region_names.get(element, element.step), element.tag, weight)
            )
        else:
            path_blocks.append((tuple(path), block))
    return path_blocks


def _find_content_wrappers(blocks: list[Block]) -> set[Element]:
    """Return the elements exempt from boilerplate filtering.

    These are ancestors of an `h1` or `main` that are either an `article` or contain most of the page's text.
    """
    lengths, ancestors = Counter(), set()
    for block in blocks:
        lengths.update(dict.fromkeys(block.elements, len(block.text)))
        tags = [element.tag for element in block.elements]
        for tag in {"h1", "main"}.intersection(tags):
            ancestors.update(
                element
                for element in block.elements[: tags.index(tag)]
                if element.tag != "header"
            )
    half_length = sum(len(block.text) for block in blocks) / 2
    return {
        element
        for element in ancestors
        if lengths[element] > half_length or element.tag == "article"
    }


def _label_unnamed_regions(blocks: list[Block]) -> dict[Element, str]:
    """Generate unique names for unnamed layout cells and outermost `div`s, which would otherwise share one path."""
    block_counts = Counter(
        element
        for block in blocks
        for depth, element in enumerate(block.elements)
        if element.step == "td" or element.step == "div" and depth < 2
    )
    return {
        element: f"{element.tag}#{n}"
        for n, (element, count) in enumerate(block_counts.items())
        if count > 1
    }


def _is_boilerplate(element: Element, in_content: bool) -> bool:
    """Return whether the element is hidden or boilerplate. Headers count as boilerplate only outside the content."""
    is_page_header = not in_content and (
        element.tag == "header" or "header" in element.names
    )
    has_boilerplate_name = element.tag != "main" and bool(
        element.names & _BOILERPLATE_NAMES
    )
    return (
        element.hidden
        or is_page_header
        or has_boilerplate_name
        or element.tag in _BOILERPLATE_TAGS
    )


def _has_high_link_density(blocks: list[Block]) -> bool:
    return sum(block.linked for block in blocks) > _MAX_LINK_DENSITY * sum(
        len(block.text) for block in blocks
    )


def _fused_score(path: Path, blocks: list[Block]) -> float:
    """Score a path by the geometric mean of its text length and punctuation count, each per container and per block.

    An article's paragraphs share one container, while teasers and comments each have their own.
    """
    length = sum(len(block.text) - block.linked for block in blocks)
    n_punct = sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    n_containers = len({block.elements[-2:-1] for block in blocks})
    product = (
        (length / n_containers)
        * (length / len(blocks))
        * (1 + n_punct / n_containers)
        * (1 + n_punct / len(blocks))
    )
    return product**0.25 * (path[-1].weight if path else 1)


def _smoothed_scores(by_path: dict[Path, list[Block]]) -> dict[Path, float]:
    """Return the maximum of each path's own score and the decayed scores propagated through common ancestors."""
    scores = {path: _fused_score(path, blocks) for path, blocks in by_path.items()}
    propagated = defaultdict(float)
    for path, score in scores.items():
        container = path if _is_own_container(path, by_path[path]) else path[:-1]
        article_depth = next(
            (depth for depth, step in enumerate(container) if step.tag == "article"),
            len(container),
        )
        for depth in range(len(container), -1, -1):
            propagated[container[:depth]] = max(propagated[container[:depth]], score)
            if depth and container[depth - 1].tag in _CONTAINER_TAGS:
                score *= _ACROSS_ARTICLE if depth - 1 > article_depth else _ACROSS_PAGE

    for path, score in scores.items():
        decay = _BARE_TEXT if path and path[-1].tag == "div" else 1
        for depth in reversed(range(len(path))):
            if path[depth].tag == "div":
                # The page root is not a container, so a top-level `div` is a separate region rather than a wrapper.
                decay *= _INTO_WRAPPER if depth else _ACROSS_PAGE
            score = max(score, decay * propagated[path[:depth]])
        scores[path] = max(score, propagated[path])
    return scores


def _is_own_container(path: Path, blocks: list[Block]) -> bool:
    """Return whether the text is directly inside a single container element rather than in child paragraphs."""
    return (
        bool(path)
        and path[-1].tag in _CONTAINER_TAGS
        and len({block.elements[-1] for block in blocks}) == 1
    )


def _is_heading_of(path: Path, next_path: Path) -> bool:
    """Return whether `path` ends in a heading at most one wrapper below its common ancestor with `next_path`."""
    return (
        bool(path)
        and path[-1].tag in HEADINGS
        and len(path) - _common_prefix_length(path, next_path) <= 2
    )


def _common_prefix_length(left: Path, right: Path) -> int:
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))
