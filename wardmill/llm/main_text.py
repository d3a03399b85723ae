"""Extract the main content of a web page using tag-path ratios (based on Wu et al., 2013).

Article blocks share a few root-to-leaf tag paths with long, punctuated text, while menus and
teasers spread short text over many nodes. Each path's character and punctuation counts are summed
and combined into one score, which is smoothed over the path tree so that the article's headings and
lists score as well as its paragraphs. Paths scoring above a threshold are treated as content.
"""

import math
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from wardmill.llm.batches import annotate
from wardmill.llm.html_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Block,
    Element,
    parse_blocks,
)

PUNCTUATION = ".,;:!?。、，！？،।"
CONTENT_THRESHOLD = 0.55
MAX_LINK_SHARE = 0.7
HEADLINE_REACH = 0.05

# Decay factors for proximity to the best path, applied on entering or leaving a layout element.
# There is no decay through prose elements or up to the article element. A sibling of the headline's
# container therefore passes the threshold only if it scores about as high as the best path.
STEP_IN, STEP_OUT = 0.4, 0.6
STEP_PAST_HEADLINE = 0.47
STEP_OUT_OF_ARTICLE = 0.15

# Score multipliers for selecting the best path, based on the distance from its container to a
# headline, whether it is inside article markup, and whether that markup also contains the headline.
HEADLINE_WEIGHTS = {1: 6, 2: 4, 3: 2}
MARKED_WEIGHT = 8
HEADED_MAIN_WEIGHT = 30
HEADED_ARTICLE_WEIGHT = 1000


@dataclass(slots=True, eq=False)
class TagPath:
    """A path of block elements from the root, with aggregate counts for the blocks at its end."""

    parent: "TagPath | None"
    element: Element
    nodes: int = 0
    chars: int = 0
    marks: int = 0
    containers: set[Element] = field(default_factory=set)
    closeness: float = 0.0
    leads_to_best: bool = False

    def fused(self) -> float:
        """Return the geometric mean of character and punctuation counts per node and per container.

        Normalizing per container prevents a long comment thread from outscoring the article.
        """
        if not self.nodes:
            return 0.0
        return math.sqrt(
            self.chars * (1 + self.marks) / (self.nodes * len(self.containers))
        )

    def weight(self) -> int:
        """Return a score multiplier for how strongly the surrounding markup suggests an article."""
        headline_distance = min(
            map(_distance_to_headline, self.containers), default=None
        )
        weight = (
            1
            if self.element.tag in HEADING_TAGS
            else HEADLINE_WEIGHTS.get(headline_distance, 1)
        )
        if not (article := self.element.article):
            return weight
        if article.headline_depth == math.inf:
            return weight * MARKED_WEIGHT
        return weight * (
            HEADED_ARTICLE_WEIGHT if article.tag == "article" else HEADED_MAIN_WEIGHT
        )

    def is_prose(self) -> bool:
        """Return whether the path ends in a prose element rather than a page layout element."""
        return self.element.tag in PROSE_TAGS or (
            self.element.tag,
            self.element.name,
        ) == ("section", "")


def extract_main_text(
    pages: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Add ``text`` (the content blocks extracted from ``html``, one per line) and ``n_chars``.

    Null, empty or boilerplate-only pages produce an empty string. Unclosed and unmatched tags are
    tolerated, and pages are parsed in full regardless of length or depth. Ties go to the first
    path. Rows are processed independently with no shuffle, so duplicates are preserved and empty
    input returns no rows. Existing columns are preserved unless an output column has the same name.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        texts = [
            extract_page_text(html, threshold) for html in batch["text"].to_pylist()
        ]
        return [texts, map(len, texts)]

    return annotate(pages, extract_batch, "text string, n_chars long", column="html")


def extract_page_text(html: str, threshold: float = CONTENT_THRESHOLD) -> str:
    """Extract the main text from a single HTML page."""
    blocks = parse_blocks(html.removeprefix("\N{BYTE ORDER MARK}"))
    if not blocks:
        return ""
    paths, path_by_element = _aggregate_tag_paths(blocks)
    scores = {path: path.fused() for path in paths}
    best_path = max(paths, key=lambda path: scores[path] * path.weight())
    if not scores[best_path]:
        return ""
    smoothed_scores = _smooth_scores(scores, best_path)

    def is_content(block: Block, next_block: Block | None) -> bool:
        if smoothed_scores[path_by_element[block.element]] < threshold:
            return False
        if block.element.tag not in HEADING_TAGS:
            return not _is_link_block(block)
        if block.element.tag == "h1" or not next_block:
            return True
        return not (
            _is_link_block(next_block)
            and path_by_element[next_block.element].closeness == 1
        )

    content_indices = [
        index
        for index, pair in enumerate(pairwise([*blocks, None]))
        if is_content(*pair)
    ]
    content = [blocks[index] for index in content_indices]
    if content and not any(block.element.tag == "h1" for block in content):
        # Recover the headline, which is often in a separate wrapper with the date and byline.
        nearby_blocks = [
            b
            for b in blocks[: content_indices[0]]
            if path_by_element[b.element].closeness >= HEADLINE_REACH
        ]
        content[:0] = [block for block in nearby_blocks if block.element.tag == "h1"][
            -1:
        ]
    return "\n".join(block.text for block in content)


def _aggregate_tag_paths(
    blocks: list[Block],
) -> tuple[list[TagPath], dict[Element, TagPath]]:
    """Aggregate blocks by tag path. Return the paths, parents first, and an element-to-path map."""
    paths, path_by_element = {}, {None: None}
    for block in blocks:
        unvisited, element = [], block.element
        while element not in path_by_element:
            unvisited.append(element)
            element = _container(element)
        for element in reversed(unvisited):
            parent = path_by_element[_container(element)]
            # The headline distinguishes the article's container even without a class or id.
            is_inside_article = (
                element.parent and element.parent.article and element.tag != "article"
            )
            has_headline = element.headline_depth < math.inf and not is_inside_article
            path_key = (
                parent,
                element.tag,
                "" if element.tag in PROSE_TAGS else element.name,
                has_headline,
            )
            path_by_element[element] = paths.setdefault(
                path_key, TagPath(parent, element)
            )
        path = path_by_element[block.element]
        path.nodes += 1
        path.chars += max(len(block.text) - block.link_chars, 0)
        path.marks += sum(map(block.text.count, PUNCTUATION))
        path.containers.add(_container(block.element) or block.element)
    return list(paths.values()), path_by_element


def _smooth_scores(
    scores: dict[TagPath, float], best_path: TagPath
) -> dict[TagPath, float]:
    """Give prose paths their layout element's top score, weighted by proximity to the best path."""
    _propagate_proximity(best_path, list(scores))
    layout_by_path, layout_scores = {}, {}
    for path, score in scores.items():
        layout = layout_by_path[path] = (
            layout_by_path[path.parent] if path.is_prose() else path
        )
        layout_scores[layout] = max(
            layout_scores.get(layout, 0), min(score / scores[best_path], 1)
        )
    return {
        path: path.closeness * (1 + 2 * layout_scores[layout_by_path[path]])
        for path in scores
    }


def _propagate_proximity(best_path: TagPath, paths: list[TagPath]) -> None:
    """Propagate proximity up from the best path to the root, then down all other branches."""
    ancestors = [best_path]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    article_height = next(
        (i for i, path in enumerate(ancestors) if path.element.tag == "article"), 1
    )
    proximity = 1.0
    for height, path in enumerate(ancestors):
        path.closeness, path.leads_to_best = proximity, True
        if path.element.tag in ("article", "main"):
            proximity *= STEP_OUT_OF_ARTICLE
        elif height >= article_height and not path.is_prose():
            proximity *= (
                STEP_PAST_HEADLINE
                if path.element.headline_depth < math.inf
                else STEP_OUT
            )
    for path in paths:
        if path.parent and not path.closeness:
            path.closeness = path.parent.closeness * (
                1 if _continues_text(path) else STEP_IN
            )


def _continues_text(path: TagPath) -> bool:
    """Return whether the path continues its parent's text instead of starting a new page region."""
    parent = path.parent
    if parent.closeness == 1:
        return path.is_prose() or path.element.tag in TABLE_TAGS
    under_headline = parent.element.headline_depth == 1 and parent.element.tag != "body"
    return path.is_prose() and (under_headline or not parent.leads_to_best)


def _is_link_block(block: Block) -> bool:
    return block.link_chars > MAX_LINK_SHARE * len(block.text)


def _container(element: Element) -> Element | None:
    return element.parent and element.parent.block


def _distance_to_headline(container: Element) -> float:
    parent = _container(container) or container
    return min(container.headline_depth, parent.headline_depth + 1)
