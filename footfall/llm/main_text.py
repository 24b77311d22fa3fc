"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Content has a high text-to-tag ratio and little link text. Each element is scored by this density, and the container
with the highest sum of child densities is the *main container*. The minimum density on the path from it to the body
is the threshold for including other elements. Headings, short paragraphs and lists are too sparse to pass any
threshold, so they are retained if their parent is on that path and they follow the article title.

Elements marked up as menus, adverts, comments and the like are *boilerplate*: they count as link text and are always
dropped.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length

from footfall.llm.corpus import text_bytes
from footfall.llm.dom import CONTAINERS, HEADINGS, PARAGRAPHS, Element, Page
from footfall.llm.tasks import map_texts

# Tags, ARIA roles, and class or id keywords that commonly indicate boilerplate.
BOILERPLATE_TAGS = set("aside button dialog footer header menu nav select".split())
BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments consent cookie
    cookies copyright disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
# Boilerplate section headings in English, German, French and Spanish. Matched in full, ignoring digits and punctuation.
BOILERPLATE_HEADINGS = re.compile(
    "advertisement|(reader )?comments?|leave a (comment|reply)|related (articles|posts|stories)"
    "|anzeige|kommentare|commentaires|publicité|comentarios|publicidad"
)
# Labels that identify a div as an advert when they are its entire text, in the same languages.
ADVERT_LABELS = re.compile(
    "advertisement|(buy|order|shop|subscribe) now|anzeige|jetzt (abonnieren|bestellen|kaufen)"
    "|publicité|(achetez|commandez) maintenant|publicidad|(compra|suscríbete) ahora"
)
# Semantic text blocks. A div is excluded because it could just as well be a sidebar.
TEXT_BLOCKS = PARAGRAPHS | set("blockquote dl figure ol section table ul".split())

# A subtree outside the story range must also reach this fraction of the main container's density sum.
SIDE_SHARE = 0.2
# Lower bound on the page's link ratio, since the density is undefined for a page without links.
MIN_LINK_RATIO = 0.05

_HIDING_STYLE = re.compile(
    r"(?<![\w-])(?:display\s*+:\s*+none|visibility\s*+:\s*+hidden)", re.IGNORECASE
)
_LETTERS = re.compile(r"[^\W\d_]+")
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_NAMES = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")


@dataclass(slots=True)
class _ElementStats:
    """Text and link statistics for an element's subtree.

    ``heart`` is the index of the container with the highest density sum in the subtree, including the element itself.
    ``furniture`` flags boilerplate.
    """

    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_title: bool = False
    article: int | None = None
    furniture: bool = False
    linked: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    heart: int | None = None

    @property
    def mostly_links(self) -> bool:
        return 2 * self.link_chars > self.chars


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text`` and its length, ``n_chars``.

    Character references are decoded, whitespace is collapsed within each block, and blocks are joined by a blank line
    in document order. Null, empty and boilerplate-only pages give an empty string. Malformed or deeply nested markup
    is parsed on a best-effort basis, and ties for the main container go to the first subtree. Rows are processed
    independently, with no shuffle. Empty input gives empty output, and existing columns with the same names are
    overwritten.
    """
    text = map_texts(
        lambda html: main_text(html.decode(errors="replace")),
        "STRING",
        text_bytes("html"),
    )
    return (
        pages.withColumn("text", text)
        .withColumn("n_chars", char_length("text").cast("bigint"))
        .drop("html")
    )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    is_content = _select_content(page.elements, _compute_element_stats(page))
    paragraphs = groupby(
        (run for run in page.runs if is_content[run.element]), attrgetter("paragraph")
    )
    blocks = (
        " ".join("".join(run.text for run in runs).split()) for _, runs in paragraphs
    )
    return "\n\n".join(filter(None, blocks))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted up where links are rarer than on the page overall and down where common."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log((chars + 1) / (link_chars + 1) * tags / max(link_tags, 1), base)
    )


def _compute_element_stats(page: Page) -> list[_ElementStats]:
    """Compute statistics for each element. Children follow their parents, so reverse iteration aggregates bottom-up."""
    elements = page.elements
    all_stats = [_ElementStats() for _ in page.elements]
    for run in page.runs:
        all_stats[run.element].own_chars += len(" ".join(run.text.split()))
    nodes = [
        (element, all_stats[element.number], all_stats[element.parent])
        for element in elements[1:]
    ]
    body = all_stats[0]

    body.chars = body.own_chars
    for element, stats, parent in reversed(nodes):
        stats.chars += stats.own_chars
        stats.has_title |= element.tag in ("h1", "main")
        parent.chars += stats.chars
        parent.tags += stats.tags + 1
        parent.has_title |= stats.has_title

    # If any article has a title, treat untitled articles as comments or teasers.
    has_titled_article = any(
        element.tag == "article" and stats.has_title for element, stats, _ in nodes
    )
    labelled = _find_labelled_boilerplate(page, all_stats)
    for element, stats, parent in nodes:
        is_secondary = (
            element.number in labelled
            or (has_titled_article and element.tag == "article")
        ) and not stats.has_title
        stats.article = (
            element.number
            if element.tag == "article" and parent.article is None
            else parent.article
        )
        in_pre = elements[element.block].tag == "pre"
        stats.furniture = (
            parent.furniture
            or is_secondary
            or (not in_pre and _is_boilerplate(element, stats, body.chars))
        )
        stats.linked = (
            parent.linked
            or stats.furniture
            or (element.tag == "a" and "href" in element.attributes)
        )

    for _, stats, parent in reversed(nodes):
        stats.link_chars += stats.own_chars * stats.linked
        parent.link_chars += stats.link_chars
        parent.link_tags += stats.link_tags + stats.linked

    link_ratio = max(body.link_chars / max(body.chars, 1), MIN_LINK_RATIO)
    for element, stats, parent in reversed(
        [(elements[0], body, _ElementStats()), *nodes]
    ):
        stats.density = composite_density(
            stats.chars, stats.tags, stats.link_chars, stats.link_tags, link_ratio
        )
        stats.density_sum += composite_density(
            stats.own_chars, 0, stats.own_chars * stats.linked, 0, link_ratio
        )
        parent.density_sum += stats.density
        if element.tag in CONTAINERS:
            stats.heart = _find_densest(all_stats, element.number, stats.heart)
        parent.heart = _find_densest(all_stats, stats.heart, parent.heart)
    return all_stats


def _find_densest(all_stats: list[_ElementStats], *indices: int | None) -> int | None:
    return max(
        (i for i in indices if i is not None),
        key=lambda i: all_stats[i].density_sum,
        default=None,
    )


def _find_labelled_boilerplate(page: Page, all_stats: list[_ElementStats]) -> set[int]:
    """Find elements that start with a heading such as "12 comments", and divs containing only an advert label."""
    indices = set()
    for index, runs in groupby(page.runs, lambda run: page.elements[run.element].block):
        block = page.elements[index]
        text = "".join(run.text for run in runs)
        if (
            block.tag in HEADINGS
            and block.parent == index - 1
            and _matches_phrase(text, BOILERPLATE_HEADINGS)
        ):
            indices.add(block.parent)
        elif (
            block.tag == "div"
            and all_stats[index].chars <= len(text)
            and _matches_phrase(text, ADVERT_LABELS)
        ):
            indices.add(index)
    return indices


def _matches_phrase(text: str, pattern: re.Pattern) -> bool:
    return bool(pattern.fullmatch(" ".join(_LETTERS.findall(text.lower()))))


def _is_boilerplate(element: Element, stats: _ElementStats, page_chars: int) -> bool:
    attributes = element.attributes
    if "hidden" in attributes or _HIDING_STYLE.search(attributes.get("style", "")):
        return True
    names = _STATE_NAMES.sub(
        "", " ".join(attributes.get(name, "") for name in ("class", "id", "itemprop"))
    )
    markers = (
        BOILERPLATE_WORDS.intersection(map(str.lower, _NAME_WORDS.findall(names)))
        | {element.tag} & BOILERPLATE_TAGS
    )
    if markers == {"header"} and stats.article is not None and stats.has_title:
        return False
    if element.tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    wraps_page = stats.has_title and (
        element.tag in ("article", "main") or 2 * stats.chars > page_chars
    )
    return (bool(markers) or element.tag == "form") and not wraps_page


def _select_content(
    elements: list[Element], all_stats: list[_ElementStats]
) -> list[bool]:
    """Return a mask indicating whether each element's own text is main content."""
    path = [all_stats[0].heart]
    while path[-1]:
        path.append(elements[path[-1]].parent)
    threshold = min(all_stats[index].density for index in path)
    article = _find_article(elements, all_stats, path[0])
    if article is None:
        roots = _find_content_roots(elements, all_stats, path, threshold)
        roots |= _find_low_density_content(elements, all_stats, path, max(roots))
    else:
        roots = {article}

    is_content = [0 in roots]
    for element, stats in zip(elements[1:], all_stats[1:]):
        is_link_list = (
            element.tag in CONTAINERS
            and stats.density < threshold
            and stats.mostly_links
        )
        inherited = is_content[element.parent] and not (
            is_link_list and not stats.has_title and stats.heart != path[0]
        )
        is_content.append(
            not stats.furniture and (element.number in roots or inherited)
        )
    return is_content


def _find_article(
    elements: list[Element], all_stats: list[_ElementStats], main_index: int
) -> int | None:
    """Return the index of the ``article`` element enclosing the main container.

    Falls back to the only article inside the container, provided it has the title or most of the non-link text.
    """
    if all_stats[main_index].article is not None:
        return all_stats[main_index].article
    descendants = range(main_index + 1, main_index + all_stats[main_index].tags + 1)
    articles = [
        i for i in descendants if all_stats[i].article == i and all_stats[i].density
    ]
    if len(articles) != 1:
        return None
    inner = all_stats[articles[0]]
    outer = all_stats[main_index]
    has_most_text = (
        2 * (inner.chars - inner.link_chars) > outer.chars - outer.link_chars
    )
    return articles[0] if inner.has_title or has_most_text else None


def _find_content_roots(
    elements: list[Element],
    all_stats: list[_ElementStats],
    path: list[int],
    threshold: float,
) -> set[int]:
    """Return the main container, its sibling title and dense paragraphs, and other subtrees that meet the threshold.

    Inside the story range, qualifying subtrees are included in full regardless of size. Outside it, only a subtree's
    densest container is included, and only if it meets ``SIDE_SHARE``.
    """
    main_index = path[0]
    path_set = set(path)
    story_range = _find_story_range(elements, all_stats, path)
    dense_nodes, roots = set(path), {main_index}
    for element, stats in zip(elements[1:], all_stats[1:]):
        is_sibling = element.parent == elements[main_index].parent
        if (
            element.parent in dense_nodes
            and stats.density >= threshold
            and stats.density
        ):
            dense_nodes.add(element.number)
            if element.number in story_range and element.number not in path_set:
                roots.add(element.number)
            if (
                stats.heart is not None
                and all_stats[stats.heart].density_sum
                >= SIDE_SHARE * all_stats[main_index].density_sum
            ):
                roots.add(stats.heart)
        if is_sibling and (
            element.tag == "h1"
            or (element.tag in PARAGRAPHS and element.number in dense_nodes)
        ):
            roots.add(element.number)
    return roots


def _find_title(
    elements: list[Element], all_stats: list[_ElementStats], main_index: int
) -> int | None:
    """Return the index of the last ``h1`` in or before the main container that is neither a link nor boilerplate."""
    candidates = range(main_index + all_stats[main_index].tags, 0, -1)
    return next(
        (i for i in candidates if elements[i].tag == "h1" and all_stats[i].density),
        None,
    )


def _find_story_range(
    elements: list[Element], all_stats: list[_ElementStats], path: list[int]
) -> range:
    """Return the index range of the main container's nearest ancestor with more non-link text and the title, if any.

    If that ancestor spans the whole page, the range starts at the child containing the title.
    """
    main_stats = all_stats[path[0]]
    title = _find_title(elements, all_stats, path[0])
    candidates = (
        i
        for i in path
        if all_stats[i].chars - all_stats[i].link_chars
        > main_stats.chars - main_stats.link_chars
    )
    start = ancestor = next((i for i in candidates if title is None or i <= title), 0)
    if (
        title is not None
        and all_stats[ancestor].chars == all_stats[0].chars
        and elements[ancestor].tag != "main"
    ):
        start = title
        while elements[start].parent > ancestor:
            start = elements[start].parent
    return range(start, ancestor + all_stats[ancestor].tags + 1)


def _find_low_density_content(
    elements: list[Element],
    all_stats: list[_ElementStats],
    path: list[int],
    last_root: int,
) -> set[int]:
    """Find a title preceding the main container, and the subsequent text blocks whose parent is on ``path``.

    The search is limited to the common ancestor of the title and the main container. If that ancestor spans the whole
    page it gives no boundary, so the search ends at ``last_root``. A heading and the block after it are included or
    excluded together.
    """
    title = _find_title(elements, all_stats, path[0])
    if title is None or title >= path[0]:
        return set()
    ancestor = next(index for index in path if index <= title)
    spans_page = (
        all_stats[ancestor].chars == all_stats[0].chars
        and elements[ancestor].tag != "main"
    )
    last_index = last_root if spans_page else ancestor + all_stats[ancestor].tags

    path_set, roots = set(path), {title}
    blocks = [
        element
        for element in elements[title + 1 : last_index + 1]
        if element.parent in path_set
    ]
    for prev_block, block, next_block in zip(
        [None, *blocks], blocks, [*blocks[1:], None]
    ):
        follows_heading = (
            prev_block is not None
            and prev_block.tag in HEADINGS
            and prev_block.parent == block.parent
        )
        is_link_list_heading = (
            block.tag in HEADINGS
            and next_block is not None
            and all_stats[next_block.number].mostly_links
        )
        if (
            (block.tag in TEXT_BLOCKS or follows_heading)
            and not is_link_list_heading
            and not all_stats[block.number].mostly_links
        ):
            roots.add(block.number)
    return roots - path_set
