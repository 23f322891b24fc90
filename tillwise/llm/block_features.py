"""Per-block features for sequence labeling of HTML pages, derived from DOM ancestors, text and page context."""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

from tillwise.llm.dom import BLOCK_TAGS, Block, Element, Page

CONTENT = "content"
# Tag names and id/class/role keywords, grouped by the page section they conventionally indicate.
_SECTION_KEYWORDS = {
    CONTENT: "article content entry main post prose story",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip tags toolbar",
    "header": "banner brand header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsense adv advert advertisement adverts promo promotion sponsor sponsored",
    "form": "fieldset form label login newsletter search signup subscribe",
    "comments": "comment comments discussion feedback replies reply respond responses thread",
    "sharing": "follow share sharing social",
    "byline": "author byline dateline meta",
}
_SECTION_BY_KEYWORD = {
    word: section
    for section, words in _SECTION_KEYWORDS.items()
    for word in words.split()
}
# Modifier and taxonomy names (e.g. "has-sidebar", "tag-social") that do not describe the element's own role.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
# Elements that group paragraphs. Lists, quotes and figures are assigned to their enclosing container.
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header html main nav section td".split()
)
_WORD_COUNTS = (2, 4, 8, 16, 32, 64)
_LINK_SHARES = (0.01, 0.3, 0.7, 0.99)
_TEXT_SHARES = (0.02, 0.1, 0.3, 0.6)
_NEAR_ANCESTORS = 3


@dataclass(frozen=True, slots=True)
class ElementContext:
    """Structural context accumulated from an element and its ancestors."""

    tags: frozenset[str]
    parts: frozenset[str]
    words: tuple[tuple[str, ...], ...]
    block_tag: str
    container: Element
    under_headline: bool

    @property
    def clutter(self) -> frozenset[str]:
        """The boilerplate (non-content) sections that the markup places this element in."""
        return self.parts - {CONTENT}


class PageLayout:
    """Layout analysis of a page: each block's context, the headline, and the container with the most non-link text."""

    def __init__(self, page: Page):
        self.page = page
        self._prose = Counter()
        self._n_blocks = Counter(block.element for block in page.blocks)
        for block in page.blocks:
            self._prose[block.element] += _prose(block)
        for element in reversed(page.elements[1:]):
            self._prose[element.parent] += self._prose[element]
            self._n_blocks[element.parent] += self._n_blocks[element]
        headlines = [
            element
            for element in page.elements
            if element.tag == "h1" and self._n_blocks[element]
        ]
        self._headline = max(reversed(headlines), key=self._prominence, default=None)
        context_by_element = self._places()
        self.places = [context_by_element[block.element] for block in page.blocks]
        self._gathered = Counter()
        for block, context in zip(page.blocks, self.places):
            self._gathered[context.container] += _prose(block) * (not context.clutter)
        self._core = {max(self._gathered, key=self._gathered.get, default=None)}
        for element in page.elements:
            if element.parent in self._core:
                self._core.add(element)

    def features(self) -> list[list[str]]:
        """Return the active feature names for each block."""
        block_features = []
        total_length = max(1, self._gathered.total())
        has_article = self.has_article()
        headline_position = "before" if self._headline else "unknown"
        for index, (block, context) in enumerate(zip(self.page.blocks, self.places)):
            if context.block_tag == "h1" and context.under_headline:
                headline_position = "after"
            in_main_container = block.element in self._core
            is_boilerplate = bool(context.clutter)
            block_features.append(
                [
                    *[f"ancestor={tag}" for tag in context.tags],
                    *[f"part={section}" for section in context.parts],
                    *{f"name={word}" for words in context.words for word in words},
                    f"tag={context.block_tag},{is_boilerplate}",
                    f"clutter={is_boilerplate},{CONTENT in context.parts}",
                    f"core={in_main_container},{context.under_headline},{headline_position},{is_boilerplate}",
                    f"headline={headline_position}",
                    f"article={has_article},{'article' in context.tags and not is_boilerplate}",
                    f"gathered={bisect(_TEXT_SHARES, self._gathered[context.container] / total_length)}",
                    f"words={bisect(_WORD_COUNTS, block.text.count(' ') + 1)}",
                    f"links={bisect(_LINK_SHARES, block.link_share)},{context.block_tag == 'h1'}",
                    f"sentence={block.text[-1] in '.!?'}",
                    f"copyright={'©' in block.text}",
                    f"title={block.text[:40] in self.page.title[:200]},{context.block_tag in ('h1', 'h2')}",
                    f"edge={index == 0},{index == len(self.places) - 1}",
                ]
            )
        return block_features

    def has_article(self) -> bool:
        """Return whether the page has a non-boilerplate ``<article>``, associated with the headline if one exists."""
        article_contexts = (
            context
            for context in self.places
            if "article" in context.tags and not context.clutter
        )
        return any(
            context.under_headline or not self._headline for context in article_contexts
        )

    def joined(self) -> list[bool]:
        """Return whether each block shares a container with the previous block."""
        containers = [context.container for context in self.places]
        return [
            previous is current
            for previous, current in zip([None, *containers], containers)
        ]

    def _prominence(self, headline: Element) -> float:
        """Score a headline candidate. Site names score low because they are short and have little text nearby."""
        return self._prose[headline] * self._prose[headline.parent]

    def _places(self) -> dict[Element, ElementContext]:
        root, *descendants = self.page.elements
        anchor = self._headline or next(
            (element for element in descendants if element.tag in ("main", "article")),
            None,
        )
        ancestors = list(_iter_self_and_ancestors(anchor))
        # A class such as "sidebar-layout" on a wrapper around the article must not mark its blocks as boilerplate.
        wrappers = {
            element
            for element in ancestors
            if 2 * self._prose[element] > self._prose[root]
        }
        article_root = next(
            (
                e
                for e in ancestors
                if self._n_blocks[e] > 1
                and "header" not in _extract_words_and_sections(e.tag, e.names)[1]
            ),
            None,
        )
        contexts = {
            root: ElementContext(
                frozenset(), frozenset(), (), root.tag, root, root is article_root
            )
        }
        for element in descendants:
            parent_context, (words, sections) = contexts[
                element.parent
            ], _extract_words_and_sections(element.tag, element.names)
            contains_all_blocks = self._n_blocks[element] == len(self.page.blocks)
            if (
                contains_all_blocks and element.tag in ("body", "div", "form")
            ) or element in wrappers:
                sections &= {CONTENT}
            sections |= parent_context.parts
            if element is self._headline and CONTENT in sections:
                sections -= {"header"}
            is_block = element.tag in BLOCK_TAGS
            contexts[element] = ElementContext(
                (
                    parent_context.tags | {element.tag}
                    if is_block
                    else parent_context.tags
                ),
                sections,
                (
                    (words, *parent_context.words)[:_NEAR_ANCESTORS]
                    if words
                    else parent_context.words
                ),
                element.tag if is_block else parent_context.block_tag,
                (
                    element
                    if element.tag in _CONTAINER_TAGS and self._n_blocks[element] > 1
                    else parent_context.container
                ),
                parent_context.under_headline or element is article_root,
            )
        return contexts


def _prose(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


@lru_cache(maxsize=10_000)
def _extract_words_and_sections(
    tag: str, names: str
) -> tuple[tuple[str, ...], frozenset[str]]:
    """Return the words in an element's id, class and role, and the page sections matching those words or its tag."""
    words = tuple(
        map(
            str.lower,
            re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", _QUALIFIER.sub("", names)),
        )
    )
    return words, frozenset(
        _SECTION_BY_KEYWORD[word]
        for word in (tag, *words)
        if word in _SECTION_BY_KEYWORD
    )
