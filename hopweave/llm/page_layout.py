"""Detect a page's boilerplate elements and main article from its HTML markup."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from hopweave.llm.html_blocks import HEADING_TAGS, Block, Element

# Tags, and words in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs byline comment comments complementary consent contentinfo cookie cookies copyright
    dialog disclaimer footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply search share sidebar social sponsor sponsored
    subscribe toolbar""".split()
)

# Names with these prefixes describe the page or a topic (e.g. "has-sidebar") and are ignored.
QUALIFIERS = frozenset("category has no tag with without".split())

# Inline tags that can contain an ad, and the class words that identify one. Other boilerplate words
# have different meanings inline, such as "comment" in syntax-highlighted code.
INLINE_AD_TAGS = frozenset("a em ins small span strong".split())
ADVERT_WORDS = frozenset("ad ads advert advertisement adverts promo sponsored".split())

# Full-match patterns for ad labels and for headings of sections appended to an article, in
# English, German, French and Spanish.
ADVERT_LABEL = re.compile(
    r"\W*+(advertisements?|sponsored( content)?|anzeige|werbung|publicité|publicidad)\W*+",
    re.IGNORECASE,
)
APPENDIX_HEADING = re.compile(
    r"(\d++ (replies|responses)|leave a (comment|reply)|related (articles|posts|stories)"
    r"|ähnliche artikel|articles similaires|artículos relacionados"
    r"|(\d++ |reader |user |leser)?(comments?|kommentare?|commentaires?|comentarios?))[\W\d]*+",
    re.IGNORECASE,
)

# An appendix heading only ends the article after a block this long; earlier matches are bylines.
PARAGRAPH_LENGTH = 120

ARTICLE_NAME = re.compile(
    r"content|(article|entry|main|post|story)([-_]?(body|content|text))?"
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Article candidate scores by tag. Other elements score 1 if an attribute matches ARTICLE_NAME.
ARTICLE_TAG_SCORES = {"article": 3, "main": 2}


@dataclass(frozen=True)
class Layout:
    """A page's boilerplate (``furniture``), ``article`` element and article subtree (``inside``).

    If the markup identifies no article, ``inside`` falls back to the smallest element containing
    both the title and most of the remaining text, or to the whole page if there is no title.
    ``appendix`` holds the trailing blocks identified only by a heading such as "3 comments".
    """

    furniture: set[Element]
    article: Element | None
    inside: set[Element]
    appendix: frozenset[Block] = frozenset()

    @classmethod
    def of(cls, blocks: Sequence[Block], elements: Sequence[Element]) -> "Layout":
        """Build the layout, ranking article candidates by title presence, score, then text size."""
        root = elements[0]
        boilerplate = _find_boilerplate(blocks, elements)
        sizes, title_containers = _compute_text_stats(
            [b for b in blocks if b.element not in boilerplate], elements
        )
        scores = {
            e: score for e in elements if sizes[e] and (score := _article_score(e))
        }
        article = max(
            scores,
            key=lambda e: (e in title_containers, scores[e], sizes[e]),
            default=None,
        )

        fallbacks = (e for e in title_containers if 2 * sizes[e] > sizes[root])
        subtree = {article or max(fallbacks, key=lambda e: e.depth, default=root)}
        for element in elements:
            if element.parent in subtree:
                subtree.add(element)
        layout = cls(boilerplate, article, subtree)
        remaining = [block for block in blocks if not layout.rules_out(block)]
        return replace(layout, appendix=_find_appendix(remaining))

    def rules_out(self, block: Block) -> bool:
        if block.element in self.furniture or block.element not in self.inside:
            return True
        return block in self.appendix or bool(ADVERT_LABEL.fullmatch(block.text))


def is_insert(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether a non-block element is an inline ad or a boilerplate custom element.

    Custom elements are classified by the last word of their tag, as in ``cookie-banner``. Headers
    may contain the title, so they are left to the block rules.
    """
    if "-" in tag:
        suffix = tag.rpartition("-")[2]
        return suffix in BOILERPLATE_WORDS and suffix != "header"
    return tag in INLINE_AD_TAGS and not ADVERT_WORDS.isdisjoint(
        _split_name_words(attributes.get("class", "").split())
    )


def _find_appendix(blocks: Sequence[Block]) -> frozenset[Block]:
    """Return the trailing blocks that start at an ``APPENDIX_HEADING``.

    A match is ignored if a later heading of the same or higher rank resumes the article.
    """
    paragraph_indices = (
        i for i, block in enumerate(blocks) if len(block.text) >= PARAGRAPH_LENGTH
    )
    start, top_content_heading = len(blocks), "h7"
    for index in reversed(range(next(paragraph_indices, start), start)):
        block, tag = blocks[index], blocks[index].element.tag
        if tag not in HEADING_TAGS or block.link_density == 1:
            continue
        if tag == "h1" or not APPENDIX_HEADING.fullmatch(block.text):
            top_content_heading = min(top_content_heading, tag)
        elif tag < top_content_heading:
            start = index
    return frozenset(blocks[start:])


def _find_boilerplate(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> set[Element]:
    sizes, title_containers = _compute_text_stats(blocks, elements)
    main_containers = _include_ancestors(
        {e for e in elements if e.tag == "main"}, elements
    )
    boilerplate = set()
    inherited_scores = {elements[0]: 0}
    for element in elements[1:]:
        signals = _get_boilerplate_signals(element)
        ancestor_score = inherited_scores[element.parent]
        inherited_scores[element] = max(ancestor_score, _article_score(element))
        # A header inside an article contains its title, and a nested article is a comment.
        if ancestor_score:
            signals.discard("header")
        if element.tag == "article" and ancestor_score == ARTICLE_TAG_SCORES["article"]:
            signals.add("comment")
        # Some sites wrap everything in a form, or name the wrapper after its sidebar.
        has_main_content = (
            element in title_containers and 2 * sizes[element] > sizes[elements[0]]
        )
        is_wrapper = element in main_containers or (
            has_main_content and "header" not in signals
        )
        if element.parent in boilerplate or (signals and not is_wrapper):
            boilerplate.add(element)
    return boilerplate


def _compute_text_stats(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> tuple[Counter[Element], set[Element]]:
    """Return text length per element, excluding links and titles, and the elements with a title."""
    sizes, titles = Counter(), set()
    for block in blocks:
        if block.element.tag == "h1":
            titles.add(block.element)
        else:
            sizes[block.element] += round(len(block.text) * (1 - block.link_density))
    for element in reversed(elements[1:]):
        sizes[element.parent] += sizes[element]
    return sizes, _include_ancestors(titles, elements)


def _include_ancestors(
    selected: set[Element], elements: Sequence[Element]
) -> set[Element]:
    for element in reversed(elements[1:]):
        if element in selected:
            selected.add(element.parent)
    return selected


def _get_attribute_tokens(element: Element) -> list[str]:
    if not element.attributes:
        return []
    # Ignore heading ids, which just repeat the heading text (e.g. "related-work").
    keys = (
        ("class",)
        if element.tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    return [token for key in keys for token in element.attributes.get(key, "").split()]


def _get_boilerplate_signals(element: Element) -> set[str]:
    return ({element.tag} & BOILERPLATE_TAGS) | (
        _split_name_words(_get_attribute_tokens(element)) & BOILERPLATE_WORDS
    )


def _split_name_words(names: Sequence[str]) -> set[str]:
    all_words = set()
    for name in names:
        words = [word.lower() for word in NAME_WORD.findall(name)]
        if QUALIFIERS.isdisjoint(words[:1]):
            all_words.update(words)
    return all_words


def _article_score(element: Element) -> int:
    has_article_name = any(
        ARTICLE_NAME.fullmatch(token.lower())
        for token in _get_attribute_tokens(element)
    )
    return ARTICLE_TAG_SCORES.get(element.tag, int(has_article_name))
