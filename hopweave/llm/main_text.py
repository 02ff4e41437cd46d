"""Main text extraction from web pages by two-pass block classification (Pomikálek, 2011).

The first pass is context-free. Link-heavy blocks are boilerplate, as are long blocks with few stop
words, such as keyword lists. Long blocks with enough stop words are content. Short blocks remain
unlabeled, and the second pass assigns them the label of their nearest labeled neighbors.

Comments and cookie notices look like ordinary prose, so markup is used as well. A block is
boilerplate if it is marked up as such, lies outside the article, or follows a trailing heading such
as "3 comments". Pages are processed in a single scan.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.llm.html_blocks import HEADING_TAGS, Block, split_blocks
from hopweave.llm.page_layout import Layout, is_insert

# Common function words in English, German, French and Spanish, grouped by language.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his i if in is it its not of
    on or she that the their there they this to was we were which will with would you

    als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat
    ich im in ist mit nach nicht noch oder sich sie sind um und von war wie wir wird zu zum

    à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous on ou par
    pas plus pour que qui sa se ses son sont sur un une vous

    a al como con de del el en es esta este ha la las lo los más no o para pero por que se si sin
    son su sus un una y""".split()
)

PUNCTUATION = ".,;:!?¡¿()[]\"'«»„“”‘’"

# Block label: True for content, False for boilerplate, None if not yet labeled.
Label = bool | None


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the context-free first pass.

    Attributes:
        min_length: Minimum number of characters needed to classify a block by its words.
        min_stop_density: Minimum fraction of stop words for a block to count as prose.
        max_link_density: Maximum fraction of a block's characters that may be inside links.
    """

    min_length: int = 120
    min_stop_density: float = 0.1
    max_link_density: float = 0.5

    def __post_init__(self) -> None:
        if not (0 <= self.min_stop_density <= 1 and 0 <= self.max_link_density <= 1):
            raise ConfigurationError("densities must be between 0 and 1")


def main_text(
    html: Column | str,
    rules: BlockRules = BlockRules(),
    stop_words: frozenset[str] = STOP_WORDS,
) -> Column:
    """Extract each page's content blocks in document order, separated by blank lines.

    Rows are processed independently, and duplicate pages and blocks are preserved. Null pages and
    pages without content yield an empty string. ``stop_words`` must be lowercase. Pages in a
    language they do not cover are classified by length and link density only.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = (
            "\n\n".join(extract_content_blocks(page.as_py(), rules, stop_words))
            for page in pages
        )
        return pa.array(texts, pa.string())

    return extract(F.make_valid_utf8(F.coalesce(html, F.lit(""))))


def extract_content_blocks(
    page: str, rules: BlockRules = BlockRules(), stop_words: frozenset[str] = STOP_WORDS
) -> list[str]:
    """Return the text of each content block in a single page."""
    blocks, elements = split_blocks(page, is_insert)
    layout = Layout.of(blocks, elements)
    labels = _propagate_labels(
        blocks, _classify_context_free(blocks, layout, rules, stop_words), layout
    )
    return [block.text for block, label in zip(blocks, labels, strict=True) if label]


def _classify_context_free(
    blocks: Sequence[Block],
    layout: Layout,
    rules: BlockRules,
    stop_words: frozenset[str],
) -> list[Label]:
    def classify(block: Block, use_stop_words: bool) -> Label:
        if block.link_density > rules.max_link_density or layout.rules_out(block):
            return False
        is_long = len(block.text) >= rules.min_length
        if not use_stop_words:
            return is_long or block.element.tag == "h1" or None
        if (
            is_long
            and _stop_word_density(block.text, stop_words) >= rules.min_stop_density
        ):
            return True
        # Inside an article element, a long block with few stop words may be code or a table.
        return False if is_long and layout.article is None else None

    labels = [classify(block, use_stop_words=True) for block in blocks]
    return (
        labels
        if any(labels)
        else [classify(block, use_stop_words=False) for block in blocks]
    )


def _stop_word_density(text: str, stop_words: frozenset[str]) -> float:
    words = text.lower().split()
    return sum(word.strip(PUNCTUATION) in stop_words for word in words) / len(words)


class _Neighbor(NamedTuple):
    """A labeled neighbor of a block. The first two fields rank its proximity in the DOM."""

    shared_depth: int
    is_sibling: bool
    label: bool


def _propagate_labels(
    blocks: Sequence[Block], labels: Sequence[Label], layout: Layout
) -> Iterator[bool]:
    """Assign each unlabeled block the label of the closer of its two nearest labeled neighbors.

    If they are equally close and disagree, the block is content only when it is inside an article
    element and is not a subheading directly above boilerplate, such as a list of links.
    """
    depths = [block.shared_depth for block in blocks]
    preceding = _find_labeled_neighbors(blocks, labels, depths, layout)
    following = [
        *_find_labeled_neighbors(
            blocks[::-1], labels[::-1], [0, *depths[:0:-1]], layout
        )
    ][::-1]
    for index, (label, left, right) in enumerate(
        zip(labels, preceding, following, strict=True)
    ):
        if label is not None:
            yield label
        elif left.label == right.label or left[:2] != right[:2]:
            yield max(left, right).label
        elif layout.article is None:
            yield False
        else:
            is_subheading = blocks[index].element.tag in HEADING_TAGS - {"h1"}
            yield right.label or not (is_subheading and labels[index + 1] is False)


def _find_labeled_neighbors(
    blocks: Sequence[Block],
    labels: Sequence[Label],
    depths: Sequence[int],
    layout: Layout,
) -> Iterator[_Neighbor]:
    """Yield each block's nearest preceding neighbor labeled by its text rather than the layout.

    Falls back to the boundary if there is none. An article boundary counts as content, and the page
    boundary as boilerplate.
    """
    boundary = _Neighbor(
        layout.article.depth if layout.article else 0, False, bool(layout.article)
    )
    prev_element = None
    prev_label = boundary.label
    shared_depth = 0
    for block, label, depth in zip(blocks, labels, depths):
        shared_depth = min(shared_depth, depth)
        element = block.element
        if prev_element is None:
            yield boundary
        else:
            is_compatible_tag = (
                element.tag == prev_element.tag or element.tag in HEADING_TAGS
            )
            is_sibling = (
                layout.article is None
                and element.parent is prev_element.parent
                and is_compatible_tag
            )
            yield _Neighbor(shared_depth, is_sibling and prev_label, prev_label)
        if label is not None and not layout.rules_out(block):
            prev_element = element
            prev_label = label
            shared_depth = element.depth
