"""Test that the full article is extracted without boilerplate, with or without semantic markup.

All pages in this module are synthetic.
"""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hopweave.llm import jobs
from hopweave.llm.html_blocks import split_blocks
from hopweave.llm.main_text import BlockRules, extract_content_blocks, main_text
from hopweave.llm.page_layout import is_insert
from hopweave.session import create_small_df
from tests.llm.support import (
    write_corpus_folder,
    get_executed_plan,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows

ENGLISH_PARAGRAPH = " ".join(
    ["The river rose in the night, and by dawn it was at the door of the mill."] * 2
)
GERMAN_PARAGRAPH = " ".join(
    ["Das Wasser stand bis an die Brücke, und es ging auch nicht zurück."] * 2
)
READER_COMMENT = " ".join(
    ["I was there with my dog, and it is not at all as you say in this piece."] * 3
)
KEYWORDS = ", ".join(["flood river mill weather cheap boots"] * 5)
MENU = '<ul><li><a href="/">Home</a><li><a href=/news/>All the news</a></ul>'


def expected_article_blocks(page):
    """Return the article's text blocks, relying on the known markup of the sample pages."""
    article_html = page[page.index("<article>") : page.index("</article>")]
    blocks = (
        html.unescape(block).split() for block in re.split("<[^>]*>", article_html)
    )
    return [" ".join(words) for words in blocks if words]


def extract_block_texts(page):
    return [block.text for block in split_blocks(page, is_insert)[0]]


def test_extracts_sample_articles_exactly_in_single_scan(spark, sample_dir):
    report = jobs.extract_page_texts(spark, sample_dir)
    pages = read_rows(sample_dir, "pages")
    texts = ["\n\n".join(expected_article_blocks(page["html"])) for page in pages]
    assert_rows_equal(
        report, [(p["page_id"], p["url"], t, len(t)) for p, t in zip(pages, texts)]
    )
    assert (
        "Exchange" not in get_executed_plan(report)
        and get_executed_plan(report).count("extract(") == 1
    )


def test_block_rules_precision_and_recall_without_semantic_markup(sample_dir):
    num_extracted = num_correct = num_expected = 0
    for page in read_rows(sample_dir, "pages"):
        generic_html = re.sub(
            r'(?<=[</])(article|nav|footer|div class="ad")(?=>)', "div", page["html"]
        )
        blocks, expected = extract_content_blocks(
            generic_html.replace("h1>", "h2>")
        ), expected_article_blocks(page["html"])
        num_extracted = num_extracted + len(blocks)
        num_expected = num_expected + len(expected)
        num_correct += sum(block in expected for block in blocks)
    assert num_correct / num_extracted > 0.97 and num_correct / num_expected > 0.95


def test_removes_boilerplate_containing_prose():
    page = f"""<html><head><title>Site</title><style>p {{}}</style></head><body class="sidebar">
        <div id="cookieBanner"><p>{READER_COMMENT}</div><header><h1>Site</h1>{MENU}</header>
        <main><article class="post tag-social"><header><h1>Flood</h1></header>
          <p>{ENGLISH_PARAGRAPH}<div class="ad-slot">{READER_COMMENT}</div><p>Yes.<aside>{READER_COMMENT}</aside>
          <h2 id="ad-figures">Figures</h2><pre>{KEYWORDS}</pre><ul><li>One<li>Two</ul>
          <p>{GERMAN_PARAGRAPH}<p>Yes.<article><p>{READER_COMMENT}</article>
          <h3>Read on</h3>{MENU}<footer>Filed under weather</footer></article>
          <section id="comments"><article><p>{READER_COMMENT * 9}</article></section>
          <form><p>{READER_COMMENT}</p><textarea>Your <b>name</textarea></form><div>{READER_COMMENT}</div></main>
        <div role="contentinfo">{READER_COMMENT}</div>"""
    expected = [
        "Flood",
        ENGLISH_PARAGRAPH,
        "Yes.",
        "Figures",
        KEYWORDS,
        "One",
        "Two",
        GERMAN_PARAGRAPH,
        "Yes.",
    ]
    assert extract_content_blocks(page) == expected


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"<p>{ENGLISH_PARAGRAPH}<div>Between prose</div><p>{GERMAN_PARAGRAPH}",
            [ENGLISH_PARAGRAPH, "Between prose", GERMAN_PARAGRAPH],
        ),
        (
            f"<p>{ENGLISH_PARAGRAPH}</p>{MENU}<p>Between links</p>{MENU}",
            [ENGLISH_PARAGRAPH],
        ),
        (
            f"{MENU}<h2>Title</h2><p>{ENGLISH_PARAGRAPH}<p>End.</p><div>© Site</div>",
            ["Title", ENGLISH_PARAGRAPH, "End."],
        ),
        (
            f"<div>Log in</div><div>Lead<p>{ENGLISH_PARAGRAPH}</div><div><p>Imprint</div>",
            ["Lead", ENGLISH_PARAGRAPH],
        ),
        (f"<p>{ENGLISH_PARAGRAPH}<p>{KEYWORDS}<p>Top", [ENGLISH_PARAGRAPH]),
        (
            f"<p>{ENGLISH_PARAGRAPH}<p><a href=x>{GERMAN_PARAGRAPH}</a> more",
            [ENGLISH_PARAGRAPH],
        ),
        (
            f"<p><a href=x>See</a> <a name=y>{ENGLISH_PARAGRAPH}</a>",
            [f"See {ENGLISH_PARAGRAPH}"],
        ),
        (f"{MENU}<div>Short</div>", []),
        (
            f"<div><h1>Flood</h1><p>{ENGLISH_PARAGRAPH}<p>{GERMAN_PARAGRAPH}</div><p>{READER_COMMENT}",
            ["Flood", ENGLISH_PARAGRAPH, GERMAN_PARAGRAPH],
        ),
    ],
)
def test_classifies_blocks_by_text_and_short_blocks_by_neighbors(page, expected):
    assert extract_content_blocks(page) == expected


@pytest.mark.parametrize("wrapper", ["<article>", "<div>"])
@pytest.mark.parametrize(
    "heading",
    ["Comments", "3 Responses", "Reader comments (12)", "Kommentare:", "Comentarios"],
)
def test_removes_comment_sections_marked_only_by_heading(wrapper, heading):
    comments = f"<h2>{heading}</h2><h4>A reader</h4><p>{READER_COMMENT}<h3>Leave a reply</h3><p>{READER_COMMENT}"
    page = f"{wrapper}<h1>Flood</h1><p>{ENGLISH_PARAGRAPH}<p>End.{comments}"
    assert extract_content_blocks(page) == ["Flood", ENGLISH_PARAGRAPH, "End."]


@pytest.mark.parametrize(
    "blocks",
    [
        [("h4", "3 comments"), ("p", ENGLISH_PARAGRAPH)],
        [
            ("p", ENGLISH_PARAGRAPH),
            ("h2", "Comments"),
            ("p", READER_COMMENT),
            ("h2", "Strings"),
            ("p", GERMAN_PARAGRAPH),
        ],
        [
            ("p", ENGLISH_PARAGRAPH),
            ("h2", "Comments of the mayor"),
            ("p", READER_COMMENT),
        ],
        [("p", ENGLISH_PARAGRAPH), ("h2", "Responses"), ("p", READER_COMMENT)],
    ],
)
def test_keeps_article_sections_with_comment_like_headings(blocks):
    page = "<article>" + "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
    assert extract_content_blocks(page) == [text for _, text in blocks]


def test_removes_inline_ads_ad_labels_and_boilerplate_custom_elements():
    page = f"""<cookie-banner><p>{READER_COMMENT}</cookie-banner><app-header-layout><article>
        <p>{ENGLISH_PARAGRAPH} <span class="inline-ad">Buy <span>boots</span> now</span> {GERMAN_PARAGRAPH}
        <div>- Advertisement -</div><amp-ad><p>{READER_COMMENT}</amp-ad>
        <pre>depth = 2 <span class="comment"># metres</span></pre>
        <p>Since <relative-time>Monday</relative-time>.</p>
        <user-comments><p>{READER_COMMENT}</user-comments>"""
    assert extract_content_blocks(page) == [
        f"{ENGLISH_PARAGRAPH} {GERMAN_PARAGRAPH}",
        "depth = 2 # metres",
        "Since Monday.",
    ]


def test_supports_other_languages_and_custom_rules():
    chinese = "夜里河水上涨了。" * 20
    assert extract_content_blocks(
        f"{MENU}<div><p>{chinese}<p>完</div><div>版权</div>"
    ) == [chinese, "完"]
    page = f"<div>{ENGLISH_PARAGRAPH}</div><div>{KEYWORDS}</div>"
    assert extract_content_blocks(page, stop_words=frozenset(["boots"])) == [KEYWORDS]
    assert extract_content_blocks(page, BlockRules(min_stop_density=0)) == [
        ENGLISH_PARAGRAPH,
        KEYWORDS,
    ]


@pytest.mark.parametrize(
    "wrapper", ["<form>", '<div class="content-sidebar-wrap">', "<nav>Left open<main>"]
)
def test_full_page_wrapper_is_not_boilerplate(wrapper):
    page = f"{wrapper}<h1>Flood</h1><p>{ENGLISH_PARAGRAPH}<div class=sidebar>{READER_COMMENT}</div>"
    assert extract_content_blocks(page) == ["Flood", ENGLISH_PARAGRAPH]


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "a&amp;b &lt;p&gt; &#x1F600;&#233;&eacute &amp;lt; &am",
            ["a&b <p> 😀éé &lt; &am"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};&#xD800;", ["A��"]),
        (" a \n\t b&nbsp;c<br>d<br> <br/>e<hr>f", ["a b c d", "e", "f"]),
        (
            "<P>o<b>n</B>e<p><i>open<p>still</i> one</span></div>",
            ["one", "open", "still one"],
        ),
        ('<script>"</p><p>x"</script >a<!-- <p>b --><!-->c<![CDATA[d]]><?e?>', ["ac"]),
        ("1 < 2 <p title='a>b'>3 > 2<p class=\"cut", ["1 < 2", "3 > 2"]),
        (
            "a<span hidden>b<span>c</span>d</span><svg/>e<p style='DISPLAY: none'>f",
            ["ae"],
        ),
        ("<table><tr><td>a<td hidden>b<tr><td>c</table>d<script>e", ["a", "c", "d"]),
    ],
)
def test_handles_html_entities_whitespace_and_malformed_markup(page, expected):
    assert extract_block_texts(page) == expected


HTML_FRAGMENTS = (
    '<p> </p> <div> </div> <article> <nav> </a> <br> <h2> <li> < > <!-- & " x'.split()
)


@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, " ", "<a href=x>", ENGLISH_PARAGRAPH, KEYWORDS]
        )
    ).map("".join)
)
def test_content_is_subsequence_of_blocks_for_arbitrary_markup(page):
    blocks = iter(extract_block_texts(page))
    assert all(
        text == " ".join(text.split()) and text in blocks
        for text in extract_content_blocks(page)
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<a href=x>", "</b>", "<a ", "<!--", "<", "&", "<p a='"]
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    assert (
        extract_content_blocks(f"<p>{ENGLISH_PARAGRAPH}</p>{MENU}{piece * 50_000}")[0]
        == ENGLISH_PARAGRAPH
    )
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark, tmp_path):
    long_page = "<article>" + f"<p>{ENGLISH_PARAGRAPH}" * 20_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "u", "<h1>😀"),
        *[(4, "u", long_page)] * 2,
    ]
    long_text = "\n\n".join([ENGLISH_PARAGRAPH] * 20_000)
    expected = [(None, "u", "😀", 1), (1, None, "", 0), (2, "", "", 0)]
    report = jobs.extract_page_texts(
        spark, write_corpus_folder(spark, tmp_path, pages=rows)
    )
    assert (
        collect_sorted_rows(report)
        == expected + [(4, "u", long_text, len(long_text))] * 2
    )

    pages = with_conflicting_columns(
        create_small_df(spark, [("<h1>a", "b")], "html string, text string")
    )
    assert collect_sorted_rows(pages.select(main_text("html"))) == [("a",)]
    assert pages.limit(0).select(main_text("html")).isEmpty()
