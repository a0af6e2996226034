import html
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm.html_extraction import MAX_TERMS, extract_main_text, infer_wrappers
from tastegrid.llm.html_tokens import TEXT, parse_page
from tastegrid.llm.main_text import Slot, main_blocks
from tastegrid.llm.queries import page_main_text
from tastegrid.llm.wrappers import Term
from tests.llm.corpus import MULTI_TASK_CONF, prose, read_rows, table
from tests.support.compare import assert_rows
from tests.support.settings import NO_BROADCAST_CONF

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic site templates. Only the first two have tags or names that identify the main content.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}"
    "</h1><p>{noise}</p></header>{body}<aside>{noise}</aside><footer>{noise}</footer></article>"
    "<section id=comments>{comments}</section></main><form><p>{noise}</form><footer>{fixed}"
    "</footer>",
    "named": "<form><div class='page has-sidebar'><div id=topMenu>{menu}</div>"
    "<div class=cookie-bar>"
    "<p>{fixed}</div><div class=post><h1 class=title>{title}</h1><div class=entry>{body}<div class="
    "'ad wide'>{noise}</div></div></div><div class=comment-list>{comments}</div></div></form>",
    "opaque": "<div class=qa>{menu}</div><div class=qb><div class=qc><h1>{title}</h1>{body}"
    "<div class=qd>{fixed}</div><ul>{menu}</ul></div><div class=qe><p>{noise}</div></div>"
    "<div class=qf>{comments}"
    "</div><div class=qg><p>{fixed} {fixed} {fixed}</div>",
    "nameless": "<div><ul>{menu}</ul></div><div><h1>{title}</h1>{body}</div><div>{noise}</div>",
    "table": "<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td>{noise}<tr><td>{fixed}",
    "numbered": "<div class=c1><h1>Site</h1></div><div class=c2><div class=c3><h1>{title}</h1>"
    "</div><div class=c4>{body}</div></div><div class=c5><h3>Replies</h3><p>{noise}{body}</div>",
}


def make_site_pages(layout, num_pages=6):
    """Yield ``(html, expected_blocks)`` pairs for a synthetic site with the given layout."""
    rng = random.Random(layout)
    boilerplate = prose(rng, 120)
    for _ in range(num_pages):
        title, *paragraphs = [
            prose(rng, n, n) for n in [5, *rng.choices(range(30, 60), k=4)]
        ]
        comment_texts = (prose(rng, 50) for _ in range(rng.randrange(9)))
        comments = (
            f"<div class=qz><b>Al</b><p>{comment}</div>" for comment in comment_texts
        )
        page = LAYOUTS[layout].format(
            menu="".join(
                f"<li><a href=/>{prose(rng, 2)}</a>" for _ in range(rng.randint(2, 7))
            ),
            title=title,
            body="".join(
                f"<p>{text}" + rng.choice(["</p>", "\n"]) for text in paragraphs
            ),
            noise=prose(rng, 12),
            comments="".join(comments),
            fixed=boilerplate,
        )
        yield page, [title, *paragraphs]


def infer_wrapper(pages):
    wrapper = Term("body")
    for page in pages:
        wrapper.match(parse_page(page))
    return wrapper


def extract_single_page(page):
    return main_blocks(parse_page(page), Slot(infer_wrapper([page])))


def test_job_extracts_article_text(spark, sample):
    expected = []
    for page_id, url, page in read_rows(sample, "pages", "page_id", "url", "html"):
        parts = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_main_text(spark, sample), expected)


def test_infers_wrapper_per_host_and_handles_edge_cases(spark, configured):
    cases = [
        (f"HTTP://u@{name}.example:80/a", *page)
        for name in LAYOUTS
        for page in make_site_pages(name)
    ]
    long_page_blocks = prose(random.Random(0), 100_000, 10).split("\n")
    cases += [
        (None, "<p>no url", ["no url"]),
        ("nonsense", None, []),
        ("//table.example", "", []),
    ]
    cases += [
        (
            "//long.example",
            "<div>" * 3_000 + "<p>".join(long_page_blocks),
            long_page_blocks,
        )
    ]
    cases += [
        ("//copies.example", "<div class=story>Same text</div>", ["Same text"])
    ] * 4
    rows = [(i % 20 or None, url, page) for i, (url, page, _) in enumerate(cases)]
    with configured(NO_BROADCAST_CONF | MULTI_TASK_CONF):
        result_df = extract_main_text(table(spark, rows, PAGES_SCHEMA))
        assert_rows(
            result_df,
            [(*row[:2], "\n\n".join(case[2])) for row, case in zip(rows, cases)],
        )


def test_wrapper_size_is_bounded_when_class_names_are_unique(spark):
    rows = [
        (i, "//a.example", f"<div class={'x' * i}><p>text {i}</div>")
        for i in range(1, 30)
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    wrappers_df = infer_wrappers(pages_df, max_terms=40)
    assert_rows(wrappers_df.select("host", "pages"), [("a.example", 29)])
    wrapper = Term.from_bytes(wrappers_df.first().wrapper)
    assert wrapper.matches == 29 and len(wrapper.walk()) <= 40
    assert_rows(
        extract_main_text(pages_df, wrappers_df),
        [(i, url, f"text {i}") for i, url, _ in rows],
    )


def test_term_limit_does_not_change_text_extracted_from_opaque_markup(spark):
    cases = []
    for i, (page, blocks) in enumerate(make_site_pages("opaque", 1_200)):
        page = page.replace("<h1>", f"<section id=s{'-'.join(str(i))}><h1>")
        page = page.replace("<div class=qd>", "</section><div class=qd>")
        cases += [("//slugs.example", page, blocks)]
    tags = product(["div", "section", "blockquote", "figure"], repeat=6)
    outlier_page = "".join(
        f"<{'><'.join(nested)}></{'></'.join(nested[::-1])}>" for nested in tags
    )
    assert len(infer_wrapper([outlier_page]).walk()) > MAX_TERMS
    cases += [
        ("//odd.example", *page)
        for page in [(outlier_page, []), *make_site_pages("opaque")]
    ]
    pages_df = table(
        spark, [(i, *case[:2]) for i, case in enumerate(cases)], PAGES_SCHEMA
    )
    expected = [
        (i, url, "\n\n".join(blocks)) for i, (url, _, blocks) in enumerate(cases)
    ]
    for limit in (MAX_TERMS, 10**6):
        wrappers_df = infer_wrappers(pages_df, limit)
        assert_rows(extract_main_text(pages_df, wrappers_df), expected)
        wrapper_bytes = wrappers_df.where("host = 'slugs.example'").first().wrapper
        assert (len(Term.from_bytes(wrapper_bytes).walk()) > MAX_TERMS) == (
            limit > MAX_TERMS
        )


def test_opaque_markup_requires_multi_page_wrapper():
    page, article = next(make_site_pages("opaque"))
    assert extract_single_page(page) != article
    assert (
        main_blocks(
            parse_page(page),
            Slot(infer_wrapper(p for p, _ in make_site_pages("opaque"))),
        )
        == article
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("plain  text", ["plain text"]),
        (
            "<p>a<b>b</b> &amp;lt; &eacute;&#x1F642;&nbsp;c<br>d < e",
            ["ab &lt; é🙂 c d < e"],
        ),
        ("<P title='>'>a<script>s='</p>'</SCRIPT>b<!-- <p>x -->c<style>", ["abc"]),
        (
            "<article>a<hr>b<ul><li>c<li>d</ul>e<p><a href=x>f</a></article>",
            list("abcdef"),
        ),
        (
            "<article><p>a <span class=ad>x</span>b<p hidden>y<table><tr><td>c<td>d",
            ["a b", "c", "d"],
        ),
        ("<nav>menu<article><h1>Title</h1><p>text", ["Title", "text"]),
        ("<nav>menu</nav><div class=ad>buy</div><article></article><footer>end", []),
        (
            "<main><h1>T</h1><section><p>one one</section><section><p>two</section>",
            ["T", "one one", "two"],
        ),
        ("<div>one<br>two <br> <br>three</div>", ["one two", "three"]),
        ("<div><div id=p1>one</div><div id=p2>two</div></div>", ["one", "two"]),
        (
            "<div><h1>T</h1><div class=text><p>long text</div></div><p>x",
            ["T", "long text"],
        ),
        ("<p>cut <a href='", ["cut"]),
    ],
)
def test_extracts_text_blocks_from_markup(page, blocks):
    assert extract_single_page(page) == blocks


def test_mismatches_become_optional_and_repeated_groups_and_slots():
    pages = [
        "<h1>Shop</h1><dl><dt>a<dd>1</dl>",
        "<h1>Shop</h1><p>Sale<dl><dt>b<dd>2<dt>c<dd>3</dl>",
    ]
    wrapper = infer_wrapper(pages)
    assert wrapper.expression() == (
        "<body><h1>#text</h1>(<p>#text</p>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl></body>"
    )
    heading, _, entries = wrapper.terms
    assert heading.by_label[TEXT].digest is not None
    assert [term.by_label[TEXT].digest for term in entries.terms] == [None, None]


TAGS = "<p> </p> <div> </div> <h2> <ul> <li> </ul> <b> text < <pre>".split()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TAGS), max_size=12).map("".join),
        min_size=2,
        max_size=5,
    )
)
def test_merged_wrapper_matches_all_input_pages(pages):
    def serialize(element):
        inner = "".join(map(serialize, element.children))
        return (
            TEXT
            if element.tag == TEXT
            else f"<{element.label}>{inner}</{element.label}>"
        )

    wrapper = infer_wrapper(pages[::2])
    wrapper.merge(Term.from_bytes(infer_wrapper(pages[1::2]).to_bytes()))
    assert "|" not in wrapper.expression()
    assert all(
        re.fullmatch(wrapper.expression(), serialize(parse_page(page)))
        for page in pages
    )


def test_empty_input(spark, no_rows):
    assert_rows(page_main_text(spark, no_rows), [])
