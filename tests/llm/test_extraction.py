"""All pages here are made up for the tests, and some are broken on purpose."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pullcast.llm import jobs
from pullcast.llm.arrays import sizes_to_offsets
from pullcast.llm.extraction import BoilerplateRules, extract_main_text
from pullcast.llm.markup import extract_blocks
from pullcast.llm.suffix_arrays import find_shared_substrings, build_suffix_array
from tests.llm.texts import sorted_rows, make_pages_df, prose

COOKIE_NOTICE = "We use cookies to count how many people read this site."
PROMO_TEXT = "Our spring offer ends soon so order your copy today."


def make_unlabelled_page(page_number: int, *paragraphs: str, below: str = "") -> str:
    """Build a page with no semantic tag or class that identifies the article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs) + below
    menu = "".join(f"<div>{entry}</div>" for entry in ("Home", "News", "About us"))
    return f"{menu}<div>{COOKIE_NOTICE}</div>{body}<div>Printed by Example Press, all rights reserved. Page {page_number}</div>"


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a &amp; b&#33;&#x3f; &lt;i&gt; &eacute;\n\t x</p>y<br>z",
            ["a & b!? <i> é x", "y z"],
        ),
        (
            "<p>un<b>bro</b>ken<p><b>open<br><p>1 < 2 <3",
            ["unbroken", "open", "1 < 2 <3"],
        ),
        (
            '<title>t</title><SCRIPT>s="</p>"</SCRIPT ><style>p{}</style><!-- <p>c --><p id="a>b">x',
            ["x"],
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f</footer>",
            ["x"],
        ),
        (
            '<div class="top ad">a<div>b</div>c</div><p class=cookie-notice>n<p class="road">x',
            ["x"],
        ),
        (
            "<p>intro<article><header><h1>T</h1></header><p>x<div id=comments><article>c</article></div>",
            ["T", "x"],
        ),
        (
            '<h1>T</h1><form><div class="has-sidebar"><main><p>x</p></main></div></form><p>y',
            ["T", "x"],
        ),
        (
            '<ul><li><a href="/">link<li>plain <a>x</a></ul><p hidden>h</p><p style="display: none">h',
            ["plain x"],
        ),
        ("</div></b>x<svg/>y<script>never closed", ["xy"]),
        ("x&#" + "9" * 5000 + ";" + "<a b='" * 20_000, ["x�"]),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
    ],
    ids=range(11),
)
def test_extracts_blocks_from_single_page(page, expected):
    assert [block.text for block in extract_blocks(page)[0]] == expected


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<form id=page><nav>n</nav><h1>T</h1><p>x</p><div class=ad>a</div></form>",
            ["T", "x"],
        ),
        (
            '<form><div class="content-sidebar-wrap"><h1>T</h1><p>x<div class=sidebar>s</div></div></form>',
            ["T", "x"],
        ),
        (
            '<p>Printed by Example Press</p><article class="comments-open"><h1>T</h1><p>x</article>',
            ["T", "x"],
        ),
        (
            "<form class=newsletter><h1>Sign up</h1></form><div class=sidebar><h1>More</h1><p>s</div>",
            [],
        ),
        (
            '<div class="modal-content"><h1>Wait</h1></div><p>a longer text',
            ["a longer text"],
        ),
        ("<form><h1>Search the whole site</h1></form><article><p>x</article>", ["x"]),
        (
            "<form hidden><h1>T</h1></form><header><form><h1>Site</h1></form></header>",
            [],
        ),
        ("<form>" * 20_000 + "<h1>deep", ["deep"]),
    ],
    ids=range(8),
)
def test_ignores_boilerplate_marker_wrapping_entire_article(page, expected):
    assert [block.text for block in extract_blocks(page)[0]] == expected


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            '<article><h1>T</h1><section id="related-work"><p>x</section><div class="related-posts">r</div>',
            ["T", "x"],
        ),
        (
            '<article><h2 id="social-impact">S</h2><h2 id="cookies">C</h2><ul class="share-buttons"><li>s',
            ["S", "C"],
        ),
        (
            '<pre><code>a <span class="hljs-comment">b</span> <span class="token comment">c</span>',
            ["a b c"],
        ),
        (
            '<main><header><h1>T</h1></header><p><a href="/">a long link</a>.<ul><li><a>menu',
            ["T", "a long link."],
        ),
        ("<div><p>x<p><a>a long link</a></div><p><a>home</a>", ["x", "a long link"]),
        (
            "<article><h1>T</h1><p>x</article><article><h2>Next</h2><p>a longer teaser</article>",
            ["T", "x"],
        ),
    ],
    ids=range(6),
)
def test_keeps_content_that_resembles_boilerplate(page, expected):
    assert [block.text for block in extract_blocks(page)[0]] == expected


def test_selects_body_by_unique_text_when_article_elements_are_ambiguous(spark):
    footer = prose(900, 200)
    layouts = {
        "teaser": "<main><h1>{}</h1><p>{}</p><article><h2>Read next</h2><p>{}</p></article></main>",
        "comment": "<div><h1>{}</h1><p>{}</p></div><article><p>{}</p></article>",
        "brief": f"<h1>{{}}</h1><article><p>{{}}</p></article><div>{{}}</div><center>{footer}</center>",
    }
    page_parts = [
        (prose(page_id, 4), prose(100 + page_id, 40), prose(200 + page_id, 9))
        for page_id in range(5)
    ]
    rows = [
        (n, f"http://{host}/", html.format(*parts))
        for host, html in layouts.items()
        for n, parts in enumerate(page_parts)
    ]
    expected = [
        (page_id, url, "\n\n".join(page_parts[page_id][:2])) for page_id, url, _ in rows
    ]
    assert sorted_rows(extract_main_text(make_pages_df(spark, rows))) == sorted_rows(
        expected
    )


def brute_force_extraction(
    blocks_by_page: list[list[tuple[str, str]]], has_article_tag: bool
) -> list[str]:
    """Extract one host's main texts by counting all n-grams. Each page is a heading, paragraphs, then other blocks."""
    streams = [
        tuple(" ".join(f"<{tag} {text} >" for tag, text in blocks).split())
        for blocks in blocks_by_page
    ]

    def get_ngrams(stream: tuple, length: int) -> list[tuple]:
        return list(zip(*(stream[offset:] for offset in range(length))))

    def get_covered_positions(
        stream: tuple, counts: Counter, length: int, min_count: float
    ) -> set[int]:
        starts = (
            start
            for start, ngram in enumerate(get_ngrams(stream, length))
            if counts[ngram] >= min_count
        )
        return {start + offset for start in starts for offset in range(length)}

    short_counts = Counter(
        ngram for stream in streams for ngram in set(get_ngrams(stream, 5))
    )
    candidate_streams = (
        stream[(*stream, "<div").index("<div") :] if has_article_tag else stream
        for stream in set(streams)
    )
    long_counts = Counter(
        ngram for stream in candidate_streams for ngram in set(get_ngrams(stream, 10))
    )
    texts = []
    for stream, blocks in zip(streams, blocks_by_page):
        site_wide = get_covered_positions(stream, short_counts, 5, 0.75 * len(streams))
        repeated = get_covered_positions(stream, long_counts, 10, 10)
        repeated |= (
            site_wide
            if has_article_tag
            else get_covered_positions(stream, short_counts, 5, 0.1 * len(streams))
        )
        content_blocks, start = [], 1
        for tag, text in blocks:
            positions = set(range(start, start + len(text.split())))
            start += len(positions) + 2
            if len(positions & (repeated if tag == "div" else site_wide)) < 0.6 * len(
                positions
            ):
                content_blocks.append(text)
            elif tag == "div" and not has_article_tag:
                break
        texts.append("\n\n".join(content_blocks))
    return texts


def test_job_matches_brute_force_for_each_wrapper_tag(spark, tmp_path):
    """One notice appears on 70% of pages; the other shared blocks are near the boilerplate frequency threshold."""
    rng = random.Random(5)
    notice = prose(999, 30)
    blocks_by_page = []
    for page_id in range(300):
        shared_texts = [
            prose(2000 + rng.randrange(60), rng.choice([4, 12, 25])) for _ in range(3)
        ]
        paragraphs = [prose(page_id, 90), shared_texts[0]]
        div_texts = [*shared_texts[1:], *[notice] * (page_id % 10 < 7)]
        blocks = [
            ("h1", prose(500 + page_id, 3)),
            *(("p", text) for text in paragraphs),
        ]
        blocks_by_page.append(blocks + [("div", text) for text in div_texts])
    blocks_by_page += blocks_by_page[:20]
    rows, expected = [], []
    for wrapper in ("div", "main", "article"):
        for blocks, text in zip(
            blocks_by_page, brute_force_extraction(blocks_by_page, wrapper == "article")
        ):
            html = "".join(f"<{tag}>{block_text}</{tag}>" for tag, block_text in blocks)
            expected.append((len(rows), text))
            rows.append(
                (
                    len(rows),
                    f"http://{wrapper}.example/",
                    f"<{wrapper}>{html}</{wrapper}>",
                )
            )
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    sharded_result = extract_main_text(
        make_pages_df(spark, rows), BoilerplateRules(shard_bytes=1)
    )
    for actual in (jobs.main_texts(spark, str(tmp_path)), sharded_result):
        assert sorted(actual.select("page_id", "text").collect()) == expected
    assert not any(notice in text for _, text in expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=15), max_size=6),
    st.integers(1, 6),
    st.integers(1, 3),
)
def test_suffix_array_and_shared_substrings_match_brute_force(
    sequences, length, min_count
):
    tokens = sum(sequences, [])
    suffix_array = build_suffix_array(np.array(tokens, np.int64), len(tokens))
    assert suffix_array.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )
    counts = Counter(
        ngram
        for seq in sequences
        for ngram in set(zip(*(seq[offset:] for offset in range(length))))
    )
    starts = find_shared_substrings(
        np.array(tokens, np.int64),
        sizes_to_offsets(list(map(len, sequences))),
        length,
        min_count,
    )
    actual = sorted(tuple(tokens[start : start + length]) for start in starts)
    assert actual == sorted(
        ngram for ngram, count in counts.items() if count >= min_count
    )


@pytest.mark.parametrize("shard_bytes", [2**22, 1])
def test_removes_unlabelled_boilerplate_by_host_frequency_or_length(spark, shard_bytes):
    """The promo text appears on exactly 10% of pages, and the long quotation on one page fewer."""
    quotation, rows, expected = prose(999, 20), [], {}
    for page_id in range(300):
        paragraphs, quotations = [prose(page_id, 30), prose(1000 + page_id, 8)], [
            quotation
        ] * (page_id > 270)
        below = "".join(
            f"<div>{text}</div>"
            for text in quotations + [PROMO_TEXT] * (page_id % 10 == 0)
        )
        html = make_unlabelled_page(page_id, *paragraphs, below=below)
        rows.append(
            (
                page_id,
                f"https://{'WWW' if page_id % 2 else 'www'}.a.example:80/{page_id}",
                html,
            )
        )
        expected[page_id] = "\n\n".join(paragraphs)
    rows.append((500, "https://b.example/", f"<p>{COOKIE_NOTICE}</p>"))
    actual = extract_main_text(
        make_pages_df(spark, rows), BoilerplateRules(shard_bytes=shard_bytes)
    )
    assert dict(actual.select("page_id", "text").collect()) == {
        **expected,
        500: COOKIE_NOTICE,
    }


@pytest.mark.parametrize("shard_bytes", [2**22, 1])
def test_removes_small_section_templates_but_keeps_in_body_and_infrequent_repeats(
    spark, shard_bytes
):
    """Each template appears on ten distinct pages. The remark appears on nine, each of which has a duplicate."""
    remark, rows, expected = prose(998, 20), [], []
    for page_id in range(300):
        template = " ".join(f"section{page_id // 10}word{i}" for i in range(80))
        paragraphs = [
            prose(page_id, 30),
            *[prose(999, 20)] * (page_id % 20 == 0),
            prose(1000 + page_id, 8),
        ]
        remarks = [remark] * (page_id < 9)
        html = make_unlabelled_page(
            page_id,
            *paragraphs,
            below="".join(f"<div>{text}</div>" for text in [*remarks, template]),
        )
        rows += [(page_id, "http://a.example/", html)] * (1 + len(remarks))
        expected += [(page_id, "\n\n".join(paragraphs + remarks))] * (1 + len(remarks))
    for page_id in range(400, 412):
        near_duplicate = make_unlabelled_page(
            page_id, below=f"<h1>{PROMO_TEXT}</h1><p>{prose(997)}</p>"
        )
        rows.append((page_id, "http://a.example/", near_duplicate))
        expected.append((page_id, f"{PROMO_TEXT}\n\n{prose(997)}"))
    actual = extract_main_text(
        make_pages_df(spark, rows), BoilerplateRules(shard_bytes=shard_bytes)
    )
    assert sorted_rows(actual.select("page_id", "text")) == sorted_rows(expected)


def test_unlabelled_article_keeps_repeated_phrases_and_excludes_comments(spark):
    articles = [
        [prose(page_id, 30), *[PROMO_TEXT] * (page_id % 2), prose(100 + page_id, 9)]
        for page_id in range(10)
    ]
    comments = [
        f"<h3>What our readers say</h3><div><p>{prose(200 + page_id, 15)}</p></div>"
        for page_id in range(10)
    ]
    rows = [
        (n, "http://a.example/", make_unlabelled_page(n, *article, below=comments[n]))
        for n, article in enumerate(articles)
    ]
    actual = extract_main_text(make_pages_df(spark, rows)).orderBy("page_id")
    assert [row.text for row in actual.collect()] == [
        "\n\n".join(article) for article in articles
    ]


def test_removes_only_site_wide_boilerplate_from_article_element(spark):
    articles = [
        [prose(page_id, 30), *[PROMO_TEXT] * (page_id % 2)] for page_id in range(10)
    ]
    rows = [
        (n, "http://a.example/", f"<article><p>{'<p>'.join([*article, COOKIE_NOTICE])}")
        for n, article in enumerate(articles)
    ]
    actual = extract_main_text(make_pages_df(spark, rows)).orderBy("page_id")
    assert [row.text for row in actual.collect()] == [
        "\n\n".join(article) for article in articles
    ]


def test_preserves_text_of_edge_case_and_duplicate_pages(spark, without_broadcasts):
    long_text = prose(1, 400_000)
    duplicate_text = prose(2)
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, "http://a.example/", "<p> ", ""),
    ]
    cases += [
        (None, None, "<p>x", "x"),
        (4, "", "plain", "plain"),
        (4, "not a url", f"<p>{long_text}", long_text),
    ]
    cases += [
        (5, "http://copies.example/", f"<p>{duplicate_text}", duplicate_text)
    ] * 200
    pages = make_pages_df(spark, [case[:3] for case in cases])
    actual = extract_main_text(pages, BoilerplateRules(shard_bytes=1000))
    assert sorted_rows(actual) == sorted_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages.limit(0)).count() == 0
