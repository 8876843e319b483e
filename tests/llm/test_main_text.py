"""Test main text extraction against each page's source article. All pages are synthetic."""

import html
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazecast.llm import host_repeats, queries
from hazecast.llm.frames import ScratchSpace
from hazecast.llm.html_blocks import HtmlBlockParser
from hazecast.llm.main_text import ExtractionConfig, extract_main_text, extract_host
from hazecast.llm.suffix_array import SuffixArray
from tests.llm.corpora import random_text, table, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts(
    spark, hosts: dict[str, list[str]], **options
) -> dict[str, list[str]]:
    rows = [
        (n, f"https://{h}/{n}", page)
        for h, pages in hosts.items()
        for n, page in enumerate(pages)
    ]
    result = extract_main_text(
        table(spark, PAGE_SCHEMA, rows), ExtractionConfig(**options)
    )
    texts = defaultdict(list)
    for row in sorted(result.collect()):
        texts[row.url.split("/")[2]].append(row.text)
    return texts


def article(seed: int) -> list[str]:
    return [random_text(10 * seed + n, size) for n, size in enumerate((4, 40, 25))]


def make_html_paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{html.escape(block)}</p>" for block in blocks)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_suffixes_are_sorted_and_equal_substrings_grouped(tokens):
    suffix_array = SuffixArray(np.array(tokens))
    positions = range(len(tokens))
    assert suffix_array.order.tolist() == sorted(
        positions, key=lambda start: tokens[start:]
    )
    spans = [
        (start, size)
        for start in positions
        for size in range(1, len(tokens) - start + 1)
    ]
    groups = suffix_array.group(*np.array(spans).T).tolist()
    substrings = [tuple(tokens[start : start + size]) for start, size in spans]
    assert len(set(groups)) == len(set(substrings)) == len(set(zip(groups, substrings)))


@pytest.mark.parametrize("part_tokens", [15, 10_000])
def test_span_support_matches_brute_force_regardless_of_host_partitioning(
    spark, monkeypatch, part_tokens
):
    monkeypatch.setattr(host_repeats, "PART_TOKENS", part_tokens)
    rng = random.Random(0)
    alphabet = [n << 8 | size for n, size in enumerate((1, 1, 2, 3, 9))]
    streams = [
        [0xAFF, *rng.choices(alphabet, k=rng.randint(0, 14)), 0xBFF] for _ in range(60)
    ]
    long_spans = [
        (page, range(start, end), (page % 3, *tokens[start:end]))
        for page, tokens in enumerate(streams)
        for end in range(len(tokens) + 1)
        for start in range(end)
        if sum(token & 0xFF for token in tokens[start:end]) >= 6
    ]
    pages_by_substring = defaultdict(set)
    expected = {}
    actual = {}
    for page, _, substring in long_spans:
        pages_by_substring[substring].add(page)
    for page, positions, substring in sorted(
        long_spans, key=lambda span: len(pages_by_substring[span[2]])
    ):
        if len(pages_by_substring[substring]) > 1:
            expected |= {
                (page, position): len(pages_by_substring[substring])
                for position in positions
            }

    rows = [
        (page % 3, page, np.array(tokens, "<u8").tobytes())
        for page, tokens in enumerate(streams)
    ]
    with ScratchSpace() as scratch:
        df = table(spark, "host long, page long, tokens binary", rows)
        for page, spans in host_repeats.find_shared_spans(df, 6, scratch).collect():
            for start, length, num_pages in sorted(spans, key=lambda span: span.pages):
                actual |= {
                    (page, position): num_pages
                    for position in range(start, start + length)
                }
    assert actual == expected


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a \n\t b&nbsp;</p><P>c<b>d</b> <i>e</P>", ["a b", "cd e"]),
        ("<p>&lt;b&gt; &amp;lt; &#233;&#xE9;&eacute; AT&T", ["<b> &lt; ééé AT&T"]),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<p title='1 > 0' id=x>1 < 2 <3<br>next<hr/>last<a href=",
            ["1 < 2 <3", "next", "last"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("<p>save <button>Copy</button>it<svg/>!<!-- never closed <p>x", ["save it!"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"]),
        ("\ufeff<!DOCTYPE html></div></b>", []),
    ],
    ids=range(8),
)
def test_block_parser_handles_markup_edge_cases(page, blocks):
    assert [block.text for block in HtmlBlockParser().blocks(page)] == blocks


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_repeated_boilerplate_without_markup_hints(spark, use_markup):
    def make_nested_page(index: int, blocks: list[str]) -> str:
        rotating_widget = (
            f"<h3>Popular</h3><p>{random_text(901 + index % 2, 12)}</p>"
            if blocks
            else ""
        )
        return (
            "<div><div><div>Home</div><div>World news</div><div>Sport</div><div>Contact</div></div>"
            f"<div>{random_text(900, 80)}</div><div>{make_html_paragraphs(blocks)}</div><div>{rotating_widget}</div>"
            f"<div>Served in {index}.5 ms by the friendly people at this site</div></div>"
        )

    def make_flat_page(blocks: list[str]) -> str:
        return make_html_paragraphs([random_text(903, 9), *blocks, "Imprint"])

    quotation = random_text(904, 15)
    share_prompt = "Please tell all your friends about this story."
    articles = [article(seed) for seed in range(8)]
    articles[0].insert(2, quotation)
    articles[1].append(quotation)
    articles[2] = articles[3]
    articles[4] = []
    hosts = {
        "boxed.example": [
            make_nested_page(index, blocks) for index, blocks in enumerate(articles)
        ],
        "flat.example": [make_flat_page(article(seed)) for seed in range(2)],
        "pleading.example": [
            make_flat_page([*article(n), share_prompt, random_text(n, 9)])
            for n in range(50, 55)
        ],
        "other.example": [make_flat_page(article(0))],
    }
    assert extract_texts(spark, hosts, use_markup=use_markup) == {
        "boxed.example": ["\n".join(blocks) for blocks in articles],
        "flat.example": ["\n".join(article(seed)) for seed in range(2)],
        "pleading.example": [
            "\n".join([*article(n), random_text(n, 9)]) for n in range(50, 55)
        ],
        "other.example": ["\n".join([random_text(903, 9), *article(0), "Imprint"])],
    }


def test_markup_hints_remove_boilerplate_on_single_page_hosts(spark):
    title, *body = article(1)
    story = f"<h1>{title}</h1>{make_html_paragraphs(body)}"
    noise = random_text(905, 30)
    links = '<ul><li><a href="/a">First of two</a><li><a href=/b/>Second</a></ul>'
    layouts = [
        f"<header>{noise}</header><nav>{noise}</nav><article>{story}</article><footer>{noise}",
        f"<article><header><h1>{title}</h1></header><div class='ad-slot'>{noise}</div>"
        f"{make_html_paragraphs(body)}<aside>{noise}</aside><section id=comments><p>{noise}</article>",
        f"<div class=cookieNotice>{noise}</div>{links}<div>{story}</div>"
        f"<ol class=comment-list><li>{noise * 9}</ol><form><p>{noise}<input></form>",
        f"<body class=sidebar><form><div class='content-sidebar-wrap'><div>{story}</div>"
        f"<div class=sidebar>{noise}</div></div></form>",
        f"<div>{noise}</div><main><div class='post has-comments'>{story}</div></main>",
        f"<p class=promo>{noise}<div hidden>{noise}</div>{story}<p style='display: none'>{noise}",
        f"<article><h2>Teaser</h2>{noise}</article><article>{story}</article><div>{noise}</div>",
        f"<h1>{title}</h1><div itemprop=articleBody>{make_html_paragraphs(body)}</div><div>{noise}</div>",
        f"<div><div class=b>{noise}</div><div class=c>{story}</div><div class=d>{noise * 3}",
        f"<div id=part1><h1>{title}</h1>{body[0]}</div><div>{noise}</div><div id=part2>{body[1]}",
        f"<table><tr><td width=9>{noise}<td><section><h1>{title}</h1>{body[0]}</section>{body[1]}",
        f"<article>{story}<article>{noise}</article></article>",
    ]
    hosts = {f"host{index}.example": [page] for index, page in enumerate(layouts)}
    assert extract_texts(spark, hosts) == {
        host: ["\n".join(article(1))] for host in hosts
    }


def test_edge_cases(spark):
    many_lines = [f"line {i}" for i in range(30_000)]
    cases = [
        (None, "http://a.example/", "<p>no id</p>", "no id"),
        (1, None, "<p>no address</p>", "no address"),
        (2, "http://a.example/", None, ""),
        (3, "", "", ""),
        (4, "not an address", "bare 😀 text", "bare 😀 text"),
        *[(5, "http://b.example/", "<nav>menu</nav><p>copied</p>", "copied")] * 6,
        (
            6,
            "http://c.example/",
            make_html_paragraphs(many_lines),
            "\n".join(many_lines),
        ),
        (
            7,
            "http://d.example/",
            "<div><b>" * 50_000 + "deep" + "<a x='" * 50_000,
            "deep",
        ),
        (8, "http://e.example/", "<nav>only</nav><footer>furniture</footer>", ""),
    ]
    df = with_clashing_columns(table(spark, PAGE_SCHEMA, (case[:3] for case in cases)))
    df = df.withColumns(
        {name: F.lit("own") for name in ("text", "host", "page", "spans")}
    )
    actual = extract_main_text(df).orderBy("page_id").collect()
    assert [row[:3] for row in actual] == [(*case[:2], case[3]) for case in cases]


def test_extract_host(spark):
    urls = [
        "HTTPS://User@WWW.A.example:80/x",
        "//www.a.example?q=/",
        "www.a.example#@top",
        None,
    ]
    actual = (
        table(spark, "url string", zip(urls))
        .select(extract_host(F.col("url")))
        .collect()
    )
    assert [host for (host,) in actual] == ["www.a.example"] * 3 + [""]


def test_empty_input(spark):
    assert extract_main_text(table(spark, PAGE_SCHEMA, [])).collect() == []


def test_query_extracts_article_from_every_page(spark, small_data):
    expected = {}
    for row in spark.read.parquet(f"{small_data}/pages.parquet").collect():
        parts = re.split(
            "<[^>]*>", row.html.split("<article>")[1].split("</article>")[0]
        )
        blocks = (" ".join(html.unescape(part).split()) for part in parts)
        expected[row.page_id] = "\n".join(filter(None, blocks))
    actual = queries.page_texts(spark, small_data).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
    assert all(row.repeated_blocks + row.marked_blocks > 2 for row in actual)
    assert any(row.marked_blocks == 0 for row in actual)
