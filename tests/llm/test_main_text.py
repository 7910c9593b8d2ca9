"""Test wrapper inference and main-text extraction on synthetic sites."""

import html
import json
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwise.llm import jobs
from cartwise.llm.main_text import infer_wrappers, with_main_text
from cartwise.llm.wrappers import Pattern, generalise, match, parse
from cartwise.sources.tables import read_table
from tests.llm.texts import generate_words

PAGES_SCHEMA = "page_id long, url string, html string"


def words(seed, count=12):
    return " ".join(generate_words(seed, count))


def make_paragraphs(number):
    return [words(f"{number}.{i}") for i in range(1 + number % 3)]


def semantic_site(number):
    body = "<div class='ad-slot'>Buy now</div>".join(
        f"<p>{text}" for text in make_paragraphs(number)
    )
    return f"""<title>Tab</title><body><header><h1>Site</h1><nav><a href=/>Home</a></nav></header>
        <div id=cookieNotice>We use cookies {number}</div>
        <main><article><header><h1>Title {number}</h1></header>
        {body}<form><label>Mail</label></form><footer>Tags</footer></article>
        <section class=comments><article><p>{words(-number, 300)}</p></article></section></main>
        <aside>{words(number, 90)}</aside>"""


def unnamed_site(number):
    body = "".join(f"<p>{text}</p>" for text in make_paragraphs(number))
    return f"""<form><div><a href=/a>{words(number, 3)}</a> <a href=/b>News</a></div>
        <div>{words("terms", 200)}</div>
        <div class=c7><h1>Title {number}</h1>{body}<div class=x>Please tell your friends about us.</div>
        <ul><li><a href=/1>{words(-number, 5)}</a><li><a href=/2>More</a></ul></div>
        <div>{words(number + 50, 4)}</div></form>"""


def table_site(number):
    body = "<br><br>".join(make_paragraphs(number))
    return f"""<TABLE><TR><TD><A HREF="/">Home</A><TD class=body><H1>Title {number}</H1>{body}</TABLE>
        <DIV>Copyright</DIV>"""


def collect_main_texts(spark, rows, wrappers_df=None):
    pages_df = (
        spark.createDataFrame(rows, PAGES_SCHEMA)
        .coalesce(2)
        .selectExpr("*", "1 known", "2 host", "3 text")
    )
    results = with_main_text(pages_df, wrappers_df).orderBy("page_id").collect()
    assert all((row.known, row.host) == (1, 2) for row in results)
    return [row.text for row in results]


def test_mismatches_become_slots_optional_parts_and_repeated_groups():
    pages = [
        "<h1>A</h1><dl><dt>x<dd>1</dl>",
        "<h1>B</h1><p class=lead>only here</p><dl><dt>x<dd>1<dt>y<dd>2</dl>",
        "<h1>C</h1><dl><dt>x<dd>1</dl><ul><li>1<li>2<li>3</ul>",
    ]
    expected = "<#page <h1 #text> <p.lead #text>? <dl (<dt #text>? <dd #text>?)+> <ul (<li #text>)+>?>"
    assert str(reduce(generalise, map(parse, pages))) == expected


HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<p>",
    "</p>",
    "<li>",
    "<ul>",
    "<td>",
    "<b>",
    "<a href=x>",
    "</a>",
    "<br>",
    "<nav>",
    " w ",
]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_wrapper_slots_cover_every_word_of_source_pages(pages):
    wrapper = reduce(generalise, map(parse, pages))
    for slot in wrapper.slots():
        slot.usage = "known"
    for source in pages:
        match(wrapper, page := parse(source))
        matched_texts = [
            text
            for slot in page.slots()
            if slot.usage == "known"
            for _, text, _ in slot.blocks
        ]
        assert "".join(matched_texts).count("w") == source.count("w")


@pytest.mark.parametrize("one_host", [False, True])
def test_removes_boilerplate_with_or_without_semantic_markup(
    spark, nothing_is_small, one_host
):
    sites = [
        site for site in (semantic_site, unnamed_site, table_site) for _ in range(6)
    ]
    rows = [
        (n, f"https://{one_host or site.__name__}.test/{n}", site(n))
        for n, site in enumerate(sites)
    ]
    assert collect_main_texts(spark, rows) == [
        " ".join([f"Title {n}", *make_paragraphs(n)]) for n in range(len(sites))
    ]


def test_removes_long_boilerplate_only_when_host_has_wrapper(spark):
    crawl_df = spark.createDataFrame(
        [(n, "http://a.test/", unnamed_site(n)) for n in range(5)], PAGES_SCHEMA
    )
    rows = [
        (1, "https://user@A.test:80/new", unnamed_site(9)),
        (2, "http://b.test/", unnamed_site(9)),
    ]
    known_host_text, unknown_host_text = collect_main_texts(
        spark, rows, infer_wrappers(crawl_df)
    )
    assert known_host_text == f"Title 9 {make_paragraphs(9)[0]}"
    assert words("terms", 200) in unknown_host_text


def test_wrappers_count_all_pages_regardless_of_partitioning(spark):
    crawl_df = spark.createDataFrame(
        [(n, "http://a.test/", semantic_site(n)) for n in range(30)], PAGES_SCHEMA
    )
    (first,), (second,) = (
        infer_wrappers(pages_df, shares=2).collect()
        for pages_df in (crawl_df, crawl_df.repartition(3))
    )
    assert first == second and first.pages == 30
    assert Pattern.from_lists(json.loads(first.wrapper)).slots()[0].usage[:2] == (
        30,
        30 * len("Site"),
    )


def test_page_specific_ids_do_not_inflate_wrapper_or_exclude_pages(spark):
    def make_slug_page(number):
        return "".join(
            f"<h2 id={slug}>{slug}</h2>"
            for slug in generate_words(f"slugs {number}", 30)
        )

    rows = [
        (n, "http://a.test/", unnamed_site(n) if n < 4 else make_slug_page(n))
        for n in range(154)
    ]
    wrappers_df = infer_wrappers(spark.createDataFrame(rows, PAGES_SCHEMA))
    (host,) = wrappers_df.collect()
    assert host.pages == len(rows)
    assert len(list(Pattern.from_lists(json.loads(host.wrapper)).walk())) < 200
    expected = [" ".join([f"Title {n}", *make_paragraphs(n)]) for n in range(4)] + [
        words("slugs 4", 30)
    ]
    assert collect_main_texts(spark, rows[:5], wrappers_df) == expected


def test_detects_boilerplate_and_articles_at_any_nesting_depth(spark):
    body = "<p>first</p><nav>menu</nav><div class=comments><article>reply</article></div><p>last<footer>end"
    pages = ["<div>" * depth + semantic_site(1) for depth in (58, 70, 5_000)]
    pages += [tag * 5_000 + body for tag in ("<div>", "<article>")] + [
        "<p>only</p>" + "<nav>menu" * 5_000
    ]
    expected = (
        [" ".join(["Title 1", *make_paragraphs(1)])] * 3 + ["first last"] * 2 + ["only"]
    )
    assert (
        collect_main_texts(
            spark, [(n, f"//host{n}.test", page) for n, page in enumerate(pages)]
        )
        == expected
    )


def test_extracts_main_text_from_edge_case_pages(spark):
    long_text = words("long", 80_000)
    cases = {
        None: "",
        "": "",
        "<script>let end = '</p>'</script><style>p {}</style><!-- <p>no</p> --><nav>menu</nav>": "",
        "bare 1 < 2 &amp;amp; &#233;&nbsp;&copy x": "bare 1 < 2 &amp; é © x",
        "<p title='a > b'>un<b>bro</b><!-- -->ken\n\t text": "unbroken text",
        "<p hidden>no<p>next<br>line": "next line",
        "<div>" * 5_000 + "deep" + "</i>" * 5_000: "deep",
        "<p>cut off<a href='never closed": "cut off",
        f"<article><p>{long_text}": long_text,
        "<article>" + "<div><p>a</div><div>b</div>" * 10_000: " ".join("ab" * 10_000),
    }
    rows = [
        (n, [None, "no host", f"//host{n}.test"][n % 3], page)
        for n, page in enumerate(cases)
    ]
    duplicates = [(99, "http://copies.test", semantic_site(0))] * 4
    assert collect_main_texts(spark, rows + duplicates) == [
        *cases.values(),
        *[f"Title 0 {make_paragraphs(0)[0]}"] * 4,
    ]
    assert collect_main_texts(spark, []) == []


def test_extracted_text_matches_article_element_for_each_crawled_page(
    spark, corpus_dir
):
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in jobs.extract_main_text(spark, corpus_dir).collect()
    }
    for page in read_table(spark, corpus_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual.pop(page.page_id) == (text, len(text))
    assert not actual
