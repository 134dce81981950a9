import html
import random
import re
from itertools import product

import pytest

from curbside.llm import html_extraction, queries
from curbside.llm.html_extraction import (
    extract_main_text,
    main_text,
    train_block_classifier,
)
from curbside.llm.min_cut import label_by_min_cut
from curbside.llm.tables import read_web_pages
from tests.llm.support import (
    collect_by_id,
    prose,
    read_sample_table,
    add_conflicting_columns,
)

FIRST, SECOND, OTHER = (" ".join(prose(seed, 48).split()) for seed in range(3))
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module", params=["prior", "trained"])
def weights(request, spark, data_root):
    if request.param == "prior":
        return tuple(html_extraction.PRIOR_WEIGHTS.values())
    return train_block_classifier(read_web_pages(spark, str(data_root / "sf0.01")))


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        gains = [rng.randint(-9, 9) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(gains)), 2), rng.randint(0, 7))
            for _ in range(rng.randint(0, 12))
        ]

        def score_labels(labels):
            cut_cost = sum(weight for a, b, weight in edges if labels[a] != labels[b])
            return sum(
                gain for gain, label in zip(gains, labels) if label
            ) - cut_cost, -sum(labels)

        assert tuple(label_by_min_cut(gains, edges)) == max(
            product([False, True], repeat=len(gains)), key=score_labels
        )


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    extracted = collect_by_id(
        queries.page_texts(spark, str(data_root / "sf0.1")), "page_id"
    )
    for page in read_sample_table(data_root, "pages", "sf0.1"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected_text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert list(extracted[page["page_id"]].values())[1:] == [
            page["url"],
            expected_text,
            len(expected_text),
        ]


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><header><h1>Title</h1><p>By me</p></header>
        <p>{FIRST}<aside><p>{OTHER}</aside><div class="ad-slot">{OTHER}</div><p>Yes.<p>{SECOND}
        <form><label>Your mail</label><input value="a>b"></form><footer>Filed under news</footer>
        <section><article><p>{OTHER}</article></section></article>
        <section id="comments"><h2>Replies</h2><article><p>{OTHER}</article></section></main><p>{OTHER}""",
        f"""<body class="sidebar-left"><div class="wrap has-sidebar"><div id="cookieNotice"><p>{OTHER}</p></div>
        <div class="post"><h2>Title</h2><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div></div>
        <div class="comments"><div class="comment-content"><p>{OTHER}</p></div></div></div>""",
        f"""<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p></div>
        <div><div>Most read</div>{NAV_LINKS_HTML}</div><div>&copy; 2024 Someone. All rights reserved.</div>""",
        f"""<form><table><tr><td>{NAV_LINKS_HTML}<td><article><H1>Title</H1>{FIRST}<br>Yes.<br/>{SECOND}</article></table>""",
        f"""<div class="menu-closed"><div class="content-sidebar-wrap"><div class="sidebar">{OTHER}</div>
        <article class="post comments-open"><h1>Title</h1><p>{FIRST}<div class="ad">Buy it.</div><p>Yes.<p>{SECOND}""",
    ],
    ids=[
        "landmarks",
        "class names",
        "bare markup",
        "table in a form",
        "wrappers named as furniture",
    ],
)
def test_extracts_main_text_across_layouts(page, weights):
    assert main_text(page, weights) == f"Title\n{FIRST}\nYes.\n{SECOND}"


def test_removes_boilerplate_regardless_of_length(weights):
    boilerplate = f'<div id="header"><h1>Site</h1><p>All the news.</div><div id="comments"><p>{FIRST}<p>{OTHER}</div>'
    assert main_text(boilerplate, weights) == ""
    assert (
        main_text(f"<article><h1>Title</h1><p>Yes.</article>{boilerplate}", weights)
        == "Title\nYes."
    )


def test_handles_html_entities_whitespace_and_hidden_content(weights):
    page = """<title>No</title><article><p>a &lt;b&gt;\n\t&amp;amp; c&nbsp;&#233;&#x41; 1 < 2 un<b>bro</b>ken
        <script>if (a<b) write("</p>no")</script><style>p {}</style><!-- <p>no</p> --><span hidden>no</span>
        <button>no</button><span style="display: none">no</span> <a href="x">end</a>.<ul><li>one<li>two</ul><p>cut <a"""
    assert (
        main_text(page, weights)
        == "a <b> &amp; c éA 1 < 2 unbroken end.\none\ntwo\ncut"
    )


def test_classifies_ambiguous_block_by_its_neighbours(monkeypatch):
    page = f"<div><p>{FIRST}</p><div>12 cm</div><p>{SECOND}</p></div><div>{NAV_LINKS_HTML}<div>12 cm</div>{NAV_LINKS_HTML}</div>"
    assert main_text(page) == f"{FIRST}\n12 cm\n{SECOND}"
    monkeypatch.setattr(html_extraction, "NEIGHBOUR_TIE", 0)
    assert main_text(page) == f"{FIRST}\n{SECOND}"


def test_handles_edge_case_pages(spark):
    # Synthetic, intentionally malformed markup.
    malformed_pages = [
        None,
        "",
        "<",
        "<!--",
        '<a b="' * 20_000,
        "<div>" * 50_000,
        "</p>" * 50_000,
        "<nav>&#" + "9" * 5000,
    ]
    long_page = "<article>" + "".join(f"<p>Line {i}." for i in range(20_000))
    rows = [(page_id, None, page) for page_id, page in enumerate(malformed_pages)] + [
        (None, "u", long_page)
    ] * 2
    extracted = extract_main_text(
        add_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    ).collect()
    expected_text = "\n".join(f"Line {i}." for i in range(20_000))
    expected = [(page_id, None, "", 0) for page_id in range(len(malformed_pages))] + [
        (None, "u", expected_text, len(expected_text))
    ] * 2
    assert sorted(map(tuple, extracted), key=repr) == sorted(expected, key=repr)
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
