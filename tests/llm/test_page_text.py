from __future__ import annotations

import itertools

import numpy as np

from sparkmine.llm.labelled_pages import labelled_pages
from sparkmine.llm.page_text import FEATURES, Forest, extract_main_text, fit_page_model, main_texts, read_page

# Made-up pages.
PAGES = {
    """<html><head><title>no</title><style>p{}</style></head><body><div class="cookie-notice"><p>We use cookies on this site.</p></div>
    <header><a href="/">Home</a></header><main><h1>Rivers &amp; lakes</h1><p>Water   runs\n downhill<br>always.<p>A second <b>bold</b>
    paragraph.<script>var p = "</p>";</script></main><aside><p>Read this other story as well.</p></aside>
    <section id="comments"><div class="comment"><p>I liked this article a lot, thank you for writing it.</p></div></section>
    <footer>&copy; someone</footer>""": "Rivers & lakes\nWater runs downhill always.\nA second bold paragraph.",
    """<body><ul class="menu"><li><a>One</a><li><a>Two</a></ul><div id="content"><h2>Title</h2><p>Short.</p><ul><li>first<li>second</ul>
    <form><label>Name</label><input name=a><button>Send</button></form></div><div class="sidebar"><p>Other things</p></div></body>""":
        "Title\nShort.\nfirst\nsecond",
    "<article><p>1 < 2 &lt;b&gt; &#233;&nbsp;x</p></article>": "1 < 2 <b> é x",
}


def test_main_text_of_pages():
    weights, ties = fit_page_model()
    assert main_texts(list(PAGES), weights, ties) == list(PAGES.values())


def test_pages_without_telling_markup_keep_their_text():
    weights, ties = fit_page_model()
    words = "word " * 40
    pages = [f"<html><body><p>{words}</p></body></html>", words, "<p>short text</p><p>and more</p>", "<nav><a>Home</a></nav>", "<footer>a b</footer>"]
    assert main_texts(pages, weights, ties) == [words.strip(), words.strip(), "short text\nand more", "", ""]


def test_unseen_labelled_pages():
    weights, ties = fit_page_model()
    pages = labelled_pages(600, seed=5)
    right = ["\n".join(text for node, text in page.blocks if page.labels[node]) for page in map(read_page, pages)]
    assert sum(a == b for a, b in zip(main_texts(pages, weights, ties), right)) >= 0.97 * len(pages)


def test_chance_of_no_main_text_equals_summing_over_all_labellings():
    rng = np.random.default_rng(3)
    page = read_page("<div><p>a</p><ul><li>b<li>c</ul></div>d")
    weights, ties = rng.normal(size=FEATURES), rng.normal(size=(2, 2))
    with_text = [node for node, _ in page.blocks]
    sums = [0.0, 0.0]
    for states in itertools.product((0, 1), repeat=len(page.parents)):
        score = sum(weights[f] for found, state in zip(page.features, states) if state for f in found)
        weight = np.exp(score + sum(ties[states[p], states[i]] for i, p in enumerate(page.parents) if p >= 0))
        sums[any(states[node] for node in with_text)] += weight
    got = Forest([page]).chance_of_none(weights, ties, np.array(with_text))
    assert np.allclose(got, sums[0] / sum(sums))


def test_messages_equal_summing_over_all_labellings():
    rng = np.random.default_rng(2)
    pages = [read_page("<div><p>a</p><ul><li>b<li>c</ul></div><nav>d</nav>"), read_page("<p>x"), read_page("")]
    weights, ties = rng.normal(size=FEATURES), rng.normal(size=(2, 2))
    forest = Forest(pages)
    got, pairs = forest.marginals(weights, ties)
    expected, all_pairs = [], np.zeros((2, 2))
    for page in pages:
        unary = [sum(weights[f] for f in found) for found in page.features]
        total, sums = 0.0, np.zeros(len(unary))
        page_pairs = np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=len(unary)):
            links = [(states[p], states[i]) for i, p in enumerate(page.parents) if p >= 0]
            weight = np.exp(sum(u for u, s in zip(unary, states) if s) + sum(ties[a, b] for a, b in links))
            total += weight
            sums += weight * np.array(states)
            for link in links:
                page_pairs[link] += weight
        expected += (sums / total).tolist()
        all_pairs += page_pairs / total
    assert np.allclose(got, expected) and np.allclose(pairs, all_pairs)


def test_odd_rows(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 10
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<article><p>a"), (3, "u", "<p" * 50_000), (4, "u", deep), (4, "u", deep), (5, "u", "</p></div>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, text string")
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows)
    texts = {r["page_id"]: (r["text"], r["n_chars"]) for r in found}
    assert texts[1] == texts[2] == texts[5] == ("", 0) and texts[None] == ("a", 1)
    assert extract_main_text(pages.where("false")).count() == 0
