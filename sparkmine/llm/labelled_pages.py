"""Labelled web pages to learn main-text extraction from.

The pages are made up. Each is put together from a frame, some article parts and some parts that surround articles, with
texts of random length, so that what is learnt is the markup and not the wording. ``data-main`` marks where an element
and what is in it is main text (1) or not (0).
"""

from __future__ import annotations

import random
import re

#: Where articles stand in a page; {0} is the article, {1} to {3} are surrounding parts.
FRAMES = (
    "<body>{1}{2}<article data-main=1>{0}</article>{3}</body>",
    "<body>{1}<main data-main=1>{0}</main>{2}{3}</body>",
    "<body>{1}<main><article data-main=1>{0}</article>{2}</main>{3}</body>",
    '<body>{1}<div id="content" data-main=1>{0}</div>{2}{3}</body>',
    '<body><div class="wrapper">{1}<div class="post-content" data-main=1>{0}</div>{2}</div>{3}</body>',
    '<body>{1}<div class="container"><section class="story" data-main=1>{0}</section>{2}</div>{3}</body>',
    '<body>{1}<div class="row"><div class="col entry-text" data-main=1>{0}</div><div class="col">{2}</div></div>{3}</body>',
    '<body>{1}<table><tr><td>{2}</td><td class="article-body" data-main=1>{0}</td></tr></table>{3}</body>',
    "<body><div>{1}</div><div data-main=1>{0}</div><div>{2}</div>{3}</body>",
    "<body data-main=1>{0}</body>",
    "<article data-main=1>{0}</article>",
    "{1}<article data-main=1>{0}</article>{3}",
    "{1}<div data-main=1>{0}</div>{3}",
    "<body>{1}{2}<article data-main=1>{0}{3}</article></body>",
)
ARTICLE_PARTS = (
    "<h1>{s}</h1><p>{t}</p>", "<header data-main=0><p>{s}</p></header><p>{t}</p>", "<h2>{s}</h2><p>{t}</p><p>{s}</p>",
    "<p>{t}</p><p>{t}</p>", "<p>{s}</p>", "<p>{t}</p><ul><li>{s}</li><li>{s}</li></ul>", "<blockquote><p>{t}</p></blockquote>",
    "<ol><li>{t}</li></ol>", "<pre>{t}</pre>", "<table><tr><th>{s}</th><td>{s}</td></tr></table>",
    "<figure><figcaption>{s}</figcaption></figure>", "<div>{t}</div>", "<section><h3>{s}</h3><p>{t}</p></section>",
    "<p>{t} <a>{s}</a> {t}</p>", "<div><p>{t}</p></div>", "<h1>{s}</h1>", "<dl><dt>{s}</dt><dd>{t}</dd></dl>",
)
SURROUNDING_PARTS = (
    "<nav><ul><li><a>{s}</a></li><li><a>{s}</a></li></ul></nav>", "<header><a>{s}</a><p>{s}</p></header>",
    "<footer>{s}</footer>", "<footer><p>{t}</p></footer>", '<div class="ad">{s}</div>', '<div class="advert"><p>{t}</p></div>',
    '<div class="sponsored">{t}</div>', "<aside><h3>{s}</h3><p>{t}</p></aside>", '<div class="sidebar"><p>{t}</p></div>',
    '<div id="sidebar"><ul><li><a>{s}</a></li></ul></div>', '<div class="cookie-notice"><p>{t}</p></div>',
    '<div class="notice">{t}</div>', '<div role="alert">{s}</div>', '<div class="newsletter"><p>{t}</p></div>',
    "<form><label>{s}</label><button>{s}</button><p>{t}</p></form>", '<form class="search"><input></form>',
    '<section class="comments"><h2>{s}</h2><div class="comment"><p>{t}</p></div><div class="comment"><p>{t}</p></div></section>',
    '<div id="comments"><ol><li><p>{t}</p><p>{t}</p></li></ol></div>', '<div class="menu"><a>{s}</a><a>{s}</a></div>',
    '<div class="related"><h3>{s}</h3><a>{s}</a></div>', '<div class="share"><a>{s}</a></div>',
    '<div class="footer"><p>{t}</p></div>', '<div class="header"><h1>{s}</h1></div>', '<ul class="breadcrumb"><li><a>{s}</a></li></ul>',
    '<article class="comment"><p>{t}</p></article>', '<div class="promo banner">{t}</div>', "<ul><li><a>{s}</a></li><li><a>{s}</a></li></ul>",
)


def labelled_pages(count: int = 800, seed: int = 1) -> list[str]:
    """``count`` labelled pages; equal seeds give equal pages."""
    rng = random.Random(seed)

    def fill(part: str) -> str:
        part = re.sub("{s}", lambda _: "word " * rng.randint(1, 6), part)
        return re.sub("{t}", lambda _: "word " * rng.choice((1, 5, 20, 60, 150)), part)

    def surrounding() -> str:
        """Some parts that are never main text, wherever they stand."""
        parts = rng.choices(SURROUNDING_PARTS, k=rng.randint(0, 3))
        return "".join(re.sub(r"^<(\w+)", r"<\1 data-main=0", fill(part)) for part in parts)

    pages = []
    for _ in range(count):
        article = "".join(map(fill, rng.choices(ARTICLE_PARTS, k=rng.randint(1, 6))))
        page = rng.choice(FRAMES).format(article, surrounding(), surrounding(), surrounding())
        pages.append(rng.choice(("<html>{}</html>", "{}")).format(page))
    return pages
