"""Labelled pages that the main-text model learns from.

The pages are made up. Each layout marks its main content with ``data-main`` and
parts of it that are not content with ``data-side``; filler of varying length takes the place of the words in braces.
"""

from __future__ import annotations

import random
import re

MAIN_MARK, SIDE_MARK = "data-main", "data-side"

LAYOUTS = (
    """<html><head><title>{few}</title></head><body><nav><ul><li><a href="/">{few}</a></li><li><a href="/b">{few}</a></li>
    <li><a href="/c">{few}</a></li></ul></nav><div class="ad">{some}</div><article data-main><h1>{few}</h1><p><b>{some}<br>
    <p>{many}</p><p>{many}</p></article><footer>&copy; {few} {some}</footer></body></html>""",
    """<body><header><h1>{few}</h1><nav><a href="/">{few}</a> <a href="/x">{few}</a></nav></header><main data-main>
    <article><h2>{few}</h2><p>{many}</p><ul><li>{some}</li><li>{some}</li></ul><p>{some}</p></article></main>
    <aside><h3>{few}</h3><ul><li><a href="/r">{some}</a></li><li><a href="/s">{some}</a></li></ul></aside>
    <footer><p>{some}</p></footer></body>""",
    """<body><div id="header"><div class="logo">{few}</div><ul class="menu"><li><a href="/">{few}</a></li><li>
    <a href="/x">{few}</a></li></ul></div><div id="content" data-main><h1>{few}</h1><p>{many}</p><p>{many}</p>
    <blockquote>{some}</blockquote></div><div id="sidebar"><h3>{few}</h3><p>{some}</p></div>
    <div id="footer">{some}</div></body>""",
    """<body><div class="cookie-notice"><p>{many}</p><button>{few}</button></div><article data-main><h1>{few}</h1>
    <p>{some}</p><p>{few}</p></article><section class="comments"><h2>{few}</h2><div class="comment"><p>{many}</p></div>
    <div class="comment"><p>{some}</p></div><form><textarea>{few}</textarea><button>{few}</button></form></section></body>""",
    """<body><nav><a href="/">{few}</a></nav><div class="post"><div class="post-body entry-content" data-main><h1>{few}</h1>
    <p>{many}</p><table><tr><td>{few}</td><td>{few}</td></tr></table><p>{some}</p></div><div class="share social">
    <a href="/f">{few}</a></div></div><div class="related"><h3>{few}</h3><p>{some}</p><a href="/q">{some}</a></div></body>""",
    """<body><form class="search"><label>{few}</label><input name="q"><button>{few}</button></form><main data-main>
    <h1>{few}</h1><p>{some}</p><pre>{some}</pre></main><div class="newsletter"><p>{some}</p><form><p>{some}</p></form></div>
    <footer><ul><li><a href="/i">{few}</a></li></ul><p>{many}</p></footer></body>""",
    """<body><div class="banner advertisement"><p>{many}</p></div><section><article data-main><header><h1>{few}</h1>
    <p>{few}</p></header><p>{many}</p><h2>{few}</h2><p>{many}</p></article></section>
    <aside class="widget"><p>{many}</p></aside><div role="alert" class="notice">{some}</div></body>""",
    """<body><article data-main><h1>{few}</h1><p>{few}</p></article><footer>{some}</footer></body>""",
    """<body><nav><ul><li><a href="/a">{few}</a><li><a href="/b">{few}</a></ul></nav><article data-main><div><h1>{few}</h1>
    <p>{many}</div><aside class="promo" data-side><p>{some}</p></aside><div><p>{many}</p></div>
    <div class="comments" data-side><p>{many}</p><p>{some}</p></div><form data-side><p>{some}</p></form>
    <footer data-side>{few}</footer></article></body>""",
    """<body><div class="topbar">{some}</div><div class="wrap"><div class="ads">{many}</div><div class="story" data-main>
    <p>{many}</p><p>{some}</p><p>{many}</p></div></div><div class="legal copyright"><p>{many}</p></div></body>""",
    """<body><article data-main><h1>{few}</h1><p>{many}</p><ol><li>{many}</li><li>{some}</li></ol></article>
    <section id="comments"><article class="comment"><p>{many}</p></article><article class="comment"><p>{some}</p></article>
    </section><dialog><p>{some}</p></dialog></body>""",
)

_WORDS = "river stone and the market of early light with a long road to every harbour in quiet evening".split()
_LENGTHS = {"few": (1, 6), "some": (4, 25), "many": (20, 160)}


def labelled_pages(copies: int = 8, seed: int = 1) -> list[str]:
    """``copies`` fillings of every layout."""
    rng = random.Random(seed)

    def fill(match):
        words = [rng.choice(_WORDS) + rng.choice(["", "", "", "", "", ",", "."])
                 for _ in range(rng.randint(*_LENGTHS[match[1]]))]
        return " ".join(words).capitalize() + rng.choice([".", ""])

    return [re.sub(r"\{(few|some|many)\}", fill, layout) for layout in LAYOUTS for _ in range(copies)]
