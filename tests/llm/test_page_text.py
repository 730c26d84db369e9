"""Made-up pages whose main text is known."""

from __future__ import annotations

import time

import numpy as np
import pytest

from tallyframe.llm.page_text import UNTRAINED, best_region, extract, learn_weights, main_text

STORY = ("The old mill by the river was sold on Friday after a long dispute between the two families who had run it "
         "for most of a century, and the new owner plans to turn it into a small museum.")
LINKS = "<ul>" + "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(9)) + "</ul>"


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style></head><body>{body}</body></html>"


PAGES = {
    "marked": (page(f'<nav>{LINKS}</nav><div class="ad">Buy now</div><article><h1>Mill sold</h1><p>{STORY}<br><p>It &amp; more.'
                    f'<aside>Read also</aside><p>End.</p></article><footer>&copy; all rights</footer>'),
               f"Mill sold\n{STORY}\nIt & more.\nEnd."),
    "plain": (page(f'<div>{LINKS}</div><div id="x"><h1>Mill  sold</h1><p>{STORY}</p><p><b>{STORY}</b>\n</p></div><div>{LINKS}</div>'),
              f"Mill sold\n{STORY}\n{STORY}"),
    "comments": (page(f'<div class="cookie-notice">We use cookies on this site</div><main><p>{STORY}</p></main>'
                      f'<section id="comments"><p>{STORY} {STORY} I disagree.</p></section><form>Name <input></form>'), STORY),
    "script": (page(f'<script>var t="</p><p>no";</script><article><p>{STORY}</p><script>x()</script></article>'), STORY),
    "short": (page("<nav><a>Home</a> <a>News</a></nav><article><p>Of.</p></article><footer>Many more words than the article has</footer>"), "Of."),
    "teaser": (page(f'<nav>{LINKS}</nav><main><article class="card"><p>Read next week.</p></article><h1>Mill sold</h1><p>{STORY}</p>'
                    f'<p>{STORY}</p></main><footer>The end</footer>'), f"Mill sold\n{STORY}\n{STORY}"),
    "articles": (page(f'<header>Daily</header><article><p>{STORY}</p></article><article><h2>Next</h2><p>{STORY}</p></article>'),
                 f"{STORY}\nNext\n{STORY}"),
    "names": (page(f'<article><p>{STORY}</p><p class="market-share">A third of all mills.</p><div class="share-buttons">Send</div>'
                   f'<p id="comment-12">I disagree.</p><p>{STORY}</p></article>'), f"{STORY}\nA third of all mills.\n{STORY}"),
    "quotes": (page(f'<article><p title="a > b">{STORY}</p><p title=\'x>{STORY}</p></article>'), f"{STORY}\n{STORY}"),
    "wrapper": (page(f'<div class="has-sidebar"><article><p>{STORY}</p></article><div class="sidebar">Top ten</div></div>'), STORY),
}


def test_known_pages(spark):
    rows = [(i, name, html) for i, (name, (html, _)) in enumerate(PAGES.items())]
    rows += [(90, "null", None), (91, "empty", ""), (92, "no tags", "just  text &lt;"), (93, "unclosed", "<p class='x>a<b"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.url: r for r in extract(pages, learn_weights(pages)).collect()}
    for name, (_, text) in PAGES.items():
        assert got[name].text == text and got[name].n_chars == len(text)
    assert got["null"].text == got["empty"].text == got[None].text == "" and got["no tags"].text == "just text <"
    none = pages.limit(0)
    assert learn_weights(none) == UNTRAINED and extract(none, UNTRAINED).count() == 0


def test_region_has_the_largest_sum():
    pick = np.random.default_rng(1)
    for _ in range(300):
        scores = pick.integers(-4, 5, pick.integers(1, 12)).astype(float)
        start, end = best_region(scores)
        best = max([0.0] + [scores[i:j].sum() for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)])
        assert scores[start:end].sum() == best


def test_long_page():
    html = page("<article>" + f"<p>{STORY}</p>" * 3000 + "</article>")
    assert main_text(html, UNTRAINED).count("\n") == 2999


@pytest.mark.parametrize("part", ["<a ", "<", "<nav>", "<div class='", '<p "', "<!", "<!--", "<script ", "</p", "<div id=ad>", "&", "<svg>"])
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    start = time.perf_counter()
    main_text(page(f"<article><p>{STORY}</p></article>" + part * (1_000_000 // len(part))), UNTRAINED)
    assert time.perf_counter() - start < 20
