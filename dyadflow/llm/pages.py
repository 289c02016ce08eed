"""Extracts the main text of web pages.

The standard library's parser streams events into lines (blocks). Each has a
text-to-tag ratio, taken as a logarithm so that one long paragraph does not outweigh
short ones. The ratios are smoothed with a Gaussian, and lines above a share of their
mean form the content regions. Text in links counts against a line, and a place inside
the page's marked article counts for it. Parts that are never article text (menus,
footers, forms, adverts, notices, comments) are skipped while parsing. Elements whose end
tags may be left out end where browsers end them.

A null or empty page gives an empty text. Repeated rows get equal texts, other columns are
dropped, and an empty table gives an empty result."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dyadflow.session import ship_package

BLOCKS = frozenset("p div h1 h2 h3 h4 h5 h6 li ul ol dl dt dd table tr td th article section main blockquote pre hr figure figcaption body title".split())
SKIPPED = frozenset("script style nav header footer aside form noscript template button select textarea iframe svg title head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a start tag ends, and those beyond which it does not look for them.
ENDS = {tag: ({"p"}, {"table", "td", "th", "button"}) for tag in BLOCKS - {"td", "th", "tr", "body", "title", "br"} | {"nav", "header", "footer", "aside", "form"}}
ENDS |= {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "tr": ({"tr"}, {"table"}), "tbody": ({"thead", "tbody", "tr"}, {"table"}), "option": ({"option"}, {"select"})}
IN_HEAD = frozenset("html head title meta link base script style noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CHROME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo|banner|cookies?|consent|notice|comments?|sidebar|menu|nav\w*|breadcrumbs?|footer|header|related|share|social|newsletter|popup|modal)(?:$|[\s_-])", re.I)


class Lines(HTMLParser):
    """Collects (text, tags, inside an article, share of text in links) for each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines, self.text, self.tags, self.open, self.off, self.article = [], [], 0, [], 0, 0
        self.link, self.heading, self.linked = 0, 0, 0

    def flush(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.article > 0, self.linked / sum(len("".join(t.split())) for t in self.text)))
        self.text, self.tags, self.linked = [], 0, 0

    def end_open(self, tags, stop=frozenset()):
        """End the outermost open element of ``tags`` that lies within ``stop``, and all inside it."""
        at = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                at = i
            elif self.open[i][0] in stop:
                break
        if at is not None:
            self.flush()
            self.close_from(at)

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.end_open({"head"})
        if tag in ENDS:
            self.end_open(*ENDS[tag])
            self.end_open({"p"}, {"table", "td", "th", "button"})
        if tag in BLOCKS:
            self.flush()
        if tag == "br":
            self.handle_data(" ")
            return
        self.tags += 1
        if tag in VOID:
            return
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        off = tag in SKIPPED or (tag not in ("html", "body", "article", "main") and bool(CHROME.search(named)))
        link = tag == "a" and any(k == "href" for k, _ in attrs)
        self.open.append((tag, off, link))
        self.off += off
        self.link += link
        self.heading += tag in HEADINGS
        self.article += tag in ("article", "main")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.flush()
        self.tags += 1
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None:
            self.close_from(at)

    def close_from(self, at: int):
        while len(self.open) > at:
            t, off, link = self.open.pop()
            self.off -= off
            self.link -= link
            self.heading -= t in HEADINGS
            self.article -= t in ("article", "main")

    def handle_data(self, data):
        if not self.off:
            self.text.append(data)
            # A heading often links to its own page.
            if self.link and not self.heading:
                self.linked += len("".join(data.split()))


def main_text(html: str | None, sigma: float = 1.0, share: float = 0.6, article: float = 1.5) -> str:
    """The page's content lines, joined by newlines."""
    p = Lines()
    p.feed(html or "")
    p.close()
    p.flush()
    if not p.lines:
        return ""
    ratio = np.array([np.log1p(len(t) / max(1, n)) for t, n, *_ in p.lines])
    x = np.arange(-3, 4)
    kernel = np.exp(-x * x / (2 * sigma * sigma))
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), kernel / kernel.sum(), "valid")
    score = smooth * [(article if a else 1) * (1 - linked) for *_, a, linked in p.lines]
    return "\n".join(t for (t, *_), s in zip(p.lines, score) if s > 0 and s >= share * smooth.mean())


def _run(batches):
    for b in batches:
        texts = [main_text(h) for h in b.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                         ["page_id", "url", "text", "n_chars"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    ship_package(spark)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").selectExpr("cast(page_id as long) page_id", "url", "html")
    return pages.mapInArrow(_run, "page_id long, url string, text string, n_chars long")
