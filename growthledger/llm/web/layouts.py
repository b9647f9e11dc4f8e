"""Generate labelled synthetic training pages from common website layouts.

Crawled pages are unlabelled, so the extractor trains on generated pages with known main text.
Layouts use semantic tags and ``div`` elements with or without descriptive classes, and articles
range from a few words to many paragraphs. The text is filler, since no feature uses its meaning.
"""

import random
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from growthledger.llm.web.features import MARKERS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Generic class names give no hint of an element's role; wrapper class names give misleading ones.
_GENERIC_CLASS_NAMES = (
    "box col container grid inner item page row section wrap wrapper x1 c42".split()
)
_WRAPPER_CLASS_NAMES = (
    "has-sidebar with-ads content-sidebar-wrap nav-open below-header".split()
)


def generate_labelled_pages(
    spark: SparkSession, n_pages: int, seed: int = 0
) -> DataFrame:
    """Generate a deterministic DataFrame of synthetic ``html`` pages and their ``main_text``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _SyntheticPage(random.Random(f"{seed}/{page_id}")).compose()
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)], ["html", "main_text"]
            )

    return spark.range(n_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _SyntheticPage:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._serial = count()
        self._main: list[str] = []
        style = rng.choices(["semantic", "mixed", "named", "bare"], [4, 3, 3, 2])[0]
        self._semantic = {"semantic": 1.0, "mixed": 0.5}.get(style, 0.0)
        self._named = style != "bare"
        # Probability that boilerplate outside the article has no descriptive class name.
        self._disguised = rng.choice([0, 0, 0, 0.4, 1]) if self._named else 1
        self._inside = False

    def compose(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        self._inside = True
        main_column = self._article() if self._disguised or self._maybe(0.9) else ""
        self._inside = False
        main_column = self._some(menu=0.15, advert=0.15, notice=0.05) + main_column
        main_column += self._some(
            extras=0.15, advert=0.15, sidebar=0.2, comments=0.5, form=0.15
        )
        columns = [self._wrap(main_column), self._some(sidebar=0.5, advert=0.1)]
        self._chance.shuffle(columns)
        body = self._some(notice=0.3, header=0.6, menu=0.7, advert=0.4, form=0.1)
        body += self._wrap("".join(columns))
        body += self._some(advert=0.15, form=0.1, menu=0.1) + self._some(
            footer=0.85, notice=0.2
        )
        if self._maybe(0.04):
            body = f'<form id="page"><input type="hidden">{body}</form>'
        return f"<html><body>{self._wrap(body)}</body></html>", " ".join(self._main)

    def _article(self) -> str:
        tag = (
            self._chance.choice(["article"] * 4 + ["main"])
            if self._is_semantic()
            else "div"
        )
        class_name = self._name(
            "content" if self._maybe(0.75 if tag == "div" else 0.3) else ""
        )
        # Without markup hints, the article must be identifiable by its title or length.
        has_markup_hint = tag == "article" or not self._disguised
        heading_tag = "h1" if self._maybe(0.8) else "h2"
        title = self._tag(heading_tag, self._prose(1, 12)) if self._maybe(0.85) else ""
        if title and self._named and self._maybe(0.25):
            title += self._some(extras=0.5)
            header_div = self._tag("div", title, f"{self._word('content')}-header")
            title = self._tag("header", title) if self._is_semantic() else header_div
        block_counts = [1, 1, 2, 3, 4, 6, 9, 14][
            0 if has_markup_hint else 1 if "<h1" in title else 3 :
        ]
        parts = [self._paragraph()]
        for _ in range(self._chance.choice(block_counts) - 1):
            if self._named:
                parts.append(
                    self._some(advert=0.07, sidebar=0.04, form=0.02, notice=0.02)
                )
            parts.append(self._paragraph() if self._maybe(0.72) else self._inset())
        body = "".join(parts)
        if self._maybe(0.35):
            body = self._tag(
                "div", body, self._name("content" if self._maybe(0.7) else "")
            )
        if self._named:
            body += self._some(
                extras=0.2, comments=0.15, footer=0.1, menu=0.05, sidebar=0.08
            )
        if title.startswith(f"<{heading_tag}") and self._maybe(0.12):
            return title + self._tag(tag, body, class_name)
        return self._tag(tag, title + body, class_name)

    def _paragraph(self) -> str:
        min_words, max_words = self._chance.choice(
            [(1, 8), (8, 40), (20, 90), (20, 90), (60, 300)]
        )
        text = (
            self._prose(min_words, max_words)
            if self._named
            else self._prose(max(min_words, 6), max_words + 20)
        )
        if self._maybe(0.25):
            text += f" <a>{self._prose(1, 12)}</a> {self._prose(1, 20)}"
        variants = [f"<p>{text}</p>", f"<div>{text}</div>", f"{text}<br>"]
        return self._chance.choices(variants, [12, 1, 1])[0]

    def _inset(self) -> str:
        """Generate a non-paragraph article block, such as a list, table or figure."""
        kind = self._chance.randrange(7)
        items = range(self._chance.randint(1, 4))
        if kind < 2:
            return self._tag("h2", self._prose(1, 9)) + self._paragraph()
        if kind == 2:
            template = "<li><a>{}</a>" if self._named and self._maybe(0.2) else "<li>{}"
            return self._tag(
                "ul", "".join(template.format(self._prose(1, 18)) for _ in items)
            )
        if kind == 3:
            rows = (
                f"<tr><td>{self._prose(1, 5)}<td>{self._prose(1, 9)}" for _ in items
            )
            return self._tag("table", "".join(rows))
        if kind == 4:
            return self._tag("figure", self._tag("figcaption", self._prose(2, 15)))
        if kind == 5:
            return self._tag(
                self._chance.choice(["blockquote", "pre"]), self._prose(3, 60)
            )
        tag = self._chance.choice(["section", "div", "blockquote"])
        return self._tag(tag, "".join(self._paragraph() for _ in items), self._name(""))

    def _some(self, **probabilities: float) -> str:
        """Generate each kind of boilerplate with the given probability, in random order."""
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self._maybe(probability)
        ]
        self._chance.shuffle(kinds)
        return "".join(map(self._furniture, kinds))

    def _furniture(self, kind: str) -> str:
        marker_kind = kind if self._inside or not self._maybe(self._disguised) else ""
        if kind == "comments":
            inner_html = self._comments(marker_kind)
        elif kind == "menu":
            inner_html = self._links()
        elif kind == "form":
            inner_html = self._blurb() + "<input><button>Send</button>"
        else:
            heading_tag = self._chance.choice(
                ["h1", "div"] if marker_kind == "header" else ["h3", "div"]
            )
            is_link_heavy = kind in ("header", "footer", "sidebar", "extras")
            inner_html = self._tag(heading_tag, self._filler(1, 4)) * self._maybe(
                0.5 if is_link_heavy else 0.1
            )
            parts = [self._links() * self._maybe(0.7 if is_link_heavy else 0.1)]
            parts += [
                self._blurb() for _ in range(self._chance.randint(not parts[0], 2))
            ]
            self._chance.shuffle(parts)
            inner_html += "".join(parts)
            inner_html += f"&copy; {self._filler(2, 12)}" * (
                kind == "footer" and self._maybe(0.6)
            )
            inner_html += "<button>OK</button>" * (
                kind == "notice" and self._maybe(0.5)
            )
        if kind in _SEMANTIC_TAGS and self._is_semantic():
            return self._tag(
                _SEMANTIC_TAGS[kind], inner_html, self._name(kind) * self._maybe(0.3)
            )
        return self._tag(
            self._chance.choice(["div", "div", "section"]),
            inner_html,
            self._name(marker_kind),
        )

    def _comments(self, marker_kind: str) -> str:
        tag = self._chance.choice(
            ["div", "div", "li", "article" if marker_kind else "div"]
        )
        class_name = self._name(marker_kind if self._maybe(0.6) else "")
        has_author = self._maybe(0.6)
        has_wrapper = marker_kind and self._maybe(0.3)
        comments = [self._tag("h3", self._filler(1, 3)) * self._maybe(0.6)]
        for _ in range(self._chance.randint(1, 5)):
            text = self._tag(
                "p",
                self._filler(
                    3, self._chance.choice([20, 60, 150 if marker_kind else 60])
                ),
            )
            if has_wrapper:
                text = self._tag("div", text, self._name("content"))
            author = f"<div><a>{self._filler(1, 2)}</a></div>" * has_author
            comments.append(
                self._tag(tag, author + text, class_name)
                if has_author or class_name
                else text
            )
        return "".join(comments) + self._some(form=0.25)

    def _blurb(self) -> str:
        text = self._filler(
            1, self._chance.choice([8, 20, 90] if self._named else [8, 20])
        )
        text += f" <a>{self._filler(1, 4)}</a>" * self._maybe(0.3)
        return self._chance.choice(
            [f"<p>{text}</p>", f"<div>{text}</div>", f" {text} "]
        )

    def _links(self) -> str:
        max_words = self._chance.choice([1, 2, 9])
        links = [
            f"<a>{self._filler(1, max_words)}</a>"
            for _ in range(self._chance.randint(2, 6))
        ]
        if self._maybe(0.6):
            return self._tag("ul", "".join(f"<li>{link}</li>" for link in links))
        return self._chance.choice([" ", " | "]).join(links)

    def _wrap(self, inner_html: str) -> str:
        while self._maybe(0.4):
            if self._is_semantic() and "<main" not in inner_html and self._maybe(0.4):
                inner_html = self._tag("main", inner_html)
            elif self._named and self._maybe(0.08):
                inner_html = self._tag(
                    "div", inner_html, self._chance.choice(_WRAPPER_CLASS_NAMES)
                )
            elif not self._semantic and self._maybe(0.1):
                inner_html = f"<table><tr><td>{inner_html}</td></tr></table>"
            else:
                inner_html = self._tag(
                    "div", inner_html, self._name("content" if self._maybe(0.3) else "")
                )
        return inner_html

    def _name(self, kind: str) -> str:
        generic_name = self._chance.choice(_GENERIC_CLASS_NAMES)
        if not (kind and self._named):
            return generic_name * self._maybe(0.5)
        prefix = self._chance.choices(
            ["", f"{generic_name}-", f"{self._word('content')}-"], [7, 2, 1]
        )[0]
        return prefix + self._word(kind)

    def _word(self, kind: str) -> str:
        return self._chance.choice(MARKERS[kind].split())

    def _prose(self, min_words: int, max_words: int) -> str:
        self._main.append(self._filler(min_words, max_words))
        return self._main[-1]

    def _filler(self, min_words: int, max_words: int) -> str:
        """Generate filler text whose first word is unique within the page."""
        return f"w{next(self._serial)}" + " lorem" * (
            self._chance.randint(min_words, max_words) - 1
        )

    def _is_semantic(self) -> bool:
        return self._maybe(self._semantic)

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    @staticmethod
    def _tag(tag: str, inner_html: str, class_name: str = "") -> str:
        return (
            f'<{tag} class="{class_name}">{inner_html}</{tag}>'
            if class_name
            else f"<{tag}>{inner_html}</{tag}>"
        )
