"""Parse HTML into a tree of block elements with inline text nodes as leaves."""

import re
from collections import Counter
from html.parser import HTMLParser

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that contain code, metadata or UI controls rather than readable text.
IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Very long numeric references can exceed Python's int conversion limit and are not valid code points.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
TEXT_NODE = "#text"


class Tree:
    """DOM nodes for one or more pages, stored as parallel lists in document order.

    Root nodes have parent -1. The subtree of node ``i`` spans the indices ``[i, ends[i])``.
    ``names`` holds an element's class, id and role; ``linked`` is a text node's link text length.
    """

    def __init__(self):
        self.tags: list[str] = []
        self.names: list[str] = []
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.texts: list[str] = []
        self.linked: list[int] = []
        self.controls: list[int] = []

    def add(
        self,
        parent: int,
        tag: str,
        names: str = "",
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a node and return its index."""
        self.tags.append(tag)
        self.names.append(names)
        self.parents.append(parent)
        self.texts.append(text)
        self.linked.append(link_chars)
        self.controls.append(0)
        self.ends.append(len(self.tags))
        return len(self.tags) - 1

    def add_page(self, html: str) -> None:
        """Parse and append a page, tolerating missing and unmatched end tags as browsers do."""
        builder = _TreeBuilder(self)
        builder.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        builder.close()


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self, tree: Tree):
        super().__init__()
        self._tree = tree
        # Stack of open elements: (tag, index of its own or enclosing block, is_visible).
        self._open = [("", tree.add(-1, "html"), True)]
        self._depth_of = Counter()
        self._run: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in ("input", "button", "select", "textarea"):
            self._tree.controls[self._open[-1][1]] += 1
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        _, block, is_visible = self._open[-1]
        is_visible = (
            is_visible
            and tag not in IGNORED_TAGS
            and not (attributes and _is_hidden(attributes))
        )
        if is_visible and tag in BLOCK_TAGS:
            self._end_run()
            names = [
                value
                for name, value in attributes
                if value and name in _NAMING_ATTRIBUTES
            ]
            block = self._tree.add(block, tag, " ".join(names))
        self._open.append((tag, block, is_visible))
        self._depth_of[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in IGNORED_TAGS:
            if tag == "p" and self._open[-1][2]:
                self._end_run()
            depth = self._depth_of[tag]
            while depth and self._depth_of[tag] == depth:
                self._pop()
        elif tag == "br":
            self.handle_data(" ")
        elif self._depth_of[tag]:
            self._end_inline(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._run.append(data)
            if self._depth_of["a"]:
                self._linked += len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` like a comment, as browsers do; the base class may raise instead."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Unparsed input starting with "<" is a tag or comment truncated at the end of the page.
        if not self.rawdata.startswith("<"):
            super().close()
        while self._open:
            self._pop()

    def _end_implied(self, tag: str) -> None:
        """Implicitly close any paragraph, list item, cell or row that cannot contain ``tag``."""
        current_tag, _, is_visible = self._open[-1]
        if self._depth_of["p"] and (is_visible or current_tag == "p"):
            self.handle_endtag("p")
        tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
        if any(self._depth_of[name] for name in tags_to_close):
            nearest_tag = next(
                x
                for x, _, _ in reversed(self._open)
                if x in tags_to_close or x in scope_tags
            )
            if nearest_tag in tags_to_close:
                self.handle_endtag(nearest_tag)

    def _end_inline(self, tag: str) -> None:
        """Close an inline element. Nested blocks stay open unless the element is hidden."""
        stack_index = next(
            i for i in reversed(range(len(self._open))) if self._open[i][0] == tag
        )
        while not self._open[stack_index][2] and len(self._open) > stack_index + 1:
            self._pop()
        self._depth_of[self._open.pop(stack_index)[0]] -= 1

    def _pop(self) -> None:
        tag, block, is_visible = self._open[-1]
        if is_visible and (tag in BLOCK_TAGS or not tag):
            self._end_run()
            self._tree.ends[block] = len(self._tree.tags)
        self._depth_of[tag] -= 1
        self._open.pop()

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._tree.add(
                    self._open[-1][1], TEXT_NODE, "", text, min(self._linked, len(text))
                )
            self._run, self._linked = [], 0


def _is_hidden(attributes: list) -> bool:
    return any(
        name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value or "")
        for name, value in attributes
    )
