"""DOM node features: tag categories, attribute tokens, subtree density, depth and siblings."""

import re

import numpy as np

from growthledger.llm.web.dom import TEXT_NODE, Tree

# Keywords found in classes, ids, roles and tag names, grouped by the page section they indicate.
MARKERS = {
    "content": "article articlebody blog body content entry main post prose story text",
    "menu": """breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager
        pagination skip tabs toc toolbar topbar topnav""",
    "header": "banner branding head header hdr logo masthead top",
    "footer": "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": """archives aside complementary more popular rail recent recommended related
        secondary side sidebar teaser teasers trending widget widgets""",
    "notice": """alert alertdialog announcement consent cookie cookies dialog disclaimer gdpr modal
        notice notification overlay paywall popup privacy""",
    "advert": """ad ads adsbygoogle adslot advert advertisement advertising adverts promo promoted
        promotion sponsor sponsored""",
    "form": "form login newsletter search signin signup subscribe subscription",
    "comments": """comment commentlist comments discussion disqus feedback replies reply respond
        responses talkback thread""",
    "extras": "author byline follow meta share sharing social tags",
}
# Tags grouped by structural role.
_TAG_KINDS = (
    TEXT_NODE,
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dd dt",
    "ul ol dl",
    "table tbody thead tfoot tr td th caption",
    "blockquote pre figure figcaption",
    "article",
    "main",
    "aside dialog footer menu nav search",
    "html body",
)
_TAG_TO_KIND = {
    tag: kind for kind, tags in enumerate(_TAG_KINDS) for tag in tags.split()
}
_MARKER_TO_BIT = {
    word: 1 << bit
    for bit, words in enumerate(MARKERS.values())
    for word in words.split()
}
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_node_features(tree: Tree) -> np.ndarray:
    """Return a matrix of shape ``(n_features, n_nodes)``, computed independently for each page."""
    agg = _TreeAggregator(np.array(tree.parents), np.array(tree.ends))
    parent, root = agg.parent, agg.root
    kinds = np.array([_TAG_TO_KIND.get(tag, -1) for tag in tree.tags])
    has_kind = kinds == np.arange(len(_TAG_KINDS))[:, None]
    is_text, is_paragraph, is_title, is_article, is_main, is_boilerplate_tag = (
        has_kind[_TAG_TO_KIND[tag]]
        for tag in (TEXT_NODE, "p", "h1", "article", "main", "nav")
    )
    marker_flags = _marker_flags(tree)
    is_content = marker_flags[0]
    is_boilerplate = marker_flags[1:].any(axis=0)

    node_chars = np.array([len(text) for text in tree.texts])
    node_nonlink_chars = node_chars - np.array(tree.linked)
    chars = agg.below(node_chars)
    nonlink_chars = agg.below(node_nonlink_chars)
    n_texts = agg.below(is_text)
    n_titles = agg.below(is_title)
    n_articles = agg.below(is_article | is_main)
    n_paragraphs = agg.below(is_paragraph)
    n_controls = agg.below(np.array(tree.controls))
    link_density = 1 - _safe_ratio(nonlink_chars, chars)
    text_share = _safe_ratio(nonlink_chars, nonlink_chars[root])
    # Map text nodes, paragraphs, headings and list items to their nearest enclosing container.
    container = agg.nearest(
        ~(is_text | is_paragraph | is_title | has_kind[3] | has_kind[4])
    )
    container_chars = np.bincount(container, node_nonlink_chars, len(container))
    max_container_chars = agg.page_maximum(container_chars)
    in_largest_container = agg.above(
        (container_chars == max_container_chars) & (max_container_chars > 0)
    )

    boilerplate_node = agg.nearest(is_boilerplate)
    content_node = agg.nearest(is_content & ~is_boilerplate)
    title_ancestor = agg.nearest(n_titles > 0)
    is_pure_boilerplate = is_boilerplate & (n_articles == 0) & (n_titles == 0)
    clean_chars = agg.below(node_nonlink_chars * (agg.above(is_pure_boilerplate) == 0))
    n_siblings = np.bincount(parent, minlength=len(parent))[parent]
    features = [
        *has_kind,
        *(flags[parent] for flags in has_kind[1:]),
        *(
            agg.above(flags)
            for flags in (*marker_flags, is_article, is_main, is_boilerplate_tag)
        ),
        *(
            agg.above(is_pure_boilerplate),
            is_boilerplate,
            is_content,
            agg.below(is_boilerplate),
        ),
        *(
            chars,
            text_share,
            link_density,
            n_texts,
            _safe_ratio(nonlink_chars, n_texts),
            n_paragraphs,
            n_controls,
        ),
        *(
            n_titles,
            n_articles,
            agg.below(is_content),
            agg.below(in_largest_container) > 0,
            in_largest_container,
        ),
        *(
            clean_chars,
            _safe_ratio(clean_chars, clean_chars[root]),
            _safe_ratio(clean_chars[container], clean_chars[root]),
        ),
        *(
            agg.depth,
            agg.depth - agg.depth[title_ancestor],
            agg.depth[content_node] - agg.depth[boilerplate_node],
        ),
        *(
            text_share[boilerplate_node],
            n_titles[boilerplate_node],
            n_articles[boilerplate_node],
            is_content[boilerplate_node],
        ),
        *(
            agg.below(is_content & ~is_boilerplate)[boilerplate_node],
            text_share[content_node],
            link_density[content_node],
        ),
        *(
            text_share[container],
            link_density[container],
            n_paragraphs[container],
            n_titles[container],
            n_controls[container],
        ),
        *(
            _safe_ratio(container_chars[container], max_container_chars),
            text_share[parent[container]],
            link_density[parent[container]],
        ),
        *(
            n_siblings,
            _safe_ratio(chars, chars[parent]),
            link_density[parent],
            text_share[parent],
        ),
        *(
            n_articles[root],
            n_titles[root],
            agg.below(is_content)[root],
            agg.before(is_title),
        ),
        _safe_ratio(agg.before(node_nonlink_chars), nonlink_chars[root]),
        agg.below(np.array(["\N{COPYRIGHT SIGN}" in text for text in tree.texts]))[
            container
        ],
    ]
    return np.array(features, np.float32)


def _marker_flags(tree: Tree) -> np.ndarray:
    """Return one boolean mask per marker category, flagging nodes whose tag or attributes match."""
    node_keys = list(zip(tree.tags, tree.names))
    bitmask_by_key = {}
    for tag, names in set(node_keys):
        # Skip classes on <body>, which describe the whole page (e.g. "has-sidebar").
        tokens = (
            [] if tag in (TEXT_NODE, "body") else [tag, *_TOKEN_PATTERN.findall(names)]
        )
        bitmask_by_key[tag, names] = sum(
            {_MARKER_TO_BIT.get(token.lower(), 0) for token in tokens}
        )
    bitmasks = np.array([bitmask_by_key[key] for key in node_keys])
    return (bitmasks >> np.arange(len(MARKERS))[:, None] & 1).astype(bool)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _TreeAggregator:
    """Subtree and ancestor aggregations over a forest stored in document order."""

    def __init__(self, parents: np.ndarray, ends: np.ndarray):
        self._nodes = np.arange(len(parents))
        self._ends = ends
        self._is_root = parents < 0
        self.parent = np.where(self._is_root, self._nodes, parents)
        self.root = np.maximum.accumulate(self._nodes * self._is_root)
        self.depth = self.above(np.ones(len(parents), int))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self._ends, values)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the preceding nodes in the same page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value in each node's page."""
        page_maxima = np.maximum.reduceat(values, np.flatnonzero(self._is_root))
        return page_maxima[np.cumsum(self._is_root) - 1]

    def nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor (including itself), or the root if none."""
        ancestors = np.where(flags, self._nodes, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors
