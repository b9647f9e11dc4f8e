"""Extract main text from web pages by scoring nodes with boosted trees and decoding the DOM jointly."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, pmod, xxhash64

from growthledger.llm.blocks import map_blocks, to_list_array
from growthledger.llm.corpus import read_corpus, text_or_empty
from growthledger.llm.web.boosting import Forest, fit_forest, predict_log_odds
from growthledger.llm.web.dom import Tree
from growthledger.llm.web.features import extract_node_features
from growthledger.llm.web.layouts import generate_labelled_pages

_LABELLING_TASKS = 8


@cache
def default_extractor(spark: SparkSession, pages: int = 2_000) -> Forest:
    """Return an extractor trained on the synthetic pages from :mod:`.layouts`."""
    return fit_extractor(generate_labelled_pages(spark, pages), pages)


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 2_000, max_nodes: int = 300_000
) -> Forest:
    """Train a main-text node classifier from a DataFrame of ``html`` and ``main_text``.

    Training uses at most ``max_nodes`` nodes from at most ``max_pages`` pages, both sampled by
    hash. Nulls are treated as empty strings. Raises ``ValueError`` if the DataFrame is empty.
    """
    if not (row_count := labelled_df.count()):
        raise ValueError("There are no labelled pages to learn from")
    pages_df = labelled_df.select(
        *[text_or_empty(name).alias(name) for name in ("html", "main_text")]
    )
    hash_bucket = pmod(xxhash64("html"), lit(row_count))
    sample_df = (
        pages_df.filter(hash_bucket < 2 * max_pages)
        .orderBy(hash_bucket, "html")
        .limit(max_pages)
    )
    nodes = (
        sample_df.repartition(_LABELLING_TASKS)
        .mapInArrow(_label_nodes, "features array<float>, is_main boolean")
        .orderBy(xxhash64("features", "is_main"))
        .limit(max_nodes)
        .toArrow()
    )
    features = pc.list_flatten(nodes["features"]).to_numpy().reshape(nodes.num_rows, -1)
    return fit_forest(np.ascontiguousarray(features.T), nodes["is_main"].to_numpy())


def extract_main_text(pages: DataFrame, extractor: Forest) -> DataFrame:
    """Add a ``text`` column with the article from each page's ``html``, excluding boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a space in document order. Pages that are null, empty or have no article yield an empty
    string. Malformed and truncated markup is parsed on a best-effort basis.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            html_pages = (raw.decode(errors="replace") for raw in batch.to_pylist())
            yield pa.array(extract_texts_from_html(html_pages, extractor), pa.string())

    html = text_or_empty("html").cast("binary")
    return pages.withColumn(
        "text", map_blocks(pages.sparkSession, extract_batches, html, "string")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages_df = extract_main_text(
        read_corpus(spark, data_dir, "pages"), default_extractor(spark)
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def extract_texts_from_html(html_pages: Iterable[str], extractor: Forest) -> list[str]:
    """Return the main text of each page. Requires at least one page."""
    tree = Tree()
    for html in html_pages:
        tree.add_page(html)
    keep_mask = decode_tree(
        tree.parents, predict_log_odds(extractor, extract_node_features(tree)).tolist()
    )
    texts_by_page: list[list[str]] = []
    for parent, text, keep in zip(tree.parents, tree.texts, keep_mask):
        if parent < 0:
            texts_by_page.append([])
        elif text and keep:
            texts_by_page[-1].append(text)
    return [" ".join(texts) for texts in texts_by_page]


def decode_tree(parents: Sequence[int], scores: Sequence[float]) -> list[bool]:
    """Return the node mask that maximizes total score while keeping every kept node's ancestors.

    A bottom-up pass computes each node's gain: its score plus its children's positive gains. A
    top-down pass keeps a node if its gain is positive and its parent is kept. Parents must precede
    their children.
    """
    gains = list(scores)
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] >= 0:
            gains[parents[node]] += gains[node]
    keep_mask: list[bool] = []
    for parent, gain in zip(parents, gains):
        keep_mask.append(gain > 0 and (parent < 0 or keep_mask[parent]))
    return keep_mask


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node's features, labelled by whether its subtree contains main text."""
    for batch in batches:
        tree, is_main = Tree(), []
        for page in batch.to_pylist():
            tree.add_page(page["html"])
            main_text = f" {' '.join(page['main_text'].split())} "
            is_main += [
                bool(text) and f" {text} " in main_text
                for text in tree.texts[len(is_main) :]
            ]
        prefix_sums = np.concatenate([[0], np.cumsum(is_main)])
        features = extract_node_features(tree)
        feature_rows = to_list_array(
            features.T.ravel(), len(features) * np.arange(len(prefix_sums))
        )
        yield pa.record_batch(
            {
                "features": feature_rows,
                "is_main": prefix_sums[tree.ends] > prefix_sums[:-1],
            }
        )
