"""Extract the main text of web pages using shallow features of text blocks.

Based on Kohlschütter et al., "Boilerplate detection using shallow text features" (2010): a page is flattened into
blocks, and a decision tree classifies each by the word count and link density of the block and its two neighbours. The
tree also uses structural features from the markup (``html_blocks``), since counts alone cannot distinguish a one-line
paragraph from an advert, or a comment from the article. Extraction is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from barloom.llm.decision_tree import Split, classify, fit_tree
from barloom.llm.frames import make_text_udf, sample_texts
from barloom.llm.html_blocks import FEATURES, extract_blocks
from barloom.llm.html_layouts import generate_labelled_pages

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class Extractor:
    """Main-text extractor backed by a decision tree trained on ``html_blocks.FEATURES``."""

    tree: Split | bool

    def main_text(self, html_col: Column | str) -> Column:
        """Join the blocks classified as main text with blank lines, in page order. Empty if none or the page is null."""
        return make_text_udf(self._extract, "string")(html_col)

    def _extract(self, pages: pa.Array) -> pa.Array:
        raw_pages = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
        parsed = [extract_blocks(page.decode(errors="replace")) for page in raw_pages]
        predictions = iter(
            classify(
                self.tree,
                _to_feature_matrix(
                    [row for _, feature_rows in parsed for row in feature_rows]
                ),
            ).tolist()
        )
        return pa.array(
            [BLOCK_SEPARATOR.join(compress(texts, predictions)) for texts, _ in parsed],
            pa.string(),
        )


def fit_extractor(
    examples: Iterable[tuple[str, str]], max_depth: int = 10, min_samples_leaf: int = 4
) -> Extractor:
    """Fit an extractor on (HTML, main text) pairs. A block is labelled positive if it matches a main-text block."""
    features, labels = [], []
    for html, main_text in examples:
        texts, feature_rows = extract_blocks(html)
        main_text_blocks = {
            " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
        }
        features += feature_rows
        labels += [text in main_text_blocks for text in texts]
    return Extractor(
        fit_tree(
            _to_feature_matrix(features),
            np.array(labels, bool),
            max_depth,
            min_samples_leaf,
        )
    )


def default_extractor() -> Extractor:
    """Train an extractor on the bundled layouts, for crawls that have no labelled pages."""
    return fit_extractor(generate_labelled_pages())


def train_extractor(
    labelled_pages: DataFrame,
    html_col: str = "html",
    text_col: str = "text",
    sample_size: int = 1000,
) -> Extractor:
    """Train an extractor on at most ``sample_size`` labelled pages.

    Nulls are treated as empty strings. With no training pages, every block is classified as boilerplate.
    """
    pages = labelled_pages.select(
        col(html_col).alias("html"), col(text_col).alias("text")
    ).fillna("")
    sample = sample_texts(
        pages, "html", sample_size / max(pages.count(), 1), sample_size, "html", "text"
    )
    return fit_extractor(sample.collect())


def _to_feature_matrix(feature_rows: list[tuple[float, ...]]) -> np.ndarray:
    return np.array(feature_rows, float).reshape(-1, len(FEATURES))
