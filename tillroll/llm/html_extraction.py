"""Extract the main text of web pages by classifying text blocks (Kohlschütter, Fankhauser and Nejdl, 2010).

A decision tree classifies each block using its own and its neighbours' word counts and link densities. These
features alone can't distinguish a two-word paragraph from an advert, so the tree also uses structural HTML features.
"""

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillroll.llm import arrays, trees
from tillroll.llm.html_blocks import FEATURES, block_features, text_blocks


def fit_block_classifier(
    labelled_blocks: DataFrame, max_depth: int = 8, min_blocks_per_leaf: int = 10
) -> trees.Tree:
    """Train a decision tree on a non-empty DataFrame of blocks with the ``FEATURES`` columns and an is_content label."""
    training_data = labelled_blocks.select(
        *FEATURES, col("is_content").cast("double").alias("label")
    ).dropna()
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=min_blocks_per_leaf, seed=0
    )
    return trees.tree_of(
        classifier.fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
                training_data
            )
        )
    )


def _extract_main_texts(html_pages: list[str], tree: trees.Tree) -> list[str]:
    pages = [text_blocks(html) for html in html_pages]
    features = np.array(
        [row for blocks in pages for row in block_features(blocks)], float
    ).reshape(-1, len(FEATURES))
    predictions = np.split(
        trees.predict(tree, features), np.cumsum([len(blocks) for blocks in pages])
    )
    return [
        "\n\n".join(block.text for block in compress(*page))
        for page in zip(pages, predictions)
    ]


def extract_main_text(pages: DataFrame, tree: trees.Tree) -> DataFrame:
    """Return (page_id, url, text) for each (page_id, url, html) row, with content blocks separated by blank lines.

    Null, empty and boilerplate-only pages return an empty string. Malformed HTML is parsed on a best-effort
    basis, and pages are never truncated. Pages are processed independently, so null or duplicate ids have no
    effect. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches):
            texts = pa.array(
                _extract_main_texts(chunk["text"].to_pylist(), tree), chunk["text"].type
            )
            yield chunk.select(["page_id", "url"]).append_column("text", texts)

    html_pages = pages.select(
        "page_id", "url", coalesce(col("html").cast("string"), lit("")).alias("text")
    )
    return html_pages.mapInArrow(extract_batches, html_pages.schema)
