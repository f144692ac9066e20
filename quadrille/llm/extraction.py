"""Extracts the main text of web pages with shallow text features (Kohlschütter et al., 2010).

Each page is split into flat text blocks. A decision tree classifies each block as main text or boilerplate from
the word count and link density of the block and its neighbours, plus a few positional features. The training
pages have informative, missing or misleading tags and class names, so the tree never relies on a name alone. Only
HTML parsing and counting run in Python; classification and concatenation are per-row Spark expressions.
"""

from array import array
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    explode,
    expr,
    ifnull,
    lit,
    split,
)

from quadrille.llm.frames import temp_column_name
from quadrille.llm.html_blocks import BLOCK_METRICS, parse_text_blocks
from quadrille.llm.tree_rules import tree_sql
from quadrille.sources.storage import materialize

_NEIGHBOUR_FEATURE_NAMES = (
    "words",
    "link_density",
    "heading_rank",
    "is_paragraph",
    "opens",
    "closes",
    "sibling_share",
)
# Bin these features coarsely so the tree does not overfit to individual pages.
_BINNING_EXPRS = {
    "words": "floor(log2(1 + {}))",
    **dict.fromkeys(
        ["link_density", "sibling_link_density", "sibling_share"], "rint(4 * {})"
    ),
}
# SQL expressions over the array ``{blocks}``, the current element ``block`` and its index ``place``.
BLOCK_FEATURES = tuple(
    _BINNING_EXPRS.get(name, "{}").format(f"block.{name}") for name in BLOCK_METRICS
)
FEATURES = BLOCK_FEATURES + tuple(
    _BINNING_EXPRS.get(name, "{}").format(
        f"coalesce(get({{blocks}}, place + {offset}).{name}, 0)"
    )
    for offset in (-1, 1)
    for name in _NEIGHBOUR_FEATURE_NAMES
)


@dataclass(frozen=True)
class BlockTree:
    """Fitted block classifier. ``rule`` is a SQL expression over ``FEATURES`` that evaluates to 1 for main text."""

    rule: str


def fit_block_tree(
    labelled_df: DataFrame,
    *,
    features: Sequence[str] = FEATURES,
    max_depth: int = 16,
    seed: int = 42,
) -> BlockTree:
    """Fit the block classifier on pages with the schema of ``html_examples.generate_labelled_pages``.

    A block is labelled as main text if it matches a line of ``text``.
    """
    features_sql = ", ".join(feature.format(blocks="blocks") for feature in features)
    example_sql = f"struct(array({features_sql}) AS features, int(array_contains(lines, block.text)) AS label)"
    pages_df = labelled_df.select(
        _parse_blocks("html").alias("blocks"),
        split(ifnull("text", lit("")), "\n").alias("lines"),
    )
    blocks_df = materialize(
        pages_df.selectExpr(
            f"inline(transform(blocks, (block, place) -> {example_sql}))"
        )
    )
    if blocks_df.isEmpty():
        raise ValueError("the labelled pages hold no text to learn from")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=2, impurity="entropy", seed=seed
    )
    return BlockTree(
        tree_sql(
            classifier.fit(
                blocks_df.withColumn("features", array_to_vector(col("features")))
            ),
            features,
        )
    )


def extract_main_text(
    pages_df: DataFrame, tree: BlockTree, *, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column containing the main text blocks in page order, one per line.

    HTML entities are decoded and whitespace is collapsed. Null pages, empty pages and pages without main text
    yield an empty string. No rows are dropped, truncated or shuffled, and empty input produces empty output. If a
    page has no ``h1`` and several parts tie on word count, the first is used in place of its title. An existing
    ``text`` column is overwritten.
    """
    blocks_col = temp_column_name()
    main_blocks = expr(
        f"filter({blocks_col}, (block, place) -> {tree.rule.format(blocks=blocks_col)} = 1)"
    )
    parsed_df = pages_df.withColumn(
        blocks_col, explode(F.array(_parse_blocks(html_col)))
    )
    return parsed_df.withColumn("text", array_join(main_blocks["text"], "\n")).drop(
        blocks_col
    )


def _parse_blocks(html_col: str) -> Column:
    def parse_batch(pages: pa.Array) -> pa.Array:
        texts = []
        metric_values = array("d")
        offsets = [0]
        for page in pages:
            for text, *block_metrics in parse_text_blocks(page.as_py()):
                texts.append(text)
                metric_values.extend(block_metrics)
            offsets.append(len(texts))
        columns = [
            pa.array(texts, pa.string()),
            *np.array(metric_values).reshape(-1, len(BLOCK_METRICS)).T,
        ]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, ["text", *BLOCK_METRICS])
        )

    metrics_ddl = ", ".join(f"{name}: double" for name in BLOCK_METRICS)
    return arrow_udf(parse_batch, f"array<struct<text: string, {metrics_ddl}>>")(
        html_col
    )
