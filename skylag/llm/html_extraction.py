"""Main text extraction from web pages, using a graphical model over each page's tree of blocks.

Each node is classified as *outside* (it wraps the article and other nodes), *content* or *boilerplate*. A block's own
features are a weak signal, since a sentence in an advert looks like any other, so message passing over the tree adds
evidence from its ancestors and siblings (:mod:`~skylag.llm.tree_model`). Pages are independent, so extraction needs
no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.errors import NoDataError
from skylag.files import Folder
from skylag.llm.arrays import to_list_array, flatten_lists, iter_chunks
from skylag.llm.dom import ParsedPages
from skylag.llm.tree_model import FlatForest, TreeModel, fit_tree_model

STATES = OUTSIDE, CONTENT, BOILERPLATE = range(3)


def extract_main_text(
    pages: DataFrame, model: TreeModel, min_probability: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the blocks of ``html`` whose content probability is at least ``min_probability``.

    Blocks are written in document order, one per line. Character references are decoded, whitespace within a block is
    collapsed to a single space, and a ``<br>`` ends a block.

    Null or empty pages, and pages without content, give an empty string. Malformed markup is repaired much as in a
    browser, and pages are never truncated, whatever their length or depth. Duplicate rows are preserved. Empty input
    gives empty output. Other columns pass through, except that an existing ``text`` column is overwritten.
    """
    if len(model.weights) != ParsedPages([""]).forest.features.shape[1]:
        raise ValueError(
            "This model was trained on other features of a page; train it again."
        )

    def extract_chunk(htmls: pa.Array) -> list[str]:
        parsed = _parse_pages(htmls)
        is_content = (
            model.marginals(parsed.forest)[:, CONTENT] >= min_probability
        ).tolist()
        lines_by_page: list[list[str]] = [[] for _ in range(len(htmls))]
        for node, block in parsed.blocks.items():
            if is_content[node]:
                lines_by_page[parsed.page[node]].append(block)
        return ["\n".join(lines) for lines in lines_by_page]

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(extract_chunk(chunk), pa.string())
                for chunk in iter_chunks(htmls, 1 << 20)
            ]
        )

    return pages.withColumn("text", main_text(_html_bytes_or_empty()))


def train_extractor(
    labelled_df: DataFrame, max_pages: int = 2000, steps: int = 80, penalty: float = 0.3
) -> TreeModel:
    """Train the model on pages with an ``html`` column and the expected main ``text``, one block per line.

    A sample of at most ``max_pages`` is parsed on the executors, and only node features are collected to the driver.
    """

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            parsed = _parse_pages(batch["html"])
            forest = parsed.forest
            indices = np.arange(len(parsed.page) + 1)
            yield pa.record_batch(
                {
                    "back_to_parent": np.where(
                        forest.parent < 0, 0, indices[:-1] - forest.parent
                    ),
                    "depth": np.ascontiguousarray(forest.depth),
                    "weight": forest.weight,
                    "features": to_list_array(
                        indices * forest.features.shape[1], forest.features.ravel()
                    ),
                    "state": _label_nodes(parsed, batch["text"].to_pylist()),
                }
            )

    sample_df = (
        labelled_df.select(_html_bytes_or_empty().alias("html"), "text")
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    schema = "back_to_parent bigint, depth bigint, weight double, features array<float>, state bigint"
    nodes = sample_df.mapInArrow(featurize_partition, schema).toArrow()
    if not len(nodes):
        raise NoDataError("There are no labelled pages to train on.")
    parent_offset, depth, weight, states = (
        nodes[name].to_numpy()
        for name in ("back_to_parent", "depth", "weight", "state")
    )
    parent = np.where(parent_offset > 0, np.arange(len(nodes)) - parent_offset, -1)
    forest = FlatForest(
        parent,
        depth,
        flatten_lists(nodes["features"])[0].reshape(len(nodes), -1),
        weight,
    )
    return fit_tree_model(forest, states, len(STATES), steps, penalty)


def save_extractor(spark: SparkSession, model: TreeModel, path: str) -> None:
    """Save the model to a folder, which must not already contain one."""
    Folder(spark, path).create_json(
        "extractor.json", {"weights": model.weights.tolist()}
    )


def load_extractor(spark: SparkSession, path: str) -> TreeModel:
    return TreeModel(
        np.array(Folder(spark, path).read_json("extractor.json")["weights"])
    )


def _html_bytes_or_empty() -> Column:
    return F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")


def _parse_pages(htmls: pa.Array) -> ParsedPages:
    return ParsedPages(html.decode(errors="replace") for html in htmls.to_pylist())


def _label_nodes(parsed: ParsedPages, texts: list[str | None]) -> np.ndarray:
    """Label nodes: boilerplate if they contain no target block, outside if a child element has them all, else content."""
    target_blocks = [set((text or "").split("\n")) for text in texts]
    is_target = np.zeros(len(parsed.page), bool)
    is_target[
        [
            node
            for node, block in parsed.blocks.items()
            if block in target_blocks[parsed.page[node]]
        ]
    ] = True
    counts = parsed.sum_below(is_target)
    parent = parsed.forest.parent
    has_all_targets = (counts > 0) & (counts == counts[parent < 0][parsed.page])
    states = np.where(counts > 0, CONTENT, BOILERPLATE)
    states[parent[has_all_targets & ~is_target & (parent >= 0)]] = OUTSIDE
    return states
