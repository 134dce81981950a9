"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A linear classifier scores each block's log-odds of being content from its surrounding markup and text
features. The scores become the terminal capacities of a graph whose other edges connect blocks that are
adjacent or are siblings in the DOM tree. The minimum cut overrides low-confidence predictions when the
neighbouring ones are confident. Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.html_blocks import HEADING_TAGS, Block, Element, extract_text_blocks
from curbside.llm.min_cut import label_by_min_cut
from curbside.llm.tasks import make_sliced_udf, sample_rows

# Log-odds for a block that is entirely inside an article, outside it, in boilerplate, or in links.
IN_ARTICLE = 4.0
BESIDE_ARTICLE = -3.5
IN_FURNITURE = -14.0
IN_LINKS = -7.0
# Text features and their initial weights for training.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "length": 0.5,
    "ends_sentence": 0.7,
    "heading": 1.5,
    "prose_tag": 0.7,
    "in_densest_container": 2.0,
    "notice": -2.5,
}
# Cap on the log-odds from text features, so they never override unambiguous markup.
MAX_TEXT_ODDS = 2.5
# Penalties for giving different labels to adjacent blocks in one container, and to non-adjacent same-tag siblings.
NEIGHBOUR_TIE, SIBLING_TIE = 2.0, 0.7

_PROSE_TAGS = frozenset(["p", "blockquote", "pre"])
_NOTICE = re.compile(
    r"©|all rights reserved|cookie|privacy policy|advertisement|sponsored|subscribe|sign in|log in"
)
_NOTICE_CHARS = 250
# Strength of L2 regularization towards the prior weights, relative to the mean loss per block.
_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 10
_CAPACITY_UNITS = 100


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html``, and ``n_chars`` for each input row.

    Blocks are joined with newlines in document order. The text is empty if the HTML is null, empty or has no
    content blocks. Null ids and duplicate rows are passed through. If ``weights`` is omitted, the classifier is
    first trained on these pages.
    """
    weights = train_block_classifier(pages) if weights is None else tuple(weights)
    extract_udf = make_sliced_udf(
        lambda column: [main_text(page, weights) for page in _decode_pages(column)],
        "string",
    )
    extracted = pages.select("page_id", "url", extract_udf("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def train_block_classifier(
    pages: DataFrame, sample_size: int = 2_000
) -> tuple[float, ...]:
    """Fit text feature weights on about ``sample_size`` pages, for classifying pages without semantic markup.

    Labels come from pages whose markup identifies the article. The features have low cardinality, so the logistic
    regression is fitted on a few hundred aggregated counts.
    """
    examples_udf = make_sliced_udf(
        lambda column: [
            list(_extract_training_examples(page)) for page in _decode_pages(column)
        ],
        "array<struct<features: array<int>, content: boolean>>",
    )
    sample = sample_rows(pages.select("html"), sample_size).select(
        examples_udf("html").alias("examples")
    )
    example_counts = (
        sample.select(F.inline("examples"))
        .groupBy("features", "content")
        .count()
        .collect()
    )
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    if example_counts:
        features, labels, counts = (
            np.array(column, float) for column in zip(*sorted(example_counts))
        )
        sample_weights = counts / counts.sum()
        for _ in range(_NEWTON_STEPS):
            predicted = 1 / (1 + np.exp(-features @ weights))
            gradient = features.T @ (
                sample_weights * (predicted - labels)
            ) + _PRIOR_STRENGTH * (weights - prior)
            hessian_bound = (
                features.T * sample_weights / 4
            ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
            weights = weights - np.linalg.solve(hessian_bound, gradient)
    return tuple(weights.tolist())


def main_text(
    page: str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> str:
    """Extract the main text of a single page."""
    blocks = extract_text_blocks(page)
    non_article_log_odds = (
        BESIDE_ARTICLE if any(map(_is_marked_as_content, blocks)) else 0.0
    )
    scores = []
    for block, features in zip(blocks, _text_features(blocks)):
        log_odds = max(
            -MAX_TEXT_ODDS, min(sum(map(mul, weights, features)), MAX_TEXT_ODDS)
        )
        log_odds += IN_ARTICLE * block.article_share + non_article_log_odds * (
            1 - block.article_share
        )
        log_odds += (
            IN_FURNITURE * block.furniture_share**2 + IN_LINKS * block.link_share**2
        )
        scores.append(round(_CAPACITY_UNITS * log_odds))
    edges = (
        (a, b, round(_CAPACITY_UNITS * edge_weight))
        for a, b, edge_weight in _build_block_edges(blocks)
    )
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, label_by_min_cut(scores, edges))
        if is_content
    )


def _decode_pages(column: pa.Array) -> Iterator[str]:
    return (
        raw.decode(errors="replace")
        for raw in column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    )


def _is_marked_as_content(block: Block) -> bool:
    return (
        block.article_share > 0.5
        and block.furniture_share < 0.5
        and block.link_share < 0.5
    )


def _extract_training_examples(page: str) -> Iterator[tuple[list[int], bool]]:
    blocks = extract_text_blocks(page)
    labels = [_is_marked_as_content(block) for block in blocks]
    if any(labels):
        yield from zip(
            (list(map(int, features)) for features in _text_features(blocks)), labels
        )


def _text_features(blocks: list[Block]) -> Iterator[tuple[int, ...]]:
    """Yield each block's feature vector, in ``PRIOR_WEIGHTS`` order."""
    chars_by_container: Counter[Element | None] = Counter()
    for block in blocks:
        chars_by_container[block.element.holder] += len(block.text) * (
            1 - max(block.link_share, block.furniture_share)
        )
    densest_container = max(
        chars_by_container, key=chars_by_container.get, default=None
    )
    for block in blocks:
        text, element = block.text, block.element
        yield (
            1,
            min((len(text) // 8).bit_length(), 6),
            text[-1] in ".!?。",
            element.tag in HEADING_TAGS,
            element.tag in _PROSE_TAGS,
            densest_container in _element_with_ancestors(element),
            len(text) < _NOTICE_CHARS and bool(_NOTICE.search(text.lower())),
        )


def _element_with_ancestors(element: Element) -> tuple[Element | None, ...]:
    """Return a block element and its two nearest block-level ancestors."""
    return element, element.holder, element.holder and element.holder.holder


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield edges between adjacent blocks, weighted by DOM proximity, and between non-adjacent same-tag siblings."""
    for index, (block, next_block) in enumerate(pairwise(blocks)):
        path, next_path = _element_with_ancestors(
            block.element
        ), _element_with_ancestors(next_block.element)
        distance = next(
            (
                hops + next_path.index(node)
                for hops, node in enumerate(path)
                if node in next_path
            ),
            2 * len(path),
        )
        yield index, index + 1, NEIGHBOUR_TIE / max(distance - 1, 1)
    last_index_by_key: dict[tuple[Element | None, str], int] = {}
    for index, block in enumerate(blocks):
        sibling_key = block.element.holder, block.element.tag
        if last_index_by_key.get(sibling_key, index) < index - 1:
            yield last_index_by_key[sibling_key], index, SIBLING_TIE
        last_index_by_key[sibling_key] = index
