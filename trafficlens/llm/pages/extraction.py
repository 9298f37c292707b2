"""Fit the block labeller on a sample of pages and use it to extract the main text of every page."""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from trafficlens.llm.arrays import lengths_to_offsets
from trafficlens.llm.batches import (
    prepare_workers,
    sanitize_utf8,
    with_computed_columns,
)
from trafficlens.llm.pages.blocks import Leaf, Page, parse_page
from trafficlens.llm.pages.features import Outline, extract_leaf_features
from trafficlens.llm.pages.layouts import SyntheticPageGenerator
from trafficlens.llm.pages.network import ForwardPass, Weights, train
from trafficlens.llm.sampling import bottom_k_sample

# An ensemble of networks whose logits are summed.
Labeller = Sequence[Weights]


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training on at most ``sampled_pages`` pages of up to ``sampled_page_bytes`` each.

    Sampled pages whose markup identifies the article are used directly. Sampled paragraphs also fill
    ``composed_pages`` synthetic layouts, generated separately for each of the ``networks``.
    """

    sampled_pages: int = 128
    sampled_page_bytes: int = 200_000
    composed_pages: int = 2500
    epochs: int = 6
    networks: int = 3


def fit_labeller(
    pages_df: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    *,
    html: str = "html",
) -> Labeller:
    """Train the ensemble on a bottom-k hash sample of pages, with one Spark task per network.

    If there are no usable pages, training uses only the synthetic layouts.
    """
    spark = pages_df.sparkSession
    prepare_workers(spark)
    html_df = pages_df.select(sanitize_utf8(html).alias("html"))
    eligible_df = html_df.where(
        octet_length("html").between(1, settings.sampled_page_bytes)
    )
    sample = sorted(
        bottom_k_sample(eligible_df, settings.sampled_pages)["html"].to_pylist()
    )

    def fit_networks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seed in (seed for batch in batches for seed in batch["id"].to_pylist()):
            yield pa.record_batch(
                {"weights": [pickle.dumps(train_network(sample, seed, settings))]}
            )

    weights_df = spark.range(
        settings.networks, numPartitions=settings.networks
    ).mapInArrow(fit_networks, "weights binary")
    return [pickle.loads(row.weights) for row in weights_df.collect()]


def train_network(
    sample: Sequence[str], seed: int, settings: TrainingSettings = TrainingSettings()
) -> Weights:
    """Train one network and return its weights, which are deterministic for a given sample and seed."""
    parsed_pages = list(map(parse_page, sample))
    examples = [(page, Outline(page).marked_as_article()) for page in parsed_pages]
    paragraphs = [
        leaf.text
        for page in parsed_pages
        for leaf in page.leaves
        if _is_paragraph(page, leaf)
    ]
    generator = SyntheticPageGenerator(paragraphs, seed)
    for _ in range(settings.composed_pages):
        page = parse_page(generator.page())
        examples.append(
            (page, [bool(page.elements[leaf.innermost].label) for leaf in page.leaves])
        )

    pages, labels = zip(*((page, labels) for page, labels in examples if labels))
    features = np.split(extract_leaf_features(pages), _leaf_offsets(pages)[1:-1])
    return train(
        list(zip(features, map(np.float32, labels))), epochs=settings.epochs, seed=seed
    )


def extract_main_text(
    pages_df: DataFrame, labeller: Labeller, *, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks labelled as article content, one per line in page order.

    Each page is labelled as one sequence regardless of length, so every block has the full page as context.
    Null pages, empty pages and pages without an article yield an empty string. Duplicate rows are
    preserved, any existing ``text`` column is replaced, and no shuffle is required.
    """

    def extract_batch(html_pages: pa.Array) -> list[list[str]]:
        return [extract_main_text_batch(html_pages.to_pylist(), labeller)]

    return with_computed_columns(
        pages_df, sanitize_utf8(html), extract_batch, "text string"
    )


def extract_main_text_batch(html_pages: Sequence[str], labeller: Labeller) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = list(map(parse_page, html_pages))
    offsets = _leaf_offsets(pages)
    features = extract_leaf_features(pages)
    is_main_text = (
        sum(
            ForwardPass(weights, features, np.diff(offsets)).logits
            for weights in labeller
        )
        > 0
    )
    return [
        "\n".join(leaf.text for leaf in compress(page.leaves, is_main_text[start:end]))
        for page, (start, end) in zip(pages, pairwise(offsets))
    ]


def _is_paragraph(page: Page, leaf: Leaf) -> bool:
    has_paragraph_tag = page.elements[leaf.element].tag in ("p", "div", "td")
    return has_paragraph_tag and leaf.link_share < 0.5 and "©" not in leaf.text


def _leaf_offsets(pages: Sequence[Page]) -> np.ndarray:
    return lengths_to_offsets([len(page.leaves) for page in pages])
