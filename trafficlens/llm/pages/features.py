"""Feature extraction for HTML leaf blocks: tag path, hashed words and positional features."""

import math
import zlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from trafficlens.llm.arrays import offsets_to_row_indices, hash_words
from trafficlens.llm.pages.blocks import HEADING_TAGS, Leaf, Page
from trafficlens.llm.pages.roles import (
    ARTICLE_WORDS,
    CUES,
    ROLE_WORDS,
    split_name_words,
    detect_text_cues,
)

TAGS = (
    "other a address article aside blockquote button dd details dialog div dl figcaption figure footer "
    "form h1 h2 h3 h4 header label li main nav ol option p pre section span table td th ul"
).split()

NAME_BUCKETS = 32
WORD_BUCKETS = 64
MIN_LEAD_LENGTH = 40
# Longer titles are assumed to come from an unclosed <title> tag.
MAX_TITLE_LENGTH = 1000
_NUM_NUMERIC_FEATURES = 22
_ROLES = [set(words.split()) for words in (*ROLE_WORDS.values(), ARTICLE_WORDS)]
_ARTICLE_ROLE = 1 << len(ROLE_WORDS)
_TAG_BITS = {tag: 1 << i for i, tag in enumerate(TAGS)}
_PATH_BITS = len(_ROLES) + len(TAGS) + NAME_BUCKETS
_NUM_FLAG_FEATURES = _PATH_BITS + len(_ROLES) + len(TAGS)
NUM_FEATURES = _NUM_FLAG_FEATURES + _NUM_NUMERIC_FEATURES + len(CUES) + WORD_BUCKETS
_TEXT_TAGS = HEADING_TAGS.union(
    "p pre blockquote ul ol li dl dt dd table tbody tr td th figure figcaption".split()
)


def extract_leaf_features(pages: Sequence[Page]) -> np.ndarray:
    """Return a feature matrix with one row per leaf, in order, and :data:`NUM_FEATURES` columns."""
    outlines = [Outline(page) for page in pages]
    num_bytes = math.ceil(_NUM_FLAG_FEATURES / 8)
    packed = b"".join(
        mask.to_bytes(num_bytes, "little")
        for outline in outlines
        for mask in outline.flags()
    )
    flags = np.unpackbits(
        np.frombuffer(packed, np.uint8).reshape(-1, num_bytes),
        1,
        _NUM_FLAG_FEATURES,
        "little",
    )
    numeric = np.array(
        [row for outline in outlines for row in outline.measures()]
    ).reshape(-1, _NUM_NUMERIC_FEATURES)

    texts = pa.array([leaf.text for page in pages for leaf in page.leaves], pa.string())
    hashes, offsets = hash_words(texts)
    flat_indices = offsets_to_row_indices(offsets) * WORD_BUCKETS + (
        hashes % WORD_BUCKETS
    ).astype(np.int64)
    word_counts = np.bincount(
        flat_indices, minlength=len(flags) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    word_freqs = word_counts / (np.diff(offsets)[:, None] + 2)
    return np.hstack(
        (flags, numeric, detect_text_cues(texts), word_freqs), dtype=np.float32
    )


class Outline:
    """Subtree totals and inherited properties of each page element, computed in two passes.

    The core is the container with the most non-link text in its own blocks. Containers inside
    boilerplate are scored by the square root of that length. Since comments can be longer than the
    article, leaves are also located relative to the headline and the lead (the first body text after it).
    """

    def __init__(self, page: Page):
        self._page, size = page, len(page.elements)
        self._chars = [0.0] * size
        self._linked = [0.0] * size
        self._leaves = [0] * size
        h1_counts = [0] * size
        for leaf in page.leaves:
            self._chars[leaf.innermost] += len(leaf.text)
            self._linked[leaf.innermost] += len(leaf.text) * leaf.link_share
            self._leaves[leaf.innermost] += 1
            h1_counts[leaf.innermost] += page.elements[leaf.element].tag == "h1"
        for element in reversed(page.elements[1:]):
            for totals in (self._chars, self._linked, self._leaves, h1_counts):
                totals[element.parent] += totals[element.number]
        # An element containing an h1 and most of the text is not boilerplate, regardless of its name.
        wrappers = {
            i
            for i in range(size)
            if h1_counts[i] and 2 * self._chars[i] > self._chars[0]
        }

        self._paths = [0] * size
        self._nearest_roles = [0] * size
        self._furniture = [0] * size
        self._holders = [0] * size
        for element in page.elements[1:]:
            index, parent = element.number, element.parent
            bits = _element_bits(element.tag, element.names)
            role_bits = bits % (1 << len(_ROLES))
            self._paths[index] = self._paths[parent] | bits
            self._nearest_roles[index] = role_bits or self._nearest_roles[parent]
            is_boilerplate = role_bits & ~_ARTICLE_ROLE and index not in wrappers
            self._furniture[index] = (
                index if is_boilerplate else self._furniture[parent]
            )
            self._holders[index] = (
                self._holders[parent] if element.tag in _TEXT_TAGS else index
            )

    def marked_as_article(self) -> list[bool] | None:
        """Return a main-content label for each leaf, based on the page's ``<article>`` element.

        Return None unless there is exactly one such element and it contains main content.
        """
        articles = [
            element.number
            for element in self._page.elements
            if element.tag == "article"
        ]
        if len(articles) != 1:
            return None

        def is_main_content(leaf: Leaf) -> bool:
            in_article = (
                self._paths[leaf.innermost] >> len(_ROLES) & _TAG_BITS["article"]
            )
            is_headline = self._page.elements[leaf.element].tag == "h1"
            return bool(in_article) and (
                is_headline or self._furniture[leaf.innermost] <= articles[0]
            )

        labels = list(map(is_main_content, self._page.leaves))
        return labels if any(labels) else None

    def flags(self) -> list[int]:
        """Return a bitmask per leaf encoding its ancestor path, nearest role and own tag."""
        return [
            self._paths[leaf.innermost]
            | self._nearest_roles[leaf.innermost] << _PATH_BITS
            | _TAG_BITS.get(self._page.elements[leaf.element].tag, 1)
            << _PATH_BITS + len(_ROLES)
            for leaf in self._page.leaves
        ]

    def measures(self) -> list[tuple[float, ...]]:
        """Return each leaf's text, container, core and headline features, at roughly unit scale."""
        page = self._page
        total_chars = max(self._chars[0], 1)
        containers = self._containers()
        scores = [0.0] * len(page.elements)
        for leaf, container in zip(page.leaves, containers):
            scores[container] += len(leaf.text) * (1 - leaf.link_share)
        scores = [
            math.sqrt(chars) if boilerplate else chars
            for chars, boilerplate in zip(scores, self._furniture)
        ]
        core = max(range(len(scores)), key=scores.__getitem__)
        steps_to_core = self._steps_up_to(core)

        rows, prev_container = [], 0
        for leaf, container, position_flags in zip(
            page.leaves, containers, self._headline_places(containers)
        ):
            boilerplate, (steps, common_ancestor) = (
                self._furniture[leaf.innermost],
                steps_to_core[container],
            )
            depth_change = (
                page.elements[container].depth - page.elements[prev_container].depth
            )
            rows.append(
                (
                    min(math.log(len(leaf.text)) / 6, 1.2),
                    leaf.link_share,
                    leaf.text[-1] in '.!?"”。',
                    bool(page.title) and page.title.startswith(leaf.text[:30]),
                    "©" in leaf.text,
                    container == prev_container,
                    math.tanh(depth_change / 2),
                    self._chars[container] / total_chars,
                    self._linked[container] / max(self._chars[container], 1),
                    min(math.log1p(self._leaves[container]) / 3, 1.2),
                    scores[container] / max(scores[core], 1),
                    self._chars[boilerplate] / total_chars if boilerplate else 0.0,
                    bool(boilerplate) and steps_to_core[boilerplate][0] == 0,
                    container == core,
                    common_ancestor == core,
                    math.tanh(steps / 2),
                    *position_flags,
                )
            )
            prev_container = container
        return rows

    def _headline_places(self, containers: list[int]) -> list[tuple[bool, ...]]:
        """Return each leaf's position flags relative to the headline, lead and their common ancestor."""
        page, headline = self._page, self._headline()
        if headline is None:
            return [(False,) * 6] * len(page.leaves)
        lead = next(
            (i for i in range(headline + 1, len(page.leaves)) if self._is_running(i)),
            headline,
        )
        common_ancestors = self._steps_up_to(page.leaves[headline].element)
        article_root = page.elements[common_ancestors[page.leaves[lead].element][1]]
        branches = list(range(len(page.elements)))
        for element in page.elements[1:]:
            if common_ancestors[element.number][0] > 1:
                branches[element.number] = branches[element.parent]
        return [
            (
                i < headline,
                i == headline,
                i > headline,
                page.elements[common_ancestors[leaf.element][1]].depth
                >= article_root.depth,
                containers[i] == containers[lead],
                i > 0
                and branches[leaf.element] == branches[page.leaves[i - 1].element],
            )
            for i, leaf in enumerate(page.leaves)
        ]

    def _headline(self) -> int | None:
        """Return the leaf index of the longest heading contained in the page title.

        Fall back to an ``h1``, preferably outside boilerplate, or None if there is none.
        """
        page, candidates = self._page, []
        title = page.title if len(page.title) <= MAX_TITLE_LENGTH else ""
        for i, leaf in enumerate(page.leaves):
            tag = page.elements[leaf.element].tag
            match_length = (
                len(leaf.text) if tag in HEADING_TAGS and leaf.text in title else 0
            )
            if match_length or tag == "h1":
                candidates.append(
                    (
                        match_length,
                        not self._furniture[leaf.innermost],
                        len(leaf.text),
                        -i,
                    )
                )
        return -max(candidates)[-1] if candidates else None

    def _is_running(self, leaf_index: int) -> bool:
        leaf = self._page.leaves[leaf_index]
        is_body_text = leaf.link_share < 0.5 and not self._furniture[leaf.innermost]
        return is_body_text and len(leaf.text) >= MIN_LEAD_LENGTH

    def _containers(self) -> list[int]:
        """Return each leaf's nearest enclosing element that has multiple leaves or is boilerplate.

        Text elements such as paragraphs, lists and tables are skipped, except multi-leaf ``td`` cells.
        """
        containers = [0] * len(self._page.elements)
        for element in self._page.elements[1:]:
            i = element.number
            is_candidate = self._leaves[i] > 1 or self._furniture[i] == i
            containers[i] = (
                i
                if self._holders[i] == i and is_candidate
                else containers[element.parent]
            )
            if element.tag == "td" and self._leaves[i] > 1:
                containers[i] = i
        return [containers[leaf.element] for leaf in self._page.leaves]

    def _steps_up_to(self, target: int) -> list[tuple[int, int]]:
        """Return ``(distance, index)`` of each element's lowest common ancestor with ``target``."""
        target_path = {0}
        while target:
            target_path.add(target)
            target = self._page.elements[target].parent
        result = [(0, 0)]
        for element in self._page.elements[1:]:
            steps, ancestor = result[element.parent]
            result.append(
                (0, element.number)
                if element.number in target_path
                else (steps + 1, ancestor)
            )
        return result


@lru_cache(1 << 14)
def _element_bits(tag: str, names: str) -> int:
    """Encode an element's roles, tag and hashed name words as a bitmask.

    ``html`` and ``body`` are uninformative, so they encode to zero.
    """
    is_custom = "-" in tag
    words = (
        set()
        if tag in ("html", "body")
        else split_name_words(f"{tag} {names}" if is_custom else names)
    )
    role_bits = sum(
        1 << i
        for i, keywords in enumerate(_ROLES)
        if tag in keywords or words & keywords
    )
    name_bits = sum({1 << zlib.crc32(word.encode()) % NAME_BUCKETS for word in words})
    tag_bit = 0 if tag in ("html", "body") else _TAG_BITS.get(tag, 1)
    return role_bits | tag_bit << len(_ROLES) | name_bits << len(_ROLES) + len(TAGS)
