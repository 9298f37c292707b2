"""Markup and text keywords that indicate the role of a page element.

These are only input features: the model weighs them against the rest of the page.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keywords in tags, classes, ids and role attributes that indicate boilerplate.
ROLE_WORDS = {
    "menu": (
        "breadcrumb breadcrumbs crumbs menu menubar mnu nav navbar navi navigation pager pagination "
        "skip toolbar topbar"
    ),
    "header": "banner brand hdr header logo masthead tagline",
    "footer": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar": (
        "aside blogroll complementary popular rail recommended related side sidebar teaser teasers "
        "trending widget widgets"
    ),
    "notice": (
        "alert alertdialog announcement consent cookie cookies dialog disclaimer gdpr hidden modal "
        "notice notices notification overlay paywall popup"
    ),
    "advert": (
        "ad ads adsbygoogle adsense adv advert advertisement advertising adverts promo promoted "
        "promotion sponsor sponsored sponsors"
    ),
    "form": "button form login newsletter search select signin signup subscribe subscription textarea",
    "comments": (
        "cmt cmts comment comments discussion disqus feedback guestbook reactions replies reply "
        "respond responses reviews thread"
    ),
    "extras": "author byline meta share sharing social tags",
}
ARTICLE_WORDS = "article content entry main post prose story"
# Keywords that describe an element's position or layout rather than its role.
LAYOUT_WORDS = (
    "area bar block body bottom box card col container global grid inner item layout left links list "
    "page panel reader right row section site slot sub text top unit user wrap wrapper"
)

# Regex patterns for common boilerplate text, by role.
CUES = {
    "menu": "home|log in|next page|sign in|skip to",
    "footer": "all rights reserved|copyright|impressum|imprint|powered by|privacy|terms of",
    "sidebar": "about the author|archives?|may also|more from|most read|popular|read more|related",
    "notice": "consent|cookies?|javascript|your browser",
    "advert": "advertisement|anzeige|buy now|publicidad|sponsored",
    "form": "newsletter|sign up|subscribe|your email",
    "comments": (
        "ago|comentarios?|commentaires?|comments?|kommentare?|replies|reply|responses?|said|says|wrote"
    ),
    "extras": "min read|posted|share|tags",
}

_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_KNOWN_WORDS = " ".join((*ROLE_WORDS.values(), ARTICLE_WORDS, LAYOUT_WORDS)).split()
_COMPOUND = re.compile(f"({'|'.join(_KNOWN_WORDS)})" * 2)


def split_name_words(names: str) -> set[str]:
    """Tokenize names into lowercase words, splitting compounds of two known words such as ``adbox``."""
    return {part for word in _NAME.findall(names) for part in _parts(word.lower())}


def detect_text_cues(texts: pa.Array) -> np.ndarray:
    """Return a boolean match matrix with one row per text and one column per :data:`CUES` pattern."""

    def match_pattern(values: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(
            values, rf"\b(?:{pattern})\b", ignore_case=True
        ).to_numpy(False)

    indices = np.flatnonzero(match_pattern(texts, "|".join(CUES.values())))
    candidates = texts.take(indices)
    cue_flags = np.zeros((len(texts), len(CUES)), bool)
    cue_flags[indices] = np.column_stack(
        [match_pattern(candidates, pattern) for pattern in CUES.values()]
    )
    return cue_flags


def _parts(word: str) -> tuple[str, ...]:
    match = _COMPOUND.fullmatch(word)
    return match.groups() if match and word not in _KNOWN_WORDS else (word,)
