"""A linear-time HTML tokenizer.

As in a browser, an unclosed tag, comment or script extends to the end of the page. The standard
library parser rescans in these cases, which can take minutes on a large malformed page.
"""

import html
import re
from collections.abc import Iterator

START, END, TEXT = range(3)

_MARKUP = re.compile(
    r"""<(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)

# End-tag patterns for elements whose content is treated as text rather than markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("iframe", "script", "style", "textarea", "title")
}

# Matches overlong numeric character references for truncation. Valid code points have at most
# seven digits, and thousands of digits would exceed Python's integer string conversion limit.
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokenize_html(page: str) -> Iterator[tuple[int, str, str]]:
    """Yield (token type, lowercase tag or unescaped text, raw start-tag attributes) tuples."""
    page, pos = _OVERLONG_NUMBER.sub(r"&#\1", page), 0
    while match := _MARKUP.search(page, pos):
        if match.start() > pos:
            yield TEXT, html.unescape(page[pos : match.start()]), ""
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if match["slash"]:
            yield END, tag, ""
        elif tag:
            yield START, tag, match["rest"]
            if match["rest"][-2:] in ("/", " /", '"/', "'/"):
                yield END, tag, ""
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(page, pos).start()
                yield TEXT, html.unescape(page[match.end() : pos]), ""
    yield TEXT, html.unescape(page[pos:]), ""


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(raw_attrs)
    }
