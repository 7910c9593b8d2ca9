"""Tokenise possibly malformed HTML into a stream of tags and text."""

import html
import re
from collections.abc import Iterator

# Inline elements do not break a line of text; void elements have no content.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP_PATTERN = re.compile(
    r"""(<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title)(?=[\s>]).*?(?:</\2\s*>|\Z)
      | (/?[a-z][^\s/>]*)(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*(?:>|\Z)
      | [!?][^>]*(?:>|\Z)
    ))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""\s([^\s=>/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


def tokens(page_html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (preceding text, lowercase name, source) for each tag. Closing tag names start with a slash.

    Comments and declarations have an empty name. For ``script``, ``style``, ``textarea`` and ``title``,
    the source includes the content and end tag, and the name is prefixed with ``#``. A synthetic
    ``/html`` tag follows the trailing text.
    """
    parts = iter([*_MARKUP_PATTERN.split(page_html), "", None, "/html"])
    for text, tag_source, raw_text_tag, tag_name in zip(parts, parts, parts, parts):
        yield text, (
            tag_name or raw_text_tag and f"#{raw_text_tag}" or ""
        ).lower(), tag_source


def parse_attributes(tag_source: str) -> dict[str, str]:
    """Return a tag's attributes keyed by lowercase name, with character references decoded."""
    return {
        name.lower(): decoded("".join(value))
        for name, *value in _ATTRIBUTE_PATTERN.findall(tag_source)
    }


def decoded(text: str) -> str:
    """Decode the HTML character references in ``text``."""
    return (
        html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        if "&" in text
        else text
    )


def normalize_block_text(fragments: list[str]) -> str:
    """Decode and concatenate a block's text fragments, then trim and collapse whitespace."""
    return " ".join("".join(map(decoded, fragments)).split())
