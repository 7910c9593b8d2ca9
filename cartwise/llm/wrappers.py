"""Wrapper induction: infer union-free regular expressions over tags by aligning pages (Crescenzi et al., 2001).

One page provides the initial expression. Aligning it with the next resolves every mismatch: differing
texts become a slot, recurring tags become a repeated group, and tags missing from one side become
optional. The resulting wrapper also tracks usage statistics for each slot.
"""

import re
from collections import Counter
from collections.abc import Container, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

from cartwise.llm import markup

TEXT, REPEAT, PAGE = "#text", "+", "#page"
# Label prefix for elements whose tag or attributes mark them as boilerplate.
BOILERPLATE = "!"

# Tag names and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe label menu nav noscript object select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar".split()
)
# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Without a class or id, these are labelled by their first child, as in ``div>p``.
_GENERIC_CONTAINER_TAGS = frozenset({"div", "section", "table", "td", "tr"})
_IGNORED_TAGS = markup.VOID_TAGS | {"html", "head", "body"}
# Deeper elements are flattened into their parent, unless they mark boilerplate or article content.
_MAX_DEPTH = 60
_ARTICLE_TAGS = frozenset({"article", "h1", "main"})
# From this depth on, boilerplate becomes a sibling of its enclosing marked element, to bound recursion.
_MAX_MARKED_DEPTH = 90
# Lookback limit for repeat detection: a tag that recurs after more parts than this is kept separate.
_MAX_PERIOD = 32


class Usage(NamedTuple):
    """Usage statistics for a slot across pages. ``text_hash`` is None if the text varies between pages."""

    pages: int
    chars: int
    link_chars: int
    text_hash: int | None

    def plus(self, other: "Usage") -> "Usage":
        """Return the combined statistics for both sets of pages."""
        shared_hash = self.text_hash if self.text_hash == other.text_hash else None
        return Usage(
            self.pages + other.pages,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            shared_hash,
        )


class Pattern:
    """A node in the pattern tree: an element, a text slot or a repeated group.

    In a parsed page, each slot stores ``blocks`` as ``(position, text, link_chars)`` tuples.
    """

    __slots__ = ("label", "parts", "optional", "usage", "blocks")

    def __init__(
        self,
        label: str,
        parts: list["Pattern"],
        optional: bool = False,
        usage: Usage | None = None,
    ):
        self.label = label
        self.parts = parts
        self.optional = optional
        self.usage = usage
        self.blocks = []

    def __str__(self) -> str:
        inner = " ".join(map(str, self.parts))
        rendered = {TEXT: TEXT, REPEAT: f"({inner})+"}.get(
            self.label, f"<{self.label} {inner}>"
        )
        return f"{rendered}?" if self.optional else rendered

    def members(self) -> list["Pattern"]:
        """Return the parts of a repeated group, or ``[self]`` for any other node."""
        return self.parts if self.label == REPEAT else [self]

    def children(self) -> list["Pattern"]:
        """Return the direct child elements and slots, flattening repeated groups."""
        return [member for part in self.parts for member in part.members()]

    def walk(self) -> Iterator["Pattern"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (pattern := stack.pop())
            stack += reversed(pattern.parts)

    def slots(self) -> list["Pattern"]:
        """Return the text slots of this subtree in document order."""
        return [pattern for pattern in self.walk() if pattern.label == TEXT]

    def names(self) -> set[str]:
        """Return the labels in this subtree that include a class or id."""
        return {pattern.label for pattern in self.walk() if "." in pattern.label}

    def to_lists(self) -> list:
        """Serialise the pattern to JSON-compatible nested lists, omitting ``blocks``."""
        return [
            self.label,
            [part.to_lists() for part in self.parts],
            int(self.optional),
            self.usage,
        ]

    @staticmethod
    def from_lists(serialised: list) -> "Pattern":
        """Deserialise a pattern from the output of :meth:`to_lists`."""
        label, parts, optional, usage = serialised
        return Pattern(
            label,
            [Pattern.from_lists(part) for part in parts],
            bool(optional),
            usage and Usage(*usage),
        )


def _align_sequences(
    left: list[Pattern], right: list[Pattern]
) -> list[tuple[int, int]]:
    """Return aligned index pairs, keying each right part by the first left part that shares a label with it."""
    left_keys = [part.members()[0].label for part in left]
    key_by_label = {
        member.label: key
        for part, key in zip(left[::-1], left_keys[::-1])
        for member in part.members()
    }
    right_keys = [
        next(
            (key_by_label[m.label] for m in part.members() if m.label in key_by_label),
            None,
        )
        for part in right
    ]
    if left_keys == right_keys:
        return list(enumerate(range(len(left_keys))))
    blocks = SequenceMatcher(
        None, left_keys, right_keys, autojunk=False
    ).get_matching_blocks()
    return [
        (left_idx + offset, right_idx + offset)
        for left_idx, right_idx, size in blocks
        for offset in range(size)
    ]


def _append_part(sequence: list[Pattern], part: Pattern) -> None:
    """Append a part. If its label recurs, collapse everything from the earlier occurrence into a repeated group.

    Group members may appear in any combination. A container without a class or id is weak evidence of
    repetition, so it collapses only with an adjacent part or an existing group, or on its fourth occurrence.
    """
    labels = {member.label for member in part.members()}
    occurrences = 1
    for idx in reversed(range(max(len(sequence) - _MAX_PERIOD, 0), len(sequence))):
        shared_labels = [
            member.label for member in sequence[idx].members() if member.label in labels
        ]
        if not shared_labels:
            continue
        occurrences += 1
        is_named = any(">" not in label for label in shared_labels)
        if (
            is_named
            or idx == len(sequence) - 1
            or sequence[idx].label == REPEAT
            or occurrences == 4
        ):
            group = Pattern(REPEAT, sequence[idx].members())
            optional = sequence[idx].optional
            for next_part in [*sequence[idx + 1 :], part]:
                optional &= next_part.optional
                generalise(group, next_part)
            group.optional, sequence[idx:] = optional, [group]
            return
    sequence.append(part)


def generalise(wrapper: Pattern, other: Pattern) -> Pattern:
    """Generalise ``wrapper`` to also match everything ``other`` matches. May mutate both arguments."""
    if REPEAT in (wrapper.label, other.label):
        group = (
            wrapper
            if wrapper.label == REPEAT
            else Pattern(REPEAT, [wrapper], wrapper.optional)
        )
        other_members = {member.label: member for member in other.members()}
        for member in group.parts:
            if member.label in other_members:
                generalise(member, other_members.pop(member.label))
            else:
                member.optional = True
        for member in other_members.values():
            member.optional = True
            group.parts.append(member)
        wrapper = group
    elif wrapper.label == TEXT:
        wrapper.blocks += other.blocks
        wrapper.usage = wrapper.usage and wrapper.usage.plus(other.usage)
    elif (
        len(wrapper.parts) == len(other.parts) == 1
        and wrapper.parts[0].label == other.parts[0].label
    ):
        generalise(wrapper.parts[0], other.parts[0])
    else:
        parts, start, other_start = wrapper.parts, 0, 0
        wrapper.parts = []
        for idx, other_idx in [
            *_align_sequences(parts, other.parts),
            (len(parts), len(other.parts)),
        ]:
            for unmatched in parts[start:idx] + other.parts[other_start:other_idx]:
                unmatched.optional = True
                _append_part(wrapper.parts, unmatched)
            if idx < len(parts):
                _append_part(
                    wrapper.parts, generalise(parts[idx], other.parts[other_idx])
                )
            start, other_start = idx + 1, other_idx + 1
    wrapper.optional |= other.optional
    return wrapper


def match(wrapper: Pattern, page: Pattern) -> None:
    """Copy usage statistics to each page slot from its matching wrapper slot, if there is one."""
    page.usage = wrapper.usage or page.usage
    children_by_label = {
        member.label: member for member in reversed(wrapper.children())
    }
    aligned = {
        page_idx: wrapper.parts[idx]
        for idx, page_idx in _align_sequences(wrapper.parts, page.parts)
    }
    for idx, part in enumerate(page.parts):
        aligned_by_label = (
            {member.label: member for member in aligned[idx].members()}
            if idx in aligned
            else {}
        )
        for member in part.members():
            if matched := aligned_by_label.get(member.label) or children_by_label.get(
                member.label
            ):
                match(matched, member)


def anonymise(page: Pattern, labels: Container[str]) -> list[Pattern]:
    """Relabel elements with the given labels as ``<tag>.<index>`` in place and return them.

    The index numbers the distinct matching labels among siblings with the same tag.
    """
    renamed = []
    for parent in page.walk():
        indices_by_tag = {}
        for child in parent.children() if parent.label != REPEAT else ():
            if child.label in labels:
                tag = child.label.partition(".")[0]
                label_indices = indices_by_tag.setdefault(tag, {})
                child.label = (
                    f"{tag}.{label_indices.setdefault(child.label, len(label_indices))}"
                )
                renamed.append(child)
    return renamed


def _build_label(name: str, source: str, in_article: bool) -> str:
    """Build a label from the tag name and its first class, id or role, stripping page-specific digits."""
    attrs = markup.parse_attributes(source) if len(source) > len(name) + 2 else {}
    identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    is_boilerplate = (
        (name in _BOILERPLATE_TAGS and not (name == "header" and in_article))
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
        or any(
            word.lower() in _BOILERPLATE_WORDS
            for word in re.findall("[A-Z]*[a-z]*", identifiers)
        )
    )
    return BOILERPLATE * is_boilerplate + ".".join(
        [name, *re.sub(r"[\d>]+", "", identifiers).split()[:1]]
    )


def _open_element(
    name: str, label: str, parent: Pattern, ancestors: tuple
) -> tuple[Pattern, tuple]:
    """Return the element that receives a new tag's content and its ancestors, applying the depth limits."""
    depth = len(ancestors) + 1
    if (
        depth >= _MAX_DEPTH
        and not label.startswith(BOILERPLATE)
        and name not in _ARTICLE_TAGS
    ):
        return parent, ancestors
    if depth < _MAX_MARKED_DEPTH:
        return Pattern(label, []), (*ancestors, parent)
    if label.startswith(BOILERPLATE):
        return Pattern(label, []), ancestors
    return parent, ancestors


def parse(page: str) -> Pattern:
    """Parse an HTML page into a pattern, omitting inline tags and elements without text."""
    # One stack entry per open tag: (tag name, element receiving its content, that element's ancestors).
    stack = [("", Pattern(PAGE, []), ())]
    open_counts = Counter()
    fragments, link_chars, link_depth = [], 0, 0

    def close_element() -> str:
        name, element, ancestors = stack.pop()
        open_counts[name] -= 1
        if element.parts and element is not stack[-1][1]:
            if element.label in _GENERIC_CONTAINER_TAGS:
                first_child = element.children()[0]
                is_link = first_child.label == TEXT and 2 * first_child.blocks[0][
                    2
                ] > len(first_child.blocks[0][1])
                element.label += ">" + (
                    "a" if is_link else first_child.label.partition(">")[0]
                )
            _append_part(ancestors[-1].parts, element)
        return name

    for position, (text, name, source) in enumerate(markup.tokens(page)):
        if text:
            fragments.append(text)
            link_chars += len(text.strip()) if link_depth else 0
        tag = name.lstrip("/")
        if tag == "a":
            link_depth = len(stack) if name == "a" and "href" in source.lower() else 0
        if not tag or tag[0] == "#":
            continue
        opens_element = name == tag and name not in _IGNORED_TAGS
        label = (
            _build_label(name, source, open_counts["article"] > 0)
            if opens_element
            else ""
        )
        if (
            tag in markup.INLINE_TAGS
            and not open_counts[tag]
            and not label.startswith(BOILERPLATE)
        ):
            continue

        if fragments and (line := markup.normalize_block_text(fragments)):
            slot = Pattern(TEXT, [])
            slot.blocks.append((position, line, min(link_chars, len(line))))
            _append_part(stack[-1][1].parts, slot)
        fragments, link_chars = [], 0
        if label:
            while name not in markup.INLINE_TAGS and (
                stack[-1][0] == "p" or stack[-1][0] in _IMPLIED_END_TAGS.get(name, ())
            ):
                close_element()
            if not (name == "svg" and source.endswith("/>")):
                stack.append((name, *_open_element(name, label, *stack[-1][1:])))
                open_counts[name] += 1
        elif name != tag and open_counts[tag]:
            while close_element() != tag:
                pass
        link_depth *= len(stack) >= link_depth
    while len(stack) > 1:
        close_element()
    return stack[0][1]
