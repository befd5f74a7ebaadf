"""Wrapper induction: infer union-free regular expressions over tags and text by aligning the pages of one site.

Implements the method of Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web
Sites" (2001). One page serves as the initial wrapper, and each subsequent page is aligned with it. A text mismatch
turns a constant into a slot. A tag mismatch is resolved as a repeated group if possible, and otherwise as an optional
group. Patterns have no alternation, so alignment never backtracks.
"""

import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from tillhouse.llm.html_tokens import BOILERPLATE_MARKER, TextBlock, Token, get_tag

TEXT_LABEL = "#text"
# Layout tags that carry no semantic information about their content.
CONTAINER_TAGS = frozenset(["div", "section", "table", "td"])

# Deeper elements are flattened into their ancestor at this depth.
_MAX_DEPTH = 64
# Maximum number of siblings in a repeated group and in an optional group, respectively.
_MAX_REPEAT_LENGTH = 4
_MAX_OPTIONAL_LENGTH = 32
_MAX_SIZE_RATIO = 3


class Pattern(NamedTuple):
    """A text node, an element with child `parts`, or a sibling group labelled with its members' labels in parentheses.

    A text node tracks the number of `pages` it occurred on, its total `chars` and `linked` characters across them, and
    a checksum while it remains `constant`. `matched` holds the current page's block indices as nested tuples.
    """

    label: str
    parts: tuple["Pattern", ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    linked: int = 0
    constant: int | None = None
    matched: tuple = ()

    def __str__(self) -> str:
        inner = " ".join(map(str, self.parts))
        if self.label == TEXT_LABEL:
            body = "SLOT" if self.constant is None else "CONSTANT"
        else:
            body = (
                f"({inner})"
                if _is_group(self)
                else f"<{self.label.partition('>')[0].rstrip('.')}>[{inner}]"
            )
        return body + ("", "?", "+", "*")[self.optional + 2 * self.repeated]


def _is_group(pattern: Pattern) -> bool:
    return pattern.label.startswith("(")


def _make_group(parts: Sequence[Pattern]) -> Pattern:
    return _make_parent_pattern(f"({' '.join(part.label for part in parts)})", parts)


def _make_parent_pattern(label: str, parts: Sequence[Pattern]) -> Pattern:
    matched = tuple(part.matched for part in parts if part.matched)
    return Pattern(
        label, tuple(parts), chars=sum(part.chars for part in parts), matched=matched
    )


def build_page_pattern(tokens: Iterable[Token]) -> tuple[Pattern, list[str]]:
    """Return a page's wrapper, with matching adjacent siblings collapsed into repeats, and its text blocks."""
    texts = []
    open_elements = [("page.", [])]
    excess_depth = 0
    for token in tokens:
        if isinstance(token, TextBlock):
            checksum = zlib.crc32(token.text.encode())
            text_node = Pattern(
                TEXT_LABEL,
                (),
                False,
                False,
                1,
                len(token.text),
                token.linked,
                checksum,
                (len(texts),),
            )
            _append_sibling(open_elements[-1][1], text_node)
            texts.append(token.text)
        elif excess_depth or (token and len(open_elements) > _MAX_DEPTH):
            excess_depth += 1 if token else -1
        elif token:
            open_elements.append((token, []))
        else:
            label, parts = open_elements.pop()
            if parts:
                _append_sibling(
                    open_elements[-1][1],
                    _make_parent_pattern(_disambiguate_label(label, parts), parts),
                )
    return _make_parent_pattern(*open_elements[0]), texts


def _disambiguate_label(label: str, parts: Sequence[Pattern]) -> str:
    """Append the first child's tag to a layout container's label, so containers match only if those tags do too."""
    is_container = get_tag(label) in CONTAINER_TAGS and not label.endswith(
        BOILERPLATE_MARKER
    )
    return f"{label}>{get_tag(parts[0].label).lstrip('(')}" if is_container else label


def _can_repeat(one: Pattern, other: Pattern) -> bool:
    """Return whether two siblings can be merged into a repeat.

    Simple containers of very different sizes, such as an article and a notice, are kept separate.
    """
    if one.label != other.label:
        return False
    is_simple_container = (
        len(one.parts) == 1
        and one.parts[0].label != TEXT_LABEL
        and get_tag(one.label) in CONTAINER_TAGS
    )
    smaller, larger = sorted([one.chars, other.chars])
    return (
        one.repeated or not is_simple_container or larger <= _MAX_SIZE_RATIO * smaller
    )


def _append_sibling(siblings: list[Pattern], new_sibling: Pattern) -> None:
    """Append a sibling, and collapse the tail of the list if it repeats the preceding siblings."""
    if siblings and _can_repeat(siblings[-1], new_sibling):
        siblings[-1] = aligned(siblings[-1], new_sibling, same_page=True, repeats=True)
        return
    siblings.append(new_sibling)
    for length in range(2, min(_MAX_REPEAT_LENGTH, len(siblings) - 1) + 1):
        previous = siblings[-length - 1]
        if (
            previous.parts[-1] if _is_group(previous) else previous
        ).label != new_sibling.label:
            continue
        tail_group = _make_group(siblings[-length:])
        previous_length = 1 if _is_group(previous) else length
        previous_group = (
            previous
            if _is_group(previous)
            else _make_group(siblings[-2 * length : -length])
        )
        if previous_group.label == tail_group.label:
            siblings[-length - previous_length :] = [
                aligned(previous_group, tail_group, same_page=True, repeats=True)
            ]
            return


def aligned(
    one: Pattern, other: Pattern, same_page: bool = False, repeats: bool = False
) -> Pattern:
    """Merge two patterns with the same label into one that matches everything either of them matches."""
    # Text that repeats within a page is constant if the whole sequence is the same on every page.
    if same_page and one.label == TEXT_LABEL:
        constant = hash((one.constant, other.constant))
    else:
        constant = one.constant if one.constant == other.constant else None
    return Pattern(
        one.label,
        tuple(_align_parts(one.parts, other.parts, same_page)),
        one.optional or other.optional,
        one.repeated or other.repeated or repeats,
        1 if same_page else one.pages + other.pages,
        one.chars + other.chars,
        one.linked + other.linked,
        constant,
        (
            (one.matched, other.matched)
            if one.matched and other.matched
            else one.matched or other.matched
        ),
    )


def _align_parts(
    left_parts: Sequence[Pattern], right_parts: Sequence[Pattern], same_page: bool
) -> Iterator[Pattern]:
    left_index = right_index = 0
    while left_index < len(left_parts) and right_index < len(right_parts):
        left = left_parts[left_index]
        right = right_parts[right_index]
        if left.label == right.label:
            yield aligned(left, right, same_page)
            left_index = left_index + 1
            right_index = right_index + 1
        elif occurrence := _match_group_occurrence(left, right_parts, right_index):
            yield aligned(left, occurrence, same_page)
            left_index = left_index + 1
            right_index = right_index + len(occurrence.parts)
        elif occurrence := _match_group_occurrence(right, left_parts, left_index):
            yield aligned(occurrence, right, same_page)
            left_index = left_index + len(occurrence.parts)
            right_index = right_index + 1
        else:
            # Look ahead on each side for the other side's next tag, and mark the shorter skipped run as optional.
            left_skip = _distance_to_label(right, left_parts, left_index)
            right_skip = _distance_to_label(left, right_parts, right_index)
            if right_skip and not 0 < left_skip <= right_skip:
                yield from _mark_optional(
                    right_parts[right_index : right_index + right_skip]
                )
                right_index += right_skip
            else:
                yield from _mark_optional(
                    left_parts[left_index : left_index + (left_skip or 1)]
                )
                left_index += left_skip or 1
                if not left_skip:
                    yield from _mark_optional([right])
                    right_index += 1
    if left_index < len(left_parts) or right_index < len(right_parts):
        yield from _mark_optional(
            [*left_parts[left_index:], *right_parts[right_index:]]
        )


def _match_group_occurrence(
    group: Pattern, siblings: Sequence[Pattern], start: int
) -> Pattern | None:
    """Return the siblings beginning at `start` as one occurrence of `group`, or None if they do not match it."""
    if (
        _is_group(group)
        and (
            occurrence := _make_group(siblings[start : start + len(group.parts)])
        ).label
        == group.label
    ):
        return occurrence
    return None


def _distance_to_label(target: Pattern, siblings: Sequence[Pattern], start: int) -> int:
    """Return the distance from `start` to the next sibling with the target's label, or 0 if not in lookahead range."""
    lookahead = siblings[start : start + _MAX_OPTIONAL_LENGTH + 1]
    return next(
        (
            distance
            for distance, sibling in enumerate(lookahead)
            if sibling.label == target.label
        ),
        0,
    )


def _mark_optional(patterns: Iterable[Pattern]) -> Iterator[Pattern]:
    return (
        pattern if pattern.optional else pattern._replace(optional=True)
        for pattern in patterns
    )


def get_matched_blocks(pattern: Pattern) -> list[int]:
    """Return the indices of the blocks that a pattern matched on the current page."""
    block_indices, stack = [], [pattern.matched]
    while stack:
        for entry in stack.pop():
            (stack if isinstance(entry, tuple) else block_indices).append(entry)
    return block_indices


def form_of(pattern: Pattern) -> str:
    """Return a pattern's structural signature: its tags and quantifiers, without text content.

    Patterns with the same signature align the same way in any order.
    """
    return f"{pattern.label}{pattern.optional + 2 * pattern.repeated}[{''.join(map(form_of, pattern.parts))}]"


def size_of(pattern: Pattern) -> int:
    """Count the text nodes, elements and groups in a pattern."""
    return 1 + sum(map(size_of, pattern.parts))


def encode(pattern: Pattern) -> bytes:
    """Serialize a pattern to compressed JSON, omitting `matched`."""

    def to_list(part: Pattern) -> list:
        return [part.label, list(map(to_list, part.parts)), *part[2:-1]]

    return zlib.compress(json.dumps(to_list(pattern)).encode())


def decode(encoded: bytes) -> Pattern:
    """Deserialize a pattern from the output of `encode`."""

    def from_list(fields: list) -> Pattern:
        return Pattern(fields[0], tuple(map(from_list, fields[1])), *fields[2:])

    return from_list(json.loads(zlib.decompress(encoded)))
