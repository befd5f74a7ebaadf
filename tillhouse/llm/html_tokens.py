"""Tokenize HTML into a balanced stream of block-level tags and text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Suffix added to an element's label when its tag or attributes identify it as boilerplate.
BOILERPLATE_MARKER = "!"

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?=[\s=]|$)|aria-hidden=["']?true|display:\s*none""", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+|\d{3,}$|[^\w-]")

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
# Prefixes that mark a name as a modifier (e.g. has-sidebar) rather than the element's purpose.
_MODIFIER_PREFIXES = frozenset("category has no tag with without".split())
# Container tags enclose text blocks, while break tags only end one. All other tags are treated as inline.
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    """address article blockquote caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup li main ol p pre section summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset("body br head hr html tbody tfoot thead".split())
# Maps a start tag to the open elements it implicitly closes. Other start tags close only a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}


class TextBlock(NamedTuple):
    """Decoded, whitespace-normalized text between block-level tags, with the number of characters inside links."""

    text: str
    linked: int


# An opening element's label, a text block, or None for a closing element.
Token = str | TextBlock | None


def tokenize(page: str) -> Iterator[Token]:
    """Yield a page's tokens, skipping comments, scripts and styles and inserting missing end tags."""
    open_tags, depth_by_tag = [], Counter()
    for item in _iter_tags_and_blocks(page):
        if isinstance(item, TextBlock):
            yield item
            continue
        is_end_tag, tag, attributes = item
        target_depth = depth_by_tag[tag] - 1
        implied_ends = _IMPLIED_END_TAGS.get(tag, {"p"})
        while open_tags and (
            depth_by_tag[tag] > target_depth >= 0
            if is_end_tag
            else open_tags[-1] in implied_ends
        ):
            depth_by_tag[open_tags.pop()] -= 1
            yield None
        if not is_end_tag:
            open_tags.append(tag)
            depth_by_tag[tag] += 1
            yield _build_label(tag, attributes)
    yield from [None] * len(open_tags)


def get_tag(label: str) -> str:
    """Return the tag name from an element label."""
    return label.partition(".")[0]


def _iter_tags_and_blocks(page: str) -> Iterator[tuple[bool, str, str] | TextBlock]:
    fragments = []
    link_chars = 0
    in_link = False
    position = 0
    for match in _MARKUP_PATTERN.finditer(page + "<br>"):
        if match.start() > position:
            fragments.append(html.unescape(page[position : match.start()]))
            link_chars += in_link * len(fragments[-1].strip())
        position = match.end()
        _, closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
        if tag in _CONTAINER_TAGS or tag in _BREAK_TAGS or position > len(page):
            if text := " ".join("".join(fragments).split()):
                yield TextBlock(text, min(link_chars, len(text)))
                in_link = False
            fragments, link_chars = [], 0
            if tag in _CONTAINER_TAGS:
                yield bool(closing_slash), tag, attributes


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its first class, id or role name, stripping page-specific numbers."""
    if not attributes:
        return f"{tag}.{BOILERPLATE_MARKER * (tag in _BOILERPLATE_TAGS)}"
    names = [
        name
        for _, *values in _NAMING_ATTRIBUTE_PATTERN.findall(attributes)
        for name in "".join(values).split()
    ]
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or _HIDDEN_PATTERN.search(attributes)
        or any(map(_is_boilerplate_name, names))
    )
    return f"{tag}.{_SERIAL_NUMBER_PATTERN.sub('', names[0]) if names else ''}{BOILERPLATE_MARKER * bool(is_boilerplate)}"


def _is_boilerplate_name(name: str) -> bool:
    words = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
    return (
        not _BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in _MODIFIER_PREFIXES
    )
