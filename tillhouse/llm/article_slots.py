"""Identify which text slots of a wrapper contain the article.

Classification uses site-wide statistics: which slots are constant, their link density, and their average length per
page. A page with a short article and a long teaser is therefore extracted like the other pages of its site.
"""

from collections.abc import Iterable, Iterator

from tillhouse.llm.html_tokens import BOILERPLATE_MARKER, get_tag
from tillhouse.llm.wrappers import TEXT_LABEL, Pattern, get_matched_blocks

# Constant text is template text if it appears on at least this many pages and this fraction of the site's pages.
MIN_TEMPLATE_PAGES = 3
_TEMPLATE_SHARE = 0.25
# Narrow the article region to a child with at least the dominant share of its parent's non-link text, unless the
# parent's own paragraphs exceed the minor share.
_DOMINANT_SHARE = 0.6
_MINOR_SHARE = 0.15
# Weights of template text and repeated records (such as teasers and comments) relative to other text.
_TEMPLATE_WEIGHT = 0.05
_RECORD_WEIGHT = 0.2

_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
# Elements that are article content rather than article containers.
_ARTICLE_CONTENT_TAGS = _SUBHEADING_TAGS | {
    TEXT_LABEL,
    *"blockquote dl figure h1 ol p pre ul".split(),
}


def find_article_blocks(wrapper: Pattern) -> list[int]:
    """Return the sorted indices of the article's blocks, given a wrapper aligned with the current page."""
    # The current page was counted twice: once during wrapper inference and again during alignment.
    page = _prune_to_page(
        wrapper, 1 + max(MIN_TEMPLATE_PAGES, _TEMPLATE_SHARE * wrapper.pages)
    )
    cleaned_page = _remove_boilerplate(page, _avg_non_link_chars(page))
    region = _find_article_region(cleaned_page)
    texts = list(_iter_content_texts(region))
    # If a site has only duplicates of one article, all its text looks like template text but must still be kept.
    is_all_template = all(map(_is_template, texts))

    def get_content_blocks(candidates: Iterable[Pattern]) -> set[int]:
        content_texts = (
            text for text in candidates if is_all_template or not _is_template(text)
        )
        return {index for text in content_texts for index in get_matched_blocks(text)}

    body_blocks = get_content_blocks(texts)
    if headline_blocks := [
        index
        for headline in _find_elements(region, "h1")
        for index in get_matched_blocks(headline)
    ]:
        return sorted(body_blocks.union(headline_blocks))

    def find_blocks_before_body(tag: str, root: Pattern) -> list[int]:
        non_link_texts = (
            text
            for element in _find_elements(root, tag)
            for text in _iter_content_texts(element)
            if text.linked < text.chars
        )
        body_start = min(body_blocks, default=0)
        return [
            index for index in get_content_blocks(non_link_texts) if index < body_start
        ]

    # The headline and lead paragraph are often in a separate element above the body.
    if (headline := max(find_blocks_before_body("h1", page), default=None)) is not None:
        body_blocks |= {
            headline,
            *(
                index
                for index in find_blocks_before_body("p", cleaned_page)
                if index > headline
            ),
        }
    return sorted(body_blocks)


def _prune_to_page(pattern: Pattern, min_template_pages: float) -> Pattern:
    """Keep the patterns matched by the current page. Text stays constant only if seen on enough pages."""
    if pattern.label == TEXT_LABEL:
        keep_unchanged = pattern.constant is None or pattern.pages >= min_template_pages
        return pattern if keep_unchanged else pattern._replace(constant=None)
    return pattern._replace(
        parts=tuple(
            _prune_to_page(child, min_template_pages)
            for child in pattern.parts
            if child.matched
        )
    )


def _find_elements(pattern: Pattern, tag: str) -> Iterator[Pattern]:
    """Yield the outermost descendant patterns with the given tag."""
    for child in pattern.parts:
        yield from (
            [child] if get_tag(child.label) == tag else _find_elements(child, tag)
        )


def _is_template(text: Pattern) -> bool:
    return text.constant is not None


def _has_fixed_heading(pattern: Pattern) -> bool:
    """Return whether the pattern has variable text under a constant subheading, as in comment or teaser sections."""
    if (
        len(pattern.parts) < 2
        or get_tag(pattern.parts[0].label) not in _SUBHEADING_TAGS
    ):
        return False
    return all(map(_is_template, pattern.parts[0].parts)) and not all(
        map(_is_template, _find_elements(pattern, TEXT_LABEL))
    )


def _is_paragraph_run(pattern: Pattern) -> bool:
    """Return whether the pattern is a repeated, text-only `p` element or a `div` used as one."""
    is_text_only = [child.label for child in pattern.parts] == [TEXT_LABEL]
    return pattern.repeated and is_text_only and get_tag(pattern.label) in ("p", "div")


def _avg_non_link_chars(pattern: Pattern) -> float:
    """Return the pattern's average non-link character count per page, down-weighting template text and records."""
    if pattern.label == TEXT_LABEL:
        return (
            (pattern.chars - pattern.linked)
            / pattern.pages
            * (_TEMPLATE_WEIGHT if _is_template(pattern) else 1)
        )
    is_record = (
        pattern.repeated
        and len(pattern.parts) > 1
        and get_tag(pattern.label) in ("article", "div", "li")
    )
    return sum(map(_avg_non_link_chars, pattern.parts)) * (
        _RECORD_WEIGHT if is_record or _has_fixed_heading(pattern) else 1
    )


def _remove_boilerplate(pattern: Pattern, page_non_link_chars: float) -> Pattern:
    """Remove elements marked as boilerplate (menus, ads, etc.), unless they clearly contain the article."""

    def should_keep(child: Pattern) -> bool:
        if not child.label.endswith(BOILERPLATE_MARKER):
            return True
        return 2 * _avg_non_link_chars(child) > page_non_link_chars and any(
            any(_find_elements(child, tag)) for tag in ("h1", "main")
        )

    if not pattern.parts:
        return pattern
    return pattern._replace(
        parts=tuple(
            _remove_boilerplate(child, page_non_link_chars)
            for child in pattern.parts
            if should_keep(child)
        )
    )


def _find_article_region(page: Pattern) -> Pattern:
    """Return the main `article` element, falling back to the smallest element with most of the non-link text."""
    region = max(_find_elements(page, "main"), key=_avg_non_link_chars, default=page)
    article = max(
        _find_elements(region, "article"), key=_avg_non_link_chars, default=None
    )
    if article and (
        any(_find_elements(article, "h1"))
        or _avg_non_link_chars(article) >= _MINOR_SHARE * _avg_non_link_chars(region)
    ):
        return article
    while region.parts:
        largest_child = max(region.parts, key=_avg_non_link_chars)
        total_chars = sum(map(_avg_non_link_chars, region.parts))
        is_container = get_tag(
            largest_child.label
        ) not in _ARTICLE_CONTENT_TAGS and not largest_child.label.startswith("(")
        has_body = (
            sum(map(_avg_non_link_chars, filter(_is_paragraph_run, region.parts)))
            > _MINOR_SHARE * total_chars
        )
        if (
            has_body
            or not is_container
            or _avg_non_link_chars(largest_child) < _DOMINANT_SHARE * total_chars
        ):
            break
        region = largest_child
    return region


def _iter_content_texts(region: Pattern) -> Iterator[Pattern]:
    """Yield a region's text slots, skipping sections with a fixed heading and link-heavy lists and containers."""
    for child in region.parts:
        if child.label == TEXT_LABEL:
            if (
                2 * child.linked <= child.chars
                or get_tag(region.label) in _ARTICLE_CONTENT_TAGS
            ):
                yield child
        elif not _has_fixed_heading(child):
            yield from _iter_content_texts(child)
