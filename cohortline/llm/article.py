"""Extract a page's article text, given the lines that it shares with another page.

Diffing alone misses boilerplate that varies between pages, such as ads and comments, and would
remove a paragraph that two articles happen to share. The HTML markup is used to resolve both cases.
"""

import re
from collections.abc import Set
from itertools import accumulate
from typing import NamedTuple

from cohortline.llm.markup import Element, Page, parse_attributes, collapse_whitespace

_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
# Words in class names, ids and roles that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

# Content levels: how strongly the markup declares an element to be the page's content.
_MAIN, _ARTICLE = 1, 2

_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "class|id|role|hidden|style|itemprop", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?:\b|_)(?:has|no|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _ElementContext(NamedTuple):
    """Inherited element state: the nearest enclosing boilerplate element, the content level and the link flag."""

    furniture: Element | None = None
    declared: int = 0
    is_link: bool = False


def _resolve_context(
    element: Element, parent_context: _ElementContext
) -> _ElementContext:
    tag = element.tag
    attrs = (
        parse_attributes(element.source)
        if _RELEVANT_ATTRIBUTE_PATTERN.search(element.source)
        and tag not in ("html", "body")
        else {}
    )
    markers = {tag} & _BOILERPLATE_TAGS
    if attrs:
        # Ignore heading ids, which are generated from the heading text.
        attr_names = ("class", "role") if tag in _HEADINGS else ("class", "role", "id")
        attr_text = _STATE_CLASS_PATTERN.sub(
            "", " ".join(attrs.get(name, "") for name in attr_names)
        )
        markers |= _BOILERPLATE_WORDS.intersection(
            map(str.lower, _NAME_TOKEN_PATTERN.findall(attr_text))
        )
        if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
            markers.add("hidden")
    if markers and not (parent_context.declared == _ARTICLE and markers == {"header"}):
        return parent_context._replace(furniture=element)
    if tag == "article" or attrs.get("itemprop") == "articleBody":
        return parent_context._replace(declared=_ARTICLE)
    if tag == "main" or attrs.get("role") == "main":
        return _ElementContext(None, max(_MAIN, parent_context.declared))
    return (
        parent_context._replace(is_link=True)
        if tag == "a" and "href" in element.source.lower()
        else parent_context
    )


class _ContentLine(NamedTuple):
    text: str
    block: Element
    declared: int
    is_links: bool


def _extract_content_lines(page: Page, shared: Set[int]) -> dict[int, _ContentLine]:
    """Return non-boilerplate text by line number, including the page's own headline wherever it appears."""
    contexts = {None: _ElementContext()}
    for element in page.elements:
        contexts[element] = _resolve_context(element, contexts[element.parent])
    cumulative_chars = list(
        accumulate((len(line.text) for line in page.lines), initial=0)
    )
    cumulative_headlines = list(
        accumulate((line.block.tag == "h1" for line in page.lines), initial=0)
    )

    def is_content(element: Element) -> bool:
        """Check for content. A container with the headline and most of the text qualifies regardless of its name."""
        container = contexts[element].furniture
        if container is None:
            return True
        end = len(page.lines) if container.end is None else container.end
        has_most_text = (
            2 * (cumulative_chars[end] - cumulative_chars[container.first])
            > cumulative_chars[-1]
        )
        return (
            container.tag not in _BOILERPLATE_TAGS - {"form"}
            and has_most_text
            and cumulative_headlines[end] > cumulative_headlines[container.first]
        )

    content_lines = {}
    for line_no, line in enumerate(page.lines):
        is_headline = (
            line.block.tag == "h1"
            and line_no not in shared
            and page.title.startswith(line.text)
        )
        runs = [
            (element, run)
            for element, run in line.runs
            if is_headline or is_content(element)
        ]
        if text := (
            line.text
            if len(runs) == len(line.runs)
            else collapse_whitespace("".join(run for _, run in runs))
        ):
            link_chars = sum(
                len(run.strip()) for element, run in runs if contexts[element].is_link
            )
            content_lines[line_no] = _ContentLine(
                text,
                line.block,
                contexts[line.block].declared,
                3 * link_chars > 2 * len(text),
            )
    return content_lines


def _find_headline_container_lines(
    unique_lines: dict[int, _ContentLine], line_count: int
) -> range:
    """Return the line range of the smallest container with the page's headline and most of its unique text, if any."""
    cumulative_chars = list(
        accumulate(
            (
                len(unique_lines[line_no].text) if line_no in unique_lines else 0
                for line_no in range(line_count)
            ),
            initial=0,
        )
    )
    headings = [
        line.block for line in unique_lines.values() if line.block.tag in _HEADINGS
    ]
    container = (
        min(headings, key=lambda heading: heading.tag).parent if headings else None
    )
    while container is not None and container.tag not in ("body", "html", ""):
        end = line_count if container.end is None else container.end
        if (
            2 * (cumulative_chars[end] - cumulative_chars[container.first])
            > cumulative_chars[-1]
        ):
            return range(container.first, end)
        container = container.parent
    return range(0)


def extract_article_text(page: Page, shared: Set[int], confirmed: Set[int]) -> str:
    """Return the page's text without the ``shared`` lines and the boilerplate identified by markup.

    If the page declares an article, or one can be inferred from its headline, everything outside it is
    dropped. Inside it, a shared line is kept if it is plain prose or is styled like the page's unique lines.
    ``confirmed`` lines, which every neighbouring page shares, can be kept only inside a declared article.
    """
    content_lines = _extract_content_lines(page, shared)
    unique_lines = {
        line_no: line
        for line_no, line in content_lines.items()
        if line_no not in shared and not line.is_links
    }
    max_level = max((line.declared for line in content_lines.values()), default=0)
    article_range = (
        range(len(page.lines))
        if max_level
        else _find_headline_container_lines(unique_lines, len(page.lines))
    )
    article_lines = {
        line_no: line
        for line_no, line in content_lines.items()
        if line_no in article_range and line.declared == max_level
    }
    if not article_lines:
        return "\n".join(line.text for line in unique_lines.values())

    styles = {
        (line.block.tag, line.block.source)
        for line_no, line in unique_lines.items()
        if line_no in article_lines
    }
    styles |= {(tag, "") for tag in _PROSE_TAGS}

    def should_keep(line_no: int, line: _ContentLine) -> bool:
        if line.is_links:
            return line_no not in shared and line.block.tag in _HEADINGS | {"p"}
        return (line.block.tag, line.block.source) in styles and (
            max_level == _ARTICLE or line_no not in confirmed
        )

    return "\n".join(
        line.text
        for line_no, line in article_lines.items()
        if should_keep(line_no, line)
    )
