"""Markup-based heuristics for detecting boilerplate elements in an HTML page.

Each score is a weight from 0 to 1: the fraction of the element's text that counts as link text
when densities are computed.
"""

import re
from collections import Counter

from shelfward.llm.dom import HEADING_TAGS, Element, Page

CERTAIN, LIKELY, POSSIBLE = 1.0, 0.9, 0.4

# Tags, ARIA roles, and class or id words that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    """nav header footer aside menu dialog button select template svg canvas object audio
    video""".split()
)
_BOILERPLATE_ROLES = set(
    """navigation banner contentinfo complementary search menu menubar dialog alertdialog
    alert""".split()
)
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsored".split()
)
# These are common in the names of an article's own sections, such as "market-share".
_AMBIGUOUS_WORDS = set("related recommended share sharing social".split())
_BOILERPLATE_WORDS = (_ADVERT_WORDS | _AMBIGUOUS_WORDS).union(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead footer copyright sidebar aside widget banner sponsor
    cookie cookies consent gdpr notice popup modal newsletter subscribe signup
    comment comments commentlist reply replies disqus""".split()
)
# Words that describe an element's position or layout rather than its purpose.
_LAYOUT_WORDS = set(
    """area articles bar block bottom box buttons container icons inner item left links list main
    outer page panel posts primary right secondary section site slot stories thread top unit user
    wrap wrapper""".split()
)
# A class such as "has-sidebar" or "tag-social" describes the article, so it is not boilerplate.
_DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_TABLE_TAGS = set("thead tbody tfoot tr th td".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Comment section headings in English, German, Spanish and French.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:readers?\W* )?(?:comments?|replies|kommentare?|comentarios?|commentaires?)[\W\d]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_HINT_SCORES = {"line": LIKELY, "signed post": LIKELY, "post": 0.7}
_MAX_BYLINE = 60
_MAX_STRAY_LINE = 200
_MIN_SERIES = 3


def boilerplate_scores(page: Page) -> list[float]:
    """Return each element's boilerplate score, based on its tag, role, class, id or heading.

    The score is reduced for an element that is structured like an article or wraps one, and is
    zero for the article's own header.
    """
    elements = page.elements
    headings = page.totals(element.tag in HEADING_TAGS for element in elements)
    paragraphs = page.totals(element.tag == "p" for element in elements)
    scores = [
        _score_element(e, headings[i] > 0 or paragraphs[i] > 1)
        for i, e in enumerate(elements)
    ]
    for i, _, text in page.runs:
        is_leading_heading = (
            elements[i].tag in HEADING_TAGS and elements[i].parent == i - 1 > 0
        )
        if is_leading_heading and _COMMENTS_HEADING_PATTERN.fullmatch(text):
            scores[i - 1] = CERTAIN

    h1_counts = page.totals(element.tag == "h1" for element in elements)
    main_counts = page.totals(map(_is_main, elements))
    in_article = page.inherited(e.tag == "article" or _is_main(e) for e in elements)
    for i, element in enumerate(elements):
        if not scores[i]:
            continue
        is_header = "header" in element.tag + element.attributes.get("class", "")
        if in_article[i] and (h1_counts[i] or is_header and headings[i]):
            scores[i] = 0.0
        elif main_counts[i] or h1_counts[i] and element.tag != "header":
            scores[i] = POSSIBLE
    return scores


def layout_hints(page: Page) -> list[float]:
    """Score elements by position and structure. These hints remove nothing inside an article.

    Flags the posts of a thread, isolated short lines in their own ``div``, and everything outside
    the page's declared main content.
    """
    elements = page.elements
    char_counts = page.totals(page.own_chars)
    block_counts = page.totals(element.is_block for element in elements)
    heading_counts = page.totals(
        element.tag in ("h1", "h2", "h3") for element in elements
    )

    def get_layout_key(i: int) -> tuple | None:
        element = elements[i]
        if (
            element.tag not in ("div", "li", "article")
            or heading_counts[i]
            or not char_counts[i]
        ):
            return None
        if (
            element.tag == "div"
            and block_counts[i] == 1
            and char_counts[i] < _MAX_STRAY_LINE
        ):
            return "line", element.parent
        css_class = element.attributes.get("class")
        has_child = page.parents[i + 1 : i + 2] == [i]
        if has_child and char_counts[i + 1] <= min(_MAX_BYLINE, char_counts[i] // 2):
            return "signed post", element.parent, css_class
        return (
            None
            if css_class or heading_counts[element.parent]
            else ("post", element.parent)
        )

    layout_keys = list(map(get_layout_key, range(len(elements))))
    key_counts = Counter(layout_keys)
    hints = [0.0] * len(elements)
    for i, key in enumerate(layout_keys):
        if key and (key_counts[key] < _MIN_SERIES) == (key[0] == "line"):
            hints[i] = _HINT_SCORES[key[0]]

    content_root, *ancestors = page.path(_find_content_root(page, char_counts))
    ancestors = set(ancestors)
    for i, parent in enumerate(page.parents):
        if parent in ancestors and i not in ancestors and i != content_root:
            hints[i] = LIKELY
    return hints


def _find_content_root(page: Page, char_counts: list[int]) -> int:
    """Return the index of the element that holds the main content.

    Prefers an article with an ``h1`` and other text, then the main element, then the only article,
    and falls back to the body.
    """
    elements = page.elements
    h1_chars = page.totals(
        size * (e.tag == "h1") for size, e in zip(char_counts, elements)
    )
    with_body_text = [i for i in range(len(elements)) if char_counts[i] > h1_chars[i]]
    articles = [i for i in with_body_text if elements[i].tag == "article"]
    candidates = (
        [i for i in articles if h1_chars[i]]
        or [i for i in with_body_text if _is_main(elements[i])]
        or (articles if len(articles) == 1 and not h1_chars[0] else [0])
    )
    return max(candidates, key=char_counts.__getitem__)


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _score_element(element: Element, is_structured: bool) -> float:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS:
        return CERTAIN
    if element.tag == "form":
        return POSSIBLE if is_structured else CERTAIN
    if not attributes:
        return 0.0
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        return CERTAIN

    score = 0.0
    keywords = _class_and_id_words(element)
    for attribute in ("class", "id"):
        for name in attributes.get(attribute, "").split():
            words = (
                set(map(str.lower, _NAME_TOKEN_PATTERN.findall(name))) - _LAYOUT_WORDS
            )
            if name.startswith(_DESCRIPTIVE_PREFIXES) or not words & keywords:
                continue
            if words <= keywords:
                return LIKELY if is_structured else CERTAIN
            # An id with other words in it is often just a section's title.
            if attribute == "class" and words & keywords - _AMBIGUOUS_WORDS:
                score = POSSIBLE
    return score


def _class_and_id_words(element: Element) -> set[str]:
    """Headings, table rows and highlighted code are named for what they say or do in the text."""
    if element.tag in HEADING_TAGS or not element.is_block:
        return _ADVERT_WORDS if element.tag not in HEADING_TAGS else set()
    if element.tag in _TABLE_TAGS:
        return _BOILERPLATE_WORDS - {
            "header",
            "footer",
            "comment",
            "comments",
            *_AMBIGUOUS_WORDS,
        }
    return _BOILERPLATE_WORDS
