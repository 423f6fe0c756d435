"""Linear-time HTML tokenization that tolerates malformed markup, and element classification."""

import html
import re
from collections.abc import Iterator

# Tag categories: text elements, block containers and void elements.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = _HEADINGS.union(
    "p li dt dd pre blockquote caption figcaption summary address".split()
)
CONTAINER_TAGS = frozenset(
    "main article section div center nav aside header footer hgroup form fieldset dialog menu"
    " ul ol dl figure details table thead tbody tfoot tr td th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form dialog menu button select label svg template object canvas audio"
    " video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search header"
    " masthead topbar footer contentinfo copyright sidebar side aside complementary widget related"
    " recommended share sharing social cookie cookies consent gdpr notice alert popup modal dialog"
    " newsletter subscribe signup login ad ads advert adverts advertisement adsbygoogle banner"
    " promo sponsor sponsored comment comments reply replies disqus".split()
)
# Names like "has-sidebar" or "tag-cookies" are modifiers and do not identify an element's purpose.
_DESCRIPTIVE_WORDS = frozenset("has with without no tag category".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^<>]*+(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def tokenize_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, tag_name, is_end_tag, attributes)`` for each tag.

    Comments, declarations, scripts and the like yield an empty tag name, as does the end of input.
    """
    offset = 0
    for match in _MARKUP.finditer(page):
        tag, end_slash, attributes = match.group("tag", "end", "attributes")
        yield _decode_entities(page[offset : match.start()]), (tag or "").lower(), bool(
            end_slash
        ), attributes or ""
        offset = match.end()
    yield _decode_entities(page[offset:]), "", False, ""


def describe_element(tag: str, attributes: str) -> tuple[str, str, set[str]]:
    """Return an element's name without numeric segments, its role and its boilerplate markers."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if tag in _HEADINGS:
        # A heading's id is an anchor slug derived from its text, such as "side-effects".
        attrs.pop("id", None)
    role = (
        "article" if attrs.get("itemprop") == "articleBody" else attrs.get("role", "")
    )
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {role}".split()
    markers = set()
    for name in names:
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if words.isdisjoint(_DESCRIPTIVE_WORDS):
            markers |= words & _BOILERPLATE_WORDS
    if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
        markers.add("hidden")
    return re.sub(r"[-_][0-9]+", "", names[0]) if names else "", role, markers


def _decode_entities(text: str) -> str:
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
