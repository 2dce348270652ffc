"""Derive an HTML element's path segment and boilerplate level from its tag and attributes."""

import re
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and ARIA roles that explicitly mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form header label menu nav object select svg
    template video""".split()
)
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
# Keywords in class names and IDs: clear boilerplate indicators, ambiguous words that could also be
# a topic, and words that only describe layout.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist
    comments cookie cookies disqus footer gdpr masthead modal nav navbar newsletter pager pagination
    paywall popup promo replies sidebar signup sponsor sponsored subscribe toolbar topbar""".split()
)
AMBIGUOUS_WORDS = frozenset(
    """advertising alert aside consent copyright disclaimer discussion feedback header logo menu
    navigation notice recommended related reply respond responses share sharing social teasers
    widget widgets""".split()
)
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box btn button buttons container icons inner item items left
    links list main page panel posts primary right secondary section site stories thread top wrap
    wrapper""".split()
)
# Keywords that indicate article content.
ARTICLE_WORDS = frozenset("article entry post story".split())
# A class name or ID with one of these words describes an element's state rather than its role.
STATE_WORDS = frozenset(
    "allowed category closed disabled enabled has is no open tag with without".split()
)

_TITLE_TAGS = HEADING_TAGS | {"caption", "dt", "th", "thead", "tr"}
_KNOWN_WORDS = BOILERPLATE_WORDS | AMBIGUOUS_WORDS | LAYOUT_WORDS
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DIGIT = re.compile(r"[0-9]")


class BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate. ``HINTED`` must be confirmed by its content."""

    NONE, HINTED, NAMED, DECLARED = range(4)


class ElementDescription(NamedTuple):
    """An element's path segment (``step``), boilerplate level (``mark``) and tag/class/ID words."""

    step: str
    mark: BoilerplateLevel
    words: frozenset[str]


def describe_element(tag: str, attributes: str, is_block: bool) -> ElementDescription:
    """Return an element's path segment, boilerplate level and keywords.

    The segment is normalized to match across a site's pages: it is the tag plus its sorted class
    names, excluding those that contain a digit or describe a state.
    """
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_declared = bool(attrs) and (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or attrs.get("role", "").lower() in BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    return _build_description(
        tag, attrs.get("class", ""), attrs.get("id", ""), is_declared, is_block
    )


@lru_cache(maxsize=4_096)
def _build_description(
    tag: str, classes: str, ids: str, is_declared: bool, is_block: bool
) -> ElementDescription:
    if tag in ("body", "html"):
        return ElementDescription(tag, BoilerplateLevel.NONE, frozenset())
    levels = [
        (
            BoilerplateLevel.DECLARED
            if is_declared or tag in BOILERPLATE_TAGS
            else BoilerplateLevel.NONE
        )
    ]
    path_classes, all_words = set(), {tag}
    for is_id, names in enumerate((classes, ids)):
        for name in names.split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            if not words or _is_state_name(words):
                continue
            all_words.update(words)
            levels.append(_classify_name(words, tag, is_id, is_block))
            if not is_id and not _DIGIT.search(name):
                path_classes.add(name.lower())
    return ElementDescription(
        ".".join([tag, *sorted(path_classes)]), max(levels), frozenset(all_words)
    )


def _is_state_name(words: list[str]) -> bool:
    """Return whether a name describes a state or a wrapper like ``content-sidebar-wrap``."""
    is_layout_wrapper = {"content", "sidebar"} <= set(words) and words[-1].startswith(
        "wrap"
    )
    return is_layout_wrapper or not STATE_WORDS.isdisjoint(words)


def _classify_name(
    words: list[str], tag: str, is_id: bool, is_block: bool
) -> BoilerplateLevel:
    has_boilerplate_word = not BOILERPLATE_WORDS.isdisjoint(words)
    all_known = _KNOWN_WORDS.issuperset(words)
    if not has_boilerplate_word and AMBIGUOUS_WORDS.isdisjoint(words):
        return BoilerplateLevel.NONE
    if not is_block:
        return BoilerplateLevel.NAMED if all_known else BoilerplateLevel.NONE
    # Heading and section IDs are usually link anchors derived from the title, so are weak signals.
    if tag in _TITLE_TAGS:
        return (
            BoilerplateLevel.NAMED
            if has_boilerplate_word and not is_id
            else BoilerplateLevel.NONE
        )
    if tag == "section" and is_id:
        return (
            BoilerplateLevel.NAMED
            if has_boilerplate_word and all_known
            else BoilerplateLevel.HINTED
        )
    return (
        BoilerplateLevel.NAMED
        if has_boilerplate_word or all_known or words[-1] in AMBIGUOUS_WORDS
        else BoilerplateLevel.HINTED
    )
