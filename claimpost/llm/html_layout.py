"""Lenient single-pass HTML parser that extracts a page's text blocks and their containers."""

import html
import re
from dataclasses import dataclass, field

from claimpost.llm.html_marks import (
    ARTICLE_WORDS,
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    BoilerplateLevel,
    describe_element,
)

# Void elements have no end tag. Raw text content is neither parsed as markup nor extracted.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Interactive form elements.
CONTROL_TAGS = frozenset("button form input select".split())
# Containers may hold an article. Block tags, which include containers, delimit text blocks.
CONTAINER_TAGS = frozenset("article body center div main section table td".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure
        footer form header hgroup hr html legend li menu nav ol p pre summary tbody tfoot th thead
        tr ul""".split()
    )
)

# Start tag -> (open tags it implicitly closes, scope tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the blocks from ``first_block`` to ``end_block`` (exclusive).

    ``is_header`` flags an article's own header, which contains the headline and metadata such as
    bylines. ``is_muted`` flags inline boilerplate, whose text is excluded from all blocks.
    """

    tag: str
    step: str
    parent: "Element | None"
    mark: BoilerplateLevel
    first_block: int
    end_block: int = 0
    is_header: bool = False
    is_muted: bool = False
    has_controls: bool = False
    names_article: bool = False


@dataclass(slots=True)
class Block:
    """A run of whitespace-normalized text and its innermost enclosing block element."""

    text: str
    link_chars: int
    holder: Element


@dataclass(slots=True)
class Layout:
    """A page's text blocks and block elements in document order. The first element is the root."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_layout(markup: str) -> Layout:
    """Parse any string as HTML, ignoring unmatched end tags and inferring missing ones."""
    parser = _LayoutParser()
    position = 0
    while match := _MARKUP.search(markup, position):
        parser.add_text(markup[position : match.start()])
        position = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            parser.end(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.start(tag, match[3])
        elif not match[3].endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(markup, position)
            position = end_match.end() if end_match else len(markup)
    parser.add_text(markup[position:])
    return parser.finish()


class _LayoutParser:
    def __init__(self):
        root = Element("", "", None, BoilerplateLevel.NONE, 0)
        self._layout = Layout(elements=[root])
        self._open = [root]
        self._depths: dict[str, list[int]] = {}
        self._holder = root
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_muted:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
            self._pieces.append(text)
            if self._depths.get("a"):
                self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        self._holder.has_controls |= tag in CONTROL_TAGS
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close_from(self._depth({"p"}))
        if tag in _IMPLIED_END_TAGS:
            sibling_tags, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._depth(sibling_tags)) and depth > self._depth(scope_tags):
                self._close_from(depth)
        if tag == "br":
            self._pieces.append(" ")
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return

        path_segment, level, words = describe_element(
            tag, attributes, tag in BLOCK_TAGS
        )
        if self._open[-1].is_muted:
            level = BoilerplateLevel.DECLARED
        elif (
            level and level < BoilerplateLevel.DECLARED and self._depth({"code", "pre"})
        ):
            # Ignore class names inside code blocks; they come from the syntax highlighter.
            level = BoilerplateLevel.NONE
        element = Element(
            tag, path_segment, self._holder, level, len(self._layout.blocks)
        )
        element.names_article = not ARTICLE_WORDS.isdisjoint(words)
        if level >= BoilerplateLevel.NAMED:
            element.is_muted = tag not in BLOCK_TAGS
            if "header" in words and BOILERPLATE_WORDS.isdisjoint(words):
                is_in_content = self._depth({"article", "main", "section"}) > 0
                element.is_header = is_in_content or element.names_article
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        if tag in BLOCK_TAGS:
            self._layout.elements.append(element)
            self._holder = element

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_block()
        depth = self._depth(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        # As in browsers, an inline end tag does not close a block opened inside that element.
        if depth and (tag in BLOCK_TAGS or self._open[depth].parent is self._holder):
            self._close_from(depth)
        elif depth and self._open[depth].is_muted:
            self._close_from(depth)

    def finish(self) -> Layout:
        self._close_from(1)
        self._end_block()
        self._holder.end_block = len(self._layout.blocks)
        return self._layout

    def _depth(self, tags) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            if self._open[-1] is self._holder:
                self._end_block()
                self._holder.end_block = len(self._layout.blocks)
                self._holder = self._holder.parent
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._layout.blocks.append(Block(text, self._link_chars, self._holder))
            self._pieces, self._link_chars = [], 0
