"""Extract the main content of an HTML page by scoring its containers for article text.

Boilerplate is penalized rather than excluded: a container marked as boilerplate, or nested in one,
is still scored if it has a headline or enough text, and is extracted if the host-level vote selects
it. The top-scoring container is the article's core, and is expanded to include the adjacent
headline, lead and sections.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from claimpost.llm.html_layout import CONTAINER_TAGS, Block, Element, parse_layout
from claimpost.llm.html_marks import HEADING_TAGS, BoilerplateLevel

# Longer paths are hashed rather than truncated, so they stay short but reflect every segment.
MAX_PATH_CHARS = 200

# Score decay applied for each container between the text and the container being scored.
_INHERITED_SHARE = 0.5
# Containers marked up as articles are scored on all their text, without decay, plus a fixed bonus.
_ARTICLE_WEIGHT, _ARTICLE_CHARS = 3, 100
_HEADLINE_WEIGHT = 2
# Score multipliers for boilerplate with and without a headline, and the minimum text without one.
_HEADED_CLUTTER_WEIGHT = 0.25
_CLUTTER_WEIGHT = 0.001
_CLUTTER_CHARS = 200
# A boilerplate hint is confirmed by link density above this, or by controls with little text.
_HINTED_LINK_SHARE = 1 / 3
_ROOT_TAGS = ("", "body")
# Sites wrap whole pages in these tags, so even short text counts when one is marked as boilerplate.
_PAGE_WRAPPER_TAGS = ("article", "form", "main")


@dataclass(slots=True)
class _ElementStats:
    """An element's DOM context and content statistics, excluding boilerplate and nested articles.

    ``prose`` and ``has_own_heading`` also exclude nested containers.
    """

    chars: int = 0
    link_chars: int = 0
    total: float = 0
    near: float = 0
    prose: float = 0
    sections: int = 0
    has_controls: bool = False
    has_headline: bool = False
    has_heading: bool = False
    has_own_heading: bool = False
    has_linked_heading: bool = False
    has_landmark: bool = False
    is_clutter: bool = False
    in_clutter: bool = False
    in_form: bool = False
    article: Element | None = None
    path: str = ""


class Page:
    """A parsed page with its ``best`` container, if it has text, and a ``paths`` container index."""

    def __init__(self, markup: str):
        self._layout = parse_layout(markup)
        self._facts = {
            element: _ElementStats(has_controls=element.has_controls)
            for element in self._layout.elements
        }
        self._articles = sum(
            element.tag == "article" for element in self._layout.elements
        )
        self._sum_up()
        self.paths = self._hand_down()
        scores = {
            element: self._score(element)
            for element in filter(_is_container, self._layout.elements)
        }
        self._core = max(scores, key=scores.get)
        self.best = self._widened(self._core) if scores[self._core] > 0 else None

    def path_of(self, container: Element) -> str:
        return self._facts[container].path or "/"

    def main_text(self, host_paths: Sequence[str]) -> tuple[str, str | None, bool]:
        """Return the main text, its container path, and whether one of ``host_paths`` matched."""
        selected = self.best
        matched_path = next((path for path in host_paths if path in self.paths), None)
        if matched_path:
            host_container = max(self.paths[matched_path], key=self._score)
            # If the host and page agree on the core, prefer the page-level content boundaries.
            contains_core = selected and _contains(host_container, self._core)
            if not (
                contains_core
                and (_contains(selected, host_container) or selected.tag == "article")
            ):
                selected = host_container
        elif selected and selected.tag != "article":
            stats = self._facts[selected]
            selected = None if stats.is_clutter and not stats.has_headline else selected
        if selected is None:
            return "", None, False
        return (
            " ".join(self._texts(self._with_twins(selected))),
            self.path_of(selected),
            bool(matched_path),
        )

    def _sum_up(self) -> None:
        for block in self._layout.blocks:
            stats = self._facts[block.holder]
            score = max(_score_block(block), 0)
            tag = block.holder.tag
            stats.chars += len(block.text)
            stats.total = stats.near = stats.total + score
            if tag in HEADING_TAGS:
                stats.has_heading = stats.has_own_heading = True
                stats.has_headline, stats.has_linked_heading = tag == "h1", score == 0
            else:
                stats.prose += score
                stats.link_chars += block.link_chars
        for element in reversed(self._layout.elements[1:]):
            self._pass_up(element, self._facts[element], self._facts[element.parent])

    @staticmethod
    def _pass_up(
        element: Element, stats: _ElementStats, parent_stats: _ElementStats
    ) -> None:
        is_hint_confirmed = stats.link_chars > _HINTED_LINK_SHARE * stats.chars
        is_hint_confirmed |= stats.has_controls and stats.chars < _CLUTTER_CHARS
        is_marked = element.mark >= (
            BoilerplateLevel.HINTED if is_hint_confirmed else BoilerplateLevel.NAMED
        )
        stats.is_clutter = is_marked and not stats.has_landmark
        is_landmark = (
            element.tag == "main" or element.tag == "article" and stats.has_headline
        )
        parent_stats.has_landmark |= stats.has_landmark or is_landmark and not is_marked
        if element.tag == "article" or stats.is_clutter and not element.is_header:
            return
        parent_stats.has_headline |= stats.has_headline
        parent_stats.has_heading |= stats.has_heading
        parent_stats.has_linked_heading |= stats.has_linked_heading
        if element.is_header:
            parent_stats.has_own_heading |= stats.has_heading
            return
        parent_stats.chars += stats.chars
        parent_stats.link_chars += stats.link_chars
        parent_stats.has_controls |= stats.has_controls
        parent_stats.total += stats.total
        if _is_container(element):
            parent_stats.near += _INHERITED_SHARE * stats.near
            parent_stats.sections += element.tag == "section" and stats.total > 0
        else:
            parent_stats.near += stats.near
            parent_stats.prose += stats.prose
            parent_stats.has_own_heading |= stats.has_own_heading

    def _hand_down(self) -> dict[str, list[Element]]:
        paths = defaultdict(list)
        for element in self._layout.elements:
            stats = self._facts[element]
            if element.parent:
                parent_stats = self._facts[element.parent]
                is_article = element.tag == "article"
                path = f"{parent_stats.path}/{element.step}"
                if len(path) > MAX_PATH_CHARS:
                    path = f"#{sha256(path.encode()).hexdigest()[:32]}"
                # Treat an article nested in another article with text as a comment or teaser.
                is_nested_article = (
                    is_article
                    and parent_stats.article
                    and self._facts[parent_stats.article].total > 0
                )
                stats.path, stats.article = path, (
                    element if is_article else parent_stats.article
                )
                stats.in_form = (
                    parent_stats.in_form or stats.is_clutter and element.tag == "form"
                )
                stats.in_clutter = parent_stats.in_clutter or bool(is_nested_article)
                stats.in_clutter |= (
                    stats.is_clutter and element.tag not in _PAGE_WRAPPER_TAGS
                )
            if _is_container(element) and (stats.total > 0 or element.tag == "article"):
                paths[self.path_of(element)].append(element)
        return paths

    def _score(self, container: Element) -> float:
        stats = self._facts[container]
        is_article = container.tag == "article" and not self._is_teaser(stats)
        score = (
            _ARTICLE_WEIGHT * stats.total + _ARTICLE_CHARS if is_article else stats.near
        )
        if stats.has_headline and (is_article or stats.has_own_heading):
            score *= _HEADLINE_WEIGHT
        if not (stats.in_clutter or stats.in_form or stats.is_clutter):
            return score
        has_title = stats.has_headline if stats.in_clutter else stats.has_heading
        if has_title and container.end_block - container.first_block > 1:
            return _HEADED_CLUTTER_WEIGHT * score
        return (
            0
            if stats.in_clutter and stats.total < _CLUTTER_CHARS
            else _CLUTTER_WEIGHT * score
        )

    def _is_teaser(self, stats: _ElementStats) -> bool:
        """Return whether an article is a teaser.

        A teaser has no headline of its own, and either has a linked heading or is one of several
        articles under the page's headline.
        """
        is_listing_page = (
            self._articles > 1 and self._facts[self._layout.elements[0]].has_headline
        )
        return not stats.has_headline and (stats.has_linked_heading or is_listing_page)

    def _widened(self, core: Element) -> Element:
        """Return ``core``, or an ancestor whose additional content belongs to the same article."""
        selected = child = core
        while (ancestor := child.parent) and not self._facts[child].is_clutter:
            if _is_container(ancestor):
                if self._completes(ancestor, child, selected):
                    selected = ancestor
                elif self._ends_the_search(ancestor, selected):
                    break
            child = ancestor
        return selected

    def _ends_the_search(self, ancestor: Element, selected: Element) -> bool:
        """Return whether ``ancestor`` adds text outside the same article or a data table."""
        is_data_table = (
            ancestor.tag == "table" and not self._facts[selected].has_heading
        )
        return not (is_data_table or self._facts[ancestor].article) and self._adds_text(
            ancestor, selected
        )

    def _adds_text(self, ancestor: Element, selected: Element) -> bool:
        selected_total = 0 if selected.tag == "article" else self._facts[selected].total
        return self._facts[ancestor].total > selected_total

    def _completes(self, ancestor: Element, child: Element, selected: Element) -> bool:
        ancestor_stats = self._facts[ancestor]
        selected_stats = self._facts[selected]
        adds_heading = ancestor_stats.has_own_heading and not selected_stats.has_heading
        if selected.tag == "article":
            return (
                adds_heading
                and ancestor_stats.has_headline
                and ancestor.tag not in _ROOT_TAGS
            )
        if (
            selected.tag == "main"
            or ancestor.tag == "table"
            and selected_stats.has_heading
        ):
            return False
        adds_headline = ancestor_stats.has_headline and not selected_stats.has_headline
        adds_sections = child.tag == "section" and ancestor_stats.sections > 1
        if ancestor.tag in _ROOT_TAGS:
            return adds_sections or adds_headline and ancestor_stats.has_own_heading
        is_content_wrapper = (
            ancestor.tag == "main"
            or ancestor.names_article
            and not selected_stats.has_headline
        )
        adds_content = is_content_wrapper and self._adds_text(ancestor, selected)
        adds_prose = adds_sections or adds_content or ancestor_stats.prose > 0
        return ancestor.tag == "article" or adds_heading or adds_headline or adds_prose

    def _with_twins(self, selected: Element) -> list[Element]:
        """Return ``selected`` and any containers at the same path that continue its content.

        An article may be split across several sections, or several containers of the same class.
        """
        if selected.tag == "article" or selected.step == selected.tag != "section":
            return [selected]
        in_boilerplate = self._facts[selected].in_clutter
        candidates = self.paths.get(self.path_of(selected), ())
        return [
            selected,
            *(
                element
                for element in candidates
                if self._facts[element].in_clutter <= in_boilerplate
            ),
        ]

    def _texts(self, containers: Sequence[Element]) -> list[str]:
        """Return the containers' non-boilerplate text blocks, keeping only headings from headers."""
        container_of = {container: container for container in containers}
        headers = set()
        for element in self._layout.elements:
            if element.parent not in container_of or element in container_of:
                continue
            if element.is_header or element.parent in headers:
                headers.add(element)
            is_other_article = element.tag == "article" and not _contains(
                element, self._core
            )
            if element.is_header or not (
                self._facts[element].is_clutter or is_other_article
            ):
                container_of[element] = (
                    element if _is_container(element) else container_of[element.parent]
                )

        def is_content(block: Block) -> bool:
            if block.holder.tag in HEADING_TAGS:
                return True
            return block.holder not in headers and not self._is_menu(
                block, container_of[block.holder]
            )

        candidate_blocks = (
            block for block in self._layout.blocks if block.holder in container_of
        )
        return [block.text for block in candidate_blocks if is_content(block)]

    def _is_menu(self, block: Block, container: Element) -> bool:
        """Detect navigation: links at the page root, or in a link-only div outside the core."""
        stats = self._facts[container]
        is_content = stats.prose or stats.article or _contains(self._core, container)
        is_non_content_div = container.tag == "div" and not is_content
        return _score_block(block) <= 0 and (
            is_non_content_div or container.tag in _ROOT_TAGS
        )


def _score_block(block: Block) -> float:
    """Score a block as its non-link character count minus a quarter of its link character count."""
    return len(block.text) - 1.25 * block.link_chars


def _is_container(element: Element) -> bool:
    return element.tag in CONTAINER_TAGS or element.parent is None


def _contains(outer: Element, inner: Element) -> bool:
    return outer.first_block <= inner.first_block and inner.end_block <= outer.end_block
