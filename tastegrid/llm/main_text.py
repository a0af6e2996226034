"""Identify the main-content slots in a site's wrapper and extract a page's text from them."""

import re
from collections.abc import Iterator
from functools import cached_property

from tastegrid.llm.html_tokens import (
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT,
    Element,
    to_wildcard_label,
)
from tastegrid.llm.wrappers import Term

# Text is part of the template if it has at least this many matches and is identical in all of them.
_MIN_CONSTANT_MATCHES = 3
# A slot with at least this fraction of its characters in links is a menu.
_MENU_LINK_RATIO = 0.8
# Main-content score multipliers for constant text, text under a headline, and text inside an
# article or main tag.
_CONSTANT_WEIGHT = 0.01
_HEADED_WEIGHT = 3.0
_DECLARED_WEIGHT = 10.0
# A text-only div is a paragraph if its share of its parent's text-only children is below this.
_PARAGRAPH_RATIO = 0.7
_MAIN_CONTENT_TAGS = frozenset(["article", "main"])
# Elements that hold part of an article rather than the whole article.
_CONTENT_PART_TAGS = PROSE_TAGS | set("details dl figure hgroup ol ul".split())
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_LABEL = re.compile(rf"([{FURNITURE}{HEADER}]?)([^.:]*)(\.?)")


class Slot:
    """A wrapper term, classified using all the text it has matched across its site."""

    def __init__(self, term: Term, parent: "Slot | None" = None):
        self.term, self.parent, self.root = (
            term,
            parent,
            parent.root if parent else self,
        )
        self.mark, self.tag, self.is_named = _LABEL.match(term.label).groups()
        self.slots = {child.label: Slot(child, self) for child in term.terms}
        self.unlinked = (
            term.chars - term.linked + sum(s.unlinked for s in self.slots.values())
        )
        self.inner_tags = set().union(
            *({s.tag} | s.inner_tags for s in self.slots.values())
        )

    def pair(self, element: Element) -> Iterator[tuple[Element, "Slot"]]:
        """Yield each child element with its slot. An unseen child is classified on its own."""
        for child in element.children:
            known_slot = self.slots.get(child.label) or self.slots.get(
                to_wildcard_label(child.label)
            )
            yield child, known_slot or Slot(Term.of(child), self)

    @cached_property
    def is_furniture(self) -> bool:
        """Whether the slot is marked as boilerplate and is not just a container for the article."""
        if (
            not self.mark
            or "main" in self.inner_tags
            or {"article", "h1"} <= self.inner_tags
        ):
            return False
        wraps_article = {
            "h1",
            "p",
        } <= self.inner_tags and 3 * self.unlinked > 2 * self.root.unlinked
        return self.tag == "header" or not wraps_article

    @cached_property
    def is_constant(self) -> bool:
        is_fixed = (
            self.term.digest is not None and self.term.matches >= _MIN_CONSTANT_MATCHES
        )
        return is_fixed and self.root.varies

    @cached_property
    def varies(self) -> bool:
        """Whether any non-boilerplate text varies. If none does, the pages are just duplicates."""
        if self.tag == TEXT:
            return self.term.digest is None and not self.is_menu
        return any(slot.varies for slot in self.slots.values() if not slot.is_furniture)

    @property
    def is_menu(self) -> bool:
        return self.term.linked >= _MENU_LINK_RATIO * self.term.chars

    @cached_property
    def has_headline(self) -> bool:
        """Whether the slot is or contains an ``h1`` not known to be the same on every page."""
        if self.tag == "h1":
            return self.varies or self.term.matches == 1 or not self.root.varies
        children = (
            s for s in self.slots.values() if not s.is_furniture or s.is_article_header
        )
        return any(slot.has_headline for slot in children)

    @property
    def is_article_header(self) -> bool:
        return self.mark == HEADER and self.parent is not self.root

    @cached_property
    def is_part(self) -> bool:
        """Whether the slot is a paragraph, list, data table or similar, not a page region."""
        if self.tag in _TABLE_TAGS:
            return self.inner_tags <= _TABLE_TAGS | {TEXT, "caption"}
        if not (self.parent and self.tag == "div" and self.inner_tags == {TEXT}):
            return self.tag in _CONTENT_PART_TAGS
        is_repeated = self.term.label in self.term.returns
        return is_repeated or self.unlinked < _PARAGRAPH_RATIO * self.parent.boxed_text

    @cached_property
    def boxed_text(self) -> int:
        return sum(
            slot.unlinked for slot in self.slots.values() if slot.inner_tags == {TEXT}
        )

    @cached_property
    def headed_body(self) -> "Slot | None":
        """The largest child slot, if a much smaller sibling contains the page's headline."""
        children = [
            s for s in self.slots.values() if not s.is_furniture or s.is_article_header
        ]
        body = max(
            children, key=lambda slot: (slot.unlinked, slot.term.label), default=None
        )
        # At the root of a page seen only once, a nested heading is more likely the site name.
        titles = (
            s for s in children if self.parent or s.tag == "h1" or s.term.matches > 1
        )
        has_title = any(
            s.has_headline and 4 * s.unlinked < body.unlinked for s in titles
        )
        return body if has_title else None

    @cached_property
    def prose(self) -> float:
        """The weighted length of the non-link text directly in this slot or its content parts."""
        if self.tag == TEXT:
            return self.unlinked * (_CONSTANT_WEIGHT if self.is_constant else 1)
        children = (slot for slot in self.slots.values() if not slot.is_furniture)
        return sum(slot.prose for slot in children if slot.tag == TEXT or slot.is_part)


Path = tuple[tuple[Element, Slot], ...]


def main_blocks(page: Element, wrapper: Slot) -> list[str]:
    """Return the text blocks of the page's main content, in document order."""
    _, path = max(_score_regions(((page, wrapper),), 1.0), key=lambda region: region[0])
    article_depths = [
        depth for depth, (_, slot) in enumerate(path) if slot.tag == "article"
    ]
    if article_depths:
        (parent, _), (element, article) = path[
            article_depths[0] - 1 : article_depths[0] + 1
        ]
        siblings = (child for child in parent.children if child.label == element.label)
        return [
            block
            for sibling in siblings
            for block in _extract_text_blocks(sibling, article, declared=True)
        ]
    while len(path) > 1 and _belongs_to_parent(path):
        path = path[:-1]
    return list(_extract_text_blocks(*path[-1], declared=False))


def _score_regions(path: Path, weight: float) -> Iterator[tuple[float, Path]]:
    """Yield ``(score, path)`` for each page region, based on its mean prose weight on the site."""
    element, slot = path[-1]
    weight = _DECLARED_WEIGHT if slot.tag in _MAIN_CONTENT_TAGS else weight
    if not slot.is_part:
        has_headline = _is_under_headline(slot) if slot.parent else "h1" in slot.slots
        yield weight * _HEADED_WEIGHT**has_headline * slot.prose / slot.term.matches, path
    for child, child_slot in slot.pair(element):
        if child.tag != TEXT and not child_slot.is_furniture:
            yield from _score_regions((*path, (child, child_slot)), weight)


def _is_under_headline(slot: Slot) -> bool:
    """Return whether a region contains a headline or is the body for a sibling headline."""
    return slot.has_headline or slot is slot.parent.headed_body


def _belongs_to_parent(path: Path) -> bool:
    """Return whether a region is one of several sections or the body for a sibling headline."""
    (parent, parent_slot), (element, slot) = path[-2:]
    if slot.has_headline or slot.tag == "main":
        return False
    is_repeated = sum(child.label == element.label for child in parent.children) > 1
    return (
        is_repeated
        or parent_slot.is_part
        or slot.tag == "section"
        or _is_under_headline(slot)
    )


def _extract_text_blocks(
    element: Element, slot: Slot, declared: bool, in_header: bool = False
) -> Iterator[str]:
    """Yield a region's text blocks, keeping only the headings from any nested header."""
    is_plain = slot.tag in HEADING_TAGS or (slot.is_part and not slot.is_named)
    allow_links = slot.tag in HEADING_TAGS or (declared and is_plain)
    for child, child_slot in slot.pair(element):
        if child.tag == TEXT:
            is_template = child_slot.is_constant and not is_plain
            if not (in_header or is_template or child_slot.is_menu and not allow_links):
                yield child.text
        elif not child_slot.is_furniture:
            yield from _extract_text_blocks(
                child, child_slot, declared, in_header and child.tag not in HEADING_TAGS
            )
        elif child_slot.is_article_header:
            yield from _extract_text_blocks(child, child_slot, declared, in_header=True)
