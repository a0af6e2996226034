"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

The algorithm follows RoadRunner (Crescenzi, Mecca and Merialdo, VLDB 2001). Each page is aligned
with the current wrapper in turn, and each mismatch generalises the wrapper:

- a text mismatch turns a constant into a text slot;
- a tag present on only one side becomes an optional group;
- a previously matched tag starts a repetition (a "square" in the paper), so all terms since its
  last match become a repeated group.

Labels are unique among sibling terms, so alignment takes a single scan. Page-specific names, such
as ids derived from titles, can be generalised to a single wildcard term.
"""

import json
import zlib
from collections import Counter
from typing import Self

from tastegrid.llm.html_tokens import TEXT, Element, to_wildcard_label

# Maximum number of rare sibling labels per tag to treat as template variants.
_MAX_VARIANTS = 8


class Term:
    """A wrapper tree node (an element with child terms, or text) and its match statistics.

    ``returns`` holds the labels of the siblings that start a repeated group ending at this term.
    ``digest`` is the text's digest if it was identical in every match, otherwise None.
    """

    def __init__(self, label: str, optional: bool = False):
        self.label, self.optional = label, optional
        self.returns: set[str] = set()
        self.matches = self.chars = self.linked = 0
        self.digest: int | None = None
        self.terms: list[Term] = []
        self.by_label: dict[str, Term] = {}

    @classmethod
    def of(cls, element: Element) -> Self:
        """Build a wrapper from a single page or subtree."""
        term = cls(element.label)
        term.match(element)
        return term

    def match(self, element: Element) -> int:
        """Generalise this term to also match ``element`` and return the number of terms added."""
        if element.tag == TEXT:
            self._count(1, len(element.text), element.linked, element.digest)
            return 0
        old_size = len(self.terms)
        aligned = zip(
            self._align([child.label for child in element.children]), element.children
        )
        self._count(1, 0, 0, None)
        return (
            len(self.terms)
            - old_size
            + sum(term.match(child) for term, child in aligned)
        )

    def merge(self, other: Self) -> int:
        """Merge another wrapper into this term and return the number of terms added."""
        old_size = len(self.terms)
        aligned = list(
            zip(self._align([term.label for term in other.terms]), other.terms)
        )
        self._count(other.matches, other.chars, other.linked, other.digest)
        for term, source in aligned:
            term.optional |= source.optional
            term.returns |= source.returns
        return (
            len(self.terms)
            - old_size
            + sum(term.merge(source) for term, source in aligned)
        )

    def walk(self) -> list[Self]:
        """Return all descendant terms in pre-order."""
        return [
            descendant for term in self.terms for descendant in (term, *term.walk())
        ]

    def generalise(self, min_matches: int, crowds: bool = True) -> None:
        """Merge named terms with fewer than ``min_matches`` matches into their wildcard sibling.

        If ``crowds`` is set, a missing wildcard term is created when a tag has more than
        ``_MAX_VARIANTS`` rare labels. All counts and text terms are preserved.
        """
        rare = {
            term.label: to_wildcard_label(term.label)
            for term in self.terms
            if term.matches < min_matches
        }
        counts = Counter(rare.values() if crowds else ())
        replacements = {
            label: wildcard
            for label, wildcard in rare.items()
            if label != wildcard
            and (wildcard in self.by_label or counts[wildcard] > _MAX_VARIANTS)
        }
        if replacements:
            for term in self.terms:
                term.label = replacements.get(term.label, term.label)
                term.returns = {
                    replacements.get(label, label) for label in term.returns
                }
            merged = type(self)(self.label)
            merged.merge(self)
            self.terms, self.by_label = merged.terms, merged.by_label
        for term in self.terms:
            term.generalise(min_matches, crowds)

    def expression(self) -> str:
        """Render the wrapper as a regular expression over tags and ``#text`` tokens."""
        if self.label == TEXT:
            return TEXT
        groups, relaxed = self._repeated_groups()
        parts = [
            (
                f"({term.expression()})?"
                if term.optional or index in relaxed
                else term.expression()
            )
            for index, term in enumerate(self.terms)
        ]
        for first, last in groups:
            parts[first] = f"({parts[first]}"
            parts[last] += ")+"
        return f"<{self.label}>{''.join(parts)}</{self.label}>"

    def to_bytes(self) -> bytes:
        return zlib.compress(json.dumps(self._to_lists()).encode())

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls._from_lists(json.loads(zlib.decompress(data)))

    def _align(self, labels: list[str]) -> list[Self]:
        """Return the child term for each label, generalising the wrapper on each mismatch."""
        aligned, cursor = [], 0
        for label in labels:
            if label not in self.by_label:
                is_optional = self.matches > 0 or cursor < len(self.terms)
                self.by_label[label] = type(self)(label, optional=is_optional)
                self.terms.insert(cursor, self.by_label[label])
                index = cursor
            elif (index := self.terms.index(self.by_label[label])) < cursor:
                self.terms[cursor - 1].returns.add(label)
            for skipped in self.terms[cursor:index]:
                skipped.optional = True
            aligned.append(self.terms[index])
            cursor = index + 1
        for skipped in self.terms[cursor:]:
            skipped.optional = True
        return aligned

    def _count(self, matches: int, chars: int, linked: int, digest: int | None) -> None:
        self.digest = digest if not self.matches or digest == self.digest else None
        self.matches += matches
        self.chars += chars
        self.linked += linked

    def _repeated_groups(self) -> tuple[set[tuple[int, int]], set[int]]:
        """Return each group's first and last index, and the indices of terms relaxed to optional.

        Overlapping groups cannot be expressed without a union, so they are merged into one group
        whose terms are all optional.
        """
        indices = {term.label: index for index, term in enumerate(self.terms)}
        spans = {
            tuple(sorted((indices[label], index)))
            for index, term in enumerate(self.terms)
            for label in term.returns
        }
        groups, relaxed = [], set()
        for first, last in sorted(span for span in spans if span[0] < span[1]):
            if groups and first <= groups[-1][1]:
                groups[-1] = (groups[-1][0], max(groups[-1][1], last))
                relaxed.update(range(groups[-1][0], groups[-1][1] + 1))
            else:
                groups.append((first, last))
        return {*groups, *(span for span in spans if span[0] == span[1])}, relaxed

    def _to_lists(self) -> list:
        stats = [self.matches, self.chars, self.linked, self.digest]
        children = [term._to_lists() for term in self.terms]
        return [self.label, self.optional, sorted(self.returns), stats, children]

    @classmethod
    def _from_lists(cls, fields: list) -> Self:
        label, optional, returns, stats, children = fields
        term = cls(label, optional)
        term.returns, term.terms = set(returns), [
            cls._from_lists(child) for child in children
        ]
        term.by_label = {child.label: child for child in term.terms}
        term._count(*stats)
        return term
