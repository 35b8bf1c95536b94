"""What the name of an element, its class or id, says about whether it is page furniture.

Names mislead: `side-effects` is no sidebar and `share-price` no share button. So a furniture word in a name only makes
an element *suspect*, which lowers its score. It is dropped only if its name says nothing else, or on more evidence.
"""

import re
from collections.abc import Iterator
from functools import cached_property

from basketworks.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    TextRun,
    totals,
    subtree_mask,
)

# Words in a class, id or role that suggest the article, reader comments, and any furniture.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
COMMENT_WORDS = frozenset("comment commentlist comments disqus replies reply".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs consent cookie
    cookies copyright foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar""".split()
)
# Page builders wrap everything in widgets, so that word never decides.
SUSPECT_WORDS = BOILERPLATE_WORDS | {"widget"}
# Suspect words that articles often use in their everyday sense.
AMBIGUOUS_WORDS = frozenset(
    "alert comment comments foot header menu notice related share side social widget".split()
)
# Words that only say what kind of box something is, or where and whose.
LAYOUT_WORDS = frozenset(
    """area bar block bottom box btn button buttons col container form icon icons inline inner item items left link
    links list outer page panel posts primary reader right row secondary section site slot thread title top unit user
    wrap wrapper""".split()
)
TABLE_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
# A suspect is furniture if links hold this share of its text.
SUSPECT_LINK_DENSITY = 0.3
# So is a `div` with fewer characters than this, if it has several links or its suspect word is no everyday one.
LABEL_CHARS = 200

_BLOCK_TAGS = TABLE_TAGS | CONTAINER_TAGS | PARAGRAPH_TAGS
_KNOWN_WORDS = BOILERPLATE_WORDS | LAYOUT_WORDS | CONTENT_WORDS | {""}
_WORD_RE = re.compile(r"[^\W_]+")


def is_suspected_boilerplate(element: Element) -> bool:
    """Whether any of the element's names has a furniture word in it."""
    return not element.words.isdisjoint(SUSPECT_WORDS)


class BoilerplateEvidence:
    """What a page shows about its suspects. `prose` and `linked` are each element's characters out of and in links."""

    def __init__(
        self,
        elements: list[Element],
        runs: list[TextRun],
        prose: list[int],
        linked: list[int],
    ) -> None:
        self.elements = elements
        self.prose = prose
        self.linked = linked
        self.runs = [run for run in runs if _WORD_RE.search(run.text)]
        self.suspects = {
            number
            for number, element in enumerate(elements)
            if is_suspected_boilerplate(element)
        }

    def furniture(self) -> Iterator[int]:
        """The suspects that are furniture."""
        return (
            number
            for number in self.suspects
            if not self._is_wording(number) and self._is_furniture(number)
        )

    def _is_wording(self, number: int) -> bool:
        """A part of a table or of a sentence goes only with the whole."""
        if (tag := self.elements[number].tag) in _BLOCK_TAGS:
            return tag in TABLE_TAGS
        return (
            number in self._openings
            and self._openings[number].block in self._free_blocks
        )

    def _is_furniture(self, number: int) -> bool:
        element = self.elements[number]
        n_linked = self.linked[number]
        n_all = self.linked[number] + self.prose[number]
        if n_linked > SUSPECT_LINK_DENSITY * n_all or self._n_forms[number]:
            return True
        if element.tag == "div" and n_all < LABEL_CHARS:
            if (
                not element.words.isdisjoint(SUSPECT_WORDS - AMBIGUOUS_WORDS)
                or self._n_links[number] > 1
            ):
                return True
        if any(
            name <= _KNOWN_WORDS and name & BOILERPLATE_WORDS for name in element.names
        ):
            return not (
                self._is_named_after_heading(number) and self._text_goes_on(number)
            )
        is_comment = not element.words.isdisjoint(COMMENT_WORDS)
        return is_comment and not (
            self._is_named_after_heading(number) or self._text_goes_on(number)
        )

    def _is_named_after_heading(self, number: int) -> bool:
        """Such a name is an anchor for a section of the text, as in a table of contents."""
        element = self.elements[number]
        opening = self._openings.get(number)
        if (
            opening is None
            or element.tag != "section"
            or self.elements[opening.element].tag not in HEADING_TAGS
        ):
            return False
        return frozenset(_WORD_RE.findall(opening.text.lower())) in element.names

    def _text_goes_on(self, number: int) -> bool:
        """Whether text that is not suspect follows within the same parent."""
        opening = self._openings.get(number)
        return (
            opening is not None
            and self._last_free_blocks[self.elements[number].parent] > opening.block
        )

    @cached_property
    def _n_forms(self) -> list[int]:
        return totals(
            self.elements, [element.tag == "form" for element in self.elements]
        )

    @cached_property
    def _n_links(self) -> list[int]:
        return totals(self.elements, [element.tag == "a" for element in self.elements])

    @cached_property
    def _openings(self) -> dict[int, TextRun]:
        """The first run in each element that has text."""
        found = {}
        for run in self.runs:
            number = run.element
            while number not in found:
                found[number], number = run, self.elements[number].parent
        return found

    @cached_property
    def _free_blocks(self) -> set[int]:
        """The blocks with words outside all links and inline suspects."""
        inside = subtree_mask(
            self.elements,
            {n for n in self.suspects if self.elements[n].tag not in _BLOCK_TAGS},
        )
        return {
            run.block
            for run in self.runs
            if not inside[run.element] and not run.in_link
        }

    @cached_property
    def _last_free_blocks(self) -> list[int]:
        """For each element, the last block in it that lies in no suspect or furniture below it."""
        last = [-1] * len(self.elements)
        for run in self.runs:
            last[run.element] = last[run.element] if run.in_link else run.block
        for number in reversed(range(1, len(last))):
            if (
                number not in self.suspects
                and not (element := self.elements[number]).furniture
            ):
                last[element.parent] = max(last[element.parent], last[number])
        return last

    def doubted(self, n_titles: list[int], wrappers: set[int]) -> list[bool]:
        """For each element, whether it lies in a suspect that neither holds a title nor wraps the article."""
        return subtree_mask(
            self.elements,
            {number for number in self.suspects - wrappers if not n_titles[number]},
        )
