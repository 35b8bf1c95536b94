"""Reading one page as a tree of containers and a list of text blocks, in one forgiving pass."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# HTML element names by how they affect the flow of text. Any other element is inline.
CONTAINER_TAGS = frozenset(
    "article aside center details div dl fieldset figure footer form header main menu nav ol "
    "section table td ul".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary th "
    "tr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noembed noframes script style textarea title".split())
# Start tags that end an open element whose end tag may be left out.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "a": ("a",),
}
# Elements and ARIA roles that mark page furniture.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav noscript object select svg "
    "template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
# A class with one of these words describes the layout or the topic, as in "has-sidebar" or "tag-cookies".
MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NEXT_LINK_TAG_RE = re.compile(r"<(/?)a[\s>]", re.IGNORECASE)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
# A decimal reference of eight digits is beyond Unicode, and Python refuses to read one of thousands.
_LONG_CHAR_REF_RE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class Element:
    """An element. Elements are numbered in page order, so a parent always comes before its children."""

    tag: str
    parent: int
    container: int  # itself or the nearest ancestor that is a container
    classes: tuple[str, ...] = ()
    identifier: str = ""
    names: tuple[
        frozenset[str], ...
    ] = ()  # the words in each of its classes, and in its id, role and itemprop
    words: frozenset[str] = frozenset()  # those of all its names
    furniture: bool = False
    hidden: bool = False


@dataclass(slots=True)
class TextRun:
    """Text between two tags. Runs with the same `block` flow together."""

    text: str
    element: int
    block: int
    in_link: bool


class _OpenElementStack:
    """The elements that have not ended yet, by their numbers. Wrongly nested end tags act as they do in a browser."""

    def __init__(self, elements: list[Element]) -> None:
        self.elements, self.stack = elements, [0]
        self.by_tag: dict[str, list[int]] = defaultdict(list)
        self.ended: set[int] = set()

    def open(self, element: Element) -> None:
        self.stack.append(len(self.elements))
        self.by_tag[element.tag].append(len(self.elements))
        self.elements.append(element)

    def close(self, tag: str) -> None:
        """End the innermost `tag` and all in it. No end tag reaches out of a table, and no inline one ends a box."""
        same = self.by_tag[tag]
        tables = self.by_tag["table"]
        if not same or (tables and tables[-1] > same[-1]):
            return
        self.ended.add(number := same.pop())
        is_inline = (
            tag not in CONTAINER_TAGS
            and tag not in PARAGRAPH_TAGS
            and tag not in BOILERPLATE_TAGS
        )
        if is_inline and self.elements[self.stack[-1]].container > number:
            return
        while self.stack[-1] >= number or self.stack[-1] in self.ended:
            if (inner := self.stack.pop()) not in self.ended:
                self.by_tag[self.elements[inner].tag].pop()


def parse_html(html: str) -> tuple[list[Element], list[TextRun]]:
    """The elements, of which the first stands for the body, and the decoded text. Broken markup never raises."""
    elements, runs = [Element("body", 0, 0)], []
    tree = _OpenElementStack(elements)
    stack, inside = tree.stack, tree.by_tag
    block = 0
    at = 0
    after_break = False
    link_has_end = True
    while at < len(html):
        markup = _MARKUP_RE.search(html, at)
        if text := html[at : markup.start() if markup else None]:
            decoded = (
                unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text
            )
            runs.append(TextRun(decoded, stack[-1], block, bool(inside["a"])))
            after_break = after_break and text.isspace()
        if not markup:
            break
        at, (is_end, tag, attributes) = markup.end(), markup.groups()
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        breaks_flow = tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS
        # One line break is white space; a second one in a row ends the block.
        block += breaks_flow or (tag == "br" and after_break)
        after_break = tag == "br"
        if after_break:
            runs.append(TextRun(" ", stack[-1], block, False))
        elif is_end:
            tree.close(tag)
        elif tag in RAW_TEXT_TAGS:
            end = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, at)
            at = end.start() if end else at if attributes.endswith("/") else len(html)
        elif tag not in VOID_TAGS and not (
            tag in ("svg", "math") and attributes.endswith("/")
        ):
            if breaks_flow:
                tree.close("p")
                # A link without an end tag would turn the rest of the page into link text.
                if not link_has_end:
                    tree.close("a")
            for _ in IMPLIED_END_TAGS.get(tag, ()):
                if (innermost := elements[stack[-1]].tag) in IMPLIED_END_TAGS[tag]:
                    tree.close(innermost)
            if tag == "a":
                link_has_end = bool(
                    (following := _NEXT_LINK_TAG_RE.search(html, at)) and following[1]
                )
            container = (
                len(elements)
                if tag in CONTAINER_TAGS
                else elements[stack[-1]].container
            )
            element = Element(
                tag, stack[-1], container, furniture=tag in BOILERPLATE_TAGS
            )
            if attributes:
                _parse_attributes(
                    element, attributes, is_code=bool(inside["pre"] or inside["code"])
                )
            tree.open(element)
    return elements, runs


def _parse_attributes(element: Element, written: str, is_code: bool) -> None:
    """Name the element. Names within highlighted code, and the id of a heading, describe wording and do not count."""
    given = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_RE.findall(written)
    }
    element.classes, element.identifier = tuple(
        sorted(given.get("class", "").split())
    ), given.get("id", "")
    is_heading = element.tag in HEADING_TAGS
    names = (
        *element.classes,
        "" if is_heading else element.identifier,
        given.get("role"),
        given.get("itemprop"),
    )
    for name in filter(None, () if is_code else names):
        words = frozenset(
            word.lower().rstrip("0123456789") for word in _NAME_WORD_RE.findall(name)
        )
        if words.isdisjoint(MODIFIER_WORDS):
            # On a heading, "header" says only what it is.
            element.names += (words - {"header"} if is_heading else words,)
    element.words = frozenset().union(*element.names)
    is_styled_away = bool(_HIDDEN_STYLE_RE.search(given.get("style", "")))
    element.hidden = (
        "hidden" in given or given.get("aria-hidden") == "true" or is_styled_away
    )
    element.furniture |= element.hidden or given.get("role") in BOILERPLATE_ROLES


def totals(elements: list[Element], values: list[int]) -> list[int]:
    """Each element's value plus those of all elements inside it."""
    sums = list(values)
    for number in range(len(sums) - 1, 0, -1):
        sums[elements[number].parent] += sums[number]
    return sums


def subtree_mask(elements: list[Element], chosen: set[int]) -> list[bool]:
    """For each element, whether it is or lies in one of the `chosen`."""
    inside = []
    for number, element in enumerate(elements):
        inside.append(number in chosen or number > 0 and inside[element.parent])
    return inside
