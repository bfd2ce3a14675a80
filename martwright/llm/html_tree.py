"""Parse HTML into a tree of visible elements, with browser-like error recovery for malformed markup."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that hold code, form controls or fallback content, which is never part of the body text.
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea"
    " title video".split()
)
# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open tags it implicitly closes and the container tags that limit the search scope.
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, {"table"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches out-of-range or zero-padded decimal character references. Python rejects those with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with its child elements and text nodes in document order."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    children: list["Element | str"] = field(default_factory=list)


def parse(html: str) -> list[Element]:
    """Return the page's visible elements in document order: the body first, and each parent before its children."""
    builder = _TreeBuilder()
    # Browsers parse a marked section, such as <![if IE]>, as a comment up to the next ">", like any unknown declaration.
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<!_["))
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._open = [self.elements[0]]
        # Index the depths of open elements by tag to avoid scanning the stack on deeply nested pages.
        self._depths: dict[str, list[int]] = {}
        self._hidden_from: int | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end(self._depth_of("p"))
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, container_depth = (
                self._depth_of(*tags) for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            self._end(close_depth if close_depth > container_depth else 0)

        element = Element(tag, dict(attrs), self._open[-1])
        is_visible = self._hidden_from is None and not _is_hidden(element)
        if is_visible:
            element.parent.children.append(element)
            self.elements.append(element)
        if tag not in VOID_TAGS:
            if not is_visible and self._hidden_from is None:
                self._hidden_from = len(self._open)
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        depth = (
            self._depth_of(*HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._depth_of(tag)
        )
        if tag in ("br", "p") and not depth:
            self.handle_data(" ")
        self._end(depth)

    def handle_data(self, data: str) -> None:
        if self._hidden_from is None:
            self._open[-1].children.append(data)

    def _depth_of(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _end(self, depth: int) -> None:
        """Close the element at `depth` and all its open descendants. The body, at depth 0, is never closed."""
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().tag].pop()
            if self._hidden_from == len(self._open):
                self._hidden_from = None


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
