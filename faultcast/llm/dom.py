"""Parse the block structure of web pages into trees stored as flat arrays.

Nodes are block elements, and their leaves are the text runs between block boundaries. Inline markup is
flattened into the text, and content that a browser would not render as body text is dropped. Any input
parses to a tree in linear time.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

TEXT, ROOT = "#text", "#root"

# Tags grouped by their role in the HTML standard. As in a browser, unlisted elements are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = frozenset(
    "annotation annotation-xml audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(\d{8,})")


class Node(NamedTuple):
    """A DOM node. ``names`` concatenates its class, id and role. Only text nodes set ``text`` and ``link_chars``."""

    page: int
    parent: int
    depth: int
    tag: str
    names: str
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    node: int
    unshown: bool
    in_link: bool


def _decoded(text: str) -> str:
    if "&#" in text:
        # Truncate to eight digits, already outside the Unicode range: Python rejects integers with thousands of digits.
        text = _LONG_NUMERIC_ENTITY.sub(
            lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), text
        )
    return html.unescape(text)


class _PageParser:
    """Parses one page and appends its nodes in document order, parents before children."""

    def __init__(self, nodes: list[Node], page: int):
        self._nodes, self._page = nodes, page
        self._open = [_OpenElement(ROOT, len(nodes), False, False)]
        self._levels = defaultdict(list)
        self._run, self._link_chars = [], 0
        nodes.append(Node(page, -1, 0, ROOT, "", "", 0))

    def read(self, source: str) -> None:
        pos = 0
        while match := _MARKUP.search(source, pos):
            self._add_text(source[pos : match.start()])
            pos, (closing, tag, raw_attributes) = match.end(), match.groups()
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag == "br":
                self._add_text(" ")
            elif closing:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, raw_attributes)
            elif not raw_attributes.endswith("/"):
                pos = _RAW_TEXT_END[tag].search(source, pos).end()
        self._add_text(source[pos:])
        self._end_run()

    def _add(
        self, tag: str, names: str = "", text: str = "", link_chars: int = 0
    ) -> int:
        parent = self._open[-1].node
        self._nodes.append(
            Node(
                self._page,
                parent,
                self._nodes[parent].depth + 1,
                tag,
                names,
                text,
                link_chars,
            )
        )
        return len(self._nodes) - 1

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].unshown:
            self._run.append(text := _decoded(text))
            self._link_chars += len(text.strip()) * self._open[-1].in_link

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self._add(TEXT, "", text, min(self._link_chars, len(text)))
        self._run, self._link_chars = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): double_quoted or single_quoted or unquoted
            for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
                raw_attributes
            )
        }
        is_block = tag in _BLOCK_TAGS
        if tag == "a":
            self._end(tag)
        if is_block:
            if self._levels["p"]:
                self._end("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(
                enclosing_tag := self._nodes[self._open[-1].node].tag, ()
            ):
                self._end(enclosing_tag)
        parent = self._open[-1]
        explicitly_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_hidden = parent.unshown or explicitly_hidden or tag in _HIDDEN_TAGS
        node = parent.node
        if is_block and not is_hidden:
            self._end_run()
            node = self._add(
                tag,
                " ".join(
                    attributes[name]
                    for name in ("class", "id", "role")
                    if name in attributes
                ),
            )
        if tag != "hr" and not (raw_attributes.endswith("/") and tag != "a"):
            self._levels[tag].append(len(self._open))
            self._open.append(
                _OpenElement(
                    tag,
                    node,
                    is_hidden,
                    parent.in_link or (tag == "a" and "href" in attributes),
                )
            )

    def _end(self, tag: str) -> None:
        if not self._levels[tag]:
            if tag == "p":
                self._end_run()
            return
        level = self._levels[tag][-1]
        if self._open[level - 1].node != self._open[-1].node:
            if tag not in _BLOCK_TAGS and tag not in _HIDDEN_TAGS and tag != "a":
                return
            self._end_run()
        while len(self._open) > level:
            self._levels[self._open.pop().tag].pop()


class Forest:
    """DOM trees for a batch of pages. Root nodes have parent -1, and ``levels`` groups node indices by depth."""

    def __init__(self, sources: Iterable[str]):
        self.nodes: list[Node] = []
        for page, source in enumerate(sources):
            _PageParser(self.nodes, page).read(source.removeprefix("\ufeff"))
        self.pages, self.parents, depths = np.array([node[:3] for node in self.nodes]).T
        self.is_text = np.array([node.tag == TEXT for node in self.nodes])
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        self.roots = self.levels[0]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in reversed(self.levels[1:]):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self.levels[1:]:
            sums[level] += sums[self.parents[level]]
        return sums

    def child_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents + 1, values, len(values) + 1)[1:]

    def texts(self, mask: np.ndarray) -> list[str]:
        """Join each page's text nodes selected by ``mask`` in document order, separated by blank lines."""
        blocks = [[] for _ in self.roots]
        for node in map(
            self.nodes.__getitem__, np.flatnonzero(mask & self.is_text).tolist()
        ):
            blocks[node.page].append(node.text)
        return ["\n\n".join(page) for page in blocks]
