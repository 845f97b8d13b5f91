"""Parse HTML into a tree of block elements and a list of text blocks, and align two such trees.

Elements may nest to any depth. Only alignment is limited, to ``_MAX_DEPTH`` (200) levels of block elements: deeper
elements are not matched against the seed page, and are identified by their label and order instead.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Elements that hold body text. Siblings with the same label are merged into one node, however many a page has.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd figure figcaption caption address summary".split()
)
# Elements that group blocks.
_CONTAINER_TAGS = frozenset(
    "div section article main nav aside header footer form fieldset dialog details menu center hgroup "
    "ul ol dl table thead tbody tfoot tr td th".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer dialog menu button select svg template object video audio".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination masthead footer sidebar related share social cookie cookies consent notice "
    "newsletter subscribe popup modal comment comments replies".split()
)
# Start tag -> (open elements it implicitly closes, ancestor tags that limit the search scope).
_CLOSED_BY = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
}
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | [!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")
_MAX_DEPTH = 200
_MAX_SIMILAR_SIBLINGS = 12

type Skeleton = tuple[str, list[Skeleton]]


@dataclass(eq=False, slots=True)
class Node:
    """A block element. ``furniture`` flags boilerplate by tag or role, ``suspect`` likely boilerplate by class name."""

    tag: str
    label: str
    parent: "Node | None" = None
    furniture: bool = False
    suspect: bool = False
    in_article: bool = False
    holds_main: bool = False
    children: list["Node"] = field(default_factory=list)
    by_label: dict[str, list["Node"]] = field(default_factory=dict)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def skeleton(self, max_depth: int = _MAX_DEPTH) -> Skeleton:
        """Return the tree of labels, without text. Nodes below ``max_depth`` are flattened into leaves, in order."""
        if not max_depth:
            return self.label, [
                (node.label, []) for child in self.children for node in child.walk()
            ]
        return self.label, [child.skeleton(max_depth - 1) for child in self.children]


class Block(NamedTuple):
    """A run of text between block boundaries, with its number of non-link characters."""

    node: Node
    text: str
    plain_chars: int


def parse_html(html: str) -> tuple[Node, list[Block]]:
    """Return the root node and text blocks in document order, repairing unclosed and stray tags much as browsers do."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.text(html[position:])
    builder.end_block()
    return builder.root, builder.blocks


def slots(page: Skeleton, seed: Skeleton | None) -> list[int]:
    """Return a slot id for each node in pre-order, identifying the same position on all pages of the seed's host.

    A node aligned to a seed node by simple tree matching takes its id from that node's position. An unmatched node's id
    is hashed from its parent's slot and its own label, so subtrees missing from the seed are still stable across pages.
    """
    slot_ids = []

    def assign_slots(tree: Skeleton, slot: int, alignment: dict) -> None:
        slot_ids.append(slot)
        unmatched_counts = {}
        for index, child in enumerate(tree[1]):
            if index in alignment:
                child_key, child_alignment = alignment[index]
            else:
                unmatched_counts[child[0]] = unmatched_counts.get(child[0], 0) + 1
                child_key = f"{child[0]} {unmatched_counts[child[0]]}"
                child_alignment = {}
            assign_slots(
                child,
                xxh3_64_intdigest(str(child_key).encode(), slot) >> 1,
                child_alignment,
            )

    assign_slots(page, 0, match_trees(page, seed)[1] if seed else {})
    return slot_ids


def match_trees(
    left: Skeleton, right: Skeleton, max_depth: int = _MAX_DEPTH
) -> tuple[int, dict]:
    """Find a maximum matching that preserves labels, parents and order, using simple tree matching (Yang, 1991).

    Returns the number of matched nodes and a mapping from the index of each matched child of ``left`` to the index of
    its match in ``right`` and the alignment of their subtrees.
    """
    if left[0] != right[0]:
        return 0, {}
    if not left[1] or not right[1] or not max_depth:
        return 1, {}
    shared_labels = {child[0] for child in left[1]} & {child[0] for child in right[1]}
    left_indices, right_indices = (
        [i for i, child in enumerate(tree[1]) if child[0] in shared_labels]
        for tree in (left, right)
    )
    matches = [
        [match_trees(left[1][i], right[1][j], max_depth - 1) for j in right_indices]
        for i in left_indices
    ]
    scores = [[0] * (len(right_indices) + 1) for _ in range(len(left_indices) + 1)]
    for i in reversed(range(len(left_indices))):
        for j in reversed(range(len(right_indices))):
            scores[i][j] = max(
                scores[i + 1][j],
                scores[i][j + 1],
                scores[i + 1][j + 1] + matches[i][j][0],
            )
    alignment, i, j = {}, 0, 0
    while scores[i][j]:
        size, child_alignment = matches[i][j]
        if size and scores[i][j] == scores[i + 1][j + 1] + size:
            alignment[left_indices[i]] = right_indices[j], child_alignment
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            i += 1
        else:
            j += 1
    return scores[0][0] + 1, alignment


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    linked: bool
    muted: bool


class _TreeBuilder:
    """Builds the block tree. Inline elements create no nodes; they only mark link text or suppress boilerplate text."""

    def __init__(self):
        self.root = Node("body", "body")
        self.blocks = []
        self._open = [_OpenElement("", self.root, False, False)]
        self._depths = defaultdict(list)
        self._parts, self._link_chars = [], 0

    def text(self, raw_text: str) -> None:
        current = self._open[-1]
        if not current.muted:
            text = (
                unescape(_OVERSIZED_CHAR_REF.sub("�", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._parts.append(text)
            self._link_chars += len(text) * current.linked

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        self._open[-1].node, text, max(0, len(text) - self._link_chars)
                    )
                )
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block or tag in ("br", "hr"):
            self.end_block()
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag in ("svg", "math") and attributes.endswith("/"))
        ):
            return
        if is_block and self._open[-1].node.tag == "p":
            self._close_nearest(("p",))
        if tag in _CLOSED_BY:
            self._close_nearest(*_CLOSED_BY[tag])
        self._depths[tag].append(len(self._open))
        _, node, in_link, suppressed = self._open[-1]
        label, is_boilerplate, is_suspect = _classify_element(tag, attributes)
        if is_block:
            self._open.append(
                _OpenElement(
                    tag,
                    _get_or_create_child(node, tag, label, is_boilerplate, is_suspect),
                    in_link,
                    suppressed,
                )
            )
        else:
            self._open.append(
                _OpenElement(
                    tag,
                    node,
                    in_link or tag == "a",
                    suppressed or is_boilerplate or is_suspect,
                )
            )

    def close(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
            self._close_nearest((tag,))
        elif tag == "a" or self._open[-1].muted:
            self._close_nearest((tag,))
        else:
            self._close_nearest((tag,), (self._open[-1].node.tag,))

    def _close_nearest(
        self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()
    ) -> None:
        depth = self._innermost(tags)
        if depth and depth >= self._innermost(scope_tags):
            if self._open[depth - 1].node is not self._open[-1].node:
                self.end_block()
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0, without scanning the stack."""
        max_depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                max_depth = max(max_depth, depths[-1])
        return max_depth


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's label and its definite and suspected boilerplate flags. Digits in names are ignored."""
    if not attributes or (tag == "a" and "class" not in attributes):
        return tag, tag in _BOILERPLATE_TAGS, tag == "form"
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "").split()
    words = [
        word.lower()
        for word in _NAME_WORD.findall(f"{' '.join(classes)} {attrs.get('id', '')}")
    ]
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    is_boilerplate = (
        bool(hidden)
        or tag in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
    )
    is_suspect = tag == "form" or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    name = "-".join(_NAME_WORD.findall(classes[0] if classes else attrs.get("id", "")))
    return (
        f"{tag}{'.' * bool(name)}{name}{'!' * (is_boilerplate or is_suspect)}",
        is_boilerplate,
        is_suspect,
    )


def _get_or_create_child(
    parent: Node, tag: str, label: str, is_boilerplate: bool, is_suspect: bool
) -> Node:
    siblings = parent.by_label.setdefault(label, [])
    if len(siblings) < (1 if tag in PROSE_TAGS else _MAX_SIMILAR_SIBLINGS):
        is_banner = tag == "header" and not parent.in_article and parent.tag != "main"
        siblings.append(
            Node(
                tag,
                label,
                parent,
                is_boilerplate or is_banner,
                is_suspect,
                parent.in_article or tag == "article",
            )
        )
        parent.children.append(siblings[-1])
    if tag in ("main", "h1"):
        # An ancestor of the main content or the headline is never suspected boilerplate, whatever its class names.
        ancestor = siblings[-1]
        while ancestor and not ancestor.holds_main:
            ancestor.suspect, ancestor.holds_main, ancestor = (
                False,
                True,
                ancestor.parent,
            )
    return siblings[-1]
