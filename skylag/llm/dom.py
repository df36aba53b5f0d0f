"""Parse HTML into a tree of block elements with visible text blocks as leaves, and compute node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import cache
from html.parser import HTMLParser

import numpy as np

from skylag.llm.tree_model import FlatForest

# Block-level tags grouped by the role used as a model feature. Other elements are treated as inline.
ROLES = {
    "text": "",
    "page": "",
    "p": "p",
    "h1": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "quote": "blockquote pre",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "figure": "figure figcaption",
    "div": "div center hgroup hr",
    "section": "section details",
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset",
}
BOILERPLATE_ROLES = ("nav", "header", "footer", "aside", "form")
# Void elements, and elements whose content is not rendered as body text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas select textarea button".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph or heading.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in class, id and role attributes, grouped by the page region they indicate.
CUE_KEYWORDS = {
    "content": "article content main post entry story body text prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar",
    "header": "header masthead banner logo hdr",
    "footer": "footer ftr contentinfo copyright colophon",
    "sidebar": "sidebar aside complementary widget rail related recommended trending teaser",
    "notice": "cookie cookies consent gdpr notice popup modal dialog overlay disclaimer paywall",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion",
    "comment": "comment comments reply replies respond",
    "tool": "share sharing social newsletter subscribe signup login tags meta byline",
    # Ambiguous keywords that can indicate either article content or boilerplate.
    "vague": "links head top foot legal bottom side popular more alert discussion responses thread feedback reviews "
    "commentary search form",
}
_ROLE_BY_TAG = {tag: i for i, tags in enumerate(ROLES.values()) for tag in tags.split()}
_CUE_BIT_BY_WORD = {
    word: 1 << i
    for i, words in enumerate(CUE_KEYWORDS.values())
    for word in words.split()
}
_BOILERPLATE_CUE_MASK = sum(
    1 << i
    for i, category in enumerate(CUE_KEYWORDS)
    if category not in ("content", "vague")
)
_COMMENT_CUE = _CUE_BIT_BY_WORD["comment"]
# Keywords of at least this length also match as a prefix or suffix, as in "commentlist".
_STEM_LENGTH = 6
_TEXT, _PAGE = 0, 1
_TAGS_CLOSED_BY_BLOCK = ("p", "h1", "h2", "h3", "h4", "h5", "h6")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ParsedPages:
    """The nodes of a batch of pages in document order. ``blocks`` maps each leaf's node ID to its text."""

    def __init__(self, htmls: Iterable[str]):
        nodes: list[list[int]] = []
        self.blocks: dict[int, str] = {}
        get_cues = cache(_cues_of)
        for html in htmls:
            _TreeBuilder(nodes, self.blocks, get_cues).build(html)
        (
            parent,
            self._end,
            depth,
            self._role,
            self._cues,
            self._name,
            self._chars,
            self._linked,
        ) = np.array(nodes).T
        self._parent = parent
        self._roots = np.flatnonzero(parent < 0)
        self.page = np.cumsum(parent < 0) - 1
        char_share = self._share_of_page(self._chars)
        self.forest = FlatForest(
            parent, depth, np.array(self._features(), np.float32).T, char_share
        )

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self._end] - prefix_sums[:-1]

    def _count_above(self, flags: np.ndarray) -> np.ndarray:
        """Count each node's flagged ancestors, including the node itself."""
        return np.cumsum(
            flags - np.bincount(self._end[flags], minlength=len(flags) + 1)[:-1]
        )

    def _share_of_page(self, values: np.ndarray) -> np.ndarray:
        subtree_sums = self.sum_below(values)
        return subtree_sums / np.maximum(subtree_sums[self._roots][self.page], 1)

    def _is_best_of_page(self, scores: np.ndarray) -> np.ndarray:
        return (scores > 0) & (
            scores == np.maximum.reduceat(scores, self._roots)[self.page]
        )

    def _features(self) -> list[np.ndarray]:
        node_ids = np.arange(len(self.page))
        parent = np.where(self._parent < 0, node_ids, self._parent)
        has_role = {name: self._role == i for i, name in enumerate(ROLES)}
        is_container = (
            has_role["div"]
            | has_role["section"]
            | has_role["article"]
            | has_role["list"]
        )
        # A container with only comments and their heading inherits the comment cue.
        in_comment = self._count_above(self._cues & _COMMENT_CUE > 0) > 0
        has_other_content = (
            self.sum_below(
                has_role["h1"]
                | has_role["text"] & ~in_comment & ~has_role["heading"][parent]
            )
            > 0
        )
        cue_bits = self._cues | _COMMENT_CUE * (
            is_container
            & ~in_comment
            & ~has_other_content
            & (self.sum_below(in_comment) > 0)
        )
        cue_flags = [cue_bits >> i & 1 for i in range(len(CUE_KEYWORDS))]
        is_comment = cue_bits & _COMMENT_CUE > 0
        chars = self.sum_below(self._chars)
        link_density = self.sum_below(self._linked) / np.maximum(chars, 1)

        # Score text by its non-link characters, down-weighted for each boilerplate ancestor.
        is_boilerplate = np.any(
            [has_role[name] for name in BOILERPLATE_ROLES], axis=0
        ) | (cue_bits & _BOILERPLATE_CUE_MASK > 0)
        boilerplate_depth = self._count_above(is_boilerplate)
        text_score = (self._chars - self._linked) * 64 ** np.maximum(
            3 - boilerplate_depth, 0
        )
        score_share = self._share_of_page(text_score)
        is_headline = self._is_best_of_page(text_score * has_role["h1"][parent])
        has_headline = self.sum_below(is_headline) > 0
        headline_id = np.maximum.reduceat(node_ids * is_headline, self._roots)[
            self.page
        ]
        is_densest = self._is_best_of_page(
            np.bincount(parent[parent], text_score, len(text_score))
        )
        contains_densest = self.sum_below(is_densest) > 0
        # Comments and teasers appear as repeated siblings with the same tag, class and subtree structure.
        signature = (self._name * 1021 + self.sum_below(self._role**2)) % (1 << 24)
        _, signature_group, group_sizes = np.unique(
            parent << 24 | signature, return_inverse=True, return_counts=True
        )
        is_repeated = is_container & (group_sizes[signature_group] > 1)
        n_blocks = self.sum_below(has_role["text"])
        is_lead = self._is_best_of_page(
            (node_ids > headline_id)
            * (self._chars - self._linked >= 60)
            / (node_ids + 1)
        )
        has_copyright = np.zeros(len(node_ids), bool)
        has_copyright[
            [node_id for node_id, text in self.blocks.items() if "©" in text]
        ] = True
        is_minor = score_share < 0.5

        def child_char_share(flags: np.ndarray) -> np.ndarray:
            return np.bincount(parent, chars * flags, len(chars)) / np.maximum(chars, 1)

        def subtree_char_share(flags: np.ndarray) -> np.ndarray:
            return self.sum_below(
                self._chars * (self._count_above(flags) > 0)
            ) / np.maximum(chars, 1)

        # Article sections start with a non-link heading, followed by body text or nested sections.
        next_node = np.minimum(node_ids + 1, node_ids[-1])
        is_plain_list = has_role["list"] & (
            subtree_char_share(has_role["item"] & (n_blocks > 1)) < 0.5
        )
        is_body_text = (
            has_role["p"]
            | has_role["quote"]
            | has_role["table"]
            | has_role["figure"]
            | is_plain_list
        ) & (link_density < 0.5)
        starts_with_heading = (
            is_container
            & has_role["heading"][next_node]
            & (link_density[next_node] < 0.5)
        )
        is_section = starts_with_heading & (child_char_share(is_body_text) > 0.4)
        is_section = starts_with_heading & (
            child_char_share(is_body_text | is_section) > 0.4
        )
        _, name_group = np.unique(parent << 24 | self._name, return_inverse=True)
        in_content_section_group = is_section & (
            np.bincount(name_group, is_section & ~is_boilerplate)[name_group] > 0
        )
        paragraph_share = child_char_share(has_role["p"])
        is_main_article = self._is_best_of_page(
            has_role["article"] * (has_headline + score_share)
        )
        in_main_article = self._count_above(is_main_article) > 0
        contains_main_article = self.sum_below(is_main_article) > 0
        is_comment_like = (
            (is_repeated | has_role["item"]) & (n_blocks > 1) & ~is_section
        )
        return [
            *has_role.values(),
            *cue_flags,
            np.ones(len(node_ids)),
            np.log1p(chars) / 8,
            chars == 0,
            link_density,
            score_share,
            is_minor,
            is_boilerplate & is_minor & ~has_headline,
            is_boilerplate & ~has_headline,
            is_container & is_minor,
            is_container & (link_density > 0.5),
            is_container & (link_density > 0.95),
            is_repeated & ~is_section,
            is_container * subtree_char_share(is_comment_like),
            starts_with_heading * subtree_char_share(is_comment_like),
            in_content_section_group & is_boilerplate & ~is_comment,
            has_role["heading"] & is_boilerplate & ~is_comment,
            has_headline
            & (child_char_share(has_role["p"] | is_section & ~is_boilerplate) > 0),
            is_container * paragraph_share,
            is_section & ~is_boilerplate,
            is_section & has_headline[parent],
            is_container & in_main_article & ~is_boilerplate,
            contains_main_article[parent]
            & ~contains_main_article
            & ~in_main_article
            & ~has_headline,
            is_container & (n_blocks == 1),
            is_container & has_role["heading"][next_node],
            is_container & is_densest[parent],
            is_container & ~has_headline & has_headline[parent] & ~is_densest[parent],
            node_ids == headline_id + 1,
            self.sum_below(is_lead) > 0,
            is_container & is_minor & (self.sum_below(has_copyright) > 0),
            has_headline,
            has_headline & contains_densest,
            self._end <= headline_id,
            headline_id == 0,
            is_densest,
            contains_densest,
            self._count_above(is_densest) > 0,
            self._count_above(has_role["article"] | has_role["main"]) > 0,
            self.sum_below(has_role["article"] | has_role["main"]) > 0,
        ]


def _cues_of(label: str) -> int:
    """Return a bitmask of the ``CUE_KEYWORDS`` categories matched by an element's class, id and role values."""
    cue_bits = set()
    for word in map(str.lower, _NAME_WORD_PATTERN.findall(label)):
        affix_matches = (
            cue
            for cue in _CUE_BIT_BY_WORD
            if len(cue) >= _STEM_LENGTH and (word.startswith(cue) or word.endswith(cue))
        )
        cue_bits.update(
            map(
                _CUE_BIT_BY_WORD.get,
                [word] if word in _CUE_BIT_BY_WORD else affix_matches,
            )
        )
    return sum(cue_bits)


class _TreeBuilder(HTMLParser):
    """Parse one page and append its nodes as [parent, subtree end, depth, role, cues, name ID, chars, link chars].

    If inline elements mark all of a block's text as boilerplate, the block is wrapped in a synthetic container node
    that carries their cues.
    """

    def __init__(
        self,
        nodes: list[list[int]],
        blocks: dict[int, str],
        get_cues: Callable[[str], int],
    ):
        super().__init__()
        self._nodes = nodes
        self._blocks = blocks
        self._names = {}
        self._cues_of = get_cues
        self._open: list[tuple[str, bool, bool, int]] = []
        self._inline_cues = _BOILERPLATE_CUE_MASK
        self._path: list[tuple[str, int]] = []
        self._n_open = Counter()
        self._n_unseen = 0
        self._pieces = []
        self._linked = 0

    def build(self, html: str) -> None:
        self._open.append(("", True, False, 0))
        self._path.append(("", self._add_node(_PAGE)))
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
        self.close()
        self._close_through("")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag in _ROLE_BY_TAG or "-" in tag
        if is_block:
            self._close_implied(tag)
        if (is_block or tag == "br") and not self._n_unseen:
            self._end_block()
        if tag in VOID_TAGS:
            return
        attributes = dict(attrs)
        is_hidden = (
            tag in IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        is_block = is_block and not self._n_unseen
        cues = (
            self._cues_of(
                " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            )
            if attributes
            else 0
        )
        if is_block:
            name_id = self._names.setdefault(
                (tag, attributes.get("class")), len(self._names) + 1
            )
            self._path.append(
                (
                    tag,
                    self._add_node(
                        _ROLE_BY_TAG.get(tag, _ROLE_BY_TAG["div"]), cues, name_id
                    ),
                )
            )
        self._open.append(
            (tag, is_block, is_hidden, 0 if is_block else cues | self._open[-1][3])
        )
        self._n_open[tag] += 1
        self._n_unseen += is_hidden

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        if not self._n_unseen:
            self._pieces.append(data)
            self._linked += len(data) if self._n_open["a"] else 0
            if not data.isspace():
                self._inline_cues &= self._open[-1][3]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def _close_implied(self, tag: str) -> None:
        while self._path[-1][0] in _TAGS_CLOSED_BY_BLOCK or self._path[-1][
            0
        ] in IMPLIED_END_TAGS.get(tag, ()):
            if self._n_unseen and any(self._n_open[name] for name in IGNORED_TAGS):
                return
            self._close_through(self._path[-1][0])

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_block, is_hidden, _ = self._open.pop()
            self._n_open[closed_tag] -= 1
            self._n_unseen -= is_hidden
            if is_block:
                self._end_block()
                self._nodes[self._path.pop()[1]][1] = len(self._nodes)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            if self._inline_cues:
                self._path.append(
                    ("", self._add_node(_ROLE_BY_TAG["div"], self._inline_cues))
                )
            self._blocks[
                self._add_node(
                    _TEXT, chars=len(text), linked=min(self._linked, len(text))
                )
            ] = text
            if self._inline_cues:
                self._nodes[self._path.pop()[1]][1] = len(self._nodes)
        self._pieces, self._linked, self._inline_cues = [], 0, _BOILERPLATE_CUE_MASK

    def _add_node(
        self,
        role: int,
        cues: int = 0,
        name_id: int = 0,
        chars: int = 0,
        linked: int = 0,
    ) -> int:
        node_id = len(self._nodes)
        parent = self._path[-1][1] if self._path else -1
        self._nodes.append(
            [parent, node_id + 1, len(self._path), role, cues, name_id, chars, linked]
        )
        return node_id
