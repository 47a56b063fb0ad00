"""Induce a site's wrappers from its pages and use them to extract the main content.

DOM trees are aligned with simple tree matching (Yang, 1991) and merged into one tree of slots per layout. A slot whose
text is the same across pages is classified as template. The remaining slots are variable, and the smallest subtree that
contains most of their text is the content. Menus, adverts and comments also vary between pages, so boxes that are
marked up as such, or consist mostly of links, are removed as boilerplate.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import xxhash

from haulbook.llm.dom import Block, Box

_TEMPLATE_THRESHOLD = 0.6  # fraction of a slot's pages that must have identical text for it to be template
_MIN_PAGES_FOR_LINES = 5  # minimum number of pages that must contain a line of a variable slot for it to be template
_TEMPLATE_LINE_THRESHOLD = 0.95  # minimum fraction of pages; below 1 so one truncated page cannot affect a whole site
_LAYOUT_MATCH_THRESHOLD = (
    0.5  # fraction of a page's boxes that must align with a layout for it to match
)
_CONTENT_THRESHOLD = 0.6  # fraction of a subtree's variable text that one child needs to be selected as the content
_LINK_DENSITY_THRESHOLD = (
    0.7  # fraction of link text above which a box is treated as navigation
)
_ARTICLE_TAGS = ("article", "main")

# For tree matching, siblings beyond these limits are collapsed into an earlier box. No text is lost.
_MAX_CHILDREN = 200
_MAX_EQUAL_CHILDREN = 12


@dataclass(eq=False, slots=True)
class Slot:
    """A node in a site's layout tree. The root slot is the wrapper."""

    tag: str
    names: frozenset[str] = frozenset()
    is_template: bool = False
    is_content: bool = False
    template_lines: frozenset[int] = (
        frozenset()
    )  # hashes of this slot's blocks that repeat across pages
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0  # number of pages merged into this slot

    def descend(self) -> Iterator["Slot"]:
        """Yield this slot and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.descend()

    def to_json(self) -> str:
        def encode(slot: Slot) -> list:
            labels = slot.is_template, slot.is_content, sorted(slot.template_lines)
            return [
                slot.tag,
                sorted(slot.names),
                *labels,
                list(map(encode, slot.children)),
                slot.pages,
            ]

        return json.dumps(encode(self), separators=(",", ":"))

    @staticmethod
    def from_json(text: str) -> "Slot":
        def decode(
            tag, names, is_template, is_content, line_hashes, children, page_count=0
        ) -> Slot:
            child_slots = [decode(*child) for child in children]
            return Slot(
                tag,
                frozenset(names),
                is_template,
                is_content,
                frozenset(map(_to_signed_int64, line_hashes)),
                child_slots,
                page_count,
            )

        return decode(*json.loads(text))


class SlotStats(NamedTuple):
    """Text statistics for a slot, aggregated over the distinct pages that have text in it."""

    pages: int
    agreeing: int  # number of pages with the most common text
    chars: int
    plain_chars: int
    titles: int
    lines: list[
        tuple[int, int, int]
    ]  # (hash, length, page count); covers at least the lines on over half the pages


@dataclass
class Site:
    """A host's layouts, which serve as its wrappers once their slots are classified.

    Unnamed boxes can be aligned in several ways, so a page structure that is frequent enough to be classified on its
    own gets an ``exact`` layout in addition to the ``merged`` layout it shares with similar structures.
    """

    merged: list[Slot]
    exact: dict[str, Slot]

    def layouts(self) -> list[Slot]:
        return [*self.merged, *self.exact.values()]

    def wrapper_of(self, page: Box) -> Slot | None:
        return self.exact.get(serialize_structure(page)) or _find_best_layout(
            self.merged, page
        )

    def places(self, structure: str) -> Iterator[tuple[int, list[int | None]]]:
        """Yield the index of each layout a page structure contributes to, with the slot index of each of its boxes."""
        tree = Slot.from_json(structure)
        for layout in filter(
            None, (self.exact.get(structure), _find_best_layout(self.merged, tree))
        ):
            alignment, slot_indices = _align(layout, tree), {
                slot: index for index, slot in enumerate(layout.descend())
            }
            yield self.layouts().index(layout), [
                slot_indices.get(alignment.get(box)) for box in tree.descend()
            ]

    def to_json(self) -> str:
        return json.dumps(
            [
                [layout.to_json() for layout in group]
                for group in (self.merged, self.exact.values())
            ]
        )

    @staticmethod
    def from_json(text: str) -> "Site":
        """Deserialize a site. Also accepts the JSON of a single wrapper."""
        payload = json.loads(text)
        if isinstance(payload[0], str):
            return Site([Slot.from_json(text)], {})
        merged, exact = (list(map(Slot.from_json, group)) for group in payload)
        return Site(merged, {serialize_structure(layout): layout for layout in exact})


def serialize_structure(tree: Box | Slot) -> str:
    """Serialize a tree's structure, without its text, as the JSON of an unclassified wrapper."""

    def copy_structure(node: Box | Slot) -> Slot:
        return Slot(
            node.tag, node.names, children=list(map(copy_structure, node.children))
        )

    return copy_structure(tree).to_json()


def summarize_page(page: Box) -> tuple[int, int, str, list[tuple]]:
    """Return a page's features for wrapper induction: text hash, title hash, structure and box summaries.

    Each box with text is summarized by its index, text hash, character count, non-link character count, title count,
    and the hash and length of each distinct line. If the page has no title, the title hash falls back to the text hash.
    """
    page = _collapse_siblings(_remove_boilerplate(page))
    summaries = []
    titles = []
    for index, box in enumerate(page.descend()):
        if texts := [block.text for block in box.blocks]:
            box_titles = [block.text for block in box.blocks if block.is_title]
            counts = (
                sum(map(len, texts)),
                _count_non_link_chars(box.blocks),
                len(box_titles),
            )
            lines = [(_line_hash(text), len(text)) for text in dict.fromkeys(texts)]
            summaries.append((index, _line_hash("\n".join(texts)), *counts, lines))
            titles += box_titles
    digest = _line_hash("\n".join(_all_text(page)))
    return (
        digest,
        _line_hash("\n".join(titles)) if titles else digest,
        serialize_structure(page),
        summaries,
    )


def merge_layouts(trees: Iterable[Slot]) -> list[Slot]:
    """Merge each tree, most frequent first, into its best-matching layout, or start a new layout if none matches."""
    layout_indices = {}
    layouts_by_key = defaultdict(set)
    for tree in sorted(trees, key=lambda tree: (-tree.pages, tree.to_json())):
        # Prefix filtering: a layout missing at most k boxes must contain one of any k + 1, so look up only the rarest.
        candidates_per_node = sorted(
            _candidate_layout_sets(tree, layouts_by_key, [layout_indices]),
            key=_total_size,
        )
        rarest = candidates_per_node[
            : int((1 - _LAYOUT_MATCH_THRESHOLD) * len(candidates_per_node)) + 1
        ]
        candidates = sorted(
            set().union(
                *(layouts for layout_sets in rarest for layouts in layout_sets)
            ),
            key=layout_indices.get,
        )
        layout = _merge_into_layout(
            _find_best_layout(candidates, tree, _LAYOUT_MATCH_THRESHOLD)
            or Slot("html"),
            tree,
        )
        layout_indices.setdefault(layout, len(layout_indices))
        for key in (key for node in tree.descend() for key in _match_keys(node)):
            layouts_by_key[key].add(layout)
    return list(layout_indices)


def prune_single_page_slots(layouts: list[Slot]) -> list[Slot]:
    """Drop slots that occur on only one page, since there is nothing to compare their text with.

    Single-page layouts are first merged into one layout, as their pages may still share some structure.
    """

    def merge_all(trees: list[Slot]) -> Slot:
        return (
            trees[0]
            if len(trees) == 1
            else _merge_into_layout(merge_all(trees[::2]), merge_all(trees[1::2]))
        )

    def prune(slots: list[Slot]) -> list[Slot]:
        return [
            replace(slot, children=prune(slot.children))
            for slot in slots
            if slot.pages > 1
        ]

    single_page_layouts = [layout for layout in layouts if layout.pages == 1]
    return prune(layouts) + prune([merge_all([Slot("html"), *single_page_layouts])])


def classify_slots(wrapper: Slot, slot_stats: dict[Slot, SlotStats]) -> None:
    """Mark a layout's template slots and its content slot in place."""
    for slot, stats in slot_stats.items():
        _mark_template(slot, stats)
    article_slots = [
        node
        for slot in wrapper.descend()
        if slot.tag in _ARTICLE_TAGS
        for node in slot.descend()
    ]
    if all(slot.is_template or slot not in slot_stats for slot in article_slots):
        # The pages are duplicates of one article, so its text is content even though it never varies.
        for slot in article_slots:
            slot.is_template, slot.template_lines = False, frozenset()
    _find_content(
        wrapper,
        {slot: stats for slot, stats in slot_stats.items() if not slot.is_template},
    ).is_content = True


def induce_wrapper(pages: Iterable[Box]) -> Slot:
    """Induce a wrapper from pages that share a layout. With a single page, all slots are treated as variable."""
    return _induce(_collapse_siblings(_remove_boilerplate(page)) for page in pages)


def extract(page: Box, wrapper: Site | Slot | None) -> str:
    """Extract the main text of a page, one line per block.

    If the content is not in the wrapper's content slot, fall back to searching the page with its template text removed,
    and then the whole page.
    """
    page = _collapse_siblings(_remove_boilerplate(page))
    wrapper = wrapper.wrapper_of(page) if isinstance(wrapper, Site) else wrapper
    alignment = _align(wrapper, page) if wrapper else {}
    blocks, unexpected_blocks = _extract_blocks(page, alignment)
    if not blocks or _count_non_link_chars(blocks) < (
        1 - _CONTENT_THRESHOLD
    ) * _count_non_link_chars(unexpected_blocks):
        blocks = _extract_without_wrapper(
            _remove_template(page, alignment)
        ) or _extract_without_wrapper(page)
    return "\n".join(block.text for block in sorted(blocks))


def match_trees(slot: Slot, box: Box) -> tuple[float, list[tuple[Slot, Box]]]:
    """Return the weight and node pairs of the maximum-weight alignment that preserves parents and sibling order.

    Nodes match if their tags are equal and their names are equal or overlap. Equal names get a higher weight.
    """
    if slot.tag != box.tag or (
        slot.names != box.names and slot.names.isdisjoint(box.names)
    ):
        return 0.0, []
    left_nodes = _filter_matchable(slot.children, box.children)
    right_nodes = _filter_matchable(box.children, slot.children)
    # Each DP cell holds the best weight for two prefixes of the children and a linked list of the alignments used.
    row = [(0.0, None)] * (len(right_nodes) + 1)
    for left in left_nodes:
        prev_row, row = row, row[:1]
        for j, right in enumerate(right_nodes):
            weight, pairs = match_trees(left, right)
            best = row[-1] if row[-1][0] >= prev_row[j + 1][0] else prev_row[j + 1]
            match_weight = prev_row[j][0] + weight
            row.append(
                (match_weight, (pairs, prev_row[j][1]))
                if match_weight > best[0]
                else best
            )
    (weight, backpointer), aligned_pairs = row[-1], [(slot, box)]
    while backpointer:
        pairs, backpointer = backpointer
        aligned_pairs += pairs
    return weight + (1.0 if slot.names == box.names else 0.5), aligned_pairs


def _match_keys(node: Box | Slot) -> list[tuple[str, str]]:
    """Return a node's (tag, name) keys. Two nodes match if they share a key."""
    return [(node.tag, name) for name in node.names or ("",)]


def _filter_matchable(nodes: list, others: list) -> list:
    """Return the nodes that match at least one of ``others``. The rest cannot affect the alignment."""
    other_keys = {key for other in others for key in _match_keys(other)}
    return [node for node in nodes if not other_keys.isdisjoint(_match_keys(node))]


def _candidate_layout_sets(
    tree: Slot, layouts_by_key: dict[tuple[str, str], set[Slot]], parent_sets: list
) -> Iterator[list]:
    """For each non-root node, yield its candidate layout sets, by its own keys or its parent's, whichever has fewer."""
    for child in tree.children:
        yield (
            child_sets := min(
                [layouts_by_key[key] for key in _match_keys(child)],
                parent_sets,
                key=_total_size,
            )
        )
        yield from _candidate_layout_sets(child, layouts_by_key, child_sets)


def _total_size(layout_sets: list) -> int:
    return sum(map(len, layout_sets))


def _merge_into_layout(layout: Slot, tree: Slot) -> Slot:
    _merge_box(layout, tree, _align(layout, tree), nodes_by_slot := {})
    for slot, (node,) in nodes_by_slot.items():
        slot.pages += node.pages
    return layout


def _find_best_layout(
    layouts: list[Slot], tree: Box | Slot, min_match_ratio: float = 0
) -> Slot | None:
    """Return the best-aligned layout among those that match at least ``min_match_ratio`` of the non-root boxes."""
    box_count = sum(1 for _ in tree.descend()) - 1
    matches = ((layout, *match_trees(layout, tree)) for layout in layouts)
    weights = {
        layout: weight
        for layout, weight, pairs in matches
        if len(pairs) - 1 >= min_match_ratio * box_count
    }
    return max(weights, key=weights.get, default=None)


def _induce(pages: Iterable[Box]) -> Slot:
    wrapper, boxes_by_slot = Slot("html"), {}
    for page in {_all_text(page): page for page in pages}.values():
        _merge_box(wrapper, page, _align(wrapper, page), boxes_by_slot)
    classify_slots(
        wrapper,
        {
            slot: _compute_slot_stats(boxes)
            for slot, boxes in boxes_by_slot.items()
            if any(box.blocks for box in boxes)
        },
    )
    return wrapper


def _align(wrapper: Slot, page: Box) -> dict[Box, Slot]:
    return {box: slot for slot, box in match_trees(wrapper, page)[1]}


def _merge_box(
    slot: Slot,
    box: Box,
    alignment: dict[Box, Slot],
    boxes_by_slot: dict[Slot, list[Box]],
) -> None:
    """Record a box under its slot, inserting new slots for unmatched children after their matched siblings' slots."""
    boxes_by_slot.setdefault(slot, []).append(box)
    index = 0
    for child in box.children:
        if child in alignment:
            index = slot.children.index(alignment[child])
        else:
            slot.children.insert(index, Slot(child.tag, child.names))
        _merge_box(slot.children[index], child, alignment, boxes_by_slot)
        index += 1


def _compute_slot_stats(boxes: list[Box]) -> SlotStats:
    texts = [tuple(block.text for block in box.blocks) for box in boxes if box.blocks]
    blocks = [block for box in boxes for block in box.blocks]
    totals = (
        sum(len(block.text) for block in blocks),
        _count_non_link_chars(blocks),
        sum(block.is_title for block in blocks),
    )
    page_counts = Counter(line for text in texts for line in set(text))
    lines = [
        (_line_hash(line), len(line), page_count)
        for line, page_count in page_counts.items()
    ]
    return SlotStats(len(texts), max(Counter(texts).values()), *totals, lines)


def _mark_template(slot: Slot, stats: SlotStats) -> None:
    slot.is_template = stats.agreeing >= max(2, _TEMPLATE_THRESHOLD * stats.pages)
    min_pages = (
        stats.agreeing
        if slot.is_template
        else max(_MIN_PAGES_FOR_LINES, _TEMPLATE_LINE_THRESHOLD * stats.pages)
    )
    common_line_chars = {
        line_hash: length * page_count
        for line_hash, length, page_count in stats.lines
        if page_count >= min_pages
    }
    # Pages that share much of a variable slot's text are versions of one article, not instances of a template.
    if slot.is_template or 4 * sum(common_line_chars.values()) < stats.chars:
        slot.template_lines = frozenset(common_line_chars)


def _find_content(wrapper: Slot, variable_slot_stats: dict[Slot, SlotStats]) -> Slot:
    """Find the content slot by following article tags or the child with most variable text, never losing the title."""
    weights = {}
    title_counts = {}
    article_weights = {}

    def compute_weights(slot: Slot) -> None:
        stats = variable_slot_stats.get(slot)
        for child in slot.children:
            compute_weights(child)
        weights[slot] = (stats.plain_chars if stats else 0) + sum(
            weights[child] for child in slot.children
        )
        title_counts[slot] = (stats.titles if stats else 0) + sum(
            title_counts[child] for child in slot.children
        )
        is_article = slot.tag in _ARTICLE_TAGS
        article_weights[slot] = (
            weights[slot]
            if is_article
            else max((article_weights[child] for child in slot.children), default=0)
        )

    compute_weights(wrapper)
    slot = wrapper
    while slot.children and slot.tag != "article":
        child = max(
            slot.children,
            key=lambda child: (
                bool(article_weights[child]),
                bool(title_counts[child]),
                weights[child],
            ),
        )
        is_repeated = (
            sum(
                (sibling.tag, sibling.names) == (child.tag, child.names)
                for sibling in slot.children
            )
            > 1
        )
        is_section = is_repeated and (child.names or child.tag != "div")
        is_dominant = (
            not is_section and weights[child] > _CONTENT_THRESHOLD * weights[slot]
        )
        if not (article_weights[child] or is_dominant) or (
            title_counts[slot] and not title_counts[child]
        ):
            break
        slot = child
    return slot


def _extract_blocks(
    page: Box, alignment: dict[Box, Slot]
) -> tuple[list[Block], list[Block]]:
    """Return two lists of non-template blocks: those in the content slot, and those in unaligned or template boxes."""

    def iter_non_template_blocks(boxes: Iterable[Box]) -> Iterator[Block]:
        return (block for box in boxes for block in _varying_blocks(box, alignment))

    content_boxes = (
        node
        for box, slot in alignment.items()
        if slot.is_content
        for node in box.descend()
    )
    unexpected_boxes = (
        box
        for box in page.descend()
        if box not in alignment or alignment[box].is_template
    )
    return list(iter_non_template_blocks(content_boxes)), list(
        iter_non_template_blocks(unexpected_boxes)
    )


def _extract_without_wrapper(page: Box) -> list[Block]:
    return _extract_blocks(page, _align(_induce([page]), page))[0]


def _varying_blocks(box: Box, alignment: dict[Box, Slot]) -> list[Block]:
    template_hashes = alignment[box].template_lines if box in alignment else ()
    return [
        block
        for block in box.blocks
        if not template_hashes or _line_hash(block.text) not in template_hashes
    ]


def _remove_template(box: Box, alignment: dict[Box, Slot]) -> Box:
    children = [_remove_template(child, alignment) for child in box.children]
    return Box(
        box.tag, box.names, False, box.depth, children, _varying_blocks(box, alignment)
    )


def _line_hash(text: str) -> int:
    return _to_signed_int64(xxhash.xxh3_64_intdigest(text.encode()))


def _to_signed_int64(digest: int) -> int:
    """Reinterpret a 64-bit hash as a signed integer so that it fits Spark's ``LongType``."""
    return (digest + 2**63) % 2**64 - 2**63


def _remove_boilerplate(page: Box) -> Box:
    """Remove link lists and flagged boilerplate. A box with the title and most of the text is kept even if flagged."""
    half_page_chars = (
        sum(_count_non_link_chars(box.blocks) for box in page.descend()) / 2
    )

    def should_keep(box: Box) -> bool:
        subtree = list(box.descend())
        blocks = [block for node in subtree for block in node.blocks]
        has_title = any(block.is_title for block in blocks)
        if box.is_furniture:
            return _count_non_link_chars(blocks) > half_page_chars and (
                has_title or any(node.tag == "main" for node in subtree)
            )
        return has_title or _count_non_link_chars(blocks) >= (
            1 - _LINK_DENSITY_THRESHOLD
        ) * sum(len(block.text) for block in blocks)

    def prune(box: Box) -> Box:
        return Box(
            box.tag,
            box.names,
            False,
            box.depth,
            list(map(prune, filter(should_keep, box.children))),
            box.blocks,
        )

    return prune(page)


def _collapse_siblings(box: Box) -> Box:
    """Collapse excess siblings to limit alignment cost. Remove boilerplate first, as that checks each sibling alone."""
    children = []
    blocks = list(box.blocks)
    siblings_by_key = {}
    for child in box.children:
        siblings = siblings_by_key.setdefault((child.tag, child.names), [])
        if len(siblings) >= _MAX_EQUAL_CHILDREN:
            siblings[-1].children += child.children
            siblings[-1].blocks += child.blocks
        elif len(children) >= _MAX_CHILDREN:
            blocks += (block for node in child.descend() for block in node.blocks)
        else:
            siblings.append(
                Box(
                    child.tag,
                    child.names,
                    False,
                    child.depth,
                    list(child.children),
                    list(child.blocks),
                )
            )
            children.append(siblings[-1])
    return Box(
        box.tag,
        box.names,
        False,
        box.depth,
        list(map(_collapse_siblings, children)),
        sorted(blocks),
    )


def _count_non_link_chars(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)


def _all_text(page: Box) -> tuple[str, ...]:
    return tuple(block.text for box in page.descend() for block in box.blocks)
