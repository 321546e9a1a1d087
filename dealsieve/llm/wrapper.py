"""Site template induction using simple tree matching (Yang 1991; Zhai and Liu 2005)."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import xxhash

from dealsieve.llm.dom import (
    ARTICLE,
    FURNITURE,
    HEADINGS,
    MAIN,
    MAX_SIMILAR_SIBLINGS,
    Block,
    Node,
    Page,
)

# A text is constant if it appears in the same slot on at least this fraction of the pages with its container. Text
# inside an explicitly marked article requires a higher minimum page count.
CONSTANT_SHARE = 0.8
MIN_PAGES = 2
MIN_PAGES_IN_ARTICLE = 4

# A slot is a menu if its link density exceeds MENU_LINK_SHARE. A container is the article if it holds at least
# ARTICLE_SHARE of its parent's varying text.
MENU_LINK_SHARE = 0.8
ARTICLE_SHARE = 0.6
PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}


@dataclass(eq=False)
class Slot:
    """A template node with text statistics aggregated over distinct pages."""

    node: Node
    children: list["Slot"] = field(default_factory=list)
    n_pages: int = 0
    pages_by_text: Counter = field(default_factory=Counter)
    n_chars: int = 0
    link_chars: int = 0
    varying_chars_within: int = 0


class SiteTemplate:
    """A template built incrementally by aligning each page to it and inserting the unmatched nodes.

    If the pages are a subset of a site, `site_constants` supplies the site-wide constant texts. It maps each text's
    key from `page_signature` to the number of pages that contain it.
    """

    def __init__(
        self, pages: Sequence[Page], site_constants: Mapping[int, int] | None = None
    ):
        self.site_constants = site_constants or {}
        self.root = Slot(pages[0].nodes[0])
        self.slots = {
            nodes: self._align(nodes)
            for nodes in dict.fromkeys(page.nodes for page in pages)
        }
        self.paths = {nodes: _hash_paths(nodes) for nodes in self.slots}
        self.pages = [Page(page.nodes, _remove_boilerplate(page)) for page in pages]
        # Deduplicate pages so that a repeated article is not mistaken for template text.
        unique_pages = list(
            {
                tuple(block.text for block in page.blocks): page for page in self.pages
            }.values()
        )
        for page in unique_pages:
            self._count_texts(page)
        for page in unique_pages:
            varying_chars = _subtree_char_counts(
                page.nodes, self._varying_blocks(page, MIN_PAGES)
            )
            for slot, n_chars in zip(
                self.slots[page.nodes], varying_chars, strict=True
            ):
                slot.varying_chars_within += n_chars

    def main_texts(self) -> list[str]:
        """Extract each page's main text from the varying slots of its article."""
        texts = []
        for page in self.pages:
            article_root = self._article(page)
            article_nodes = _descendants(page.nodes, {article_root})
            has_article_role = page.nodes[article_root].role == ARTICLE
            full_text, varying_text = (
                " ".join(
                    text
                    for node, text, _ in self._varying_blocks(page, min_pages)
                    if node in article_nodes
                )
                for min_pages in (
                    math.inf,
                    MIN_PAGES_IN_ARTICLE if has_article_role else MIN_PAGES,
                )
            )
            # Pages that share most of a marked article are treated as revisions of it, so keep the full text.
            texts.append(
                full_text
                if has_article_role and 2 * len(varying_text) < len(full_text)
                else varying_text
            )
        return texts

    def _align(self, nodes: tuple[Node, ...]) -> list[Slot]:
        """Merge `nodes` into the template and return the slot for each node."""
        page_slots = [Slot(node) for node in nodes]
        for slot in page_slots[1:]:
            page_slots[slot.node.parent].children.append(slot)
        matches = dict(match_trees(page_slots[0], self.root)[1])
        for page_slot, template_slot in matches.items():
            position = 0
            for child in page_slot.children:
                if child in matches:
                    position = template_slot.children.index(matches[child])
                else:
                    template_slot.children.insert(position, child)
                position += 1
        return [matches.get(slot, slot) for slot in page_slots]

    def _count_texts(self, page: Page) -> None:
        slots = self.slots[page.nodes]
        for slot in slots:
            slot.n_pages += 1
        for node, text, link_chars in set(page.blocks):
            slots[node].pages_by_text[text] += 1
            slots[node].n_chars += len(text)
            slots[node].link_chars += link_chars

    def _varying_blocks(self, page: Page, min_pages: float) -> Iterator[Block]:
        """Yield the blocks that are neither constant nor part of a menu."""
        slots = self.slots[page.nodes]
        paths = self.paths[page.nodes]
        for block in page.blocks:
            if (
                self.site_constants
                and self.site_constants.get(_text_key(paths[block.node], block.text), 0)
                >= min_pages
            ):
                continue
            node = page.nodes[block.node]
            slot = slots[block.node]
            is_menu = (
                node.tag not in HEADINGS
                and slot.link_chars > MENU_LINK_SHARE * slot.n_chars
            )
            constant_threshold = max(
                min_pages, CONSTANT_SHARE * slots[max(node.parent, 0)].n_pages
            )
            if not is_menu and slot.pages_by_text[block.text] < constant_threshold:
                yield block

    def _article(self, page: Page) -> int:
        """Return the index of the largest marked article, or else the deepest node holding most of the varying text."""
        nodes, slots = page.nodes, self.slots[page.nodes]
        n_chars = _subtree_char_counts(nodes, page.blocks)
        non_empty = [i for i in range(len(nodes)) if n_chars[i]]
        varying_chars = [slot.varying_chars_within for slot in slots]
        current = next((i for i in non_empty if nodes[i].role == MAIN), 0)
        if articles := [i for i in non_empty if nodes[i].role == ARTICLE]:
            return max(articles, key=lambda i: (varying_chars[i], n_chars[i]))
        while children := [
            i for i in non_empty if nodes[i].parent == current and varying_chars[i]
        ]:
            largest_child = max(children, key=varying_chars.__getitem__)
            has_prose = len(children) >= MAX_SIMILAR_SIBLINGS or any(
                nodes[i].tag in PROSE_TAGS for i in children
            )
            if (
                has_prose
                or varying_chars[largest_child] < ARTICLE_SHARE * varying_chars[current]
            ):
                break
            current = largest_child
        return current


def match_trees(left: Slot, right: Slot) -> tuple[int, list[tuple[Slot, Slot]]]:
    """Return the score and node pairs of the best matching that preserves ancestry and sibling order.

    Nodes match if their tag and role are equal. Each pair scores 1, or 2 if the names are also equal.
    """
    if (left.node.tag, left.node.role) != (right.node.tag, right.node.role):
        return 0, []
    best = [(0, [])] * (len(right.children) + 1)
    for left_child in left.children:
        row = [(0, [])]
        for i, right_child in enumerate(right.children):
            score, pairs = match_trees(left_child, right_child)
            skipped = max(row[-1], best[i + 1], key=lambda cell: cell[0])
            total = best[i][0] + score
            row.append((total, best[i][1] + pairs) if total > skipped[0] else skipped)
        best = row
    return best[-1][0] + 1 + (left.node.name == right.node.name), [
        (left, right),
        *best[-1][1],
    ]


def page_signature(page: Page) -> tuple[bytes, list[int], list[tuple[int, int]]]:
    """Compute a page's hashes for site-level aggregation, independently of other pages.

    Returns a content digest for deduplication, the container path hashes, and a (container, key) pair per text.
    """
    paths = _hash_paths(page.nodes)
    blocks = _remove_boilerplate(page)
    containers = [paths[max(node.parent, 0)] for node in page.nodes]
    text_keys = {
        (containers[node], _text_key(paths[node], text)) for node, text, _ in blocks
    }
    digest = xxhash.xxh3_128_digest("\n".join(block.text for block in blocks).encode())
    return digest, sorted(set(containers)), sorted(text_keys)


def _hash_paths(nodes: Sequence[Node]) -> list[int]:
    """Hash each node's path from the root, using the tag, role and position among matching siblings at each level."""
    paths, sibling_counts = [0], Counter()
    for parent, tag, role, _ in nodes[1:]:
        sibling_counts[parent, tag, role] += 1
        paths.append(
            _text_key(
                paths[parent], f"{tag} {role} {sibling_counts[parent, tag, role]}"
            )
        )
    return paths


def _text_key(path_hash: int, text: str) -> int:
    """Hash `text`, seeded with `path_hash`, to a value that fits in a signed long."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed=path_hash) >> 1


def _remove_boilerplate(page: Page) -> tuple[Block, ...]:
    """Drop blocks inside boilerplate elements, except for headings in an article's own header.

    An element such as a form that contains the headline and most of the text is treated as a page wrapper and kept.
    """
    nodes = page.nodes
    n_chars = _subtree_char_counts(nodes, page.blocks)
    h1_chars = _subtree_char_counts(
        nodes, (block for block in page.blocks if nodes[block.node].tag == "h1")
    )
    boilerplate = {i for i, node in enumerate(nodes) if node.role == FURNITURE}
    wrappers = {
        i
        for i in boilerplate
        if h1_chars[i] and 2 * n_chars[i] > n_chars[0] and nodes[i].tag != "header"
    }
    article_nodes = _descendants(
        nodes, {i for i, node in enumerate(nodes) if node.role == ARTICLE}
    )
    headers = {
        i
        for i in boilerplate & article_nodes
        if "header" in (nodes[i].tag, *nodes[i].name.split())
    }
    excluded, header_nodes = _descendants(
        nodes, boilerplate - wrappers - headers
    ), _descendants(nodes, headers)
    excluded |= {i for i in header_nodes if nodes[i].tag not in HEADINGS}
    return tuple(block for block in page.blocks if block.node not in excluded)


def _descendants(nodes: Sequence[Node], roots: set[int]) -> set[int]:
    """Return the node indices in `roots` and those of all their descendants."""
    descendants = set(roots)
    for i, node in enumerate(nodes):
        if node.parent in descendants:
            descendants.add(i)
    return descendants


def _subtree_char_counts(nodes: Sequence[Node], blocks: Iterable[Block]) -> list[int]:
    """Return the total character count of the blocks in each node's subtree."""
    totals = [0] * len(nodes)
    for block in blocks:
        totals[block.node] += len(block.text)
    for i in range(len(nodes) - 1, 0, -1):
        totals[nodes[i].parent] += totals[i]
    return totals
