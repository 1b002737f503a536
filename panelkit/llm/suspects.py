"""Decide whether to keep elements flagged as boilerplate by their class or id.

The name is only a heuristic. A flagged element is dropped unless it contains the article missing from the rest of the
page, or is a passage of the article body. Only text that varies across the host's pages counts as evidence of content.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from panelkit.llm.dom import CONTAINER_TAGS, HEADING_TAGS, TEXT, Node, walk_preorder

# Minimum length for a bare text node to count as a paragraph.
_PARAGRAPH_CHARS = 80

# Maximum fraction of a prose passage's characters that may be in links.
_LINK_DENSITY_THRESHOLD = 0.2

# Among candidate article containers, prefer the first with at least this fraction of the largest one's text.
_COMPETING_CONTENT_RATIO = 0.2


class _Writing(NamedTuple):
    """Statistics for a subtree's page-specific text: counts of non-link characters, paragraphs and titles."""

    chars: int = 0
    paragraphs: int = 0
    titles: int = 0

    def plus(self, *others: "_Writing") -> "_Writing":
        return _Writing(*map(sum, zip(self, *others)))

    def is_story(self) -> bool:
        return bool(self.paragraphs and self.titles)


def unflag_article_nodes(
    page: Node, is_page_specific: Callable[[Node, Node], bool], has_peers: bool
) -> None:
    """Clear the boilerplate flag on article elements. ``is_page_specific`` takes a container and the child to check."""
    containers = list(walk_preorder(page, Node.boxes))
    if not any(
        child.suspicion for container in containers for child in container.children
    ):
        return
    unflagged_stats: dict[Node, _Writing] = {}
    subtree_stats: dict[Node, _Writing] = {}
    for container in reversed(containers):
        for child in container.children:
            if child.tag not in CONTAINER_TAGS:
                unflagged_stats[child] = subtree_stats[child] = (
                    _get_block_stats(child)
                    if is_page_specific(container, child)
                    else _Writing()
                )
        tag_stats = _Writing(
            titles=int(
                container.tag == "article"
                and any(subtree_stats[child].chars for child in container.children)
            )
        )
        unflagged_stats[container] = tag_stats.plus(
            *(unflagged_stats[child] for child in container.trusted)
        )
        subtree_stats[container] = tag_stats.plus(
            *(subtree_stats[child] for child in container.children)
        )

    to_unflag = list(
        _find_article_containers(page, unflagged_stats, subtree_stats, has_peers)
    )
    for container in containers:
        if container.in_article or any(
            child.tag in ("p", "section") and unflagged_stats[child].paragraphs
            for child in container.trusted
        ):
            to_unflag += (
                child
                for child in container.children
                if unflagged_stats[child].paragraphs
                and _is_inline_prose(child, has_peers)
            )
    for node in to_unflag:
        node.suspicion = None
    for container in reversed(containers) if to_unflag else ():
        container.adopt(container.children)


def _get_block_stats(block: Node) -> _Writing:
    non_link_chars = block.chars - block.link_chars
    is_prose = (
        block.paragraphs > 0 or block.tag == TEXT and non_link_chars >= _PARAGRAPH_CHARS
    )
    return _Writing(
        non_link_chars,
        int(is_prose and non_link_chars > block.link_chars),
        int(block.tag in HEADING_TAGS),
    )


def _find_article_containers(
    page: Node,
    unflagged_stats: dict[Node, _Writing],
    whole: dict[Node, _Writing],
    has_peers: bool,
) -> Iterator[Node]:
    """Yield flagged nodes to keep, outermost first, until the retained content has both a title and a paragraph."""

    def could_contain_article(node: Node) -> bool:
        if node.suspicion.varies_anyway:
            return whole[node].is_story() and not (
                retained_stats.paragraphs or retained_stats.titles
            )
        return (
            whole[node].is_story()
            or has_peers
            and whole[node].paragraphs
            and not retained_stats.paragraphs
        )

    retained_stats, pending = unflagged_stats[page], _find_outermost_flagged_nodes(page)
    while not retained_stats.is_story():
        candidates = [
            node
            for node in pending
            if whole[node].chars > retained_stats.chars and could_contain_article(node)
        ]
        if not candidates:
            return
        min_chars = _COMPETING_CONTENT_RATIO * max(
            whole[node].chars for node in candidates
        )
        best_candidate = max(
            candidates,
            key=lambda node: (node.has_headline, whole[node].chars >= min_chars),
        )
        index = pending.index(best_candidate)
        pending[index : index + 1] = _find_outermost_flagged_nodes(best_candidate)
        retained_stats = retained_stats.plus(unflagged_stats[best_candidate])
        yield best_candidate


def _find_outermost_flagged_nodes(root: Node) -> list[Node]:
    nodes = walk_preorder(
        root,
        lambda node: (
            node.children
            if node is root or node.tag in CONTAINER_TAGS and not node.suspicion
            else ()
        ),
    )
    return [node for node in nodes if node.suspicion and node is not root]


def _is_inline_prose(node: Node, has_peers: bool) -> bool:
    """Return whether a node is body text flagged only for a word such as ``related`` in a longer class or id."""
    if (
        not node.suspicion
        or node.suspicion.varies_anyway
        or not node.suspicion.has_other_words
    ):
        return False
    is_section = node.tag == "section" or node.children[0].tag in HEADING_TAGS
    return (
        is_section or has_peers
    ) and node.link_chars <= _LINK_DENSITY_THRESHOLD * node.chars
