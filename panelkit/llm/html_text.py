"""Extract the main text of web pages using wrapper induction over pages from the same host.

Pages are shuffled once, by host, and each task processes them in small cohorts. A cohort's layout trees are aligned
by simple tree matching (Yang, 1991), which assigns corresponding elements to the same slot. Text that repeats in
a slot across pages is template; the slot containing most of the varying text is the article. Elements flagged as
boilerplate only by class or id are included in the alignment and classified later (:mod:`panelkit.llm.suspects`).
"""

import zlib
from collections import Counter
from collections.abc import Generator, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from panelkit.llm.batches import map_partitions
from panelkit.llm.dom import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT,
    Node,
    walk_preorder,
    parse_page,
)
from panelkit.llm.frames import text_or_empty
from panelkit.llm.suspects import unflag_article_nodes
from panelkit.llm.urls import url_host
from panelkit.operators.hot_keys import spread

# Only hosts with more than 1/N of all pages are salted, so at most N host hashes are broadcast.
_MAX_SPLIT_HOSTS = 1_000_000

# Sentinel host hash for pages without a host.
_NO_HOST = 0

# Trees estimated above this size are re-parsed on each pass instead of cached. This doesn't affect results.
HELD_TREE_BYTES = 2 << 20
_NODE_BYTES = 400

# Maximum number of cached matching sizes. When full, the cache is cleared and entries are recomputed on demand.
_MAX_CACHED_SIZES = 1 << 18

# A container is constant if its text is identical on this fraction of pages. A plain paragraph must appear on
# every page, and on at least this many, because articles can share paragraphs by chance.
_CONSTANT_SHARE, _MIN_PARAGRAPH_PAGES = 0.6, 4

# Minimum fraction of the varying text for an element to be selected as the article, without and with a headline.
_BULK_SHARE, _HEADLINED_SHARE = 0.6, 0.2

# A list or container whose link density exceeds this threshold is treated as a menu.
_LINK_DENSITY_THRESHOLD = 0.7

# Authors also put links in lists and tables. Inside an article and with no class or id, these are menus only if repeated.
_LIST_AND_TABLE_TAGS = frozenset("ul ol table thead tbody tfoot tr td th".split())


def extract_main_text(
    pages: DataFrame,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    cohort_pages: int = 32,
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length in code points (``n_chars``) for each row.

    Removes scripts, styles, the host's template and elements marked as navigation, header, footer, sidebar, notice,
    ad, form or comment. Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined in document order with a blank line. Every page is used for induction, in a hash-assigned cohort of
    about ``cohort_pages`` pages, so large hosts are distributed across many tasks.

    Null HTML produces an empty string. Duplicates and versions of an article count once, so a page with no other
    article in its cohort, or with no host, is extracted from its markup alone. Ties between article candidates
    with different markup go to the first. Pages are not truncated, duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    keyed_df = pages.select(
        when(url_host(url) != "", xxhash64(url_host(url)))
        .otherwise(_NO_HOST)
        .alias("host"),
        col(page_id).alias("page_id"),
        col(url).alias("url"),
        text_or_empty(html).alias("html"),
    )
    pages_per_salt = max(4 * cohort_pages, keyed_df.count() // _MAX_SPLIT_HOSTS + 1)
    hot_hosts_df = (
        keyed_df.groupBy("host")
        .agg(ceil(F.count("*") / pages_per_salt).alias("salts"))
        .filter("salts > 1")
    )
    page_hash = xxhash64("page_id", "url")
    sorted_df = (
        keyed_df.join(broadcast(hot_hosts_df), "host", "left")
        .withColumn("salt", pmod(page_hash, coalesce("salts", lit(1))))
        .transform(spread, "host", "salt")
        .sortWithinPartitions("host", "salt", page_hash, "html")
        .select("host", "salt", "page_id", "url", "html")
    )
    extracted_df = map_partitions(
        sorted_df,
        partial(_extract, cohort_pages=cohort_pages),
        ["page_id", "url"],
        "text string",
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


class _TreeStore(Sequence[Node]):
    """Parsed trees for a cohort. Large pages are stored as compressed HTML and re-parsed on access."""

    def __init__(self, kept: Sequence[Node | bytes]) -> None:
        self._kept = kept

    def __len__(self) -> int:
        return len(self._kept)

    def __getitem__(self, place: int) -> Node:
        page = self._kept[place]
        return (
            page
            if isinstance(page, Node)
            else parse_page(zlib.decompress(page).decode())
        )

    @staticmethod
    def keep(html: str) -> Node | bytes:
        tree = parse_page(html)
        estimated_bytes = sum(
            _NODE_BYTES + len(node.text)
            for node in walk_preorder(tree, attrgetter("children"))
        )
        return (
            tree
            if estimated_bytes <= HELD_TREE_BYTES
            else zlib.compress(html.encode(), level=1)
        )


def _extract(rows: Iterable[tuple], cohort_pages: int) -> Iterator[tuple]:
    for (host, _), host_rows in groupby(rows, itemgetter(0, 1)):
        parsed_rows = (
            (page_id, url, _TreeStore.keep(html))
            for _, _, page_id, url, html in host_rows
        )
        for cohort in _split_into_cohorts(
            parsed_rows, 1 if host == _NO_HOST else cohort_pages
        ):
            page_ids, urls, trees = zip(*cohort)
            yield from zip(
                page_ids,
                urls,
                map(PageTemplate(_TreeStore(trees)).main_text, _TreeStore(trees)),
            )


def _split_into_cohorts(
    rows: Iterable[tuple], cohort_size: int
) -> Iterator[list[tuple]]:
    """Yield batches of ``cohort_size`` rows, merging the remainder into the last to avoid an undersized cohort."""
    previous, current = [], []
    for row in rows:
        current.append(row)
        if len(current) == cohort_size:
            if previous:
                yield previous
            previous, current = current, []
    yield previous + current


class _SubtreeShape(NamedTuple):
    """A subtree's structure: its root label, the shape ids of its child containers and its total element count."""

    label: str
    boxes: tuple[int, ...]
    size: int


class TreeMatcher:
    """Simple tree matching over layout containers, memoized by subtree shape.

    Shape ids are cached on the nodes, so a tree must not be shared between matchers.
    """

    def __init__(self) -> None:
        self._shapes: dict[tuple, int] = {}
        self._outlines: list[_SubtreeShape] = []
        self._sizes: dict[tuple[int, int], int] = {}
        self._matchings: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def shape(self, node: Node) -> int:
        """Return the node's shape id, shared by elements with the same label and subtree layout."""
        if node.shape is None:
            for container in reversed(list(walk_preorder(node, Node.boxes))):
                container.shape = self._numbered(
                    container.label, tuple(child.shape for child in container.boxes())
                )
        return node.shape

    def match(self, left: Node, right: Node) -> tuple[int, list[tuple[int, int]]]:
        """Return the size of the maximum order- and parent-preserving matching, and its top-level container index pairs."""
        if left.label != right.label:
            return 0, []
        shapes = self.shape(left), self.shape(right)
        if shapes not in self._matchings:
            left_ids, right_ids = (self._outlines[shape].boxes for shape in shapes)
            pairs = self._align(left_ids, right_ids)
            self._matchings[shapes] = (
                1
                + sum(
                    _run_trampoline(self._size(left_ids[i], right_ids[j]))
                    for i, j in pairs
                ),
                pairs,
            )
        return self._matchings[shapes]

    def _numbered(self, label: str, child_ids: tuple[int, ...]) -> int:
        shape_id = self._shapes.setdefault((label, child_ids), len(self._shapes))
        if shape_id == len(self._outlines):
            self._outlines.append(
                _SubtreeShape(
                    label,
                    child_ids,
                    1 + sum(self._outlines[child_id].size for child_id in child_ids),
                )
            )
        return shape_id

    def _align(
        self, left_ids: Sequence[int], right_ids: Sequence[int]
    ) -> list[tuple[int, int]]:
        """Return the optimal alignment of two shape id sequences in linear space (Hirschberg, 1975)."""
        pairs, stack = [], [(0, 0, left_ids, right_ids)]
        while stack:
            i, j, left_ids, right_ids = stack.pop()
            prefix, left_ids, right_ids, suffix = _split_common_affixes(
                left_ids, right_ids
            )
            pairs += [(i + offset, j + offset) for offset in range(len(prefix))]
            i, j = i + len(prefix), j + len(prefix)
            pairs += [
                (i + len(left_ids) + offset, j + len(right_ids) + offset)
                for offset in range(len(suffix))
            ]
            if not left_ids or not right_ids:
                continue
            mid = (len(left_ids) + 1) // 2
            forward_sizes = _run_trampoline(
                self._prefix_sizes(left_ids[:mid], right_ids)
            )
            sizes = (
                forward_sizes
                + _run_trampoline(
                    self._prefix_sizes(left_ids[mid:][::-1], right_ids[::-1])
                )[::-1]
            )
            split = int(sizes.argmax())
            if sizes[split] and len(left_ids) == 1:
                pairs.append((i, j + split - 1))
            elif sizes[split]:
                stack += [
                    (i, j, left_ids[:mid], right_ids[:split]),
                    (i + mid, j + split, left_ids[mid:], right_ids[split:]),
                ]
        return sorted(pairs)

    def _size(self, left: int, right: int) -> Generator:
        """Compute the maximum matching size of two shapes with the same label. Run via :func:`_run_trampoline`."""
        if left == right:
            return self._outlines[left].size
        if (left, right) not in self._sizes:
            prefix, left_ids, right_ids, suffix = _split_common_affixes(
                self._outlines[left].boxes, self._outlines[right].boxes
            )
            middle_size = (
                int((yield self._prefix_sizes(left_ids, right_ids))[-1])
                if left_ids and right_ids
                else 0
            )
            if len(self._sizes) >= _MAX_CACHED_SIZES:
                self._sizes.clear()
            self._sizes[left, right] = (
                1
                + middle_size
                + sum(self._outlines[child_id].size for child_id in (*prefix, *suffix))
            )
        return self._sizes[left, right]

    def _prefix_sizes(
        self, left_ids: Sequence[int], right_ids: Sequence[int]
    ) -> Generator:
        """Compute the maximum matching size of ``left_ids`` against each prefix of ``right_ids`` (trampolined)."""
        first_indices_by_label: dict[str, dict[int, int]] = {}
        for index, right in enumerate(right_ids):
            first_indices_by_label.setdefault(
                self._outlines[right].label, {}
            ).setdefault(right, index)
        first_indices = np.array(
            [
                first_indices_by_label[self._outlines[right].label][right]
                for right in right_ids
            ]
        )
        sizes = np.zeros(len(right_ids) + 1, np.int32)
        for left, run in groupby(left_ids):
            if candidates := first_indices_by_label.get(self._outlines[left].label):
                scores = np.zeros(len(right_ids), np.int32)
                for right, index in candidates.items():
                    scores[index] = self._sizes.get((left, right)) or (
                        yield self._size(left, right)
                    )
                scores = scores[first_indices]
                for _ in run:
                    np.maximum.accumulate(
                        np.maximum(sizes[1:], sizes[:-1] + scores), out=sizes[1:]
                    )
        return sizes


def _split_common_affixes(
    left: Sequence[int], right: Sequence[int]
) -> tuple[Sequence[int], ...]:
    """Return the common prefix, the middle of each list and the common suffix. Pairing equal shapes is always optimal."""
    min_len = min(len(left), len(right))
    n_prefix = next((i for i in range(min_len) if left[i] != right[i]), min_len)
    n_suffix = next(
        (i for i in range(min_len - n_prefix) if left[-1 - i] != right[-1 - i]),
        min_len - n_prefix,
    )
    return (
        left[:n_prefix],
        left[n_prefix : len(left) - n_suffix],
        right[n_prefix : len(right) - n_suffix],
        left[len(left) - n_suffix :],
    )


def _run_trampoline(generator: Generator) -> int | np.ndarray:
    """Run a generator to completion, sending it the result of each generator it yields. Avoids the recursion limit."""
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


class PageTemplate:
    """A template of the constant and varying content in a cohort. Retains only counts and one reference tree."""

    def __init__(self, pages: Sequence[Node]) -> None:
        self._matcher = TreeMatcher()
        self._unpaired_slots: dict[tuple, object] = {}
        shapes, fingerprints = zip(
            *(
                (self._matcher.shape(page), _fingerprint_paragraphs(page))
                for page in pages
            )
        )
        self._typical = pages[shapes.index(max(shapes, key=shapes.count))]

        version_groups = _group_article_versions(fingerprints)
        self._pages = len(version_groups)
        self._pages_with: Counter = Counter()
        chars_by_key: Counter = Counter()
        for versions in version_groups:
            keys = set()
            for version in versions:
                for key, node in self._placed(pages[version]):
                    keys.add(key)
                    chars_by_key[key] += node.chars if version == versions[0] else 0
            self._pages_with.update(keys)
        # The (slot, label) pairs in which at least one page has unique text.
        self._written_in = {
            key[:2] for key, count in self._pages_with.items() if count == 1
        }
        # Per slot, the number of characters unique to one page minus the number repeated across pages.
        self._originality: Counter = Counter()
        for key, chars in chars_by_key.items():
            self._originality[key[0]] += chars if self._pages_with[key] == 1 else -chars

        self._slot_chars: Counter = Counter()
        self._slot_uses: Counter = Counter()
        for page in pages:
            for container in self._measure_varying(page):
                self._slot_chars[container.slot] += container.varying
                self._slot_uses[container.slot] += 1

    def main_text(self, page: Node) -> str:
        """Return the article's non-template text, starting at the headline even if it precedes the article element."""
        if page.varying is None:
            self._measure_varying(page)
        article_nodes = self._article(page)
        article_blocks = [
            block for node in article_nodes for block, _ in _iter_content_blocks(node)
        ]
        if article_blocks and not any(node.has_headline for node in article_nodes):
            blocks, in_headline = zip(*_iter_content_blocks(page))
            start = blocks.index(article_blocks[0])
            article_blocks[:0] = blocks[
                max((i for i in range(start) if in_headline[i]), default=start) : start
            ]
        return "\n\n".join(block.text for block in article_blocks)

    def _assign_slots(self, page: Node) -> None:
        """Assign each container the slot of its match on the reference page, or else one keyed by parent slot and label."""
        stack = [] if page.slot else [(page, self._typical, self._typical)]
        while stack:
            node, ref_node, node.slot = stack.pop()
            ref_children = ref_node.boxes() if ref_node else []
            matches = (
                {i: ref_children[j] for i, j in self._matcher.match(node, ref_node)[1]}
                if ref_node
                else {}
            )
            for index, child in enumerate(node.boxes()):
                child.in_article = node.in_article or child.tag == "article"
                child_slot = matches.get(index) or self._unpaired_slots.setdefault(
                    (node.slot, child.label), object()
                )
                stack.append((child, matches.get(index), child_slot))

    def _placed(self, page: Node) -> Iterator[tuple[tuple, Node]]:
        """Yield ``(key, child)`` for each child of every container, where the key identifies its text in that slot."""
        self._assign_slots(page)
        for parent in walk_preorder(page, Node.boxes):
            for child in parent.children:
                yield _key(parent, child), child

    def _varies(self, parent: Node, child: Node) -> bool:
        return self._pages_with[_key(parent, child)] < max(
            2, _CONSTANT_SHARE * self._pages
        )

    def _is_template(self, parent: Node, child: Node) -> bool:
        if child.has_article:
            return False
        key = _key(parent, child)
        page_count = self._pages_with[key]
        is_menu_candidate = child.tag in CONTAINER_TAGS or child.tag in ("ul", "ol")
        if (
            is_menu_candidate
            and not child.has_headline
            and not child.paragraphs
            and child.link_chars > _LINK_DENSITY_THRESHOLD * child.chars
        ):
            return (
                page_count > 1
                or child.label not in _LIST_AND_TABLE_TAGS
                or not parent.in_article
            )
        is_body_style = (
            child.tag in PROSE_TAGS
            and key[:2] in self._written_in
            and page_count < _MIN_PARAGRAPH_PAGES
        )
        if (
            child.tag in CONTAINER_TAGS
            or child.label != child.tag
            and not is_body_style
        ):
            return not self._varies(parent, child)
        return (
            page_count == self._pages >= _MIN_PARAGRAPH_PAGES
            and self._originality[parent.slot] > 0
        )

    def _contents(self, container: Node, in_prose: bool) -> list[Node]:
        """Return the non-template children. Within prose, a subheading is retained if any content under it is."""
        retained, has_content_below = [], False
        for child in reversed(container.trusted):
            is_subheading = child.tag in HEADING_TAGS and not child.has_headline
            if (
                in_prose
                and is_subheading
                and has_content_below
                or not self._is_template(container, child)
            ):
                retained.append(child)
                has_content_below = child.tag not in HEADING_TAGS
        return retained

    def _measure_varying(self, page: Node) -> list[Node]:
        """Set ``varying`` to the non-link character count on non-template nodes and return the containers among them.

        Within prose, a table or a section with a heading is atomic: it is kept or dropped as a whole.
        """
        self._assign_slots(page)
        unflag_article_nodes(page, self._varies, has_peers=self._pages > 1)
        containers = [(page, False, False)]
        retained_children = []
        for container, in_prose, is_atomic in containers:
            in_prose = (
                in_prose
                or container.in_article
                or any(
                    p.tag == "p" and self._varies(container, p)
                    for p in container.trusted
                )
            )
            retained_children.append(
                container.trusted if is_atomic else self._contents(container, in_prose)
            )
            for child in retained_children[-1]:
                if child.slot:
                    containers.append(
                        (
                            child,
                            in_prose,
                            is_atomic or in_prose and _is_atomic_container(child),
                        )
                    )
                else:
                    child.varying = child.chars - child.link_chars
        for (container, *_), children in zip(
            reversed(containers), reversed(retained_children)
        ):
            container.varying = sum(child.varying for child in children)
        return [container for container, *_ in containers]

    def _weight(self, node: Node) -> float:
        """Average a node's varying text length with its slot's mean, so that short articles are still detected."""
        varying_chars, slot = node.varying or 0, node.slot
        return (
            (varying_chars + self._slot_chars[slot] / self._slot_uses[slot]) / 2
            if varying_chars and slot
            else varying_chars
        )

    def _article(self, node: Node) -> list[Node]:
        """Locate the article by descending into the dominant child. It may span several similar siblings."""
        while node.tag != "article" and (candidate := self._outstanding_box(node)):
            siblings = [
                other
                for other in node.boxes()
                if other.varying is not None and _are_similar_siblings(candidate, other)
            ]
            if len(siblings) > 1:
                return node.children[
                    node.children.index(siblings[0]) : node.children.index(siblings[-1])
                    + 1
                ]
            node = candidate
        return [node]

    def _outstanding_box(self, node: Node) -> Node | None:
        containers = sorted(
            filter(self._weight, node.boxes()), key=self._weight, reverse=True
        )
        total_weight = sum(map(self._weight, node.children))
        has_direct_prose = any(
            child.tag in ("p", TEXT) and self._weight(child) for child in node.children
        )
        shares = (
            []
            if has_direct_prose
            else [(child, self._weight(child) / total_weight) for child in containers]
        )
        ranked_candidates = (
            *(
                child
                for child in containers
                if child.has_article and child.has_headline
            ),
            *(
                child
                for child, share in shares
                if child.has_headline
                and child.paragraphs > 1
                and share >= _HEADLINED_SHARE
            ),
            *(child for child in containers if child.has_article),
            *(
                child
                for child, share in shares
                if child.paragraphs and share >= _BULK_SHARE
            ),
        )
        return next(iter(ranked_candidates), None)


def _key(parent: Node, child: Node) -> tuple:
    return parent.slot, child.label, child.digest


def _is_atomic_container(node: Node) -> bool:
    is_titled_section = node.tag == "section" and node.children[0].tag in HEADING_TAGS
    return (
        (node.tag == "table" or is_titled_section)
        and not node.has_headline
        and not node.has_article
    )


def _iter_content_blocks(node: Node) -> Iterator[tuple[Node, bool]]:
    """Yield ``(block, in_headline)`` for each non-template text block under a node."""
    for descendant in walk_preorder(
        node,
        lambda parent: (
            parent.children if parent.slot and parent.varying is not None else ()
        ),
    ):
        if descendant.varying is not None and not descendant.slot:
            yield from (
                (block, descendant.tag == "h1") for block in _leaves(descendant)
            )


def _fingerprint_paragraphs(page: Node) -> Counter:
    """Return article paragraph sizes keyed by digest, in order. A page with no paragraphs is treated as a single one."""
    paragraphs = Counter(
        {
            paragraph.digest: paragraph.chars + 1
            for paragraph in _iter_article_paragraphs(page)
        }
    )
    return paragraphs or Counter([tuple(block.digest for block in _leaves(page))])


def _group_article_versions(fingerprints: Sequence[Counter]) -> list[list[int]]:
    """Group the indices of near-duplicate pages: those sharing their first paragraph and most of their paragraph text.

    Text shared by versions of one article is content, so it must not count as evidence of a template.
    """
    groups_by_first_paragraph: dict[object, list[tuple[Counter, list[int]]]] = {}
    for index, fingerprint in enumerate(fingerprints):
        groups = groups_by_first_paragraph.setdefault(next(iter(fingerprint)), [])
        for representative, versions in groups:
            if 2 * (representative & fingerprint).total() > max(
                representative.total(), fingerprint.total()
            ):
                versions.append(index)
                break
        else:
            groups.append((fingerprint, [index]))
    return [
        versions
        for groups in groups_by_first_paragraph.values()
        for _, versions in groups
    ]


def _iter_article_paragraphs(node: Node) -> Iterator[Node]:
    """Yield paragraphs starting at the headline, falling back to the article element. Yield nothing if neither exists."""
    stack, children = [], node.trusted
    while candidates := [
        child
        for child in children
        if child.has_headline or child.has_article and not node.has_headline
    ]:
        stack += reversed(children[children.index(candidates[0]) + 1 :])
        node, children = candidates[0], candidates[0].trusted
        if not any(child.has_headline or child.has_article for child in children):
            stack += reversed(children)
    for subtree in reversed(stack):
        for descendant in walk_preorder(
            subtree, lambda parent: () if parent.tag == "p" else parent.trusted
        ):
            if descendant.tag == "p":
                yield descendant


def _are_similar_siblings(node: Node, other: Node) -> bool:
    """Check whether two siblings belong to the same text. Generic wrappers and articles match only if neither dominates."""
    if node is other or node.label != other.label:
        return node is other
    if node.label in ("div", "td") or node.tag == "article":
        return (
            bool(other.paragraphs)
            and not node.has_headline
            and node.has_article == other.has_article
        )
    return True


def _leaves(node: Node) -> Iterator[Node]:
    return filter(attrgetter("text"), walk_preorder(node, attrgetter("children")))
