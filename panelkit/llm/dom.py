"""Fault-tolerant HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from html import unescape
from typing import NamedTuple

TEXT = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level tags, split into prose and layout containers. All other tags are treated as inline.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption address summary".split()
)
CONTAINER_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset menu dialog details center hgroup "
    "table thead tbody tfoot tr td th".split()
)

# Tags whose content is never rendered as page text.
_NON_RENDERED_TAGS = (
    "script style title textarea noscript iframe noembed noframes".split()
)

# Inline tags whose class or id can mark them as boilerplate, and formatting tags whose class and id are ignored.
_NAMED_INLINE_TAGS = frozenset("span ins a".split())
_FORMATTING_TAGS = frozenset("b i u em strong small font label sub sup time".split())

# Tags, ARIA roles and class name keywords that indicate non-article content.
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form menu dialog button select svg template object video audio canvas".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement banner sponsor sponsored promo".split()
)
_DYNAMIC_CONTENT_WORDS = _ADVERT_WORDS | frozenset(
    "comment comments replies disqus".split()
)
_BOILERPLATE_WORDS = _DYNAMIC_CONTENT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer sidebar widget related "
    "cookie cookies consent gdpr notice popup modal newsletter subscribe share social".split()
)
# Class names with these prefixes or suffixes describe a state or topic rather than the element's purpose.
_MODIFIER_PREFIXES = frozenset("has no with without is tag category".split())
_STATE_SUFFIXES = frozenset("open closed enabled disabled free".split())
_TITLE_BLOCK = re.compile("(?:article|entry|post|story)[-_]*header", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


class BoilerplateHint(NamedTuple):
    """Boilerplate match on a class or id: whether it indicates dynamic content (ads, comments) and whether it is partial."""

    varies_anyway: bool
    has_other_words: bool


class Node:
    """A block element or text block, with statistics aggregated over descendants not flagged as boilerplate."""

    role = ""
    suspicion: BoilerplateHint | None = None
    trusted: Sequence["Node"] = ()

    # Populated during wrapper induction.
    shape: int | None = None
    slot: object = None
    varying: int | None = None
    in_article = False

    def __init__(
        self,
        tag: str,
        label: str,
        is_boilerplate: bool = False,
        text: str = "",
        link_chars: int = 0,
    ) -> None:
        self.tag = tag
        self.label = label
        self.is_furniture = is_boilerplate
        self.text = text
        self.children: list[Node] = []
        self.chars = len(text)
        self.link_chars = link_chars
        self.digest = hash(text)
        self.has_headline = self.has_heading = self.has_article = self.has_main = False
        self.paragraphs = 0

    def adopt(self, children: list["Node"]) -> None:
        """Set the element's children and aggregate statistics over the ``trusted`` (non-empty, unflagged) ones."""
        self.children = children
        self.trusted = trusted = [
            child for child in children if child.chars and not child.suspicion
        ]
        self.chars, self.link_chars, self.digest = (
            0,
            0,
            hash(tuple(child.digest for child in trusted)),
        )
        self.has_headline, self.has_heading = self.tag == "h1", self.tag in HEADING_TAGS
        self.has_main, self.paragraphs = "main" in (self.tag, self.role), int(
            self.tag == "p"
        )
        self.has_article = self.has_main or "article" in (self.tag, self.role)
        for child in trusted:
            self.chars += child.chars
            self.link_chars += child.link_chars
            self.has_headline |= child.has_headline
            self.has_heading |= child.has_heading
            self.has_article |= child.has_article
            self.has_main |= child.has_main
            self.paragraphs += child.paragraphs + (
                child.tag == TEXT and len(trusted) > 1
            )

    def boxes(self) -> list["Node"]:
        """Return the children that are layout containers."""
        return [child for child in self.children if child.tag in CONTAINER_TAGS]


def walk_preorder(
    node: Node, get_children: Callable[[Node], Sequence[Node]]
) -> Iterator[Node]:
    """Yield a node and its descendants in document order. Iterative, since pages can exceed the recursion limit."""
    stack = [node]
    while stack:
        node = stack.pop()
        yield node
        stack += reversed(get_children(node))


def parse_page(html: str) -> Node:
    """Parse a page's visible text into a tree, dropping empty elements and those with a boilerplate tag or role.

    An element flagged only by its class or id is kept, with a :class:`BoilerplateHint`, if it might hold content.
    """
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokenize_html(html):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.close(tag)
        elif tag:
            builder.open(tag, attributes)
    root = builder.finish()
    _prune(root, builder.chars)
    return root


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, declarations and non-rendered elements get an empty tag name."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        text = html[pos : markup.start()]
        pos = markup.end()
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _END_TAGS and not slash and not attributes.endswith("/"):
            pos = _END_TAGS[tag].search(html, pos).start()
            tag = ""
        yield text, bool(slash), tag, attributes
    yield html[pos:], False, "", ""


def _build_element(
    tag: str,
    raw_attributes: str,
    boilerplate_words: frozenset[str] = _BOILERPLATE_WORDS,
) -> Node:
    """Build a node labelled by its tag and first class or id. Digits are stripped because they vary across pages."""
    if not raw_attributes or tag == "a" and raw_attributes.count("=") == 1:
        return Node(tag, tag, tag in _BOILERPLATE_TAGS)
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    classes = attributes.get("class", "")
    role = attributes.get("role", "").lower()
    # Avoid false positives on headings: the id is usually a slug of the text, and the class may contain "header".
    names = (
        re.sub("(?i)header", "title", classes)
        if tag in HEADING_TAGS
        else f"{classes} {attributes.get('id', '')}"
    )
    tokenized_names = [
        words
        for name in _TITLE_BLOCK.sub("title", names).split()
        if (words := _split_identifier(name))
    ]
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "").lower()))
    )
    node = Node(
        tag,
        ".".join([tag, *(tokenized_names[0] if tokenized_names else ())]),
        is_boilerplate,
    )
    node.role = role
    if matches := [
        words
        for words in tokenized_names
        if _matches_keywords(words, boilerplate_words)
    ]:
        is_full_match = any(
            boilerplate_words.issuperset(words) or "".join(words) in boilerplate_words
            for words in matches
        )
        node.suspicion = BoilerplateHint(
            any(_matches_keywords(words, _DYNAMIC_CONTENT_WORDS) for words in matches),
            not is_full_match,
        )
    return node


def _split_identifier(name: str) -> list[str]:
    """Split a kebab-case, snake_case or camelCase class name or id into lowercase words."""
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _matches_keywords(words: list[str], keywords: frozenset[str]) -> bool:
    return (
        words[0] not in _MODIFIER_PREFIXES
        and words[-1] not in _STATE_SUFFIXES
        and not keywords.isdisjoint([*words, "".join(words)])
    )


class _TreeBuilder:
    """Builds the tree using a stack of open elements, each with a buffer for its current text block."""

    def __init__(self) -> None:
        self._open: list[tuple[Node, list[tuple[str, bool]]]] = [
            (Node("body", "body"), [])
        ]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._link_depth = 0
        self.chars = 0

    def add_text(self, text: str) -> None:
        # Truncate numeric references: Python rejects thousands of digits, and eight already exceed the Unicode range.
        decoded = (
            unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
        )
        fragments = self._open[-1][1]
        if fragments or not decoded.isspace():
            fragments.append((decoded, bool(self._link_depth)))

    def open(self, tag: str, attributes: str) -> None:
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            while self._open[-1][0].tag == "p" or self._open[-1][
                0
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._end_block()
            node = _build_element(tag, attributes)
            self._open[-1][0].children.append(node)
            self._push(node)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._end_block()
        else:
            self._open_inline(tag, attributes)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags.get(tag):
            while self._pop().tag != tag:
                pass
        elif tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self._end_block()

    def finish(self) -> Node:
        while len(self._open) > 1:
            self._pop()
        return self._pop()

    def _open_inline(self, tag: str, attributes: str) -> None:
        """Open an inline tag. Boilerplate is left detached, which drops its text without splitting the enclosing block.

        Within prose, a class such as ``comment`` or ``related`` only styles part of a sentence and is ignored.
        """
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        parent, fragments = self._open[-1]
        if tag in _NAMED_INLINE_TAGS and parent.tag != "pre":
            boilerplate_words = (
                _ADVERT_WORDS
                if parent.tag in PROSE_TAGS and fragments
                else _BOILERPLATE_WORDS
            )
        elif tag in _BOILERPLATE_TAGS or tag in _FORMATTING_TAGS:
            boilerplate_words = frozenset()
        else:
            return
        if not attributes.endswith("/"):
            node = _build_element(tag, attributes, boilerplate_words)
            if node.is_furniture or node.suspicion or parent.tag == tag:
                self._push(node)

    def _push(self, node: Node) -> None:
        self._open.append((node, []))
        self._open_tags[node.tag] += 1

    def _pop(self) -> Node:
        self._end_block()
        if self._link_depth == len(self._open):
            self._link_depth = 0
        node, _ = self._open.pop()
        self._open_tags[node.tag] -= 1
        return node

    def _end_block(self) -> None:
        parent, fragments = self._open[-1]
        if fragments and (
            text := " ".join("".join([fragment for fragment, _ in fragments]).split())
        ):
            link_chars = sum(
                [len(fragment.strip()) for fragment, is_link in fragments if is_link]
            )
            parent.children.append(
                Node(TEXT, TEXT, text=text, link_chars=min(link_chars, len(text)))
            )
            self.chars += len(text)
        fragments.clear()


def _prune(root: Node, page_chars: int) -> None:
    """Remove empty and boilerplate nodes bottom-up, aggregating each element's statistics."""
    parents = [(root, False, True)]
    for node, in_article, in_layout in parents:
        for child in node.children:
            if child.children:
                is_article_root = not {"article", "main"}.isdisjoint(
                    (child.tag, child.role)
                )
                parents.append(
                    (
                        child,
                        in_article or is_article_root,
                        in_layout and child.tag in CONTAINER_TAGS,
                    )
                )
    for node, in_article, in_layout in reversed(parents):
        node.adopt(
            [
                retained
                for child in node.children
                for retained in _get_retained_nodes(
                    child, page_chars, in_article, in_layout
                )
            ]
        )


def _get_retained_nodes(
    node: Node, page_chars: int, in_article: bool, in_layout: bool
) -> list[Node]:
    """Return the nodes to keep in place of ``node``. Article wrappers are kept whole; article headers keep only headings."""
    if not (node.is_furniture or node.suspicion):
        return [node] if node.chars or node.children else []
    has_most_text = 2 * node.chars > page_chars and node.tag != "header"
    if (
        node.has_main
        or node.has_headline
        and (node.has_article or has_most_text)
        or node.tag == "form"
        and has_most_text
    ):
        node.suspicion = None
        return [node]
    if in_article and "header" in node.label:
        return [
            child
            for child in node.trusted
            if child.tag in HEADING_TAGS or child.has_headline
        ]
    if node.is_furniture or not in_layout or not node.children:
        return []
    return (
        [node]
        if node.has_heading or node.has_article or not node.suspicion.varies_anyway
        else []
    )
