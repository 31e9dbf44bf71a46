"""Extract the text blocks of a web page, excluding anything its markup labels as boilerplate.

The parser makes one linear pass over the tags and tolerates unclosed and stray ones. Some sites wrap the whole page in
a form, or in an element with a class such as "content-sidebar-wrap". Such pages are parsed again ignoring that label.
Within the main content, a name only counts as a label if it has no topic words: "share-buttons" does, "related-work"
does not.
"""

import html
import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterable
from typing import NamedTuple

# HTML element categories: block-level elements, void elements, and elements whose content is not page text.
BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Tags, roles, and class or id words that mark an element as boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe""".split()
)
# Class and id words of layout containers, which hold the article and possibly boilerplate as well.
LAYOUT_WORDS = set(
    "article container content entry layout main page post site story wrap wrapper".split()
)
# Words that describe the position or form of boilerplate rather than the topic of a text.
QUALIFIER_WORDS = LAYOUT_WORDS | set(
    """area articles bar block bottom box button buttons form icons inline item items left link links list posts right
    section signup slot stories thread tools top unit widget""".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CODE_TAGS = {"code", "pre"}
# A block with a higher fraction of its characters in links is treated as navigation, unless it is a body paragraph.
MAX_LINK_DENSITY = 0.7

# Article elements without the headline are only trusted if they hold over this many times as much text as the rest.
_ARTICLE_DOMINANCE_RATIO = 10
_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({'|'.join(RAW_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes such as "has-sidebar" or "tag-cookies" describe a wrapper or a topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")


class Block(NamedTuple):
    """A text block. ``place`` hashes its DOM path of tags and classes, so sibling paragraphs share the same value.

    ``article`` identifies the outermost enclosing article element, and is 0 if there is none.
    """

    tag: str
    text: str
    place: int
    article: int = 0


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = "body"
    is_furniture: bool = False
    is_link: bool = False
    is_code: bool = False
    is_main: bool = False
    article: int = 0
    place: int = 0
    # Index of the innermost enclosing tag that is labelled as boilerplate but might wrap the article, or -1.
    suspect: int = -1


def extract_blocks(page: str) -> tuple[list[Block], bool]:
    """Return the candidate main-text blocks and whether they come from the page's declared article.

    If there is no article or main element outside boilerplate, a boilerplate label is ignored when it would remove
    the headline along with either a declared article or most of the text.
    """
    parsed_blocks, wrapper_indices = _read(page, ())
    blocks, is_declared = _select_candidate_blocks(parsed_blocks)
    if (
        wrapper_indices
        and not is_declared
        and not any(element.is_main for element, _ in parsed_blocks)
    ):
        unwrapped_blocks, has_article = _select_candidate_blocks(
            _read(page, wrapper_indices)[0]
        )
        if has_article or total_text_length(unwrapped_blocks) > 2 * total_text_length(
            blocks
        ):
            return unwrapped_blocks, has_article
    return blocks, is_declared


def total_text_length(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _read(
    page: str, wrapper_indices: Collection[int]
) -> tuple[list[tuple[_Element, Block]], set[int]]:
    """Parse a page, ignoring boilerplate labels on the tags at ``wrapper_indices``.

    Return the blocks and the indices of possible wrappers around the headline.
    """
    open_elements, open_tags = [_Element()], Counter()
    parent_wrappers: dict[int, int] = {}
    headline_wrapper = -1
    parsed_blocks: list[tuple[_Element, Block, bool]] = []
    fragments: list[tuple[str, _Element]] = []

    def flush_block() -> None:
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            element = fragments[0][1]
            link_chars = sum(
                len(fragment.strip())
                for fragment, parent in fragments
                if parent.is_link
            )
            is_text = (
                bool(element.article)
                or element.block_tag == "h1"
                or link_chars <= MAX_LINK_DENSITY * len(text)
            )
            parsed_blocks.append(
                (
                    element,
                    Block(element.block_tag, text, element.place, element.article),
                    is_text,
                )
            )
        fragments.clear()

    def close_tag(tag: str) -> None:
        open_count = open_tags[tag]
        while open_count and open_tags[tag] == open_count:
            open_tags[open_elements.pop().tag] -= 1

    parts = iter([None, None, None, None, *_MARKUP_PATTERN.split(page)])
    for tag_index, (_, is_end_tag, tag, attributes, text) in enumerate(
        zip(*[parts] * 5)
    ):
        tag = tag and tag.lower()
        if tag in BLOCK_TAGS:
            if fragments:
                flush_block()
            close_tag("p")
        if tag == "br":
            text = " " + text
        elif is_end_tag:
            close_tag(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            if (
                tag == "a"
                or tag == open_elements[-1].block_tag
                and tag in ("li", "dd", "dt", "td", "th")
            ):
                close_tag(tag)
            element = _open_element(
                open_elements[-1],
                tag,
                attributes,
                tag_index,
                tag_index in wrapper_indices,
            )
            if element.suspect == tag_index:
                parent_wrappers[tag_index] = open_elements[-1].suspect
            if tag == "h1" and headline_wrapper < 0:
                headline_wrapper = element.suspect
            open_elements.append(element)
            open_tags[tag] += 1
        if text and not open_elements[-1].is_furniture:
            fragments.append(
                (_unescape_html(text) if "&" in text else text, open_elements[-1])
            )
    flush_block()
    possible_wrappers = set()
    while headline_wrapper >= 0:
        possible_wrappers.add(headline_wrapper)
        headline_wrapper = parent_wrappers[headline_wrapper]
    prose_paths = {
        block.place
        for element, block, is_text in parsed_blocks
        if block.tag == "p" and (is_text or element.is_main)
    }
    return [
        (element, block)
        for element, block, is_text in parsed_blocks
        if is_text or block.place in prose_paths
    ], possible_wrappers


def _select_candidate_blocks(
    parsed_blocks: list[tuple[_Element, Block]],
) -> tuple[list[Block], bool]:
    """Select the declared article, falling back to the main content and then to all blocks.

    If the selection has no headline, the closest preceding one is included. Teasers and comments also use article
    elements, so these are only trusted if one contains the only headline, or if they hold nearly all of the text.
    """
    all_blocks = [block for _, block in parsed_blocks]
    blocks = [
        block for element, block in parsed_blocks if element.is_main
    ] or all_blocks
    headline_article_ids = {block.article for block in blocks if block.tag == "h1"}
    article_blocks = [block for block in blocks if block.article]
    if len(headline_article_ids) == 1 and 0 not in headline_article_ids:
        declared_blocks = [
            block for block in article_blocks if block.article in headline_article_ids
        ]
    else:
        other_blocks = (
            block for block in blocks if not block.article and block.tag != "h1"
        )
        declared_blocks = (
            article_blocks
            if total_text_length(article_blocks)
            > _ARTICLE_DOMINANCE_RATIO * total_text_length(other_blocks)
            else []
        )
    blocks = declared_blocks or blocks
    if blocks and all(block.tag != "h1" for block in blocks):
        blocks = [
            block
            for block in all_blocks[: all_blocks.index(blocks[0])]
            if block.tag == "h1"
        ][-1:] + blocks
    return blocks, bool(declared_blocks)


def _open_element(
    parent: _Element, tag: str, attributes: str, tag_index: int, is_wrapper: bool
) -> _Element:
    attrs: dict[str, str] = {}
    if (
        attributes
        and tag not in ("html", "body")
        and (tag in BLOCK_TAGS or not parent.is_furniture)
    ):
        attrs = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
    is_hidden = bool(attrs) and (
        "hidden" in attrs or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    if tag == "main" or attrs.get("role") == "main":
        return _Element(tag, tag, is_hidden, is_main=True, article=parent.article)
    article_id = parent.article or tag_index * (tag == "article")
    words, labels = (
        _extract_label_words(parent, tag, attrs) if attrs else (set(), set())
    )
    # A header inside an article or the main content holds the headline, so it is not boilerplate.
    is_page_header = (tag == "header" or "header" in labels) and not (
        article_id or parent.is_main
    )
    has_boilerplate_label = tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
        labels
    )
    is_boilerplate = (
        parent.is_furniture
        or is_hidden
        or is_page_header
        or has_boilerplate_label
        and not is_wrapper
    )
    wrapper_index = (
        tag_index
        if has_boilerplate_label and _is_possible_wrapper(tag, words)
        else parent.suspect
    )
    block_tag = parent.block_tag
    path_hash = parent.place
    if tag in BLOCK_TAGS:
        block_tag = tag
        path_hash = zlib.crc32(" ".join([tag, *sorted(words)]).encode(), path_hash)
    is_link = parent.is_link or tag == "a"
    is_code = parent.is_code or tag in CODE_TAGS
    return _Element(
        tag,
        block_tag,
        is_boilerplate,
        is_link,
        is_code,
        parent.is_main,
        article_id,
        path_hash,
        wrapper_index,
    )


def _extract_label_words(
    parent: _Element, tag: str, attrs: dict[str, str]
) -> tuple[set[str], set[str]]:
    """Return all words in an element's class, role and id, and the subset that can be used as labels.

    Heading and section ids tend to repeat their titles, and classes inside code blocks are for syntax highlighting.
    """
    words, labels = set(), set()
    for attribute in ("class", "role", "id"):
        is_ambiguous = (
            parent.is_main or parent.article or (attribute, tag) == ("id", "section")
        )
        for name in _MODIFIER_CLASS_PATTERN.sub("", attrs.get(attribute, "")).split():
            words.update(name_words := set(re.findall("[a-z]+", name)))
            is_heading_id = attribute == "id" and tag in HEADING_TAGS
            if not (
                parent.is_code
                or is_heading_id
                or is_ambiguous
                and name_words - BOILERPLATE_WORDS - QUALIFIER_WORDS
            ):
                labels |= name_words
    return words, labels


def _is_possible_wrapper(tag: str, words: set[str]) -> bool:
    """Return whether an element labelled as boilerplate is a plain form, an article or a layout container."""
    if tag in BOILERPLATE_TAGS:
        return tag == "form" and BOILERPLATE_WORDS.isdisjoint(words)
    return tag == "article" or not LAYOUT_WORDS.isdisjoint(words)


def _unescape_html(text: str) -> str:
    """Decode character references. Python rejects integers with thousands of digits, so those are truncated first."""
    return html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#0\1", text))
