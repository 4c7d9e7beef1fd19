"""Parse HTML into a flat list of text blocks and extract features for boilerplate detection."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

FEATURES = (
    *(
        f"{prefix}{metric}"
        for prefix in ("", "previous_", "next_")
        for metric in ("words", "link_density")
    ),
    "is_heading",
    # Whether the text is directly inside a container such as a div, rather than a prose element such as a paragraph.
    "is_bare",
    # Word count of the block and its siblings, relative to the container with the most words.
    "container_share",
    # The page region inferred from the markup, and how far it ranks below the page's highest-ranked region.
    "region",
    "below_best_region",
)

# Page regions, ranked from explicitly marked boilerplate (FURNITURE) to article content.
FURNITURE, FORM, ARTICLE_HEADER, UNMARKED, MAIN, ARTICLE = range(-3, 3)

# HTML tags grouped by their role in the page layout.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = set("p li dt dd pre blockquote figcaption caption td th".split())
_CONTAINER_TAGS = set(
    "body main article section div aside nav header footer form dialog menu center td".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _PROSE_TAGS
    | _CONTAINER_TAGS
    | set("ul ol dl table tr figure hr address fieldset details summary".split())
)
_IGNORED_TAGS = set(
    "title script style template noscript svg iframe object select textarea button".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Keywords in tag names, roles, classes and ids that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog footer header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe widget""".split()
)
_CONTENT_KEYWORDS = set("article content entry main post story".split())
# Ignore classes that describe a layout or a topic, such as has-sidebar or tag-social.
_IGNORED_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


class Block(NamedTuple):
    """A run of text between two block-level tags."""

    text: str
    words: int
    link_density: float
    tag: str
    container: int
    region: int


class _Element(NamedTuple):
    """An open element and the state inherited by its descendants."""

    tag: str = ""
    block_tag: str = ""
    container: int = 0
    container_of_children: int = 0
    region: int = UNMARKED
    unseen: bool = False
    linked: bool = False


def _tokenize_attributes(attributes: dict[str, str | None]) -> set[str]:
    attr_text = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return (
        set(
            map(
                str.lower,
                re.findall(
                    "[A-Z]?[a-z]+|[A-Z]+", _IGNORED_CLASS_PATTERN.sub("", attr_text)
                ),
            )
        )
        if attr_text
        else set()
    )


def _classify_region(tag: str, attr_tokens: set[str], parent_region: int) -> int:
    if tag in ("body", "main"):
        return max(parent_region, MAIN) if tag == "main" else UNMARKED
    if parent_region == ARTICLE_HEADER and tag in _HEADING_TAGS:
        return ARTICLE
    if boilerplate_tokens := (attr_tokens | {tag}) & _BOILERPLATE_KEYWORDS:
        if boilerplate_tokens == {"header"} and parent_region == ARTICLE:
            return ARTICLE if tag in _HEADING_TAGS else ARTICLE_HEADER
        return FURNITURE
    # Allow articles inside forms, since some sites wrap the whole page in one.
    if tag == "article" and parent_region != FURNITURE:
        return ARTICLE
    if tag == "form":
        return min(parent_region, FORM)
    return (
        MAIN
        if parent_region == UNMARKED
        and tag in _CONTAINER_TAGS
        and attr_tokens & _CONTENT_KEYWORDS
        else parent_region
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._containers = 0
        self._texts = []
        self._link_texts = []
        self._after_line_break = False

    def end_block(self) -> None:
        if not self._texts:
            return
        if words := "".join(self._texts).split():
            element = self._open[-1]
            num_link_words = len(" ".join(self._link_texts).split())
            context = element.block_tag, element.container, element.region
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(num_link_words / len(words), 1.0),
                    *context,
                )
            )
        self._texts, self._link_texts = [], []

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive line breaks as the end of a block."""
        if self._after_line_break:
            self.end_block()
        self.handle_data(" ")
        self._after_line_break = True

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.end_block()
            enclosing_tag = self._open[-1].block_tag
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in ("li", "dt", "dd", "td", "th")
            ):
                self.handle_endtag(enclosing_tag)
        if tag in _VOID_TAGS:
            if tag == "br":
                self._break_line()
            return
        attributes = dict(attrs)
        _, block_tag, container, child_container, region, is_ignored, in_link = (
            self._open[-1]
        )
        if tag in _BLOCK_TAGS:
            block_tag = tag
            container = child_container
            region = _classify_region(tag, _tokenize_attributes(attributes), region)
        if tag in _CONTAINER_TAGS:
            child_container = self._containers = self._containers + 1
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        is_ignored = is_ignored or is_hidden or tag in _IGNORED_TAGS
        in_link = in_link or (tag == "a" and "href" in attributes)
        self._open.append(
            _Element(
                tag, block_tag, container, child_container, region, is_ignored, in_link
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data):
        element = self._open[-1]
        if not element.unseen:
            self._texts.append(data)
            self._after_line_break &= data.isspace()
            if element.linked:
                self._link_texts.append(data)

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)


def text_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Replace oversized numeric character references, which can exceed Python's integer conversion limit.
    parser.feed(re.sub("&#[0-9]{100,}", "&#65533", html))
    # Terminate any unfinished tag or comment, which the parser would otherwise rescan from every '<'.
    parser.feed("<!-- -->")
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute the ``FEATURES`` for each block of a single page."""
    prose_blocks = [
        block
        for block in blocks
        if block.region >= UNMARKED and block.link_density < 0.5
    ]
    word_counts = Counter()
    for block in prose_blocks:
        word_counts[block.container, block.region] += block.words
    max_words = max(word_counts.values(), default=1)
    best_region = max((block.region for block in prose_blocks), default=UNMARKED)
    text_features = [
        (0, 0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0),
    ]
    return [
        (
            *current,
            *previous,
            *following,
            block.tag in _HEADING_TAGS,
            block.tag in _CONTAINER_TAGS,
            word_counts[block.container, block.region] / max_words,
            block.region,
            best_region - block.region,
        )
        for block, previous, current, following in zip(
            blocks, text_features, text_features[1:], text_features[2:]
        )
    ]
