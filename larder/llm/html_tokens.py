"""Tokenize HTML into a flat sequence of tag and text tokens, each labelled with its page zone."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones: inside the marked-up article, outside it, inside an element whose name suggests content,
# inside boilerplate, and anywhere else.
ARTICLE = "article"
BESIDE = "beside"
NAMED = "named"
FURNITURE = "furniture"
PLAIN = "plain"

# Elements that start a new block of text.
BLOCKS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
# Elements without content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_NON_RENDERED_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "template",
)
# Elements that are implicitly closed by another start tag of the same name.
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
# Elements, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe topbar
    widget""".split()
)
# Class names or ids that indicate boilerplate only outside the article; inside it they usually mark the headline.
_OUTER_NAMES = [{name} for name in ("foot", "head", "header", "side")]
# Words in class names or ids that indicate main content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Words indicating that a class name describes the page layout, as in "has-sidebar", rather than the element.
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)
_MARKUP_START = re.compile("<[A-Za-z/!?]")
# Python rejects integers with thousands of digits. Truncating to eight is safe, as no code point has that many.
_LONG_NUMERIC_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag (``text`` is None) or a text node. ``block`` is the index of its block within the page."""

    name: str
    zone: str
    block: int
    text: str | None = None


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, tolerating malformed HTML. Text tokens are named ``link`` inside an anchor, otherwise ``text``.

    Tags nested in a boilerplate element are omitted, so its penalty for interrupting the text does not grow with size.
    """
    parser = _HtmlTokenizer()
    # The standard parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(_LONG_NUMERIC_ENTITY.sub(r"&#\1", html.replace("<![", "<!")))
    # close() would emit truncated markup at the end of the page as text.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    if not _has_main_article_markup(parser.tokens):
        return parser.tokens
    return [
        token._replace(zone=BESIDE) if token.zone in (PLAIN, NAMED) else token
        for token in parser.tokens
    ]


def _has_main_article_markup(tokens: list[Token]) -> bool:
    """Return whether the article elements contain the headline or over 20% of the text, which rules out teasers."""
    if any(token.name == "h1" and token.zone == ARTICLE for token in tokens):
        return True
    text_tokens = [token for token in tokens if token.text and token.zone != FURNITURE]
    return (
        sum(
            len(token.text) * (4 if token.zone == ARTICLE else -1)
            for token in text_tokens
        )
        > 0
    )


class _HtmlTokenizer(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _NON_RENDERED_TAGS

    def __init__(self) -> None:
        super().__init__()
        self.tokens: list[Token] = []
        # Stack of open elements: (tag, zone inside it, nearest block tag among itself and its ancestors).
        self._open = [("", PLAIN, "")]
        self._depths: Counter[str] = Counter()
        self._block = 0
        self._has_reached_content = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block_tag = self._open[-1][2]
        if (
            tag in BLOCKS
            and block_tag in _OPTIONAL_END_TAGS
            and block_tag in (tag, "p")
        ):
            self._close(block_tag)
        in_page_form = self._depths["form"] and not self._depths["header"]
        if tag == "main" or (tag == "h1" and (self._depths["article"] or in_page_form)):
            self._reach_content()
        _, parent_zone, block_tag = self._open[-1]
        zone = (
            parent_zone
            if parent_zone == FURNITURE
            else _classify_zone(tag, dict(attrs), parent_zone)
        )
        self._add_tag(tag, zone)
        if tag not in _VOID_TAGS:
            self._open.append((tag, zone, tag if tag in BLOCKS else block_tag))
            self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._add_tag(tag, self._close(tag) if self._depths[tag] else self._open[-1][1])

    def handle_data(self, data: str) -> None:
        tag, zone, _ = self._open[-1]
        if tag not in _NON_RENDERED_TAGS:
            self.tokens.append(
                Token("link" if self._depths["a"] else "text", zone, self._block, data)
            )

    def parse_comment(self, start: int, report: bool = True) -> int:
        """End a comment where browsers do. The standard parser misses some terminators and loses the text after them."""
        comment = _COMMENT.match(self.rawdata, start)
        return comment.end() if comment else -1

    def _reach_content(self) -> None:
        """Reclassify elements still open at the start of the main content: they are page wrappers, not boilerplate."""
        if not self._has_reached_content:
            self._has_reached_content, current_zone = True, PLAIN
            for depth, (tag, zone, block_tag) in enumerate(self._open):
                current_zone = (
                    ARTICLE
                    if tag == "article"
                    else current_zone if zone == FURNITURE else zone
                )
                self._open[depth] = (tag, current_zone, block_tag)

    def _add_tag(self, tag: str, zone: str) -> None:
        parent_zone = self._open[-1][1]
        self._block += tag in BLOCKS
        if parent_zone != FURNITURE:
            self.tokens.append(
                Token(tag, parent_zone if parent_zone == ARTICLE else zone, self._block)
            )

    def _close(self, tag: str) -> str:
        """Close the innermost ``tag`` element and its open descendants, and return its zone."""
        while True:
            closed_tag, zone, _ = self._open.pop()
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                return zone


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: str
) -> str:
    if tag in ("html", "body"):
        return parent_zone
    if tag in _BOILERPLATE_TAGS and (tag, parent_zone) != ("header", ARTICLE):
        return FURNITURE
    role = attributes.get("role")
    names = _names(f"{attributes.get('class') or ''} {attributes.get('id') or ''}")
    if (
        role in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style") or "")
    ):
        return FURNITURE
    is_outer_boilerplate = parent_zone != ARTICLE and any(
        words - {"site", "page"} in _OUTER_NAMES for words in names
    )
    if is_outer_boilerplate or any(words & _BOILERPLATE_WORDS for words in names):
        return FURNITURE
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    has_content_name = "main" in (tag, role) or any(
        words & _CONTENT_WORDS for words in names
    )
    return NAMED if has_content_name and parent_zone == PLAIN else parent_zone


def _names(class_and_id: str) -> list[set[str]]:
    """Split each class name or id into a set of lowercase words, skipping names that describe the page layout."""
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(name)}
        for name in class_and_id.split()
    )
    return [words for words in word_sets if words and not words & _LAYOUT_WORDS]
