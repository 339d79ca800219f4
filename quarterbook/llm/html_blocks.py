"""Fault-tolerant HTML parsing that splits a page into text blocks, each with its path of ancestor elements."""

import html
import re
from dataclasses import dataclass, field

# Elements that delimit text blocks. All others are treated as inline and excluded from tag paths.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements whose content is skipped. An unclosed raw text element consumes the rest of the page.
_RAW_TEXT_TAGS = frozenset({"script", "style", "textarea"})
_WIDGET_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template title video".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"tr", "td", "th"}

# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>? |
        <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """A block-level element. `names` holds its class, id and role tokens; `step` is its label in a tag path."""

    tag: str
    step: str
    names: frozenset[str]
    hidden: bool


@dataclass(frozen=True)
class Block:
    """The text between block tags, with its link character count and its ancestor elements, root first."""

    text: str
    linked: int
    elements: tuple[Element, ...]


def extract_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in page order, with character references decoded and whitespace collapsed.

    A single `<br>` is treated as whitespace; two in a row end the block. Unmatched end tags are ignored.
    """
    parser = _BlockParser()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP.search(page, position):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            parser.close(tag)
        elif tag not in _RAW_TEXT_TAGS and tag not in _WIDGET_TAGS:
            parser.open(tag, markup["attributes"])
        elif tag not in unclosed_tags and not markup["attributes"].endswith("/"):
            if end_tag := re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(
                page, position
            ):
                position = end_tag.end()
            elif tag in _RAW_TEXT_TAGS:
                position = len(page)
            else:
                unclosed_tags.add(tag)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


@dataclass
class _BlockParser:
    blocks: list[Block] = field(default_factory=list)
    open_elements: list[Element] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    in_link: bool = False
    after_break: bool = False

    def add_text(self, raw: str) -> None:
        if raw:
            self.parts.append(
                text := html.unescape(re.sub(r"(?<=&#)0*(\d{1,8})\d*", r"\1", raw))
            )
            self.linked += len(text.strip()) * self.in_link
            self.after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            tags_to_close = {"p", *HEADINGS, *_IMPLICITLY_CLOSED_TAGS.get(tag, ())}
            while self.open_elements and self.open_elements[-1].tag in tags_to_close:
                self.open_elements.pop()
                self.in_link = False
            self.open_elements[_MAX_DEPTH:] = [_parse_element(tag, attributes)]
        elif tag == "hr" or tag == "br" and self.after_break:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
            self.after_break = True
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if any(element.tag == tag for element in self.open_elements):
                while self.open_elements.pop().tag != tag:
                    pass
        self.in_link &= tag != "a" and tag not in BLOCK_TAGS

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(
                Block(text, min(self.linked, len(text)), tuple(self.open_elements))
            )
        self.parts, self.linked = [], 0


def _parse_element(tag: str, attributes: str) -> Element:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = frozenset(
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", identifiers)
    )
    hidden = "hidden" in values or values.get("aria-hidden") == "true"
    # Normalize numeric id suffixes so that repeated elements, such as comments, share a path step.
    step = ".".join(
        [
            tag,
            *(
                values.get("class") or re.sub("[0-9]+$", "#", values.get("id", ""))
            ).split()[:1],
        ]
    )
    return Element(
        tag,
        step,
        names,
        hidden or bool(_INVISIBLE_STYLE.search(values.get("style", ""))),
    )
