"""Decode an HTML page and parse it into a title, text blocks and hrefs. Runs on executors.

This module covers the steps that need charset and entity handling. Downstream processing (main text
extraction, link resolution, language detection) uses Spark expressions.
"""

import codecs
import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from html.entities import html5

# Elements that delimit a text block, and elements whose text is excluded from the page content.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_ELEMENTS = HEADINGS | frozenset(
    "body div p ul li dl dt dd table caption tr td th blockquote pre center form".split()
)
HIDDEN_ELEMENTS = frozenset("head select textarea button".split())

# Elements whose content is treated as text up to the end tag, even if it looks like markup.
RAW_TEXT_ELEMENTS = ("title", "textarea")


def _compile_markup_pattern(raw_text_elements: tuple[str, ...]) -> re.Pattern:
    """Compile the tokenizer regex. Every branch also ends at end of input, so unclosed markup is scanned only once."""
    return re.compile(
        rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
                | (script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
                | ({"|".join(raw_text_elements) or "(?!)"})(?=[\s>])[^>]*+(?<!/)>(.*?)(</\2(?=[\s/>])[^>]*>?|\Z)
                | (/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
                | [!?/][^>]*>? )""",
        re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
    )


_HEAD_END = re.compile(r"</head[\s>]", re.IGNORECASE)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|[A-Za-z0-9]++(?:;|(?!=)))", re.ASCII)
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{8,})")
_CHARSET = re.compile(r"""charset\s*=\s*["']?\s*([\w.:-]+)""", re.ASCII | re.IGNORECASE)

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_UNSUPPORTED_CHARSETS = frozenset(
    "idna punycode raw-unicode-escape unicode-escape utf-7".split()
)


def decode_page(body: bytes, content_type: str | None) -> str:
    """Decode a page, trying the byte order mark, the HTTP charset, the meta charset and finally UTF-8."""
    for label in _iter_charset_labels(body, content_type):
        try:
            if codecs.lookup(label).name not in _UNSUPPORTED_CHARSETS:
                return body.decode(label, "replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode("utf-8", "replace")


def _iter_charset_labels(body: bytes, content_type: str | None) -> Iterator[str]:
    yield from (
        label for bom, label in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    yield from _CHARSET.findall(content_type or "")
    lowercase_html = body.lower().decode("latin-1")
    if "charset" in lowercase_html:
        for tag in _compile_markup_pattern(RAW_TEXT_ELEMENTS).finditer(lowercase_html):
            name, attributes = tag.group("name", "attributes")
            if name == "meta" and (
                _get_attribute(attributes, "charset")
                or _get_attribute(attributes, "http-equiv")
            ):
                # Ignore a UTF-16 declaration: the tag was readable as single-byte text, so it must be wrong.
                yield from (
                    label
                    for label in _CHARSET.findall(attributes)
                    if not label.startswith("utf-16")
                )


def _get_attribute(attributes: str, attribute_name: str) -> str:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            value = "".join(value_groups)
            return (
                _ENTITY.sub(_unescape_attribute_entity, value)
                if "&" in value
                else value
            ).strip()
    return ""


def _unescape_attribute_entity(match: re.Match) -> str:
    """Unescape an entity in an attribute. Only full names match, so ``?a=1&region=2`` keeps its ``&reg``."""
    return (
        _unescape(match[0])
        if match[1].startswith("#")
        else html5.get(match[1], match[0])
    )


def _unescape(text: str) -> str:
    """Unescape HTML entities, truncating decimal references to eight significant digits.

    Python rejects integer strings with thousands of digits. Eight digits are already outside the
    Unicode range and decode to U+FFFD.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_NUMERIC_ENTITY.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


class ParsedPage:
    """A page's ``title``, ``hrefs`` and ``blocks`` (text, start, link_chars, heading), parsed in a single pass."""

    def __init__(self, markup: str):
        self.title = ""
        self.hrefs: list[str] = []
        self.blocks: list[tuple[str, int, int, bool]] = []
        self._text: list[str] = []
        self._link_text: list[str] = []
        self._chars = self._link_chars = 0
        self._after_break = self._had_title = False
        self._head_is_closed = bool(_HEAD_END.search(markup))
        self._open_blocks: list[str] = []
        self._open_count: dict[str, int] = defaultdict(int)
        # Maps each open link, title or hidden element to its block nesting depth. An unclosed element
        # ends with its enclosing block.
        self._inside: dict[str, int] = {}

        self._add_markup(markup, RAW_TEXT_ELEMENTS)
        self._end_block()
        self.title = self.title.strip()

    def _add_markup(self, markup: str, raw_text_elements: tuple[str, ...]) -> None:
        pattern = _compile_markup_pattern(raw_text_elements)
        parts = iter(pattern.split(markup))
        self._add_text(_unescape(next(parts)))
        for _, raw_name, raw_text, end_tag, slash, name, attributes, text in zip(
            *[parts] * (pattern.groups + 1)
        ):
            if name:
                self._add_tag(name.lower(), not slash, attributes)
            elif raw_name:
                self._add_tag(name := raw_name.lower(), True, "")
                if end_tag:
                    self._add_text(_unescape(raw_text))
                    self._add_tag(name, False, "")
                else:
                    # Parse an unclosed raw text element as ordinary markup so it doesn't consume the rest of the page.
                    self._add_markup(
                        raw_text,
                        tuple(
                            element for element in raw_text_elements if element != name
                        ),
                    )
            if text:
                self._add_text(_unescape(text))

    def _add_text(self, text: str) -> None:
        if "title" in self._inside:
            self.title += text
        if HIDDEN_ELEMENTS.isdisjoint(self._inside):
            self._text.append(text)
            self._after_break = self._after_break and text.isspace()
            if "a" in self._inside:
                self._link_text.append(text)

    def _add_tag(self, name: str, is_start_tag: bool, attributes: str) -> None:
        if name in BLOCK_ELEMENTS:
            self._add_block_tag(name, is_start_tag)
        elif name == "a":
            self._end_link()
            self._track(name, is_start_tag)
            if is_start_tag and (href := _get_attribute(attributes, "href")):
                self.hrefs.append(href)
        elif name == "br" and HIDDEN_ELEMENTS.isdisjoint(self._inside):
            if self._after_break:
                self._end_block()
            self._add_text(" ")
            self._after_break = True
        elif name == "title":
            self._track(name, is_start_tag and not self._had_title)
            self._had_title |= is_start_tag
        elif name in HIDDEN_ELEMENTS:
            self._track(name, is_start_tag and not attributes.endswith("/"))

    def _add_block_tag(self, name: str, is_start_tag: bool) -> None:
        if name == "body" or not self._head_is_closed:
            self._inside.pop("head", None)
        if self._text and HIDDEN_ELEMENTS.isdisjoint(self._inside):
            self._end_block()
        # An end tag also closes any nested open elements, and any heading tag closes an open heading.
        block_type = "heading" if name in HEADINGS else name
        if self._open_count[block_type] and (
            not is_start_tag or block_type == "heading"
        ):
            closed_type = None
            while closed_type != block_type:
                closed_type = self._open_blocks.pop()
                self._open_count[closed_type] -= 1
        if is_start_tag:
            self._open_blocks.append(block_type)
            self._open_count[block_type] += 1
        if self._inside:
            depth = len(self._open_blocks)
            self._inside = {
                tag: level
                for tag, level in self._inside.items()
                if level <= depth and tag != "title"
            }

    def _track(self, element: str, is_open: bool) -> None:
        if is_open:
            self._inside[element] = len(self._open_blocks)
        else:
            self._inside.pop(element, None)

    def _end_link(self) -> None:
        if self._link_text:
            self._link_chars += len(_collapse_whitespace(self._link_text))
            self._link_text.clear()

    def _end_block(self) -> None:
        self._end_link()
        if text := _collapse_whitespace(self._text):
            self.blocks.append(
                (text, self._chars, self._link_chars, self._open_count["heading"] > 0)
            )
            self._chars += len(text)
        self._text.clear()
        self._link_chars = 0


def _collapse_whitespace(parts: list[str]) -> str:
    return " ".join("".join(parts).split())
