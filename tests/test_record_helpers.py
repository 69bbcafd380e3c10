"""Test the per-record helpers on adversarial input. All malformed records and pages here are synthetic."""

import gzip
import time
from contextlib import suppress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframe.functions import warc
from crawlframe.functions.markup import ParsedPage, decode_page
from tests.odd_tables import chunked, response_record

RECORD = response_record(
    "https://a.example.edu/",
    chunked(b"<p>Hello there</p>"),
    "Transfer-Encoding: chunked",
)


def extract_block_texts(html: str) -> list[str]:
    return [text for text, *_ in ParsedPage(html).blocks]


def test_only_first_response_is_parsed():
    records = gzip.compress(response_record("first", b"1")) + response_record(
        "second", b"2"
    )
    assert warc.parse_first_response(records) == (200, "first", None, b"1")


def test_complete_block_does_not_require_trailing_newlines():
    assert warc.parse_first_response(RECORD[:-4]).body == b"<p>Hello there</p>"
    with pytest.raises(ValueError, match="shorter"):
        warc.parse_first_response(RECORD[:-5])


def test_large_body_is_fully_decompressed():
    compressed = gzip.compress(bytes(257 << 20), compresslevel=1)
    assert (
        len(
            warc.parse_first_response(
                response_record("u", compressed, "Content-Encoding: gzip")
            ).body
        )
        == 257 << 20
    )


def test_invalid_content_encoding_is_ignored():
    assert (
        warc.parse_first_response(
            response_record("u", b"plain", "Content-Encoding: utf-8")
        ).body
        == b"plain"
    )


@settings(database=None, deadline=None, max_examples=500)
@given(st.integers(0, len(RECORD)), st.binary(max_size=4), st.booleans())
def test_corrupt_record_raises_only_value_error(offset, noise, is_compressed):
    record = gzip.compress(RECORD) if is_compressed else RECORD
    with suppress(ValueError):
        warc.parse_first_response(record[:offset] + noise + record[offset + 1 :])


@pytest.mark.parametrize(
    ("body", "content_type", "ending"),
    [
        ("é".encode("utf-8-sig"), "text/html; charset=iso-8859-1", "é"),
        (b"\xfe\xff" + "é".encode("utf-16-be"), None, "é"),
        (b"<meta charset=utf-8>\xe9", "text/html;CHARSET=ISO-8859-1", ">é"),
        (
            b'<META HTTP-EQUIV="Content-Type" CONTENT="text/html; charset=windows-1252">\x80',
            None,
            ">€",
        ),
        (
            b" " * 100_000 + b"<meta charset='iso-8859-1'>\xe9",
            "text/html; charset=base64",
            ">é",
        ),
        ("<!-- <meta charset=iso-8859-1> -->é".encode(), None, ">é"),
        ("<meta name=about content='charset=iso-8859-1'>é".encode(), None, ">é"),
        ("<meta charset=utf-16>é".encode(), "text/html; charset=unicode_escape", ">é"),
        (b"a\xffb", None, "a\ufffdb"),
    ],
    ids=range(9),
)
def test_charset_precedence(body, content_type, ending):
    page = decode_page(body, content_type)
    assert page.endswith(ending) and "\ufeff" not in page


def test_line_breaks_and_inline_tags():
    assert extract_block_texts("a<br>b<i>c</i><!-- x -->d<BR/>\n<br>e&nbsp; f") == [
        "a bcd",
        "e f",
    ]


def test_unclosed_elements_end_with_their_parent():
    page = ParsedPage(
        "<head><title>T<div><h1><a href=x>link</div><p>plain</p><form><button>Go</form>after"
    )
    assert page.title == "T"
    assert page.blocks == [
        ("link", 0, 4, True),
        ("plain", 4, 0, False),
        ("after", 9, 0, False),
    ]


def test_link_can_span_blocks():
    page = ParsedPage("<a href=x><p>one <b>two</b></p><p>three</p></a>four")
    assert [link_chars for _, _, link_chars, _ in page.blocks] == [7, 5, 0]


def test_query_parameters_are_not_decoded_as_html_entities():
    assert ParsedPage("<a href='?a&region=1&copy=2&amp;b=&#233;&eacute;'>").hrefs == [
        "?a&region=1&copy=2&b=éé"
    ]


@pytest.mark.parametrize(
    "unit",
    """<|<a |<a b='|<a b="x|<!--|<script>|</script |<p>|&|<a href=|&#1|<title>|<title """.split(
        "|"
    ),
)
def test_unclosed_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    ParsedPage(decode_page(b"charset" + unit.encode() * 200_000, None))
    assert time.process_time() - start_time < 5


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <a href= ' \" <p> </p> <br> <title> <head> <!-- --> &#0; &#xD800; x \n".split(
                " "
            )
        )
    )
)
def test_arbitrary_markup_produces_valid_blocks(fragments):
    position = 0
    for text, start, link_chars, _ in ParsedPage(" ".join(fragments)).blocks:
        assert text.encode() and text == " ".join(text.split())
        assert start == position and 0 <= link_chars <= len(text)
        position += len(text)
