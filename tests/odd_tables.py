"""Generate small test tables of edge-case rows. All URLs, pages and corrupt records are synthetic."""

import gzip
import json
import random
import zlib
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from crawlframe.queries.inputs import LATEST_CRAWL, PREVIOUS_CRAWL, TABLE_SCHEMAS
from crawlframe.schemas import POINTER

CRAWLS = ["WEB-2023-47", PREVIOUS_CRAWL, LATEST_CRAWL]

STOP_WORDS = {
    "en": ["the", "of", "AND", "a", "in", "is", "don't"],
    "de": ["der", "und", "in", "Über"],
    "fr": ["le", "et", "à"],
}
SUFFIXES = ["edu", "gov", "example.edu", "example.gov", "school.example.edu", "co.test"]

PROSE = "The study of the river and the delta is a part of the work in the valley. " * 4

URLS = [
    *(
        f"https://{host}.example.{tld}/page/{n}"
        for host in ("a", "www.b", "c.school")
        for tld in ("edu", "gov")
        for n in (1, 2)
    ),
    "HTTPS://WWW.A.Example.EDU:443",
    "http://name:made-up@x@b.example.gov:80?q=1#f?",
    "https://a.example.edu./x/../y z|%#a?b",
    "https://a_b.co.test:8080/é?",
    "https://BÜCHER.invalid/",
    "https://example.edu",
    "http://localhost/",
    "http://192.0.2.10:443/",
    "http://[2001:DB8::1]:80/",
    "http://[broken/",
    "http://broken]/",
    "http:///no-host",
    "http://./",
    "//cdn.example.edu/lib.js",
    "mailto:someone@example.edu",
    "/relative?to=https://a.example.edu/",
    " https://padded.example.edu/",
    "https://a.example.edu/" + "long/" * 600,
    "",
    None,
]
TIMESTAMPS = [
    *(
        "20240805000602",
        "20240229235959",
        "20240310023000",
        "20250401120000",
        "20250401125959",
    ),
    *(
        "20240231120000",
        "20230229000000",
        "20240805240000",
        "20240805006000",
        "2024-08-05T00:06:02Z",
    ),
    *("2024080500060", "202408050006021", "20240805000602\n", "", None),
]

PAGES = [
    "<html><head><title> One &amp; two\n</title></head>"
    f"<body><h1>Head</h1><p>{PROSE}</p><p>&copy; us</p></body></html>",
    "<HTML><HEAD><TITLE>Upper</TITLE><title>second</title></HEAD>"
    f"<BODY><P>{PROSE}<BR> <br/>short<br>one<P>{PROSE[:100]}",
    "<!-- <title>no</title><a href='/no'> --><script>w('</p><a href=\"/js\">')</script>"
    f"<style>a{{}}</style><div>{PROSE}</div>",
    "<base href='https://other.example.edu/'><a href=x>1</a><A HREF=' ../y '>2</A><a href=''>3</a><a name=n>4</a>"
    "<a class=c href='?a=1&amp;b=2'>5</a><a href='#top'>6</a><a href='//B.example.gov/a/./b/..'>7</a>"
    "<a href='http://[broken/'>8</a><a href='mailto:a@b.c'>9</a><a href=x>1</a><a title='a>b' href=\"/z\">10</a>",
    "<body><form><select><option>All</select><textarea>Write</textarea><button>Go</button></form>"
    f"<p>{PROSE}<a href=/in>in</a>",
    "<title></title><p>"
    + "Der Fluss und der Wald in der Stadt und über der Brücke. " * 6,
    f"<ul><li><a href=/1>{PROSE}</a></li></ul><h2>Title</h2><p>{'x' * 150}</p><p>{PROSE}</p><p>1 < 2&nbsp;&#169;</p>",
    "no markup at all",
]

# HTML tokenizer edge cases, each mapped to the title, block texts and hrefs that a browser extracts.
TRICKY_PAGES = {
    f"<title>&#{'9' * 5_000};</title><p>&#{'0' * 5_000}65;": (
        "\ufffd",
        ["\ufffd", "A"],
        [],
    ),
    f"<a href='/&#{'1' * 5_000};'>": ("", [], ["/\ufffd"]),
    "<head><title>Using the <div> tag</title></head><p>x</p>": (
        "Using the <div> tag",
        ["x"],
        [],
    ),
    "<p>a<textarea></p>hidden</textarea>b</p>": ("", ["ab"], []),
    "<p>a<!-->b<a href=/1>c</a><!--->d<!-- e --></p>": ("", ["abcd"], ["/1"]),
}


def warc_record(record_type: str, uri: str | None, block: bytes) -> bytes:
    """Build an uncompressed WARC record."""
    target_header = f"WARC-Target-URI: {uri}\r\n" if uri else ""
    headers = f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{target_header}Content-Length: {len(block)}\r\n\r\n"
    return headers.encode() + block + b"\r\n\r\n"


def response_record(
    uri: str | None, body: bytes, *headers: str, status: str = "200 OK"
) -> bytes:
    """Build an uncompressed WARC record containing an HTTP response."""
    return warc_record(
        "response",
        uri,
        "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + body,
    )


def chunked(body: bytes) -> bytes:
    """Encode ``body`` as two chunks using HTTP chunked transfer encoding."""
    return (
        b"".join(
            b"%X;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in (body[:5], body[5:])
        )
        + b"0\r\n\r\n"
    )


def write_malformed_page_tables(output_dir: Path) -> str:
    """Write ``TRICKY_PAGES`` as raw HTML and as WARC records.

    Also archive a two-member gzip body and a Brotli body. Each record's URL contains its index.
    """
    multi_member_gzip = gzip.compress(b"<title>first") + gzip.compress(
        b" second</title>"
    )
    bodies = [(page.encode(), "identity") for page in TRICKY_PAGES] + [
        (multi_member_gzip, "gzip"),
        (b"\x0b\x01\x80", "br"),
    ]
    records = [
        response_record(None, body, f"Content-Encoding: {encoding}")
        for body, encoding in bodies
    ]
    pointers = [
        dict(zip(POINTER.names, (str(n), 0, len(record))), url=f"https://{n}.test/")
        for n, record in enumerate(records)
    ]
    tables = {
        "pages": [{"page_id": n, "html": page} for n, page in enumerate(TRICKY_PAGES)],
        "archive_files": [
            {"warc_filename": str(n), "content": record}
            for n, record in enumerate(records)
        ],
        "capture_offsets": pointers,
    }
    return _write_tables(output_dir, tables)


def write_empty_tables(output_dir: Path) -> str:
    """Write an empty Parquet file for every table."""
    return _write_tables(output_dir, {})


def write_edge_case_tables(output_dir: Path) -> str:
    """Write every table with test data that includes nulls, duplicates and malformed values."""
    rng = random.Random(7)
    archives, offsets = _make_archives_and_offsets(rng)
    index_rows = _make_index_rows(rng, offsets)
    texts = [
        None,
        "",
        " ",
        "12 34",
        "THE der Der",
        "in",
        "don't",
        "ÜBER à",
        "the_of the1of",
        PROSE,
    ]
    tables = {
        "archive_files": archives,
        "capture_offsets": offsets,
        "range_replies": _make_fetch_responses(archives, offsets),
        "crawl_index": index_rows,
        "cdx_lines": [
            {"line_id": 3 * n, "line": line}
            for n, line in enumerate(_make_cdx_lines(rng, index_rows))
        ],
        "curated_pages": _make_curated_rows(rng, offsets),
        "stop_words": [
            {"lang": lang, "word": word}
            for lang, words in STOP_WORDS.items()
            for word in words
        ],
        "host_suffixes": [{"suffix": suffix} for suffix in SUFFIXES],
        "pages": [
            {"page_id": n, "html": page} for n, page in enumerate([*PAGES, "", None])
        ],
        "documents": [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    }
    return _write_tables(output_dir, tables)


def _write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_warc_records(url: str) -> list[bytes]:
    page = PAGES[0].encode()
    non_ascii_html = "<title>Café – €</title>"
    raw_deflate = zlib.compress(page, wbits=-15)
    return [
        *(
            response_record(url, html.encode(), "Content-Type: text/html")
            for html in PAGES
        ),
        response_record(
            url,
            chunked(gzip.compress(page)),
            "transfer-encoding: Chunked",
            "content-encoding: gzip",
        ),
        response_record(
            url,
            zlib.compress(page),
            "Content-Encoding: deflate",
            status="404 Not Found",
        ),
        response_record(url, raw_deflate, "Content-Encoding: deflate"),
        response_record(
            url,
            non_ascii_html.encode("utf-16"),
            "Content-Type: text/html; charset=utf-8",
        ),
        response_record(
            url,
            non_ascii_html.encode("cp1252"),
            'Content-Type: text/html; charset="Windows-1252"',
        ),
        response_record(
            url,
            b"<meta charset=ISO-8859-1><title>Caf\xe9</title>",
            "Content-Type: text/html; charset=x-none",
        ),
        response_record(url, non_ascii_html.encode("cp1252"), "Content-Type:  "),
        response_record(None, b"", "Content-Encoding: gzip", status="204"),
        response_record(url, b"not gzip", "Content-Encoding: gzip"),
        response_record(url, chunked(page)[:-30], "Transfer-Encoding: chunked"),
        warc_record("request", url, b"GET / HTTP/1.1\r\n\r\n")
        + response_record(url, page)
        + b"trailing damage",
        warc_record("revisit", url, b""),
        warc_record("response", url, b"no status line\r\n\r\n"),
    ]


def _make_archives_and_offsets(rng: random.Random) -> tuple[list[dict], list[dict]]:
    archives, pointers = [{"warc_filename": "empty.warc", "content": b""}], []
    for filename, encode_record in {
        "plain/ä b%20.warc": bytes,
        "packed/0.warc.gz": gzip.compress,
    }.items():
        content = b""
        for record in map(encode_record, _make_warc_records(URLS[0])):
            pointers.append((URLS[0], filename, len(content), len(record)))
            content += record
        _, _, offset, length = pointers[-len(_make_warc_records(URLS[0])) + 3]
        pointers += [(url, filename, offset, length) for url in URLS]
        invalid_ranges = [
            (offset + 1, length),
            (offset, length - 9),
            (offset, 0),
            (-1, length),
            (offset, -5),
            (len(content) - 3, 4),
        ]
        pointers += [
            (URLS[1], filename, *byte_range)
            for byte_range in [
                *invalid_ranges,
                (None, length),
                (offset, None),
                (2**62, 2**40),
            ]
        ]
        archives.append({"warc_filename": filename, "content": content})
    invalid_filenames = [
        None,
        "",
        "absent.warc",
        "empty.warc",
        "packed",
        "./packed/0.warc.gz",
        "../packed/0.warc.gz",
        "/etc/hostname",
        "x" * 300,
    ]
    pointers += [(URLS[2], filename, 0, 10) for filename in invalid_filenames]

    columns = ("url", "warc_filename", "warc_record_offset", "warc_record_length")
    offsets = [
        _make_capture_metadata(rng) | dict(zip(columns, pointer))
        for pointer in pointers
    ]
    return archives, offsets + offsets[:3] * 2


def _make_fetch_responses(archives: list[dict], offsets: list[dict]) -> list[dict]:
    """Generate successful, throttled, timed-out and invalid responses with unordered, missing and duplicate attempts."""
    rng = random.Random(11)
    content_by_file = {
        archive["warc_filename"]: archive["content"] for archive in archives
    }
    responses = []
    for capture in offsets:
        filename, offset, length = (capture[column] for column in POINTER.names)
        if filename not in content_by_file or offset is None or length is None:
            continue
        content_range = (
            f"bytes {offset}-{offset + length - 1}/{len(content_by_file[filename])}"
        )
        body = content_by_file[filename][offset:][:length]
        faults = [{"status": status} for status in (None, 503, 429, 200, 404, 416)]
        faults += [
            {"body": body[:-1]},
            {"body": None},
            {"content_range": None},
            {"content_range": "bytes 0-1/2"},
        ]
        for attempt in rng.choices(range(1, 7), k=4):
            response = {
                "attempt": attempt,
                "status": 206,
                "content_range": content_range,
                "body": body,
            }
            responses.append(
                capture
                | response
                | rng.choice(faults + [{}] * 12)
                | {"reply_id": len(responses)}
            )
    return responses


def _make_capture_metadata(rng: random.Random) -> dict:
    return {
        "url": rng.choice(URLS),
        "domain": rng.choice(
            [
                "a.example.edu",
                "A.example.edu",
                "b.example.gov",
                "c.school.example.edu",
                "",
                None,
            ]
        ),
        "tld": rng.choice(["edu", "edu", "edu", "gov", "gov", "EDU", "", None]),
        "crawl": rng.choice([*CRAWLS, LATEST_CRAWL]),
        "timestamp": rng.choice(TIMESTAMPS),
    }


def _make_index_rows(rng: random.Random, offsets: list[dict]) -> list[dict]:
    unstaged_captures = [
        _make_capture_metadata(rng)
        | {
            "warc_filename": f"far/{n % 7}.warc.gz",
            "warc_record_offset": n << 24,
            "warc_record_length": 995 + n % 9,
        }
        for n in range(1_500)
    ]
    rows = [
        capture
        | {
            "url_host_registered_domain": capture["domain"],
            "url_host_tld": capture["tld"],
            "fetch_status": rng.choice([200] * 8 + [404, None]),
            "content_mime_detected": rng.choice(
                ["text/html"] * 6 + ["TEXT/HTML; charset=x", " text/html ;", "", None]
            ),
        }
        for capture in offsets * 2 + unstaged_captures
    ]
    return rows + rows[:20] + [{"crawl": "WEB-2024-12"}]


def _make_cdx_lines(rng: random.Random, index_rows: list[dict]) -> list[str]:
    lines = [
        json.dumps(
            {
                "url": row["url"],
                "filename": row["warc_filename"],
                "offset": row["warc_record_offset"],
                "length": str(row["warc_record_length"]),
                "timestamp": row["timestamp"],
                "status": rng.choice([row["fetch_status"]] * 9 + ["-"]),
            }
        )
        for row in index_rows
        if "url" in row
        and rng.random() < (0.9 if row["crawl"] == PREVIOUS_CRAWL else 0.05)
    ]
    edge_case_offsets = [
        '"007"',
        '"-5"',
        "-5",
        '"+5"',
        '" 5"',
        '"5\\n"',
        '"5kb"',
        '""',
        '"-"',
        '"1-2"',
        "1.5",
        "true",
        "[1]",
        "null",
        '"٥"',
    ]
    boundary_offsets = [str(2**63 - 1), str(2**63), f'"{-(2**63)}"', f'"{10**30}"']
    valid_line = '{"offset": 1, "length": 2}'
    invalid_lines = [
        "",
        " \t",
        "null",
        "7",
        "{}",
        "<html>Busy</html>",
        valid_line[:-1],
        valid_line + " x",
        valid_line * 2,
        f"{valid_line},{valid_line}",
        f"[{valid_line}]",
    ]
    format_variants = [
        f" \t{valid_line} \r",
        valid_line.upper(),
        valid_line.replace('"', "'"),
        '{"offset": 1, "length": 2, "more": {"url": "x"}}',
    ]
    return (
        lines
        + lines[:5]
        + invalid_lines
        + format_variants
        + [
            f'{{"offset": {offset}, "length": 1}}'
            for offset in edge_case_offsets + boundary_offsets
        ]
    )


def _make_curated_rows(rng: random.Random, offsets: list[dict]) -> list[dict]:
    words = "River delta valley the of AND a x 42 snake_case café naïve don't orbit comet planet".split()
    errors = [
        "",
        " timeout : after 60 s",
        "timeout: again",
        "line one\nline: two",
        "missing offset/length",
    ]
    rows = []
    for capture, _ in zip(cycle(offsets), range(400)):
        text = " ".join(rng.choices(words, k=rng.randrange(1, 30)))
        content = {
            "status": rng.choice([200] * 9 + [*range(400, 411), 99, None]),
            "lang": rng.choice(["en"] * 6 + ["EN", "und", None]),
            "title": rng.choice(["Title", " ", "", None]),
            "text": rng.choice([text] * 5 + ["river", "the of", "", None]),
            "outlinks": rng.choice([rng.choices(URLS, k=6)] * 4 + [[None], [], None]),
            "digest": rng.choice(
                ["a" * 40, "b" * 40, f"{rng.getrandbits(160):040x}", None]
            ),
            "parse_errors": rng.choice([None] * 12 + errors),
        }
        pointer = {
            "warc_filename": capture["warc_filename"],
            "offset": capture["warc_record_offset"],
            "length": capture["warc_record_length"],
        }
        rows.append(_make_capture_metadata(rng) | content | pointer)
    chain_urls = [f"https://step{n}.invalid/" for n in range(11)]
    edges = [
        (URLS[2], chain_urls[0]),
        *zip(chain_urls, chain_urls[1:]),
        ("http://alone.test/", "http://www.alone.test/"),
        ("//i.test", "//j.test"),
    ]
    return (
        rows
        + rows[:9]
        + [
            {"crawl": CRAWLS[0], "url": source, "outlinks": [target]}
            for source, target in edges
        ]
        + [{"crawl": "WEB-2024-12"}]
    )
