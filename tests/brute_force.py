"""Page curation done the slow and literal way, on the standard library's parsers, to check the jobs against."""

import codecs
import gzip
import hashlib
import http.client
import io
import re
import zlib
from functools import cache
from html.parser import HTMLParser
from itertools import groupby
from types import SimpleNamespace

from tests.support import read_table_rows

BLOCK_TAGS = "body div p h1 h2 h3 h4 h5 h6 ul li dl dt dd table caption tr td th blockquote pre center form".split()
IGNORED_TAGS = "head script style select textarea button".split()
URI = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def fetch_record(
    archives: dict[str, bytes], name: str | None, offset: int | None, length: int | None
) -> tuple[str, bytes]:
    if offset is None or length is None:
        return "missing_pointer", b""
    if name not in archives:
        return "missing_file", b""
    if offset < 0 or length < 1 or offset + length > len(archives[name]):
        return "bad_range", b""
    return "ok", archives[name][offset : offset + length]


def decode(data: bytes) -> dict | None:
    while data:
        if data[:2] == b"\x1f\x8b":
            member = zlib.decompressobj(31)
            content = member.decompress(data)
            if not member.eof:
                raise ValueError("cut")
            data = content + member.unused_data
        stream = io.BytesIO(data)
        if stream.readline() != b"WARC/1.0\r\n":
            raise ValueError("no record")
        headers = http.client.parse_headers(stream)
        block = stream.read(int(headers["Content-Length"] or ""))
        if len(block) < int(headers["Content-Length"]):
            raise ValueError("cut")
        if headers["WARC-Type"] == "response":
            target = headers["WARC-Target-URI"]
            return parse_http_response(block) | {
                "target_uri": target and target.encode("latin-1").decode().strip()
            }
        data = stream.read()[4:]
    return None


def parse_http_response(block: bytes) -> dict:
    reply = http.client.HTTPResponse(
        SimpleNamespace(makefile=lambda _: io.BytesIO(block))
    )
    reply.begin()
    body = reply.read() if reply.chunked else block.partition(b"\r\n\r\n")[2]
    coding = reply.getheader("Content-Encoding")
    content_type = reply.getheader("Content-Type")
    if body and coding == "gzip":
        body = gzip.decompress(body)
    elif body and coding == "deflate":
        body = zlib.decompress(body, 15 if body[0] == 0x78 else -15)
    return {
        "status": reply.status,
        "content_type": content_type and content_type.strip(),
        "body": body,
    }


def decode_body(body: bytes, content_type: str | None) -> str:
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    declared = " ".join(
        [content_type or "", *re.findall("(?i)<meta[^>]*>", body.decode("latin-1"))]
    ).lower()
    known = re.findall("""charset=["']?(utf-8|iso-8859-1|windows-1252)""", declared)
    return body.decode(
        known[0] if known and not body.startswith(codecs.BOM_UTF8) else "utf-8-sig",
        "replace",
    )


class Page(HTMLParser):
    """Keeps every character of a block, with the number of the link that it is in."""

    def __init__(self, html: str):
        super().__init__()
        self.titles = []
        self.hrefs = []
        self.raw_blocks = [[]]
        self.open = set()
        self.links, self.after_break = 0, False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.open.add(tag)
        if tag == "title":
            self.titles.append("")
        if tag == "a":
            self.links += 1
            self.hrefs += [
                href for href in [(dict(attributes).get("href") or "").strip()] if href
            ]
        if tag in BLOCK_TAGS or (tag == "br" and self.after_break):
            self.raw_blocks.append([])
        if tag == "br":
            self.handle_data(" ")
            self.after_break = True

    def handle_endtag(self, tag):
        self.open.discard(tag)
        if tag in BLOCK_TAGS:
            self.raw_blocks.append([])

    def handle_data(self, data):
        if "title" in self.open:
            self.titles[-1] += data
        if self.open.isdisjoint(IGNORED_TAGS):
            heading = any(re.fullmatch("h[1-6]", tag) for tag in self.open)
            self.raw_blocks[-1] += [
                (char, self.links if "a" in self.open else 0, heading) for char in data
            ]
            self.after_break &= not data.strip()

    def blocks(self, stop_words: set[str]) -> list[dict]:
        blocks = []
        for chars in self.raw_blocks:
            words = "".join(char for char, _, _ in chars).split()
            if not words:
                continue
            links = [
                "".join(char for char, _, _ in run)
                for link, run in groupby(chars, lambda char: char[1])
                if link
            ]
            text = " ".join(words)
            link_chars = sum(len(" ".join(link.split())) for link in links)
            share = sum(word.lower() in stop_words for word in words) / len(words)
            if "©" in text or link_chars / len(text) > 0.2:
                kind = "bad"
            elif len(text) < 70:
                kind = "bad" if link_chars else "short"
            else:
                kind = (
                    "good"
                    if len(text) > 200 and share >= 0.32
                    else "near" if share >= 0.30 else "bad"
                )
            blocks.append(
                {
                    "position": len(blocks),
                    "text": text,
                    "heading": chars[0][2],
                    "stop_share": share,
                    "block_class": kind,
                }
            )
        return blocks


def extract_main_text(blocks: list[dict]) -> list[str]:
    places = range(len(blocks))

    def leads(at: int, classes: list[str]) -> bool:
        goods = [later for later in places[at + 1 :] if classes[later] == "good"]
        return blocks[at]["heading"] and any(
            sum(len(b["text"]) for b in blocks[at + 1 : later]) <= 200
            for later in goods
        )

    def nearest(at: int, classes: list[str], among: set[str]) -> list[str]:
        return [
            next((kind for kind in side if kind in among), "bad")
            for side in (classes[:at][::-1], classes[at + 1 :])
        ]

    def short_block(at: int, classes: list[str]) -> str:
        sides = nearest(at, classes, {"good", "bad"})
        if sides[0] == sides[1]:
            return sides[0]
        return (
            "good"
            if nearest(at, classes, {"good", "bad", "near"})[sides.index("bad")]
            == "near"
            else "bad"
        )

    start = [block["block_class"] for block in blocks]
    first = [
        "near" if start[at] == "short" and leads(at, start) else start[at]
        for at in places
    ]
    second = [
        short_block(at, first) if first[at] == "short" else first[at] for at in places
    ]
    third = [
        (
            max(nearest(at, second, {"good", "bad"}))
            if second[at] == "near"
            else second[at]
        )
        for at in places
    ]
    return [
        blocks[at]["text"]
        for at in places
        if third[at] == "good" or (start[at] != "bad" and leads(at, third))
    ]


def resolve_url(base: str | None, href: str) -> str:
    """The algorithm of RFC 3986, section 5.2, step by step."""
    base_scheme, base_authority, base_path, base_query, _ = URI.fullmatch(
        base or ""
    ).groups("")
    scheme, authority, path, query, fragment = URI.fullmatch(href).groups("")
    if scheme or not base_scheme:
        return href
    if not authority and not path:
        return f"{base_scheme.lower()}:{base_authority}{base_path}{query or base_query}{fragment}"
    if not authority and not path.startswith("/"):
        path = (
            "/"
            if base_authority and not base_path
            else base_path[: base_path.rfind("/") + 1]
        ) + path
    output = ""
    while path:
        if step := re.match(r"\.\.?(/|\Z)", path):
            path = path[step.end() :]
        elif step := re.match(r"/(\.\.?)(/|\Z)", path):
            path = "/" + path[step.end() :]
            output = output if step[1] == "." else output.rpartition("/")[0]
        else:
            step = re.match("/?[^/]*", path)
            path = path[step.end() :]
            output = output + step[0]
    return (
        f"{base_scheme.lower()}:{authority or base_authority}{output}{query}{fragment}"
    )


def outlinks(base: str | None, hrefs: list[str]) -> list[str]:
    hosts = [(URI.fullmatch(href)[2] or "").rpartition("@")[2] for href in hrefs]
    return [
        resolve_url(base, href)
        for href, host in zip(hrefs, hosts)
        if host.count("[") == host.count("]")
    ]


def detect_language(text: str, stop_words: dict[str, set[str]]) -> str:
    words = [
        "".join(run)
        for is_letter, run in groupby(text.lower(), str.isalpha)
        if is_letter
    ]
    scores = {"und": 0} | {
        lang: sum(word in stop_words[lang] for word in words)
        for lang in sorted(stop_words)
    }
    return max(scores, key=scores.get)


@cache
def load_stop_words(folder: str) -> dict[str, set[str]]:
    rows = read_table_rows(folder, "stop_words")
    return {
        lang: {row["word"].lower() for row in rows if row["lang"] == lang}
        for lang in {row["lang"] for row in rows}
    }


def parse_captures(
    folder: str, captures: list[dict], multilingual: bool = False
) -> list[dict]:
    """Every capture with all that the steps of curation find out about it. It may bring its fetched ``record``."""
    archives = {
        row["warc_filename"]: row["content"]
        for row in read_table_rows(folder, "archive_files")
    }
    stop_words = load_stop_words(folder)
    prose_words = (
        set().union(*stop_words.values()) if multilingual else stop_words["en"]
    )
    rows = []
    for capture in captures:
        offset = capture["warc_record_offset"]
        length = capture["warc_record_length"]
        outcome, data = fetch_record(archives, capture["warc_filename"], offset, length)
        outcome = capture.get("outcome", outcome)
        data = capture.get("record", data)
        try:
            response = decode(data)
        except (ValueError, OSError, EOFError, zlib.error, http.client.HTTPException):
            outcome, response = "undecodable", None
        row = capture | dict.fromkeys(
            [
                "status",
                "target_uri",
                "content_type",
                "body",
                "body_bytes",
                "digest",
                "lang",
            ]
        )
        row |= {
            "tld": capture["tld"] or None,
            "offset": offset,
            "length": length,
            "title": "",
            "text": "",
            "outlinks": [],
        }
        row |= {"outcome": outcome, "failed": outcome != "ok"}
        if response:
            row |= response | {"body_bytes": len(response["body"])}
        if row["body"]:
            page = Page(decode_body(row["body"], row["content_type"]))
            text = "\n".join(extract_main_text(page.blocks(prose_words)))
            row |= {
                "title": [*page.titles, ""][0].strip(),
                "text": text,
                "lang": detect_language(text, stop_words),
            }
            row |= {
                "outlinks": outlinks(capture["url"], page.hrefs),
                "digest": hashlib.sha1(row["body"]).hexdigest(),
            }
        rows.append(
            row | {"text_chars": len(row["text"]), "links": len(row["outlinks"])}
        )
    return rows


@cache
def parse_work_list(folder: str) -> list[dict]:
    return parse_captures(folder, read_table_rows(folder, "capture_offsets"))


def assign_tiers(rows: list[dict], fractions: dict[str, float]) -> list[dict]:
    """Each curated row once for every ``tier`` that holds it."""

    def draw(row: dict) -> float:
        if row["warc_filename"] is None or row["offset"] is None:
            return 0.999
        return (
            int(
                hashlib.md5(
                    f"42:{row['warc_filename']}:{row['offset']}".encode()
                ).hexdigest()[:8],
                16,
            )
            / 2**32
        )

    return [
        row | {"tier": tier}
        for row in rows
        for tier, fraction in fractions.items()
        if draw(row) < fraction
    ]


def page_counts(pages: list[dict], *keys: str) -> list[dict]:
    """The measures of curated pages for each group."""
    groups: dict[tuple, list[dict]] = {}
    for page in pages:
        groups.setdefault(tuple(page[key] for key in keys), []).append(page)
    return [
        dict(
            zip(keys, values),
            pages=len(group),
            failed_pages=sum(page["failed"] for page in group),
            ok_pages=sum(
                not page["failed"] and page["digest"] is not None for page in group
            ),
            empty_pages=sum(
                not page["failed"] and page["digest"] is None for page in group
            ),
            digests=len({page["digest"] for page in group} - {None}),
            links=sum(len(page["outlinks"] or []) for page in group),
            text_chars=sum(len(page["text"] or "") for page in group),
        )
        for values, group in groups.items()
    ]
