"""Derivatives of WARC response records: linked metadata and plain-text conversion records.

Every response gives one ``metadata`` record (JSON: status, headers, title, links) and, if
its payload is text, one ``conversion`` record with the text. Both name the response in
``WARC-Refers-To`` and carry its URI, its date, its headers and its payload digest, so each
derivative can be traced and checked without the response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = ("warc_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
          "source_headers map<string,string>, source_digest string, block_digest string, content_length long, block string")

_UNSEEN = re.compile(r"(?is)<!--.*?(?:-->|$)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|$)")
_BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|blockquote|pre|hr)\b[^>]*>")
_TAG = re.compile(r"<[^>]*>")
_TITLE = re.compile(r"(?is)<title[^>]*>(.*?)</title")
_LINK = re.compile(r"""(?is)<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")


def digest(data: bytes) -> str:
    """The digest in the usual WARC form: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one block element a line."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub(" ", page))))
    return "\n".join(line for part in text.split("\n") if (line := " ".join(part.split())))


def parse_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (names in lower case, repeated ones joined) and payload."""
    head, _, payload = block.partition(b"\r\n\r\n")
    first, *rest = head.decode("utf-8", "replace").split("\r\n")
    headers: dict[str, str] = {}
    for line in rest:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return first, headers, payload


def _unpacked(payload: bytes) -> bytes:
    """The content of a gzip payload, up to where it is cut off or damaged."""
    try:
        return gzip.decompress(payload)
    except (OSError, EOFError, zlib.error):
        out, member = [], zlib.decompressobj(31)
    for i in range(len(payload)):
        member = zlib.decompressobj(31) if member.eof else member
        try:
            out.append(member.decompress(payload[i:i + 1]))
        except zlib.error:
            break
    return b"".join(out)


def _decoded(payload: bytes, headers: dict[str, str]) -> str:
    """The payload as text; what can't be unpacked or decoded is read as far as it goes."""
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip"):
        payload = _unpacked(payload)
    charset = re.search(r"charset\s*=\s*\"?([\w.:-]+)", headers.get("content-type", ""), re.IGNORECASE)
    try:
        return payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derive_one(record_id: str, uri: str | None, date: str | None, block: bytes | None) -> Iterator[dict]:
    """The derivatives of one response. A null block counts as empty."""
    status, headers, payload = parse_response(bytes(block or b""))
    kind = headers.get("content-type", "text/html" if payload else "").split(";")[0].strip().lower()
    page = _decoded(payload, headers) if kind.startswith("text/") or kind == "application/xhtml+xml" else None
    is_html = page is not None and "html" in kind
    title = _TITLE.search(page) if is_html else None
    about = {"status": status, "headers": headers, "title": html.unescape(title[1]).strip() if title else None,
             "links": [html.unescape(next(filter(None, m), "")) for m in _LINK.findall(page)] if is_html else []}
    made = [("metadata", "application/json", json.dumps(about, ensure_ascii=False, sort_keys=True))]
    if page is not None:
        made.append(("conversion", "text/plain", plain_text(page) if is_html else page))
    for warc_type, content_type, text in made:
        data = text.encode("utf-8", "replace")
        yield {"warc_type": warc_type, "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {warc_type}')}>",
               "refers_to": record_id, "target_uri": uri, "date": date, "content_type": content_type, "source_headers": headers,
               "source_digest": digest(payload), "block_digest": digest(data), "content_length": len(data), "block": text}


def derivatives(responses: DataFrame) -> DataFrame:
    """The derivative records of ``responses`` (record_id, target_uri, date, block), see SCHEMA.

    Record ids follow from the response's id, so a repeated run gives the same records. Rows
    without a record_id can't be referred to and give none; repeated rows give repeated
    records. Payloads that are no text give a metadata record only.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                yield pd.DataFrame([r for row in part.itertuples(index=False, name=None) for r in derive_one(*row)], columns=names)

    return responses.filter("record_id is not null").select("record_id", "target_uri", "date", "block").mapInPandas(build, SCHEMA)


def serialised() -> Column:
    """A derivative as a WARC record, ready to be written to a file."""
    def field(name: str, value: str) -> Column:
        return F.when(F.col(value).isNotNull(), F.concat(F.lit(f"{name}: "), F.col(value).cast("string"), F.lit("\r\n"))).otherwise("")

    return F.concat(F.lit("WARC/1.1\r\n"), field("WARC-Type", "warc_type"), field("WARC-Record-ID", "record_id"),
                    field("WARC-Refers-To", "refers_to"), field("WARC-Target-URI", "target_uri"), field("WARC-Date", "date"),
                    field("WARC-Block-Digest", "block_digest"), field("Content-Type", "content_type"),
                    field("Content-Length", "content_length"), F.lit("\r\n"), F.col("block"), F.lit("\r\n\r\n"))
