"""Derived WARC records: metadata and plain text of archived responses.

Each response gives a metadata record, with its source headers, digests and
links, and a conversion record with its plain text.  Both refer to the
response, and the metadata names the conversion.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|svg)\b.*?</\1\s*>", re.IGNORECASE | re.DOTALL)
BREAK = re.compile(
    r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|section|article|header|footer|nav|aside|main|title|head|body"
    r"|form|pre|blockquote|figure|figcaption)\b[^>]*>",
    re.IGNORECASE,
)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.IGNORECASE)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)

RECORD = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, content_type string,"
    " block_digest string, block string"
)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derived_id(source_id: str, kind: str) -> str:
    """The same id whenever the same record is derived again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]
    return status, fields, payload


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def _decode(payload: bytes, content_type: str) -> str:
    found = CHARSET.search(content_type) or CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derive(source_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> Iterator[dict]:
    """The records derived from one response; none without an id or block."""
    if source_id is None or block is None:
        return
    status, headers, payload = split_response(block)
    content_type = next((v for n, v in headers if n.lower() == "content-type"), "")
    is_html, is_text = "html" in content_type.lower(), content_type.lower().startswith("text/")
    about = [("status", status), ("source-block-digest", digest(block)), ("source-payload-digest", digest(payload))]
    about += [(f"source-header-{n.lower()}", v) for n, v in headers]
    shared = {"refers_to": source_id, "target_uri": uri, "date": date}
    if is_html or is_text:
        page = _decode(payload, content_type)
        text = plain_text(page) if is_html else page
        conversion = derived_id(source_id, "conversion")
        about.append(("conversion", conversion))
        if is_html:
            about += [("outlink", html.unescape(link)) for link in dict.fromkeys(LINK.findall(page))]
        yield shared | {
            "record_id": conversion,
            "record_type": "conversion",
            "content_type": "text/plain; charset=utf-8",
            "block_digest": digest(text.encode()),
            "block": text,
        }
    fields = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in about)
    yield shared | {
        "record_id": derived_id(source_id, "metadata"),
        "record_type": "metadata",
        "content_type": "application/warc-fields",
        "block_digest": digest(fields.encode()),
        "block": fields,
    }


def _derive_batch(ids: pa.Array, uris: pa.Array, dates: pa.Array, blocks: pa.Array) -> pa.Array:
    rows = zip(ids, uris, dates, blocks, strict=True)
    item = pa.struct([(f.split()[0], pa.string()) for f in RECORD.split(",")])
    return pa.array([list(derive(*(x.as_py() for x in row))) for row in rows], pa.list_(item))


def derived_records(responses: DataFrame) -> DataFrame:
    """The ``RECORD`` columns of every metadata and conversion record.

    ``responses`` holds ``record_id``, ``target_uri``, ``date`` (as in the
    archive) and ``block``, the whole HTTP response.  Responses without an id
    or block give no records; those that aren't text give metadata only.
    Repeated responses give repeated records with equal ids.
    """
    columns = "record_id", "target_uri", "date"
    block = F.col("block").cast("binary")
    derived = F.arrow_udf(_derive_batch, f"array<struct<{RECORD.replace(' string', ':string')}>>")
    return responses.select(F.inline(derived(*(F.col(c).cast("string") for c in columns), block)))


def record_text(version: str = "WARC/1.1") -> Column:
    """A record of ``derived_records`` as it stands in an archive, without the two line ends that close it."""
    fields = [
        ("WARC-Type", "record_type"),
        ("WARC-Record-ID", "record_id"),
        ("WARC-Refers-To", "refers_to"),
        ("WARC-Target-URI", "target_uri"),
        ("WARC-Date", "date"),
        ("WARC-Block-Digest", "block_digest"),
        ("Content-Type", "content_type"),
    ]
    lines = [F.concat(F.lit(f"{name}: "), F.col(c)) for name, c in fields]  # missing values leave their line out
    length = F.concat(F.lit("Content-Length: "), F.octet_length("block"))
    return F.concat(F.concat_ws("\r\n", F.lit(version), *lines, length), F.lit("\r\n\r\n"), F.col("block"))


def write_records(records: DataFrame, folder: str) -> None:
    """Write the records as gzipped WARC files, one for each partition."""
    out = records.select(record_text().alias("value")).write
    out.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
