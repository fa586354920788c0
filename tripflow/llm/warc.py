"""Derived WARC records: metadata and plain-text conversion records for archived HTTP responses.

Each response gives one ``metadata`` record (title, language, links, HTTP
status and content type as ``application/warc-fields``) and one ``conversion``
record with the visible text of the page. Both name the response in
``WARC-Refers-To`` and keep its target address, date, HTTP headers and payload
digest, and carry a digest of their own block. Record ids are derived from the
response's id and the record type, so a repeated run writes the same records.

Input columns: record_id, target_uri, date (text), http (the response block:
status line, headers, blank line, body). Nulls: a NULL block gives records with
an empty body; a NULL record_id, address or date leaves its header out. A block
without a blank line is all headers. Repeated responses give repeated records.
"""

from __future__ import annotations

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.runtime import with_columns_once

CRLF = "\r\n"
HIDDEN = r"(?is)<!--.*?-->|<(script|style|noscript|template|head)\b.*?</\1\s*>"
BREAKS = r"(?i)</?(?:p|br|div|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|blockquote|pre)\b[^>]*>"
TAGS = r"<[/!?a-zA-Z][^>]*>"
BLANKS = r"[\x20\x09\x0B-\x0D ]+"
# What a tag has after its name, up to the end of the tag; a quoted value may hold ">".
ATTRIBUTES = r"""(?=[\s/])((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>"""
ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)))?+""", re.ASCII)
# A named reference in an attribute counts only if it ends there: "?a=1&copy=2" is an address and has none.
ATTRIBUTE_REFERENCE = re.compile(r"&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|([A-Za-z][A-Za-z0-9]*+(?:;|(?!=))))")


@F.arrow_udf(T.StringType())
def unescaped(texts: pa.Array) -> pa.Array:
    """Texts with their character references read; a line break given by reference is a blank."""
    def read(text: str) -> str:
        return "\n".join([html.unescape(line).replace("\n", " ") for line in text.split("\n")])

    return pa.array([read(text) if text and "&" in text else text for text in texts.to_pylist()], pa.string())


def attribute_value(raw: str) -> str:
    return ATTRIBUTE_REFERENCE.sub(lambda m: html.unescape(m[0]) if m[1] is None else html5.get(m[1], m[0]), raw)


def attribute(tag: str, name: str) -> str | None:
    """The value of an attribute, quoted in either way or not at all; the first one counts."""
    for found in ATTRIBUTE.finditer(tag):
        if found[1].lower() == name and found.lastindex > 1:
            return attribute_value(found[found.lastindex])
    return None


@F.arrow_udf(T.ArrayType(T.StringType()))
def addresses(tags: pa.Array) -> pa.Array:
    """Distinct link addresses of a page's links, as browsers read them without tabs and line breaks."""
    pages = [[attribute(tag, "href") for tag in page] for page in tags.to_pylist()]
    found = [dict.fromkeys(re.sub(r"[\t\r\n]", "", link) for link in page if link is not None) for page in pages]
    return pa.array([list(page) for page in found], pa.list_(pa.string()))


@F.arrow_udf(T.StringType())
def language(tags: pa.Array) -> pa.Array:
    found = [attribute(tag, "lang") or attribute(tag, "xml:lang") or "" for tag in tags.to_pylist()]
    return pa.array([" ".join(value.split()) for value in found], pa.string())


def visible_text(page: Column) -> Column:
    """The text a reader sees: one line per block element, no scripts, styles, comments or tags."""
    text = F.regexp_replace(page, r"[\r\n]+", " ")
    text = F.regexp_replace(F.regexp_replace(text, HIDDEN, " "), BREAKS, "\n")
    text = F.regexp_replace(unescaped(F.regexp_replace(text, TAGS, "")), BLANKS, " ")
    return F.btrim(F.regexp_replace(text, r" ?\n[ \n]*", "\n"), F.lit(" \n"))


def digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(F.encode(block, "UTF-8"), 256))


def derived_id(record_id: Column, kind: str) -> Column:
    """A name-based UUID address for the ``kind`` record of a response."""
    name = F.md5(F.concat_ws(" ", F.lit(kind), record_id))
    parts = [F.substring(name, start, n) for start, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(
        F.lit("<urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-3"), parts[2], F.lit("-8"), parts[3], F.lit("-"), parts[4],
        F.lit(">"),
    )


def header(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF))).otherwise("")


def derived_records(responses: DataFrame) -> DataFrame:
    """Two rows per response: record_type, record_id, refers_to, the source's fields, block and ``warc``, the whole record."""
    http = F.coalesce(F.col("http"), F.lit(""))
    cut = F.instr(http, CRLF * 2)
    pages = with_columns_once(
        responses.select("record_id", "target_uri", "date", "http"),
        http_headers=F.when(cut > 0, F.substr(http, F.lit(1), cut - 1)).otherwise(http),
        body=F.when(cut > 0, F.substr(http, cut + 4)).otherwise(""),
    ).drop("http")
    field = lambda name: F.btrim(F.regexp_extract("http_headers", rf"(?im)^{name}:([^\r\n]*)", 1))
    pages = pages.withColumns({
        "text": visible_text(F.col("body")),
        "title": visible_text(F.regexp_extract("body", r"(?is)<title\b[^>]*>(.*?)</title", 1)),
        "links": addresses(F.regexp_extract_all("body", F.lit(f"(?i)<a{ATTRIBUTES}"), F.lit(1))),
        "language": language(F.regexp_extract("body", f"(?i)<html{ATTRIBUTES}", 1)),
    })
    details = F.concat(
        header("http-status", F.regexp_extract("http_headers", r"^HTTP/\S+ (\d+)", 1)),
        header("http-content-type", field("Content-Type")),
        header("title", F.col("title")),
        header("language", F.col("language")),
        F.array_join(F.transform("links", lambda link: F.concat(F.lit("outlink: "), link, F.lit(CRLF))), ""),
    )
    kinds = F.array(
        F.struct(F.lit("metadata").alias("record_type"), F.lit("application/warc-fields").alias("content_type"),
                 derived_id(F.col("record_id"), "metadata").alias("id"), details.alias("block")),
        F.struct(F.lit("conversion").alias("record_type"), F.lit("text/plain; charset=utf-8").alias("content_type"),
                 derived_id(F.col("record_id"), "conversion").alias("id"), F.col("text").alias("block")),
    )
    rows = with_columns_once(pages, payload_digest=digest(F.col("body"))).select("*", F.inline(kinds)).select(
        "record_type", F.col("id").alias("record_id"), F.col("record_id").alias("refers_to"), "target_uri", "date",
        "http_headers", "payload_digest", "content_type", "block",
    )
    rows = rows.withColumns({"block_digest": digest(F.col("block")), "content_length": F.octet_length("block").cast("bigint")})
    headers = {
        "WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Source-Payload-Digest": "payload_digest",
        "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length",
    }
    source = F.regexp_replace("http_headers", r"\r\n", " | ")
    fields = [header(name, F.col(column)) for name, column in headers.items()] + [header("WARC-Source-HTTP-Headers", source)]
    return rows.withColumn("warc", F.concat(F.lit(f"WARC/1.1{CRLF}"), *fields, F.lit(CRLF), "block", F.lit(CRLF * 2)))
