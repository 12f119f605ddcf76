"""Postal codes found on stored postal lookup pages.

Two page layouts are read: 'lookup' pages list codes in ``span.zip``;
'directory' pages list them as link texts in their first table. Script
content is raw text to the parser, so decoys inside scripts never count.
Parsing runs in Arrow batches on the executors.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIVE_DIGITS = re.compile(r"[0-9]{5}")


class _CodeReader(HTMLParser):
    def __init__(self, span_class: str = "zip"):
        super().__init__(convert_charrefs=True)
        self.span_class = span_class
        self.spans: list[str] = []
        self.links: list[str] = []
        self._span_depth = 0
        self._table_depth = 0
        self._tables_seen = 0
        self._in_first_table = False
        self._link: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "span":
            classes = set((dict(attrs).get("class") or "").split())
            if self._span_depth:
                self._span_depth += 1
            elif self.span_class in classes:
                self._span_depth = 1
                self.spans.append("")
        elif tag == "table":
            self._tables_seen += 1
            self._table_depth += 1
            if self._tables_seen == 1 and self._table_depth == 1:
                self._in_first_table = True
        elif tag == "a" and self._in_first_table:
            self._link = []

    def handle_endtag(self, tag):
        if tag == "span" and self._span_depth:
            self._span_depth -= 1
        elif tag == "table" and self._table_depth:
            self._table_depth -= 1
            if self._table_depth == 0:
                self._in_first_table = False
        elif tag == "a" and self._link is not None:
            self.links.append("".join(self._link))
            self._link = None

    def handle_data(self, data):
        if self._span_depth:
            self.spans[-1] += data
        if self._link is not None:
            self._link.append(data)


def codes_on_page(source: str | None, html: str | None) -> list[str]:
    """Codes a page shows: trimmed span texts ('lookup') or the first five-digit
    run of each link text in the first table ('directory')."""
    if not html:
        return []
    reader = _CodeReader()
    try:
        reader.feed(html)
        reader.close()
    except Exception:  # keep whatever was read before the markup broke
        pass
    if source == "lookup":
        return [s.strip() for s in reader.spans]
    if source == "directory":
        out = []
        for text in reader.links:
            m = _FIVE_DIGITS.search(text)
            if m:
                out.append(m.group(0))
        return out
    return []


def found_codes(pages: DataFrame) -> DataFrame:
    """(area, source, code) for every code shown on every page, repeats kept."""
    src = pages.select("area", "source", "html")
    schema = T.StructType([T.StructField("area", T.StringType()), T.StructField("source", T.StringType()),
                           T.StructField("codes", T.ArrayType(T.StringType()))])

    def read_batches(batches):
        for batch in batches:
            areas = batch.column("area")
            sources = batch.column("source")
            codes = [codes_on_page(s, h) for s, h in zip(sources.to_pylist(), batch.column("html").to_pylist())]
            yield pa.RecordBatch.from_arrays([areas, sources, pa.array(codes, type=pa.list_(pa.string()))],
                                             names=["area", "source", "codes"])

    return src.mapInArrow(read_batches, schema).select("area", "source", F.explode("codes").alias("code"))
