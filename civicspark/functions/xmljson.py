"""XML documents as JSON, by the convention the bill and vote tables use.

The convention (the same one ``xmltodict``-style converters follow):

* the root element is the single top-level key;
* attribute ``a`` becomes key ``@a``;
* an element with only text becomes its trimmed text, an empty element ``null``;
* text next to attributes or children becomes ``#text`` (direct text pieces joined, then trimmed);
* repeated sibling elements become a list in document order, a single one does not;
* every value stays a string (digits keep their leading zeros);
* comments, processing instructions and the DOCTYPE are dropped, and no DTD is ever opened.

``xml_to_json`` is a pure function on one document. ``xml_to_json_col`` wraps it in an
Arrow-batched UDF so that Spark converts a whole corpus partition by partition; the converter
itself holds no state between documents.
"""

from __future__ import annotations

import codecs
import json
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.functions.slices import in_slices, small_batches


class _Builder:
    """Expat callbacks that build the nested dict/list structure."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict, list[str]]] = []
        self.root: dict | None = None

    def start(self, name: str, attrs: list[str]) -> None:
        node: dict = {}
        # ordered_attributes gives a flat [name, value, name, value, ...] list
        for i in range(0, len(attrs), 2):
            node["@" + attrs[i]] = attrs[i + 1]
        self.stack.append((name, node, []))

    def end(self, name: str) -> None:
        _, node, pieces = self.stack.pop()
        text = "".join(pieces).strip() if pieces else ""
        if node:
            if text:
                node["#text"] = text
            value: object = node
        else:
            value = text if text else None
        if self.stack:
            parent = self.stack[-1][1]
            if name in parent:
                existing = parent[name]
                if isinstance(existing, list):
                    existing.append(value)
                else:
                    parent[name] = [existing, value]
            else:
                parent[name] = value
        else:
            self.root = {name: value}

    def chars(self, data: str) -> None:
        if self.stack:
            self.stack[-1][2].append(data)


def json_text(value: object) -> str:
    """JSON text of a value nested to any depth."""
    try:
        return json.dumps(value, ensure_ascii=False)
    except RecursionError:
        pass
    parts: list[str] = []
    stack: list[tuple[bool, object]] = [(False, value)]
    while stack:
        done, item = stack.pop()
        if done:
            parts.append(item)
        elif isinstance(item, dict):
            heads = [f"{', ' if i else ''}{json.dumps(key, ensure_ascii=False)}: " for i, key in enumerate(item)]
            inner = [piece for head, child in zip(heads, item.values()) for piece in ((True, head), (False, child))]
            stack.extend(reversed([(True, "{"), *inner, (True, "}")]))
        elif isinstance(item, list):
            inner = [piece for i, child in enumerate(item) for piece in ((True, ", " if i else ""), (False, child))]
            stack.extend(reversed([(True, "["), *inner, (True, "]")]))
        else:
            parts.append(json.dumps(item, ensure_ascii=False))
    return "".join(parts)


def parse_xml(text: str | bytes | None) -> tuple[dict | None, str | None]:
    """Parse one XML document into the JSON-ready structure.

    Returns ``(document, None)`` on success or ``(None, reason)`` where reason is ``empty`` or
    ``malformed``.
    """
    if text is None:
        return None, "empty"
    if isinstance(text, str):
        data, encoding = text.removeprefix("\ufeff").encode("utf-8", "replace"), "UTF-8"
    else:
        data, encoding = bytes(text), None
    if not data.removeprefix(codecs.BOM_UTF8).strip():
        return None, "empty"
    builder = _Builder()
    # Bytes are read in the encoding that they declare. Expat itself ends entity expansion attacks.
    parser = expat.ParserCreate(encoding=encoding)
    parser.ordered_attributes = True
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.chars
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    try:
        parser.Parse(data, True)
    except (expat.ExpatError, ValueError):
        return None, "malformed"
    if builder.root is None:
        return None, "malformed"
    return builder.root, None


def xml_to_json(text: str | bytes | None) -> tuple[str | None, str | None]:
    """Convert one XML document to JSON text; returns ``(json, error)``."""
    doc, err = parse_xml(text)
    if err is not None:
        return None, err
    return json_text(doc), None


CONVERTED = T.StructType(
    [T.StructField("json", T.StringType()), T.StructField("error", T.StringType())]
)
_CONVERTED_ARROW = pa.struct([("json", pa.string()), ("error", pa.string())])


@F.arrow_udf(CONVERTED)
@in_slices
def _xml_to_json_udf(docs: pa.Array) -> pa.Array:
    out = []
    for text in docs.to_pylist():
        js, err = xml_to_json(text)
        out.append({"json": js, "error": err})
    return pa.array(out, type=_CONVERTED_ARROW)


def xml_to_json_col(col: Column | str) -> Column:
    """Column of ``struct<json string, error string>`` converting an XML string or binary column."""
    small_batches()
    return _xml_to_json_udf(F.col(col) if isinstance(col, str) else col)
