"""Searches of irregular JSON documents at any depth.

Bill documents are XML converted to JSON, so the same field can be a string, an object with
``#text`` or a list of either, and the header can sit one level deeper than usual. Finding a key
"at any depth" is a recursive walk whose depth is not known in advance, which a fixed Spark plan
cannot express. These walkers therefore run per document inside Arrow-batched UDFs: each document
is parsed once and every field that the bill tables need is returned in one struct, so that all
joins, grouping and text rules downstream stay in Spark.

Search rules, shared by every walker:

* every object is visited once, including objects inside lists; lists are transparent;
* objects are visited breadth first, so shallower matches come first;
* a key's value that is a list contributes each element once; a null element adds nothing where
  an object is expected.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.functions.slices import in_slices, small_batches
from civicspark.functions.xmljson import json_text


def elements(value: object) -> list:
    """A value as a list of elements: a list gives its (flattened) elements, anything else itself."""
    if not isinstance(value, list):
        return [value]
    out: list = []
    stack = [iter(value)]
    while stack:
        for item in stack[-1]:
            if isinstance(item, list):
                stack.append(iter(item))
                break
            out.append(item)
        else:
            stack.pop()
    return out


def iter_objects(doc: object) -> Iterator[tuple[dict, int]]:
    """Yield ``(object, depth)`` for every object in the document, each once, breadth first.

    depth counts the objects enclosing the object; the root object has depth 0 and lists do not
    count.
    """
    queue: deque[tuple[object, int]] = deque()
    for item in elements(doc):
        if isinstance(item, dict):
            queue.append((item, 0))
    while queue:
        obj, depth = queue.popleft()
        yield obj, depth
        for child in obj.values():
            if isinstance(child, dict):
                queue.append((child, depth + 1))
            elif isinstance(child, list):
                for item in elements(child):
                    if isinstance(item, dict):
                        queue.append((item, depth + 1))


def pg_json_text(value: object) -> str:
    """JSON text as a relational JSON store prints it: object keys ordered by byte length then
    bytes, ``", "`` and ``": "`` separators, non-ASCII kept."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda k: (len(k.encode("utf-8")), k.encode("utf-8")))
        inner = ", ".join(json_text(k) + ": " + pg_json_text(value[k]) for k in keys)
        return "{" + inner + "}"
    if isinstance(value, list):
        return "[" + ", ".join(pg_json_text(v) for v in value) + "]"
    return json_text(value)


def element_text(value: object) -> str | None:
    """Text of an element: a string itself, an object its ``#text``; null, empty or attribute-only
    elements have none."""
    if isinstance(value, dict):
        value = value.get("#text")
    if value is None or isinstance(value, (dict, list)):
        return None
    text = value if isinstance(value, str) else json.dumps(value)
    return text if text != "" else None


def _texts(value: object) -> list[str | None]:
    """Texts of a value's elements, None for one without text. Nulls beside other elements add nothing."""
    found = elements(value)
    return [element_text(v) for v in ([v for v in found if v is not None] or found[:1])]


def _attr(value: object, name: str) -> str | None:
    if not isinstance(value, dict):
        return None
    got = value.get(name)
    if got is None:
        return None
    return got if isinstance(got, str) else json_text(got)


# ---------------------------------------------------------------------------------------------
# Bill facts: one struct per document with everything the bill tables read.
# ---------------------------------------------------------------------------------------------

PERSON = T.StructType(
    [
        T.StructField("role", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)
MENTION = T.StructType(
    [T.StructField("committee_id", T.StringType()), T.StructField("name_json", T.StringType())]
)
BILL_FACTS = T.StructType(
    [
        T.StructField("parsed", T.BooleanType()),
        T.StructField("congress", T.ArrayType(T.StringType())),
        T.StructField("legis_num", T.ArrayType(T.StringType())),
        T.StructField("legis_type", T.ArrayType(T.StringType())),
        T.StructField("action_dates", T.ArrayType(T.StringType())),
        T.StructField("attest_dates", T.ArrayType(T.StringType())),
        T.StructField("persons", T.ArrayType(PERSON)),
        T.StructField("committee_ids", T.ArrayType(T.StringType())),
        T.StructField("mentions", T.ArrayType(MENTION)),
        T.StructField("title", T.StringType()),
        T.StructField("stage", T.StringType()),
    ]
)
_BILL_FACTS_ARROW = pa.struct(
    [
        ("parsed", pa.bool_()),
        ("congress", pa.list_(pa.string())),
        ("legis_num", pa.list_(pa.string())),
        ("legis_type", pa.list_(pa.string())),
        ("action_dates", pa.list_(pa.string())),
        ("attest_dates", pa.list_(pa.string())),
        ("persons", pa.list_(pa.struct([("role", pa.string()), ("id", pa.string()), ("name", pa.string())]))),
        ("committee_ids", pa.list_(pa.string())),
        ("mentions", pa.list_(pa.struct([("committee_id", pa.string()), ("name_json", pa.string())]))),
        ("title", pa.string()),
        ("stage", pa.string()),
    ]
)

_EMPTY_FACTS = {
    "parsed": False,
    "congress": [],
    "legis_num": [],
    "legis_type": [],
    "action_dates": [],
    "attest_dates": [],
    "persons": [],
    "committee_ids": [],
    "mentions": [],
    "title": None,
    "stage": None,
}


def bill_facts(doc: object) -> dict:
    """Extract the header fields, dates, endorsers and committee mentions of one bill document.

    * congress / legis_num: text of every found element, null when it has none;
    * legis_type: JSON text of every found non-null element, quotes kept;
    * action_dates: ``@date`` on the children of the first element of every found ``action``;
    * attest_dates: ``@date`` on the children of every ``attestation-group`` element;
    * persons: ``@name-id`` and text of ``sponsor``/``cosponsor`` under each action's ``action-desc``; either may be null;
    * committee_ids: ``@committee-id`` on any child of any child of every action;
    * mentions: each ``committee-name`` object that is a child of a child of an action, with its
      id and its ``#text`` as JSON string text;
    * title: text of the first ``official-title`` found;
    * stage: ``@bill-stage`` of the root element.
    """
    congress: list = []
    legis_num: list = []
    legis_type: list = []
    action_values: list = []
    attest_groups: list = []
    title = None
    for obj, _depth in iter_objects(doc):
        for key, value in obj.items():
            if key == "congress":
                congress.extend(_texts(value))
            elif key == "legis-num":
                legis_num.extend(_texts(value))
            elif key == "legis-type":
                legis_type.extend(pg_json_text(v) for v in elements(value) if v is not None)
            elif key == "action":
                action_values.append(value)
            elif key == "attestation-group":
                attest_groups.extend(elements(value))
            elif key == "official-title" and title is None:
                for v in elements(value):
                    title = element_text(v)
                    if title is not None:
                        break

    roots = [root for part in elements(doc) if isinstance(part, dict) for value in part.values() for root in elements(value)]
    action_dates: list = []
    for value in action_values:
        found = elements(value)
        first = found[0] if found else None
        if isinstance(first, dict):
            for child in first.values():
                for e in elements(child):
                    d = _attr(e, "@date")
                    if d is not None:
                        action_dates.append(d)
    attest_dates: list = []
    for group in attest_groups:
        if isinstance(group, dict):
            for child in group.values():
                for e in elements(child):
                    d = _attr(e, "@date")
                    if d is not None:
                        attest_dates.append(d)

    persons: list = []
    committee_ids: list = []
    mentions: list = []
    for value in action_values:
        for action in elements(value):
            if not isinstance(action, dict):
                continue
            for desc in elements(action.get("action-desc")):
                if not isinstance(desc, dict):
                    continue
                for role in ("sponsor", "cosponsor"):
                    if role not in desc:
                        continue
                    for person in elements(desc[role]):
                        pid, name = _attr(person, "@name-id"), element_text(person)
                        if pid is not None or name is not None:
                            persons.append({"role": role, "id": pid and pid.replace('"', ""), "name": name})
            for child in action.values():
                for e1 in elements(child):
                    if not isinstance(e1, dict):
                        continue
                    for grandchild in e1.values():
                        for e2 in elements(grandchild):
                            cid = _attr(e2, "@committee-id")
                            if cid is not None:
                                committee_ids.append(cid.replace('"', ""))
                    if "committee-name" in e1:
                        for m in elements(e1["committee-name"]):
                            if isinstance(m, dict):
                                text = m.get("#text")
                                mentions.append(
                                    {
                                        "committee_id": _attr(m, "@committee-id"),
                                        "name_json": None if text is None else json_text(text),
                                    }
                                )
    return {
        "parsed": True,
        "congress": congress,
        "legis_num": legis_num,
        "legis_type": legis_type,
        "action_dates": action_dates,
        "attest_dates": attest_dates,
        "persons": persons,
        "committee_ids": committee_ids,
        "mentions": mentions,
        "title": title,
        "stage": next((stage for root in roots if (stage := _attr(root, "@bill-stage")) is not None), None),
    }


# Escapes that may leave half a character, which no UTF-8 column can hold.
LONE_SURROGATE = re.compile(r"\\u[dD][89a-fA-F]")


def _loads(text: str | None) -> object:
    if text is None:
        return None
    try:
        doc = json.loads(text)
        if LONE_SURROGATE.search(text):
            doc = json.loads(json_text(doc).encode("utf-8", "replace"))
        return doc
    except (ValueError, RecursionError):
        return None


@F.arrow_udf(BILL_FACTS)
@in_slices
def _bill_facts_udf(docs: pa.Array) -> pa.Array:
    out = []
    for text in docs.to_pylist():
        doc = _loads(text)
        out.append(bill_facts(doc) if isinstance(doc, (dict, list)) else _EMPTY_FACTS)
    return pa.array(out, type=_BILL_FACTS_ARROW)


def bill_facts_col(col: Column | str) -> Column:
    """Column of :data:`BILL_FACTS` for a column of JSON bill documents."""
    small_batches()
    return _bill_facts_udf(F.col(col) if isinstance(col, str) else col)


# ---------------------------------------------------------------------------------------------
# Generic deep search and shape profile.
# ---------------------------------------------------------------------------------------------

KEY_MATCH = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)
_KEY_MATCH_ARROW = pa.list_(pa.struct([("key", pa.string()), ("depth", pa.int32()), ("value", pa.string())]))


def find_keys(doc: object, keys: frozenset[str]) -> list[dict]:
    """Every ``(key, depth, value as JSON text)`` for objects at any depth holding a wanted key."""
    out = []
    for obj, depth in iter_objects(doc):
        for key, value in obj.items():
            if key in keys:
                out.append({"key": key, "depth": depth, "value": json_text(value)})
    return out


def find_keys_col(col: Column | str, keys: list[str]) -> Column:
    """Column of ``array<struct<key, depth, value>>``: the deep matches of ``keys``."""
    wanted = frozenset(keys)

    @F.arrow_udf(T.ArrayType(KEY_MATCH))
    @in_slices
    def _find(docs: pa.Array) -> pa.Array:
        return pa.array(
            [find_keys(_loads(t), wanted) if t is not None else [] for t in docs.to_pylist()],
            type=_KEY_MATCH_ARROW,
        )

    small_batches()
    return _find(F.col(col) if isinstance(col, str) else col)


PATH_STATS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("occurrences", T.LongType()),
        T.StructField("objects", T.LongType()),
        T.StructField("lists", T.LongType()),
        T.StructField("strings", T.LongType()),
        T.StructField("nulls", T.LongType()),
    ]
)
_PATH_STATS_ARROW = pa.list_(
    pa.struct(
        [
            ("path", pa.string()),
            ("occurrences", pa.int64()),
            ("objects", pa.int64()),
            ("lists", pa.int64()),
            ("strings", pa.int64()),
            ("nulls", pa.int64()),
        ]
    )
)


def path_profile(doc: object) -> list[dict]:
    """Per key path of one document: occurrences and their kinds, lists transparent.

    Paths join object keys with ``/``. A list counts once under ``lists`` and is not itself an
    occurrence; its elements are occurrences of the same path.
    """
    stats: dict[str, list[int]] = {}
    stack: list[tuple[object, str]] = [(doc, "")]
    while stack:
        value, path = stack.pop()
        if isinstance(value, dict):
            for key, child in value.items():
                child_path = key if path == "" else path + "/" + key
                entry = stats.setdefault(child_path, [0, 0, 0, 0, 0])
                pending = [child]
                while pending:
                    v = pending.pop()
                    if isinstance(v, list):
                        entry[2] += 1
                        pending.extend(v)
                        continue
                    entry[0] += 1
                    if isinstance(v, dict):
                        entry[1] += 1
                        stack.append((v, child_path))
                    elif isinstance(v, str):
                        entry[3] += 1
                    elif v is None:
                        entry[4] += 1
        elif isinstance(value, list):
            stack.extend((v, path) for v in value)
    return [
        {"path": p, "occurrences": s[0], "objects": s[1], "lists": s[2], "strings": s[3], "nulls": s[4]}
        for p, s in stats.items()
    ]


@F.arrow_udf(T.ArrayType(PATH_STATS))
@in_slices
def _path_profile_udf(docs: pa.Array) -> pa.Array:
    return pa.array(
        [path_profile(_loads(t)) if t is not None else [] for t in docs.to_pylist()],
        type=_PATH_STATS_ARROW,
    )


def path_profile_col(col: Column | str) -> Column:
    """Column of ``array<struct<path, occurrences, objects, lists, strings, nulls>>`` per document."""
    small_batches()
    return _path_profile_udf(F.col(col) if isinstance(col, str) else col)
