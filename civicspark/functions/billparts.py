"""Parts of bill documents in the order in which they are written: actions and passages of text.

Both can sit at any depth. Like the searches in :mod:`civicspark.functions.docwalk` these run per document
inside Arrow-batched UDFs, and everything that relates documents to each other stays in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.functions.docwalk import _attr, _loads, element_text, elements
from civicspark.functions.slices import in_slices, small_batches


def entries(doc: object) -> Iterator[tuple[str, object]]:
    """Every key with each element of its value, parents before what they hold, in written order."""
    stack: list[Iterator[tuple[str, object]]] = [_own_entries(doc)]
    while stack:
        for key, value in stack[-1]:
            yield key, value
            if isinstance(value, dict):
                stack.append(_own_entries(value))
                break
        else:
            stack.pop()


def _own_entries(value: object) -> Iterator[tuple[str, object]]:
    return ((key, item) for part in elements(value) if isinstance(part, dict) for key, child in part.items() for item in elements(child))


def actions(doc: object) -> list[dict]:
    """The actions of a document: dates of their children, their direct text and the committees they name."""
    found = []
    for key, action in entries(doc):
        if key != "action" or not isinstance(action, dict):
            continue
        children = [child for value in action.values() for child in elements(value)]
        grandchildren = [e for child in children if isinstance(child, dict) for value in child.values() for e in elements(value)]
        texts = (element_text(desc) for desc in elements(action.get("action-desc")))
        committees = {_attr(e, "@committee-id") for e in grandchildren} - {None}
        found.append(
            {
                "dates": [date for child in children if (date := _attr(child, "@date")) is not None],
                "text": next((text for text in texts if text is not None), None),
                "committees": sorted({committee.replace('"', "") for committee in committees}),
            }
        )
    return found


def texts_under(doc: object, keys: frozenset[str]) -> list[str]:
    """Every text under one of ``keys``, with white space runs as single blanks and empty texts left out."""
    found = (" ".join(text.split()) for key, value in entries(doc) if key in keys and (text := element_text(value)) is not None)
    return [text for text in found if text]


ACTIONS = T.ArrayType(
    T.StructType([T.StructField("dates", T.ArrayType(T.StringType())), T.StructField("text", T.StringType()), T.StructField("committees", T.ArrayType(T.StringType()))])
)
_ACTIONS_ARROW = pa.list_(pa.struct([("dates", pa.list_(pa.string())), ("text", pa.string()), ("committees", pa.list_(pa.string()))]))


@F.arrow_udf(ACTIONS)
@in_slices
def _actions_udf(docs: pa.Array) -> pa.Array:
    return pa.array([actions(_loads(text)) for text in docs.to_pylist()], _ACTIONS_ARROW)


def actions_col(col: str) -> Column:
    """Column of the actions of JSON bill documents, in written order."""
    small_batches()
    return _actions_udf(F.col(col))


def texts_col(col: str, keys: list[str]) -> Column:
    """Column of all texts under ``keys`` in JSON documents, in written order."""
    wanted = frozenset(keys)

    @F.arrow_udf("array<string>")
    @in_slices
    def found(docs: pa.Array) -> pa.Array:
        return pa.array([texts_under(_loads(text), wanted) for text in docs.to_pylist()], pa.list_(pa.string()))

    small_batches()
    return found(F.col(col))
