"""Fixed schemas of the input tables and of the tables the jobs build.

Inputs are always read with these schemas, never inferred, so a malformed file fails loudly at
the scan instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()
BIN = T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_RAW = _struct(("raw_id", L), ("raw_data", S), ("raw_file", S), ("raw_date", TS))

INPUTS: dict[str, T.StructType] = {
    "bill_raw": _RAW,
    "referral_bills": _RAW,
    "bill_files": _struct(("path", S), ("modified_at", TS), ("content", S)),
    "bill_archives": _struct(("path", S), ("modified_at", TS), ("content", BIN)),
    "bulk_manifests": _struct(("url", S), ("fetched_at", TS), ("body", S)),
    "member_pages": _struct(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S)),
    "vote_responses": _struct(
        ("fetch_id", L),
        ("crawl_id", L),
        ("url", S),
        ("method", S),
        ("status", I),
        ("fetched_at", TS),
        ("body", S),
    ),
    "party": _struct(("party_id", L), ("name", S), ("short_name", S)),
    "party_roster": _struct(("party_id", L), ("bio_id", S), ("start_at", TS), ("end_at", TS)),
    "senate_list": _struct(
        ("bio_sen_id", S), ("senate_id", S), ("bio_id", S), ("start_at", TS), ("end_at", TS)
    ),
    "congress": _struct(
        ("congress_id", S), ("meeting_id", I), ("session_id", I), ("start_at", TS), ("end_at", TS)
    ),
    "congress_roster": _struct(
        ("bio_id", S), ("committee_id", S), ("congress_id", S), ("start_at", TS), ("end_at", TS)
    ),
}

# Values of columns that an input may lack: table -> column -> value.
DEFAULTS = {"senate_list": {"senate_id": "0"}}

# Tables the bill and member flows build.
RAW = INPUTS["bill_raw"]
DOCUMENT = _struct(
    ("doc_id", S), ("committees", S), ("chamber_of_origin", S), ("doc_type", S), ("action_date", TS)
)
DOCUMENT_HISTORY = _struct(
    ("raw_id", L), ("doc_id", S), ("doc_type", S), ("data", S), ("action_date", TS)
)
ENDORSEMENT = _struct(("id_type", S), ("id", S), ("sponsor", S), ("raw_id", L))
COMMITTEE = _struct(("committee_id", S), ("parent_committee_id", I), ("name", S), ("type", S))
INDIVIDUAL = _struct(("bio_id", S), ("data", S))
REJECTS = _struct(("source", S), ("key", S), ("reason", S))

# Closed value sets of the schema.
ENUMS = {
    "sponsor": ["sponsor", "cosponsor"],
    "idtype": ["bio_id", "senate_id", "committee_id"],
    "chamber": ["house", "senate"],
}

# Keys of the tables that users supply, and their columns that must not be null or empty.
KEYS = {
    "party": ["party_id"],
    "party_roster": ["party_id", "bio_id", "start_at"],
    "senate_list": ["bio_sen_id"],
    "congress": ["congress_id"],
    "congress_roster": ["bio_id", "committee_id", "congress_id", "start_at"],
}
NOT_NULL = {
    "party": ["name"],
    "party_roster": ["party_id", "bio_id", "start_at"],
    "senate_list": ["senate_id", "start_at"],
    "congress": ["meeting_id", "session_id", "start_at", "end_at"],
    "congress_roster": ["bio_id", "committee_id", "congress_id", "start_at"],
}
NOT_EMPTY = {"party": ["name"]}

# Column length limits (characters) of the schema: (table, column) -> limit.
LENGTH_LIMITS = [
    ("party", "name", 256),
    ("party", "short_name", 256),
    ("party_roster", "bio_id", 256),
    ("senate_list", "bio_sen_id", 512),
    ("senate_list", "senate_id", 256),
    ("senate_list", "bio_id", 256),
    ("congress", "congress_id", 256),
    ("congress_roster", "bio_id", 256),
    ("congress_roster", "committee_id", 256),
    ("congress_roster", "congress_id", 256),
    ("bill_raw", "raw_file", 128),
]
