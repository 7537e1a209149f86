"""Bill operators: from raw bill versions to the document, history, endorsement and committee tables.

Every raw row is searched once by :func:`with_bill_facts`; the rest is Spark built-ins. Per-version
rules (id, type, dates, rejects, repeated endorsers) are evaluated inside the row with
higher-order functions, so they need no shuffle. Only the per-bill date (``doc_id``) and the
committee name vote (``committee_id``) aggregate across rows, and both use partial aggregation,
so a bill or committee that holds a large share of all rows is combined map-side before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.functions.docwalk import bill_facts_col

# Spelled-out congress titles replaced in bill ids, as (title, replacement), applied in order.
SPELLED_OUT_CONGRESS = [
    ("One Hundred Sixteenth Congress of the United States of America", "116th "),
]

# Accepted date spellings of ``@date`` attributes: (shape regex, datetime pattern).
DATE_FORMATS = [
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
]

# Reject reasons of bill versions, in the order they are tested.
MISSING_ID = "missing_id"
CONFLICT = "conflict"
BAD_DATE = "bad_date"


def canonical_doc_id(congress: Column, number: Column, spelled_out=SPELLED_OUT_CONGRESS) -> Column:
    """Bill id: congress text then number text, no separator; every ``"`` and every ``CONGRESS``
    deleted, then spelled-out titles replaced. Null if either part is null."""
    s = F.concat(congress, number)
    s = F.replace(s, F.lit('"'), F.lit(""))
    s = F.replace(s, F.lit("CONGRESS"), F.lit(""))
    for title, short in spelled_out:
        s = F.replace(s, F.lit(title), F.lit(short))
    return s


def parse_bill_date(s: Column, formats=DATE_FORMATS) -> Column:
    """A date string in one of the accepted spellings as a date; null when invalid."""
    out = None
    for shape, pattern in formats:
        parsed = F.try_to_date(s, pattern)
        out = F.when(s.rlike(shape), parsed) if out is None else out.when(s.rlike(shape), parsed)
    return out


def clean_committee_name(name_json: Column) -> Column:
    """Committee name from its JSON string text: quotes deleted, an escaped newline followed by
    twenty spaces made one space, then every ``Committee on `` and every ``Committees on ``
    deleted. No trimming; case kept."""
    s = F.replace(name_json, F.lit('"'), F.lit(""))
    s = F.replace(s, F.lit("\\n" + " " * 20), F.lit(" "))
    s = F.replace(s, F.lit("Committee on "), F.lit(""))
    s = F.replace(s, F.lit("Committees on "), F.lit(""))
    return s


def person_id_type(pid: Column) -> Column:
    """``senate_id`` for ids starting with ``S`` and a digit 1-9, ``bio_id`` for ids whose second
    character is ``0``, otherwise null (the id is dropped)."""
    return F.when(pid.rlike("^S[1-9]"), F.lit("senate_id")).when(
        F.substring(pid, 2, 1) == F.lit("0"), F.lit("bio_id")
    )


def with_bill_facts(raw: DataFrame) -> DataFrame:
    """``raw`` plus column ``f``: the fields of each document found by one deep search."""
    return raw.withColumn("f", bill_facts_col("raw_data"))


def classify_versions(facts: DataFrame, keep_facts: bool = False) -> DataFrame:
    """Per raw row: doc_id, doc_type, action_date and the first reject reason (null if accepted).

    * ``missing_id``: congress or legis-num not found, or found without text;
    * ``conflict``: more than one distinct doc_id or non-null doc_type;
    * ``bad_date``: an action or attestation ``@date`` that is not a valid accepted date.

    action_date pairs first-action dates with attestation dates by position, prefers the action
    date of each pair and takes the earliest.
    """
    f = F.col("f")
    congress, number = f["congress"], f["legis_num"]
    missing = (
        ~f["parsed"]
        | (F.size(congress) == 0)
        | (F.size(number) == 0)
        | F.exists(congress, lambda x: x.isNull())
        | F.exists(number, lambda x: x.isNull())
    )
    ids = F.array_distinct(
        F.flatten(
            F.transform(
                F.array_distinct(congress),
                lambda c: F.transform(F.array_distinct(number), lambda n: canonical_doc_id(c, n)),
            )
        )
    )
    types = F.array_distinct(F.filter(f["legis_type"], lambda t: t.isNotNull()))
    conflict = (F.size(ids) > 1) | (F.size(types) > 1)
    bad_date = F.exists(
        F.concat(f["action_dates"], f["attest_dates"]), lambda d: parse_bill_date(d).isNull()
    )
    first_dates = F.zip_with(
        F.transform(f["action_dates"], lambda d: parse_bill_date(d)),
        F.transform(f["attest_dates"], lambda d: parse_bill_date(d)),
        lambda a, t: F.coalesce(a, t),
    )
    return facts.select(
        "raw_id",
        "raw_data",
        F.when(missing, F.lit(MISSING_ID))
        .when(conflict, F.lit(CONFLICT))
        .when(bad_date, F.lit(BAD_DATE))
        .alias("reason"),
        F.get(ids, 0).alias("doc_id"),
        F.get(types, 0).alias("doc_type"),
        F.array_min(first_dates).cast("timestamp_ntz").alias("action_date"),
        *(["f"] if keep_facts else []),
    )


def document_history(versions: DataFrame) -> DataFrame:
    """The document_history table: accepted versions with their payload."""
    return versions.where(F.col("reason").isNull()).select(
        "raw_id", "doc_id", "doc_type", F.col("raw_data").alias("data"), "action_date"
    )


def bill_rejects(versions: DataFrame) -> DataFrame:
    """Versions that cannot enter the document tables, with the first rule they break."""
    return versions.where(F.col("reason").isNotNull()).select("raw_id", "reason")


def documents(history: DataFrame) -> DataFrame:
    """The document table: one row per bill with its earliest action date.

    ``committees``, ``chamber_of_origin`` and ``doc_type`` stay null. The min is partially
    aggregated, so a bill with very many versions is combined before the shuffle.
    """
    return history.groupBy("doc_id").agg(
        F.lit(None).cast("string").alias("committees"),
        F.lit(None).cast("string").alias("chamber_of_origin"),
        F.lit(None).cast("string").alias("doc_type"),
        F.min("action_date").alias("action_date"),
    )


def tagged_endorsers(f: Column) -> Column:
    """Distinct ``struct<id_type, id, sponsor>`` endorsers of one version's facts ``f``.

    Person ids are classified by shape (unshaped ids are dropped), committee ids are taken as
    they are; repeats within the version collapse here, inside the row.
    """
    persons = F.transform(
        f["persons"],
        lambda p: F.struct(
            person_id_type(p["id"]).alias("id_type"), p["id"].alias("id"), p["role"].alias("sponsor")
        ),
    )
    committee_ids = F.transform(
        f["committee_ids"],
        lambda c: F.struct(
            F.lit("committee_id").alias("id_type"), c.alias("id"), F.lit("sponsor").alias("sponsor")
        ),
    )
    return F.array_distinct(
        F.filter(F.concat(persons, committee_ids), lambda e: e["id_type"].isNotNull() & e["id"].isNotNull())
    )


def endorsements(facts: DataFrame) -> DataFrame:
    """The endorsement table: distinct (id_type, id, sponsor, raw_id) over all raw rows.

    Repeats are removed inside each row before the explode, so no shuffle is needed.
    """
    return facts.select("raw_id", F.explode(tagged_endorsers(F.col("f"))).alias("e")).select(
        F.col("e.id_type").alias("id_type"),
        F.col("e.id").alias("id"),
        F.col("e.sponsor").alias("sponsor"),
        "raw_id",
    )


def endorser_versions(facts: DataFrame) -> DataFrame:
    """Endorsement rows carrying their version's doc_id, doc_type, action_date and acceptance.

    The same as joining the endorsement table to document_history on raw_id, but both sides
    come from the same raw row, so the pairing happens inside the row with no join or shuffle.
    """
    versions = classify_versions(facts, keep_facts=True)
    return versions.select(
        "raw_id",
        "doc_id",
        "doc_type",
        "action_date",
        F.col("reason").isNull().alias("accepted"),
        F.explode(tagged_endorsers(F.col("f"))).alias("e"),
    ).select(
        F.col("e.id_type").alias("id_type"),
        F.col("e.id").alias("id"),
        F.col("e.sponsor").alias("sponsor"),
        "raw_id",
        "doc_id",
        "doc_type",
        "action_date",
        "accepted",
    )


def version_people(facts: DataFrame, id_types: tuple[str, ...] = ("bio_id", "senate_id")) -> DataFrame:
    """Accepted versions with their person endorsers as arrays, built inside each row.

    Columns: raw_id, doc_id, action_date, ``ids`` (distinct person ids, sorted by code point),
    ``sponsors`` and ``cosponsors`` (distinct ids per role).
    """
    versions = classify_versions(facts, keep_facts=True).where(F.col("reason").isNull())
    people = F.filter(tagged_endorsers(F.col("f")), lambda e: e["id_type"].isin(*id_types))

    def ids_of(arr: Column) -> Column:
        return F.array_sort(F.array_distinct(F.transform(arr, lambda e: e["id"])))

    return versions.select(
        "raw_id",
        "doc_id",
        "action_date",
        ids_of(people).alias("ids"),
        ids_of(F.filter(people, lambda e: e["sponsor"] == "sponsor")).alias("sponsors"),
        ids_of(F.filter(people, lambda e: e["sponsor"] == "cosponsor")).alias("cosponsors"),
    )


def pairs_within(ids: Column) -> Column:
    """All ``struct<id_a, id_b>`` with id_a before id_b in the sorted array ``ids``."""
    return F.flatten(
        F.transform(
            ids,
            lambda a, i: F.transform(
                F.slice(ids, i + 2, F.greatest(F.size(ids), F.lit(1))),
                lambda b: F.struct(a.alias("id_a"), b.alias("id_b")),
            ),
        )
    )


def person_mentions(facts: DataFrame) -> DataFrame:
    """Every sponsor/cosponsor element of every version: raw_id, role, id, written name, shape."""
    return facts.select("raw_id", F.explode("f.persons").alias("p")).select(
        "raw_id",
        F.col("p.role").alias("role"),
        F.col("p.id").alias("id"),
        F.col("p.name").alias("name"),
        person_id_type(F.col("p.id")).alias("id_type"),
    )


def committee_mentions(facts: DataFrame) -> DataFrame:
    """Every committee-name mention with its id and cleaned name; repeats within a version count."""
    return facts.select("raw_id", F.explode("f.mentions").alias("m")).select(
        F.col("m.committee_id").alias("committee_id"),
        clean_committee_name(F.col("m.name_json")).alias("committee"),
        "raw_id",
    )


def committee_name_variants(mentions: DataFrame) -> DataFrame:
    """Mentions per exact (committee_id, committee); nulls form their own groups."""
    return mentions.groupBy("committee_id", "committee").agg(F.count(F.lit(1)).alias("footprint"))


def committee_name_ties(variants: DataFrame) -> DataFrame:
    """Every spelling reaching the largest footprint of its committee id, ties included."""
    keyed = variants.where(F.col("committee_id").isNotNull())
    top = keyed.groupBy("committee_id").agg(F.max("footprint").alias("top"))
    return keyed.join(top, "committee_id").where(F.col("footprint") == F.col("top")).drop("top")


def committees(mentions: DataFrame) -> DataFrame:
    """The committee table: the most mentioned name per id, ties to the smallest name.

    Counting is partially aggregated per (id, name); the vote per id then reads only the
    distinct spellings, never the mentions themselves.
    """
    counts = committee_name_variants(
        mentions.where(F.col("committee_id").isNotNull() & F.col("committee").isNotNull())
    )
    return counts.groupBy("committee_id").agg(
        F.lit(None).cast("int").alias("parent_committee_id"),
        F.min_by("committee", F.struct((-F.col("footprint")).alias("neg"), F.col("committee"))).alias("name"),
        F.lit(None).cast("string").alias("type"),
    )
