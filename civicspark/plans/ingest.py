"""Loading new bill files and archives into the raw table, and reading bulk manifests.

A load never fails as a whole: unreadable inputs go to a rejects table with their reason, and
accepted rows get ids that continue above the existing maximum, in a stable order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.xmljson import xml_to_json_col
from civicspark.plans.raw_table import RawTable, open_raw
from civicspark.plans.store import scratch_table
from civicspark.sources.archives import archive_entries_col, archive_xml_members_col
from civicspark.sources.folders import read_folder
from civicspark.sources.tables import read_table

# Landing-zone layout of newly arrived bill files: /landing/bills/{congress}/{type}/{name}.xml.
LANDING_FILE = r"^/landing/bills/[^/]+/[^/]+/[^/]+\.xml$"

# Larger files don't fit one column value.
MAX_FILE_BYTES = 1 << 30

MANIFEST_SCHEMA = "files array<struct<mimeType: string, link: string>>"
ZIP_MIME_TYPE = "application/zip"


def bill_file_candidates(files: DataFrame, pattern: str = LANDING_FILE) -> DataFrame:
    """Files lying directly in a landing folder with a case-sensitive ``.xml`` name."""
    return files.where(F.col("path").rlike(pattern))


def converted_files(files: DataFrame, pattern: str = LANDING_FILE) -> DataFrame:
    """Candidate files with their JSON (``json``) or reject reason (``error``)."""
    return bill_file_candidates(files, pattern).select(
        "path", "modified_at", xml_to_json_col("content").alias("c")
    ).select("path", "modified_at", F.col("c.json").alias("json"), F.col("c.error").alias("error"))


def load_files(raw: RawTable, files: DataFrame, order: tuple[str, ...] = ("raw_file",)) -> DataFrame:
    """Append bill files (``path``, ``modified_at``, ``content``) to the raw table and return the accepted rows."""
    converted = converted_files(files).select(
        F.lit(None).cast("string").alias("source"), F.col("path").alias("raw_file"), "modified_at", F.col("json").alias("raw_data"), F.col("error").alias("reason")
    )
    return raw.load(scratch_table(converted, "converted-files"), list(order))


def ingest_bill_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load newly arrived bill XML files into the raw table as JSON; unreadable files are set aside.

    Returns the stored rows of the accepted files.
    """
    return load_files(open_raw(spark, tables_dir), read_table(spark, tables_dir, "bill_files"))


def bill_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate bill files that cannot be loaded, with the reason (``empty`` or ``malformed``)."""
    converted = converted_files(read_table(spark, tables_dir, "bill_files"))
    return converted.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of every downloaded archive; archives that cannot be opened give a null row."""
    archives = read_table(spark, tables_dir, "bill_archives").select("path", "content")
    entries = archives.select("path", archive_entries_col("content").alias("e"))
    return entries.where(F.col("e").isNull() | (F.size("e") > 0)).select(
        F.col("path").alias("archive"), F.explode_outer("e").alias("x")
    ).select("archive", F.col("x.member").alias("member"), F.col("x.size").alias("size"))


def archived_documents(archives: DataFrame) -> DataFrame:
    """Every XML member of archives (``path``, ``content``), converted or with the reason why not.

    An archive that can't be opened gives one row without a member.
    """
    opened = archives.select("path", archive_xml_members_col("content").alias("m"))
    unreadable = F.array(F.struct(F.lit(None).cast("string").alias("member"), F.lit(None).cast("string").alias("json"), F.lit("unreadable_archive").alias("error")))
    return opened.select(F.col("path").alias("source"), F.explode(F.coalesce("m", unreadable)).alias("x")).select(
        "source", F.col("x.member").alias("raw_file"), F.col("x.json").alias("raw_data"), F.col("x.error").alias("reason")
    )


def load_archives(raw: RawTable, archives: DataFrame) -> DataFrame:
    """Append the XML members of archives to the raw table and return the accepted rows."""
    return raw.load(scratch_table(archived_documents(archives), "archive-members"), ["source", "raw_file"])


def ingest_bill_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack downloaded bill archives in memory and load every XML member into the raw table.

    Archives that cannot be opened are rejected whole, malformed members alone. Ids continue above
    the existing maximum in (archive path, member name) order.
    """
    return load_archives(open_raw(spark, tables_dir), read_table(spark, tables_dir, "bill_archives"))


def load_folder(raw: RawTable, folder: str) -> DataFrame:
    """Load the bill files and ZIP archives below a folder into the raw table.

    Returns ``path`` (below the folder), ``member`` (null for a file) and ``raw_data`` of every document accepted.
    Files too large for memory are set aside like unreadable ones.
    """
    files, zips = read_folder(raw.log.spark, folder, (".xml",)), read_folder(raw.log.spark, folder, (".zip",))
    size = F.col("length") <= MAX_FILE_BYTES
    bills = converted_files(files.where(size)).select(
        F.lit(None).cast("string").alias("source"), F.col("path").alias("raw_file"), F.col("json").alias("raw_data"), F.col("error").alias("reason")
    )
    archives = archived_documents(zips.where(size))
    too_large = files.unionByName(zips).where(~size).select(
        F.lit(None).cast("string").alias("source"), F.col("path").alias("raw_file"), F.lit(None).cast("string").alias("raw_data"), F.lit("too_large").alias("reason")
    )
    found = scratch_table(bills.unionByName(archives).unionByName(too_large), "folder-documents")
    raw.load(found, ["source", "raw_file"])
    accepted = found.where(F.col("reason").isNull())
    return accepted.select(
        F.coalesce("source", "raw_file").alias("path"), F.when(F.col("source").isNotNull(), F.col("raw_file")).alias("member"), "raw_data"
    )


def manifest_zip_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP archive links of the bulk download manifests (exact ``application/zip`` type)."""
    manifests = read_table(spark, tables_dir, "bulk_manifests").select("url", "body")
    files = manifests.select("url", F.explode(F.from_json("body", MANIFEST_SCHEMA)["files"]).alias("f"))
    return files.where((F.col("f.mimeType") == ZIP_MIME_TYPE) & F.col("f.link").isNotNull()).select(
        "url", F.col("f.link").alias("link")
    )
