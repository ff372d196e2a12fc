"""Downloaded article records: one ``<PubmedArticle>`` XML element per row.

``from_xml`` with an explicit schema reads the structured fields in one parse and
flags records that are not well-formed (``_corrupt_record``); ``xpath`` reads the
mixed-content title and abstract (inline ``<i>`` markup, escaped entities), and
runs only on well-formed rows because it throws on broken XML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from factloom.functions.text import date_from_parts, epoch_millis
from factloom.sources.tables import spread

RECORD_SCHEMA = (
    "MedlineCitation struct<"
    "PMID string, "
    "DateCreated array<struct<Year string, Month string, Day string>>, "
    "Article struct<"
    "Journal struct<Title string, JournalIssue struct<Volume string, Issue string>>, "
    "AuthorList struct<Author array<struct<LastName string, ForeName string>>>>>, "
    "_corrupt_record string"
)
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreSurroundingSpaces": "false"}

ARTICLE = "/PubmedArticle/MedlineCitation/Article"
# Private-use mark placed after every abstract section so sections can be told
# apart after the XML parser has dropped the tags.
SECTION_MARK = "\ue000"


def read_article_files(spark: SparkSession, path: str, name: str = r"([^/]+)$") -> DataFrame:
    """One row per ``<PubmedArticle>`` element of downloaded fetch files.

    ``record_id`` is the record's place in its file, from 0, so with ``source_file`` it names
    the same record in every load. Files are read as text split where a record starts, so a
    file of any size is cut into records by the scan itself, and one that was cut off ends
    where the next starts. Text outside records is dropped. ``fetched_at`` is the file's
    modification time, so rereading gives the same rows. ``name`` is the pattern whose first
    group is a file's name within its path, for folders that are named for what they hold.
    """
    start, end = "<PubmedArticle>", "</PubmedArticle>"
    raw = spark.read.option("lineSep", start).text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"),
        F.regexp_extract("_metadata.file_path", name, 1).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"))
    # Large files are read in blocks: a record's place is that in its block, after all blocks before.
    blocks = raw.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # What stands before the first record counts as place -1.
    place = F.col("_before") + F.col("_row") - F.col("_first") - 1
    length = F.instr("value", end)
    body = F.when(length > 0, F.substring(F.col("value"), F.lit(1), length + len(end) - 1)).otherwise(F.col("value"))
    return (raw.join(blocks, ["_file", "_block"]).where(place >= 0)
            .select(place.alias("record_id"), "source_file", "fetched_at", F.concat(F.lit(start), body).alias("xml")))


# Private-use marks placed around the title, the abstract block and each abstract
# section, so one XPath pass over both elements can be cut back into the fields.
TITLE_START, TITLE_END = "\ue001", "\ue002"
BLOCK_START, BLOCK_END = "\ue003", "\ue004"
SECTION_START = "\ue005"


def _mark(xml: Column, tag: str, start: str, end: str) -> Column:
    """Put ``start`` after the opening tag and ``end`` before the closing tag of every ``tag``."""
    attrs = r"""(?:\s+[\w:.-]+\s*=\s*(?:"[^"]*"|'[^']*'))*\s*"""  # values may hold ">"
    xml = F.regexp_replace(xml, rf"<{tag}({attrs})/>", rf"<{tag}$1></{tag}>")
    xml = F.regexp_replace(xml, rf"(<{tag}{attrs}>)", "$1" + start)
    return F.regexp_replace(xml, rf"(</{tag}\s*>)", end + "$1")


def marked_text(xml: Column) -> Column:
    """All text of the article's title and abstract in document order, with field marks.

    One XPath evaluation (one DOM parse) serves the title, the abstract and the
    whole abstract block; inline markup keeps its text and entities are unescaped.
    """
    marked = _mark(xml, "ArticleTitle", TITLE_START, TITLE_END)
    marked = _mark(marked, "AbstractText", SECTION_START, SECTION_MARK)
    marked = _mark(marked, "Abstract", BLOCK_START, BLOCK_END)
    nodes = F.xpath(marked, F.lit(f"{ARTICLE}/ArticleTitle//text() | {ARTICLE}/Abstract//text()"))
    return F.array_join(nodes, "")


def _between(text: Column, start: str, end: str) -> Column:
    return F.regexp_extract(text, f"{start}([^{end}]*){end}", 1)


def title_of(text: Column) -> Column:
    """The first title's text ('' when there is none)."""
    return _between(text, TITLE_START, TITLE_END)


def abstract_of(text: Column) -> Column:
    """Texts of the abstract sections joined by one space."""
    block = _between(text, BLOCK_START, BLOCK_END)
    return F.array_join(F.regexp_extract_all(block, F.lit(f"{SECTION_START}([^{SECTION_MARK}]*){SECTION_MARK}"), 1),
                        " ")


def passage_of(text: Column) -> Column:
    """All text of the abstract block, sections separated by one space."""
    block = F.replace(_between(text, BLOCK_START, BLOCK_END), F.lit(SECTION_START), F.lit(""))
    return F.replace(F.regexp_replace(block, SECTION_MARK + "$", ""), F.lit(SECTION_MARK), F.lit(" "))


def author_names(authors: Column) -> Column:
    return F.transform(authors, lambda a: F.concat(F.coalesce(a["LastName"], F.lit("")), F.lit(", "),
                                                   F.coalesce(a["ForeName"], F.lit(""))))


def valid_timestamp(dates: Column) -> Column:
    """Latest DateCreated as epoch milliseconds at UTC midnight; 0 if none or any is invalid."""
    days = F.transform(dates, lambda d: date_from_parts(d["Year"], d["Month"], d["Day"]))
    any_bad = F.exists(days, lambda d: d.isNull())
    latest = epoch_millis(F.array_max(days))
    return (F.when(dates.isNull() | (F.size(dates) == 0) | any_bad, F.lit(0).cast("bigint"))
            .otherwise(latest))


def parse_records(records: DataFrame) -> DataFrame:
    """All records with ``status`` ('ok', 'malformed' or 'no_id') and the abstracts columns.

    Columns beyond ``status`` are NULL for unreadable records.
    """
    # As a generated row, each record is parsed once; a later filter would otherwise be moved
    # before the parse and repeat it for each condition.
    parsed = spread(records).select(
        "record_id", "source_file", "fetched_at", "xml",
        F.explode(F.array(F.from_xml("xml", RECORD_SCHEMA, XML_OPTIONS))).alias("p"))
    cit = F.col("p.MedlineCitation")
    pmid_text = F.regexp_replace(cit["PMID"], r"^\s+|\s+$", "")
    # The reader stops at the end of the first element; anything but space after it is an error.
    ends = F.split("xml", "</PubmedArticle>")
    one_root = (F.size(ends) < 3) & ((F.size(ends) == 1) | ~F.get(ends, F.lit(1)).rlike(r"\S"))
    well_formed = F.col("p._corrupt_record").isNull() & one_root
    has_id = pmid_text.rlike(r"^[0-9]+$") & pmid_text.try_cast("bigint").isNotNull()
    status = F.when(~well_formed, "malformed").when(~has_id, "no_id").otherwise("ok")
    first_date = F.try_element_at(cit["DateCreated"], F.lit(1))
    ok = F.col("status") == "ok"
    staged = parsed.select(
        "record_id", "source_file", "fetched_at", "p", status.alias("status"),
        pmid_text.alias("pmid_text"),
        # XPath throws on broken XML, so it only ever sees well-formed records.
        F.when(well_formed & has_id, marked_text(F.col("xml"))).alias("text"))

    def guard(c: Column) -> Column:
        return F.when(ok, c)

    return staged.select(
        "record_id", "source_file", "fetched_at", "status",
        guard(F.col("pmid_text").try_cast("bigint")).alias("pmid"),
        guard(F.coalesce(F.col("p.MedlineCitation.Article.Journal.Title"), F.lit(""))).alias("journal_title"),
        guard(F.coalesce(F.col("p.MedlineCitation.Article.Journal.JournalIssue.Volume"), F.lit(""))).alias("journal_vol"),
        guard(F.coalesce(F.col("p.MedlineCitation.Article.Journal.JournalIssue.Issue"), F.lit(""))).alias("journal_issue"),
        guard(title_of(F.col("text"))).alias("title"),
        guard(abstract_of(F.col("text"))).alias("abstract"),
        guard(F.array_join(author_names(F.coalesce(
            F.col("p.MedlineCitation.Article.AuthorList.Author"),
            F.array().cast("array<struct<LastName:string,ForeName:string>>"))), ";")).alias("authors"),
        guard(date_from_parts(first_date["Year"], first_date["Month"], first_date["Day"])).alias("pub_date"),
        guard(valid_timestamp(F.col("p.MedlineCitation.DateCreated"))).alias("timestamp"),
        guard(passage_of(F.col("text"))).alias("passage"),
        guard(F.col("p.MedlineCitation.Article.AuthorList.Author")).alias("author_list"),
    )


ABSTRACT_COLUMNS = ["record_id", "pmid", "journal_title", "journal_vol", "journal_issue", "title",
                    "abstract", "authors", "pub_date"]


def readable_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "ok")


def malformed_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") != "ok").select(
        "record_id", "source_file", F.col("status").alias("reason"))
