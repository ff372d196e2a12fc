"""String, date and rendering expressions used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default predicate allow-list of the live feed: 31 verb lemmas.
DEFAULT_ALLOWED_PREDICATES = (
    "activate", "approve", "bind", "block", "cause", "correlate", "decode", "decrease",
    "downregulate", "encode", "express", "increase", "induce", "inhibit", "inject",
    "interact", "link", "mediate", "prevent", "regulate", "release", "respond", "secrete",
    "signal", "stimulate", "suppress", "translate", "transmit", "treat", "trigger",
    "upregulate",
)

# Article links in review messages.
ARTICLE_URL = "http://www.ncbi.nlm.nih.gov/pubmed/"


def strip_space(c: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def merge_phrases(a: Column, b: Column) -> Column:
    """Join two phrases with a space; two equal phrases give one."""
    return F.trim(F.when(a == b, a).otherwise(F.concat_ws(" ", a, b)))


def phrase_key(lemmas: Column) -> Column:
    """Lemmas joined by spaces with brackets restored and '/' read as ' per '."""
    joined = F.array_join(lemmas, " ")
    restored = F.replace(F.replace(joined, F.lit("-lrb-"), F.lit("(")), F.lit("-rrb-"), F.lit(")"))
    return F.trim(F.replace(restored, F.lit("/"), F.lit(" per ")))


def hashtag(c: Column) -> Column:
    """Hashtag of a label: split on ASCII non-word characters, capitalise, join.

    'il-6' gives '#Il6', 'mTOR' gives '#MTOR', '66' stays '66' and '' gives '#'.
    """
    pieces = F.split(F.regexp_replace(c, r"[^A-Za-z0-9_]", " "), " ")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                    F.substring(p, 2, 1 << 30)))
    joined = F.array_join(capped, "")
    return F.when(joined.rlike(r"^[0-9]+$"), joined).otherwise(F.concat(F.lit("#"), joined))


def review_message(predicate: Column, subject: Column, obj: Column, pmid: Column,
                   term: Column) -> Column:
    """'True or false? p(#Subject, #Object) <article link> #Term'."""
    return F.concat(F.lit("True or false? "), predicate, F.lit("("), hashtag(subject),
                    F.lit(", "), hashtag(obj), F.lit(") " + ARTICLE_URL), pmid, F.lit(" "),
                    hashtag(term))


def quote_csv(c: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A strictly valid numeric Year-Month-Day as a date, else NULL."""
    digits = year.rlike(r"^[0-9]{1,4}$") & month.rlike(r"^[0-9]{1,2}$") & day.rlike(r"^[0-9]{1,2}$")
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(digits, F.try_to_date(text, "yyyy-MM-dd"))


def merge_relations(a: Column, b: Column) -> Column:
    """Merge two relation structs: predicates as phrases, arguments concatenated without
    empty strings or repeats (first occurrence kept)."""
    args = F.array_distinct(F.filter(F.concat(a["args"], b["args"]), lambda x: x != ""))
    return F.struct(merge_phrases(a["predicate"], b["predicate"]).alias("predicate"), args.alias("args"))


def show_relation(rel: Column) -> Column:
    """'<relation:p(<literal:a>, <literal:b>)>' for a relation struct."""
    literals = F.transform(rel["args"], lambda x: F.concat(F.lit("<literal:"), x, F.lit(">")))
    return F.concat(F.lit("<relation:"), rel["predicate"], F.lit("("), F.array_join(literals, ", "),
                    F.lit(")>"))


def show_relations(rels: Column) -> Column:
    """Several relations, one per line."""
    return F.array_join(F.transform(rels, show_relation), "\n")


DAY_MS = 86_400_000


def epoch_millis(day: Column) -> Column:
    """A date as epoch milliseconds at UTC midnight, whatever the session time zone."""
    return F.unix_date(day).cast("bigint") * F.lit(DAY_MS)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def spell_start(ms: Column) -> Column:
    """Epoch milliseconds as an XSD date-time in UTC ('yyyy-MM-ddTHH:mm:ss'), the start of a graph spell."""
    day = F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int")).cast("string")
    secs = F.floor(F.pmod(ms, F.lit(DAY_MS)) / F.lit(1000)).cast("int")

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(day, F.lit("T"), two(F.floor(secs / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit(":"), two(F.pmod(secs, F.lit(60))))
