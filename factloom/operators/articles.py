"""Downloaded articles: first copies, drift against the store, sentences and term matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from factloom.functions.text import strip_space
from factloom.operators.joins import small_side
from factloom.operators.terms import active_terms
from factloom.sources.articles import ABSTRACT_COLUMNS, readable_records


def first_records(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The earliest fetched readable record of each pmid (ties: smaller record_id).

    ``columns`` limits the carried columns, so fields nobody reads (such as the
    XPath-extracted title and abstract) are pruned before they are computed.
    """
    ok = readable_records(parsed)
    rest = columns if columns is not None else \
        [c for c in ok.columns if c not in ("pmid", "fetched_at", "record_id")]
    best = F.min(F.struct("fetched_at", "record_id", *rest))
    return (ok.groupBy("pmid").agg(best.alias("r"))
            .select("pmid", "r.*"))


def abstracts_columns(parsed: DataFrame) -> DataFrame:
    return readable_records(parsed).select(*ABSTRACT_COLUMNS)


def changed_refetches(parsed: DataFrame) -> DataFrame:
    """Articles fetched more than once whose copies disagree in title or abstract."""
    ok = readable_records(parsed)
    return (ok.groupBy("pmid")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct(F.struct("title", "abstract")).alias("variants"),
                 F.min(F.struct("fetched_at", "record_id", "title")).alias("first"),
                 F.max(F.struct("fetched_at", "record_id", "title")).alias("last"))
            .where((F.col("copies") >= 2) & (F.col("variants") > 1))
            .select("pmid", "copies", F.col("first.title").alias("first_title"),
                    F.col("last.title").alias("last_title")))


def store_drift(stored: DataFrame, firsts: DataFrame) -> DataFrame:
    """Stored articles whose first downloaded record differs in title or journal."""
    s = stored.select("id", F.col("title").alias("stored_title"),
                      F.col("journal_title").alias("stored_journal"))
    f = firsts.select(F.col("pmid").alias("id"), F.col("title").alias("fetched_title"),
                      F.col("journal_title").alias("fetched_journal"))
    joined = s.join(f, "id", "inner")
    title_changed = ~F.col("stored_title").eqNullSafe(F.col("fetched_title")) | F.col("stored_title").isNull()
    journal_changed = ~F.col("stored_journal").eqNullSafe(F.col("fetched_journal")) | F.col("stored_journal").isNull()
    return (joined.where(title_changed | journal_changed)
            .select("id", "stored_title", "fetched_title", journal_changed.alias("journal_changed")))


def new_articles(firsts: DataFrame, stored: DataFrame) -> DataFrame:
    """First records of articles the store does not hold yet; a stored row always wins."""
    return (firsts.join(stored.select(F.col("id").alias("pmid")), "pmid", "left_anti")
            .select("pmid", "record_id", "title"))


def author_article_counts(firsts: DataFrame) -> DataFrame:
    """Distinct articles per 'LastName, ForeName'; authors without a last name are skipped."""
    authors = firsts.select("pmid", F.explode("author_list").alias("a")).where(
        F.col("a.LastName").isNotNull())
    name = F.concat(F.col("a.LastName"), F.lit(", "), F.coalesce(F.col("a.ForeName"), F.lit("")))
    return (authors.select("pmid", name.alias("author")).groupBy("author")
            .agg(F.countDistinct("pmid").alias("articles")))


def journal_year_counts(firsts: DataFrame) -> DataFrame:
    """Articles per journal and creation year, and how many have an abstract."""
    return (firsts.groupBy("journal_title", F.year("pub_date").alias("year"))
            .agg(F.countDistinct("pmid").alias("articles"),
                 F.countDistinct(F.when(F.col("abstract") != "", F.col("pmid"))).alias("with_abstract")))


def publication_window(parsed: DataFrame, lo: str = "2000-01-01", hi: str = "2015-01-01") -> DataFrame:
    """Readable records created within [lo, hi]; undated records are dropped."""
    return (readable_records(parsed)
            .where(F.col("pub_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
            .select("record_id", "pmid", "pub_date"))


def article_timestamps(parsed: DataFrame) -> DataFrame:
    return readable_records(parsed).select("record_id", "pmid", "timestamp")


def article_passages(parsed: DataFrame) -> DataFrame:
    """Stream-path projection: id as text, title, whole abstract block and creation time."""
    return readable_records(parsed).select(
        "record_id", F.col("pmid").cast("string").alias("pmid"), "title",
        F.col("passage").alias("text"), "timestamp")


# A sentence ends at . ! or ? followed by white space and an upper-case letter, a
# digit or an opening bracket; not after a single capital letter ("J. Smith"), and
# not between a digit and a following digit ("fell by 5. 6 of them").
_SINGLE_CAPITAL = r"(?<!(?<![\p{L}\p{N}])\p{Lu}\.)"
SENTENCE_BREAK = (r"(?<=[.!?])" + _SINGLE_CAPITAL + r"\s+(?=[\p{Lu}(\[{])"
                  r"|(?<=[.!?])" + _SINGLE_CAPITAL + r"(?<![0-9]\.)\s+(?=[0-9])")


def split_text(text) -> "F.Column":
    pieces = F.transform(F.split(text, SENTENCE_BREAK), strip_space)
    return F.filter(pieces, lambda s: s != "")


def split_sentences(firsts: DataFrame) -> DataFrame:
    """Numbered sentences of each first record's abstract, from 0 in text order."""
    return (firsts.where(F.col("abstract") != "")
            .select("pmid", F.posexplode(split_text(F.col("abstract"))).alias("sentence_num", "sentence"))
            .select("pmid", F.col("sentence_num").cast("int").alias("sentence_num"), "sentence"))


def attach_parses(sentences: DataFrame, sentence_trees: DataFrame) -> DataFrame:
    """Each split sentence with the supplied tree of exactly that text, looked up once per text."""
    trees = (sentence_trees.where(F.col("parse_tree").isNotNull())
             .groupBy("sentence")
             .agg(F.min(F.struct("abstract_id", "sentence_num", "parse_tree")).alias("t"))
             .select("sentence", F.col("t.parse_tree").alias("parse_tree")))
    return sentences.join(trees, "sentence", "left").select("pmid", "sentence_num", "sentence", "parse_tree")


# Search tokens: maximal runs of Unicode letters or digits, lower-cased.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def search_tokens(text) -> "F.Column":
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def match_terms(terms: DataFrame, firsts: DataFrame, mode: str = "phrase") -> DataFrame:
    """Link enabled terms to articles whose title + abstract contain them.

    ``phrase``: the term's tokens occur contiguously; ``all_words``: every distinct
    token of the term occurs somewhere. ``firsts`` holds each article once. Each distinct
    token of an article finds the (size checked, broadcast) terms whose longest token it
    is; the rest of the term is then looked up in the same article's text. So a term text
    finds an article once, and links leave a task as they are found. Only the links of
    ids that stand for several texts are gathered, to drop the repeats.
    """
    def spaced(tokens) -> "F.Column":
        return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))

    wanted = (active_terms(terms).select("term_id", search_tokens(F.col("term")).alias("words")).where(F.size("words") > 0)
              .select("term_id", F.array_max(F.transform("words", lambda w: F.struct(F.length(w), w.alias("w"))))["w"].alias("tok"),
                      (F.array(spaced(F.col("words"))) if mode == "phrase" else
                       F.transform(F.array_distinct("words"), lambda w: F.concat(F.lit(" "), w, F.lit(" ")))).alias("parts"))
              .distinct().withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("term_id"))))
    tokens = firsts.select("pmid", search_tokens(F.concat_ws(" ", F.col("title"), F.col("abstract"))).alias("toks"))
    each = tokens.select("pmid", spaced(F.col("toks")).alias("text"), F.explode(F.array_distinct("toks")).alias("tok"))

    def links(some: DataFrame) -> DataFrame:
        found = each.join(small_side(some), "tok").where(F.forall("parts", lambda p: F.contains(F.col("text"), p)))
        return found.select("term_id", "pmid")

    once, several = links(wanted.where("texts = 1")), wanted.where("texts > 1")
    return once if several.isEmpty() else once.unionByName(links(several).distinct())
