"""Text route: approximate the tree rules on raw sentences, without a parser.

Every step is a native Spark expression over whole tables. The sentences are
deduplicated by a group-by on the sentence key; that one shuffle hash-partitions
them by (abstract_id, sentence_num), and every later step (token and unit windows,
gathering the tokens or units of a sentence) is keyed by a superset of that key,
so Spark adds no further exchange. The word table is joined with a
size-checked broadcast.

Steps and the tree-rule families they stand in for:

* ``tokenize``        – Treebank-style tokens, brackets as ``-LRB-``/``-RRB-``.
* ``tag_tokens``      – part of speech from the word table, closed-class words,
                        suffixes, and ``lag``/``lead`` context; lemma per token.
* ``units``           – tokens grouped into units: noun chunks (Arg), verb groups
                        (Pred), prepositions, separators, clause openers.
* ``argument_lists``  – noun chunks joined by commas, conjunctions, colons and
                        parentheses form one list (Args).
* ``attach_modifiers``– a list after a preposition modifies the last item of the
                        list before it, the modifier going first (Prep, Phrase).
* ``bind_arguments``  – clauses (main, relative, conditional, reported) pair
                        each verb with its subjects and objects (Clause).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from factloom.functions.text import merge_phrases, phrase_key
from factloom.operators.joins import DEFAULT_BROADCAST_ROWS, is_small
from factloom.operators.trees import SENTENCE_KEY, by_sentence, dedupe_sentences, restore_brackets

# Words, numbers (with inner '-', '/', '.', apostrophes) or any single other character.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:[-'/.][\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]"

# Closed-class words a tagger knows without a word table: word, tag, lemma.
# Used only for words the supplied word table lacks.
CLOSED_CLASS = (
    ("a", "DT", "a"), ("an", "DT", "an"), ("the", "DT", "the"), ("this", "DT", "this"),
    ("these", "DT", "these"), ("those", "DT", "those"), ("that", "DT", "that"),
    ("some", "DT", "some"), ("no", "DT", "no"), ("each", "DT", "each"), ("every", "DT", "every"),
    ("all", "DT", "all"), ("both", "DT", "both"), ("any", "DT", "any"),
    ("of", "IN", "of"), ("in", "IN", "in"), ("on", "IN", "on"), ("at", "IN", "at"),
    ("by", "IN", "by"), ("with", "IN", "with"), ("for", "IN", "for"), ("from", "IN", "from"),
    ("about", "IN", "about"), ("into", "IN", "into"), ("through", "IN", "through"),
    ("during", "IN", "during"), ("after", "IN", "after"), ("before", "IN", "before"),
    ("between", "IN", "between"), ("under", "IN", "under"), ("over", "IN", "over"),
    ("within", "IN", "within"), ("without", "IN", "without"), ("than", "IN", "than"),
    ("via", "IN", "via"), ("as", "IN", "as"), ("if", "IN", "if"), ("whether", "IN", "whether"),
    ("because", "IN", "because"), ("although", "IN", "although"), ("though", "IN", "though"),
    ("while", "IN", "while"), ("whereas", "IN", "whereas"), ("since", "IN", "since"),
    ("unless", "IN", "unless"), ("to", "TO", "to"),
    ("and", "CC", "and"), ("or", "CC", "or"), ("but", "CC", "but"), ("nor", "CC", "nor"),
    ("is", "VBZ", "be"), ("are", "VBP", "be"), ("was", "VBD", "be"), ("were", "VBD", "be"),
    ("be", "VB", "be"), ("been", "VBN", "be"), ("being", "VBG", "be"), ("am", "VBP", "be"),
    ("has", "VBZ", "have"), ("have", "VBP", "have"), ("had", "VBD", "have"),
    ("does", "VBZ", "do"), ("do", "VBP", "do"), ("did", "VBD", "do"),
    ("can", "MD", "can"), ("could", "MD", "could"), ("may", "MD", "may"), ("might", "MD", "might"),
    ("must", "MD", "must"), ("shall", "MD", "shall"), ("should", "MD", "should"),
    ("will", "MD", "will"), ("would", "MD", "would"),
    ("not", "RB", "not"), ("n't", "RB", "not"), ("also", "RB", "also"),
    ("it", "PRP", "it"), ("they", "PRP", "they"), ("we", "PRP", "we"), ("he", "PRP", "he"),
    ("she", "PRP", "she"), ("i", "PRP", "i"), ("you", "PRP", "you"), ("them", "PRP", "them"),
    ("us", "PRP", "us"), ("him", "PRP", "him"), ("her", "PRP", "her"),
    ("its", "PRP$", "its"), ("their", "PRP$", "their"), ("our", "PRP$", "our"),
    ("his", "PRP$", "his"), ("my", "PRP$", "my"), ("your", "PRP$", "your"),
    ("which", "WDT", "which"), ("who", "WP", "who"), ("whom", "WP", "whom"),
    ("whose", "WP$", "whose"), ("what", "WP", "what"), ("where", "WRB", "where"),
    ("when", "WRB", "when"), ("how", "WRB", "how"), ("why", "WRB", "why"),
)

# Words that open a subordinate or reported clause when tagged as a preposition.
SUBORDINATORS = ("that", "if", "whether", "because", "although", "though", "while", "whereas",
                 "since", "unless")
# Inflected forms of the auxiliaries be and have, which make a following past form a participle.
AUX_FORMS = ("is", "are", "was", "were", "be", "been", "being", "am", "has", "have", "had")
# Lemmas of auxiliary verbs; a verb group's main verb is its last verb, so these drop out.
AUX_LEMMAS = ("be", "have", "do")

VERB_TAGS = ("VB", "VBD", "VBG", "VBN", "VBP", "VBZ")
NOUN_TAGS = ("NN", "NNS", "NNP", "NNPS")
CONTENT_TAGS = ("NN", "NNS", "NNP", "NNPS", "FW", "CD", "VBG", "VBN")
NP_TAGS = ("DT", "PDT", "PRP$", "PRP", "JJ", "JJR", "JJS", "NN", "NNS", "NNP", "NNPS", "FW", "CD", "POS")
PRENOMINAL = ("DT", "PDT", "JJ", "JJR", "JJS", "PRP$", "CD")
ADVERBS = ("RB", "RBR", "RBS")

# Unit kinds.
NOUN, VERB, PREP, SEP, OPEN, CLOSE, CLAUSE, OTHER = "N", "V", "P", "S", "L", "R", "C", "X"


def _tok_window() -> Window:
    return Window.partitionBy(*SENTENCE_KEY).orderBy("pos")


def _unit_window() -> Window:
    return Window.partitionBy(*SENTENCE_KEY).orderBy("unit")


def word_table(lexicon: DataFrame, small: bool = False) -> DataFrame:
    """The supplied word table plus the closed-class words it lacks: word, tag, lemma, verbal.

    ``verbal`` marks words whose lemma is also the lemma of a verb form in the
    table ('signal' when 'signaled' is listed), so a noun form may act as a verb.
    ``small`` says the table passed a size check, so its own joins broadcast it.
    """
    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    closed = lexicon.sparkSession.createDataFrame(list(CLOSED_CLASS), "word string, tag string, lemma string")
    words = lexicon.select("word", "tag", "lemma")
    table = words.unionByName(closed.join(side(words.select("word")), "word", "left_anti"))
    verbs = side(words.where(F.col("tag").isin(*VERB_TAGS)).select("lemma"))
    # Semi and anti joins against the verb lemmas need no distinct (and, broadcast, no shuffle).
    return (table.join(verbs, "lemma", "left_semi").withColumn("verbal", F.lit(True))
            .unionByName(table.join(verbs, "lemma", "left_anti").withColumn("verbal", F.lit(False)))
            .select("word", "tag", "lemma", "verbal"))


def prepare_sentences(sentence_trees: DataFrame) -> DataFrame:
    """One row per sentence key (the dedupe shuffle every later step reuses)."""
    return dedupe_sentences(by_sentence(sentence_trees.select(*SENTENCE_KEY, "sentence", "parse_tree"))) \
        .select(*SENTENCE_KEY, "sentence")


def tokenize(sentences: DataFrame) -> DataFrame:
    """Tokens of each sentence with positions from 0; brackets become -LRB- and -RRB-.

    The sentence regular expression runs JVM-side over whole rows, and the explode
    keeps each sentence's tokens in the partition the sentence lives in.
    """
    raw = F.regexp_extract_all(F.coalesce(F.col("sentence"), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    # A sentence without tokens keeps one row with NULL position and token.
    exploded = sentences.select(*SENTENCE_KEY, F.posexplode_outer(raw).alias("pos", "raw"))
    token = (F.when(F.col("raw").isin("(", "[", "{"), F.lit("-LRB-"))
             .when(F.col("raw").isin(")", "]", "}"), F.lit("-RRB-"))
             .otherwise(F.col("raw")))
    return exploded.select(*SENTENCE_KEY, F.col("pos").cast("int").alias("pos"), token.alias("token"))


def _base_tag(token: Column, lex_tag: Column) -> Column:
    return (F.when(token.isin("-LRB-", "-RRB-"), token)
            .when(lex_tag.isNotNull(), lex_tag)
            .when(token.rlike(r"^[.!?]$"), F.lit("."))
            .when(token == ",", F.lit(","))
            .when(token.rlike(r"^(?:[:;]|-{1,3})$"), F.lit(":"))
            .when(token.rlike(r"^[0-9]+(?:[.,][0-9]+)*$"), F.lit("CD"))
            .when(token.rlike(r"^[^\p{L}\p{N}]+$"), F.lit("SYM"))
            .when(token.rlike(r"^[a-z]{3,}ly$"), F.lit("RB"))
            .when(token.rlike(r"^[a-z]{3,}ing$"), F.lit("VBG"))
            .when(token.rlike(r"^[a-z]{3,}ed$"), F.lit("VBD"))
            .when(token.rlike(r"^[a-z]{2,}[^su]s$"), F.lit("NNS"))
            .otherwise(F.lit("NN")))


def tag_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Part-of-speech tag and lemma per token.

    The word table, completed with closed-class words, decides first (a
    size-checked broadcast join, so tokens are not shuffled); suffix rules cover
    unknown words; one window pass fixes tags that depend on the neighbours:
    'that' as a complementizer or relative pronoun, bare verbs after modals,
    'not' or 'to', present-tense verbs after a subject (including noun forms of
    verb lemmas between a subject and an object), and participles after
    auxiliaries or inside a noun phrase.
    """
    # One bounded count decides for the word table and the joins that build it.
    small = is_small(lexicon, DEFAULT_BROADCAST_ROWS - len(CLOSED_CLASS))
    lex = word_table(lexicon, small).select(F.col("word").alias("_word"), F.col("tag").alias("_lex_tag"),
                                            F.col("lemma").alias("_lex_lemma"), "verbal")
    lex = F.broadcast(lex) if small else lex
    low = F.lower(F.col("token"))
    joined = tokens.join(lex, low == F.col("_word"), "left")
    w = _tok_window()
    base = joined.select(*SENTENCE_KEY, "pos", "token", low.alias("low"),
                         _base_tag(F.col("token"), F.col("_lex_tag")).alias("base"),
                         restore_brackets(F.coalesce(F.col("_lex_lemma"), low)).alias("lemma"),
                         F.coalesce(F.col("verbal"), F.lit(False)).alias("verbal"))
    prev_tag, next_tag = F.lag("base").over(w), F.lead("base").over(w)
    prev_low = F.lag("low").over(w)
    prev2_low = F.lag("low", 2).over(w)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    last_verb = F.last(F.when(F.col("base").isin(*VERB_TAGS, "MD"), F.col("pos")), ignorenulls=True).over(before)
    opens_clause = F.col("low").isin(*SUBORDINATORS, "which", "who", ";")
    last_opener = F.last(F.when(opens_clause, F.col("pos")), ignorenulls=True).over(before)
    after_aux = prev_low.isin(*AUX_FORMS) | (prev_tag.isin(*ADVERBS) & prev2_low.isin(*AUX_FORMS))
    # No verb yet in the current clause: none so far, or none since the last clause opener.
    no_verb_yet = last_verb.isNull() | F.coalesce(last_verb < last_opener, F.lit(False))
    base_tag = F.col("base")
    tag = (F.when((F.col("low") == "that") & prev_tag.isin(*VERB_TAGS), F.lit("IN"))
           .when((F.col("low") == "that") & next_tag.isin(*VERB_TAGS, "MD"), F.lit("WDT"))
           .when(base_tag.isin("NN", "NNS") & (prev_low.isin("not", "n't", "to") | (prev_tag == "MD")),
                 F.lit("VB"))
           .when(base_tag.isin("NN", "NNS") & F.col("verbal") & no_verb_yet & prev_tag.isin(*NOUN_TAGS, "CD")
                 & next_tag.isin("DT", "PRP$", "JJ", "CD", "PRP", *NOUN_TAGS),
                 F.when(base_tag == "NNS", F.lit("VBZ")).otherwise(F.lit("VBP")))
           .when((base_tag == "VB") & ~(prev_tag.isin("MD", "TO") | prev_low.isin("not", "n't", "to")),
                 F.lit("VBP"))
           .when((base_tag == "VBD") & after_aux, F.lit("VBN"))
           .when((base_tag == "VBD") & prev_tag.isin(*PRENOMINAL) & next_tag.isin(*NOUN_TAGS, "JJ"),
                 F.lit("VBN"))
           .otherwise(base_tag))
    return base.select(*SENTENCE_KEY, "pos", "token", tag.alias("tag"), "lemma")


def _runs(df: DataFrame, rows: str, begins: Callable[[Column, Column], Column]) -> DataFrame:
    """Cut the array column ``rows`` into runs, an array of arrays under the same name.

    A run begins at the first element and wherever ``begins(previous, current)`` holds.
    """
    starts = F.filter(F.transform(rows, lambda r, i: F.when((i == 0) | begins(F.get(rows, i - 1), r), i)),
                      lambda i: i.isNotNull())
    run = F.transform("_starts", lambda i, k: F.slice(
        rows, i + 1, F.coalesce(F.get("_starts", k + 1), F.size(rows)) - i))
    return df.withColumn("_starts", starts).withColumn(rows, run).drop("_starts")


def _token_kind(token: Column, tag: Column, prev_tag: Column, next_tag: Column) -> Column:
    low = F.lower(token)
    return (F.when(token.isNull(), F.lit(OTHER))
            .when(tag == "-LRB-", F.lit(OPEN))
            .when(tag == "-RRB-", F.lit(CLOSE))
            .when((tag == ":") & (token == ";"), F.lit(CLAUSE))
            .when(tag.isin(",", "CC", "CONJP", ":"), F.lit(SEP))
            .when(tag.isin("WDT", "WP", "WP$", "WRB"), F.lit(CLAUSE))
            .when((tag == "IN") & low.isin(*SUBORDINATORS), F.lit(CLAUSE))
            .when(tag == "IN", F.lit(PREP))
            .when((tag == "TO") & ~F.coalesce(next_tag == "VB", F.lit(False)), F.lit(PREP))
            .when(tag.isin(*NP_TAGS), F.lit(NOUN))
            .when(tag.isin("VBN", "VBG") & prev_tag.isin(*PRENOMINAL) & next_tag.isin(*NOUN_TAGS, "JJ"),
                  F.lit(NOUN))
            .when(tag.isin(*ADVERBS) & next_tag.isin("JJ", "JJR", "JJS"), F.lit(NOUN))
            .when(tag.isin(*VERB_TAGS, "MD", "RP", "TO"), F.lit(VERB))
            .when(tag.isin(*ADVERBS) & prev_tag.isin(*VERB_TAGS, "MD", *ADVERBS)
                  & next_tag.isin(*VERB_TAGS, *ADVERBS, "RP"), F.lit(VERB))
            .when(tag.isin(*ADVERBS), F.lit(None))
            .otherwise(F.lit(OTHER)))


def units(tagged: DataFrame) -> DataFrame:
    """Group tagged tokens into units, one row per unit.

    Kinds: N noun chunk, V verb group, P preposition, S separator (comma,
    conjunction, colon), L/R brackets, C clause opener, X other punctuation.
    Free adverbs drop out. A determiner or pronoun starts a new noun chunk; a
    verb after a main verb starts a new verb group. Noun chunks carry ``phrase``
    (content lemmas merged left to right, '' when there are none) and ``pronoun``;
    verb groups carry ``predicate`` (main verb lemma merged with its particle) and
    ``head_tag``.
    """
    sentences = tagged.groupBy(*SENTENCE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("pos", "token", "tag", "lemma"))).alias("toks"))

    def kinded(t: Column, i: Column) -> Column:
        kind = _token_kind(t["token"], t["tag"], F.get("toks", i - 1)["tag"], F.get("toks", i + 1)["tag"])
        return F.struct(*(t[c].alias(c) for c in ("pos", "token", "tag", "lemma")), kind.alias("kind"))

    def starts(prev: Column, t: Column) -> Column:
        kind, tag, prev_tag = t["kind"], t["tag"], prev["tag"]
        prev_main_verb = prev_tag.isin(*VERB_TAGS) & ~prev["lemma"].isin(*AUX_LEMMAS)
        start = ((kind != prev["kind"]) | kind.isin(PREP, SEP, OPEN, CLOSE, CLAUSE, OTHER)
                 | ((kind == NOUN) & tag.isin("DT", "PDT", "PRP$", "PRP") & ~prev_tag.isin("DT", "PDT"))
                 | ((kind == NOUN) & (prev_tag == "PRP"))
                 | ((kind == VERB) & prev_main_verb & tag.isin(*VERB_TAGS, "MD", *ADVERBS)))
        return F.coalesce(start, F.lit(True))

    kept = sentences.withColumn("toks", F.filter(F.transform("toks", kinded), lambda t: t["kind"].isNotNull()))
    # The outer form, as Spark would test the size of the array before a plain one and so build it again.
    grouped = _runs(kept, "toks", starts).select(
        *SENTENCE_KEY, F.posexplode_outer("toks").alias("unit", "toks")).where(F.col("unit").isNotNull()).select(
        *SENTENCE_KEY, F.col("unit").cast("long").alias("unit"), F.col("toks")[0]["kind"].alias("kind"),
        F.col("toks")[0]["pos"].alias("start_pos"), F.element_at("toks", -1)["pos"].alias("end_pos"), "toks")
    toks = F.col("toks")
    content = F.filter(toks, lambda t: t["tag"].isin(*CONTENT_TAGS))
    phrase = F.aggregate(F.transform(content, lambda t: phrase_key(F.array(t["lemma"]))),
                         F.lit(""), merge_phrases)
    verbs = F.filter(toks, lambda t: t["tag"].isin(*VERB_TAGS))
    main = F.try_element_at(verbs, F.lit(-1))
    particle = F.try_element_at(F.filter(toks, lambda t: t["tag"] == "RP"), F.lit(-1))
    predicate = F.when(particle.isNotNull(), merge_phrases(main["lemma"], particle["lemma"])) \
        .otherwise(main["lemma"])
    is_noun, is_verb = F.col("kind") == NOUN, F.col("kind") == VERB
    return grouped.select(
        *SENTENCE_KEY, "unit", "kind", "start_pos", "end_pos",
        F.array_join(F.transform(toks, lambda t: t["token"]), " ").alias("text"),
        F.lower(toks[0]["token"]).alias("word"), toks[0]["tag"].alias("first_tag"),
        F.when(is_noun, phrase).alias("phrase"),
        F.when(is_noun, F.exists(toks, lambda t: t["tag"] == "PRP")).alias("pronoun"),
        F.when(is_verb, predicate).alias("predicate"),
        F.when(is_verb, main["tag"]).alias("head_tag"))


def structure(unit_rows: DataFrame) -> DataFrame:
    """Add list, modifier and clause structure to units with ordered window passes.

    * ``slot``: noun chunks joined only by separators or brackets form one list.
    * ``modifier``: a list right after a preposition that follows a noun chunk
      modifies the list before it; ``chain`` numbers a head list with all its
      modifier lists.
    * ``dropped``: a verb followed by a preposition and a gerund gives way to the
      gerund ("acts by blocking Y" keeps only "block").
    * ``clause``: a clause opener at the start of the sentence or after a
      separator opens an inserted clause that closes at the first comma after its
      verb; other openers start the next clause, as does a conjunction or comma
      between a clause with a verb and a noun chunk followed by a verb group.
      ``relative`` marks clauses opened by a relative pronoun, whose subject is the
      noun list before the opener.
    """
    w = _unit_window()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    kind = F.col("kind")
    prev_kind, prev2_kind = F.lag("kind").over(w), F.lag("kind", 2).over(w)
    last_core = F.last(F.when(~kind.isin(SEP, OPEN, CLOSE), kind), ignorenulls=True).over(before)
    dropped = ((kind == VERB) & (F.lead("kind").over(w) == PREP) & (F.lead("kind", 2).over(w) == VERB)
               & (F.lead("head_tag", 2).over(w) == "VBG"))
    opener = kind == CLAUSE
    inserted = opener & (prev_kind.isNull() | (prev_kind == SEP))
    relative = opener & F.col("first_tag").isin("WDT", "WP", "WP$")
    # A conjunction or comma followed by a noun chunk and a verb group starts a coordinated
    # clause, once the current clause has its verb ("X binds Y and Z inhibits W").
    last_verb = F.last(F.when(kind == VERB, F.col("unit")), ignorenulls=True).over(before)
    last_opener = F.last(F.when(opener, F.col("unit")), ignorenulls=True).over(before)
    coordinated = ((kind == SEP) & F.col("first_tag").isin("CC", ",") & (F.lead("kind").over(w) == NOUN)
                   & (F.lead("kind", 2).over(w) == VERB) & last_verb.isNotNull()
                   & (last_verb > F.coalesce(last_opener, F.lit(-1))))
    s0 = unit_rows.select(
        "*", F.coalesce(dropped, F.lit(False)).alias("dropped"), inserted.alias("inserted"),
        relative.alias("relative"), F.coalesce(coordinated, F.lit(False)).alias("coordinated"),
        last_core.alias("_last_core"))
    # A noun chunk continues the list before it only across separators, and not across the
    # conjunction that starts a coordinated clause.
    continues = (prev_kind.isin(SEP, OPEN, CLOSE) & (F.col("_last_core") == NOUN)
                 & ~F.coalesce(F.lag("coordinated").over(w), F.lit(False)))
    slot_start = (kind == NOUN) & ~F.coalesce(continues, F.lit(False))
    modifier = slot_start & F.coalesce((prev_kind == PREP) & prev2_kind.isin(NOUN, CLOSE), F.lit(False))
    s1 = s0.select("*", slot_start.alias("slot_start"), modifier.alias("modifier"))
    s2 = s1.select(
        "*",
        F.sum(F.col("slot_start").cast("int")).over(upto).alias("slot"),
        F.sum((F.col("slot_start") & ~F.col("modifier")).cast("int")).over(upto).alias("chain"),
        F.sum(((opener & ~F.col("inserted")) | F.col("coordinated")).cast("int")).over(upto).alias("_main"),
        F.last(F.when(F.col("inserted"), F.col("unit")), ignorenulls=True).over(upto).alias("_open"),
        F.last(F.when(kind == VERB, F.col("unit")), ignorenulls=True).over(before).alias("_verb"))
    closer = (kind == SEP) & (F.col("text") == ",") & F.col("_open").isNotNull() & \
        (F.coalesce(F.col("_verb"), F.lit(-1)) > F.col("_open"))
    s3 = s2.withColumn("_close", F.last(F.when(closer, F.col("unit")), ignorenulls=True).over(upto))
    inside = F.col("_open").isNotNull() & (F.col("_close").isNull() | (F.col("_close") < F.col("_open")))
    clause = F.when(inside, F.concat(F.lit("i"), F.col("_open"))).otherwise(F.concat(F.lit("m"), F.col("_main")))
    return s3.select(*unit_rows.columns, "slot", "chain", "modifier", "dropped", "relative",
                     clause.alias("clause")).withColumn(
        "slot", F.when(kind == NOUN, F.col("slot"))).withColumn("chain", F.when(kind == NOUN, F.col("chain")))


def noun_phrases(unit_rows: DataFrame) -> DataFrame:
    """Noun chunks: key, chunk (unit number), start_pos, end_pos, text, phrase."""
    return unit_rows.where(F.col("kind") == NOUN).select(
        *SENTENCE_KEY, F.col("unit").alias("chunk"), "start_pos", "end_pos", "text", "phrase")


def verb_groups(unit_rows: DataFrame) -> DataFrame:
    """Verb groups with a main verb: key, chunk, start_pos, end_pos, text, predicate."""
    return unit_rows.where((F.col("kind") == VERB) & F.col("predicate").isNotNull()).select(
        *SENTENCE_KEY, F.col("unit").alias("chunk"), "start_pos", "end_pos", "text", "predicate")


def _kept_item(phrase: Column, pronoun: Column) -> Column:
    """An item counts unless it is an empty phrase of adjectives or determiners only."""
    return (phrase != "") | pronoun


def slots(structured: DataFrame) -> DataFrame:
    """One row per list (slot) with its items in order, kept items only."""
    nouns = structured.where(F.col("kind") == NOUN)
    item = F.struct("unit", "phrase", "pronoun")
    grouped = nouns.groupBy(*SENTENCE_KEY, "chain", "slot").agg(
        F.array_sort(F.collect_list(item)).alias("_items"), F.min("unit").alias("first_unit"),
        F.min_by("clause", "unit").alias("clause"))
    items = F.transform(F.filter("_items", lambda i: _kept_item(i["phrase"], i["pronoun"])),
                        lambda i: i["phrase"])
    return grouped.select(*SENTENCE_KEY, "chain", "slot", "first_unit", "clause", items.alias("items"))


def argument_lists(structured: DataFrame) -> DataFrame:
    """Items of every list: key, slot, item_num (from 0), phrase."""
    return slots(structured).select(*SENTENCE_KEY, "slot", F.posexplode("items").alias("item_num", "phrase")) \
        .select(*SENTENCE_KEY, "slot", F.col("item_num").cast("int").alias("item_num"), "phrase")


def _attach(acc: Column, items: Column) -> Column:
    """Fold step, right to left: the modifiers in ``acc`` go before the last item of ``items``."""
    n = F.size(items)
    head = F.try_element_at(items, n)
    attached = F.concat(F.slice(items, 1, F.greatest(n - 1, F.lit(0))),
                        F.transform(acc, lambda m: merge_phrases(m, head)))
    return (F.when(F.size(acc) == 0, items).when(n == 0, acc).otherwise(attached))


def chains(structured: DataFrame) -> DataFrame:
    """One row per head list with its modifier lists attached: key, chain, first_unit, items."""
    per_slot = slots(structured)
    grouped = per_slot.groupBy(*SENTENCE_KEY, "chain").agg(
        F.min("first_unit").alias("first_unit"), F.min_by("clause", "first_unit").alias("clause"),
        F.array_sort(F.collect_list(F.struct("slot", "items"))).alias("_slots"))
    reversed_items = F.reverse(F.transform("_slots", lambda s: s["items"]))
    folded = F.aggregate(reversed_items, F.array().cast("array<string>"), _attach)
    return grouped.select(*SENTENCE_KEY, "chain", "first_unit", "clause", folded.alias("items"))


def attach_modifiers(structured: DataFrame) -> DataFrame:
    """Items of every head list after attaching modifiers: key, chain, item_num, phrase."""
    return chains(structured).select(*SENTENCE_KEY, "chain", F.posexplode("items").alias("item_num", "phrase")) \
        .select(*SENTENCE_KEY, "chain", F.col("item_num").cast("int").alias("item_num"), "phrase")


def _bind(predicate: Column, subjects: Column, objects: Column) -> Column:
    """For each object (or none), then each subject: predicate with non-empty arguments."""
    objs = F.when(F.size(objects) > 0, objects).otherwise(F.array(F.lit(None).cast("string")))
    return F.flatten(F.transform(objs, lambda o: F.transform(subjects, lambda s: F.struct(
        predicate.alias("predicate"),
        F.filter(F.array(s, o), lambda x: x.isNotNull() & (x != "")).alias("args")))))


def elements(structured: DataFrame) -> DataFrame:
    """One row per sentence with the elements of its clauses, each an array in sentence order.

    ``nouns`` are noun chains (unit, clause, items), ``verbs`` live verb groups (unit,
    clause, predicate) and ``relatives`` the openers of relative clauses (unit, clause).
    Sentences without any of them stay, with empty arrays.
    """
    kind = F.col("kind")
    live_verb = (kind == VERB) & F.col("predicate").isNotNull() & ~F.col("dropped")

    def gathered(wanted: Column, *columns: str) -> Column:
        return F.sort_array(F.collect_list(F.when(wanted, F.struct("unit", "clause", *columns))))

    sentences = structured.groupBy(*SENTENCE_KEY).agg(
        gathered(kind == NOUN, "chain", "slot", "phrase", "pronoun").alias("nouns"),
        gathered(live_verb, "predicate").alias("verbs"), gathered(F.col("relative")).alias("relatives"))

    def chain(units: Column) -> Column:
        lists = F.transform(F.array_distinct(F.transform(units, lambda u: u["slot"])), lambda slot: F.transform(
            F.filter(units, lambda u: (u["slot"] == slot) & _kept_item(u["phrase"], u["pronoun"])), lambda u: u["phrase"]))
        return F.struct(units[0]["unit"].alias("unit"), units[0]["clause"].alias("clause"),
                        F.aggregate(F.reverse(lists), F.array().cast("array<string>"), _attach).alias("items"))

    return _runs(sentences, "nouns", lambda prev, u: prev["chain"] != u["chain"]) \
        .withColumn("nouns", F.transform("nouns", chain))


def bind_arguments(structured: DataFrame) -> DataFrame:
    """One row per sentence with ``verbs``: its verb groups in order, each with its ordered relations.

    Chains before the first verb of a clause are its subjects; a chain after a
    verb is an object of the nearest verb before it in the same clause. A relative
    clause without subjects of its own takes the list before its opener.
    Fields of a verb group: unit, clause, predicate, relations.
    """
    none = F.array().cast("array<string>")

    def governed(n: Column) -> Column:
        before = F.filter("verbs", lambda v: (v["clause"] == n["clause"]) & (v["unit"] < n["unit"]))
        return n.withField("gov", F.try_element_at(before, F.lit(-1))["unit"])

    def antecedent(r: Column) -> Column:
        before = F.filter("nouns", lambda n: n["unit"] < r["unit"])
        return F.struct(r["clause"].alias("clause"), F.try_element_at(before, F.lit(-1))["items"].alias("items"))

    def items_of(wanted: Callable[[Column], Column]) -> Column:
        return F.flatten(F.transform(F.filter("nouns", wanted), lambda n: n["items"]))

    def sides(v: Column) -> Column:
        return F.struct(
            v.alias("verb"), items_of(lambda n: n["gov"].isNull() & (n["clause"] == v["clause"])).alias("subjects"),
            items_of(lambda n: n["gov"] == v["unit"]).alias("objects"))

    def with_antecedent(s: Column) -> Column:
        # Most sentences have no relative clause, so the lists before openers are looked up only where there are any.
        found = F.when(F.size("relatives") > 0, F.get(F.filter(
            "relatives", lambda r: (r["clause"] == s["verb"]["clause"]) & r["items"].isNotNull()), F.lit(0))["items"])
        return s.withField("subjects", F.when(F.size(s["subjects"]) > 0, s["subjects"]).otherwise(F.coalesce(found, none)))

    def bound(s: Column) -> Column:
        return s["verb"].withField("relations", _bind(s["verb"]["predicate"], s["subjects"], s["objects"]))

    ready = elements(structured).select(*SENTENCE_KEY, "verbs", F.transform("nouns", governed).alias("nouns"),
                                        F.transform("relatives", antecedent).alias("relatives"))
    return ready.select(*SENTENCE_KEY, F.transform(F.transform(F.transform(
        "verbs", sides), with_antecedent), bound).alias("verbs"))


def extract_from_text(sentence_trees: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Relations of raw sentences in verb order: as the tree route's output.

    Columns: abstract_id, sentence_num, relation_num, predicate, args, status;
    status is 'ok' when the sentence has a verb group, else 'no_match' with one
    row and relation_num NULL.
    """
    structured = structure(units(tag_tokens(tokenize(prepare_sentences(sentence_trees)), lexicon)))
    bound = bind_arguments(structured)
    relations = F.flatten(F.transform("verbs", lambda v: v["relations"]))
    status = F.when(F.size("verbs") > 0, F.lit("ok")).otherwise(F.lit("no_match"))
    return (bound.select(*SENTENCE_KEY, status.alias("status"),
                         F.posexplode_outer(relations).alias("relation_num", "rel"))
            .select(*SENTENCE_KEY, F.col("relation_num").cast("int").alias("relation_num"),
                    F.col("rel.predicate").alias("predicate"), F.col("rel.args").alias("args"), "status"))
