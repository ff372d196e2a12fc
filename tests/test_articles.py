"""Article records against a brute-force reading of each record with the standard XML parser."""

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pytest

from factloom.operators import articles as A
from factloom.plans import articles as P
from factloom.sources import articles as SA
from factloom.sources.tables import read_table
from tests.conftest import rows_of

FOLDERS = ["sf0.001", "odd"]
# A private-use character marking the end of an abstract section while pieces are joined.
SECTION_END = "\ue000"


def _text(el) -> str:
    return "" if el is None else "".join(el.itertext())


def _date(d):
    if d is None:
        return None
    parts = [d.findtext(k) for k in ("Year", "Month", "Day")]
    if not all(p is not None and re.fullmatch(r"[0-9]+", p) for p in parts):
        return None
    try:
        return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
    except ValueError:
        return None


def _millis(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def read_record(xml: str) -> dict:
    """One record read by hand: status and the fields the jobs derive from it."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return {"status": "malformed"}
    cit = root.find("MedlineCitation")
    pmid = None if cit is None else cit.findtext("PMID")
    if pmid is None or not re.fullmatch(r"[0-9]+", pmid.strip()):
        return {"status": "no_id"}
    art = cit.find("Article")
    journal = None if art is None else art.find("Journal")
    issue = None if journal is None else journal.find("JournalIssue")
    sections = [] if art is None else art.findall("Abstract/AbstractText")
    authors = [] if art is None else art.findall("AuthorList/Author")
    created = cit.findall("DateCreated")
    days = [_date(d) for d in created]
    stamp = 0 if not days or any(d is None for d in days) else _millis(max(days))
    abstract = None if art is None else art.find("Abstract")
    passage = ""
    if abstract is not None:
        pieces = [abstract.text or ""]
        for child in abstract:
            pieces.append(_text(child) + (SECTION_END if child.tag == "AbstractText" else "") + (child.tail or ""))
        # Sections are separated by one space; nothing follows the last one.
        passage = "".join(pieces).removesuffix(SECTION_END).replace(SECTION_END, " ")
    return {
        "status": "ok", "pmid": int(pmid.strip()),
        "journal_title": _text(None if journal is None else journal.find("Title")),
        "journal_vol": _text(None if issue is None else issue.find("Volume")),
        "journal_issue": _text(None if issue is None else issue.find("Issue")),
        "title": _text(None if art is None else art.find("ArticleTitle")),
        "abstract": " ".join(_text(s) for s in sections),
        "authors": ";".join(f"{a.findtext('LastName') or ''}, {a.findtext('ForeName') or ''}" for a in authors),
        "pub_date": _date(created[0]) if created else None,
        "timestamp": stamp, "passage": passage,
    }


@pytest.fixture(scope="module")
def by_hand(spark, root):
    out = {}
    for folder in FOLDERS:
        rows = read_table(spark, os.path.join(root, folder), "article_records").collect()
        out[folder] = [(r, read_record(r.xml)) for r in rows]
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_article_records(spark, root, by_hand, folder):
    want = sorted((r.record_id, d["pmid"], d["journal_title"], d["journal_vol"], d["journal_issue"], d["title"],
                   d["abstract"], d["authors"], d["pub_date"]) for r, d in by_hand[folder] if d["status"] == "ok")
    got = rows_of(P.parse_article_records(spark, os.path.join(root, folder)))
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:2]


@pytest.mark.parametrize("folder", FOLDERS)
def test_malformed_records(spark, root, by_hand, folder):
    want = sorted((r.record_id, r.source_file, d["status"]) for r, d in by_hand[folder] if d["status"] != "ok")
    assert rows_of(P.malformed_article_records(spark, os.path.join(root, folder))) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_timestamps_and_passages(spark, root, by_hand, folder):
    base = os.path.join(root, folder)
    ok = [(r, d) for r, d in by_hand[folder] if d["status"] == "ok"]
    assert rows_of(P.article_timestamps(spark, base)) == sorted((r.record_id, d["pmid"], d["timestamp"]) for r, d in ok)
    want = sorted((r.record_id, str(d["pmid"]), d["title"], d["passage"], d["timestamp"]) for r, d in ok)
    got = rows_of(P.article_passages(spark, base))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert len(got) == len(want) and not bad, bad[:2]


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_records_and_window(spark, root, by_hand, folder):
    base = os.path.join(root, folder)
    best = {}
    for r, d in by_hand[folder]:
        if d["status"] == "ok":
            key = (r.fetched_at, r.record_id)
            if d["pmid"] not in best or key < best[d["pmid"]][0]:
                best[d["pmid"]] = (key, r, d)
    want = sorted((p, r.record_id, r.fetched_at, d["title"]) for p, (_, r, d) in best.items())
    got = [(g[0], g[1], g[2].replace(tzinfo=None) if g[2].tzinfo else g[2], g[3])
           for g in rows_of(P.first_record_per_article(spark, base))]
    assert got == [(w[0], w[1], w[2].replace(tzinfo=None) if w[2].tzinfo else w[2], w[3]) for w in want]
    lo, hi = dt.date(2000, 1, 1), dt.date(2015, 1, 1)
    window = sorted((r.record_id, d["pmid"], d["pub_date"]) for r, d in by_hand[folder]
                    if d["status"] == "ok" and d["pub_date"] is not None and lo <= d["pub_date"] <= hi)
    assert rows_of(P.publication_window(spark, base)) == window


SPACE = " \t\n\x0b\f\r"


def split_by_hand(text: str) -> list[str]:
    """Sentence ends scanned character by character."""
    pieces, start, n = [], 0, len(text)
    for i, c in enumerate(text):
        if c not in ".!?":
            continue
        j = i + 1
        while j < n and text[j] in SPACE:
            j += 1
        if j == i + 1 or j == n or not (text[j].isupper() or text[j] in "0123456789([{"):
            continue
        single_capital = c == "." and i >= 1 and text[i - 1].isupper() and (i == 1 or not text[i - 2].isalnum())
        digit_digit = c == "." and i >= 1 and text[i - 1] in "0123456789" and text[j] in "0123456789"
        if not single_capital and not digit_digit:
            pieces.append(text[start:i + 1])
            start = i + 1
    pieces.append(text[start:])
    return [p.strip(SPACE) for p in pieces if p.strip(SPACE)]


def _firsts(records):
    best = {}
    for r, d in records:
        if d["status"] == "ok":
            key = (r.fetched_at, r.record_id)
            if d["pmid"] not in best or key < best[d["pmid"]][0]:
                best[d["pmid"]] = (key, r, d)
    return {p: (r, d) for p, (_, r, d) in best.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_refetches_drift_and_new(spark, root, by_hand, folder):
    base = os.path.join(root, folder)
    groups = {}
    for r, d in by_hand[folder]:
        if d["status"] == "ok":
            groups.setdefault(d["pmid"], []).append((r, d))
    want = []
    for pmid, copies in groups.items():
        if len(copies) >= 2 and len({(d["title"], d["abstract"]) for _, d in copies}) > 1:
            first = min(copies, key=lambda c: (c[0].fetched_at, c[0].record_id))
            last = max(copies, key=lambda c: (c[0].fetched_at, c[0].record_id))
            want.append((pmid, len(copies), first[1]["title"], last[1]["title"]))
    assert rows_of(P.changed_refetches(spark, base)) == sorted(want)

    firsts = _firsts(by_hand[folder])
    stored = read_table(spark, base, "stored_abstracts").collect()
    drift = []
    for s in stored:
        if s.id in firsts:
            d = firsts[s.id][1]
            title_diff = s.title is None or s.title != d["title"]
            journal_diff = s.journal_title is None or s.journal_title != d["journal_title"]
            if title_diff or journal_diff:
                drift.append((s.id, s.title, d["title"], journal_diff))
    assert rows_of(P.store_drift(spark, base)) == sorted(drift, key=lambda r: (r[0],))
    stored_ids = {s.id for s in stored}
    new = sorted((p, r.record_id, d["title"]) for p, (r, d) in firsts.items() if p not in stored_ids)
    assert rows_of(P.new_articles(spark, base)) == new


@pytest.mark.parametrize("folder", FOLDERS)
def test_author_and_journal_counts(spark, root, by_hand, folder):
    base = os.path.join(root, folder)
    firsts = _firsts(by_hand[folder])
    authors, journals = {}, {}
    for pmid, (r, d) in firsts.items():
        root_el = ET.fromstring(r.xml)
        for a in root_el.findall("MedlineCitation/Article/AuthorList/Author"):
            last = a.findtext("LastName")
            if last is not None:
                authors.setdefault(f"{last}, {a.findtext('ForeName') or ''}", set()).add(pmid)
        year = None if d["pub_date"] is None else d["pub_date"].year
        j = journals.setdefault((d["journal_title"], year), [set(), set()])
        j[0].add(pmid)
        if d["abstract"] != "":
            j[1].add(pmid)
    assert rows_of(P.author_article_counts(spark, base)) == sorted((a, len(p)) for a, p in authors.items())
    want = [(t, y, len(a), len(w)) for (t, y), (a, w) in journals.items()]
    assert rows_of(P.journal_year_counts(spark, base)) == \
        sorted(want, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_sentences(spark, root, by_hand, folder):
    base = os.path.join(root, folder)
    want = []
    for pmid, (_, d) in _firsts(by_hand[folder]).items():
        if d["abstract"] != "":
            want += [(pmid, i, s) for i, s in enumerate(split_by_hand(d["abstract"]))]
    got = rows_of(P.split_sentences(spark, base))
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, sorted(want)) if g != w]
    assert not bad, bad[:2]


def test_closing_tags_may_hold_spaces(spark):
    xml = ("<PubmedArticle><MedlineCitation><PMID>7</PMID><Article><ArticleTitle>A <i>b</i></ArticleTitle >"
           "<Abstract><AbstractText>One.</AbstractText ><AbstractText>Two.</AbstractText\n></Abstract ></Article>"
           "</MedlineCitation></PubmedArticle>")
    row = spark.createDataFrame([(1, "f", None, xml)], "record_id long, source_file string, fetched_at timestamp, xml string")
    got = SA.parse_records(row).first()
    assert (got.status, got.title, got.abstract, got.passage) == ("ok", "A b", "One. Two.", "One. Two.")


def test_split_rules(spark):
    from factloom.operators.articles import split_text
    # Made-up abstract text exercising each sentence-end rule.
    text = "Dr. J. Smith saw it. 5 of 9 fell by 5. 6 were left! (Brackets) start. é end? Done"
    want = ["Dr.", "J. Smith saw it.", "5 of 9 fell by 5. 6 were left!", "(Brackets) start. é end?", "Done"]
    assert split_by_hand(text) == want
    got = spark.createDataFrame([(text,)], "t string").select(split_text(P.F.col("t")).alias("s")).first().s
    assert list(got) == want


def _tokens(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


@pytest.mark.parametrize("folder", FOLDERS)
def test_term_matching(spark, root, by_hand, folder):
    base = os.path.join(root, folder)
    firsts = _firsts(by_hand[folder])
    terms = [(t.term_id, _tokens(t.term)) for t in read_table(spark, base, "terms").collect() if t.search]
    phrase, words = set(), set()
    for pmid, (_, d) in firsts.items():
        toks = _tokens(d["title"] + " " + d["abstract"])
        present = set(toks)
        for term_id, tt in terms:
            if not tt:
                continue
            if set(tt) <= present:
                words.add((term_id, pmid))
                if any(toks[i:i + len(tt)] == tt for i in range(len(toks) - len(tt) + 1)):
                    phrase.add((term_id, pmid))
    assert rows_of(P.match_terms_phrase(spark, base)) == sorted(phrase)
    assert rows_of(P.match_terms_words(spark, base)) == sorted(words)


def _joined_rows(plan) -> int:
    """Rows that leave the joins of an executed plan."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _joined_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _joined_rows(plan.plan())
    own = plan.metrics().apply("numOutputRows").value() if name.endswith("JoinExec") else 0
    return own + sum(_joined_rows(plan.children().apply(i)) for i in range(plan.children().size()))


@pytest.mark.parametrize("mode", ["phrase", "all_words"])
def test_term_matching_gathers_links_not_tokens(spark, mode):
    terms = spark.createDataFrame([(1, "Cell of the cell", True), (2, "the of", True), (3, "the cells", True), (4, "-", True)],
                                  "term_id long, term string, search boolean")
    firsts = spark.createDataFrame([(7, "Cell", "of the cell " * 500), (8, "of", None)], "pmid long, title string, abstract string")
    links = A.match_terms(terms, firsts, mode)
    assert rows_of(links) == ([(1, 7)] if mode == "phrase" else [(1, 7), (2, 7)])
    assert _joined_rows(links._jdf.queryExecution().executedPlan()) == (1 if mode == "phrase" else 2)


@pytest.mark.parametrize("mode", ["phrase", "all_words"])
def test_term_matching_holds_no_links_in_memory(spark, mode):
    schema = "term_id long, term string, search boolean"
    firsts = spark.createDataFrame([(7, "Cell", "of mice"), (8, "Cell", None)], "pmid long, title string, abstract string")
    links = A.match_terms(spark.createDataFrame([(1, "cell", True), (1, "cell", True), (2, "mice", True)], schema), firsts, mode)
    assert rows_of(links) == [(1, 7), (1, 8), (2, 7)]
    joined = links._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "Aggregate" not in joined and "Distinct" not in joined
    # One id, and the missing id, stand for several texts here.
    several = spark.createDataFrame([(1, "cell", True), (1, "mice", True), (2, "mice", True), (None, "of", True), (None, "cell", True)], schema)
    found = A.match_terms(several, firsts, mode).collect()
    assert sorted((r.term_id or 0, r.pmid) for r in found) == [(0, 7), (0, 8), (1, 7), (1, 8), (2, 7)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_hits_against_records(spark, root, by_hand, folder):
    base = os.path.join(root, folder)
    firsts = _firsts(by_hand[folder])
    hits = read_table(spark, base, "search_hits").collect()
    resolved = {(h.term, h.pmid) for h in hits if h.pmid in firsts}
    want = sorted((t, p, firsts[p][0].record_id, firsts[p][1]["title"]) for t, p in resolved)
    assert rows_of(P.resolve_hits(spark, base)) == want
    readable = {d["pmid"] for _, d in by_hand[folder] if d["status"] == "ok"}
    missing = {}
    for h in hits:
        if h.pmid not in readable:
            n, first = missing.get(h.pmid, (0, h.retrieved_at))
            missing[h.pmid] = (n + 1, min(first, h.retrieved_at))
    got = [(g[0], g[1], g[2].replace(tzinfo=None)) for g in rows_of(P.missing_articles(spark, base))]
    assert got == sorted((p, n, f.replace(tzinfo=None)) for p, (n, f) in missing.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_parses_and_coverage(spark, root, by_hand, folder):
    base = os.path.join(root, folder)
    firsts = _firsts(by_hand[folder])
    trees = read_table(spark, base, "sentence_trees").collect()
    by_text = {}
    for t in sorted((t for t in trees if t.parse_tree is not None), key=lambda t: (t.abstract_id, t.sentence_num)):
        by_text.setdefault(t.sentence, t.parse_tree)
    want = []
    for pmid, (_, d) in firsts.items():
        if d["abstract"] != "":
            want += [(pmid, i, s, by_text.get(s)) for i, s in enumerate(split_by_hand(d["abstract"]))]
    got = rows_of(P.attach_parses(spark, base))
    assert got == sorted(want, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))

    readable = {d["pmid"] for _, d in by_hand[folder] if d["status"] == "ok"}
    with_tree = {t.abstract_id for t in trees if t.parse_tree is not None}
    sentence_keys = {}
    for t in trees:
        sentence_keys.setdefault(t.abstract_id, set()).add(t.sentence_num)
    found = {}
    for h in read_table(spark, base, "search_hits").collect():
        found.setdefault(h.term, set()).add(h.pmid)
    cover = []
    for t in read_table(spark, base, "terms").collect():
        if not t.search:
            continue
        f = found.get(t.term, set())
        down = f & readable
        parsed = down & with_tree
        cover.append((t.term_id, len(f), len(down), len(parsed), sum(len(sentence_keys[p]) for p in parsed)))
    assert rows_of(P.term_sentence_coverage(spark, base)) == sorted(cover)


def test_records_are_parsed_once(spark):
    records = spark.createDataFrame([(1, "f", None, "<PubmedArticle/>")], "record_id long, source_file string, fetched_at timestamp, xml string")
    readable = SA.readable_records(SA.parse_records(records))
    assert readable._jdf.queryExecution().optimizedPlan().toString().count("from_xml(") == 1
