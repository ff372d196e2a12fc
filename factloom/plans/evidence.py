"""Jobs over saved evidence lines: parsing, publishing formats, statistics and the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factloom.operators import evidence as E
from factloom.operators import graph as G
from factloom.sources import evidence as SE
from factloom.sources.tables import read_table


def _evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.parse_evidence_lines(read_table(spark, base_dir, "evidence_lines"))


def parse_evidence_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _evidence(spark, base_dir)


def evidence_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.rejects(SE.classify_lines(read_table(spark, base_dir, "evidence_lines")))


def allowed_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.allowed_evidence(_evidence(spark, base_dir))


def evidence_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.evidence_json(_evidence(spark, base_dir))


def evidence_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.evidence_csv(_evidence(spark, base_dir))


def review_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.review_messages(_evidence(spark, base_dir))


def predicate_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.predicate_frequency(_evidence(spark, base_dir))


def statement_support(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.statement_support(_evidence(spark, base_dir))


def top_statements_saved(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.top_statements_saved(E.statement_support(_evidence(spark, base_dir)), 20)


def entity_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.entity_mentions(_evidence(spark, base_dir))


def indirect_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of entities that evidence joins only through a third one."""
    return G.indirect_links(G.graph_edges(_evidence(spark, base_dir)))


def evidence_graph_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.graph_nodes(_evidence(spark, base_dir))


def evidence_graph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.graph_edges(_evidence(spark, base_dir))


def graph_edge_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.edge_weights(G.graph_edges(_evidence(spark, base_dir)))


def entity_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = _evidence(spark, base_dir)
    return G.entity_degree(G.graph_nodes(ev), G.graph_edges(ev))


def entity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = _evidence(spark, base_dir)
    return G.connected_components(spark, G.graph_nodes(ev), G.graph_edges(ev))


def entity_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How central each entity of the evidence graph is."""
    ev = _evidence(spark, base_dir)
    return G.entity_importance(G.graph_nodes(ev), G.graph_edges(ev))


def distance_to_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each entity lies from the search terms, and which of them is nearest."""
    ev = _evidence(spark, base_dir)
    return G.distance_to_terms(G.graph_nodes(ev), G.graph_edges(ev), read_table(spark, base_dir, "terms"))


def conflicting_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of entities on which articles contradict each other."""
    return E.conflicting_evidence(_evidence(spark, base_dir))


def evidence_gexf(spark: SparkSession, base_dir: str) -> DataFrame:
    """The evidence graph as GEXF document lines with their order: section, key, line.

    Sorted by (section, key) the lines form one well-formed document (``write_gexf``
    writes them that way, in parallel parts).
    """
    ev = _evidence(spark, base_dir)
    return G.gexf_lines(G.graph_nodes(ev), G.graph_edges(ev))


def write_evidence_graph(spark: SparkSession, base_dir: str, path: str) -> None:
    """Graph job: read saved evidence and write the GEXF document to ``path``."""
    ev = _evidence(spark, base_dir)
    G.write_gexf(G.graph_nodes(ev), G.graph_edges(ev), path)


# Evidence lines split as CSV: quoted fields with "" inside, or bare fields.
EVIDENCE_ROWS_SQL = r"""
WITH s AS (
  SELECT line_id, file_name, line,
         CASE WHEN regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*')
              THEN list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^",]*)', 1),
                                  lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)
         END AS f
  FROM evidence_lines
), c AS (
  SELECT *, CASE WHEN f IS NULL OR len(f) <> 6 THEN 'width'
                 WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[6], '[0-9]+')) THEN 'not_numeric'
            END AS reason
  FROM s
)
"""

PARSE_EVIDENCE_LINES_SQL = EVIDENCE_ROWS_SQL + """
SELECT line_id, f[1] AS pmid, f[2] AS predicate, f[3] AS subject, f[4] AS obj, f[5] AS term,
       CAST(f[6] AS BIGINT) AS timestamp
FROM c WHERE reason IS NULL
"""

EVIDENCE_REJECTS_SQL = EVIDENCE_ROWS_SQL + """
SELECT line_id, file_name, line, reason FROM c WHERE reason IS NOT NULL
"""

_ROWS = f"({PARSE_EVIDENCE_LINES_SQL}) e"

ALLOWED_VERBS_SQL = ("('activate','approve','bind','block','cause','correlate','decode','decrease',"
                     "'downregulate','encode','express','increase','induce','inhibit','inject',"
                     "'interact','link','mediate','prevent','regulate','release','respond','secrete',"
                     "'signal','stimulate','suppress','translate','transmit','treat','trigger','upregulate')")

ALLOWED_EVIDENCE_SQL = f"SELECT * FROM {_ROWS} WHERE predicate IN {ALLOWED_VERBS_SQL}"

PREDICATE_FREQUENCY_SQL = f"""
SELECT predicate, count(*) AS rows, count(DISTINCT pmid) AS articles,
       predicate IN {ALLOWED_VERBS_SQL} AS allowed
FROM {_ROWS} GROUP BY predicate
"""

STATEMENT_SUPPORT_SQL = f"""
SELECT subject, predicate, obj, count(DISTINCT pmid) AS articles, count(DISTINCT term) AS terms,
       count(*) AS rows, min(CASE WHEN timestamp > 0 THEN timestamp END) AS first_ms
FROM {_ROWS} GROUP BY subject, predicate, obj
"""

TOP_STATEMENTS_SAVED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY articles DESC, rows DESC, subject, predicate, obj) AS INTEGER) AS rank,
       subject, predicate, obj, articles
FROM ({STATEMENT_SUPPORT_SQL}) s
ORDER BY rank LIMIT 20
"""

ENTITY_MENTIONS_SQL = f"""
SELECT line_id, 'subject' AS role, subject AS id, make_timestamp(timestamp * 1000) AS start FROM {_ROWS}
UNION ALL
SELECT line_id, 'object', obj, make_timestamp(timestamp * 1000) FROM {_ROWS}
"""

EVIDENCE_GRAPH_EDGES_SQL = f"""
SELECT line_id, subject AS src, obj AS dst, predicate AS label, pmid, term,
       make_timestamp(timestamp * 1000) AS start
FROM {_ROWS}
"""

EVIDENCE_GRAPH_NODES_SQL = f"""
SELECT id, id AS label, min(start) AS first_seen, list_sort(list(DISTINCT start)) AS spells
FROM ({ENTITY_MENTIONS_SQL}) m GROUP BY id
"""

GRAPH_EDGE_WEIGHTS_SQL = f"""
SELECT src, dst, label, count(*) AS weight, count(DISTINCT pmid) AS articles, min(start) AS first_start
FROM ({EVIDENCE_GRAPH_EDGES_SQL}) g GROUP BY src, dst, label
"""

ENTITY_DEGREE_SQL = f"""
WITH g AS ({EVIDENCE_GRAPH_EDGES_SQL}),
n AS (SELECT DISTINCT id FROM ({ENTITY_MENTIONS_SQL}) m),
l AS (SELECT src AS id, dst AS other FROM g WHERE src <> dst
      UNION SELECT dst, src FROM g WHERE src <> dst)
SELECT n.id,
       (SELECT count(*) FROM g WHERE g.src = n.id) AS out_edges,
       (SELECT count(*) FROM g WHERE g.dst = n.id) AS in_edges,
       (SELECT count(*) FROM l WHERE l.id = n.id) AS neighbours
FROM n
"""

EVIDENCE_JSON_SQL = f"""
SELECT line_id, to_json(struct_pack(pmid := pmid, predicate := predicate, subject := subject,
                                     obj := obj, term := term, timestamp := CAST(timestamp AS VARCHAR)))::VARCHAR AS json
FROM {_ROWS}
"""

EVIDENCE_CSV_SQL = f"""
SELECT line_id, '"' || replace(pmid, '"', '""') || '","' || replace(predicate, '"', '""') || '","'
       || replace(subject, '"', '""') || '","' || replace(obj, '"', '""') || '","'
       || replace(term, '"', '""') || '","' || CAST(timestamp AS VARCHAR) || '"' AS csv
FROM {_ROWS}
"""

INDIRECT_LINKS_SQL = f"""
WITH l AS (SELECT DISTINCT subject AS src, obj AS dst FROM ({PARSE_EVIDENCE_LINES_SQL}) WHERE subject <> obj)
SELECT a.src AS source, b.dst AS target, count(*) AS via
FROM l a JOIN l b ON a.dst = b.src
WHERE a.src <> b.dst AND NOT EXISTS (
  SELECT 1 FROM l WHERE (l.src = a.src AND l.dst = b.dst) OR (l.src = b.dst AND l.dst = a.src))
GROUP BY a.src, b.dst
"""

_EFFECTS_SQL = f"""
SELECT subject, obj, pmid, predicate IN {E.RAISING} AS up FROM ({PARSE_EVIDENCE_LINES_SQL}) e
WHERE predicate IN {E.RAISING + E.LOWERING}
"""

CONFLICTING_EVIDENCE_SQL = f"""
SELECT subject, obj, count(DISTINCT pmid) FILTER (up) AS raising_articles, count(DISTINCT pmid) FILTER (NOT up) AS lowering_articles
FROM ({_EFFECTS_SQL}) x GROUP BY ALL
HAVING count(*) FILTER (up) > 0 AND count(*) FILTER (NOT up) > 0 AND count(DISTINCT pmid) > 1
"""
