"""The evidence graph: entities as nodes, evidence rows as directed labelled edges."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.text import spell_start, strip_space
from factloom.operators.joins import small_side
from factloom.session import checkpoint_dir, scratch_dir, staged


def entity_mentions(evidence: DataFrame) -> DataFrame:
    """Two rows per evidence row: the subject and the object, sharing one id namespace."""
    start = F.timestamp_millis(F.col("timestamp"))
    roles = F.array(F.struct(F.lit("subject").alias("role"), F.col("subject").alias("id")),
                    F.struct(F.lit("object").alias("role"), F.col("obj").alias("id")))
    return (evidence.select("line_id", start.alias("start"), F.explode(roles).alias("m"))
            .select("line_id", "m.role", "m.id", "start"))


def graph_edges(evidence: DataFrame) -> DataFrame:
    """One directed edge per accepted evidence line, subject to object."""
    return evidence.select("line_id", F.col("subject").alias("src"), F.col("obj").alias("dst"),
                           F.col("predicate").alias("label"), "pmid", "term",
                           F.timestamp_millis(F.col("timestamp")).alias("start"))


def graph_nodes(evidence: DataFrame) -> DataFrame:
    """One node per distinct label, with sorted distinct start times.

    (label, start) pairs are made distinct first, so a label's list holds at most
    one entry per distinct time however often it is mentioned.
    """
    spells = entity_mentions(evidence).select("id", "start").distinct()
    return (spells.groupBy("id")
            .agg(F.array_sort(F.collect_list("start")).alias("spells"), F.min("start").alias("first_seen"))
            .select("id", F.col("id").alias("label"), "first_seen", "spells"))


def edge_weights(edges: DataFrame) -> DataFrame:
    """Parallel edges collapsed: count, distinct articles and first start."""
    return (edges.groupBy("src", "dst", "label")
            .agg(F.count(F.lit(1)).alias("weight"), F.countDistinct("pmid").alias("articles"),
                 F.min("start").alias("first_start")))


def entity_degree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Out- and in-edges per node, and distinct neighbours other than itself."""
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_edges"))
    in_deg = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_edges"))
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("other")),
                          F.struct(F.col("dst").alias("id"), F.col("src").alias("other")))).alias("p"))
    nbrs = links.select("p.id", "p.other").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))
    return (nodes.select("id").join(out_deg, "id", "left").join(in_deg, "id", "left")
            .join(nbrs, "id", "left")
            .select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                            for c in ("out_edges", "in_edges", "neighbours")]))


HUB_LINKS = 1000  # links of one label, in or out, that are joined in one cell


def _paths_of_two(links: DataFrame, most: int = HUB_LINKS) -> DataFrame:
    """Every ``source, target`` that two links ``src, dst`` join, once for each label between them.

    A label with many links both ways has a path for each pair of them. Its links are
    dealt to the rows and columns of a grid of cells, so each cell, and not the label, is
    what one task joins.
    """
    into = links.groupBy(F.col("dst").alias("middle")).agg(F.count(F.lit(1)).alias("n_in"))
    out = links.groupBy(F.col("src").alias("middle")).agg(F.count(F.lit(1)).alias("n_out"))
    hubs = into.join(out, "middle").where((F.col("n_in") > most) | (F.col("n_out") > most)).select(
        "middle", F.ceil(F.col("n_in") / most).alias("rows"), F.ceil(F.col("n_out") / most).alias("columns"))
    hubs = small_side(staged(hubs, "hubs"))

    def dealt(side: DataFrame, end: str, own: str, other: str) -> DataFrame:
        """One end's links: each in one row (or column) of the grid, copied to all cells of it."""
        one = F.lit(1).cast("bigint")
        return (side.join(hubs, "middle", "left")
                .withColumn(own, F.pmod(F.xxhash64(end), F.coalesce(own, one)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, one) - 1))))

    return dealt(links.select(F.col("src").alias("source"), F.col("dst").alias("middle")), "source", "rows", "columns").join(
        dealt(links.select(F.col("src").alias("middle"), F.col("dst").alias("target")), "target", "columns", "rows"),
        ["middle", "rows", "columns"]).select("source", "target")


def indirect_links(edges: DataFrame) -> DataFrame:
    """Pairs ``source, target`` without a link in either direction, joined ``via`` so many third labels."""
    links = staged(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "links")
    pairs = (_paths_of_two(links).where(F.col("source") != F.col("target"))
             .groupBy("source", "target").agg(F.count(F.lit(1)).alias("via")))
    direct = links.toDF("source", "target").unionByName(links.toDF("target", "source"))
    return pairs.join(direct, ["source", "target"], "left_anti")


def _stable(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteration with a reliable checkpoint in the shared folder."""
    return df.checkpoint(eager=True)


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected components; ``component`` is the smallest id (binary order), with its size.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn every
    component into a star around its smallest node in O(log^2 n) rounds; each
    round is a few aggregations and joins on node ids, checkpointed to cut lineage.
    """
    checkpoint_dir(spark)
    e = (edges.where(F.col("src") != F.col("dst"))
         .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    e = _stable(e)
    changed = True
    while changed:
        # Large star: link every larger neighbour of u to the smallest node around u.
        both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("mv", "u").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(low, "u")
                 .select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .where(F.col("a") != F.col("b")).distinct())
        # Small star: link u and its smaller neighbours to the smallest of them.
        low2 = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low2, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where(F.col("a") != F.col("b"))
                 .unionByName(low2.select("a", F.col("m").alias("b"))).distinct())
        small = _stable(small)
        # Both edge sets are distinct, so they are equal when a full outer join on the edge
        # leaves no unmatched row: one shuffle instead of two set differences.
        diff = (small.withColumn("_new", F.lit(True))
                .join(e.withColumn("_old", F.lit(True)), ["a", "b"], "full_outer")
                .where(F.col("_new").isNull() | F.col("_old").isNull()))
        changed = not diff.isEmpty()
        e = small
    labels = e.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    comp = (nodes.select("id").join(labels, "id", "left")
            .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("id", "component", "size")


STEPS = 12  # so many that short loops come round


def entity_importance(nodes: DataFrame, edges: DataFrame, follow: float = 0.85, error: float = 4e-4) -> DataFrame:
    """How often a random walker is at each node: ``id, score``, with scores that sum to 1.

    The walker follows one of a node's outgoing links with probability ``follow``, each
    link equally likely, and otherwise jumps to any node; without outgoing links it always
    jumps. As all jumps go everywhere alike, scores are in proportion to the expected
    visits between two jumps: one for a jump to the node itself, and what arrives by 1, 2,
    3 ... links. These terms are added up until a bound on all further ones, taken from how
    fast the last ones fell, is below ``error`` of every node's sum.
    """
    links = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("all"))
    # Kept by source, so that each step moves only the nodes' numbers.
    links = staged(links.join(out, "src").select("src", "dst", (follow * F.col("n") / F.col("all")).alias("share")), "link-shares") \
        .repartition("src").persist(StorageLevel.DISK_ONLY)
    none = F.lit(0.0)
    state = nodes.select("id", F.lit(1.0).alias("visits"), F.lit(1.0).alias("last"), none.alias("got"), none.alias("before"))
    while True:
        for step in range(1, STEPS + 1):
            arrived = (state.where("last > 0").join(links, F.col("id") == F.col("src"))
                       .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("last") * F.col("share")).alias("now")))
            now = F.coalesce("now", none)
            state = state.join(arrived, "id", "left").select(
                "id", (F.col("visits") + now).alias("visits"), now.alias("last"), (F.col("got") + now).alias("got"), "before")
            if step % 4 == 0:  # keeps plans short
                state = staged(state, "visits")
        fell, rest, walkers = state.agg(F.max(F.when(F.col("got") > 0, F.coalesce(F.try_divide("got", "before"), F.lit(1.0)))),
                                        F.max(F.col("got") / F.col("visits")), F.sum("last")).first()
        if not walkers or walkers * follow / (1 - follow) <= error or fell < 1 and rest * fell / (1 - fell) <= error:
            break
        state = state.select("id", "visits", "last", none.alias("got"), F.col("got").alias("before"))
    links.unpersist()
    total = state.agg(F.sum("visits").alias("total"))
    return state.crossJoin(F.broadcast(total)).select("id", (F.col("visits") / F.col("total")).alias("score"))


def distance_to_terms(nodes: DataFrame, edges: DataFrame, terms: DataFrame) -> DataFrame:
    """Steps from each node to the nearest search term, and that term: ``id, distance, nearest``.

    A node is a start if an enabled term has its label, without regard to case and outer
    space. Links count in both directions. Each round takes one step from the nodes that
    the last one reached; a neighbour of theirs is new unless one of the last two rounds
    had it. Nodes that no start reaches have null for both.
    """
    def label(text: Column) -> Column:
        return F.lower(strip_space(text))

    spark = nodes.sparkSession
    wanted = terms.where("search").select(label(F.col("term")).alias("label")).where("label <> ''").distinct()
    ways = staged(edges.where(F.col("src") != F.col("dst")).select(F.explode(F.array(
        F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("w"))
        .select("w.*").distinct(), "neighbours")
    folder = scratch_dir(spark, "distances")

    def reached(found: DataFrame, distance: int) -> DataFrame:
        path = f"{folder}/distance={distance}"
        found.write.parquet(path)
        return spark.read.schema("id string, nearest string").parquet(path)

    last = reached(nodes.select("id", label(F.col("id")).alias("label")).join(small_side(wanted), "label", "left_semi")
                   .select("id", F.col("id").alias("nearest")), 0)
    before, distance = last.where("false"), 0
    while not last.isEmpty():
        distance += 1
        new = (last.join(ways, F.col("id") == F.col("src")).groupBy(F.col("dst").alias("id")).agg(F.min("nearest").alias("nearest"))
               .join(last.unionByName(before).select("id"), "id", "left_anti"))
        before, last = last, reached(new, distance)
    found = spark.read.schema("id string, nearest string, distance int").parquet(folder)
    return nodes.select("id").join(found, "id", "left").select("id", "distance", "nearest")


def _xml_escape(c: Column) -> Column:
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def _xsd(ts: Column) -> Column:
    return spell_start(F.unix_millis(ts))


GEXF_HEAD = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">\n'
    '<graph mode="dynamic" defaultedgetype="directed" timeformat="dateTime">\n'
    '<attributes class="edge" mode="static">'
    '<attribute id="0" title="pmid" type="string"/>'
    '<attribute id="1" title="term" type="string"/></attributes>\n<nodes>'
)
GEXF_MIDDLE = "</nodes>\n<edges>"
GEXF_TAIL = "</edges>\n</graph>\n</gexf>"


def gexf_lines(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The lines of a directed, dynamic GEXF document as (section, key, line) rows."""
    spells = F.array_join(F.transform("spells", lambda s: F.concat(
        F.lit('<spell start="'), _xsd(s), F.lit('"/>'))), "")
    node_lines = nodes.select(
        F.lit(1).alias("section"), F.col("id").alias("key"),
        F.concat(F.lit('<node id="'), _xml_escape(F.col("id")), F.lit('" label="'),
                 _xml_escape(F.col("label")), F.lit('"><spells>'), spells,
                 F.lit("</spells></node>")).alias("line"))
    edge_lines = edges.select(
        F.lit(3).alias("section"), F.lpad(F.col("line_id").cast("string"), 20, "0").alias("key"),
        F.concat(F.lit('<edge id="'), F.col("line_id").cast("string"), F.lit('" source="'),
                 _xml_escape(F.col("src")), F.lit('" target="'), _xml_escape(F.col("dst")),
                 F.lit('" label="'), _xml_escape(F.col("label")), F.lit('" start="'),
                 _xsd(F.col("start")), F.lit('"><attvalues><attvalue for="0" value="'),
                 _xml_escape(F.col("pmid")), F.lit('"/><attvalue for="1" value="'),
                 _xml_escape(F.col("term")), F.lit('"/></attvalues></edge>')).alias("line"))
    spark = nodes.sparkSession
    frame = spark.createDataFrame([(0, "", GEXF_HEAD), (2, "", GEXF_MIDDLE), (4, "", GEXF_TAIL)],
                                  "section int, key string, line string")
    return frame.unionByName(node_lines).unionByName(edge_lines)


def write_gexf(nodes: DataFrame, edges: DataFrame, path: str) -> None:
    """Write the GEXF document as ordered text parts; concatenated in name order they form one file.

    A global sort on (section, key) range-partitions the lines, so the parts are
    written in parallel and part i holds only lines that precede those of part i+1.
    """
    gexf_lines(nodes, edges).orderBy("section", "key").select("line").write.mode("overwrite").text(path)
