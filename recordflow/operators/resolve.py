"""Entity resolution: link rows that share a phone or an email, find the
transitive closure, and number the resulting persons.

Rows become graph nodes identified by a 64-bit ``ord`` that sorts like
(source priority, row_pos). Keys never compare across types, so an email text
equal to some phone never links.

Scale notes:

- ``match_edges`` blocks on the key: a key on k rows makes k - 1 edges to its
  earliest row, never k^2 pairs. The per-key minimum is a partial aggregation.
- ``connected_components`` alternates the large-star and small-star steps of
  Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
  which needs O(log^2 n) rounds even on long chains. Each step is written
  to the shared checkpoint folder, so lineage stays short and a lost
  executor costs at most one step.
- A hot key (a placeholder phone on a third of all rows) becomes one node of
  huge degree. Minimums are partial aggregates. Beyond :data:`HUB_EDGES` edges
  they are stored before they are joined back: adaptive execution splits a skewed
  join only where both sides come straight from a shuffle, which an aggregate on
  the join key does not.
- Most nodes hang on their person by a single link. They take the label of the
  node they hang on at the end, so the rounds only move the links between groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.conform import DEFAULT_LABELS, SourceLabels
from recordflow.operators.numbering import dense_index
from recordflow.sources.scratch import materialize

# Upper bits of ``ord`` hold the source rank, the lower 58 bits the row_pos.
ORD_SHIFT = 58
MAX_ROUNDS = 200
HUB_EDGES = 1_000_000
KEY_TYPES = ("phone", "email")


def node_ord(source_rank: int, row_pos: Column) -> Column:
    """Sortable node id of a row; fails the job for a row_pos out of range."""
    ok = (row_pos >= 0) & (row_pos < F.lit(1 << ORD_SHIFT))
    return F.when(ok, F.lit(source_rank << ORD_SHIFT) + row_pos).otherwise(
        F.raise_error(F.lit("row_pos outside [0, 2^58) cannot be ordered")).cast("long"))


def stack_sources(applicants: DataFrame, workers: DataFrame, contacts: DataFrame,
                  labels: SourceLabels = DEFAULT_LABELS) -> DataFrame:
    """One row per conformed row: ``row_id, source, ord, row_pos, email,
    phone, name, city, skills`` with null for a field a source lacks."""
    def part(df, label, rank, has_email, has_phone, has_skills):
        return df.select(
            "row_id", F.lit(label).alias("source"),
            node_ord(rank, F.col("row_pos")).alias("ord"), "row_pos",
            (F.col("email") if has_email else F.lit(None).cast("string")).alias("email"),
            (F.col("phone") if has_phone else F.lit(None).cast("string")).alias("phone"),
            "name", "city",
            (F.col("skills") if has_skills else F.array().cast("array<string>")).alias("skills"))
    return (part(applicants, labels.applicants, 0, True, True, True)
            .unionByName(part(workers, labels.workers, 1, True, False, True))
            .unionByName(part(contacts, labels.contacts, 2, False, True, False)))


def node_keys(nodes: DataFrame) -> DataFrame:
    """Unpivot nodes to one row per non-null key: ``ord, row_id, source,
    key_type, key``."""
    parts = [nodes.where(F.col(k).isNotNull())
             .select("ord", "row_id", "source", F.lit(k).alias("key_type"), F.col(k).alias("key"))
             for k in KEY_TYPES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_stats(keys: DataFrame) -> DataFrame:
    """Per (key_type, key): earliest node (``first_ord``, ``first_row_id``),
    node count ``n_rows`` and distinct sources ``n_sources``."""
    return (keys.groupBy("key_type", "key")
            .agg(F.min(F.struct("ord", "row_id")).alias("first"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.size(F.collect_set("source")).alias("n_sources"))
            .select("key_type", "key", F.col("first.ord").alias("first_ord"),
                    F.col("first.row_id").alias("first_row_id"), "n_rows", "n_sources"))


def _key_links(keys: DataFrame, node: Column, cap: int | None) -> DataFrame:
    """The rows of ``keys`` that aren't the earliest of their key, with the earliest as
    ``first``. ``node`` is what sorts and names a row."""
    shared = F.col("n_rows") > 1
    if cap is not None:
        shared &= F.col("n_rows") <= cap
    firsts = materialize(keys.groupBy("key_type", "key")
                         .agg(F.min(node).alias("first"), F.count(F.lit(1)).alias("n_rows"))
                         .where(shared).drop("n_rows"), "shared_keys")
    return keys.join(firsts, ["key_type", "key"]).where(node != F.col("first"))


def match_edges(nodes: DataFrame, cap: int | None = None) -> DataFrame:
    """One edge per node and key type to the earliest node carrying the same
    key: ``row_id, ord, first_row_id, first_ord, key_type``. Keys on more
    than ``cap`` nodes make no edges when a cap is given."""
    return (_key_links(node_keys(nodes), F.struct("ord", "row_id"), cap)
            .select("row_id", "ord", F.col("first.row_id").alias("first_row_id"),
                    F.col("first.ord").alias("first_ord"), "key_type"))


def _large_star(edges: DataFrame, hubs: bool) -> DataFrame:
    """Link every neighbour v > u of each node u to the smallest node of
    u's neighbourhood."""
    both = (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
            .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))))
    low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    low = materialize(low, "large_star") if hubs else low
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame, hubs: bool) -> DataFrame:
    """Point each node's larger neighbours, and the node itself, at the
    smallest of them."""
    low = edges.groupBy("src").agg(F.min("dst").alias("m"))
    low = materialize(low, "small_star") if hubs else low
    moved = (edges.join(low, "src").where(F.col("dst") != F.col("m"))
             .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
    return moved.unionByName(low.select("src", F.col("m").alias("dst"))).distinct()


def _shape(edges: DataFrame) -> tuple[bool, int]:
    """Whether the edges form a star forest, in which every node has at most one
    outgoing edge and none that is pointed at has any, so that every edge ends at a
    root; and the most edges of any node."""
    roles = (edges.select(F.col("src").alias("x"), F.lit(1).alias("out"))
             .unionByName(edges.select(F.col("dst").alias("x"), F.lit(0).alias("out"))))
    row = (roles.groupBy("x").agg(F.sum("out").alias("out"), F.count(F.lit(1)).alias("all"))
           .agg(F.count_if((F.col("out") > 0) & (F.col("all") > 1)).alias("bad"), F.max("all").alias("most")).first())
    return row["bad"] == 0, row["most"] or 0


def _links_between_groups(links: DataFrame) -> DataFrame:
    """The links whose larger node has another link too."""
    ends = links.select("src").unionAll(links.select("dst"))
    joined = ends.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("src")
    return links.join(joined, "src", "left_semi")


def _star_forest(current: DataFrame, max_rounds: int, stats: dict | None) -> DataFrame:
    """The stored edges turned into stars around each component's smallest node."""
    for rounds in range(max_rounds + 1):
        stars, most = _shape(current)
        if stars:
            if stats is not None:
                stats["rounds"] = rounds
            return current
        if rounds < max_rounds:
            hubs = most > HUB_EDGES
            current = materialize(
                _small_star(materialize(_large_star(current, hubs), "components"), hubs), "components")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS,
                         stats: dict | None = None) -> DataFrame:
    """Label every node of an edge between two different nodes in ``edges``
    (columns ``src``, ``dst``; undirected) with the smallest node of its
    component: ``node, root``. Self-loops are ignored.

    A node with one link, to a smaller node, can't be its component's smallest and
    joins nothing else: it is set aside and later takes that node's root. Over the other
    links, large-star and small-star steps alternate until the edges form a star
    forest, each star pointing at its component's smallest node. Raises when
    that fixpoint is not reached within ``max_rounds``; a partial clustering
    is never returned. ``stats["rounds"]`` receives the rounds used."""
    links = materialize(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(), "components")
    stars = _star_forest(materialize(_links_between_groups(links), "components"), max_rounds, stats)
    inner = stars.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    outer = (links.join(inner.select(F.col("node").alias("src")), "src", "left_anti")
             .join(inner.select(F.col("node").alias("dst"), "root"), "dst", "left")
             .select(F.col("src").alias("node"), F.coalesce("root", "dst").alias("root")))
    labels = inner.unionByName(outer)
    return labels.unionByName(labels.select("root").distinct().select(F.col("root").alias("node"), "root"))


def resolve_entities(nodes: DataFrame, cap: int | None = None,
                     max_rounds: int = MAX_ROUNDS, stats: dict | None = None) -> DataFrame:
    """Cluster label of every node, stored once: ``ord, row_id, source, root`` where
    ``root`` is the ord of the cluster's earliest node. Nodes without a
    shared key are clusters alone."""
    keys = node_keys(nodes).select("ord", "key_type", "key")
    edges = _key_links(keys, F.col("ord"), cap).select(F.col("ord").alias("src"), F.col("first").alias("dst"))
    labels = connected_components(edges, max_rounds, stats).where("node != root")
    return materialize(nodes.select("ord", "row_id", "source")
                       .join(labels.withColumnRenamed("node", "ord"), "ord", "left")
                       .withColumn("root", F.coalesce("root", "ord")), "resolved")


def person_id(rank: Column, width: int = 4) -> Column:
    """``P`` and the 1-based rank, zero-padded to ``width`` digits (never cut)."""
    return F.format_string(f"P%0{width}d", rank)


def number_persons(resolved: DataFrame) -> DataFrame:
    """One row per cluster: ``root``, ``cluster`` (row_id of its earliest
    node) and ``person_id`` numbered by first appearance."""
    roots = resolved.where(F.col("root") == F.col("ord")).select("root", F.col("row_id").alias("cluster"))
    return (dense_index(roots, ["root"], "idx")
            .select("root", "cluster", person_id(F.col("idx") + 1).alias("person_id")))


def attach_person_ids(resolved: DataFrame, persons: DataFrame) -> DataFrame:
    """Every node with its person: ``ord, row_id, source, root, cluster,
    person_id``. The join is on the cluster root; a giant cluster is a
    skewed key that adaptive execution splits."""
    return resolved.join(persons, "root")


def capped_flags(nodes: DataFrame, cap: int) -> DataFrame:
    """``ord, capped``: whether a node carries a key held by more than ``cap``
    nodes."""
    keys = node_keys(nodes)
    hot = key_stats(keys).where(F.col("n_rows") > cap).select("key_type", "key")
    flagged = keys.join(hot, ["key_type", "key"], "left_semi").select("ord").distinct()
    return (nodes.select("ord").join(flagged.withColumn("capped", F.lit(True)), "ord", "left")
            .select("ord", F.coalesce("capped", F.lit(False)).alias("capped")))


def hot_keys(nodes: DataFrame, min_rows: int) -> DataFrame:
    """Phone and email values carried by at least ``min_rows`` nodes."""
    return (key_stats(node_keys(nodes)).where(F.col("n_rows") >= min_rows)
            .select("key_type", "key", F.col("n_rows").cast("long"),
                    F.col("n_sources").cast("int")))
