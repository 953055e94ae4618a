"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Every row becomes a leaf, the SHA-256 of its columns. Within each group the leaves, in order
of their id, form a hash tree: every two neighbours give the digest of their joined hex texts,
a last one without a neighbour its own, until one is left. The top digests of all groups, in
order of the group, form one more tree, whose top is the root.

The tree is stored as node rows linked to their parents. A row covers a page of up to eight
tree levels: its path holds the sibling digests from the node up to the top of the page, which
is the node's parent row. So a tree over a billion rows is stored in four steps, and a proof
is read in as many. ``verify_rows`` climbs from each row's leaf to the root with a recursive
query, folding the digest of the row as it is now with the stored siblings: a changed row gives
another root, and nothing but its own proof is needed to see that.

Null columns have a digest text of their own, so null and empty text differ. Rows that share an
id are matched to their leaves in order of their digests. Rows that the manifest doesn't hold
are not verified and have no proof; an empty table has neither nodes nor rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilekit.operators.numbering import dense_number
from profilekit.session import fresh_path
from profilekit.sources.files import stored

PAGE_LEVELS = 8
_PAGE = 1 << PAGE_LEVELS
TOP_TREE = -1


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 (hex) of the columns in order: ``-`` for null, else byte length, ``:`` and the value as text."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _joined(level: Column) -> Column:
    """The tree level above: the digest of every two neighbours."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: F.sha2(F.concat(level[2 * i], F.coalesce(F.get(level, 2 * i + 1), F.lit(""))), 256))


def _store_level(nodes: DataFrame, level: int, path: str) -> DataFrame:
    """Write the rows of one stored level: nodes (tree, place, id, digest, nodes of the tree there)."""
    page = nodes.groupBy("tree", "nodes", F.shiftright("place", PAGE_LEVELS).alias("page")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", "id"))).alias("members"))
    last = F.col("nodes") <= _PAGE
    page = page.withColumns({"level0": F.col("members.digest"), "last": last})
    for n in range(PAGE_LEVELS):
        below = F.col(f"level{n}")
        page = page.withColumn(f"level{n + 1}", F.when(last & (F.size(below) == 1), below).otherwise(_joined(below)))

    def linked(member: Column, i: Column) -> Column:
        hops = []
        for n in range(PAGE_LEVELS):
            digests, at = F.col(f"level{n}"), F.floor(i / (1 << n)).cast("int")
            left = F.when(at % 2 == 1, F.unhex(F.get(digests, at - 1)))
            right = F.when(at % 2 == 0, F.unhex(F.get(digests, at + 1)))
            hops.append(F.when(~(last & (F.size(digests) == 1)), F.struct(left.alias("left"), right.alias("right"))))
        top = F.when(i == 0, F.col(f"level{PAGE_LEVELS}")[0])
        return F.struct(member["place"].alias("place"), member["id"].alias("id"), F.unhex(member["digest"]).alias("digest"),
                        F.filter(F.array(*hops), lambda hop: hop.isNotNull()).alias("path"), top.alias("top"))

    rows = page.select("tree", "nodes", "last", "page", F.inline(F.transform("members", linked)))
    up = {"up_tree": F.when(~F.col("last"), F.col("tree")).when(F.col("tree") != TOP_TREE, TOP_TREE),
          "up_level": F.when(~F.col("last"), level + 1).when(F.col("tree") != TOP_TREE, 0),
          "up_place": F.when(~F.col("last"), F.col("page")).when(F.col("tree") != TOP_TREE, F.col("tree"))}
    return stored(rows.withColumns(up).withColumn("level", F.lit(level)), path)


def _store_trees(nodes: DataFrame, path: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the given trees, and the top digest of each tree."""
    levels, tops = [], []
    while True:
        rows = _store_level(nodes, len(levels), f"{path}/level={len(levels)}")
        levels.append(rows)
        tops.append(rows.where("last AND top IS NOT NULL").select("tree", F.col("top").alias("digest")))
        if rows.where("NOT last").isEmpty():
            break
        above = F.floor((F.col("nodes") + _PAGE - 1) / _PAGE)
        nodes = rows.where("NOT last AND top IS NOT NULL").select(
            "tree", F.col("page").alias("place"), F.lit(None).cast(rows.schema["id"].dataType).alias("id"),
            F.col("top").alias("digest"), above.alias("nodes"))
    everything, top = levels[0], tops[0]
    for more, more_tops in zip(levels[1:], tops[1:]):
        everything, top = everything.unionByName(more), top.unionByName(more_tops)
    return everything, top


def build_manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "lang",
                   path: str | None = None) -> DataFrame:
    """Write the node rows of all trees under ``path`` (default: a new folder of the shared work
    folder) and return them. The root is the ``top`` of the top tree's last level."""
    path = path or fresh_path(docs.sparkSession, "manifest")
    leaves = stored(docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), row_digest(columns).alias("digest")),
                    f"{path}/leaves")
    placed = dense_number(leaves, [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest").asc()],
                          name="at", start=0)
    sizes = stored(placed.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("nodes")), f"{path}/sizes")
    groups = stored(dense_number(sizes, [F.col("group").asc_nulls_first()], name="tree", start=0), f"{path}/groups")
    named = groups.withColumnRenamed("group", "name")
    nodes = placed.join(named, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("at") - F.col("first")).alias("place"), "id", "digest", "nodes")
    rows, tops = _store_trees(nodes, f"{path}/groups-trees")
    top_nodes = tops.select(
        F.lit(TOP_TREE).cast("long").alias("tree"), F.col("tree").alias("place"),
        F.lit(None).cast(leaves.schema["id"].dataType).alias("id"), "digest", F.lit(groups.count()).alias("nodes"))
    top_rows, _ = _store_trees(top_nodes, f"{path}/top-tree")
    return rows.unionByName(top_rows)


_FOLD = """aggregate(n.path, {digest}, (h, s) -> unhex(sha2(concat(
    coalesce(lower(hex(s.left)), ''), lower(hex(h)), coalesce(lower(hex(s.right)), '')), 256)))"""
_SIBLINGS = "aggregate(n.path, {before}, (b, s) -> concat(b, coalesce(s.left, X''), coalesce(s.right, X'')))"

CLIMB_SQL = f"""
WITH RECURSIVE climb (id, tree, leaf, up_tree, up_level, up_place, folded, siblings) AS (
  SELECT c.id, n.tree, n.digest, n.up_tree, n.up_level, n.up_place,
         {_FOLD.format(digest="c.digest")}, {_SIBLINGS.format(before="X''")}
  FROM {{claims}} c LEFT JOIN {{leaves}} n ON c.id <=> n.id AND c.copy = n.copy
  UNION ALL
  SELECT c.id, c.tree, c.leaf, n.up_tree, n.up_level, n.up_place,
         {_FOLD.format(digest="c.folded")}, {_SIBLINGS.format(before="c.siblings")}
  FROM climb c JOIN {{nodes}} n ON c.up_tree = n.tree AND c.up_level = n.level AND c.up_place = n.place
)
SELECT id, tree, leaf, folded, siblings FROM climb WHERE up_tree IS NULL LIMIT ALL
"""


def verify_rows(docs: DataFrame, manifest: DataFrame, columns: Sequence[str], id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its stored ``leaf``, the ``subroot`` of its group, the ``root``,
    ``proof_sha256`` over its siblings, ``folded_root`` from the row as it is now, and ``verified``."""
    copy = F.row_number().over(Window.partitionBy("id").orderBy("digest")).alias("copy")
    claims = docs.select(F.col(id_col).alias("id"), F.unhex(row_digest(columns)).alias("digest")).select("*", copy)
    leaves = manifest.where((F.col("tree") != TOP_TREE) & (F.col("level") == 0)).select("*", copy)
    nodes = manifest.where((F.col("tree") == TOP_TREE) | (F.col("level") > 0))
    climbed = docs.sparkSession.sql(CLIMB_SQL, claims=claims, leaves=leaves, nodes=nodes)
    tops = manifest.where("last AND top IS NOT NULL")
    subroots = tops.where(F.col("tree") != TOP_TREE).select("tree", F.col("top").alias("subroot"))
    root = tops.where(F.col("tree") == TOP_TREE).select("top").scalar()

    def text(name: str) -> Column:
        return F.lower(F.hex(name))

    return climbed.join(subroots, "tree", "left").select(
        F.col("id").alias(id_col), text("leaf").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(text("siblings"), 256).alias("proof_sha256"), text("folded").alias("folded_root"),
        F.coalesce(text("folded") == root, F.lit(False)).alias("verified"))
