"""A Merkle manifest of a table of documents, and its check by a recursive query.

Every row is a leaf. The leaves of a source, in order of doc_id, are hashed
together in runs of 16, the results again, until one digest stands for the
source; the digests of the sources are folded into the root in the same way.

The levels are stored as rows that name their parent. A recursive query then
climbs from the leaves to the root. It starts from what the documents hold when
they are checked and meets the stored siblings on the way, so a document that was
changed arrives at another root. The leaves of a run share all siblings above it
and climb in one row, each with its own digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored

WIDTH = 16  # nodes that are hashed together
SIZE = 32  # bytes of a digest
SHARED = 256  # runs that look up the same stored copy of a node
FIELDS = ["doc_id", "source", "lang", "n_chars"]


def leaf_digest(text: Column) -> Column:
    """SHA-256 of a row's fields: each as ``-`` if null, else its length in bytes,
    a colon and its value. Digests are kept as bytes, half as long as text."""
    values = [F.col(name).cast("string") for name in FIELDS] + [text]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values
    ]).cast("binary"), 256))


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _hash(digests: Column) -> Column:
    """The node above the given digests, which are hashed as text."""
    return F.unhex(F.sha2(_text(digests), 256))


def _joined(digests: Column) -> Column:
    """An array of digests as one value, 32 bytes for each."""
    return F.unhex(F.array_join(F.transform(digests, F.hex), ""))


def _replaced(digests: Column, place: Column, by: Column) -> Column:
    """Joined digests with the one at ``place`` exchanged or, for no bytes, left out."""
    return F.concat(F.substring(digests, F.lit(1), place * SIZE), by,
                    F.substring(digests, (place + 1) * SIZE + 1, F.lit(WIDTH * SIZE)))


def _numbered(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 in the given order.

    ``rows`` has a column ``part``: its rows were dealt out in that order, so each
    group's parts follow each other. Rows are counted within a part, and only the
    counts of the parts meet.
    """
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group, "part").agg(F.count("*").alias("n"))
    starts = starts.select(*group, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*group, "part").orderBy(*order)) - 1
    return rows.withColumn("within", within).join(starts, [*group, "part"]).withColumn(
        name, (F.col("start") + F.col("within")).cast("long")).drop("within", "start")


def _leaf_runs(docs: DataFrame, found: Column) -> DataFrame:
    """(tree, level, pos, digest, n, leaves, run, kids): the leaves in runs of 16.
    ``tree`` numbers the sources, ``n`` counts the runs of the source, ``leaves`` its
    leaves. In ``run``, ``found`` is null where a row was found unchanged."""
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("key"), "doc_id",
        leaf_digest(F.col("text")).alias("leaf"), leaf_digest(found).alias("found"),
    ).withColumn("found", F.nullif("found", "leaf")), "leaves")
    dealt = stored(leaves.repartitionByRange("key", "doc_id", "leaf").withColumn("part", F.spark_partition_id()), "leaves")
    trees = _numbered(dealt.groupBy("key").agg(F.min("part").alias("part"), F.count("*").alias("leaves")), [], ["key"], "tree")
    placed = _numbered(dealt, ["key"], ["doc_id", "leaf"], "pos").drop("part").join(trees.drop("part"), "key")
    leaf = F.struct("pos", "doc_id", "leaf", "found")
    runs = placed.groupBy("tree", "leaves", F.floor(F.col("pos") / WIDTH).alias("pos")).agg(
        F.array_sort(F.collect_list(leaf)).alias("run"))
    kids = F.col("kids")
    return stored(runs.withColumn("kids", _joined(F.col("run.leaf"))).select(
        "tree", F.lit(1).alias("level"), "pos", F.when(F.col("leaves") == 1, kids).otherwise(_hash(kids)).alias("digest"),
        F.ceil(F.col("leaves") / WIDTH).alias("n"), "leaves",
        F.transform("run", lambda leaf: leaf.dropFields("pos", "leaf")).alias("run"), "kids",
    ), "runs")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels above ``nodes`` (tree, level, pos, digest, n, weight), each stored.
    The last node of every tree has n = 1."""
    levels = [nodes]
    while (levels[-1].agg(F.max("n")).first()[0] or 1) > 1:
        below = levels[-1].filter("n > 1")
        kid = F.struct("pos", "digest")
        up = below.groupBy("tree", "level", "n", F.floor(F.col("pos") / WIDTH).alias("pos")).agg(
            F.array_sort(F.collect_list(kid)).alias("kids"), F.sum("weight").alias("weight"))
        levels.append(stored(up.withColumn("kids", _joined(F.col("kids.digest"))).select(
            "tree", (F.col("level") + 1).alias("level"), "pos", _hash(F.col("kids")).alias("digest"),
            F.ceil(F.col("n") / WIDTH).alias("n"), "weight", "kids",
        ), "level"))
    return levels


def _id(tree: Column, level: Column, pos: Column) -> Column:
    return F.concat_ws(".", tree, level, pos)


def build(docs: DataFrame, found: Column) -> tuple[DataFrame, DataFrame | None, bytes | None]:
    """The stored tree over ``docs``: its leaf runs, its inner nodes and the root.

    Nodes are linked by ``up`` (the parent's id, null at the root) and ``place``
    (their number among its children). A node that many runs pass on their way is
    stored in several copies, so that no key of the climb's joins is hot. Without
    inner nodes there is no second table, without rows no root.
    """
    runs = _leaf_runs(docs, found)
    trees = _levels(runs.select("tree", "level", "pos", "digest", "n", F.lit(1).alias("weight")))
    tops = trees[0].filter("n = 1")
    for level in trees[1:]:
        tops = tops.union(level.filter("n = 1").select(tops.columns))
    tops = stored(tops, "subroots")
    sources = tops.count()
    if not sources:
        return runs, None, None
    subroots = tops.select(F.lit(-1).alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("pos"), "digest",
                           F.lit(sources).cast("long").alias("n"), "weight")
    crown = _levels(subroots)
    root = crown[-1].filter("n = 1").first()["digest"]

    tree, level, pos, n = (F.col(c) for c in ("tree", "level", "pos", "n"))
    above = F.when(n > 1, _id(tree, level + 1, F.floor(pos / WIDTH))).when(
        (tree >= 0) & (F.lit(sources) > 1), _id(F.lit(-1), F.lit(1), F.floor(tree / WIDTH)))
    link = [_id(tree, level, pos).alias("id"), above.alias("up"), (F.when(n > 1, pos).otherwise(tree) % WIDTH).cast("int").alias("place")]
    inner = None
    for nodes in trees[1:] + crown[1:]:
        nodes = nodes.select(*link, "digest", "kids", "weight")
        inner = nodes if inner is None else inner.union(nodes)
    runs = runs.select(*link, "digest", "leaves", "run", "kids")
    if inner is None:  # a single run is the whole tree
        return runs.withColumn("copies", F.lit(1)), None, root
    copies = F.ceil(F.col("weight") / SHARED).cast("int")
    parents = inner.select(F.col("id").alias("up"), copies.alias("copies"))
    ladder = inner.join(parents, "up", "left").withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    return runs.join(parents, "up", "left"), stored(ladder.drop("weight"), "ladder"), root


# Climbs from every leaf run to the root. ``folded`` holds a digest for each leaf of
# the run, ``above`` the siblings met so far, from left to right and level by level.
CLIMB = """
WITH RECURSIVE climb(id, up, place, copies, subroot, folded, above) AS (
  SELECT id, up, place, copies, digest, folded, X'' FROM {runs}
  UNION ALL
  SELECT c.id, n.up, n.place, n.copies, IF(n.id LIKE '-%', c.subroot, n.digest),
    transform(c.folded, d -> unhex(sha2(lower(hex(
      substring(n.kids, 1, c.place * 32) || d || substring(n.kids, c.place * 32 + 33))), 256))),
    c.above || substring(n.kids, 1, c.place * 32) || substring(n.kids, c.place * 32 + 33)
  FROM climb c JOIN {ladder} n ON n.id = c.up AND n.copy = pmod(xxhash64(c.id), c.copies)
)
SELECT id, subroot, folded, above FROM climb WHERE up IS NULL
"""


def verify(docs: DataFrame, found: Column) -> DataFrame:
    """Check every row of ``docs`` against the manifest of the table.

    Takes doc_id, source, lang, n_chars and text; other columns are ignored.
    ``found`` is the text as it is found when the table is checked. Returns per
    row: doc_id, leaf, subroot, root (of the unchanged table), proof_sha256 (of all
    siblings on the way to the root), folded_root (what the row found leads to) and
    verified. Any field may be null; equal rows are leaves of their own. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    runs, ladder, root = build(docs, found)
    if root is None:
        text = F.lit(None).cast("string")
        return docs.limit(0).select("doc_id", *[text.alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")],
                                    F.lit(None).cast("boolean").alias("verified"))
    kids, nothing = F.col("kids"), F.lit(b"")
    leaf = lambda i: F.substring(kids, i * SIZE + 1, F.lit(SIZE))
    held = F.transform("run", lambda row, i: F.coalesce(row["found"], leaf(i)))
    start = runs.select("id", "up", "place", "copies", "digest", F.when(F.col("leaves") == 1, held).otherwise(
        F.transform(held, lambda d, i: _hash(_replaced(kids, i, d)))).alias("folded"))
    if ladder is None:
        arrived = start.select("id", F.col("digest").alias("subroot"), "folded", nothing.alias("above"))
    else:
        spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
        arrived = spark.sql(CLIMB, runs=start, ladder=ladder)
    each = runs.select("id", "run", "kids").join(arrived, "id").select("*", F.posexplode("run").alias("i", "row"))
    i, folded = F.col("i"), F.col("folded")[F.col("i")]
    return each.select(
        "row.doc_id", _text(leaf(i)).alias("leaf"), _text(F.col("subroot")).alias("subroot"), _text(F.lit(bytes(root))).alias("root"),
        F.sha2(_text(F.concat(_replaced(kids, i, nothing), "above")), 256).alias("proof_sha256"),
        _text(folded).alias("folded_root"), (folded == F.lit(bytes(root))).alias("verified"),
    )
