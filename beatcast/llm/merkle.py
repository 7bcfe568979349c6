"""Merkle manifests: one digest that vouches for a whole corpus, and proofs for its documents.

Every document is a leaf. The leaves of a group (a language) stand in doc_id order, and
every eight consecutive nodes hash to their parent until one is left, the group's subroot;
the subroots hash to the root in the same way. A document's proof is the path of sibling
digests from its leaf to the root.

One aggregation per level spreads each parent's children into eight columns. Their
concatenation hashes to the parent, and leaving out a child's own column gives its
siblings. Paths are handed down the same tables, so a leaf never meets more than its own
run and the path that it shares with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.llm.positions import with_positions
from beatcast.llm.tables import corpus_table, stored

FANOUT = 8
# The columns that a leaf vouches for, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<left:string,right:string>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated parts, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of values that keeps apart where one ends and the next begins; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _runs(nodes: DataFrame) -> DataFrame:
    """Rows (of, total, parent, c0 .. c7): the children of every parent, one column for each slot."""
    slots = [
        F.max(F.when(F.col("position") % FANOUT == slot, F.struct("digest", "about"))).alias(f"c{slot}") for slot in range(FANOUT)
    ]
    parent = F.floor(F.col("position") / FANOUT).alias("parent")
    return nodes.where("total > 1").groupBy("of", "total", parent).agg(*slots)


def _children(runs: DataFrame, above: DataFrame) -> DataFrame:
    """Every child of ``runs`` with its path; ``above`` has the paths of their parents.

    A group's last parent is its top, and ``is_top`` tells tops from inner nodes.
    """
    above = above.select(F.col("of").alias("above_of"), F.col("position").alias("above_position"), "path", "subroot", "root", "is_top")
    found = runs.join(
        above,
        F.col("of").eqNullSafe(F.col("above_of"))
        & (F.col("parent") == F.col("above_position"))
        & ((F.col("total") <= FANOUT) == F.col("is_top")),
    )
    digests = [F.col(f"c{slot}.digest") for slot in range(FANOUT)]
    children = [
        F.when(
            F.col(f"c{slot}").isNotNull(),
            F.struct(
                (F.col("parent") * FANOUT + slot).alias("position"),
                F.col(f"c{slot}.digest").alias("digest"),
                F.col(f"c{slot}.about").alias("about"),
                F.struct(F.concat_ws("", *digests[:slot]).alias("left"), F.concat_ws("", *digests[slot + 1 :]).alias("right")).alias("step"),
            ),
        )
        for slot in range(FANOUT)
    ]
    child = found.select("of", "path", "subroot", "root", F.explode(F.array_compact(F.array(*children))).alias("child"))
    path = F.concat(F.array("child.step"), "path").alias("path")
    return child.select("of", "child.position", "child.digest", "child.about", path, "subroot", "root")


def _climb(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, and the nodes (of, digest) that remain of each group."""
    levels, tops = [], [nodes.where("total = 1").select("of", "digest")]
    for _ in range(height):
        levels.append(stored(_runs(nodes), "manifest-level"))
        nodes = levels[-1].select(
            "of",
            F.col("parent").alias("position"),
            F.ceil(F.col("total") / FANOUT).alias("total"),
            F.sha2(F.concat_ws("", *(f"c{slot}.digest" for slot in range(FANOUT))), 256).alias("digest"),
            F.lit(None).cast("string").alias("about"),
        )
        tops.append(nodes.where("total = 1").select("of", "digest"))
    top = tops[0]
    for more in tops[1:]:
        top = top.unionByName(more)
    return levels, top


def _height(nodes: DataFrame) -> int:
    """Levels above the largest group's nodes."""
    total, height = nodes.agg(F.max("total")).first()[0] or 0, 0
    while total > 1:
        total, height = -(-total // FANOUT), height + 1
    return height


def _descend(levels: list[DataFrame], tops: DataFrame, nodes: DataFrame) -> DataFrame:
    """Paths of all ``nodes``, from those of their groups' tops (of, path, subroot, root)."""
    found = nodes.where("total = 1").join(tops.withColumnRenamed("of", "top"), F.col("of").eqNullSafe(F.col("top")))
    found = found.select("of", "position", "digest", "about", "path", "subroot", "root")
    tops = tops.withColumns({"position": F.lit(0).cast("long"), "is_top": F.lit(True)})
    above = tops
    for depth, runs in reversed(list(enumerate(levels))):
        children = _children(runs, above)
        if not depth:
            return found.unionByName(children)
        inner = children.drop("digest", "about").withColumn("is_top", F.lit(False))
        above = stored(inner, "manifest-paths").unionByName(tops)
    return found


def merkle_paths(leaves: DataFrame) -> DataFrame:
    """Rows (of, position, digest, about, path, subroot, root) for leaves (of, position, total, digest, about).

    ``path`` holds for every level from the leaf up the sibling digests to the left and to
    the right of the node that leads to the leaf. ``about`` is handed through.
    """
    levels, subroots = _climb(leaves, _height(leaves))
    # The subroots are the leaves of one more tree, in the order of their groups.
    subroots = subroots.select(F.lit("").alias("all"), F.col("of").alias("group"), "digest")
    subroots = with_positions(subroots, "all", "group").select(
        F.col("all").alias("of"), "position", "total", "digest", F.struct("group").alias("about")
    )
    subroots = stored(subroots, "manifest-subroots")
    upper, root = _climb(subroots, _height(subroots))
    nothing = F.array().cast(f"array<{STEP}>")
    root = root.select("of", nothing.alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    tops = _descend(upper, root, subroots).select(
        F.col("about.group").alias("of"), "path", F.col("digest").alias("subroot"), "root"
    )
    return _descend(levels, stored(tops, "manifest-tops"), leaves)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def dataset_manifest(docs: DataFrame, note: Column | None = None) -> DataFrame:
    """Rows (doc_id, leaf, subroot, root, path, note), one per document: its entry in the manifest.

    Documents are grouped by ``lang`` (null is a group, and the first) and ordered by doc_id,
    null first; documents that share a doc_id follow each other by digest, and repeated rows
    are leaves of their own. Null and empty values have different digests. ``note`` is a
    string worked out from the document and carried along. An empty table has no rows here.
    """
    leaves = docs.select(
        F.col("lang").cast("string").alias("of"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(*(F.col(name) for name in FIELDS)).alias("digest"),
        (F.lit(None).cast("string") if note is None else note).alias("note"),
    )
    # Finding the ranges reads the rows once more, which should not hash the texts again.
    leaves = with_positions(stored(leaves, "leaf-digests"), "of", "doc_id", "digest")
    leaves = stored(leaves.select("of", "position", "total", "digest", F.struct("doc_id", "note").alias("about")), "manifest-leaves")
    return merkle_paths(leaves).select("about.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "about.note")


def tampered_leaf() -> Column:
    """Leaf of a document whose capital letters A-Z were lowered, for a third of the documents."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", upper, upper.lower())
    changed = leaf_digest(*(lowered if name == "text" else F.col(name) for name in FIELDS))
    return F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, changed)


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether a tampered copy is found out.

    A third of the documents are lower-cased after the manifest was made; their digests no
    longer lead to its root, unless they had no capital letter.
    """
    manifest = dataset_manifest(corpus_table(spark, data_dir, "documents"), tampered_leaf())
    folded = manifest.withColumn("folded_root", folded_root(F.coalesce("note", "leaf"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
