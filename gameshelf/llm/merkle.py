"""Build a Merkle manifest for verifying any document against a single published root hash.

Each source has a Merkle tree with its documents as leaves. The roots of those trees (subroots)
are the leaves of a top-level tree. A run is a group of ``fan_out`` consecutive sibling nodes.
Fixed-offset lag and lead columns add each node's neighbours to its row, masking those outside its
run, so the first node of a run can compute the parent hash and every node has its sibling digests.

Windows are partitioned by stretch (a fixed number of runs), never by source alone. Only digests
are propagated bottom-up. Proofs are built top-down and shuffled once per run, not per document.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    sha2,
)

from gameshelf.llm.documents import unwrap_document, wrap_document
from gameshelf.operators.ordering import Ordered
from gameshelf.scratch import stage, stage_with_metrics

FAN_OUT = 16
RUNS_PER_STRETCH = 8
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SIBLING_WINDOW_SPEC = "PARTITION BY tree, stretch ORDER BY run, slot"


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>``.

    Nulls are encoded as ``-`` to distinguish them from empty strings. Values are never
    truncated.
    """
    texts = ((col(f) if isinstance(f, str) else f).cast("string") for f in fields)
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(text, lit("-")) for text in prefixed)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. Only a valid leaf yields the manifest root."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def build_manifest(leaves: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with ``doc_id``, ``source`` and ``leaf``.

    A proof has one step per level up to the root, holding the hex digests of the siblings
    ``before`` and ``after`` the node. The last run of a level is hashed even if it has only one
    node, but the root of a single-leaf tree is the leaf itself.

    Leaves are sorted by id, then digest, and sources by byte order, ascending with nulls first.
    Every row becomes a leaf, including duplicates. Empty input returns no rows. Extra columns are
    carried through, so drop the text first. Existing columns with the output names are overwritten.
    """
    if fan_out < 2:
        raise ValueError("a run must have room for two nodes")
    nodes = wrap_document(
        leaves, tree=col("source"), doc_id=col("doc_id"), digest=col("leaf")
    )
    levels, subroots = _build_levels(
        _assign_node_indices(nodes, "doc_id", "digest"), fan_out
    )

    sources = subroots.selectExpr(
        "0 AS tree", "digest", "tree AS source", "level AS height"
    )
    upper_levels, root = _build_levels(_assign_node_indices(sources, "source"), fan_out)
    empty_proof = (
        "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>) AS proof"
    )
    root = root.withColumn(
        "path", expr(f"struct(digest AS subroot, digest AS root, {empty_proof})")
    )
    subroots = _propagate_proof_paths(upper_levels, root, fan_out).selectExpr(
        "source AS tree",
        "height AS level",
        "struct(digest AS subroot, path.root, path.proof) path",
    )

    with_proofs = _propagate_proof_paths(levels, stage(subroots), fan_out)
    return unwrap_document(
        with_proofs,
        **{name: col(f"path.{name}") for name in ("subroot", "root", "proof")},
    )


def compute_root(leaves: DataFrame, fan_out: int = FAN_OUT) -> str | None:
    """Return the ``build_manifest`` root without building proofs, or None for empty input."""
    if fan_out < 2:
        raise ValueError("a run must have room for two nodes")
    nodes = leaves.selectExpr("source AS tree", "doc_id", "leaf AS digest")
    _, subroots = _build_levels(
        _assign_node_indices(nodes, "doc_id", "digest"), fan_out
    )
    sources = subroots.selectExpr("0 AS tree", "digest", "tree AS source")
    root_row = _build_levels(_assign_node_indices(sources, "source"), fan_out)[
        1
    ].first()
    return root_row and root_row["digest"]


def diff_leaves(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Return the ids whose ``leaf`` values differ between a manifest and a corpus.

    Per id, ``lost`` counts leaves only in ``expected`` and ``gained`` those only in ``found``.
    ``change`` is 'missing' (lost only), 'unlisted' (gained only) or 'altered' (both). Duplicate
    rows are counted individually, and null ids are grouped as one document. No text is shuffled.
    """
    deltas = expected.selectExpr("doc_id", "leaf", "-1 AS sign").union(
        found.selectExpr("doc_id", "leaf", "1")
    )
    change_expr = "CASE WHEN gained = 0 THEN 'missing' WHEN lost = 0 THEN 'unlisted' ELSE 'altered' END"
    return (
        deltas.groupBy("doc_id", "leaf")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .groupBy("doc_id")
        .agg(
            expr("sum(greatest(-surplus, 0)) lost"),
            expr("sum(greatest(surplus, 0)) gained"),
        )
        .selectExpr("doc_id", f"{change_expr} AS change", "lost", "gained")
    )


def _assign_node_indices(nodes: DataFrame, *order: str) -> DataFrame:
    """Assign a zero-based ``index`` within each tree, materialised so that it stays stable."""
    nodes, metrics = stage_with_metrics(nodes, total=count("*"))
    ordered = Ordered.by(nodes, order, within=["tree"], total=metrics["total"])
    return stage(ordered.row_number("index").rows.withColumn("index", col("index") - 1))


def _build_levels(nodes: DataFrame, fan_out: int) -> tuple[list[DataFrame], DataFrame]:
    """Return the levels bottom-up, and each tree's root with the ``level`` of its children."""
    levels, roots = [], []
    while True:
        first_children = _with_siblings(nodes, fan_out).filter("slot = 0")
        parents, metrics = stage_with_metrics(
            first_children.selectExpr(
                "tree",
                "run AS index",
                "if(last_index = 0, digest, sha2(digest || after, 256)) AS digest",
                f"last_index < {fan_out} AS is_top",
            ),
            unfinished=count_if(~col("is_top")),
        )
        roots.append(
            parents.filter("is_top").selectExpr(
                "tree", "digest", f"{len(levels)} AS level"
            )
        )
        levels.append(nodes)
        if not metrics["unfinished"]:
            return levels, reduce(DataFrame.union, roots)
        nodes = parents.filter("NOT is_top").drop("is_top")


def _propagate_proof_paths(
    levels: list[DataFrame], roots: DataFrame, fan_out: int
) -> DataFrame:
    """Propagate each root's ``path`` down to its leaves, prepending one proof step per level."""
    extended_proof = "if(last_index = 0, above.proof, array_prepend(above.proof, struct(before, after)))"
    path = col("above").withField("proof", expr(extended_proof)).alias("path")
    with_paths = None
    for level, nodes in reversed(list(enumerate(levels))):
        parents = roots.filter(f"level = {level}").selectExpr(
            "tree", "0L AS run", "path"
        )
        if with_paths is not None:
            parents = parents.union(with_paths.select("tree", "index", "path"))
        with_paths = _with_siblings(nodes, fan_out, parents).select(
            *nodes.columns, path
        )
    return with_paths


def _with_siblings(
    nodes: DataFrame, fan_out: int, parents: DataFrame | None = None
) -> DataFrame:
    """Add the sibling digests ``before`` and ``after`` each node, and its stretch's ``last_index``.

    Each row of ``parents`` sorts ahead of its run, and its path is forward-filled as ``above``.
    """
    df = nodes.selectExpr(
        "*", f"index div {fan_out} AS run", f"index % {fan_out} AS slot"
    )
    offsets = range(1, fan_out)
    window_exprs = [
        *(
            f"lag(digest, {k}) OVER ({_SIBLING_WINDOW_SPEC}) AS lag_{k}"
            for k in offsets
        ),
        *(
            f"lead(digest, {k}) OVER ({_SIBLING_WINDOW_SPEC}) AS lead_{k}"
            for k in offsets
        ),
        f"max(index) OVER ({_SIBLING_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        " AS last_index",
    ]
    if parents is not None:
        df = df.unionByName(parents, allowMissingColumns=True)
        window_exprs.append(
            f"last(path, true) OVER ({_SIBLING_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING) AS above"
        )
    before = ", ".join(f"if(slot >= {k}, lag_{k}, '')" for k in reversed(offsets))
    after = ", ".join(f"if(slot + {k} < run_length, lead_{k}, '')" for k in offsets)
    return (
        df.withColumn("stretch", expr(f"run div {RUNS_PER_STRETCH}"))
        .selectExpr("*", *window_exprs)
        .filter("slot IS NOT NULL")
        .withColumn(
            "run_length", expr(f"least({fan_out}, last_index + 1 - run * {fan_out})")
        )
        .selectExpr("*", f"concat({before}) AS before", f"concat({after}) AS after")
    )
