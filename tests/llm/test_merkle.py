"""Test the manifest against a pure-Python reference Merkle tree."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr, lit

from gameshelf.llm import jobs, merkle
from gameshelf.llm.merkle import (
    DOCUMENT_FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from tests.helpers import get_executed_plan, sort_rows, collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, read_sample_rows

COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(*fields):
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def compute_root_and_proofs(nodes, fan_out):
    node_indices = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, node_index in enumerate(node_indices):
            node_indices[leaf_index], offset = divmod(node_index, fan_out)
            siblings = sibling_groups[node_indices[leaf_index]]
            before = "".join(siblings[:offset])
            after = "".join(siblings[offset + 1 :])
            proofs[leaf_index].append({"before": before, "after": after})
        nodes = [digest(*siblings) for siblings in sibling_groups]
    return nodes[0], proofs


def reference_manifest(leaves, fan_out=16):
    """Return the expected ``COLUMNS`` values for each (source, doc_id, leaf) tuple."""
    entries_by_source = defaultdict(list)
    for source, *entry in sort_rows(leaves):
        entries_by_source[source].append(entry)
    subtrees = [
        compute_root_and_proofs([leaf for _, leaf in entries], fan_out)
        for entries in entries_by_source.values()
    ]
    root, subroot_proofs = compute_root_and_proofs(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return sort_rows(
        (*entry, subroot, root, proof + subroot_proof)
        for entries, (subroot, proofs), subroot_proof in zip(
            entries_by_source.values(), subtrees, subroot_proofs
        )
        for entry, proof in zip(entries, proofs)
    )


def make_manifest_df(spark, leaves, fan_out=16):
    leaves_df = spark.createDataFrame(
        leaves, "source STRING, doc_id BIGINT, leaf STRING"
    )
    return build_manifest(leaves_df.repartition(3), fan_out)


def test_sample_manifest_matches_reference(spark, sample_dir):
    leaves = [
        (
            row["source"],
            row["doc_id"],
            hash_leaf(*(row[name] for name in DOCUMENT_FIELDS)),
        )
        for row in read_sample_rows(sample_dir)
    ]
    result_df = jobs.manifest_documents(spark, sample_dir)
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_manifest(leaves)
    assert not re.search("Python|Join|SinglePartition", get_executed_plan(result_df))


def test_handles_varying_tree_heights_and_source_spanning_chunks(spark):
    source_sizes = {
        None: 1,
        "": 2,
        "a": 16,
        "b": 17,
        "z": 256,
        "é": 257,
        "￿": 1,
        "😀": 8_193,
    }
    leaves = [
        (s, 5 * n - 9, hash_leaf(s, n))
        for s, size in source_sizes.items()
        for n in range(size)
    ]
    assert collect_sorted_rows(
        make_manifest_df(spark, leaves), *COLUMNS
    ) == reference_manifest(leaves)


def test_handles_many_sources_with_null_and_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(merkle, "RUNS_PER_STRETCH", 2)
    leaves = [
        (f"s{n % 28}", [None, 1, n][n % 3], hash_leaf(n % 140)) for n in range(420)
    ]
    leaves += leaves[:9]
    assert collect_sorted_rows(
        make_manifest_df(spark, leaves, 3), *COLUMNS
    ) == reference_manifest(leaves, 3)


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    leaf = hash_leaf("only")
    assert collect_sorted_rows(make_manifest_df(spark, [("a", 1, leaf)]), *COLUMNS) == [
        (1, leaf, leaf, leaf, [])
    ]
    assert make_manifest_df(spark, []).isEmpty()


def test_proof_verifies_only_unmodified_text(spark):
    texts = [*EDGE_CASE_TEXTS, "-", "x" * 3_000_000]
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id BIGINT, text STRING"
    )
    extra_columns = (
        lit(name).alias(name)
        for name in [*CONFLICTING_COLUMNS, "source", "tree", "index", "root"]
    )
    leaves_df = docs_df.select(
        "doc_id",
        leaf_digest("doc_id", "text").alias("leaf"),
        leaf_digest("doc_id", expr("nvl(text || ' ', '')")).alias("changed"),
        *extra_columns,
    )
    proof_checks = (
        compute_root_from_proof(name, "proof") == col("root")
        for name in ("leaf", "changed")
    )
    assert collect_sorted_rows(
        build_manifest(leaves_df, 2), "doc_id", "leaf", "index", *proof_checks
    ) == [
        (doc_id, hash_leaf(doc_id, text), "index", True, False)
        for doc_id, text in enumerate(texts)
    ]


def test_audit_reports_all_changes_and_rejects_tampered_manifest(spark, tmp_path):
    def write_documents(name, docs):
        rows = [
            (doc_id, "ab"[(doc_id or 0) % 2], "en", 1, text) for doc_id, text in docs
        ]
        schema = (
            "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"
        )
        spark.createDataFrame(rows, schema).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        return f"{tmp_path}/{name}"

    unchanged_docs = [(1, "a"), (2, None), (2, None)]
    before_dir = write_documents(
        "before", [*unchanged_docs, (3, None), (4, "d"), (5, "e"), (None, "f")]
    )
    after_dir = write_documents(
        "after", [*unchanged_docs, (3, ""), (5, "e"), (5, "e"), (6, "g"), (None, "F")]
    )
    manifest_path = f"{tmp_path}/manifest"
    tampered_path = f"{tmp_path}/doctored"
    jobs.manifest_documents(spark, before_dir).write.parquet(manifest_path)
    root = spark.read.parquet(manifest_path).first()["root"]
    assert collect_sorted_rows(
        jobs.audit_documents(spark, after_dir, manifest_path, root)
    ) == [
        (None, "altered", 1, 1),
        (3, "altered", 1, 1),
        (4, "missing", 1, 0),
        (5, "unlisted", 0, 1),
        (6, "unlisted", 0, 1),
    ]
    spark.read.parquet(manifest_path).filter("NOT doc_id <=> 4").write.parquet(
        tampered_path
    )
    with pytest.raises(ValueError, match="not the manifest"):
        jobs.audit_documents(spark, after_dir, tampered_path, root)
    assert merkle.compute_root(spark.read.parquet(manifest_path).limit(0)) is None
