"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. *Screen.* Count the subsets of all segments (see ``segments``). A shingle set that can allocate
   all its units to subsets unique to it has no match, as is typical. Deduplicate identical texts.
2. *Allocate.* The remaining sets also index their one-deletion neighbourhoods, and each probes the
   shortest posting lists. Every matching pair appears in the probed lists of both its sets.
3. *Group.* Compare each set with its *pivot*, the most central set in those lists. The sets of a
   pivot form two groups (the ``party`` column): a ``tight`` one that matches the pivot, and a
   loose one that doesn't.
4. *Verify.* Compare each group, block by block, with the blocks of larger groups that its probes
   hit, and each loose group also with itself. Comparisons use the words, not their hashes.

A tight group is already connected, so any number of near duplicates of one text take linear work.
So do pages from one template. A shingle unique to a set is a guaranteed mismatch, and a set is
flagged ``aloof`` if these use over half of the difference that a match allows. Such sets form
separate groups, which are never compared with each other.

Only sets for which the filter leaves very many candidates cost more, and that work is spread over
tasks of bounded size. No posting list, block or number of matches is ever capped.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from gameshelf.llm.documents import select_id_and_text, unwrap_document, wrap_document
from gameshelf.llm.segment_index import ALLOCATED_SCHEMA, SCREENED_SCHEMA, SegmentIndex
from gameshelf.llm.shingles import SimilarityConfig
from gameshelf.llm.tallies import map_with_global_counts
from gameshelf.llm.tasks import Columns, chunked_arrow_udf, map_cogroups, materialize
from gameshelf.operators.graphs import connected_components
from gameshelf.operators.joins import join_aggregate
from gameshelf.operators.picking import keep_first
from gameshelf.scratch import new_workspace

BATCH_BYTES = 4 << 20
MIN_BLOCK_BYTES, BLOCK_BYTES = 64 << 10, 2 << 20
BLOCK_TEXTS = 1_000

# Indexing neighbourhoods multiplies a text's signature count by roughly this factor.
_NEIGHBOURHOOD_FACTOR = 6
# Decimal sums are deterministic across task retries; sums of doubles may not be.
_EXACT_SIZE = "DECIMAL(14, 4)"
_GROUP_KEYS = ("pivot", "tight", "aloof")
_EDGE_SCHEMA = "doc_id BIGINT, other_id BIGINT, jaccard DOUBLE"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component. A null or empty text
    matches nothing. Neither does a row with a null id, whose component is null. Rows sharing an id
    are one document with the matches of all its texts. ``block_bytes`` bounds task size and does
    not affect the result. A text is never split, and needs worker memory of tens of times its size.
    Empty input returns no groups.
    """
    join = _SimilarityJoin(similarity, block_bytes)
    screened = join.screen(docs)
    return screened.join(join.components(screened), "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` with the smallest id in their near-duplicate group, unchanged.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept, as are
    documents without words, which match nothing.
    """
    join = _SimilarityJoin(similarity, BLOCK_BYTES)
    duplicate_ids = materialize(join.components(join.screen(docs)).select("doc_id"))
    rows = wrap_document(
        docs, doc_id=col("doc_id").cast("bigint"), version=xxhash64("text")
    )
    representatives = rows.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = keep_first(representatives, ["doc_id", "version"], order=["version"])
    return unwrap_document(deduplicated.unionByName(rows.filter("doc_id IS NULL")))


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all matching pairs of distinct texts: ``doc_id``, a smaller ``other_id``, ``jaccard``.

    Each text is represented by its smallest id. Every exact duplicate gets one row with
    ``is_copy`` set, which maps it to the representative. Unlike the groups, this result can grow
    quadratically with the number of near duplicates of a text.
    """
    join = _SimilarityJoin(similarity, block_bytes)
    candidates = _with_representatives(join.screen(docs))
    groups = join.form_parties(
        join.allocate(candidates).withColumn("tight", lit(False))
    )
    pairs = join.verify(groups, join.all_links).withColumn("is_copy", lit(False))
    exact_duplicates = candidates.selectExpr("doc_id", "representative", "1D", "true")
    return pairs.union(exact_duplicates).filter("doc_id != other_id").distinct()


def _with_representatives(screened: DataFrame) -> DataFrame:
    """Return the candidate rows with each text's number of ``copies`` and smallest id."""
    candidates = screened.filter("text IS NOT NULL").withColumn(
        "digest", sha2("text", 256)
    )
    text_stats = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("representative"), count("*").alias("copies")
    )
    return join_aggregate(candidates, text_stats, "digest")


@dataclass(frozen=True)
class _SimilarityJoin:
    similarity: SimilarityConfig
    block_bytes: int
    workspace: str | None = None

    def components(self, screened: DataFrame) -> DataFrame:
        """Map each non-root ``doc_id`` to ``root``, the smallest id in its connected component."""
        with new_workspace(screened.sparkSession) as workspace:
            edges = replace(self, workspace=workspace).edges(screened)
            return connected_components(edges).withColumnRenamed("node", "doc_id")

    def edges(self, screened: DataFrame) -> DataFrame:
        """Return id pairs with the same connected components as the full similarity graph."""
        candidates = _with_representatives(screened)
        groups = self.form_parties(self.compare_with_pivots(self.allocate(candidates)))
        spanning_edges = self.verify(groups, self.spanning_links).filter(
            "doc_id != other_id"
        )
        return (
            self._settle(spanning_edges.select("doc_id", "other_id"))
            .union(groups.filter("party.tight").select("doc_id", "party.pivot"))
            .union(candidates.select("doc_id", "representative"))
        )

    def screen(self, docs: DataFrame) -> DataFrame:
        """Return one row per document, keeping its ``text`` only if it may have a match."""
        index = SegmentIndex(self.similarity, with_neighbours=False)
        texts = select_id_and_text(docs).withColumn("centrality", lit(0))
        return materialize(
            map_with_global_counts(
                texts, index.count, index.screen, SCREENED_SCHEMA, BATCH_BYTES
            )
        )

    def allocate(self, candidates: DataFrame) -> DataFrame:
        """Return distinct texts whose probes hit another, with posting lists, probes and pivots."""
        index = SegmentIndex(self.similarity, with_neighbours=True)
        distinct = candidates.filter("doc_id = representative AND crowd > copies")
        texts = self._settle(distinct.select("doc_id", "text", "centrality"))
        batch_bytes = BATCH_BYTES // _NEIGHBOURHOOD_FACTOR
        return self._settle(
            map_with_global_counts(
                texts, index.count, index.allocate, ALLOCATED_SCHEMA, batch_bytes
            )
        )

    def compare_with_pivots(self, sets: DataFrame) -> DataFrame:
        """Add ``tight``: whether a set meets the similarity threshold with its pivot."""

        def is_similar(texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
            return pa.array(
                self.similarity.links(*self.similarity.row_by_row(texts, pivot_texts))
            )

        pivots = sets.select(
            col("doc_id").alias("pivot"), col("text").alias("pivot_text")
        )
        matches_pivot = chunked_arrow_udf(is_similar, "BOOLEAN")("text", "pivot_text")
        compared = sets.join(pivots, "pivot", "left").select(
            *sets.columns, matches_pivot.alias("tight")
        )
        return self._settle(compared)

    def form_parties(self, sets: DataFrame) -> DataFrame:
        """Add each set's group (``party``, a struct that sorts by size in blocks) and ``block``."""
        block_bytes = self._block_bytes_for(sets)
        weight = (octet_length("text") + block_bytes // BLOCK_TEXTS) / block_bytes
        group_sizes = sets.groupBy(*_GROUP_KEYS).agg(
            F.sum(weight.cast(_EXACT_SIZE)).alias("size")
        )
        return self._settle(
            join_aggregate(sets, group_sizes, *_GROUP_KEYS).select(
                *("doc_id", "text", "lists", "probes"),
                struct("size", *_GROUP_KEYS).alias("party"),
                pmod(xxhash64("doc_id"), ceil("size").cast("bigint")).alias("block"),
            )
        )

    def verify(self, sets: DataFrame, kernel: Callable[..., Columns]) -> DataFrame:
        """Run ``kernel`` on each block and the groups that probe it, salted to bound task size."""
        probes = sets.select(explode("probes").alias("list"), "party").distinct()
        block_key = struct("party", "block").alias("host")
        postings = sets.select(explode("lists").alias("list"), block_key).distinct()
        candidate_pairs = self._settle(
            probes.join(postings, "list")
            .filter("party <= host.party AND NOT (party.aloof AND host.party.aloof)")
            .filter(
                "NOT (party.tight AND host.party.tight AND party.pivot = host.party.pivot)"
            )
            .select("party", "host")
            .distinct()
        )
        salt_counts = candidate_pairs.groupBy("host").agg(
            expr("bigint(ceil(sum(party.size))) AS shifts")
        )
        probe_rows = sets.join(
            join_aggregate(candidate_pairs, salt_counts, "host"), "party"
        )
        probe_side = probe_rows.filter(
            "party != host.party OR block <= host.block"
        ).select(
            "host", pmod(xxhash64("doc_id"), "shifts").alias("shift"), "doc_id", "text"
        )
        index_side = join_aggregate(
            sets.select(block_key, "doc_id", "text"), salt_counts, "host"
        ).select(
            "host", expr("explode(sequence(0L, shifts - 1)) AS shift"), "doc_id", "text"
        )
        return map_cogroups(
            probe_side, index_side, ["host", "shift"], kernel, _EDGE_SCHEMA
        )

    def all_links(self, left: pa.RecordBatch, right: pa.RecordBatch) -> Columns:
        """Return all matching pairs between two blocks, with the larger id first."""
        intersection, union = self.similarity.block_by_block(
            left["text"], right["text"]
        )
        left_idx, right_idx = np.nonzero(self.similarity.links(intersection, union))
        endpoints = (
            left["doc_id"].to_numpy()[left_idx],
            right["doc_id"].to_numpy()[right_idx],
        )
        return {
            "doc_id": np.maximum(*endpoints),
            "other_id": np.minimum(*endpoints),
            "jaccard": intersection[left_idx, right_idx] / union[left_idx, right_idx],
        }

    def spanning_links(self, left: pa.RecordBatch, right: pa.RecordBatch) -> Columns:
        """Reduce the matching pairs to at most one edge per document, preserving connectivity."""
        pairs = self.all_links(left, right)
        ids, endpoints = np.unique(
            [pairs["doc_id"], pairs["other_id"]], return_inverse=True
        )
        roots = np.arange(len(ids))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return {"doc_id": ids, "other_id": ids[roots], "jaccard": pa.nulls(len(ids))}

    def _settle(self, df: DataFrame) -> DataFrame:
        return materialize(df, self.workspace)

    def _block_bytes_for(self, sets: DataFrame) -> int:
        """Choose a block size small enough to spread a heavily skewed group across all tasks."""
        total_bytes = sets.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return min(
            max(total_bytes // num_partitions, MIN_BLOCK_BYTES), self.block_bytes
        )
