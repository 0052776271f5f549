"""Jobs that run each operator with its production settings on a table in a data directory.

Where an operator's output is as large as the corpus, the job returns checksums of it so that
two runs can be compared.
"""

import logging
import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    pmod,
    posexplode,
    sha2,
    xxhash64,
)

from gameshelf.llm import quality
from gameshelf.llm.byte_bpe import encode_texts
from gameshelf.llm.documents import read_documents
from gameshelf.llm.fingerprints import fingerprint
from gameshelf.llm.jaccard_join import find_near_duplicate_groups
from gameshelf.llm.labelled_pages import generate_labelled_pages
from gameshelf.llm.language_id import identify_languages, train_language_model
from gameshelf.llm.main_text import extract_main_text, train_block_tree, evaluate_tree
from gameshelf.llm.merkle import (
    DOCUMENT_FIELDS,
    build_manifest,
    diff_leaves,
    leaf_digest,
    compute_root,
)
from gameshelf.llm.packing import tokenise_into_pieces, pack_pieces
from gameshelf.llm.pseudonyms import pseudonymise
from gameshelf.llm.sharding import assign_shards
from gameshelf.llm.substring_dedup import remove_shared_passages
from gameshelf.llm.suffix_dedup import remove_repeats
from gameshelf.llm.whitening import Whitening, fit_whitening, identity_error, whiten
from gameshelf.llm.word_lists import learn_toxic_words
from gameshelf.llm.words import normalize_whitespace
from gameshelf.scratch import output_folder, stage
from gameshelf.sources import folders
from gameshelf.sources.tables import save_table, table_path

KEY_ENV_VAR = "GAMESHELF_PSEUDONYM_KEY"
TOKENIZER_ENV_VAR = "TOKENIZER_DIR"

DEMO_KEY = "a published key for trials, which protects nothing"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
SHARDS = 40
# Storage size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 16
# Scale and zero point of the fixed-point representation in which embeddings are whitened.
FIXED_POINT_STEPS = 1024
FIXED_POINT_ZERO = 100_000

_log = logging.getLogger(__name__)


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every text with pseudonyms and report their positions."""
    docs = pseudonymise(read_documents(spark, data_dir), get_pseudonym_key())
    return docs.select("doc_id", "text", "n_replaced", "replaced")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their 5-word shingles, directly or transitively."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def strip_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occurred earlier in the same or another text."""
    docs = remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", "text", "removed")


def strip_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in an earlier document and checksum the remaining text."""
    docs = remove_shared_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(normalize_whitespace(coalesce("text", lit(""))), 256)
    return docs.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the phrase fingerprint of every document."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position."""
    pieces = build_training_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter ``held_out`` of training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(docs.filter(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Return the manifest for shuffling documents into shards with equal row counts.

    ``grown_shard`` is null because, with this strategy (``law``), adding a shard reassigns all rows.
    """
    content = coalesce("text", lit("")).cast("binary")
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        (length(content).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(stage(doc_stats), shards, seed, col("text_hash")).select(
        *("doc_id", "size", "text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE and checksum the ids and decoded text."""
    ranks_path = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_texts(docs, ranks_path, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: int = quality.LATEST_POLICY,
) -> DataFrame:
    """Build the quality report, with pass/fail results for the base policy and for ``policy``.

    The report is saved in ``out_dir`` as ``ledger``, next to the ``toxic_words`` it was built with.
    An existing word list is reused instead of relearned, so a policy stays consistent across runs.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    out_dir = output_folder(spark, out_dir)
    word_dir = f"{out_dir}/toxic_words"
    if not folders.is_finished(spark, word_dir):
        learned_words = "\n".join(derive_toxic_words(docs, data_dir))
        folders.write_file(spark, f"{word_dir}/words.txt", learned_words.encode())
        folders.mark_finished(spark, word_dir)
    toxic_words = list(
        filter(None, folders.read_text(spark, f"{word_dir}/words.txt").split("\n"))
    )
    report = save_table(
        quality.build_quality_report(docs, toxic_words), table_path(out_dir, "ledger")
    )
    results = quality.apply_policy(report, policy)
    results = results.withColumn(
        "base_failed", ~quality.passes_policy(quality.BASE_POLICY)
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def ablate_rules(
    spark: SparkSession, data_dir: str, policy: int = quality.LATEST_POLICY
) -> DataFrame:
    """Measure the impact of each policy rule, using the ``ledger`` saved by ``judge_quality``."""
    return quality.ablate(spark.read.parquet(table_path(data_dir, "ledger")), policy)


def compare_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each policy would keep, using the ``ledger`` saved by ``judge_quality``."""
    return quality.compare_policies(spark.read.parquet(table_path(data_dir, "ledger")))


def extract_articles(
    spark: SparkSession, data_dir: str, labelled: str | None = None
) -> DataFrame:
    """Extract the main text of every row of ``pages``.

    ``labelled`` is the path of a Parquet table of ``html`` and its expected ``text``. If omitted,
    the tree is trained on the built-in layouts.
    """
    tree = train_block_tree(
        spark.read.parquet(labelled) if labelled else generate_labelled_pages(spark)
    )
    pages = spark.read.parquet(table_path(data_dir, "pages")).select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages, tree).drop("html")


def assess_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a tree trained on a crawl's labelled pages with one trained on the built-in layouts.

    ``data_dir`` is a Parquet table of ``html`` and its expected ``text``. Both trees are evaluated
    on a held-out quarter of the pages. Duplicate pages fall in the same split.
    """
    labelled = spark.read.parquet(data_dir)
    held_out = pmod(xxhash64("html"), lit(4)) == 0

    def train_and_evaluate(name: str, training_pages: DataFrame) -> DataFrame:
        metrics = evaluate_tree(
            labelled.filter(held_out), train_block_tree(training_pages)
        )
        return metrics.select(lit(name).alias("tree"), "*")

    return train_and_evaluate("built_in", generate_labelled_pages(spark)).union(
        train_and_evaluate("own", labelled.filter(~held_out))
    )


def whiten_embeddings(
    spark: SparkSession, data_dir: str, components: int = 8
) -> DataFrame:
    """Whiten every valid row of ``embeddings``, returning one row per vector and component.

    Entries are first converted to fixed point so that sums don't depend on row order. A magnitude
    of 2^52 or more can't be represented and is treated as infinite. ``deviation`` is a vector's
    squared distance from the mean, times n squared: an exact integer, or null on 64-bit overflow.
    """
    fixed_point_sql = f"floor({FIXED_POINT_STEPS} * double(entry)) + {FIXED_POINT_ZERO}"
    quantised = expr(
        f"transform(embedding, entry -> if(abs(entry) < {2**52}, {fixed_point_sql}, NULL))"
    )
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select("vec_id", quantised.alias("embedding"))
    model = fit_whitening(vectors, components)
    whitened = whiten(vectors, model)
    explained = lit(model.explained.tolist()).cast("ARRAY<DOUBLE>")
    return (
        whitened.select(
            "vec_id",
            _squared_distance("embedding", model).alias("deviation"),
            "whitened",
        )
        .select("vec_id", "deviation", posexplode("whitened").alias("axis", "whitened"))
        .select(
            "vec_id",
            (col("axis") + 1).alias("component"),
            lit(model.count).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            get(explained, "axis").alias("explained"),
            lit(identity_error(whitened, model)).alias("identity_error"),
        )
    )


def project_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, components: int = 8
) -> DataFrame:
    """Project every row of ``embeddings`` to a ``whitened`` vector, or null if it is invalid.

    The model is saved in ``out_dir`` as ``whitening``. An existing model is reused instead of
    refitted, regardless of ``components``, so later vectors and search queries share the same
    space. A model with no components isn't saved.
    """
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )
    model_dir = f"{output_folder(spark, out_dir)}/whitening"
    if folders.is_finished(spark, model_dir):
        model = Whitening.from_json(folders.read_text(spark, f"{model_dir}/model.json"))
    elif (model := fit_whitening(vectors, components)).variances.size:
        folders.write_file(spark, f"{model_dir}/model.json", model.to_json().encode())
        folders.mark_finished(spark, model_dir)
    return whiten(vectors, model).drop("embedding")


def _squared_distance(vector_col: str, model: Whitening) -> Column:
    sums_sql = (
        f"CAST(array({', '.join(map(str, model.sums.tolist()))}) AS ARRAY<BIGINT>)"
    )
    diffs_sql = f"zip_with({vector_col}, {sums_sql}, (x, s) -> try_subtract(try_multiply(x, {model.count}), s))"
    return expr(
        f"aggregate({diffs_sql}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    )


def manifest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's digest and its inclusion proof for the corpus's Merkle root."""
    return build_manifest(_read_merkle_leaves(spark, data_dir))


def audit_documents(
    spark: SparkSession, data_dir: str, manifest: str, root: str
) -> DataFrame:
    """List the documents that were altered, removed or added since a manifest was published.

    ``manifest`` is the saved result of ``manifest_documents``. Only the published ``root`` has to
    be trusted: the manifest is rejected unless its leaves hash to that root. Tampering with a
    manifest entry therefore can't hide a changed or dropped document.
    """
    manifest_leaves = spark.read.parquet(manifest)
    if compute_root(manifest_leaves) != root.lower():
        raise ValueError(f"{manifest} is not the manifest with the root {root}")
    return diff_leaves(manifest_leaves, _read_merkle_leaves(spark, data_dir))


def _read_merkle_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    leaf = leaf_digest(*DOCUMENT_FIELDS).alias("leaf")
    return read_documents(spark, data_dir).select("doc_id", "source", leaf)


def derive_toxic_words(docs: DataFrame, data_dir: str) -> list[str]:
    """Learn toxic words from ``docs`` and the ``labels`` table, or return [] if it is missing."""
    spark = docs.sparkSession
    path = table_path(data_dir, "labels")
    return (
        learn_toxic_words(docs, spark.read.parquet(path))
        if folders.exists(spark, path)
        else []
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise ``docs`` with word-level BPE into pieces that each fit in one sequence."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    return tokenise_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )


def get_pseudonym_key() -> bytes:
    """Return the key in ``GAMESHELF_PSEUDONYM_KEY``, or warn and use the public demo key."""
    if not (key := os.environ.get(KEY_ENV_VAR)):
        _log.warning("%s is not set, so anyone can undo the pseudonyms", KEY_ENV_VAR)
    return (key or DEMO_KEY).encode()


def require_pseudonym_key(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``job`` for the command line so that it exits instead of using the demo key fallback."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        if not os.environ.get(KEY_ENV_VAR):
            raise SystemExit(f"set {KEY_ENV_VAR} to a secret")
        return job(*args, **kwargs)

    return wrapper


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get(TOKENIZER_ENV_VAR)):
        raise ValueError(
            f"name the folder of {filename}, as an argument or in {TOKENIZER_ENV_VAR}"
        )
    return os.path.join(tokenizer_dir, filename)
