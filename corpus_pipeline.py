"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the schema
and are materialized as Parquet before the next one starts.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gameshelf import __version__
from gameshelf.cli import main
from gameshelf.llm import jobs
from gameshelf.llm.documents import read_documents
from gameshelf.llm.jaccard_join import drop_near_duplicates
from gameshelf.llm.packing import pack_pieces
from gameshelf.llm.pseudonyms import pseudonymise
from gameshelf.llm.quality import LATEST_POLICY, filter_by_quality
from gameshelf.llm.substring_dedup import remove_shared_passages
from gameshelf.llm.tasks import materialize_once
from gameshelf.scratch import output_folder
from gameshelf.sources import folders
from gameshelf.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the latest quality policy, including null and empty ones.

    If the data directory has a ``labels`` table, the rules also use a word list derived from the
    documents labeled toxic.
    """
    return filter_by_quality(docs, toxic_words=jobs.derive_toxic_words(docs, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group.

    Rows with no id or no words never match another row and are retained.
    """
    return drop_near_duplicates(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and recompute ``n_chars``.

    Documents with no words left are dropped, including null and empty ones. Rows that share an id
    are not deduplicated against each other.
    """
    return remove_shared_passages(docs, report=False).filter(
        r"text RLIKE '[^\\t-\\r ]'"
    )


def replace_private_values(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``.

    No rows are dropped, and null or empty text is left unchanged.
    """
    return pseudonymise(docs, jobs.get_pseudonym_key(), report=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    Null or empty text yields one piece containing only the end token; long text yields several.
    Duplicate rows are packed separately. The id is the only input column retained.
    """
    return pack_pieces(jobs.build_training_pieces(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_shared_passages),
    ("pii_pseudonyms", replace_private_values),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory.

    Intermediate results are checkpointed by stage name in ``out_dir``, which defaults to a new
    scratch directory. Rerunning with the same directory resumes after the last completed stage,
    and fails if the input files, stages or pseudonym key have changed. Empty input yields an
    empty result.
    """
    if out_dir:
        _record_stage_inputs(spark, sf_dir, out_dir)
    out_dir = output_folder(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES[:-1]:
        docs = materialize_once(
            spark, partial(stage_fn, spark, docs, sf_dir), f"{out_dir}/{name}"
        )
    return STAGES[-1][1](spark, docs, sf_dir)


def _record_stage_inputs(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    """Record a digest of the inputs and settings, raising if ``out_dir`` has a different one.

    The hash is deliberately slow so that the pseudonym key is hard to brute-force.
    """
    fingerprint = folders.fingerprint(
        spark, [table_path(sf_dir, t) for t in ("documents", "labels")]
    )
    run_config = (
        f"{fingerprint} {[name for name, _ in STAGES]} {LATEST_POLICY} {__version__}"
    )
    digest = hashlib.pbkdf2_hmac(
        "sha256", jobs.get_pseudonym_key(), run_config.encode(), 600_000
    ).hex()
    if folders.list_names(spark, f"{out_dir}/_made_from") not in ([], [digest]):
        raise ValueError(f"{out_dir} holds stages of other documents or settings")
    folders.write_file(spark, f"{out_dir}/_made_from/{digest}", b"")


if __name__ == "__main__":
    main(jobs={"run": jobs.require_pseudonym_key(run)})
