"""Command-line interface: ``python -m gameshelf.llm JOB DATA_DIR [options]``."""

from gameshelf.cli import main
from gameshelf.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.extract_articles,
        jobs.assess_extraction,
        jobs.judge_quality,
        jobs.ablate_rules,
        jobs.compare_policies,
        jobs.group_near_duplicates,
        jobs.strip_shared_passages,
        jobs.strip_repeats,
        jobs.require_pseudonym_key(jobs.pseudonymise_documents),
        jobs.fingerprint_documents,
        jobs.detect_languages,
        jobs.encode_documents,
        jobs.pack_documents,
        jobs.shard_documents,
        jobs.manifest_documents,
        jobs.audit_documents,
        jobs.whiten_embeddings,
        jobs.project_embeddings,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
