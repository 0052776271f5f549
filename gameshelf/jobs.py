"""Job registry, keyed by job name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gameshelf.plans.analysis import quality, summaries
from gameshelf.plans.exporting import deliveries, end_to_end, export
from gameshelf.plans.harvesting import details, fetch, harvest, listings
from gameshelf.plans.loading import (
    batches,
    intake,
    load,
    maintenance,
    previews,
    records,
    snapshots,
    upkeep,
)
from gameshelf.plans.recommending import feeds, models
from gameshelf.streaming import enrichment, loading, monitoring

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        fetch.add_run,
        fetch.harvest_live_service,
        fetch.fetch_listing_pages,
        fetch.fetch_game_details,
        fetch.fetch_shared_details,
        harvest.harvest_wide,
        harvest.harvest_narrow,
        harvest.failure_log,
        harvest.harvest_counts,
        harvest.listing_detail_mismatches,
        listings.harvest_resume_points,
        listings.listing_entries,
        listings.stitch_resumed_runs,
        listings.incremental_fetch_plan,
        listings.page_coverage_gaps,
        listings.listing_rank_moves,
        details.detail_retry_queue,
        details.retry_outcomes,
        details.lookup_savings,
        details.game_score_history,
        details.resolve_moved_ids,
        details.compact_detail_responses,
        details.response_schema_drift,
        details.approx_distinct_games,
        details.approx_most_fetched,
        snapshots.snapshot_validation,
        snapshots.snapshot_scan,
        snapshots.type_misfits,
        snapshots.snapshot_write,
        records.record_report,
        records.flatten_records,
        records.clean_descriptions,
        previews.new_game_records,
        previews.assign_missing_ids,
        previews.load_audit,
        previews.ignored_changes,
        previews.catalog_growth,
        load.load_catalog,
        load.load_snapshot_folder,
        intake.load_new_snapshots,
        load.load_harvest,
        batches.load_with_restart,
        batches.load_records,
        upkeep.refresh_catalog,
        upkeep.backfill_descriptions,
        upkeep.retire_withdrawn_games,
        maintenance.maintain_catalog,
        upkeep.add_catalog_columns,
        upkeep.compact_catalog,
        upkeep.verify_catalog_keys,
        upkeep.catalog_link_tables,
        export.export_catalog,
        export.export_platform_catalog,
        export.export_per_platform,
        export.export_round_trip,
        deliveries.export_changes,
        deliveries.catalog_changes,
        end_to_end.wide_harvest_to_export,
        end_to_end.narrow_harvest_to_export,
        quality.catalog_profile,
        quality.catalog_violations,
        quality.spreadsheet_hazards,
        quality.same_game_groups,
        summaries.genre_year_summary,
        summaries.platform_share_by_year,
        summaries.genre_pairs,
        summaries.critic_player_agreement,
        summaries.catalog_search,
        summaries.approx_playtime_quantiles,
        feeds.top_games_per_platform_genre,
        feeds.similar_games_by_genre,
        feeds.similar_games_by_description,
        models.predict_metacritic,
        models.predict_missing_genres,
        models.game_segments,
        loading.stream_load_catalog,
        loading.stream_snapshot_files,
        enrichment.stream_enrich_listings,
        enrichment.stream_latest_details,
        monitoring.stream_fetch_health,
        monitoring.stream_failure_bursts,
    )
}
