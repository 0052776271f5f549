"""Test per-period request quotas across jobs. A fake transport serves all responses."""

import pytest

from gameshelf.plans.harvesting import fetch
from gameshelf.sources.http_client import HttpResponse
from gameshelf.sources.landing import ResponseLog
from tests.helpers import collect_sorted_rows, run, write_tables
from tests.test_journal import make_recording_client

PAGE_BODY = '{"results": [{"id": 1}, {"id": 2}, {"id": 3}, {"id": 4}]}'


def test_restart_counts_journalled_but_unlanded_requests_against_quota(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path / "data", harvest_runs=[run(1)])
    client, get_request_counts = make_recording_client(
        tmp_path, lambda *_: HttpResponse(200, PAGE_BODY)
    )
    original_land = ResponseLog.land

    def land_only_pages(log, responses_df):
        if "page" not in responses_df.columns:
            raise InterruptedError("made-up stop")
        original_land(log, responses_df)

    def harvest(quota):
        progress_df = fetch.harvest_live_service(
            spark,
            data_dir,
            out_dir,
            client,
            1000,
            2,
            quota,
            last_page=1,
            quota_hours=24,
        )
        return get_request_counts().total(), collect_sorted_rows(
            progress_df, "details_landed", "details_pending"
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ResponseLog, "land", land_only_pages)
        harvest(3)
    assert harvest(2) == (3, [(2, 2)])
    assert harvest(4) == (4, [(3, 1)])


def test_quota_excludes_expired_attempts_and_shared_responses(spark, tmp_path, out_dir):
    prior_attempts_df = spark.sql(
        """SELECT 9L run_id, 9L request_id, 200 status, '{}' body, url, true succeeded,
            now() - make_dt_interval(0, hours_ago) fetched_at
        FROM VALUES (25, 'old'), (23, 'recent'), (1, NULL) AS attempts(hours_ago, url)"""
    )
    ResponseLog(
        spark, f"{out_dir}/detail_responses.parquet", fetch.LANDED_DETAILS
    ).land(prior_attempts_df)
    data_dir = write_tables(tmp_path / "data", harvest_runs=[run(1)])
    client, get_request_counts = make_recording_client(
        tmp_path, lambda *_: HttpResponse(200, PAGE_BODY)
    )
    fetch.harvest_live_service(
        spark, data_dir, out_dir, client, 1000, 2, 4, 1, quota_hours=24
    )
    assert get_request_counts().total() == 3


@pytest.mark.parametrize(("quota", "hours"), [(None, 24), (5, 0)])
def test_quota_period_requires_limit_and_positive_duration(
    spark, empty_dir, quota, hours
):
    with pytest.raises(ValueError, match="quota period"):
        fetch.harvest_live_service(
            spark, empty_dir, max_requests=quota, quota_hours=hours
        )
