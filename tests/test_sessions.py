"""Reviewer sessions from files that arrive in any order."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.plans.streams import REVIEWER_SESSIONS_SQL, stream_reviewer_sessions
from revlens.sources.store import Store
from revlens.sources.tables import read_raw_reviews
from revlens.streaming.common import AVAILABLE_NOW, run_to_end
from revlens.streaming.review_files import ReviewFiles
from revlens.streaming.sessions import SESSION_SCHEMA, ReviewerSessions
from tests.conftest import duck
from tests.helpers import assert_same


def test_sessions_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(stream_reviewer_sessions(spark, folder), duck(folder), REVIEWER_SESSIONS_SQL)


def test_late_reviews_correct_finished_sessions(spark, odd_dir, scratch_dir):
    """Files come one by one, with a restart between; the oldest reviews of all come last."""
    reviews = read_raw_reviews(spark, odd_dir)
    even = F.pmod(F.xxhash64(*reviews.columns), F.lit(4)) > 0
    dated = F.col("unixReviewTime")
    middle = reviews.agg(F.percentile_approx("unixReviewTime", 0.5)).first()[0]
    parts = [reviews.where(even & (dated < middle)), reviews.where(even & (dated >= middle)), reviews.where(~even | dated.isNull())]
    files = ReviewFiles(f"{scratch_dir}/arriving/*", max_files_per_trigger=1)
    for n, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch_dir}/arriving/{n}")
        # A new job object each time, as after a restart.
        job = ReviewerSessions(Store(f"{scratch_dir}/results", schema=SESSION_SCHEMA), f"{scratch_dir}/state", f"{scratch_dir}/checkpoint")
        run_to_end(job.start(spark, files, AVAILABLE_NOW))
    late = spark.read.parquet(f"{scratch_dir}/state/late").count()
    still_open = spark.read.parquet(f"{scratch_dir}/state/open/2").count()
    assert late > 0 and 0 < still_open < job.results.read(spark).count()
    assert_same(job.results.read(spark), duck(odd_dir), REVIEWER_SESSIONS_SQL)
