"""Tests that training keeps shuffle volume low even when no table is small enough to broadcast."""

import uuid
from contextlib import contextmanager

from shelfwise.jobs.export import export_recommendations
from shelfwise.model.factors import FactorModel
from shelfwise.session import default_for_now
from shelfwise.sources import schemas
from shelfwise.sources.scratch import materialize
from tests.support import rows, table

RATINGS = [
    (user, book, 1.0 + user * book % 7) for user in range(200) for book in range(150)
]


@contextmanager
def shuffling_under(spark, limit):
    """Disable auto-broadcast and assert the block writes fewer than ``limit`` shuffle records."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with default_for_now(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    attempts = map(sc._jsc.sc().statusStore().lastStageAttempt, stages)
    assert 0 < sum(attempt.shuffleWriteRecords() for attempt in attempts) < limit


def test_export_shuffles_only_recommended_titles(spark, tmp_path):
    records = [
        (0, book, 5.0, f"{letter}{book}") for book in range(1, 3000) for letter in "BA"
    ]
    ratings_df = materialize(table(spark, schemas.TABLES["book_ratings"], records))
    model = FactorModel(
        table(spark, schemas.USER_FACTORS, [(0, [1.0])]),
        table(spark, schemas.BOOK_FACTORS, [(book, [9.0 - book]) for book in range(5)]),
    )
    with shuffling_under(spark, 100):
        export_df = export_recommendations(model, ratings_df, f"{tmp_path}/lists", k=3)
    assert rows(export_df, "book_id", "title") == [(0, None), (1, "A1"), (2, "A2")]
