"""Results do not depend on the session time zone: days, hours, UTC timestamps written
into notes and retention cut-offs are all computed in UTC."""

import pytest

from noteflow.plans import consumer as C
from noteflow.plans import log_health as LH
from noteflow.plans import tasks as TK
from noteflow.plans import traffic as TR
from tests.oracle import spark_rows

JOBS = [
    TR.dead_letter_summary, TR.category_daily_volume, TR.redelivery_rate,
    TR.hourly_topic_throughput, TR.notebook_activity, TR.approx_daily_active_tasks,
    TK.build_notes, LH.retain_by_time, LH.seek_offsets_by_time, LH.key_sessions,
    LH.lag_over_time, LH.unread_expiring, C.render_entries,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_any_session_zone(spark, medium, job):
    before = sorted(spark_rows(job(spark, medium)), key=repr)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        after = sorted(spark_rows(job(spark, medium)), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
