"""Tables kept current by merges that read and write the new data only."""

from __future__ import annotations

import datetime
from tripflow.plans.users import UserTable
from tripflow.runtime import new_work_dir

# A made-up trip and user.
TRIP = "1,{} 21:15:00,x,1,2.5,-73.9,40.7,1,N,-73.985000,40.758000,1,1,0,0,0,0,0,9.5"
USER = "{}\tname {}\t{}\t2016-01-01 00:00:00\t2016-02-{:02} 00:00:00\there\tabout"


def test_the_newest_version_wins_in_any_order(spark):
    users = UserTable(spark, new_work_dir(spark, "users"))
    batches = [[(1, 5), (2, 9), (3, 1)], [(1, 7)], [(2, 3), (4, 1)]]
    for i, batch in enumerate(batches):
        lines = spark.createDataFrame([(u, USER.format(u, day, day, day)) for u, day in batch], "line_id long, line string")
        assert users.merge(str(i), lines) and not users.merge(str(i), lines)
    found = {r.user_id: r.last_seen for r in users.current().collect()}
    assert found == {u: datetime.datetime(2016, 2, day) for u, day in ((1, 7), (2, 9), (3, 1), (4, 1))}
    assert sorted(spark.read.parquet(r.folder).count() for r in users.table.ledger().collect()) == [1, 2, 3]
