"""The halo-bucketed next events equal a plain per-key lead wherever the time bound can matter."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators.sequences import with_next_events

BASE = datetime(2025, 6, 2)


@pytest.mark.parametrize("bucket_ms", [1000, 1700, 60_000])
def test_halo_buckets_match_plain_lead(spark, bucket_ms):
    rnd = random.Random(bucket_ms)
    rows = []
    for i in range(500):
        # made-up events: three users, many equal times, gaps around the bound
        rows.append((rnd.choice("abbc"), BASE + timedelta(milliseconds=rnd.choice([0, 1, 999, 1000, 1001]) +
                                                              1000 * rnd.randint(0, 30)), i))
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long")
    within = 1000
    got = with_next_events(df, "k", ["ts", "id"], "ts", within, 2, ["id", "ts"], bucket_ms=bucket_ms)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.withColumn("n1", F.lead("id", 1).over(w)).withColumn("t1", F.lead("ts", 1).over(w)) \
        .withColumn("n2", F.lead("id", 2).over(w)).withColumn("t2", F.lead("ts", 2).over(w))
    want = {r.id: r for r in want.collect()}

    def close(t, nt):
        return nt is not None and (nt - t) < timedelta(milliseconds=within)

    for r in got.collect():
        ref = want[r.id]
        for step, (nid, nts) in ((1, (ref.n1, ref.t1)), (2, (ref.n2, ref.t2))):
            mine = r[f"next_{step}"]
            if close(r.ts, nts):
                assert mine is not None and mine.id == nid, (r, ref)
            elif mine is not None:
                assert mine.id == nid
