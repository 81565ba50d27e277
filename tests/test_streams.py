"""Streaming jobs over small ordered feeds: micro-batch boundaries, restart, replay, landing."""

import datetime as dt
import os
import uuid

import pytest

from helpers import spark_rows
from shoplens.operators import ads
from shoplens.sources import tables
from shoplens.sources.schemas import ADS_LOG
from shoplens.streaming.ad_state_job import AdClickStateJob
from shoplens.streaming.sources import ads_file_stream

DAY1, DAY2 = 1717200000000, 1717286400000
BASE = dt.datetime(2024, 6, 1, 12, 0, 0)


def feed_batches():
    """Made-up ad clicks in three arrival groups, 5 seconds apart, plus a bad record."""
    b0 = [f"{DAY1},N,A,u1,1"] * 2 + [f"{DAY1},N,A,u2,1"] * 2 + [f"{DAY1},N,A,u2,2"] * 2 + ["junk"]
    b1 = [f"{DAY1},N,A,u1,1"] * 2 + [f"{DAY1},S,B,u3,7"]
    b2 = [f"{DAY2},N,A,u1,2", f"{DAY2},N,A,u2,1", f"{DAY1},S,C,u3,7"]
    return [b0, b1, b2]


def write_feed(spark, folder, batches):
    """One Parquet file per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    offset = 0
    paths = []
    for i, values in enumerate(batches):
        rows = []
        for v in values:
            rows.append((offset, 0, BASE + dt.timedelta(seconds=5 * i), v))
            offset += 1
        out = f"{folder}/_tmp{i}"
        spark.createDataFrame(rows, ADS_LOG).coalesce(1).write.parquet(out)
        (name,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        dst = f"{folder}/feed-{i:03d}.parquet"
        os.rename(f"{out}/{name}", dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(dst)
    return paths


@pytest.fixture()
def workdir(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def expected_top(spark, folder, threshold):
    recs = spark.read.schema(ADS_LOG).parquet(*[f"{folder}/{f}" for f in sorted(os.listdir(folder)) if f.startswith("feed-")])
    admitted = ads.ad_clicks_admitted(ads.clicks_with_batch(recs), threshold)
    return ads.top_ads_json(ads.ad_area_daily_counts(ads.ad_area_city_daily_counts(admitted)))


def run(job, spark, folder, per_trigger=1):
    job.run_available(ads_file_stream(spark, folder, max_files_per_trigger=per_trigger))


@pytest.mark.parametrize("job_cls, compact_every", [ (AdClickStateJob, 1)])
def test_ban_across_micro_batches(spark, workdir, job_cls, compact_every):
    feed = f"{workdir}/feed"
    write_feed(spark, feed, feed_batches())
    job = job_cls(f"{workdir}/job", threshold=3, compact_every=compact_every)
    run(job, spark, feed)
    bans = job.blacklist(spark).collect()
    assert [(b.user_id, b.max_count) for b in bans] == [("u1", 4)]
    assert spark_rows(job.published(spark)) == spark_rows(expected_top(spark, feed, 3))
    counters = {r.field: r.value for r in job.counter_entries(spark).collect()}
    assert counters["u1:2024-06-01:1"] == 4 and "u1:2024-06-02:2" not in counters
    assert counters["2024-06-01:S:C:7"] == 1
    assert job.rejects(spark).count() == 1


@pytest.mark.parametrize("job_cls", [AdClickStateJob])
def test_same_result_in_one_micro_batch(spark, workdir, job_cls):
    feed = f"{workdir}/feed"
    write_feed(spark, feed, feed_batches())
    job = job_cls(f"{workdir}/job", threshold=3)
    run(job, spark, feed, per_trigger=10)
    assert spark_rows(job.published(spark)) == spark_rows(expected_top(spark, feed, 3))
    assert [(b.user_id, b.max_count) for b in job.blacklist(spark).collect()] == [("u1", 4)]


def _snapshot(job, spark):
    return {
        "top": spark_rows(job.published(spark)),
        "bans": spark_rows(job.blacklist(spark)),
        "counters": spark_rows(job.counter_entries(spark)),
        "rejects": spark_rows(job.rejects(spark)),
    }


def _drop_last_commit(job):
    commits = sorted(int(f) for f in os.listdir(f"{job.checkpoint}/commits") if f.isdigit())
    os.remove(f"{job.checkpoint}/commits/{commits[-1]}")
    crc = f"{job.checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("job_cls, compact_every", [ (AdClickStateJob, 1)])
def test_replayed_batch_changes_nothing(spark, workdir, job_cls, compact_every):
    feed = f"{workdir}/feed"
    write_feed(spark, feed, feed_batches())
    job = job_cls(f"{workdir}/job", threshold=3, compact_every=compact_every)
    run(job, spark, feed)
    before = _snapshot(job, spark)
    _drop_last_commit(job)
    run(job, spark, feed)
    assert _snapshot(job, spark) == before


@pytest.mark.parametrize("job_cls", [AdClickStateJob])
def test_restart_resumes_from_checkpoint(spark, workdir, job_cls):
    batches = feed_batches()
    full, part = f"{workdir}/full", f"{workdir}/part"
    write_feed(spark, full, batches)
    uninterrupted = job_cls(f"{workdir}/ref", threshold=3)
    run(uninterrupted, spark, full)

    paths = write_feed(spark, f"{workdir}/staged", batches)
    os.makedirs(part)
    job = job_cls(f"{workdir}/job", threshold=3, compact_every=2)
    os.rename(paths[0], f"{part}/{os.path.basename(paths[0])}")
    run(job, spark, part)
    _drop_last_commit(job)
    for p in paths[1:]:
        os.rename(p, f"{part}/{os.path.basename(p)}")
    run(job, spark, part)
    assert _snapshot(job, spark) == _snapshot(uninterrupted, spark)


def plain_hours(records, delay_ms=2 * 3_600_000):
    """{(hour start, ad): (clicks, emitting batch)} by going through the batches one at a time."""
    hour, counts, emitted, newest = 3_600_000, {}, {}, None
    by_batch = {}
    for r in records:
        by_batch.setdefault(r.batch_id, []).append(r)
    for batch in sorted(by_batch):
        mark = None if newest is None else newest - delay_ms
        for start in {s for s, _ in counts} - set(emitted):
            if mark is not None and start + hour <= mark:
                emitted[start] = batch
        times = [(r.ms, r.ad_id) for r in by_batch[batch] if r.ms is not None]
        for ms, ad in times:
            start = ms - ms % hour
            if mark is None or start + hour > mark:
                counts[start, ad] = counts.get((start, ad), 0) + 1
        newest = max([ms for ms, _ in times] + ([newest] if newest is not None else []), default=None)
    return {(s, ad): (n, emitted.get(s)) for (s, ad), n in counts.items()}


def plain_publications(admitted, n=3):
    """(batch, day, area, top ads) after each batch, from all its admitted clicks counted one at a time."""
    counts, out = {}, {}
    rows = sorted(admitted, key=lambda r: r.batch_id)
    for batch in dict.fromkeys(r.batch_id for r in rows):
        touched = set()
        for r in (r for r in rows if r.batch_id == batch):
            ads_of = counts.setdefault((r.day, r.area), {})
            ads_of[r.ad_id] = ads_of.get(r.ad_id, 0) + 1
            touched.add((r.day, r.area))
        for key in touched:
            best = sorted(counts[key].items(), key=lambda x: (-x[1], x[0]))[:n]
            out[(batch, *key)] = "[" + ",".join(f'{{"{a}":{c}}}' for a, c in best) + "]"
    return out


def test_publications_of_the_whole_feed(spark, data_root):
    clicks = ads.clicks_with_batch(tables.ads_log(spark, f"{data_root}/sf0.001")).where("day is not null")
    admitted = ads.admit(clicks, ads.ad_ban_batches(clicks, 20))
    got = {(r.batch_id, r.day, r.area): r.top_ads for r in ads.top_ads_by_batch(admitted).collect()}
    assert got == plain_publications(admitted.collect())


@pytest.mark.parametrize("job_cls, compact_every", [ (AdClickStateJob, 2)])
def test_folded_counters_know_their_last_batch(spark, workdir, job_cls, compact_every):
    feed = f"{workdir}/feed"
    write_feed(spark, feed, feed_batches())
    job = job_cls(f"{workdir}/job", threshold=3, compact_every=compact_every)
    run(job, spark, feed)
    got = job.counter_snapshot(spark)
    assert spark_rows(got.drop("last_batch")) == spark_rows(job.counter_entries(spark))
    batch = int(BASE.replace(tzinfo=dt.timezone.utc).timestamp()) // 5
    last = {r.field: r.last_batch - batch for r in got.collect()}
    assert last["u1:2024-06-01:1"] == 1 and last["u2:2024-06-01:2"] == 0 and last["2024-06-01:S:C:7"] == 2
