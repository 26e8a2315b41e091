"""Star-schema loads and the streaming ingest on small tables the tests write themselves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from blockcast.functions import bands
from blockcast.operators import population as pop
from blockcast.plans import star
from blockcast.session import dataset_store
from blockcast.sources.batches import BatchTables
from blockcast.streaming.hourly_ingest import run_hourly_ingest
from tests.test_operators import RAW_SCHEMA


def write_tables(spark, scratch, lines, registry):
    """Population lines and a block registry made up for the test, written as input tables."""
    d = tempfile.mkdtemp(dir=scratch)
    rows = []
    for line_id, adm, block, date, slot in lines:
        rows.append((line_id, f"LOCAL_PEOPLE_{date}.csv", date, slot, adm, block, 10.0 + slot,
                     *[1.0] * (len(bands.RAW_COUNT_COLUMNS) - 1)))
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(os.path.join(d, "pop_hourly_raw.parquet"))
    spark.createDataFrame(registry, "pop_id long, adm_id string, census_id string, registered_at timestamp_ntz").write.parquet(
        os.path.join(d, "block_registry.parquet"))
    return d


def test_star_load_is_idempotent_and_rejects_moved_blocks(spark, scratch):
    reg = [(10, "A", "known", dt.datetime(2023, 1, 1)), (11, "A", "moved", dt.datetime(2023, 1, 1)),
           (12, "C", "absent", dt.datetime(2023, 1, 1))]
    lines = [
        (1, "A", "known", "20240219", 0), (2, "A", "known", "20240219", 1),
        (3, "B", "new", "20240219", 0), (4, "B", "new", "20240219", 0),   # repeated block-hour
        (5, "D", "new", "20240219", 1),                                    # new block seen under a second district
        (6, "B", "moved", "20240219", 0),                                  # known block under another district
    ]
    d = write_tables(spark, scratch, lines, reg)
    facts = star.star_load_flat(spark, d).collect()
    assert sorted((r["census_id"], r["pop_time"].hour) for r in facts) == [("known", 0), ("known", 1), ("new", 0)]
    dim = star.upsert_dimension(spark, d).collect()
    by_id = {r["census_id"]: r for r in dim}
    assert by_id["known"]["pop_id"] == 10 and not by_id["known"]["is_new"]
    assert by_id["new"]["is_new"] and by_id["new"]["adm_id"] == "B" and by_id["new"]["pop_id"] > 12
    assert len(dim) == 4
    again = star.star_load_flat(spark, d).count()
    assert again == 3
    stored = spark.read.parquet(dataset_store(spark, d, "star", "pop_detail_flat"))
    assert stored.count() == 3 and stored.select("pop_info_id", "pop_time").distinct().count() == 3
    assert spark.read.parquet(dataset_store(spark, d, "star", "pop_info")).count() == 4
    rejects = spark.read.parquet(dataset_store(spark, d, "star", "rejects")).collect()
    assert sorted((r["census_id"], r["adm_id"]) for r in rejects) == [("moved", "B"), ("new", "D")]


def test_keys_stay_distinct_when_the_registry_grows_between_loads(spark, scratch):
    day = dt.datetime(2023, 1, 1)
    lines = [(1, "A", "old", "20240219", 0), (2, "A", "fresh", "20240219", 0), (3, "B", "late", "20240219", 0)]
    d = write_tables(spark, scratch, lines, [(1, "A", "old", day)])
    first = {r["census_id"]: r["pop_id"] for r in star.upsert_dimension(spark, d).collect()}
    # the registry has since given the next numbers to blocks of its own
    more = [(1, "A", "old", day), *((n, "C", f"other{n}", day) for n in range(2, 9))]
    spark.createDataFrame(more, "pop_id long, adm_id string, census_id string, registered_at timestamp_ntz").write.mode(
        "overwrite").parquet(os.path.join(d, "block_registry.parquet"))
    assert star.star_load_flat(spark, d).count() == 3
    then = {r["census_id"]: r["pop_id"] for r in star.upsert_dimension(spark, d).collect()}
    assert first.items() <= then.items() and len(then) == len(set(then.values())) == 10
    assert star.star_tables(spark, d).read("pop_detail_flat").select("pop_info_id", "pop_time").distinct().count() == 3


def test_a_stopped_load_shows_nothing(spark, scratch, monkeypatch):
    d = write_tables(spark, scratch, [(1, "A", "x", "20240219", 0), (2, "B", "y", "20240219", 1)], [(1, "Z", "y", dt.datetime(2023, 1, 1))])
    tables = star.star_tables(spark, d)

    def stop(self, batch):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(BatchTables, "commit", stop)
        with pytest.raises(RuntimeError):
            star.star_load_flat(spark, d)
    assert all(tables.read(name).isEmpty() for name in ("pop_info", "pop_detail_flat", "rejects"))
    star.star_load_flat(spark, d)
    star.star_load_flat(spark, d)
    assert [tables.read(name).count() for name in ("pop_info", "pop_detail_flat", "rejects")] == [2, 1, 1]


def test_moved_blocks_keep_every_district(spark, scratch):
    lines = [(i, district, "b", "20240219", hour) for i, (district, hour) in enumerate([("A", 0), ("A", 1), ("B", 3), ("B", 4), ("A", 7)])]
    lines += [(10, "C", "n", "20240219", 2), (11, "D", "n", "20240219", 5), (12, "D", "n", "20240219", 5)]
    d = write_tables(spark, scratch, lines, [(7, "A", "b", dt.datetime(2023, 1, 1)), (8, "A", "silent", dt.datetime(2023, 1, 1))])

    def hour(time):
        return time and time.hour

    for _ in range(2):
        rows = sorted(star.star_load_moves(spark, d).collect(), key=lambda r: (r.census_id, r.period))
        assert [(r.census_id, r.period, r.adm_id, hour(r.valid_from), hour(r.valid_to), r.facts, r.total) for r in rows] == [
            ("b", 1, "A", None, 3, 2, 21.0), ("b", 2, "B", 3, 7, 2, 27.0), ("b", 3, "A", 7, None, 1, 17.0),
            ("n", 1, "C", 2, 5, 1, 12.0), ("n", 2, "D", 5, None, 1, 15.0), ("silent", 1, "A", None, None, 0, 0.0)]
        keys = [r.pop_id for r in rows]
        assert (keys[0], keys[-1]) == (7, 8) and len(set(keys)) == 6 and min(set(keys) - {7, 8}) > 8
        stored = spark.read.parquet(dataset_store(spark, d, "star_moves", "facts"))
        assert stored.count() == 7 and {r[0] for r in stored.select("pop_info_id").collect()} == set(keys) - {8}
        assert spark.read.parquet(dataset_store(spark, d, "star_moves", "periods")).count() == 6


def test_array_facts(spark, scratch):
    d = write_tables(spark, scratch, [(1, "A", "x", "20240219", 0)], [(1, "Z", "y", dt.datetime(2023, 1, 1))])
    r = star.star_load_arrays(spark, d).first()
    assert len(r["pop_m"]) == 8 and len(r["pop_f"]) == 8 and r["pop_m"][1] == 2.0


def test_stream_restart_gives_batch_rows(spark, scratch):
    landing = tempfile.mkdtemp(dir=scratch)
    rows = [(i, "LOCAL_PEOPLE_20240219.csv", "20240219", i % 3, "A", f"b{i % 2}", float(i),
             *[1.0] * (len(bands.RAW_COUNT_COLUMNS) - 1)) for i in range(1, 9)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    store, ckpt = landing + "-store", landing + "-ckpt"
    # deliveries arrive as files in one landing folder; the stream stops after the first
    flat = landing
    df.filter("line_id <= 4").toPandas().to_parquet(os.path.join(flat, "raw-1.parquet"))
    run_hourly_ingest(spark, flat, store, ckpt, 1, file_glob="raw-*.parquet")
    df.filter("line_id > 4").toPandas().to_parquet(os.path.join(flat, "raw-2.parquet"))
    out = run_hourly_ingest(spark, flat, store, ckpt, 1, file_glob="raw-*.parquet")
    again = run_hourly_ingest(spark, flat, store, ckpt, 1, file_glob="raw-*.parquet")
    batch = pop.curated_block_hours(df)
    assert out.count() == batch.count() == again.count() == 6
    assert out.exceptAll(batch).count() == 0
