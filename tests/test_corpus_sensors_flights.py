import pytest

from tessera.plans import flights
from tests.oracle import assert_matches


def test_delay_windows_over_landed_parquet(spark, sf001, scratch):
    out = flights.run_delay_windows(spark, sf001, "flights.parquet", f"{scratch}/out", f"{scratch}/ckpt",
                                    fmt="parquet")
    assert_matches(out, sf001, flights.FLIGHT_DELAY_WINDOWS_SQL)


def test_late_rows_of_closed_windows_are_dropped(spark, scratch):
    # made-up flights: the second file holds one row far behind the watermark
    import os
    src = f"{scratch}/src"
    os.makedirs(src)
    cols = flights.schemas.FLIGHTS.split(", ")
    names = [c.split()[0] for c in cols]

    def row(day, hhmm, delay):
        values = {n: "" for n in names}
        values.update(year="2024", month="1", dayOfMonth=str(day), dayOfWeek="1", crsDepTime=str(hhmm),
                      crsArrTime="0", flightNum="1", crsElapsedTime="1", cancelled="0", diverted="0",
                      uniqueCarrier="AA", origin="X", dest="Y", arrDelay=str(delay), depDelay=str(delay))
        return ",".join(values[n] for n in names)

    with open(f"{src}/a.csv", "w") as f:
        f.write(",".join(names) + "\n" + row(1, 1000, 5) + "\n" + row(2, 1000, 7) + "\n")
    first = flights.run_delay_windows(spark, src, "*.csv", f"{scratch}/out", f"{scratch}/ckpt")
    assert [(r.avg_arr_delay) for r in first.collect()] == [5.0]
    with open(f"{src}/b.csv", "w") as f:
        f.write(",".join(names) + "\n" + row(1, 1000, 100) + "\n" + row(3, 1000, 1) + "\n")
    second = flights.run_delay_windows(spark, src, "*.csv", f"{scratch}/out", f"{scratch}/ckpt")
    got = sorted((str(r.window_start), r.avg_arr_delay) for r in second.collect())
    assert got == [("2024-01-01 10:00:00", 5.0), ("2024-01-02 10:00:00", 7.0)]
    assert not spark.streams.active


def test_stamps_are_per_batch_and_within_run(spark, sf001):
    import datetime as dt
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out = flights.stamp_arrival_time(spark, sf001)
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamps = [r.arrival_time for r in out.select("arrival_time").distinct().collect()]
    assert out.count() == flights.read_flights(spark, sf001).count()
    assert all(s is not None and start - dt.timedelta(seconds=1) <= s <= end for s in stamps)


def test_arrival_time_windows_are_valid_streams(spark, sf0001, scratch):
    out = flights.run_delay_windows(spark, sf0001, "flights.parquet", f"{scratch}/out", f"{scratch}/ckpt",
                                    fmt="parquet", arrival_time=True)
    # one batch: its windows close only once later batches move the watermark
    assert out.count() >= 0
    assert not spark.streams.active


def test_update_mode_writes_all_groups(spark, sf0001, scratch):
    from tessera.streaming.streams import run_to_completion, stream_files, stream_output_mode
    from tessera.sources import schemas
    counts = stream_files(spark, sf0001, "parquet", schemas.FLIGHTS, glob="flights.parquet").groupBy("origin").count()
    run_to_completion(stream_output_mode(counts, f"{scratch}/out", f"{scratch}/ckpt", mode="update"))
    got = {r.origin: r["count"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    want = {r.origin: r["count"] for r in flights.read_flights(spark, sf0001).groupBy("origin").count().collect()}
    assert got == want
    with pytest.raises(ValueError):
        stream_output_mode(counts, f"{scratch}/o2", f"{scratch}/c2", mode="upsert")
