"""Orders admitted from streams, whatever arrives first and wherever the job stops."""

import random
from collections import Counter

import pytest

from crankset import schemas
from crankset.plans import jobs
from crankset.streaming.order_admission import TABLES, Admissions, admit_orders
from tests.test_catalogue_csv import HEADER


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: customers 1 to 9 exist, order 7 repeats, and lines also name orders 90 to 95.
    import datetime as dt

    draw = random.Random(5)
    customers = [(i,) for i in range(1, 10)]
    orders = [(i, draw.randint(1, 12), dt.date(2017, 1, 1), None, "Approved") for i in range(40)]
    items = [(draw.choice([*range(30), *range(90, 96)]), draw.randint(0, 5), 1) for _ in range(150)]
    return {"customers": customers, "orders": [*orders, orders[7], orders[7]], "items": [*items, items[0]]}


def expected(rows):
    known, lines = {c for (c,) in rows["customers"]}, Counter(i[0] for i in rows["items"])
    found = {o[0]: ("admitted" if o[1] in known else "customer missing", o[1]) for o in rows["orders"]}
    return {o: (*found.get(o, ("order missing", None)), lines[o]) for o in found.keys() | lines.keys()}


def landed(spark, folder, rows, seed):
    """Streams over the rows in files of random order, each file a batch of its own."""
    for name, schema in TABLES.items():
        shuffled = random.Random(seed).sample(rows[name], len(rows[name]))
        for part in range(3):
            spark.createDataFrame(shuffled[part::3], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
    return [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{name}") for name, schema in TABLES.items()]


def status(admissions):
    return {r.order_id: tuple(r)[1:] for r in admissions.status().collect()}


def test_result_does_not_depend_on_arrival_or_stops(spark, tmp_path, rows, monkeypatch):
    streams = landed(spark, tmp_path / "landing", rows, seed=1)
    out, progress, write = str(tmp_path / "out"), str(tmp_path / "progress"), Admissions._write
    calls = []

    def stop_once(self, df, table, batch, outcome):
        calls.append(table)
        if len(calls) == 8:
            raise OSError("the job is stopped here")
        write(self, df, table, batch, outcome)

    monkeypatch.setattr(Admissions, "_write", stop_once)
    with pytest.raises(Exception, match="stopped here"):
        admit_orders(*streams, out, progress)
    assert status(Admissions(spark, out)) != expected(rows)
    found = admit_orders(*streams, out, progress)
    assert status(found) == expected(rows)
    assert status(admit_orders(*streams, out, progress)) == expected(rows)
    admitted = {o for o, (state, _, _) in expected(rows).items() if state == "admitted"}
    assert sorted(r.order_id for r in found.admitted("orders").collect()) == sorted(admitted)
    lines = Counter(tuple(r) for r in found.admitted("items").collect())
    assert lines == Counter(i for i in rows["items"] if i[0] in admitted)


def test_late_customers_and_repeated_batches(spark, tmp_path, rows):
    found = Admissions(spark, str(tmp_path / "out"))

    def arrive(batch_id, **tables):
        from pyspark.sql import functions as F

        for name, schema in TABLES.items():
            own = F.struct(*schema.names)
            part = spark.createDataFrame(tables.get(name, []), schema)
            part = part.select(*((own if t == name else F.lit(None).cast(TABLES[t])).alias(t) for t in TABLES))
            whole = part if name == "customers" else whole.unionByName(part)
        found.add(whole, batch_id)

    arrive(0, items=rows["items"])
    assert {s for s, _, _ in status(found).values()} == {"order missing"}
    arrive(1, orders=rows["orders"])
    assert {s for s, _, _ in status(found).values()} == {"order missing", "customer missing"}
    arrive(2, customers=rows["customers"])
    arrive(2, customers=rows["customers"], items=rows["items"])
    arrive(3, orders=rows["orders"][:9])
    assert status(found) == expected(rows) and found.admitted("orders").count() == len({o[0] for o in rows["orders"] if o[1] < 10})


def test_history_job_goes_on_where_it_stopped(spark, tmp_path, monkeypatch):
    # Made-up exports of one product; the first run stops after the lines were loaded.
    lines = [HEADER, "1,Solex,Road,low,small,1,\r", "1,Trek,Road,low,small,1,\r"]
    feed = spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate(lines)], schemas.PRODUCT_FEED)
    feed.coalesce(1).write.parquet(f"{tmp_path}/product_feed.parquet")
    from crankset.streaming import catalogue_history

    def stop(lines):
        raise OSError("the job is stopped here")

    with monkeypatch.context() as stopped:
        stopped.setattr(catalogue_history, "product_versions", stop)
        with pytest.raises(OSError):
            jobs.catalogue_change_history_job(spark, str(tmp_path))
    for _ in range(2):
        found = jobs.catalogue_change_history_job(spark, str(tmp_path)).collect()
        assert sorted((r.version, r.brand, r.is_current) for r in found) == [(1, "Solex", False), (2, "Trek", True)]
