"""Service calls, concurrent per-row calls, piping, concurrent jobs and exports.

Every service here is an in-process function made up for the test; no socket
is opened.
"""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.parse

import pytest
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from keyloom.operators import external as ext
from keyloom.plans import service_jobs
from keyloom.sources.staged import (
    read_bulk_documents, send_bulk, stage_for_warehouse, write_bulk_requests,
)

# the stand-in services below run inside tasks
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_requests_encode_parameters(spark):
    df = spark.createDataFrame([(1, "a b", "x&y=é"), (2, "c", None)], "id bigint, q string, z string")
    query, body = ext.request_columns([("id", F.col("id").cast("string")), ("q", F.col("q")),
                                       ("z", F.col("z"))])
    rows = df.select(query.alias("g"), body.alias("p")).collect()
    assert rows[0].g == "id=1&q=a+b&z=x%26y%3D%C3%A9"
    assert json.loads(rows[0].p) == {"id": "1", "q": "a b", "z": "x&y=é"}
    assert rows[1].g == "id=2&q=c"


def test_inputs_from_text(spark):
    df = spark.createDataFrame([("1#a b;2#c",), ("3;;4#d#extra",)], "t string")
    rows = [tuple(r) for r in ext.inputs_from_text(df, "t", ["id", "q"]).collect()]
    assert rows == [("1", "a b"), ("2", "c"), ("3", None), ("4", "d")]


def make_service():
    def transport(method, url, body, headers, connect_timeout, read_timeout):
        # made-up service: echoes the id, fails for ids ending in 0, garbles ids ending in 7
        params = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query)) \
            if method == "GET" else json.loads(body)
        ident = params["id"]
        assert headers["Idempotency-Key"]
        if ident.endswith("0"):
            return 500, "server error"
        if ident.endswith("7"):
            return 200, "<html>"
        return 200, json.dumps({"id": ident, "double": 2 * int(ident)})
    return transport


def failing(method, url, body, headers, connect_timeout, read_timeout):
    raise ConnectionError("must not be called")


def inputs(spark):
    return spark.createDataFrame([(i,) for i in range(1, 31)], "id bigint")


@pytest.mark.parametrize("method", ["GET", "POST"])
def test_enrich_returns_status_and_errors(spark, method):
    df = inputs(spark)
    out = ext.enrich(df, [("id", F.col("id").cast("string"))], "https://svc.invalid/x", method,
                     transport=make_service())
    rows = {r.id: r for r in out.collect()}
    assert len(rows) == 30
    assert rows[3].status == 200 and rows[3].output.double == 6 and rows[3].error is None
    assert rows[10].status == 500 and rows[10].error == "HTTP status 500"
    assert rows[7].status == 200 and rows[7].output.double is None


def test_enrich_once_never_repeats_answered_calls(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    params = [("id", F.col("id").cast("string"))]
    first = ext.enrich(inputs(spark), params, "https://svc.invalid/x", "GET",
                       transport=make_service(), store_path=store)
    a = sorted((r.id, r.status, r.error) for r in first.collect())
    again = ext.enrich(inputs(spark), params, "https://svc.invalid/x", "GET",
                       transport=failing, store_path=store)
    b = sorted((r.id, r.status, r.error) for r in again.collect())
    assert a == b and spark.read.parquet(store).count() == 30


def test_parse_with_declared_schema(spark):
    stored = spark.createDataFrame([("k1", 200, '{"a": 1, "b": "x"}', None),
                                    ("k2", 200, '{"a": 2}', None)], ext.RESPONSE_SCHEMA)
    parsed, schema = ext.parse_responses(stored, schema=None, sample_fraction=1.0)
    assert {f.name for f in schema.fields} == {"a", "b"}
    assert sorted(r.output.a for r in parsed.collect()) == [1, 2]


def slow_or_failing(x):
    if x % 10 == 0:
        raise ValueError(f"bad {x}")
    if x == 13:
        time.sleep(3)
    return x * 2


@pytest.mark.parametrize("batch", [1, 10])
def test_map_concurrent_keeps_every_row(spark, batch):
    df = spark.range(1, 21).repartition(2)
    out = ext.map_concurrent(df, slow_or_failing, ["id"], ["id"], batch_size=batch, timeout=1.0)
    rows = {r.id: r for r in out.collect()}
    assert len(rows) == 20
    assert {i for i, r in rows.items() if r.error} == {10, 13, 20}
    assert "timed out" in rows[13].error and "bad 10" in rows[10].error
    assert rows[4].result == "8"


def test_upper_title_function(spark):
    df = spark.createDataFrame([(1, "straße"), (2, None)], "listing_id bigint, title string")
    rows = {r.listing_id: r for r in service_jobs.map_concurrent_job(df).collect()}
    assert rows[1].result == "STRASSE" and rows[2].result is None and rows[2].error


def test_pipe_rows_through_a_script(spark, scratch_dir):
    script = os.path.join(scratch_dir, "double.py")
    with open(script, "w") as f:
        f.write("import json, sys\n"
                "for line in sys.stdin:\n"
                "    print(json.dumps({'v': 2 * json.loads(line)['id']}))\n")
    out = ext.pipe_rows(spark.range(1, 6).repartition(2), script, "v bigint",
                        interpreter=(sys.executable,))
    assert sorted(r.v for r in out.collect()) == [2, 4, 6, 8, 10]
    broken = os.path.join(scratch_dir, "broken.py")
    with open(broken, "w") as f:
        f.write("import sys\nsys.exit(3)\n")
    with pytest.raises(Exception, match="status 3"):
        ext.pipe_rows(spark.range(1, 6), broken, "v bigint", interpreter=(sys.executable,)).collect()


def test_run_concurrently(spark):
    evens = spark.range(1, 11).where("id % 2 = 0")
    res = {o["name"]: o for o in ext.run_concurrently({
        "evens": lambda: sorted(r.id for r in evens.collect()),
        "count": lambda: spark.range(11, 21).count(),
        "broken": lambda: spark.sql("SELECT * FROM no_such_table").collect()})}
    assert res["evens"]["value"] == [2, 4, 6, 8, 10] and res["count"]["value"] == 10
    assert not res["broken"]["ok"] and res["broken"]["error"]
    assert spark.range(3).count() == 3


def test_bulk_documents_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, "Café \"x\"", None, 2.5), (2, None, "b", None)],
                               "listing_id bigint, title string, color string, rate double")
    write_bulk_requests(df, "rental_listings", scratch_dir + "/bulk")
    lines = [r.value for r in spark.read.text(scratch_dir + "/bulk").collect()]
    assert lines.count(json.dumps({"create": {"_index": "rental_listings"}})) == 2
    docs = {json.loads(r.document)["listing_id"]: json.loads(r.document)
            for r in read_bulk_documents(spark, scratch_dir + "/bulk").collect()}
    assert docs[1] == {"listing_id": 1, "title": 'Café "x"', "rate": 2.5}
    assert docs[2] == {"listing_id": 2, "color": "b"}


def test_warehouse_staging_replaces(spark, scratch_dir):
    df = spark.createDataFrame([("u1", None, True), ("u2", "CITY", None)],
                               "search_term_uuid string, search_term_type string, "
                               "is_strategic_destination boolean")
    stage_for_warehouse(df, scratch_dir + "/stage")
    stage_for_warehouse(df, scratch_dir + "/stage")
    lines = [json.loads(r.value) for r in spark.read.text(scratch_dir + "/stage/data").collect()]
    assert len(lines) == 2
    assert {"search_term_uuid": "u1", "search_term_type": None,
            "is_strategic_destination": True} in lines
    schema = json.loads(spark.read.text(scratch_dir + "/stage/schema").first().value)
    assert [c["name"] for c in schema] == df.columns and schema[2]["type"] == "BOOLEAN"


def test_send_bulk_keeps_pairs_together(spark, scratch_dir):
    received = os.path.join(scratch_dir, "received")
    os.makedirs(received)

    def receiver(method, url, body, headers, connect_timeout, read_timeout):
        # made-up index endpoint: stores each bulk body it receives
        with open(os.path.join(received, f"{os.getpid()}-{time.time_ns()}.ndjson"), "w") as f:
            f.write(body)
        return 200, '{"errors": false}'

    df = spark.range(0, 250).selectExpr("id AS listing_id", "concat('t', id) AS title")
    write_bulk_requests(df.repartition(3), "rental_listings", scratch_dir + "/bulk")
    send_bulk(spark, scratch_dir + "/bulk", "https://index.invalid", receiver, batch_lines=40)
    ids = []
    for name in os.listdir(received):
        lines = open(os.path.join(received, name)).read().splitlines()
        assert len(lines) % 2 == 0
        for action, doc in zip(lines[::2], lines[1::2]):
            assert json.loads(action) == {"create": {"_index": "rental_listings"}}
            ids.append(json.loads(doc)["listing_id"])
    assert sorted(ids) == list(range(250))


def test_signer_adds_headers(spark):
    def signer(method, url, body, headers):
        return {**headers, "Authorization": f"Signed {len(url)}"}

    def echo(method, url, body, headers, connect_timeout, read_timeout):
        # made-up service that reports whether the request was signed
        return 200, json.dumps({"signed": headers.get("Authorization", "").startswith("Signed")})

    out = ext.enrich(inputs(spark), [("id", F.col("id").cast("string"))], "https://svc.invalid/x",
                     "GET", transport=echo, signer=signer)
    assert all(r.output.signed for r in out.collect())


def test_rare_fields_and_failed_calls(spark, scratch_dir):
    calls = spark.createDataFrame([(i,) for i in range(300)], "id bigint")
    state = {"status": 503}

    def transport(method, url, body, headers, connect_timeout, read_timeout, state=state):
        # made-up service: one answer has a field of its own, one fails at first
        ident = int(dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))["id"])
        if ident == 7:
            return state["status"], json.dumps({"id": ident})
        return 200, json.dumps({"id": ident} | ({"rare": "x"} if ident == 123 else {}))

    def run():
        return {r.id: r for r in ext.enrich(
            calls, [("id", F.col("id").cast("string"))], "http://service", "GET", transport=transport,
            store_path=f"{scratch_dir}/answers").collect()}

    first = run()
    assert first[123].output.rare == "x" and first[7].status == 503
    state["status"] = 200
    assert run()[7].status == 200


def test_coordinates_have_no_exponent(spark):
    df = spark.createDataFrame([(0.0005,), (-1.5e-5,), (12.25,), (2.0e8,)], "x double")
    texts = [r[0] for r in df.select(service_jobs.shortest_decimal(F.col("x"))).collect()]
    assert texts == ["0.0005", "-0.000015", "12.25", "200000000.0"]


def test_busy_index_gets_every_document_once(spark, scratch_dir):
    taken = os.path.join(scratch_dir, "taken")
    os.makedirs(taken)

    def busy_index(method, url, body, headers, connect_timeout, read_timeout):
        # made-up index: busy at the first call of a batch, then turns a third of it away
        lines = body.splitlines()
        ids = [json.loads(d)["listing_id"] for d in lines[1::2]]
        called = os.path.join(taken, f"call-{ids[0]}")
        if len(ids) == 20 and not os.path.exists(called):
            open(called, "w").close()
            return 503, "busy"
        accepted = [len(ids) < 20 or i % 3 > 0 for i in ids]
        for i, ok in zip(ids, accepted):
            if ok:
                with open(os.path.join(taken, f"doc-{i}"), "a") as f:
                    f.write("x")
        return 200, json.dumps({"errors": not all(accepted), "items": [
            {"create": {"status": 201 if ok else 429}} for ok in accepted]})

    df = spark.range(0, 200, 1, 2).selectExpr("id AS listing_id", "'a\nb' AS title")
    write_bulk_requests(df, "rental_listings", scratch_dir + "/bulk")
    send_bulk(spark, scratch_dir + "/bulk", "https://index.invalid", busy_index, batch_lines=40, wait=0.01)
    docs = [n for n in os.listdir(taken) if n.startswith("doc")]
    assert len(docs) == 200 and all(os.path.getsize(os.path.join(taken, n)) == 1 for n in docs)
    with pytest.raises(Exception, match="rejected with status 400"):
        send_bulk(spark, scratch_dir + "/bulk", "https://index.invalid", lambda *a: (400, "bad"))


def test_inputs_from_a_named_table(spark):
    spark.createDataFrame([(" É ", -5, None), (None, None, ""), (None, None, "")],
                          "a string, b long, c string").createOrReplaceTempView("service_inputs")
    rows = ext.inputs_from_table(spark, "service_inputs", {"b": "geo", "a": "name", "c": "x"})
    assert rows.columns == ["geo", "name", "x"]
    assert sorted(map(tuple, rows.collect()), key=repr) == [("-5", " É ", None), (None, None, ""), (None, None, "")]
    with pytest.raises(AnalysisException):
        ext.inputs_from_table(spark, "no_such_table", {"a": "a"})
