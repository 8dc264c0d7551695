"""Enrichment through external services and programs, run on the executors.

Calls go through a *transport*: a picklable function
``transport(method, url, body, headers, connect_timeout, read_timeout)``
returning ``(status, text)``. The default uses ``urllib``; tests pass an
in-process stand-in so no socket is opened. Responses are stored, so reruns
and schema inference never repeat an answered call; a retried task can still
repeat a call, so calls are at-least-once and carry an idempotency key.
"""

from __future__ import annotations

import base64
import concurrent.futures as cf
import json
import os
import subprocess
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.session import work_path
from keyloom.sources.files import scan_table

Transport = Callable[[str, str, "str | None", dict, float, float], tuple[int, str]]

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def http_transport(method: str, url: str, body: str | None, headers: dict,
                   connect_timeout: float, read_timeout: float) -> tuple[int, str]:
    """Plain HTTP(S) with certificate checks left on; non-2xx statuses are
    returned, not raised."""
    data = body.encode("utf-8") if body is not None else None
    req = urllib.request.Request(url, data=data, method=method, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=max(connect_timeout, read_timeout)) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def basic_auth(user: str, password: str) -> dict:
    """Authorization header for HTTP Basic authentication."""
    token = base64.b64encode(f"{user}:{password}".encode()).decode()
    return {"Authorization": f"Basic {token}"}


def param_text(c: Column) -> Column:
    """Column as request parameter text (null stays null)."""
    return c.cast("string")


def request_columns(params: Sequence[tuple[str, Column]]) -> tuple[Column, Column]:
    """``(get_query, post_body)`` for ordered ``(key, value)`` parameters.

    GET: ``key=value`` pairs joined by '&', keys and values form-URL-encoded
    as UTF-8. Other methods: a JSON object of string values, in order.
    """
    pairs = [F.concat(F.url_encode(F.lit(k)), F.lit("="), F.url_encode(v)) for k, v in params]
    query = F.concat_ws("&", *pairs)
    body = F.to_json(F.struct(*[v.alias(k) for k, v in params]))
    return query, body


def inputs_from_text(df: DataFrame, column: str, keys: Sequence[str], record_sep: str = ";",
                     field_sep: str = "#") -> DataFrame:
    """Split delimited option text into one parameter row per record.

    Separators are literal characters. Missing fields are null and extra
    fields are ignored; empty records are skipped.
    """
    rec = F.explode(F.split(F.col(column), _literal_regex(record_sep))).alias("_rec")
    rows = df.select(rec).where(F.col("_rec") != "")
    fields = F.split(F.col("_rec"), _literal_regex(field_sep))
    return rows.select(*[F.try_element_at(fields, F.lit(i + 1)).alias(k)
                         for i, k in enumerate(keys)])


def inputs_from_table(spark: SparkSession, name: str, columns: dict[str, str]) -> DataFrame:
    """Parameter rows from a catalog table or session view.

    ``columns`` maps the table's columns to the service's keys, in order. Values become
    text as they are stored; nulls and repeated rows stay. An unknown name raises.
    """
    return scan_table(spark, name, list(columns)).select(
        *[F.col(c).cast("string").alias(key) for c, key in columns.items()])


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def request_key(method: str, url: str, request: Column) -> Column:
    """Stable key of one call: hash of method, URL and request text."""
    return F.sha2(F.concat_ws("\u0001", F.lit(method), F.lit(url), F.coalesce(request, F.lit(""))), 256)


def _caller(method: str, url: str, headers: dict, transport: Transport, connect_timeout: float,
            read_timeout: float, signer: Callable | None = None, calls_at_once: int = 8):
    def call_one(key: str, request: str | None) -> tuple[int | None, str | None, str | None]:
        target, payload = url, None
        if method == "GET":
            target = f"{url}?{request}" if request else url
        else:
            payload = request
        h = dict(headers)
        h["Idempotency-Key"] = key
        if payload is not None:
            h.setdefault("Content-Type", "application/json")
        try:
            if signer is not None:
                # per-request signatures (for example OAuth 1) are
                # made on the executor and never stored
                h = signer(method, target, payload, h)
            status, text = transport(method, target, payload, h, connect_timeout, read_timeout)
            return int(status), text, None if 200 <= int(status) < 300 else f"HTTP status {status}"
        except Exception as e:  # a failed call is a row outcome, not a task failure
            return None, None, f"{type(e).__name__}: {e}"

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with cf.ThreadPoolExecutor(calls_at_once) as pool:
            for pdf in batches:
                answers = list(pool.map(call_one, pdf["request_key"], pdf["request"]))
                status, body, error = zip(*answers) if answers else ((), (), ())
                yield pd.DataFrame({"request_key": pdf["request_key"], "status": list(status),
                                    "body": list(body), "error": list(error)})
    return call


def call_service(requests: DataFrame, method: str, url: str, headers: dict | None = None,
                 transport: Transport | None = None, partitions: int | None = None,
                 connect_timeout: float = 1.0, read_timeout: float = 5.0,
                 signer: Callable | None = None, calls_at_once: int = 8) -> DataFrame:
    """One call per distinct ``(request_key, request)`` row, spread over
    ``partitions`` tasks (by default the cluster's parallelism), each with up to
    ``calls_at_once`` open calls; returns ``(request_key, status, body, error)``.
    ``transport`` and ``signer`` must be safe to call from several threads.
    ``signer(method, url, body, headers)`` may return headers that
    authenticate each request."""
    fn = _caller(method.upper(), url, headers or {}, transport or http_transport,
                 connect_timeout, read_timeout, signer, calls_at_once)
    todo = requests.select("request_key", "request").dropDuplicates(["request_key"])
    partitions = partitions or requests.sparkSession.sparkContext.defaultParallelism
    return todo.repartition(partitions, "request_key").mapInPandas(fn, RESPONSE_SCHEMA)


def parse_responses(responses: DataFrame, schema: T.StructType | None = None,
                    sample_fraction: float = 0.3, seed: int = 42, body_col: str = "body"
                    ) -> tuple[DataFrame, T.StructType]:
    """Parse stored response bodies as JSON into ``output``.

    Without ``schema``, one is inferred from a sample of the stored bodies
    (never from new calls); fields seen only outside the sample are dropped.
    """
    if schema is None:
        spark = responses.sparkSession
        bodies = responses.where(F.col(body_col).isNotNull()).select(body_col)
        sample = bodies if sample_fraction >= 1 else bodies.sample(False, sample_fraction, seed)
        if sample.isEmpty():
            sample = bodies.limit(3)
        # a line break is never part of a JSON value, so each body fits on one line of text
        path = work_path(spark, "response_sample")
        sample.select(F.regexp_replace(body_col, r"[\r\n]+", " ")).write.text(path)
        schema = spark.read.json(path).schema
        schema = T.StructType([f for f in schema.fields if f.name != "_corrupt_record"])
    return responses.withColumn("output", F.from_json(F.col(body_col), schema)), schema


def enrich(inputs: DataFrame, params: Sequence[tuple[str, Column]], url: str,
           method: str = "POST", headers: dict | None = None, transport: Transport | None = None,
           store_path: str | None = None, include_inputs: bool = True, partitions: int | None = None,
           schema: T.StructType | None = None, sample_fraction: float = 1.0,
           connect_timeout: float = 1.0, read_timeout: float = 5.0,
           signer: Callable | None = None) -> DataFrame:
    """Call a service once per input row and attach the parsed response.

    With ``store_path`` responses are kept as Parquet keyed by request hash:
    requests with a final answer there are not called again. Without ``schema``,
    one is inferred from ``sample_fraction`` of the bodies, by default all. Returns the inputs (unless
    ``include_inputs`` is false) plus ``request_key``, ``output``, ``status``
    and ``error``.
    """
    spark = inputs.sparkSession
    m = method.upper()
    query, body = request_columns(params)
    request = query if m == "GET" else body
    keyed = inputs.withColumn("request", request).withColumn("request_key",
                                                             request_key(m, url, F.col("request")))
    if store_path is None:
        responses = call_service(keyed, m, url, headers, transport, partitions,
                                 connect_timeout, read_timeout, signer)
        responses = _materialise(spark, responses)
    else:
        answered = _stored(spark, store_path)
        todo = keyed.join(answered.where(_final()).select("request_key"),
                          "request_key", "left_anti")
        fresh = call_service(todo, m, url, headers, transport, partitions,
                             connect_timeout, read_timeout, signer)
        fresh.write.mode("append").parquet(store_path)
        responses = _latest(spark.read.schema(RESPONSE_SCHEMA).parquet(store_path))
    parsed, _ = parse_responses(responses, schema, sample_fraction)
    out = keyed.join(parsed.select("request_key", "output", "status", "error"), "request_key", "left")
    cols = [c for c in inputs.columns] if include_inputs else []
    return out.select(*cols, "request_key", "output", "status", "error")


def _materialise(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Store responses once so inference and the join read them, not the service."""
    path = work_path(spark, "service_responses")
    responses.write.mode("overwrite").parquet(path)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(RESPONSE_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], RESPONSE_SCHEMA)


def _final() -> Column:
    """Whether a response is an answer to keep; those of a busy or absent service are not."""
    return F.coalesce(~F.col("status").isin(429, 502, 503, 504), F.lit(False))


def _latest(responses: DataFrame) -> DataFrame:
    """One response per key, preferring a final answer, then any answer."""
    ranked = responses.groupBy("request_key").agg(
        F.max_by(F.struct("status", "body", "error"),
                 F.col("status").isNotNull().cast("int") + _final().cast("int")).alias("r"))
    return ranked.select("request_key", "r.status", "r.body", "r.error")


# ---------------------------------------------------------------- concurrent per-row calls

def map_concurrent(df: DataFrame, fn: Callable, arg_cols: Sequence[str], key_cols: Sequence[str],
                   batch_size: int = 10, timeout: float = 5.0) -> DataFrame:
    """Apply a slow function to ``batch_size`` rows at a time per partition,
    on a thread pool, keeping input order.

    Each row gets ``result`` (text) or ``error``: the exception message, or a
    timeout message when its call is not done within ``timeout`` seconds of
    the batch start. Threads cannot be stopped, so ``fn`` should bound its own
    I/O; a timed-out call finishes in the background and is ignored.
    """
    keys, args = list(key_cols), list(arg_cols)
    fields = [df.schema[k] for k in keys]
    out_schema = T.StructType([*fields, T.StructField("result", T.StringType()),
                               T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool = cf.ThreadPoolExecutor(max_workers=batch_size)
        try:
            for pdf in batches:
                results, errors = [], []
                records = list(zip(*[pdf[a] for a in args]))
                for start in range(0, len(records), batch_size):
                    chunk = records[start:start + batch_size]
                    futures = [pool.submit(fn, *[_plain(v) for v in rec]) for rec in chunk]
                    deadline = time.monotonic() + timeout
                    stuck = False
                    for fut in futures:
                        left = deadline - time.monotonic()
                        try:
                            value = fut.result(timeout=max(left, 0))
                            results.append(None if value is None else str(value))
                            errors.append(None)
                        except cf.TimeoutError:
                            stuck = True
                            results.append(None)
                            errors.append(f"timed out after {timeout} s")
                        except Exception as e:  # each row keeps its own error
                            results.append(None)
                            errors.append(f"{type(e).__name__}: {e}" or type(e).__name__)
                    if stuck:
                        # leave the busy threads behind so later rows get free workers
                        pool.shutdown(wait=False, cancel_futures=True)
                        pool = cf.ThreadPoolExecutor(max_workers=batch_size)
                out = pdf[keys].copy()
                out["result"] = results
                out["error"] = errors
                yield out
        finally:
            pool.shutdown(wait=False, cancel_futures=True)

    return df.select(*dict.fromkeys(keys + args)).mapInPandas(run, out_schema)


def _plain(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v.item() if hasattr(v, "item") else v


# ---------------------------------------------------------------- piping through a program

def pipe_rows(df: DataFrame, script_path: str, schema: T.StructType,
              interpreter: Sequence[str] = ("python3",)) -> DataFrame:
    """Stream each partition's rows as JSON lines through an external script
    and parse its output lines with ``schema``.

    The script is shipped with ``addFile`` and resolved on each executor. A
    non-zero exit status fails the task, so a broken script cannot silently
    drop rows.
    """
    spark = df.sparkSession
    spark.sparkContext.addFile(script_path)
    name = os.path.basename(script_path)
    cmd = list(interpreter)
    lines = df.select(F.to_json(F.struct(*df.columns)).alias("line"))
    out_schema = T.StructType([T.StructField("line", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        proc = subprocess.Popen([*cmd, SparkFiles.get(name)], stdin=subprocess.PIPE,
                                stdout=subprocess.PIPE, text=True, encoding="utf-8")
        failure: list[BaseException] = []

        def feed():
            try:
                for pdf in batches:
                    for line in pdf["line"]:
                        proc.stdin.write(line + "\n")
                proc.stdin.close()
            except BaseException as e:  # surfaced after the reader finishes
                failure.append(e)
                proc.stdin.close()

        writer = threading.Thread(target=feed, daemon=True)
        writer.start()
        chunk: list[str] = []
        for out_line in proc.stdout:
            chunk.append(out_line.rstrip("\n"))
            if len(chunk) >= 10_000:
                yield pd.DataFrame({"line": chunk})
                chunk = []
        writer.join()
        code = proc.wait()
        if failure:
            raise failure[0]
        if code != 0:
            raise RuntimeError(f"piped command exited with status {code}")
        if chunk:
            yield pd.DataFrame({"line": chunk})

    piped = lines.mapInPandas(run, out_schema)
    return piped.select(F.from_json("line", schema).alias("r")).select("r.*")


# ---------------------------------------------------------------- concurrent jobs

def run_concurrently(jobs: dict[str, Callable[[], object]], max_workers: int = 4) -> list[dict]:
    """Run independent Spark actions at once from driver threads and report
    each outcome ``{name, ok, value, error, seconds}``. Every job is waited
    for, and the session stays open."""
    def timed(fn):
        start = time.monotonic()
        try:
            return True, fn(), None, time.monotonic() - start
        except Exception as e:  # one job's failure is its own outcome
            return False, None, f"{type(e).__name__}: {e}", time.monotonic() - start

    with cf.ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(inheritable_thread_target(timed), fn)
                   for name, fn in jobs.items()}
        out = []
        for name, fut in futures.items():
            ok, value, error, secs = fut.result()
            out.append({"name": name, "ok": ok, "value": value, "error": error, "seconds": secs})
    return out


def to_json_lines(rows: Sequence[dict]) -> list[str]:
    return [json.dumps(r, default=str) for r in rows]
