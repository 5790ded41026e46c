"""Fetching pages over the network as a Spark job.

``fetch_pages`` adds status, body and error to every row of a URL table.  Each
distinct URL is fetched once: the URLs are spread over ``partitions`` tasks (which
bounds the load put on the sites) and fetched inside ``mapInPandas``; the responses
are checkpointed before they are joined back, so a recomputed partition never
fetches again.

Retry rules: ``attempts`` is the total number of tries; only transport failures
(timeouts, refused or reset connections, DNS errors) are retried, after a fixed
``retry_delay``; an HTTP error status is a response and is returned as is.  When all
attempts fail, status and body are NULL and ``error`` holds the last failure.

A transport is ``transport(url, timeout) -> (status, body)`` and raises
``TransportError`` (or ``TimeoutError``/``OSError``) for a failure worth retrying.
The default uses ``urllib`` with certificate verification and a total deadline.
"""

from __future__ import annotations

import sys
import sysconfig
import time
from urllib.parse import quote, urlsplit, urlunsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.operators.pages import materialize

RESPONSE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])


# Python workers need not have this package installed: the fetch function travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_INSTALLED = tuple(p for p in {sysconfig.get_paths()["stdlib"], sysconfig.get_paths()["purelib"],
                               sysconfig.get_paths()["platlib"]} if p)


def _ship_with_tasks(fn) -> None:
    """Pickle the module defining ``fn`` by value unless it is installed on every worker."""
    module = sys.modules.get(getattr(fn, "__module__", None) or "")
    path = getattr(module, "__file__", None)
    if module is not None and path and not path.startswith(_INSTALLED):
        cloudpickle.register_pickle_by_value(module)


class TransportError(Exception):
    """A failed request that may succeed when tried again."""


def ascii_url(url: str) -> str:
    """``url`` with its host in IDNA form and everything else that is not allowed in a request percent-encoded."""
    parts = urlsplit(url.strip())
    host = parts.netloc if parts.netloc.isascii() else parts.netloc.encode("idna").decode()
    kept = "%/:=&?~+!$,;'@()*[]"
    return urlunsplit((parts.scheme, host, quote(parts.path, safe=kept), quote(parts.query, safe=kept), ""))


def _decoded(body: bytes, charset: str | None) -> str:
    try:
        return body.decode(charset or "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


def urllib_transport(url: str, timeout: float):
    """GET ``url`` with TLS verification; the whole exchange must end within ``timeout``."""
    import ssl
    import urllib.error
    import urllib.request

    deadline = time.monotonic() + timeout
    context = ssl.create_default_context()
    try:
        with urllib.request.urlopen(ascii_url(url), timeout=timeout, context=context) as resp:
            chunks = []
            while True:
                if time.monotonic() > deadline:
                    raise TimeoutError(f"total timeout of {timeout}s exceeded")
                chunk = resp.read1(65536)  # what has arrived, so that the deadline is checked
                if not chunk:
                    break
                chunks.append(chunk)
            return resp.status, _decoded(b"".join(chunks), resp.headers.get_content_charset())
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp is not None else None
        return e.code, body
    except (urllib.error.URLError, OSError) as e:
        raise TransportError(str(e)) from e


def fetch_one(url, transport, attempts, retry_delay, timeout, sleep=time.sleep):
    """Try ``url`` up to ``attempts`` times; returns (status, body, error, tries).

    Whatever goes wrong with one URL becomes its error and leaves the other URLs alone.
    """
    error = None
    for attempt in range(1, max(1, attempts) + 1):
        try:
            status, body = transport(url, timeout)
            return status, body, None, attempt
        except Exception as e:
            error = f"{type(e).__name__}: {e}"
            if attempt < attempts:
                sleep(retry_delay)
    return None, None, error, max(1, attempts)


def fetch_pages(frontier: DataFrame, url_col: str = "url", transport=None, attempts: int = 3,
                retry_delay: float = 1.0, timeout: float = 30.0, partitions: int | None = None,
                allowed_hosts: set[str] | None = None) -> DataFrame:
    """Every frontier row with status, html, error, attempts and fetched_at of its URL."""
    transport = transport or urllib_transport
    _ship_with_tasks(transport)
    spark = frontier.sparkSession
    partitions = partitions or spark.sparkContext.defaultParallelism
    hosts = None if allowed_hosts is None else frozenset(allowed_hosts)

    def fetch_batches(batches):
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                if hosts is not None and (urlsplit(url).hostname or "") not in hosts:
                    out.append((url, None, None, "host not allowed", 0, pd.Timestamp.now(tz="UTC")))
                    continue
                status, body, error, tries = fetch_one(url, transport, attempts, retry_delay, timeout)
                out.append((url, status, body, error, tries, pd.Timestamp.now(tz="UTC")))
            yield pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA.fields]).astype(
                {"status": "Int32", "attempts": "Int32"})

    urls = frontier.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    responses = materialize(urls.repartition(partitions).mapInPandas(fetch_batches, RESPONSE_SCHEMA))
    return frontier.join(responses.withColumnRenamed("url", url_col), url_col, "left")


def stored_responses(frontier: DataFrame, log: DataFrame, url_col: str = "url") -> DataFrame:
    """Every frontier row with what ``fetch_pages`` would add to it, answered from stored fetches instead of the network.

    A URL's answer is its newest fetch with a status and ``attempts`` the number of its fetches.  If all
    failed, the newest error is returned, and nothing if there is none.
    """
    wanted = frontier.select(F.col(url_col).alias("url")).distinct()
    fetches = log.join(wanted, "url", "left_semi").dropDuplicates(["fetch_id"])
    newest = F.struct(F.col("status").isNotNull().alias("answered"), "fetched_at", "fetch_id", "status", "html", "error")
    answers = fetches.groupBy("url").agg(F.max(newest).alias("r"), F.count("*").cast("int").alias("attempts"))
    answers = answers.select(F.col("url").alias(url_col), "r.status", "r.html", "r.error", "attempts", "r.fetched_at")
    return frontier.join(answers, url_col, "left")
