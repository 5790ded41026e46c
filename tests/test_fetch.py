"""fetch_pages with in-memory transports (no sockets)."""

import datetime as dt

from pagetables.sources.fetch import TransportError, ascii_url, fetch_one, fetch_pages, stored_responses


class Flaky:
    """Made-up transport: fails ``failures`` times per URL, then answers ``status``."""

    def __init__(self, failures, status=200, error=TransportError):
        self.failures, self.status, self.error, self.calls = failures, status, error, 0

    def __call__(self, url, timeout):
        self.calls += 1
        if self.calls <= self.failures:
            raise self.error("timed out")
        return self.status, "<html></html>"


def test_retries_count_total_attempts():
    t = Flaky(2)
    assert fetch_one("u", t, attempts=3, retry_delay=0, timeout=1, sleep=lambda s: None)[:2] == (200, "<html></html>")
    assert t.calls == 3


def test_http_error_status_is_returned_not_retried():
    t = Flaky(0, status=503)
    assert fetch_one("u", t, attempts=3, retry_delay=0, timeout=1, sleep=lambda s: None)[0] == 503
    assert t.calls == 1


def test_exhausted_attempts_give_null_status_and_error():
    t = Flaky(10, error=TimeoutError)
    status, body, error, tries = fetch_one("u", t, attempts=3, retry_delay=0, timeout=1, sleep=lambda s: None)
    assert (status, body, tries) == (None, None, 3) and "TimeoutError" in error
    assert t.calls == 3


def ok_transport(url, timeout):
    if url.endswith("/down"):
        raise TransportError("refused")
    return 200, f"<p>{url}</p>"


def test_fetch_pages_keeps_rows_and_fetches_each_url_once(spark):
    frontier = spark.createDataFrame([("https://a.example/x", 1), ("https://a.example/x", 2),
                                      ("https://a.example/down", 3), ("https://b.example/y", 4)],
                                     "url string, n int")
    out = fetch_pages(frontier, transport=ok_transport, attempts=2, retry_delay=0, timeout=1,
                      allowed_hosts={"a.example"})
    got = sorted((r.n, r.status, r.attempts, r.error is None) for r in out.collect())
    assert got == [(1, 200, 1, True), (2, 200, 1, True), (3, None, 2, False), (4, None, 0, False)]


def test_odd_urls_are_encoded():
    assert ascii_url("https://a.example/x y?q=ж") == "https://a.example/x%20y?q=%D0%B6"
    assert ascii_url("https://пример.example/%20") == "https://xn--e1afmkfd.example/%20"


def test_any_failure_of_a_url_becomes_its_error():
    def broken(url, timeout):
        raise ValueError("bad port")

    assert fetch_one("https://a.example:x/", broken, 2, 0, 1) == (None, None, "ValueError: bad port", 2)


def test_stored_responses_answer_the_frontier(spark):
    log = [("a", 1, 1, 200, "old", None), ("a", 2, 2, 200, "new", None), ("a", 3, 3, None, None, "reset"), ("a", 3, 3, None, None, "reset"),
           ("b", 4, 1, None, None, "one"), ("b", 5, 2, None, None, "two"), ("d", 6, 1, 200, "other", None)]
    log = spark.createDataFrame([(*r[:2], dt.datetime(2026, 1, r[2]), *r[3:]) for r in log], "url string, fetch_id long, fetched_at timestamp, status int, html string, error string")
    frontier = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("c", "x"), (None, "x")], "url string, reason string")
    found = sorted((tuple(r)[:6] for r in stored_responses(frontier, log).collect()), key=repr)
    assert found == sorted([("a", "x", 200, "new", None, 3), ("a", "y", 200, "new", None, 3), ("b", "x", None, None, "two", 2),
                            ("c", "x", None, None, None, None), (None, "x", None, None, None, None)], key=repr)
