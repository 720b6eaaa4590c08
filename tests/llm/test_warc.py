"""Archives written and read back, and the assembly of captures."""

import gzip
import hashlib

from pyspark.sql import functions as F

from changelake.llm import warc
from changelake.workspace import new_run_dir

RECORD = ("record_id string, record_type string, concurrent_to array<string>, note string")


def test_payloads_survive_whatever_they_hold(spark):
    payloads = ["", "\n", "\r\n\r\n", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
                "é\r", "x" * 300_000, "\n\n\n", "end\n", "end\r\n\r\n"]
    df = spark.createDataFrame(list(enumerate(payloads)), "i int, p string").repartition(2)
    rows = df.select(warc.record(F.lit("response"), F.col("i").cast("string"), F.lit(warc.HTTP),
                                 warc.http_response(F.col("p"), F.octet_length("p"), F.lit(True)),
                                 WARC_Target_URI=F.lit("http://a.example/\r\nX: y")))
    path = new_run_dir(spark, "archives")
    warc.write_archives(rows, path)
    back = {int(r.record_id): r for r in warc.read_archives(spark, path).collect()}
    assert len(back) == len(payloads)
    for i, p in enumerate(payloads):
        assert back[i].payload.decode() == p and back[i].payload_bytes == len(p.encode())
        assert back[i].payload_digest == hashlib.sha1(p.encode()).hexdigest()
        assert back[i].target_uri == "http://a.example/ X: y" and back[i].http_status == 200


def test_archives_of_other_writers(spark, tmp_path):
    # Two gzip members, a folded header and a base-32 digest, as crawlers write them.
    one = (b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <i>\r\nX: a\r\n  b\r\nContent-Length: 4\r\n\r\nk: v\r\n\r\n")
    two = (b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <r>\r\nContent-Type: application/http; msgtype=response\r\n"
           b"WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\nWARC-Concurrent-To: <a>\r\nWARC-Concurrent-To: <b>\r\n"
           b"Content-Length: 38\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 7\r\n\r\n\r\n\r\n")
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(one) + gzip.compress(two))
    back = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert bytes(back["<i>"].payload) == b"k: v"
    assert back["<r>"].payload is None and back["<r>"].payload_bytes == 7
    assert back["<r>"].payload_digest == hashlib.sha1(b"").hexdigest() and back["<r>"].concurrent_to == ["<a>", "<b>"]


def test_captures_in_either_direction(spark):
    rows = [("r1", "response", [], "x"), ("q1", "request", ["r1"], "x"), ("m1", "metadata", ["r1"], "x"),
            ("m1", "metadata", ["r1"], "x"),  # a copy of the record in another archive
            ("q2", "request", [], "y"), ("r2", "response", ["q2"], "y"), ("m2", "metadata", ["r2"], None),
            ("r3", "revisit", [], None), ("m4", "metadata", ["gone"], "z"), ("i", "warcinfo", [], "z")]
    got = warc.assemble(spark.createDataFrame(rows, RECORD)).collect()
    found = {r.capture.record_id: ([q.record_id for q in r.requests], [m.record_id for m in r.metadata]) for r in got}
    assert len(got) == 3
    assert found == {"r1": (["q1"], ["m1"]), "r2": (["q2"], ["m2"]), "r3": ([], [])}
    assert warc.assemble(spark.createDataFrame([], RECORD)).count() == 0


def test_captures_that_name_several_records(spark):
    rows = [("r1", "response", ["q1", "m1"], "x"), ("q1", "request", [], "x"), ("m1", "metadata", [], "x"),
            ("m2", "metadata", ["q2"], "y"), ("q2", "request", ["n2"], "y"), ("n2", "metadata", None, "y"),
            ("r2", "response", ["m2"], "y")]
    got = warc.assemble(spark.createDataFrame(rows, RECORD)).collect()
    found = {r.capture.record_id: ([q.record_id for q in r.requests], sorted(m.record_id for m in r.metadata)) for r in got}
    assert len(got) == 2 and found == {"r1": (["q1"], ["m1"]), "r2": (["q2"], ["m2", "n2"])}


def test_revisits(spark):
    long, short = "p" * 1000, "p" * 999
    rows = [(1, long), (2, long), (3, short), (4, short), (5, None), (6, long), (7, "q" * 1000)]
    marked = warc.mark_revisits(spark.createDataFrame(rows, "id int, html string"), "id", "html")
    assert {r.id: r.first_key for r in marked.collect()} == {1: 6, 2: 6, 3: None, 4: None, 5: None, 6: None, 7: None}
