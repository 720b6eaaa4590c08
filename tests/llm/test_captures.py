"""The captures read back from archives against the pages themselves."""

import hashlib
from collections import Counter, defaultdict

import pytest

from changelake.llm import captures


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_archived_pages(spark, request, folder):
    path = request.getfixturevalue(folder)
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{path}/pages.parquet").collect()}
    same = defaultdict(list)
    for page_id, body in pages.items():
        same[body].append(page_id)
    rows = captures.archived_pages(spark, path).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        body = pages[r.page_id]
        first = max(same[body]) if len(body) >= 1000 else r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        assert r.n_requests == 1


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rows = [(1, "u", "short"), (1, "u", "short"), (2, "u", "x" * 1000), (2, "u", "x" * 1000), (None, None, None), (None, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    got = Counter((r.page_id, r.record_type, r.refers_to) for r in captures.archived_pages(spark, str(tmp_path)).collect())
    assert got == {(1, "response", None): 2, (2, "response", None): 1, (2, "revisit", 2): 1, (None, "response", None): 2}
