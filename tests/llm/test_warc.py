import hashlib

import pytest
from pyspark.sql import functions as F

from txrisk.llm.storage import materialize, open_folder
from txrisk.llm.warc import archived_pages, read_archives, write_archives
from txrisk.session import new_run_folder

# Made-up pages, some holding text that looks like the start of an archive record.
LURE = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
HTML = [None, "", "short", "short", "é" * 80, "é" * 80, "é" * 80, LURE, LURE * 3, "x" * 99, "x" * 99, "y" * 100,
        "y" * 100, "\r\n\r\nWARC/1.0\r\n", "\x1f\x8b\x08" * 50, "long " * 60000]


def expected():
    out = []
    for i, html in enumerate(HTML):
        data = (html or "").encode()
        first = min(j for j, other in enumerate(HTML) if (other or "") == (html or ""))
        again = len(data) >= 100 and first != i
        out.append((i, "revisit" if again else "response", first if again else None, len(data),
                    hashlib.sha256(data).hexdigest(), None if again else data))
    return out


@pytest.mark.parametrize("packed", [True, False])
def test_round_trip(spark, packed):
    pages = spark.createDataFrame([(i, None if i % 5 == 0 else f"http://a.example/{i} x", h) for i, h in enumerate(HTML)],
                                  "page_id long, url string, html string").selectExpr("*", "1 as digest")
    rows = archived_pages(pages.repartition(2), packed).collect()
    got = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
                  None if r.payload is None else bytes(r.payload)) for r in rows)
    assert got == expected()
    assert {r.url for r in rows if r.page_id in (0, 1)} == {None, "http://a.example/1%20x"}


def test_missing_id_empty_table_and_damage(spark):
    schema = "page_id long, url string, html string"
    assert archived_pages(spark.createDataFrame([], schema)).count() == 0
    folder = new_run_folder(spark, "test-archives")
    manifest = write_archives(spark.createDataFrame([(None, None, "z" * 200)] * 2, schema).coalesce(1), folder, packed=False)
    assert [(r.page_id, r.record_type) for r in read_archives(manifest, folder, False).collect()] == [(None, "response")] * 2
    name, size = manifest.first()
    system, path = open_folder(folder)
    data = system.open_input_file(f"{path}/{name}").read()
    with system.open_output_stream(f"{path}/cut.warc") as out:
        out.write(data[:-9])
    cut = materialize(spark.createDataFrame([("cut.warc", size - 9)], "name string, bytes long"), "cut")
    with pytest.raises(Exception, match="breaks before the end"):
        read_archives(cut, folder, False).count()


def test_each_text_of_a_shared_id_is_kept(spark):
    first, second = "a" * 150, "b" * 150
    pages = spark.createDataFrame([(1, None, first), (2, None, first), (2, None, second), (2, None, second), (None, None, first)],
                                  "page_id long, url string, html string")
    rows = archived_pages(pages).select("page_id", "refers_to", F.col("payload").cast("string")).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(1, None, first), (2, 1, None), (2, None, second), (2, None, second), (None, None, first)], key=str)
