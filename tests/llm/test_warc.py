"""Web archives: exact round trip, with payloads that contain record starts."""

import hashlib

from claimscope.llm import warc

# Made up for the test: a whole archive record inside a page.
FAKE = ("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n")


def test_every_page_comes_back(spark, tmp_path):
    pages = [(1, "u", "x" * 3000 + FAKE + "é tail"), (2, None, None), (3, "u v\n", FAKE * 3), (4, "u", "WARC/1."),
             (5, "u", "é" * 600), (6, "u", "é" * 600), (7, "u", "é" * 600), (8, "u", "x" * 3000 + FAKE + "é tail"), (9, "u", "short"),
             (10, "u", "short")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: tuple(r)[1:] for r in warc.page_archive_report(spark, str(tmp_path)).collect()}
    revisits = {1: 8, 5: 7, 6: 7}
    for page, _, html in pages:
        payload = (html or "").encode()
        kind = "revisit" if page in revisits else "response"
        assert got[page] == (len(payload), hashlib.sha1(payload).hexdigest(), kind, revisits.get(page))
    assert len(got) == len(pages)


def test_chain_reaches_only_linked_places(spark):
    links = [("f", i, i + 10) for i in range(0, 1000, 10)] + [("f", 5, 15), ("g", 3, 0), ("h", 0, 7)]
    got = warc.chain_from_start(spark.createDataFrame(links, "file string, at long, next long"))
    assert {tuple(r) for r in got.collect()} == {("f", i) for i in range(0, 1001, 10)} | {("h", 0), ("h", 7)}


def test_records_in_payloads_never_count(spark, tmp_path):
    # Made up for the test: payloads whose records link to each other, to places between and past the end.
    html = [FAKE * (i % 4) + "x" * i + (FAKE.replace("5", "100000") if i % 7 == 0 else "") for i in range(120)]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").selectExpr("*", "null as url")
    warc.write_archives(pages.coalesce(2), str(tmp_path / "archives"))
    got = {r.record_id: r.payload_digest for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()
           if r.record_type == "response"}
    assert got and all(hashlib.sha1(html[int(k[10:-1])].encode()).hexdigest() == v for k, v in got.items())
    assert warc.read_archives(spark, str(tmp_path / "archives")).count() == len(html)


def record(i, payload, length=None):
    """A made-up record; ``length`` states another length than the payload's."""
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{i}>\r\n"
            f"Content-Length: {len(payload) if length is None else length}\r\n\r\n{payload}\r\n\r\n").encode()


def test_damaged_archives_say_what_is_lost(spark, tmp_path):
    whole = [record(i, "x" * 50 * i) for i in range(10)]
    wrong = [*whole[:4], record(4, "y" * 100, 97), *whole[5:]]
    long = [*whole[:9], record(9, "z" * 100, 5_000_000_000)]
    for name, records in (("whole", whole), ("wrong", wrong), ("long", long), ("late", [b"junk", *whole])):
        (tmp_path / f"{name}.warc").write_bytes(b"".join(records))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    got = {name: [r for r in rows if r.file.endswith(f"/{name}.warc")] for name in ("whole", "wrong", "long", "late")}
    lost = {name: [(r.offset, r.payload_bytes) for r in found if r.record_type == "damaged"] for name, found in got.items()}
    assert {name: len(found) - len(lost[name]) for name, found in got.items()} == {"whole": 10, "wrong": 5, "long": 10, "late": 0}
    breaks = len(b"".join(wrong[:5])) - 3
    assert lost == {"whole": [], "wrong": [(breaks, len(b"".join(wrong)) - breaks)],
                    "long": [(len(b"".join(long[:9])), len(long[9]))], "late": [(0, 4 + len(b"".join(whole)))]}


def test_offsets_add_up_over_input_blocks(spark, tmp_path):
    payloads = [f"{i}" * 200 + (FAKE if i % 5 == 0 else "") for i in range(300)]
    (tmp_path / "a.warc").write_bytes(b"".join(record(i, p) for i, p in enumerate(payloads)))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20000")
    try:
        rows = warc.read_archives(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.record_id: r.payload_digest for r in rows} == {
        f"<urn:page:{i}>": hashlib.sha1(p.encode()).hexdigest() for i, p in enumerate(payloads)}


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.page_archive_report(spark, str(tmp_path)).count() == 0
