"""Web archives (WARC): writing pages, and reading records of files of any size in parts.

A reader that starts in the middle of a file can't trust the text ``WARC/1.``, as a page
may contain it. So the tasks only collect candidates: each place of that text, with the
offset at which the record after it would start. Pointer jumping from the start of every
file, which doubles the distance in each round, then finds the candidates that the chain
of records reaches; the others lie inside payloads.

Archives are written and read through Spark's text source alone, with the record end and
the record start as line separators, and so work in any store that Spark reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.llm.tables import written
from claimscope.session import run_folder
from claimscope.sources.tables import read_table

MAGIC = "WARC/1."
END = "\r\n\r\n"
#: Equal payloads of at least so many bytes are stored once.
LEAST_SHARED_BYTES = 1000
RECORDS_PER_FILE = 20_000
PAGE_URN = "urn:page:"


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat_ws("\r\n", *(F.concat(F.lit(name + ": "), value.cast("string")) for name, value in fields))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a record for each row of ``pages`` (page_id, url, html) below ``path``.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the one with
    the largest ``page_id`` is stored as a response; the others become revisits of it and
    keep its length and digest. A null page is an empty response; a null ``url`` has no
    target field. Files are compressed and hold ``RECORDS_PER_FILE`` records at most.
    """
    html = F.coalesce("html", F.lit(""))
    pages = (pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20]", "").alias("url"), html.alias("html"))
             .withColumn("digest", F.sha1("html")).withColumn("bytes", F.octet_length("html")))
    large = F.col("bytes") >= LEAST_SHARED_BYTES
    originals = (pages.where(large).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                 .where("n > 1").select(F.col("digest").alias("shared"), "original"))
    pages = pages.join(originals, large & (F.col("digest") == F.col("shared")), "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    urn = lambda page: F.concat(F.lit("<" + PAGE_URN), page.cast("string"), F.lit(">"))
    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.coalesce(urn(F.col("page_id")), F.lit(f"<{PAGE_URN}>"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Refers-To", F.when(revisit, urn(F.col("original")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block)))
    (pages.select(F.concat(F.lit(MAGIC + "1\r\n"), header, F.lit(END), block).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _candidates(spark: SparkSession, path: str, files: DataFrame | None = None) -> DataFrame:
    """What follows each record start (``value``), with its ``file`` and offset ``at``.

    Together the pieces cover a file without gaps, so their lengths add up to offsets: inside
    each input block by a window over its pieces, and from block to block by their totals.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("order"), F.octet_length("value").alias("bytes"))
    size = F.col("bytes") + len(MAGIC)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (pieces.groupBy("file", "block").agg(F.sum(size).alias("total"))
              .select("file", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("block_at")))
    pieces = pieces.transform(_described)
    if files is not None:
        pieces = pieces.join(files, "file", "left_semi")
    before = Window.partitionBy("file", "block").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("block_at") + F.coalesce(F.sum(size).over(before), F.lit(0)) - len(MAGIC)
    return (pieces.join(blocks, ["file", "block"]).withColumn("at", at).where("at >= 0")
            .drop("block", "order", "block_at"))


def _field(name: str) -> Column:
    value = F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*?)[ \t]*$", 1)
    return F.when(value != "", value)


def _described(pieces: DataFrame) -> DataFrame:
    """Header fields and payload digest of ``value``, read as one whole record."""
    most = F.least("length", F.lit(2**31 - 1)).cast("int")
    content = F.substring(F.col("value").cast("binary"), F.octet_length("header") + 5, most)
    http = F.substring_index("block_text", END, 1)
    is_http = F.coalesce(F.lower(_field("Content-Type")).startswith("application/http"), F.lit(False))
    payload = F.when(is_http, F.substring(F.col("block_text").cast("binary"), F.octet_length(http) + 5,
                                          F.octet_length("block_text"))).otherwise(F.col("block_text").cast("binary"))
    stated = F.try_to_number(F.regexp_extract(http, r"(?im)^Content-Length:[ \t]*(\d{1,18})", 1), F.lit("9" * 18))
    revisit = F.col("record_type") == "revisit"
    return (pieces.withColumn("header", F.substring_index("value", END, 1))
            .withColumn("length", F.coalesce(F.expr("try_cast(regexp_extract(header, "
                                                    "'(?im)^Content-Length:[ \\\\t]*([0-9]{1,18})', 1) as long)"), F.lit(0)))
            .withColumn("block_text", content.cast("string"))
            .withColumn("record_type", _field("WARC-Type"))
            .withColumn("record_id", _field("WARC-Record-ID")).withColumn("refers_to", _field("WARC-Refers-To"))
            .withColumn("target_uri", _field("WARC-Target-URI"))
            .withColumn("payload_bytes", F.when(revisit, stated).otherwise(F.octet_length(payload)).cast("long"))
            .withColumn("payload_digest", F.when(revisit, F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", ""))
                        .otherwise(F.sha1(payload)))
            .withColumn("head_bytes", F.octet_length("header"))
            .drop("header", "block_text"))


def chain_from_start(links: DataFrame) -> DataFrame:
    """``file`` and ``at`` of the places that ``links`` (file, at, next) reach from offset 0.

    After round k the first 2**k places of each file are known and a jump spans as many.
    A null ``next`` ends a chain.
    """
    jumps = written(links, "archive-jumps")
    reached = written(links.where("at = 0").select("file", "at"), "archive-chain")
    while True:
        ahead = written(reached.join(jumps, ["file", "at"]).where("next is not null")
                        .select("file", F.col("next").alias("at")), "archive-chain")
        if ahead.isEmpty():
            return reached
        reached = reached.union(ahead)
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("further"))
        jumps = written(jumps.join(onward, ["file", "next"]).select("file", "at", F.col("further").alias("next")),
                        "archive-jumps")


def _with_runs(found: DataFrame) -> DataFrame:
    """Adds ``run``: the offset of the first of the candidates that follow on each other."""
    order = Window.partitionBy("file").orderBy("at")
    begins = F.coalesce(F.lag("next").over(order) != F.col("at"), F.lit(True))
    return (found.withColumn("begins", begins)
            .withColumn("run", F.last(F.when(F.col("begins"), F.col("at")), ignorenulls=True).over(order))
            .drop("begins"))


def _entries(found: DataFrame) -> DataFrame:
    """``file``, ``run`` and ``entry``: where the chain of records enters each run it reaches.

    From there it follows the run to its end. Only payloads that contain a record start
    break runs, so there are far fewer runs to jump between than records.
    """
    ends = found.groupBy("file", "run").agg(F.max("next").alias("entry"))
    places = found.select("file", F.col("at").alias("entry"), F.col("run").alias("next_run"))
    hops = written(ends.join(places, ["file", "entry"], "left"), "archive-runs")
    reached = chain_from_start(hops.select("file", F.col("run").alias("at"), F.col("next_run").alias("next")))
    entered = hops.where("next_run is not null").join(reached.withColumnRenamed("at", "run"), ["file", "run"], "left_semi")
    return (entered.select("file", F.col("next_run").alias("run"), "entry")
            .union(reached.where("at = 0").select("file", "at", "at")))


DAMAGED = "damaged"
FIELDS = ("record_type", "record_id", "refers_to", "target_uri", "payload_bytes", "payload_digest")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the archives in ``path``: where it is, header fields, and
    length and SHA-1 of its payload.

    A revisit has the length and digest that it states for the payload it refers to.
    Records whose payload contains a record start are put together from its pieces. Where a
    file's chain of records breaks off before its end, as after a wrong length, or its last
    record is cut short, a row of type ``damaged`` has the place and, as ``payload_bytes``, how
    many bytes from there on can't be trusted.
    """
    after = F.col("at") + len(MAGIC) + F.col("head_bytes") + F.col("length") + 2 * len(END)
    found = written(_with_runs(_candidates(spark, path).drop("value").withColumn("next", after)), "archive-candidates")
    upto = Window.partitionBy("file").orderBy("at")
    owned = (found.join(_entries(found), ["file", "run"], "left")
             .withColumn("real", F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)))
             .withColumn("record", F.last(F.when(F.col("real"), F.col("at")), ignorenulls=True).over(upto)))
    parts = owned.where("not real and record is not null").select("file", "record").distinct()
    whole = (owned.where("real").join(parts, ["file", "record"], "left_anti")
             .select("file", F.col("record").alias("offset"), *FIELDS))

    wanted = owned.select("file", "at", "record").join(parts, ["file", "record"], "left_semi")
    pieces = _candidates(spark, path, parts.select("file").distinct()).select("file", "at", "value")
    joined = (pieces.join(wanted, ["file", "at"]).groupBy("file", F.col("record").alias("offset"))
              .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("pieces"))
              .select("file", "offset", F.array_join("pieces.value", MAGIC).alias("value")))
    joined = joined.transform(_described).select("file", "offset", *FIELDS)
    return whole.union(joined).union(_damage(owned))


def _damage(owned: DataFrame) -> DataFrame:
    """A row for each file whose records don't lead to its end."""
    end = F.max(F.col("at") + len(MAGIC) + F.col("bytes")).alias("end")
    last = F.max(F.when(F.col("real"), F.struct("at", "next"))).alias("last")
    next_ = F.coalesce("last.next", F.lit(0))
    start = F.when(next_ < F.col("end"), next_).when(next_ > F.col("end") + 2 * len(END), F.col("last.at"))
    nothing = [F.lit(None).cast("string").alias(c) for c in FIELDS[1:4]]
    return (owned.groupBy("file").agg(end, last).withColumn("start", start).where("start is not null")
            .select("file", F.col("start").alias("offset"), F.lit(DAMAGED).alias("record_type"), *nothing,
                    (F.col("end") - F.col("start")).alias("payload_bytes"), F.lit(None).cast("string").alias("payload_digest")))


def page_archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives the ``pages`` table and returns the archive's record for every page."""
    path = run_folder(spark, "page-archive")
    write_archives(read_table(spark, base_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, PAGE_URN + r"(-?\d+)", 1)
    number = lambda column: F.when(page(column) != "", page(column)).cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
