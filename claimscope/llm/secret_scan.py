"""Secrets in texts: patterns of known kinds, and random strings told from ordinary words.

Known kinds are assignments to names such as ``password``, cloud access keys and long
hexadecimal strings. For other long strings two character Markov models are compared: one
learned from the secrets that the patterns find, one from ordinary identifiers. A string
whose log-likelihood ratio favours random by far enough is a secret too. Everything runs as
column expressions, in time that follows the text's length even where it is one long string
or holds thousands of secrets.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.tables import written
from claimscope.sources.tables import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kind, pattern, group whose length counts, least length; in the order for equal starts.
#: Runs of a class are matched whole, so the least length can stand in their patterns.
KINDS = (("assign", ASSIGN, 2, 12),
         ("access", r"AKIA[A-Z0-9]{14,}+", 0, 18),
         ("hex", r"[0-9a-f]{16,}+", 0, 16))
RANDOM_KIND = "random"
#: Other strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
IDENTIFIER = r"[A-Za-z][A-Za-z0-9_]{7,}+"
#: Ordinary identifiers are learned from about so many documents, chosen by hash.
TRAINING_DOCUMENTS = 2000
#: Random must be so many times likelier than ordinary.
LEAST_ODDS = 1e6
CODES = 128
#: Appending to an array copies it, so long arrays are built in blocks of this size.
BLOCK = 256


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """Sum of an array of ints up to each of its elements."""
    nothing = F.array().cast("array<int>")

    def summed(values: Column, start: Column) -> Column:
        add = lambda so_far, n: F.struct((so_far["total"] + n).alias("total"),
                                         F.array_append(so_far["sums"], so_far["total"] + n).alias("sums"))
        return F.aggregate(values, F.struct(start.alias("total"), nothing.alias("sums")), add)["sums"]

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, n: total + n))
        before = F.array_prepend(summed(totals, F.lit(0)), 0)
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), summed))

    def in_blocks(values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))
        return with_value(F.transform(firsts, lambda i: F.slice(values, i, F.lit(BLOCK))), joined)

    return with_value(numbers, lambda values: F.when(F.size(values) > 0, in_blocks(values)).otherwise(nothing))


SPANS_TYPE = "array<struct<start:int,kind:int,end:int,string:string>>"


def spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Start, kind number, end (in code points) and string of the matches whose group is long enough.

    Matches and the text between them alternate, so their lengths add up to positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.transform(F.split(text, pattern), F.length)

    def placed(matches: Column) -> Column:
        sizes = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, m: gap + F.length(m["found"]))
        every = F.zip_with(running_totals(sizes), matches, lambda end, m: F.struct(
            (end - F.length(m["found"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), m["found"].alias("string"),
            (F.length(m["value"]) >= least).alias("counts")))
        return F.transform(F.filter(every, lambda s: s["counts"]), lambda s: F.struct(*(
            s[c].alias(c) for c in ("start", "kind", "end", "string"))))

    matches = F.arrays_zip(found.alias("found"), value.alias("value"))
    return F.when(text.rlike(pattern), with_value(matches, placed)).otherwise(F.array().cast(SPANS_TYPE))


def touched(span: Column, others: Column) -> Column:
    """Whether ``span`` overlaps one of ``others``, which follow each other without overlap.

    Halves the range in which the last one that starts before the span's end must lie.
    """
    def halved(limits: Column, _: Column) -> Column:
        middle = F.shiftright(limits["low"] + limits["high"] + 1, 1)
        before = F.get(others, middle - 1)["start"] < span["end"]
        return F.struct(F.when(before, middle).otherwise(limits["low"]).alias("low"),
                        F.when(before, limits["high"]).otherwise(F.greatest(middle - 1, limits["low"])).alias("high"))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(others) + 1.0)).cast("int"))
    started = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(others).alias("high")), halved)["low"]
    return F.when(F.size(others) > 0, F.coalesce(F.get(others, started - 1)["end"] > span["start"], F.lit(False))).otherwise(False)


def transitions(strings: DataFrame) -> DataFrame:
    """How often each character follows each other in ``strings`` (label, string)."""
    letters = lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: F.concat(a, b))
    pairs = strings.where(F.length("string") > 1).select(
        "label", F.explode(with_value(F.split("string", ""), letters)).alias("pair"))
    return pairs.groupBy("label", "pair").agg(F.count("*").alias("n"))


def log_ratios(counts: DataFrame) -> list[float]:
    """For each pair of characters, log of its probability in random over ordinary strings.

    One count is added to each pair of the 64 usual characters. At most two times the pairs
    of ASCII characters come to the driver. Labels: random, ordinary.
    """
    seen = {(r["label"], r["pair"]): r["n"] for r in counts.collect()}
    totals: dict = {}
    for (label, pair), n in seen.items():
        totals[label, pair[0]] = totals.get((label, pair[0]), 0) + n
    log = lambda label, a, b: math.log((seen.get((label, a + b), 0) + 1) / (totals.get((label, a), 0) + 64))
    return [log("random", chr(a), chr(b)) - log("ordinary", chr(a), chr(b)) for a in range(CODES) for b in range(CODES)]


def random_score(string: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a string of ASCII characters."""
    start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("last"))
    add = lambda so_far, code: F.struct(
        (so_far["total"] + F.coalesce(F.get(ratios, so_far["last"] * CODES + code), F.lit(0.0))).alias("total"), code.alias("last"))
    return F.aggregate(F.transform(F.split(string, ""), F.ascii), start, add)["total"]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` spans of the known kinds and ``secrets``, all spans, for each row.

    Spans are structs of start, kind number and end by start, then kind. A null text has
    none. Strings that touch a span of a known kind aren't judged by the models. Other columns
    are ignored.
    """
    kinds = [spans(F.col("text"), i, *kind[1:]) for i, kind in enumerate(KINDS)]
    others = spans(F.col("text"), len(KINDS), CANDIDATE, 0, 20)
    names = [f"of_{kind[0]}" for kind in KINDS]
    apart = F.filter("others", lambda o: ~(touched(o, F.col(names[0])) | touched(o, F.col(names[1])) | touched(o, F.col(names[2]))))
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = written(found.select("doc_id", *(k.alias(n) for k, n in zip(kinds, names)), others.alias("others"))
                    .select("doc_id", F.array_sort(F.concat(*names)).alias("base"), apart.alias("others")), "secret-spans")

    random = known.select(F.lit("random").alias("label"), F.explode("base.string").alias("string"))
    value = F.regexp_extract("string", r"[A-Za-z0-9+/_.=-]+$", 0)
    share = F.least(F.lit(1.0), TRAINING_DOCUMENTS / F.greatest(F.lit(known.count()), F.lit(1)))
    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)
    rest = F.regexp_replace("text", "|".join(kind[1] for kind in reversed(KINDS)), " ")
    ordinary = found.where(picked).select(F.lit("ordinary").alias("label"),
                                          F.explode(F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0))).alias("string"))
    ratios = log_ratios(transitions(random.withColumn("string", value).union(ordinary)))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    likely = F.filter("others", lambda o: random_score(o["string"], table) > math.log(LEAST_ODDS))
    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    return known.select("doc_id", F.transform("base", place).alias("base"),
                        F.array_sort(F.transform(F.concat("base", likely), place)).alias("secrets"))


def written_out(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(kind[0]) for kind in KINDS), F.lit(RANDOM_KIND))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by known kind, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{kind[0]}") for i, kind in enumerate(KINDS)),
                        F.sha2(written_out(F.col("base")), 256).alias("base_sha256"),
                        written_out(F.col("secrets")).alias("spans"))
