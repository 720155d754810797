"""Fill-in-the-middle examples against a version that works on Python strings."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from claimscope.llm.fill_in_middle import Markers, fill_in_middle, restored

# Invented texts: several kinds of line ends, characters of one to four bytes, markers, long texts.
TEXTS = [None, "", "\n", "\n\n", "one line", "a\nb\nc\n", "a\n\nb", "é\nß\n中文\n🙂🙂\nplain", "x<P>y\nz", "<S>", "a<M",
         "\r\n\x0b\n  one\n", "long " * 40_000 + "\nend", "ü" * 300_000 + "\n" + "🙂\n" * 999] + [
         "\n".join(f"línea {i} 🙂" * (i % 3) for i in range(n)) for n in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id\nhere", 2, None), (7, TEXTS[7], 3, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, output string").repartition(3)


def example(doc_id, text, unit, percent, markers):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in markers) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    p, s, m = markers
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = s + suffix + p + prefix + m + middle if form == "spm" else p + prefix + s + suffix + m + middle
    return len(units), form, len(prefix), len(middle), output


@pytest.mark.parametrize("unit, percent, markers", [
    ("line", 100, Markers()), ("character", 100, Markers()), ("line", 40, Markers("<|pre|>", "<|suf|>", "<|mid|>"))])
def test_examples_equal_string_slices_and_can_be_restored(docs, unit, percent, markers):
    made = fill_in_middle(docs, percent=percent, unit=unit, markers=markers)
    assert made.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = made.withColumn("back", restored(F.col("output"), F.col("form"), markers)).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = "no id\nhere" if r.doc_id is None else TEXTS[r.doc_id]
        assert tuple(r[1:6]) == example(r.doc_id, text, unit, percent, markers)
        assert r.back == (text or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_no_documents_and_an_unknown_unit(docs):
    assert fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="unit"):
        fill_in_middle(docs, unit="word")
