"""Secret scans against plain regular expressions, on invented texts and credentials."""

import re
import time
from random import Random

import pytest

from claimscope.llm import secret_scan

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def known_spans(text):
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(out)


def made_up(seed):
    """Words, identifiers and invented credentials of all kinds, some too short or run together."""
    random = Random(seed)
    pick = lambda alphabet, n: "".join(random.choice(alphabet) for _ in range(n))
    pieces = ["password = ", "Token:'", "api_key=", "secret", "AKIA", "é", "中", "\n", " ", " ", '"', "my_long_identifier_name ",
              "getElementsByClassName ", "=", "."]
    for _ in range(60):
        pieces.append(random.choice([pick("0123456789abcdef", random.randrange(10, 40)), pick("ABCDEFGHIJ0123", random.randrange(8, 22)), "word "]))
        pieces.append(random.choice(["set_current_user_name ", "readCustomerOrders ", f" token={pick(LETTERS, 24)} "]))
    random.shuffle(pieces)
    return "".join(pieces)


@pytest.fixture(scope="module")
def found(spark):
    random_string = "".join(Random(9).choices(LETTERS, k=40))
    texts = [made_up(seed) for seed in range(150)] + [None, "", f"see {random_string} here", "call update_customer_address_from_order_history now"]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, others string")
    return texts, {r.doc_id: r for r in secret_scan.find_secrets(table).collect()}


def test_known_kinds_equal_plain_regular_expressions(found):
    texts, rows = found
    assert {i: [tuple(s) for s in r.base] for i, r in rows.items()} == {i: known_spans(t or "") for i, t in enumerate(texts)}


def test_a_random_string_is_found_and_an_identifier_spared(found):
    texts, rows = found
    span, = rows[len(texts) - 2].secrets
    assert (span.start, span.end, span.kind) == (4, 44, len(secret_scan.KINDS))
    assert rows[len(texts) - 1].secrets == []
    for i, row in rows.items():  # what the models add lies apart from the known kinds
        more = [s for s in row.secrets if s not in row.base]
        assert set(row.base) <= set(row.secrets) and all(s.kind == len(secret_scan.KINDS) for s in more)
        assert not any(a.start < b.end and b.start < a.end for a in more for b in row.base)


def test_long_strings_and_many_secrets_take_seconds(spark):
    random = Random(2)
    image = "".join(random.choices("ABCDEFGHabcdefgh0123456789+/", k=1_000_000))  # made up, like an embedded image
    hashes = " ".join(f"{random.getrandbits(80):020x}" for _ in range(50_000))
    table = spark.createDataFrame([(1, image), (2, hashes)], "doc_id long, text string")
    began = time.monotonic()
    rows = {r.doc_id: r for r in secret_scan.find_secrets(table).collect()}
    assert time.monotonic() - began < 60
    assert [tuple(s) for s in rows[2].base] == known_spans(hashes) and len(rows[2].base) == 50_000
    assert len(rows[1].secrets) >= 1


def test_no_rows(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
