"""Byte-pair encoding of whole texts with a published vocabulary, and decoding.

The vocabulary file is one of the ``tokenizers`` library's JSON files with a BPE model
whose words end in a suffix (``</w>``): text is put into Unicode form NFC and lower case
and cut into words, and every word's UTF-8 bytes are merged pair by pair.

Many texts are handled at once in flat numpy arrays. Character classes give the words,
hashes their distinct ones, and all of these are merged together: each round looks
neighbouring pairs up by binary search in the sorted pair keys and merges every word's
pair of lowest rank.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, pairwise
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.tables import unused_name
from claimscope.llm.words import value_hashes
from claimscope.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Texts of about so many bytes are handled together.
BATCH_BYTES = 1 << 19
#: The only way of cutting words that is built in, as the file states it.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, NUMBER, OTHER, SPECIAL = range(5)
FIRST_SPECIAL = 0x110000
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where printable, else the next unused one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and random 64-bit value of every code point and of 16 special tokens after them."""
    characters = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "!" for c in range(FIRST_SPECIAL))
    classes = np.full(FIRST_SPECIAL + 16, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, characters):
            classes[run.start():run.end()] = kind
    classes[FIRST_SPECIAL:] = SPECIAL
    return classes, np.random.default_rng(5).integers(1, 2**63, len(classes), dtype=np.uint64)


def word_starts(text: np.ndarray, classes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in the code points ``text``; none reaches over ``cuts``."""
    start = np.ones(len(text), bool)
    start[1:] = (classes[1:] != classes[:-1]) | (classes[1:] == NUMBER) | (classes[1:] == SPECIAL)
    start[cuts[cuts < len(text)]] = True
    # 's, 't, 'm, 'd, 're, 've and 'll are words, whatever letters follow
    padded, fresh = np.append(text, [0, 0, 0]), np.append(start, [True] * 3)
    quote = np.flatnonzero((text == ord("'")) & start)
    quote = quote[np.append(classes, [SPACE] * 3)[quote + 1] == LETTER]
    follows = ~np.isin(quote + 1, cuts)
    one, two = padded[quote + 1], padded[quote + 2]
    short = follows & np.isin(one, [ord(c) for c in "stmd"])
    long = follows & ~fresh[quote + 2] & np.logical_or.reduce(
        [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
    start[quote[short | long] + 1] = False
    after = np.concatenate([quote[short] + 2, quote[long] + 3])
    start[after[after < len(text)]] = True

    bounds = np.flatnonzero(start | (classes == SPACE))
    ends = np.append(bounds[1:], len(text))
    words = classes[bounds] != SPACE
    return bounds[words], ends[words]


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``values`` one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.arange(sizes.sum()) + np.repeat(starts - before, sizes)]


def offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


class Vocabulary:
    """The tables of one vocabulary file, given its content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {token: FIRST_SPECIAL + n for n, token in enumerate(special)}
        self.special_ids = np.array([*special.values()], np.int64)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        splits = [s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        if splits != [WORDS]:
            raise ValueError(f"this vocabulary cuts words in another way: {splits}")
        tokens = {i: (token + " ").encode() for token, i in [*ids.items(), *special.items()]}
        tokens = [tokens.get(i, b" ") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_offsets = offsets(np.array([*map(len, tokens)]))

        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], np.int64)
        self.last = np.array([ids[s + suffix] for s in symbols], np.int64)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each place; none at the end of a word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[found] == keys) & (owner[at] == owner[after]) & (at < after)
        return np.where(known, self.pair_ranks[found], NO_RANK)

    def merge(self, raw: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has; ``raw`` holds their bytes, ``sizes`` of each."""
        ends = np.cumsum(sizes)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.last[raw[ends - 1]]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        ranks = self.ranks(symbols, owner, np.arange(len(symbols)))
        done_owner, done_symbols = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            least = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            over = least == NO_RANK
            done_owner.append(owner[over])
            done_symbols.append(symbols[over])
            chosen = np.flatnonzero((ranks == least) & ~over)
            # of overlapping pairs, as in "aaa", every second one from the left
            run = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
            offset = np.arange(len(chosen)) - np.repeat(run, np.diff(run, append=len(chosen)))
            chosen = chosen[offset % 2 == 0]
            symbols[chosen] = self.merged[ranks[chosen]]
            left = ~over
            left[chosen + 1] = False
            place = np.cumsum(left)[chosen] - 1
            symbols, owner, ranks = symbols[left], owner[left], ranks[left]
            changed = np.concatenate([place, place[place > 0] - 1])
            ranks[changed] = self.ranks(symbols, owner, changed)
        owner, symbols = np.concatenate(done_owner), np.concatenate(done_symbols)
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.bincount(owner, minlength=len(sizes))

    def code_points(self, text: str | None) -> np.ndarray:
        """Code points of a text in NFC, each letter lower-cased by itself; special tokens are one."""
        parts = []
        for part in self.special_split.split(text or ""):
            if part in self.special:
                parts.append(np.array([self.special[part]], "<u4"))
            else:
                part = normalize("NFC", part).replace("Σ", "σ").lower()
                parts.append(np.frombuffer(part.encode("utf-32-le"), "<u4"))
        return np.concatenate(parts)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        known_classes, values = character_tables()
        texts = [self.code_points(text) for text in texts]
        cuts = offsets(np.array([*map(len, texts)], np.int64))
        text = np.concatenate([*texts, np.empty(0, "<u4")])
        starts, ends = word_starts(text, known_classes[text], cuts)
        if not len(starts):
            return np.empty(0, "<u4"), np.zeros(len(texts), np.int64)
        _, first, same = np.unique(value_hashes(values[text], starts, ends), return_index=True, return_inverse=True)

        sizes = ends[first] - starts[first]
        letters = gathered(text, starts[first], sizes)
        special = text[starts[first]] >= FIRST_SPECIAL
        letters[letters >= FIRST_SPECIAL] = ord("!")  # one symbol, replaced below
        widths = 1 + (letters >= 0x80).astype(np.int64) + (letters >= 0x800) + (letters >= 0x10000)
        raw = np.frombuffer(letters.tobytes().decode("utf-32-le").encode(), np.uint8)
        ids, counts = self.merge(raw, np.add.reduceat(widths, np.cumsum(sizes) - sizes))
        at = np.cumsum(counts) - counts
        ids[at[special]] = self.special_ids[text[starts[first][special]] - FIRST_SPECIAL]

        tokens = offsets(counts[same])
        return gathered(ids.astype("<u4"), at[same], counts[same]), np.diff(tokens[np.searchsorted(starts, cuts)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts, and how many each has, from what ``encode`` returns.

        Tokens are joined by spaces, word ends and special tokens included, as the
        vocabulary names no decoder.
        """
        sizes = self.token_offsets[ids + 1] - self.token_offsets[ids]
        ends = np.cumsum(counts)[counts > 0]
        sizes[ends - 1] -= 1
        total = offsets(sizes)[offsets(counts)]
        return gathered(self.token_bytes, self.token_offsets[ids], sizes), np.diff(total)


@cache
def vocabulary(content: str) -> Vocabulary:
    """The tables of a file's content, built once in each process."""
    return Vocabulary(content)


def _column(kind: pa.DataType, data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow column of the bytes of ``data``, ``sizes`` of them in each row."""
    buffers = [None, pa.py_buffer(offsets(sizes).astype(np.int32)), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(kind, len(sizes), buffers)


def _parts(column: pa.Array) -> Iterator[pa.Array]:
    """Some rows of a column at a time, which bounds the memory."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    batch = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(batch)) + 1).tolist(), len(column)]
    return (column.slice(a, b - a) for a, b in pairwise(cuts))


def _joined(column: pa.Array, convert: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``convert`` applied to the parts of a column."""
    return pa.concat_arrays([convert(part) for part in _parts(column)])


def encoded(known: Vocabulary, texts: pa.Array) -> pa.Array:
    """Ids of each text, packed as little-endian 32-bit integers."""
    ids, counts = known.encode(texts.to_pylist())
    return _column(pa.binary(), ids, 4 * counts)


def decoded(known: Vocabulary, packed: pa.Array) -> pa.Array:
    """The text of each row of packed ids; empty for null."""
    rows = [row or b"" for row in packed.to_pylist()]
    ids = np.frombuffer(b"".join(rows), "<u4").astype(np.int64)
    return _column(pa.string(), *known.decode(ids, np.array([*map(len, rows)], np.int64) // 4))


class Tokenizer:
    """Encoding and decoding of columns. The driver reads ``path``; executors get the content."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.content = spark.sparkContext.broadcast(file.read())

    def encode(self, texts: DataFrame, text_column: str, ids_column: str) -> DataFrame:
        """Adds the ids of each whole text, packed as little-endian 32-bit integers."""
        content = self.content

        def encode(column: pa.Array) -> pa.Array:
            known = vocabulary(content.value)
            return _joined(column, lambda part: encoded(known, part))

        return texts.withColumn(ids_column, F.arrow_udf(encode, "binary")(text_column))

    def decode(self, texts: DataFrame, ids_column: str, text_column: str) -> DataFrame:
        """Adds the text that packed ids stand for."""
        content = self.content

        def decode(column: pa.Array) -> pa.Array:
            known = vocabulary(content.value)
            return _joined(column, lambda part: decoded(known, part))

        return texts.withColumn(text_column, F.arrow_udf(decode, "string")(ids_column))

    def encode_and_decode(self, texts: DataFrame, text_column: str, ids_column: str,
                          decoded_column: str) -> DataFrame:
        """Adds what ``encode`` and ``decode`` do, by one Python process for each task instead of two."""
        content = self.content

        # Results leave part by part, so that a process never holds those of a whole column.
        def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = vocabulary(content.value)
            for part in chain.from_iterable(map(_parts, columns)):
                ids = encoded(known, part)
                yield pa.StructArray.from_arrays([ids, _joined(ids, lambda some: decoded(known, some))], names=["ids", "decoded"])

        coded = unused_name(texts, "coded")
        return (texts.withColumn(coded, F.arrow_udf(both, "ids binary, decoded string")(text_column))
                .withColumn(ids_column, F.col(f"{coded}.ids")).withColumn(decoded_column, F.col(f"{coded}.decoded")).drop(coded))


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, number of tokens, and digests of the ids and of the decoded text.

    A null or empty text has no tokens and decodes to an empty text.
    """
    tokenizer = Tokenizer(docs.sparkSession, path or default_vocabulary())
    return tokenizer.encode_and_decode(docs.select("doc_id", "text"), "text", "ids", "decoded").select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, base_dir, "documents"))
