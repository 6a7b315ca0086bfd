"""Finding credentials in text, with an estimate of how hard they are to guess.

Three patterns find assignments of passwords and keys, access key ids and long
hexadecimal strings. The whole value after a credential name ("password",
"pwd", "token" and the like, also behind a prefix such as "db_") is judged by
guess cost as well: it is cut into known words, dates, repeats, keyboard walks
and brute-force spans such that the number of guesses is smallest. A value that
still takes many guesses is reported, symbols included; "pwd: see below" is not.
Which words are known, and how soon they are guessed, is counted in the
documents themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewise.llm.components import stored
from latewise.llm.frames import map_texts
from latewise.session import new_run_folder

# Patterns by kind, in the order of kinds. ASCII letters only match in either case where it says so.
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Names whose values are reported, in full, when they are hard to guess; for text in lower case.
_NAMES = "password|passwd|secret|token|api_?key|pwd|passphrase|passcode|credentials?|private_?key|auth|bearer"
# Only "bearer" may stand before its value without a sign between them.
CONTEXT = re.compile(rf"(?:(?:(?:{_NAMES})[\"']?\x20*[:=]\x20*[\"']?)+|(?P<bare>(?<![^\W_])bearer\x20+[\"']?))")
# Printable ASCII but for quotes, and letters of the alphabets that have capitals.
_PLAIN = "!#-&(-~À-ɏͰ-ӿ"
# A quote belongs to a value unless what follows shows that it closes one.
VALUE = re.compile(rf"(?:[{_PLAIN}]|[\"'](?![,;:.)\]}}>/<\\|&])(?=[{_PLAIN}\"'])){{8,}}+")
KINDS = ["assign", "access", "hex", "guess"]
MIN_GUESS_BITS = 40.0

# Words that people build passwords from, most common first.
COMMON_WORDS = """password letmein welcome admin login master dragon monkey shadow sunshine princess football baseball
superman batman iloveyou trustno secret hello freedom whatever qazwsx hunter summer winter spring autumn monday friday
love test user root guest default changeme example server database company""".split()
_RANK_BITS = {word: log2(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
# Words of the documents that are known at most, and the letters they have.
MAX_WORDS = 100_000
WORD_LETTERS = range(3, 41)
_AROUND_WORDS = ".,;:!?\"'()[]{}<>*_#|-"
KEYBOARD_ROWS = ["`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./"]
_DATE = re.compile(r"(?:19|20)\d\d[-/._]?[01]\d[-/._]?[0-3]\d|[0-3]?\d[-/._][01]?\d[-/._](?:19|20)\d\d|(?:19|20)\d\d")
_DATE_BITS = log2(365 * 120)


def _neighbours() -> set[tuple[str, str]]:
    """Keys next to each other, with each row shifted by half a key."""
    at = {key: (row, column) for row, keys in enumerate(KEYBOARD_ROWS) for column, key in enumerate(keys)}
    return {
        (a, b)
        for a, (row, column) in at.items()
        for b, (row_b, column_b) in at.items()
        if (row == row_b and abs(column - column_b) == 1) or (row_b - row == 1 and column - column_b in (0, 1))
        or (row - row_b == 1 and column_b - column in (0, 1))
    }


_NEXT_TO = _neighbours()


def _character_bits(value: str) -> float:
    """Bits of one character when the alphabets in ``value`` are known."""
    sizes = [(str.islower, 26), (str.isupper, 26), (str.isdigit, 10)]
    size = sum(n for test, n in sizes if any(map(test, value))) + (0 if value.isalnum() else 33)
    return log2(max(2, size))


def _folded(text: str) -> str:
    """``text`` in lower case, as long as before."""
    return text.replace("İ", "i").lower()


def guess_bits(value: str, words: dict[str, float] = _RANK_BITS) -> float:
    """The logarithm of the guesses that the cheapest segmentation of ``value`` takes.

    ``words`` has the same for each known word.
    """
    folded, single, n = _folded(value), _character_bits(value), len(value)
    spans: list[list[tuple[int, float]]] = [[] for _ in range(n)]
    for match in (m for start in range(n) if (m := _DATE.match(value, start))):
        spans[match.start()].append((match.end(), _DATE_BITS))
    repeat, walk, letters = 1, 1, 0  # lengths of the runs that start at a position
    for start in range(n - 1, -1, -1):
        more = start + 1 < n
        repeat = repeat + 1 if more and folded[start] == folded[start + 1] else 1
        walk = walk + 1 if more and (folded[start], folded[start + 1]) in _NEXT_TO else 1
        if repeat >= 3:
            spans[start].append((start + repeat, single + log2(repeat)))
        if walk >= 3:  # a first key, then a direction at each turn
            spans[start].append((start + walk, log2(47) + 1.5 * walk))
        letters = letters + 1 if folded[start].isalpha() else 0
        for end in range(start + WORD_LETTERS[0], start + min(letters, WORD_LETTERS[-1]) + 1):
            word = folded[start:end]
            if word in words:
                spans[start].append((end, words[word] + (value[start:end] != word)))
    cost = [0.0] + [float("inf")] * n
    for start in range(n):
        cost[start + 1] = min(cost[start + 1], cost[start] + single)
        for end, bits in spans[start]:
            cost[end] = min(cost[end], cost[start] + bits + 1)
    return cost[n]


def _hard_values(text: str, words: dict[str, float]) -> Iterator[tuple[int, int]]:
    """(start, end) of the values after credential names that are hard to guess."""
    folded, at = _folded(text), 0
    while name := CONTEXT.search(folded, at):
        at = name.end()  # what looks like a value may be the next name
        value = VALUE.match(text, at)
        if value and guess_bits(value[0], words) >= MIN_GUESS_BITS:
            yield value.span()
            at = value.end()


def _without_values(text: str) -> str:
    """``text`` in lower case without what stands after credential names, but for a plain word after a bare "bearer"."""
    folded, parts, done, at = _folded(text), [], 0, 0
    while name := CONTEXT.search(folded, at):
        at = name.end()
        value = VALUE.match(text, at)
        word = value[0].strip(_AROUND_WORDS) if value else ""
        if value and not (name["bare"] and word.isalpha() and word[1:].islower()):
            parts.append(folded[done:at])
            done = at = value.end()
    return " ".join([*parts, folded[done:]])


def known_words(docs: DataFrame, n: int = MAX_WORDS) -> dict[str, float]:
    """The logarithm of the guesses for each of at most ``n`` of the most frequent words in column text.

    Credentials are left out of the count, so that one with many copies does
    not become a word. Words are taken by bands of equal or similar frequency,
    the highest first, as long as whole bands fit, so that no more than ``n``
    reach the driver.
    """

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            parts, found = Counter(), Counter()
            for text in batch.column(0):
                parts.update(_without_values(text.as_py()).split())
            for part, times in parts.items():
                word = part.strip(_AROUND_WORDS)
                if len(word) in WORD_LETTERS and word.isalpha():
                    found[word] += times
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "times"]
            )

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text <> ''")
    counts = texts.mapInArrow(count, "word string, times long").groupBy("word").agg(
        F.floor(F.log2(F.sum("times")) * 4).alias("band")
    )
    counts = stored(counts, f"{new_run_folder(docs.sparkSession, 'known-words')}/words")
    bits, total = {}, 0
    for band, size in counts.groupBy("band").count().orderBy(F.desc("band")).collect():
        total += size
        if total > n:
            break
        bits[band] = log2(total + 1)
    top = counts.where(F.col("band") >= min(bits)).collect() if bits else []
    words = {row["word"]: bits[row["band"]] for row in top}
    return words | {word: min(rank, words.get(word, rank)) for word, rank in _RANK_BITS.items()}


def find_secrets(text: str | None, words: dict[str, float] = _RANK_BITS) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in ``text``, in code points, by start and kind.

    Within a kind they are found from left to right and do not overlap.
    ``words`` are those of ``guess_bits``.
    """
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("guess", *span) for span in _hard_values(text, words)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: the kind, start and end of each secret in column text.

    A missing or empty text has none (an empty array). All other columns,
    text included, stay as they are. The words of ``docs`` are counted first.
    """
    words = known_words(docs)

    def prepare():
        as_rows = lambda text: [dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text, words)]
        return lambda texts: {"secrets": [as_rows(text) for text in texts]}

    return map_texts(docs, "secrets array<struct<kind:string,start:long,end:long>>", prepare)


def redact(text: str | None, mark: str = "[secret]", words: dict[str, float] = _RANK_BITS) -> str | None:
    """``text`` with every secret, or run of overlapping ones, replaced by ``mark``."""
    parts, done, covered = [], 0, 0
    for _, start, end in find_secrets(text, words):
        if start >= covered:
            parts += [text[done:start] if start > done else "", mark]
        done = covered = max(covered, end)
    return text if not parts else "".join(parts) + text[done:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in column text replaced; a missing text stays missing.

    The words of ``docs`` are counted first.
    """
    order, words = docs.columns, known_words(docs)
    return map_texts(docs, "text string", lambda: lambda texts: {"text": [redact(t, words=words) for t in texts]}).select(
        *(f"`{name}`" for name in order)
    )
