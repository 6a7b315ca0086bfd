"""Byte-pair encoding through an automaton of frequent words.

The most frequent words of the corpus are encoded once and compiled into a
minimal acyclic transducer: words share beginnings and endings, and the numbers
on a word's path add up to its place in the table of token ids. Each Python
worker maps the compiled lexicon into memory from a file. A word that is not in
it is encoded by applying the vocabulary's merges, so all ids are exact.

Works for vocabularies that fold case, drop white space and mark word ends.
"""

from __future__ import annotations

import json
import mmap
import re
import struct
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewise.llm.components import stored
from latewise.llm.frames import map_texts
from latewise.llm.tokens import BYTE_CHARS, Remembered
from latewise.session import new_run_folder

LEXICON_WORDS = 50_000
BANDS_PER_DOUBLING = 8
_VISIBLE_ASCII = re.compile(r"[!-~]+")
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,]?)")
_HEAD = struct.Struct("<IIII")


class Vocabulary:
    """Tokens, merges and the splitting of texts, from a ``tokenizers`` file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        ids: dict[str, int] = settings["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.names = {i: name for name, i in [*ids.items(), *self.special.items()]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        tokenizer = Tokenizer.from_file(path)
        self._merge = tokenizer.model.tokenize
        self._normalise, self._split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str

    def words(self, part: str) -> list[str]:
        """The words of a part of a text, written in the characters of the vocabulary."""
        latin = _LATIN_WORD.fullmatch(part)
        if latin:
            word = latin[1].lower()
            return [word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARS), *latin[2]]
        if _VISIBLE_ASCII.fullmatch(part):
            return _ASCII_WORDS.findall(part.lower())
        return [word for word, _ in self._split(self._normalise(part))]

    def merged(self, word: str) -> list[int]:
        """The ids of ``word`` by the vocabulary's merges."""
        return [token.id for token in self._merge(word)]

    def pieces(self, part: str) -> Iterator[str | int]:
        """The words of a part, and the ids of special tokens written out in it."""
        for piece in self._special.split(part) if self._special else [part]:
            if piece in self.special:
                yield self.special[piece]
            elif piece:
                yield from self.words(piece)


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The transducer of ``entries`` (word: ids) in the form that :class:`Lexicon` reads."""
    register: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, ((byte, state), ...)), targets first
    reach: list[int] = []  # words from each state on

    def frozen(node: list) -> int:
        key = (node[0], tuple(node[1].items()))
        if key not in register:
            register[key] = len(states)
            states.append(key)
            reach.append(node[0] + sum(reach[target] for target in node[1].values()))
        return register[key]

    path, previous = [[False, {}]], b""
    words = sorted(entries)
    for word in [*words, None]:
        shared = 0
        while word and shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        for depth in range(len(previous), shared, -1):  # what follows the shared beginning is complete
            path[depth - 1][1][previous[depth - 1]] = frozen(path.pop())
        if word:
            path += [[False, {}] for _ in word[shared:]]
            path[-1][0], previous = True, word
    root = frozen(path[0])

    firsts, labels, targets, skips = [], bytearray(), [], []
    for final, arcs in states:
        firsts.append(len(labels) << 1 | final)
        before = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            skips.append(before)
            before += reach[target]
    firsts.append(len(labels) << 1)
    ends, ids = [0], []
    for word in words:
        ids += entries[word]
        ends.append(len(ids))
    numbers = [*firsts, *targets, *skips, *ends, *ids]
    return _HEAD.pack(root, len(states), len(labels), len(words)) + struct.pack(f"<{len(numbers)}I", *numbers) + bytes(labels)


class Lexicon:
    """A compiled lexicon, mapped into memory from a temporary file without a name."""

    def __init__(self, data: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self._root, states, arcs, words = _HEAD.unpack_from(self._map)
        sizes, at = [states + 1, arcs, arcs, words + 1], _HEAD.size
        self._labels = len(data) - arcs
        numbers = memoryview(self._map)[at : self._labels].cast("I")
        bounds = [sum(sizes[:i]) for i in range(5)]
        self._firsts, self._targets, self._skips, self._ends = (numbers[a:b] for a, b in zip(bounds, bounds[1:]))
        self._ids = numbers[bounds[4] :]

    def get(self, word: bytes) -> list[int] | None:
        """The ids of ``word``, or None if the lexicon does not have it."""
        find, firsts, labels, skips = self._map.find, self._firsts, self._labels, self._skips
        state, number = self._root, 0
        for i in range(len(word)):
            arc = find(word[i : i + 1], labels + (firsts[state] >> 1), labels + (firsts[state + 1] >> 1)) - labels
            if arc < 0:
                return None
            state, number = self._targets[arc], number + skips[arc]
        return self._ids[self._ends[number] : self._ends[number + 1]].tolist() if firsts[state] & 1 else None


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, n: int = LEXICON_WORDS) -> list[str]:
    """The words, in the characters of the vocabulary, of at most ``n`` of the most frequent parts between white space.

    Parts are taken by bands of similar frequency, the highest first, as long
    as whole bands fit, so that no more than ``n`` parts reach the driver.
    """
    parts = docs.select(F.explode(F.split(F.lower(F.translate("text", "\n", " ")), " ")).alias("part"))
    counts = parts.where("part <> ''").groupBy("part").agg(F.floor(F.log2(F.count("*")) * BANDS_PER_DOUBLING).alias("band"))
    counts = stored(counts.where("band > 0"), f"{new_run_folder(docs.sparkSession, 'frequent-words')}/parts")
    lowest, total = None, 0
    for band, size in counts.groupBy("band").count().orderBy(F.desc("band")).collect():
        total += size
        if total > n:
            break
        lowest = band
    top = counts.where(F.col("band") >= lowest).orderBy("part").collect() if lowest is not None else []
    words = (piece for row in top for piece in vocabulary.pieces(row["part"]) if isinstance(piece, str))
    return list(dict.fromkeys(words))


def build_lexicon(words: Iterable[str], vocabulary: Vocabulary) -> bytes:
    return compile_lexicon({word.encode(): vocabulary.merged(word) for word in words})


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=1)
def _known_parts(vocabulary_path: str, lexicon_data: bytes) -> Remembered:
    """Number of ids, ids and tokens by part of a text, shared by the tasks of a worker process."""
    vocabulary, lexicon = _vocabulary(vocabulary_path), Lexicon(lexicon_data)

    def learn(part: str) -> tuple[int, str, str]:
        ids: list[int] = []
        for piece in vocabulary.pieces(part):
            ids += [piece] if isinstance(piece, int) else lexicon.get(piece.encode()) or vocabulary.merged(piece)
        return len(ids), " ".join(map(str, ids)), " ".join([vocabulary.names[i] for i in ids])

    return Remembered(learn)


def encode_words(docs: DataFrame, vocabulary_path: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``docs`` without text, and with n_tokens, token_ids and decoded.

    ``token_ids`` are the decimal ids of the whole text joined by one space,
    ``decoded`` the text that the ids stand for, which is how the vocabulary
    writes it: tokens joined by one space. A missing or empty text has no ids
    and decodes to an empty text. Special tokens written out in a text are
    encoded as such. Other columns stay. ``vocabulary_path`` must be readable
    on every executor.
    """
    vocabulary = Vocabulary(vocabulary_path)
    lexicon_data = docs.sparkSession.sparkContext.broadcast(
        build_lexicon(frequent_words(docs, vocabulary, lexicon_words), vocabulary)
    )

    def prepare():
        known = _known_parts(vocabulary_path, lexicon_data.value)

        def encode(texts: list) -> dict[str, list]:
            out: dict[str, list] = {"n_tokens": [], "token_ids": [], "decoded": []}
            for text in texts:
                done = [entry for entry in map(known.__getitem__, (text or "").replace("\n", " ").split(" ")) if entry[0]]
                out["n_tokens"].append(sum(entry[0] for entry in done))
                out["token_ids"].append(" ".join([entry[1] for entry in done]))
                out["decoded"].append(" ".join([entry[2] for entry in done]))
            return out

        return encode

    kept = [name for name in docs.columns if name != "text"]
    return map_texts(docs, "n_tokens long, token_ids string, decoded string", prepare, kept)
