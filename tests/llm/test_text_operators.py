"""Row-wise corpus operators, token files and packing, against the vocabulary library and plain Python."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from latewise.llm import license_texts, licenses, packing, secret_scan, token_files, tokens, toxicity, word_bpe
from latewise.llm.frames import map_texts
from latewise.llm.tokens import text_encoder

# Texts made up for the tests: white space of all kinds, special tokens, combining marks, a very long word.
ODD_TEXTS = [
    None, "", " ", "a  b", " a\n b\t", "don't I'LL 1,234.5", "<|endoftext|> x <|startoftext|>", "ÉCOLE é\u0301 İstanbul ΑΣ",
    "a\u00a0b\x1cc\x85d", "😀 क्षि", "ab" * 30_000, "same text", "same text",
]


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def library_tokenizer(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i else None, text, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_text_encoder_equals_library(tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    encoder, library, pick = text_encoder(path), library_tokenizer(path), random.Random(1)
    made = ["".join(pick.choices("ab.,'s t\n\t  é1İΣ<|>\x1c\x85\u0301", k=pick.randint(1, 30))) for _ in range(2000)]
    for text in ODD_TEXTS + made:
        assert encoder.ids(text).tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("block_bytes", [1, 500, tokens.BLOCK_BYTES])
def test_blocks_of_texts_equal_library(tokenizers_dir, name, block_bytes, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(tokens, "BLOCK_BYTES", block_bytes)
    path, pick = os.path.join(tokenizers_dir, name), random.Random(3)
    # Random text made up for the test: runs of white space, signs beside letters, a null character.
    pieces = ["a", "The", "é", "İ", "1", ".", ",", "(", "'s", "=\u0338", "\u0301", " ", " ", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\x1c", "\0"]
    texts = ODD_TEXTS + ["".join(pick.choices(pieces, k=pick.randint(1, 25))) for _ in range(2000)]
    library, encoded = library_tokenizer(path), tokens.TextEncoder(path).encode(pa.array(texts))
    for text, ids in zip(texts, encoded, strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert list(tokens.TextEncoder(path).encode(pa.array([], pa.string()))) == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_vocabulary_sees_each_word_once_whatever_signs_follow(tokenizers_dir, name, monkeypatch):
    seen, learn = [], tokens.TextEncoder._learn
    monkeypatch.setattr(tokens.TextEncoder, "_learn", lambda self, part, *more: seen.append(part) or learn(self, part, *more))
    encoder = tokens.TextEncoder(os.path.join(tokenizers_dir, name))
    for first in ".,;:!?":
        for second in ".,;:!?":
            encoder.ids(f"one two{first}\nthree two{second} four")
    assert {part.strip() for part in seen if part.strip(" \n.,;:!?")} == {"one", "two", "three", "four"}
    assert len(seen) == len(set(seen)) <= 12


@pytest.mark.parametrize("lexicon_words", [0, 3, word_bpe.LEXICON_WORDS])
def test_word_encoding_equals_library(odd_docs, tokenizers_dir, lexicon_words):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library, rows = library_tokenizer(path), word_bpe.encode_words(odd_docs, path, lexicon_words).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = library.encode(ODD_TEXTS[row.doc_id or 0] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.token_ids) == (len(ids), " ".join(map(str, ids)))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_lexicon_finds_its_words_only():
    entries = {w.encode(): [len(w), i] for i, w in enumerate(["a", "ab", "abing", "ing", "king", "é"])}
    lexicon = word_bpe.Lexicon(word_bpe.compile_lexicon(entries))
    assert {w: lexicon.get(w) for w in entries} == entries
    assert [lexicon.get(w) for w in (b"", b"abi", b"x", b"kings")] == [None] * 4


def test_elias_fano_select_returns_every_value():
    for values in ([], [0], [5, 5, 5], [0, 1, 1 << 40], sorted(random.Random(2).choices(range(10**6), k=5000))):
        coded = token_files.EliasFano.encode(np.array(values, dtype=np.uint64))
        again = token_files.EliasFano.read(coded.n, coded.largest, memoryview(coded.tobytes()))
        assert [again.select(i) for i in range(len(values))] == values


def test_token_files_round_trip(spark, odd_docs, tokenizers_dir, scratch):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    token_files.write_token_segments(odd_docs, path, 2, f"{scratch}/ids")
    rows = token_files.read_token_segments(spark, f"{scratch}/ids").orderBy(F.asc_nulls_first("doc_id")).collect()
    library, start = library_tokenizer(path), 0
    for text, row in zip(ODD_TEXTS, rows, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packing_keeps_every_id_once(odd_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    limits = packing.Limits(tokens=64, segments=5, loss_tokens=64)
    rows = packing.pack_documents(odd_docs.repartition(2), path, 1, limits).collect()
    library, sequences = library_tokenizer(path), {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        pieces.sort()
        ends = np.cumsum([length for _, length in pieces])
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 64 and len(pieces) <= 5
    for number, text in enumerate(ODD_TEXTS):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if (r.doc_id or 0) == number)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(p for _, p in pieces) == np.array(ids, "<u4").tobytes()


def test_packer_limits_loss_tokens():
    packer = packing.Packer(packing.Limits(tokens=10, segments=10, loss_tokens=4))
    for name in range(6):  # two prompt ids and three ids that bear loss each
        packer.add(name, np.arange(5), context=2)
    placed = list(packer.rest())
    assert sum(len(ids) for _, _, ids, _, _ in placed) == 30
    for sequence in {p[3] for p in placed}:
        loss = sum(max(0, start + len(ids) - max(start, 2)) for _, start, ids, at, _ in placed if at == sequence)
        assert loss <= 4


def test_prompts_bear_no_loss_when_packed(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    prompts = [6, 6, None, 0, 6, 6]  # of ten ids
    docs = spark.createDataFrame([(i, "a b c d e f g h i", p) for i, p in enumerate(prompts)], "doc_id long, text string, prompt int")
    limits = packing.Limits(tokens=20, segments=20, loss_tokens=8)
    rows = packing.pack_documents(docs.coalesce(1), path, 1, limits, prompt_column="prompt").collect()
    loss, size = {}, {}
    for r in rows:
        bearing = max(0, r.start + r.length - max(r.start, prompts[r.doc_id] or 0))
        loss[r.sequence_id] = loss.get(r.sequence_id, 0) + bearing
        size[r.sequence_id] = size.get(r.sequence_id, 0) + r.length
    assert sum(size.values()) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
    assert max(loss.values()) <= 8 < max(size.values())


def test_secrets_and_redaction(spark):
    # All credentials here are made up for the test.
    texts = ["password=abcd1234 x", "TOKEN: 'short' token=abc", "é AKIA1234567890AB", "f" * 32, "pwd: kX9$vLq2!mZr", "pwd: password1", None, ""]
    rows = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    found = [[tuple(s) for s in row.secrets] for row in rows]
    assert found == [
        [("assign", 0, 17)], [], [("access", 2, 18)], [("hex", 0, 32)], [("guess", 5, 17)], [], [], [],
    ]
    assert secret_scan.redact("a password=abcd1234 b") == "a [secret] b"
    assert secret_scan.redact(None) is None


@pytest.mark.parametrize("text, left", [  # credentials made up for the test
    ("password: k#9Lm!2xQ$v8 end", "password: [secret] end"),
    ("password=Winter2024!x#Q end", "[secret] end"),
    ("DB_PWD=k#9Lm!2xQ$v8", "DB_PWD=[secret]"),
    ("smtp_pwd: k#9Lm!2xQ$v8", "smtp_pwd: [secret]"),
    ("""{"db_password":"k#9'Lm!2xQ$v8","port":1}""", """{"db_password":"[secret]","port":1}"""),
    ("credentials: password: k#9Lm!2xQ$v8", "credentials: password: [secret]"),
])
def test_whole_values_after_credential_names_are_replaced(text, left):
    assert secret_scan.redact(text) == left


def test_long_values_are_replaced_to_their_end():
    pick = random.Random(4)  # a token made up for the test
    token = ".".join("".join(pick.choices("abcdefghijkXYZ0123456789_-", k=k)) for k in (40, 400, 90))
    assert secret_scan.redact(f"Authorization: Bearer {token} end") == "Authorization: Bearer [secret] end"
    assert secret_scan.redact(f"pwd='{token}'") == "pwd='[secret]'"


def test_prose_after_credential_names_stays(spark):
    # The credentials are made up for the test; the second one has many copies.
    texts = [
        "The credentials committee met.", "auth middleware", "a bearer certificate, then", "Each certificate has an interoperability statement.",
        "auth: interoperability", "Bearer kXvLqmZrTyUiWq",
    ] + ["pwd: kqxvzjwpfhtgb"] * 20
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    left = [row.text for row in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()]
    assert left == [*texts[:5], "Bearer [secret]"] + ["pwd: [secret]"] * 20


def test_guess_cost_prefers_the_cheapest_segments():
    bits = secret_scan.guess_bits
    assert bits("password") < bits("password2019") < bits("kX9$vLq2!mZr")
    assert bits("aaaaaaaaaaaa") < 20 and bits("qwertyuiop") < 30


def test_licenses(spark):
    texts = ["All rights reserved. CC BY-NC 4.0", "all rights, and reserved", None, "Licensed under the new Apache License, Version 2.0."]
    docs = spark.createDataFrame([(1, t, 7) for t in texts], "doc_id int, text string, row int")
    rows = {(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.scan_licenses(docs).collect()}
    assert (8, 2, 0, 3, "cc-by,reserved", "cc-by,reserved") in rows
    assert (4, 0, None, None, "", "") in rows and (0, 0, None, None, "", "") in rows
    assert any(r[0] == 9 and r[4] == "" and r[5] == "apache-2.0" for r in rows)


def test_edited_license_notices_keep_their_label(spark):
    labels = {
        "Licensed under the Apache License 2.0": "apache-2.0",
        "Licensed under the MIT License, Version 2.0": "",
        "Licensed under the Apache License, Version 1.1": "",
        "Licensed under a CC BY-SA 4.0": "cc-by,cc-by-sa",
        "Permission is hereby granted, free of charge, to every person obtaining a copy of this software": "mit",
        "Redistribution and use in source and binary form, with or without modification, are permitted": "bsd",
        "Redistribution and use in source or in binary forms": "",
    }
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(labels)], "doc_id long, text string")
    assert [r.labels for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()] == list(labels.values())


def aligned_share(notice, words):
    """The largest share of the notice's words that stand in their order in a stretch of about its length."""
    best = 0
    for start in range(len(words)):
        row = [0] * (len(notice) + 1)
        for word in words[start : start + len(notice) + licenses.MAX_SHIFT]:
            row = [0, *(max(row[i + 1], row[i] + (notice[i] == word)) for i in range(len(notice)))]
            for i in range(len(notice)):
                row[i + 1] = max(row[i + 1], row[i])
        best = max(best, row[-1])
    return best / len(notice)


def test_licenses_equal_a_search_of_every_place(spark):
    pick = random.Random(5)
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    sentences = {n.label: n.text.split() for n in license_texts.SENTENCES if n.label in ("mit", "bsd", "isc")}
    filler = ["cc", "by", "all", "rights", "reserved", "general", "public", "license", "é", "of", "this", "software", "x1"]
    texts = [None, "", " -- ", "CC-BY", "cc by cc by", "all rights reserved!"]
    for i in range(60):
        words = pick.choices(filler, k=pick.randrange(1, 40))
        if i % 2:  # a notice, some of them with a word changed, added or left out
            notice = list(pick.choice(list(sentences.values())))
            at = pick.randrange(1, len(notice) - 1)
            notice[at : at + pick.randrange(2)] = pick.choice([[], ["new"]])
            words[len(words) // 2 : len(words) // 2] = notice
        texts.append(pick.choice([" ", ", ", "\n"]).join(words).upper().replace("É", "é"))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id int, text string, row int, notice string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        places = [(p, label) for label, phrase in phrases.items() for p in range(len(words)) if words[p : p + len(phrase)] == phrase]
        starts, row = [p for p, _ in places], rows[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        for label, notice in sentences.items():
            assert (label in row.labels.split(",")) == (aligned_share(notice, words) >= licenses.MIN_COVERAGE), (label, text)


def test_whole_license_texts_and_their_spans(spark):
    mit = next(n.text for n in license_texts.TEXTS if n.label == "mit-text")
    edited = mit.replace("merge, ", "").replace("AUTHORS OR", "AUTHORS OR OTHER")
    texts = ["one two three " + edited + " the end", mit[: len(mit) // 2], ("of the software " * 20_000) + edited]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    whole, half, long = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert (whole.labels, half.labels, long.labels) == ("mit,mit-text", "mit", "mit,mit-text")
    span = next(s for s in whole.spans if s.label == "mit-text")
    assert (span.start, whole.n_words - 3 <= span.end <= whole.n_words) == (3, True)
    assert licenses.scan_licenses(docs.where("false")).collect() == []


def test_toxicity_on_held_out_documents(spark):
    pick = random.Random(3)
    syllables = ["ta", "ri", "mo", "ne", "lu", "ka", "so"]
    rows = []
    for i in range(600):  # invented words; every fourth document holds an insult
        words = ["".join(pick.choices(syllables, k=3)) for _ in range(60)]
        if i % 4 == 0:
            words[pick.randrange(60)] = "idiot"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (None, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table, model).where(toxicity.held_out(F.col("doc_id"))).collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in scored)
    assert np.mean([(r.toxicity >= 0.7) == bool(r.toxic) for r in scored]) > 0.95
    empty = toxicity.train_toxicity(table.drop("toxic"), table.where("false").select("doc_id", "toxic"))
    assert toxicity.score_toxicity(table.limit(1), empty).first().toxicity == 0.5


@pytest.mark.parametrize(("n", "length"), [(20_000, 3), (3_000, 1), (40, 1_700)])
def test_packing_pads_little_whatever_the_lengths(n, length):
    packer = packing.Packer(packing.Limits())
    for name in range(n):
        packer.add(name, np.full(length, name % 1000, np.uint16))
    sizes = {}
    for _, _, ids, sequence, _ in [*packer.full(), *packer.rest()]:
        sizes[sequence] = sizes.get(sequence, 0) + len(ids)
    padding = sum(2048 - size for size in sizes.values() if size & (size - 1))
    assert sum(sizes.values()) == n * length and padding < 0.01 * n * length


def test_other_jobs_free_the_encoders_of_a_worker(spark, tokenizers_dir):
    """Worker processes outlive a job; what they remember for encoding must not add to the memory of the next."""
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    docs = spark.range(8, numPartitions=2).selectExpr("id as doc_id", "cast(id as string) as text")

    def encode(batches):
        text_encoder(path)
        yield from batches

    assert docs.mapInArrow(encode, docs.schema).count() == 8
    held = lambda texts: {"held": [text_encoder.cache_info().currsize] * len(texts)}
    assert {row.held for row in map_texts(docs, "held long", lambda: held).collect()} == {0}
