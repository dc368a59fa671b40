"""Spelling variants, fill-in-the-middle examples, the secret scan and the whole pipeline on small rows.

All texts, keys, tokens and passwords are made up for these tests.
"""

import base64
import hashlib
import json
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import infilling, packing, secret_scan, spelling
from quarry.llm.positions import WideCharacters
from quarry.llm.storage import stored

SCHEMA = "doc_id bigint, text string, n int, word string"


def table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA).repartition(3)


# --- spelling variants -------------------------------------------------------


def plain_variants(texts, noise):
    counts = Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
            drawn = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if noise and drawn % noise == 0:
                word = word[: drawn % len(word)] + word[drawn % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    rows, form = {}, {}
    for word, n in words.items():
        others = [w for w in words if near(w, word)]
        best = min(others, key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= 5 * n:
            form[word] = best
        rows[word] = [form.get(word), word, n, len(others), words[form[word]] if word in form else None]
    for word, row in rows.items():
        while row[1] in form:
            row[1] = form[row[1]]
    return {word: tuple(row) for word, row in rows.items()}


def spelling_texts():
    rng = random.Random(9)
    counts = {"mottled": 300, "motled": 40, "moted": 9, "mottle": 7, "mottlÉd": 6, "mottled" * 20: 30, "mottled" * 19 + "mottle": 5, "aaaaaaa": 60, "aaaaaaaa": 8, "bottled": 300}
    words = [w for w, n in counts.items() for _ in range(n)] + ["".join(rng.choices("abé", k=6)) for _ in range(2500)]
    rng.shuffle(words)
    cut = len(words) // 12
    return [(i, " ".join(words[i * cut : (i + 1) * cut])) for i in range(13)] + [(None, "Mottled, MOTLED×x"), (3, None), (3, ""), (4, "漢字 mottled_motled")]


@pytest.mark.parametrize(("noise", "part_blocks"), [(0, spelling.PART_BLOCKS), (5, 1 << 10)])
def test_variants_equal_a_comparison_of_all_words(spark, noise, part_blocks, monkeypatch):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (part_blocks,))  # small filters come in several parts
    texts = spelling_texts()
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(table(spark, texts), noise=noise).collect()}
    assert found == plain_variants(texts, noise)
    assert len({r[1] for r in found.values()}) < len(found)


def test_no_words_no_variants(spark):
    assert spelling.spelling_variants(table(spark, [(1, None), (2, "short words")])).count() == 0


# --- fill in the middle --------------------------------------------------------


TEXTS = [(0, None), (1, ""), (2, "\n"), (3, "one line"), (4, "a <S> marker"), (5, "é\n漢字\n\U0001f600 x\n\n"), (5, "é\n漢字\nagain"), (None, "a\r\nb\n"),
         *[(i, "".join(random.Random(i).choices("ab é漢\U0001f600\n", k=i))) for i in range(10, 60)], (99, "x\n" * 30_000)]


@pytest.mark.parametrize("unit", ["line", "character"])
def test_examples_hold_the_whole_text(spark, unit):
    found = infilling.infilled(table(spark, TEXTS), seed=3, rate=80, suffix_first=40, unit=unit)
    rows = found.withColumn("back", infilling.restored(F.col("text"), F.col("form"))).collect()
    expected = Counter()
    for i, text in TEXTS:
        text = text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
        drawn = hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest()
        h = [int(drawn[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        if not text or "<S>" in text or h[2] % 100 >= 80:
            row = ("plain", None, None, text)
        elif h[3] % 100 < 40:
            row = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            row = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        expected[i, len(units), *row, text] += 1
    assert Counter(tuple(r) for r in rows) == expected
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_places_convert_both_ways():
    text = "aé漢b\U0001f600\U0001f600 é"
    wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    at = np.array([len(text[:i].encode()) for i in chars])
    assert wide.to_bytes(chars).tolist() == at.tolist() and wide.to_chars(at).tolist() == chars.tolist()


# --- secrets -------------------------------------------------------------------


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def number(rng, n):
    return der(2, b"\x01" + rng.randbytes(n))


def made_up_keys():
    """Private keys in form only: their numbers are random."""
    rng = random.Random(2)
    rsa = der(0x30, der(2, b"\0"), *[number(rng, 60) for _ in range(8)])
    pkcs8 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, rng.randbytes(32))))
    field = lambda data: len(data).to_bytes(4) + data
    openssh = secret_scan.OPENSSH + field(b"none") * 2 + field(b"") + (1).to_bytes(4) + field(rng.randbytes(51)) + field(rng.randbytes(140))
    return rsa, pkcs8, openssh


def wrapped(key, end="\n"):
    text = base64.b64encode(key).decode()
    return end.join(text[i : i + 64] for i in range(0, len(text), 64))


def token(header, claims, signature="c2lnbmF0dXJl"):
    return ".".join([*[base64.urlsafe_b64encode(json.dumps(part).encode()).decode().rstrip("=") for part in (header, claims)], signature])


def found_in(spark, kind, texts):
    rows = secret_scan.find_secrets(table(spark, enumerate(texts))).collect()
    return [[texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == kind] for r in sorted(rows)]


def test_plain_secrets_need_their_length_and_are_not_tried_again(spark):
    rows = ["é PassWord = 'abcdefghijkl'", "api_key:short", "password=secret: abcdefghijkl", "token token=\n", "apikey\"=\"A/b+c=d.e-f_g\"", "ſecret=abcdefghijklmn", ""]
    assert found_in(spark, "assign", rows) == [["PassWord = 'abcdefghijkl"], [], [], [], ['apikey"="A/b+c=d.e-f_g'], [], []]
    rows = ["漢AKIAABCDEFGHIJKLMN, AKIA123", "0123456789abcdefG 0123456789abcde", "x" * 70_000 + "0123456789abcdef"]
    assert found_in(spark, "access", rows) == [["AKIAABCDEFGHIJKLMN"], [], []]
    assert found_in(spark, "hex", rows) == [[], ["0123456789abcdef"], ["0123456789abcdef"]]


def test_private_keys_are_told_by_their_lengths(spark):
    keys = made_up_keys()
    texts = [f"ключ:\n-----BEGIN KEY-----\n{wrapped(k)}\nmore text" for k in keys]
    assert found_in(spark, "private_key", texts) == [[wrapped(k)] for k in keys]
    quoted = [f'"\\n{wrapped(k, end)}\\n"' for k in keys for end in ("\\n", "\r\n")]
    assert found_in(spark, "private_key", quoted) == [[wrapped(k, end)] for k in keys for end in ("\\n", "\r\n")]
    assert found_in(spark, "private_key", [k.hex() + "ff" for k in keys[:2]]) == [[k.hex()] for k in keys[:2]]
    public = der(0x30, number(random.Random(1), 90), der(2, b"\1\0\1"))
    broken = [keys[0][:-1] + b"", b"\x30\x50" + keys[1][2:], keys[2][:-9], public, b"\x30\x82\xff\xff" + keys[0]]
    assert found_in(spark, "private_key", [wrapped(k) for k in broken] + ["M" * 5000, "MA" + "A" * 60]) == [[]] * 7


def test_tokens_are_told_by_their_headers(spark):
    good = token({"alg": "HS256"}, {"sub": "nobody"})
    others = [token({"alg": "none"}, {}), token({"typ": "JWT"}, {}), token({"alg": "HS256"}, [1]), "eyJhbGciOi.abc.def", "eyJ" + "W1tb" * 9000 + ".e30.x"]
    assert found_in(spark, "signed_token", [f"é {good}, x{good}", *others]) == [[good]] + [[]] * 5


def test_no_documents(spark):
    nothing = table(spark, TEXTS).where("doc_id < 0")
    assert secret_scan.find_secrets(nothing).count() == infilling.infilled(nothing).count() == 0


# --- pipeline --------------------------------------------------------------------


def corpus():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(900)]
    line = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(8, 14))).capitalize() + "."
    footer = "This long made-up footer stands below very many pages, word for word."
    rows = [(i, "\n".join(line() for _ in range(rng.randint(4, 12))) + (f"\n{footer}" if i % 3 == 0 else ""), "en", rng.choice("abc")) for i in range(60)]
    rows += [(i + 100, f"Indeed {text}", lang, source) for i, text, lang, source in rows[:6]]
    rows.append((150, "\n".join([*(line() for _ in range(9)), footer]), "en", "b"))
    return [*rows, (200, None, None, None), (201, "", "en", "a"), (202, "!!!! ####", "en", "b"), (203, "\n".join(line() for _ in range(900)), "en", None)]


def test_all_stages_pass_on_what_they_keep(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in corpus()], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    columns, tables = docs.columns, [docs]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(stored(stage(spark, tables[-1], "")))
    quality, lines, distinct, mixed, packed = tables[1:]
    assert all(t.columns == columns for t in tables[1:5])
    kept = {r["doc_id"] for r in quality.collect()}
    assert set(range(60)) <= kept and not {200, 201, 202} & kept
    assert lines.where("text like '%made-up footer%'").count() == 1
    assert {r["doc_id"] for r in distinct.collect()} == {r["doc_id"] for r in lines.collect()} - set(range(100, 106))
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    expected, taken = Counter(), mixed.collect()
    for r in taken:
        expected[r["doc_id"]] += len(encode(r["text"], add_special_tokens=False).ids) + 1
    assert len(taken) > len(expected)  # some documents are taken twice
    sequences = packed.collect()
    assert sum(r["length"] for r in sequences) == sum(expected.values()) and all(len(r["ids"]) == 4 * r["length"] <= 4 * 4096 for r in sequences)
    assert {i for r in sequences for i in r["doc_ids"]} == set(expected)


def test_sequences_hold_every_copy_of_a_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(1, "the same words"), (1, "the same words"), (1, "other words " * 40), (2, None), (None, "no id")]
    parts = defaultdict(int)
    for r in packing.training_sequences(table(spark, texts), path, 64).collect():
        for part in np.split(ids := np.frombuffer(r["ids"], "<u4"), np.flatnonzero(ids == 1) + 1):
            parts[tuple(part.tolist())] += 1
    same = (*Tokenizer.from_file(path).encode("the same words", add_special_tokens=False).ids, 1)
    assert parts[same] == 2 and parts[(1,)] == 1
