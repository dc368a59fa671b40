"""Each corpus operator against a plain restatement of its rule on small rows.

All texts, addresses, card numbers and keys are made up for these tests.
"""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import embedding_dedup, line_dedup, mixing, ngram_join, packing, pii, quality, substring_dedup, tokens, toxicity
from quarry.llm.cuckoo import CuckooFilter
from quarry.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make_rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(800)]
    shared = "This long line stands in the footer of many pages, word for word."
    passage = " ".join(rng.choices(vocabulary, k=80))
    rows = [(0, None, "a"), (1, "", None), (2, " \n\t ", "a"), (3, "one two", "b"), (4, "One  TWO", "b")]
    for i in range(5, 40):
        text = rng.choices(vocabulary, k=rng.randint(10, 200))
        rows.append((i, " ".join(text) + (f"\n{shared}\nend" if i % 4 == 0 else ""), rng.choice("abc")))
        if i % 5 == 0:
            text[len(text) // 2] = "changed"
            rows.append((i + 100, " ".join(text), "c"))
    rows += [(200, f"{passage} and then", "a"), (201, f"before it, {passage}", "b"), (202, "x" * 50_000, "c")]
    return rows


ROWS = make_rows()
TEXTS = {i: t or "" for i, t, _ in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(*r, i, "x") for i, r in enumerate(ROWS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int, parts string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def linked_by_all_pairs(texts):
    """Shingle count and smallest linked id of each text, by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(t.lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    group = {i: i for i in sets}
    while any(group[i] != group[j] for i, j in links):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_documents_equal_all_pairs(docs, nothing):
    found = by_id(ngram_join.similar_documents(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == linked_by_all_pairs(TEXTS)
    assert ngram_join.similar_documents(nothing).count() == 0


def test_similar_documents_read_texts_twice(spark):
    texts = [" ".join(f"word{(i // 2) * 40 + k}" for k in range(30 + i % 2)) for i in range(20)]  # made-up pairs of near copies
    read = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda text: read.add(1) or text, "string").asNondeterministic()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("text", counted("text"))
    found = by_id(ngram_join.similar_documents(docs))
    assert all(row["component_id"] == i // 2 * 2 for i, row in found.items())
    assert read.value <= 2 * len(texts)


def test_passages_shared_by_different_texts(spark, monkeypatch):
    """Passages tie all texts into one block, far larger than a part; only a few texts are similar."""
    monkeypatch.setattr(ngram_join, "PART_SETS", 8)
    searched = []
    monkeypatch.setattr(ngram_join, "linked_sets", lambda rows, search=ngram_join.linked_sets: searched.append(rows.count()) or search(rows))
    rng = random.Random(8)
    passages = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(60)]
    texts = {}
    for i in range(200):
        texts[i] = " ".join(rng.sample(passages, 6))
        if i % 9 == 8:
            texts[i] = texts[i - 8].rsplit(" ", rng.randint(5, 50))[0] + " so it ends"
    found = by_id(ngram_join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == linked_by_all_pairs(texts)
    assert len(searched) == 2 and searched[1] < 200 * 200 / 8  # what comparing the whole block would send


def test_similar_documents_leave_no_tables_but_their_result(spark, docs):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    found = ngram_join.similar_documents(docs)
    assert len(set(os.listdir(root)) - before) == 1 and found.count() == docs.count()


def test_few_sets_apart_are_compared_with_their_block_at_once(spark, monkeypatch):
    """One block of near copies in several parts: no look at every single shingle is needed."""
    monkeypatch.setattr(ngram_join, "PART_SETS", 16)
    written = []
    monkeypatch.setattr(ngram_join, "stored", lambda df, store=ngram_join.stored: written.append("shingle" in df.columns) or store(df))
    words = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(words[:50] + [f"end{i}"]) for i in range(60)} | {99: " ".join(words[:25] + [f"x{i}" for i in range(25)])}
    found = by_id(ngram_join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == linked_by_all_pairs(texts)
    assert not any(written)


def test_shared_lines_keep_their_last_document(docs, nothing):
    holders = defaultdict(set)
    for i, t in TEXTS.items():
        for line in t.split("\n"):
            holders[line.strip().lower()].add(i)
    expected = {}
    for i, t in TEXTS.items():
        expected[i] = "\n".join(x for x in t.split("\n") if len(x.strip()) < 40 or len(holders[x.strip().lower()]) < 5 or max(holders[x.strip().lower()]) == i)
    assert {r["doc_id"]: r["text"] for r in line_dedup.documents_without_shared_lines(docs).collect()} == expected
    assert line_dedup.documents_without_shared_lines(nothing).count() == 0


def test_line_store_forgets_removed_documents(docs):
    part, rest = docs.where("doc_id < 20"), docs.where("doc_id >= 20")
    store = line_dedup.LineStore.of(part).add(rest)
    whole = line_dedup.LineStore.of(docs)
    assert sorted(store.surplus().select("doc_id").collect()) == sorted(whole.surplus().select("doc_id").collect())
    back = store.remove(rest)
    assert sorted(back.counts.collect()) == sorted(line_dedup.LineStore.of(part).counts.collect())
    assert back.surplus().count() == line_dedup.LineStore.of(part).surplus().count()


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 40_000)
    kept = CuckooFilter()
    left = kept.insert(keys)
    inside = np.setdiff1d(keys, left)
    assert len(inside) > 20_000 and kept.may_hold(inside).all()
    assert len(kept.delete(inside)) == 0 and not kept.table.any()


def test_mix_reaches_every_target(docs, nothing):
    rows = mixing.mix_shares(docs).collect()
    assert all(r["taken"] <= 2 * r["size"] for r in rows) and len(rows) == len(ROWS)
    sizes = defaultdict(int)
    for _, t, source in ROWS:
        sizes[source] += len(WORD.findall(t or ""))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, total = {}, 1.5 * sum(sizes.values())
    while rest := [s for s in order if s not in targets]:
        level = (total - sum(targets.values())) / sum(weights[s] for s in rest)
        over = [s for s in rest if level * weights[s] > 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] for s in over} or {s: level * weights[s] for s in rest}
    assert sum(r["taken"] for r in rows) == pytest.approx(sum(targets.values()), abs=2)
    assert {round(r["target"], 6) for r in rows} == {round(t, 6) for t in targets.values()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == sum(r["taken"] for r in rows)
    assert mixing.mix_shares(nothing).count() == 0


def test_token_counts_and_packing_keep_every_id(docs, nothing):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(f"{folder}/{name}")
        odd = ["a\t  b\x1c! c", "<|endoftext|> it's 3.5,  ok...", "é  x\n\n", "ΑΣ, İ"]
        counts = tokens.PieceEncoder(f"{folder}/{name}").counts(tokens.pa.array(odd))
        assert counts.tolist() == [len(plain.encode(t, add_special_tokens=False).ids) for t in odd]
    path = f"{folder}/word_bpe_49k.json"
    pieces = packing.token_pieces(docs, path, capacity=256).cache()
    whole = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        whole[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert whole == {i: [*plain.encode(t, add_special_tokens=False).ids, 1] for i, t in TEXTS.items()}
    packed = packing.pack_pieces(pieces, 256)
    ends = defaultdict(int)
    for r in sorted(packed.collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= 1.1 * sum(ends.values()) / 256 + 1
    whole_ids = [i for ids in whole.values() for i in ids]
    sequences = [np.frombuffer(r["ids"], "<u4").tolist() for r in packing.training_sequences(docs, path, 256).collect()]
    assert len(sequences) == len(ends) and sorted(i for s in sequences for i in s) == sorted(whole_ids)
    narrow = sorted(packing.token_pieces(docs, path, capacity=256, narrow=True).collect(), key=lambda r: (r["doc_id"], r["piece"]))
    assert [i for r in narrow for i in np.frombuffer(r["ids"], "<u2").tolist()] == whole_ids
    assert packing.pack_documents(nothing, path).count() == 0


def test_passages_of_earlier_documents_go(docs, nothing):
    found = by_id(substring_dedup.without_shared_passages(docs))
    assert found[200]["text"] == TEXTS[200] and found[201]["n_removed"] > 250 and found[201]["text"].startswith("before it,")
    for i, r in found.items():
        spans = [x for s in r["removed"] for x in (s["start"], s["end"])]
        bounds = [0, *spans, len(TEXTS[i])]
        assert r["text"] == "".join(TEXTS[i][a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
    assert substring_dedup.without_shared_passages(nothing).count() == 0


def test_repeated_words_count_as_a_passage(spark):
    rows = spark.createDataFrame([(1, "first of all " + "la " * 90), (2, "then came " + "la " * 70 + "again")], "doc_id bigint, text string")
    found = by_id(substring_dedup.without_shared_passages(rows))
    assert found[1]["n_removed"] == 0 and found[2]["text"].startswith("then came") and len(found[2]["text"]) < 60


def test_passages_without_blanks_go_too(spark):
    rng = random.Random(6)
    write = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    passage = write(600)
    texts = [write(300) + passage + write(200), write(77) + passage + write(301), write(900), passage]
    found = by_id(substring_dedup.without_shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [found[0]["n_removed"], found[2]["n_removed"]] == [0, 0]
    assert all(500 < found[i]["n_removed"] <= 600 for i in (1, 3)) and found[1]["text"].startswith(texts[1][:77])


def test_phrases_from_many_documents_are_no_passage(spark):
    rng = random.Random(5)
    text = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(150)]
    phrases = [" ".join(text[i : i + 22]) for i in range(0, 150, 3)]
    rows = spark.createDataFrame([*enumerate(phrases), (50, " ".join(text)), (51, f"new words, {' '.join(text)}")], "doc_id bigint, text string")
    found = by_id(substring_dedup.without_shared_passages(rows))
    assert found[50]["n_removed"] == 0 and found[51]["n_removed"] > 900


def test_quality_figures_and_verdicts(spark, docs, nothing):
    good, again = " ".join(f"word{i}" for i in range(40)) + ".", "a b c d e f g h " * 10
    junk = "\n".join(" | ".join(f"item{i}{k}" for i in range(9)) for k in range(5))
    rows = spark.createDataFrame([(1, good), (2, again), (3, junk), (4, None), (5, f"{good}\nAll rights reserved.")], "doc_id bigint, text string")
    found = {r["doc"]["doc_id"]: r for r in quality.judge_documents(rows).collect()}
    assert [found[i]["kept"] for i in range(1, 6)] == [True, False, False, False, True]
    assert found[2]["n_repeat_words"] == 80 and found[1]["n_repeat_words"] == 0 and found[5]["cleaned"] == good
    assert quality.clean_documents(docs).columns == docs.columns and quality.judge_documents(nothing).count() == 0


def test_personal_data_is_confirmed(spark, nothing):
    text = "é mail a.b@mail.example.com or 10.0.0.256, 10.0.0.25; card 4111 1111 1111 1111 not 4111111111111112, +1 (555) 555-0100, GB82 WEST 1234 5698 7654 32"
    row = pii.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "a." * 60_000 + "1." * 60_000)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    said = {k: [text[s["start"] : s["end"]] for s in row[0][k]] for k in ("email", "ip", "card", "phone", "iban")}
    assert said == {
        "email": ["a.b@mail.example.com"], "ip": ["10.0.0.25"], "card": ["4111 1111 1111 1111"],
        "phone": ["+1 (555) 555-0100"], "iban": ["GB82 WEST 1234 5698 7654 32"],
    }
    assert row[1]["email"] == [] and pii.find_personal_data(nothing).count() == 0


def test_prose_may_mention_boilerplate(spark):
    article = " ".join(f"word{i}" for i in range(60)) + " under the terms of the treaty, whose privacy policy " + " ".join(f"more{i}" for i in range(60))
    footers = ["This work is licensed under the GNU General Public License, version 3.", "© Example Press, all rights reserved. " + "Privacy policy | Terms of use | Contact | Imprint | " * 2]
    rows = spark.createDataFrame([(1, article), (2, "\n".join([article, *footers]))], "doc_id bigint, text string")
    assert [r["text"] for r in quality.clean_documents(rows).orderBy("doc_id").collect()] == [article, article]


def found_in(spark, kind, texts):
    rows = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    return [[texts[i][s["start"] : s["end"]] for s in r[kind]] for i, r in sorted(by_id(rows).items())]


def test_texts_without_personal_data_are_read_once(spark, monkeypatch):
    monkeypatch.setattr(pii.F, "split", lambda *_: F.raise_error(F.lit("read again")).cast("array<string>"))
    texts = ["Nothing to find, not even on line 7 or at 3.5 percent.", "", "a@ b @c 1.2.3 +x"]
    assert all(found_in(spark, kind, texts) == [[], [], []] for kind in ("email", "ip"))


def test_addresses_and_numbers_beside_each_other(spark):
    # Addresses and numbers made up for this test.
    texts = ["a@b.example,c@d.example@e.example é@f.example", "1.2.3.4.5.6.7.8 x9.9.9.9 ٣1.1.1.1 01.2.3.4", "ssn 123-45-6789 x123-45-6789 1123-45-6789 123-45-67890"]
    assert found_in(spark, "email", texts)[0] == ["a@b.example", "c@d.example"]
    assert found_in(spark, "ip", texts)[1] == ["1.2.3.4", "5.6.7.8", "9.9.9.9", "1.1.1.1", "01.2.3.4"]
    assert found_in(spark, "ssn", texts)[2] == ["123-45-6789"] * 2


def test_account_numbers_end_where_their_country_ends_them(spark):
    # Published sample numbers in made-up sentences.
    german, spaced, british = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    texts = [f"{german} BIC COBADEFFXXX", f"{spaced} Bitte zahlen", f"{spaced} 250 EUR", f"{german} {british} NO9386011117947 A", f"{german}0 {german[:-1]}1"]
    assert found_in(spark, "iban", texts) == [[german], [spaced], [spaced], [german, british, "NO9386011117947"], []]


def test_context_on_either_side_confirms(spark):
    # Numbers and keys made up for this test.
    numbers = ["123-45-6789", "987-65-4321"]
    texts = [f"SSN: {', '.join(numbers)}", f"{numbers[0]} is my SSN", f"ssn\n{chr(10).join(numbers * 40)}", f"part {numbers[0]}, {numbers[1]} in stock"]
    assert found_in(spark, "ssn", texts) == [numbers, numbers[:1], numbers * 40, []]
    key, long_name = "a1B2c3D4e5F6g7H8i9J0k1L2m3", "BILLING_SERVICE_2_ACCESS_TOKEN"
    texts = [f"GITHUB_TOKEN={key}", f"AWS_SECRET_ACCESS_KEY={key}", f"{long_name}={key}", f"{key} (api_key)", f"tokenizer {key}", f"password: {key}, {key}x"]
    found = found_in(spark, "secret", texts)
    assert [key in f for f in found] == [True, True, True, True, False, True] and found[5] == [key, f"{key}x"]


def test_toxicity_on_held_out_texts(spark, docs):
    rng = random.Random(1)
    rows = [(i, " ".join([*rng.choices(["sun", "rain", "tree", "road", "house"], k=20), *(["dolt"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    scores = by_id(toxicity.score_toxicity(table.where("doc_id >= 300"), *model))
    assert all((scores[i]["score"] >= 0.7) == (i % 4 == 0) for i in scores)
    assert toxicity.score_toxicity(docs, *model).where(F.col("score").between(0, 1)).count() == len(ROWS)


def test_words_that_are_toxic_only_together(spark, nothing):
    """Each of the two words is as frequent in toxic texts as in others."""
    rng = random.Random(2)
    rows = []
    for i in range(800):
        pair = [["those", "people"], [], ["those"], ["people"]][i % 4]
        rows.append((i, " ".join([*rng.choices(["sun", "rain", "tree", "road", "house", "lake", "hill"], k=6), *pair]), int(i % 4 < 2)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 600").select("doc_id", "toxic"))
    scores = by_id(toxicity.score_toxicity(table.where("doc_id >= 600"), *model))
    assert all((scores[i]["score"] >= 0.7) == (i % 4 < 2) for i in scores)
    unlabelled = toxicity.fit_toxicity(nothing, table.select("doc_id", "toxic"))
    assert {r["score"] for r in toxicity.score_toxicity(table, *unlabelled).collect()} == {0.5}
    assert toxicity.score_toxicity(nothing, *model).count() == 0


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.03, base[:5]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<double>")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(rows).collect()}
    expected = {i: int(linked[i].sum()) - 1 for i in range(len(vectors))}
    assert sum(found[i]["n_links"] for i in expected) >= 0.9 * sum(expected.values())
    assert all(found[i]["n_links"] <= n for i, n in expected.items())
    assert all(found[i]["kept"] and found[i]["n_links"] == 0 for i, _ in odd)
