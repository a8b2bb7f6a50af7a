"""Corpus operators against brute force, on small rows that the tests build.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattline.llm import (
    decontamination,
    language_profiles,
    mixing,
    near_duplicates,
    personal_data,
    quality_network,
    quality_rules,
    repeated_passages,
    secret_ledger,
    toxicity,
    training_rows,
)
from wattline.llm.components import connected_components
from wattline.llm.words import text_bytes, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, score string"
ODD = [(900, None, None, None, "x"), (901, "", "en", "a", None), (902, " \n\t ", "en", "a", None), (903, "word", "en", None, None)]


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    passages = [_words(rng, 40) for _ in range(6)]
    rows = []
    for i in range(150):
        parts = [rng.choice([*passages, _words(rng, 12), "ab" * 80]) for _ in range(rng.randint(1, 5))]
        text = " ".join(parts)
        rows.append((i, text, rng.choice(["en", "fr"]), rng.choice(["a", "b", "c"]), "1"))
        if i % 5 == 0:
            rows.append((i + 1000, text.replace("a", "e", 2), "en", "a", "1"))
    return rows + ODD


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _brute_components(rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + width]) for k in range(max(len(w) - width + 1, 1))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicates_match_all_pairs(documents, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(documents, 3, 85).collect()}
    assert got == _brute_components(texts, 3, 85)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).select("node", "component").collect()))
    assert got == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 120)}


def test_linked_documents_far_from_the_smallest_id_are_found(spark):
    # Edits of edits: many share most words with the first text, but too few to match it.
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    rows, base = [], [word() for _ in range(60)]
    for i in range(250):
        words = rng.choice(rows)[1].split() if rows and rng.random() < 0.6 else list(base)
        for _ in range(rng.choice([1, 2, 3, 6])):
            words[rng.randrange(len(words))] = word()
        rows.append((i, " ".join(words + [word() for _ in range(rng.choice([0, 0, 1, 8]))])))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    want = _brute_components(rows, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert 20 < len({component for _, component in want.values()}) < 240


def test_texts_from_one_template_are_not_compared_with_each_other(spark):
    rng = random.Random(2)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    base = words(60)
    docs = spark.createDataFrame([(i, " ".join(base + words(18))) for i in range(600)], "doc_id long, text string")
    sets = [near_duplicates.shingle_set(word_hashes(*text_bytes(pa.array([r.text])))[0], 3) for r in docs.collect()]
    first = sets[0]
    rows = [
        (0, i, len(first), len(s), len(np.intersect1d(first, s)), np.setdiff1d(first, s).view(np.int64).tolist(), np.setdiff1d(s, first).view(np.int64).tolist())
        for i, s in enumerate(sets[1:], 1)
    ]
    measured = spark.createDataFrame(rows, "a long, b long, size_a long, size_b long, shared long, lost array<long>, gained array<long>")
    groups = spark.createDataFrame([], "node long, component long")
    assert near_duplicates._candidates(near_duplicates._open_members(measured, groups, 85), 85).count() == 0
    assert near_duplicates.near_duplicate_groups(docs, 3, 85).where("kept").count() == 600


def test_few_of_many_near_copies_are_compared_with_each_other(spark, monkeypatch):
    # Copies with a few changed words each: about half match the original, the others match hardly any copy.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base = [word() for _ in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 500):
        words = list(base)
        for at in rng.sample(range(150), rng.choice([2, 3, 4, 5, 6, 7])):
            words[at] = word()
        rows.append((i, " ".join(words[rng.choice([0, 0, 0, 0, 2]) :])))
    counts, candidates = [], near_duplicates._candidates

    def counted(*args):
        found = candidates(*args)
        counts.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates, "_candidates", counted)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute_components(rows, 3, 85)
    assert sum(counts) < 5 * len(rows)


def test_mix_meets_its_targets(documents):
    rows = mixing.plan_mix(documents).toPandas()
    assert (rows.taken <= 3 * rows["size"]).all()
    by_source = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert np.allclose(by_source.taken, by_source.target, atol=1)
    assert abs(by_source.target.sum() - by_source["size"].sum()) < 1e-6
    assert rows.sort_values("doc_id").taken.tolist() == mixing.plan_mix(documents.repartition(2)).toPandas().sort_values("doc_id").taken.tolist()


def test_rows_without_an_id_are_mixed_each_by_itself(spark):
    rows = [(None if i % 2 else 7, " ".join([f"w{i}"] * (5 + 40 * (i % 7))), "abc"[i % 3]) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = {r.source: r.taken for r in mixing.plan_mix(docs).groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    sizes, taken, parts = {text.split()[0]: len(text.split()) for _, text, _ in rows}, dict.fromkeys("abc", 0), dict.fromkeys("abc", 0)
    for r in mixing.mixed_documents(docs).collect():
        words = r.text.split()
        taken[r.source] += len(words)
        parts[r.source] += len(words) < sizes[words[0]]
        assert r.copy <= 3
    assert taken == planned and max(parts.values()) <= 1


def test_longer_texts_are_sampled_in_proportion_to_their_preference(spark, tmp_path):
    # Texts of 10 and 40 words: the square root doubles.
    rows = [(i, f"w{i} " * (10 if i % 2 else 40), "abc"[i % 3]) for i in range(12_000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    mix = mixing.source_mix(spark, str(tmp_path)).toPandas()
    sampled = mix[mix.target < mix.source_size / 2]
    rates = (sampled.taken > 0).groupby(sampled["size"]).mean()
    # 0.375 of the source's words are taken, and 50 words in two texts share odds of 1 to 2.
    assert abs(rates[10] - 0.208) < 0.04 and abs(rates[40] - 0.417) < 0.04


def test_certain_documents_are_taken_and_the_rest_share_what_is_left(spark):
    rng = random.Random(6)
    likings = [rng.choice([1.0, 2.0, 40.0]) for _ in range(9000)]
    rows = [(i, "w " * 10 + str(i), "ab"[i % 2], liking) for i, liking in enumerate(likings)]
    mix = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string, wish double"), weights=(3, 1), preference="wish", keep=["wish"]).toPandas()
    sampled = mix[mix.source == "b"]
    rates = (sampled.taken > 0).groupby(sampled.wish).mean()
    # Half of the source is wanted: the favourites, then one sixth of all words from the other two at odds of 1 to 2.
    n = sampled.groupby("wish").size()
    share = (len(sampled) / 2 - n[40.0]) / (n[1.0] + 2 * n[2.0])
    assert rates[40.0] == 1 and abs(rates[1.0] - share) < 0.04 and abs(rates[2.0] - 2 * share) < 0.04
    assert abs(sampled.taken.sum() - sampled.target.iloc[0]) <= 1


def test_changed_numbers_and_names_are_still_found(spark):
    item = "Every morning Tom buys 5 apples and gives 3 apples to Anna before they walk home for dinner."
    copy = "Intro. Every morning Max buys 8 apples and gives 2 apples to Lisa before they walk home for dinner. End"
    docs = spark.createDataFrame([(1, item), (2, copy), (3, "Nothing of the kind stands in this text at all, not even once."), (4, None)], "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.verbatim) for r in found} == {(1, True), (2, False)}


def test_short_items_bare_numbers_and_long_excerpts_are_found(spark):
    long_item = _words(random.Random(8), 1000)
    items = [(1, "What is the capital of France?"), (2, "12 7 9 31 5 88 2 64 17 3"), (3, long_item), (4, "Tom 5")]
    texts = [
        "As a warm-up What is the capital of France? Answer in one word please",
        "the list 12 7 9 31 5 88 2 64 17 3 was sorted by hand",
        "intro " + " ".join(long_item.split()[300:550]) + " outro",
        "the list 13 7 8 31 6 88 1 64 18 3 was sorted by hand; Tim 5 and Tom 6",
    ]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found) == [(1, 1, True), (2, 2, True), (3, 3, True)]


def test_a_changed_copy_is_found_beside_other_versions(spark):
    item = "Every morning Tom buys 5 apples at the market and then Tom gives 5 apples to Anna before they walk home for dinner."
    first = "Every morning Max buys 8 apples at the market and then Max gives 7 apples to Lisa before they walk home for dinner."
    copy = first.replace("7", "8").replace("Max", "Ben").replace("8", "9")
    texts = [f"{first} {copy}", first, f"buys 5 apples at the market and then Tom gives it back. {copy}"]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.share > 0.9) for r in found) == [(1, True), (3, True)]


def test_items_that_say_little_match_nothing_and_unspaced_scripts_match(spark):
    question = "地球上最高的山峰是哪一座？它位于哪两个国家之间？"
    items = [(1, "Yes"), (2, "I do not"), (3, question), (4, "四面八方")]
    texts = ["He said yes, and I do not mind", f"今天的练习题如下。{question}请在纸上写出答案", "今天的练习题如下。请在纸上写出答案，四面八方"]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.verbatim) for r in found] == [(2, 3, True)]


def test_overlapping_spans_are_replaced_as_one(spark):
    rng = random.Random(1)
    rows = []
    for i in range(60):
        text = "".join(rng.choice("abé𝄞 ") for _ in range(rng.randint(0, 60)))
        starts = sorted(rng.randrange(len(text)) for _ in range(rng.randint(0, 9))) if text else []
        rows.append((i, text, [(a, min(len(text), a + rng.randint(1, 9))) for a in starts]))
    df = spark.createDataFrame(rows, "id long, text string, spans array<struct<start:int,end:int>>")
    got = dict(map(tuple, df.select("id", secret_ledger.redact(F.col("text"), F.col("spans"), "*")).collect()))
    for i, text, spans in rows:
        at, want = 0, ""
        for start, end in spans:
            want += text[at:start] + "*" if start >= at else ""
            at = max(at, end)
        assert got[i] == want + text[at:]


def test_very_many_secrets_in_one_text(spark):
    # Made-up credential.
    line, n = "é some text token=abc123xyz and more\n", 30_000
    docs = spark.createDataFrame([(1, line * n)], "doc_id long, text string")
    found, _ = secret_ledger.find_secrets(docs)
    spans = found.first().spans
    start, end = line.index("token"), line.index(" and")
    assert [(s.start, s.end) for s in spans] == [(i * len(line) + start, i * len(line) + end) for i in range(n)]
    clean = docs.join(found, "doc_id").select(secret_ledger.redact(F.col("text"), F.col("spans")).alias("t")).first().t
    assert clean == "é some text [secret] and more\n" * n


def test_ledger_is_kept_between_runs(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    # Made-up credentials.
    old, new = (1, "token=abc123xyz"), (2, "secret=abcdef99")
    spans = lambda rows: {
        r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
        for r in secret_ledger.find_new_secrets(spark.createDataFrame(rows, "doc_id long, text string"), ledger).collect()
    }
    scanned = lambda: spark.read.parquet(ledger).count()
    assert spans([old]) == {1: [("assign", 0, 15)]} and scanned() == 1
    assert spans([old, new]) == {1: [("assign", 0, 15)], 2: [("assign", 0, 15)]} and scanned() == 2
    assert spans([old, new]) == {1: [("assign", 0, 15)], 2: [("assign", 0, 15)]} and scanned() == 2
    # Runs that overlap can write an entry twice.
    secret_ledger.find_secrets(spark.createDataFrame([new], "doc_id long, text string"))[1].write.mode("append").parquet(ledger)
    assert spans([new]) == {2: [("assign", 0, 15)]} and scanned() == 3


def test_secret_scan_reads_each_blob_once(spark):
    rows = [(1, "é token=abc123xyz"), (2, "é token=abc123xyz"), (3, "secret=token: abcdefgh"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found, ledger = secret_ledger.find_secrets(docs)
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()} == {1: [("assign", 2, 17)], 2: [("assign", 2, 17)], 3: [], 4: []}
    again, new = secret_ledger.find_secrets(docs, ledger)
    assert new.count() == 0 and sorted(map(str, again.collect())) == sorted(map(str, found.collect()))
    clean = docs.join(found, "doc_id").select("doc_id", secret_ledger.redact(F.col("text"), F.col("spans")).alias("t"))
    assert dict(map(tuple, clean.collect()))[1] == "é [secret]"


def test_private_keys_are_replaced_whole(spark):
    # Made-up key text.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    line = "MIIEabcd+/12" * 5 + "wxyz"
    body = "\n".join([line] * 20 + ["Ab3/x=="])
    locked = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{body}"
    keys = [f"{begin}\n{body}\n{end}", f"{begin}\n{locked}\n{end}", f"{begin}\n{body}", f"{begin}\n{locked}", f"{begin}\n{body}\n{end}".replace("\n", "\\n"), begin]
    texts = [f"before {key}\nand after it" for key in keys] + [f"{begin}\n" + f"{line}\n" * 50_000 + end]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found, _ = secret_ledger.find_secrets(docs)
    clean = docs.join(found, "doc_id").select("doc_id", secret_ledger.redact(F.col("text"), F.col("spans")).alias("t"))
    assert dict(map(tuple, clean.collect())) == {i: "before [secret]\nand after it" for i in range(len(keys))} | {len(keys): "[secret]"}


def test_personal_data_is_confirmed_by_checksums():
    text = "mail a.b@c.org card 4111 1111 1111 1111 not 4111 1111 1111 1112 call +49 30 1234567 iban GB82 WEST 1234 5698 7654 32"
    assert [s.kind for s in personal_data.find_spans(text)] == ["email", "card", "phone", "iban"]
    assert personal_data.find_spans(None) == []


def test_nearby_words_change_the_score():
    score = lambda text: [s.score for s in personal_data.find_spans(text)]
    assert score("server 10.1.2.3") > score("it was 10.1.2.3") > score("firmware 10.1.2.3")
    assert score("his 123-45-6789") == [] and score("ssn 123-45-6789") == [0.65] and score("sample ssn 123-45-6789") == []


@pytest.mark.parametrize(
    "number", ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES9121000418450200051332", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
)
def test_account_numbers_end_where_their_country_says(number):
    text = f"account REF 2024 {number} BIC then {number} 2500 EUR, {number} {number}"
    assert [text[s.start : s.end] for s in personal_data.find_spans(text) if s.kind == "iban"] == [number] * 4


def test_form_measures_match_plain_counting(documents, texts):
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents).collect()}
    for i, text, *_ in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_symbols, got[i].n_dup_lines)
        assert counts == (len(words), sum(map(len, words)), len(covered), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))


def test_cutoffs_follow_the_group(spark):
    rng = random.Random(8)

    def text(longest):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(4, longest))) for _ in range(40))

    rows = [(i, text(5), "en", "even", "") for i in range(200)] + [(1000 + i, text(5 + i % 12), "en", "mixed", "") for i in range(200)]
    odd_one = text(14)
    rows += [(5000, odd_one, "en", "even", ""), (5001, odd_one, "en", "mixed", "")]
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept[5000] and kept[5001]
    assert sum(kept.values()) == len(rows) - 1


def test_labels_of_unknown_documents_cost_no_training_rows(spark):
    # Labels of a crawl of which only a few texts are at hand.
    labels = spark.range(50_000).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS toxic")
    documents = spark.createDataFrame([(i, f"text {i}" * (1 + 9 * (i == 7))) for i in range(40)], "doc_id long, text string")
    texts = training_rows.labelled_texts(documents, labels, "toxic", F.lit(True))
    assert sorted(texts.collect()) == [(i, f"text {i}" * (1 + 9 * (i == 7)), i % 2) for i in range(40)]


def test_every_labelled_text_takes_part_in_training(spark):
    # More texts of each label than one task takes; words that occur once, and one text of 30,000 characters.
    rows = [(i, f"w{i} same", i % 2) for i in range(12_000)] + [(12_000, "long " * 6_000 + "last", 1)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, label int")
    assert training_rows.label_totals(texts).tolist() == [6000, 6001]
    network = toxicity.new_network()
    counts = training_rows.count_tokens(texts, toxicity.token_ids, len(network.weights["embedding"]))
    words = toxicity.token_ids(pa.array(["same", "last"]))
    assert counts[:, words[0][0, 0]].tolist()[0] >= 6000 and counts[1, words[1][0, 0]] >= 1
    before = network.weights["embedding"].copy()
    training_rows.fit_network(network, texts, training_rows.label_totals(texts), toxicity.token_ids)
    # The words of every text have moved: those of the whole-word slot are each hit by their text's gradient.
    moved = (network.weights["embedding"] != before).any(axis=1)
    used = np.unique(np.concatenate([ids[:1, 0] for ids in toxicity.token_ids(pa.array([text for _, text, _ in rows[:-1]]))]))
    assert moved[used].mean() > 0.9


def test_training_moves_little_beside_the_texts(spark, monkeypatch):
    sent, add_up = [], training_rows._add_up

    def measured(vectors, *args):
        sent.append(vectors.agg(F.sum(F.length("data"))).first()[0])
        return add_up(vectors, *args)

    monkeypatch.setattr(training_rows, "_add_up", measured)
    texts = spark.createDataFrame([(i, f"text {i}", i % 2) for i in range(200)], "doc_id long, text string, label int")
    network = quality_network.new_network()
    training_rows.fit_network(network, texts, training_rows.label_totals(texts), quality_network.token_ids)
    assert sent == [4 * (sum(w.size for w in network.weights.values()) + 1)]


def test_texts_meet_their_labels_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(training_rows, "store_stage", lambda rows, name: rows)
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    texts = spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string")
    plan = training_rows.labelled_texts(texts, labels, "toxic", F.lit(True))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeated_passages_match_byte_by_byte_search(documents, texts):
    seen, want = set(), {}
    for i, text, *_ in sorted(texts, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = (len(data), sum(gone), hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest())
    got = repeated_passages.remove_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in got} == want


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    stems = {"en": ["the", "thing", "with", "over"], "de": ["der", "schön", "zwei", "über"]}
    rows = [(i, " ".join(rng.choices(stems[lang], k=20)), lang) for i, lang in enumerate(["en", "de"] * 30)] + [(99, None, "en"), (98, "12 !?", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_profiles.identify_languages(docs, F.col("doc_id") < 30).collect()}
    assert got == {i: lang for i, _, lang in rows} | {99: "und", 98: "und"}


@pytest.mark.parametrize("learn", [toxicity.score_toxicity, quality_network.score_quality])
def test_classifiers_learn_from_labelled_rows_only(spark, learn):
    rng = random.Random(6)
    marked = lambda i: " ".join([_words(rng, 15), "zzyx" if i % 2 else "", _words(rng, 15)])
    docs = spark.createDataFrame([(i, marked(i)) for i in range(160)] + [(998, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(160)], "doc_id long, toxic int, quality int")
    got = {r.doc_id: r for r in learn(docs, labels, F.col("doc_id") < 120).collect()}
    assert len(got) == 162 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].predicted == i % 2 for i in range(120, 160)) >= 36


def test_empty_tables_give_no_rows(empty, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [
        near_duplicates.near_duplicate_groups(empty),
        mixing.plan_mix(empty),
        decontamination.find_benchmark_items(empty, spark.createDataFrame([], "item_id long, text string")),
        secret_ledger.find_secrets(empty)[0],
        toxicity.score_toxicity(empty, labels, F.lit(True)),
        language_profiles.identify_languages(empty, F.lit(True)),
        personal_data.find_personal_data(empty),
        quality_rules.apply_quality_rules(empty),
        repeated_passages.remove_repeated_passages(empty),
        quality_network.score_quality(empty, labels, F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
