"""Token codes, packing, pseudonyms, secrets, common lines, near-copies and toxicity on small texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from requeue.llm import common_lines, near_copies, packing, pseudonyms, secret_spread, tables, toxicity, word_codes

ODD_TEXTS = [
    None, "", " \n ", "Don't stop, we'RE here!", "a<|endoftext|>b", "ΑΣ ΟΔΟΣ", "é Å", "x\x1cy z\x85w",
    "12345 ½", "日本語 🙂🙂", "a" * 3000, "the then than " * 50, "\x00 tab\tend",
]


def test_ids_match_the_tokenizer_library(spark, documents):
    path = word_codes.default_vocabulary()
    docs = documents(*((i, text, "s") for i, text in enumerate(ODD_TEXTS)))
    files = word_codes.send_vocabulary(spark, path, ["the", "then", "than", "end", "stop,"])
    rows = docs.select("doc_id", word_codes.encode("text", files).alias("ids")).select("*", word_codes.decode("ids", files).alias("text"))
    library = Tokenizer.from_file(path)
    for row in rows.collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.text == library.decode(ids, skip_special_tokens=False)
    hashed = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in docs.select("doc_id", word_codes.digests(F.col("text"), files).alias("d")).select("doc_id", "d.*").collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row[1:] == (len(ids), hashed(" ".join(map(str, ids))), hashed(decoded))


def test_forgotten_words_get_the_same_ids_again(monkeypatch):
    monkeypatch.setattr(word_codes, "REMEMBERED_WORDS", 5)
    monkeypatch.setattr(word_codes, "LOOKUP_CHARACTERS", 60)
    path = word_codes.default_vocabulary()
    encoder = word_codes.Encoder(word_codes.Vocabulary(path), word_codes.Transducer.compile({}))
    texts = [f"Often often word{i % 7} own{i}, Mixed{chr(97 + i % 5)}&&" for i in range(60)]
    found = [row for coded in encoder.encode(pa.array(texts)) for row in coded.to_pylist()]
    library = Tokenizer.from_file(path)
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(encoder.known) < 20


def test_ids_of_many_texts_are_handed_over_in_small_parts():
    path = word_codes.default_vocabulary()
    encoder = word_codes.Encoder(word_codes.Vocabulary(path), word_codes.Transducer.compile({}))
    text, long = "the end of a line " * 100, "the end " * 150_000
    texts = [*[text, None] * 1_000, long, "", text]
    parts = list(encoder.encode(pa.array(texts)))
    one, longest = ([*encoder.encode(pa.array([t]))][0].to_pylist()[0] for t in (text, long))
    assert [row for part in parts for row in part.to_pylist()] == [*[one, []] * 1_000, longest, [], one]
    # Only a text that is longer by itself makes a larger part.
    sizes = sorted(len(part.values) for part in parts)
    assert len(sizes) > 2 and sizes[-2] <= 150_000


def test_frequent_words_do_not_depend_on_the_split(documents):
    texts = documents(*((i, f"often own{i}" + " twice" * (i < 2), "s") for i in range(8))).select("text")
    for parts in (1, 8):
        assert word_codes.frequent_words(texts.repartition(parts), 3) == ["often", "twice", "own0"]


def test_transducer_finds_exactly_its_words():
    words = {w.encode(): [i, i + 1] for i, w in enumerate(["tap", "taps", "top", "tops", "stop", "ä"])}
    lexicon = word_codes.Transducer(word_codes.Transducer.compile(words))
    places = lexicon.find([*words, b"", b"ta", b"tapss", b"x"])
    codes = lexicon.codes(places[: len(words)])
    assert [np.frombuffer(code, np.int32).tolist() for code in codes] == list(words.values())
    assert (places[len(words) :] == -1).all()
    assert len(lexicon.final) < sum(map(len, words))  # prefixes and suffixes are shared


def test_packing_covers_every_token_once(spark, documents):
    files = word_codes.send_vocabulary(spark, word_codes.default_vocabulary())
    docs = documents(*((i, text, "s") for i, text in enumerate(ODD_TEXTS)), (None, "a b", None), (3, "again", "s"))
    rows = packing.pack(docs, files, 2, longest=64).collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert all(row.length & (row.length - 1) == 0 and len(row.tokens) == 4 * row.length <= 256 for row in rows)
    library = Tokenizer.from_file(word_codes.default_vocabulary())
    for doc_id, text in enumerate(ODD_TEXTS):
        if doc_id == 3:  # stands twice
            continue
        own = sorted((row for row in rows if row.doc_id == doc_id), key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.tokens for row in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [row.start for row in own] == [sum(row.length for row in own[:i]) for i in range(len(own))]
        assert all(row.doc_tokens == len(ids) for row in own)
    assert packing.pack(docs.limit(0), files, 2).count() == 0


def test_buckets_hold_sequences_of_one_length(spark, documents, tmp_path):
    files = word_codes.send_vocabulary(spark, word_codes.default_vocabulary())
    packed = packing.pack(documents(*((i, text, "s") for i, text in enumerate(ODD_TEXTS))), files, 2, longest=64)
    packing.write_buckets(packed, f"{tmp_path}/packed")
    for length in (1, 64):
        rows = spark.read.parquet(f"{tmp_path}/packed/length={length}").collect()
        assert rows and all(len(row.tokens) == 4 * length for row in rows)


def test_pseudonyms_keep_format_and_links():
    key = b"made up for the test"
    # Made-up personal data in valid and invalid forms.
    text = "Mail jo.81@mail.example.com, card 4111 1111 1111 1111, not 4111 1111 1111 1112, ip 10.0.0.1, on 2024-02-29."
    fresh, kinds = pseudonyms.pseudonymised(text, key)
    assert kinds == ["email", "card", "ip", "date"] and "4111 1111 1111 1112" in fresh
    assert not any(part in fresh for part in ("jo.81@", "4111 1111 1111 1111,", "10.0.0.1,", "2024-02-29"))
    digits = re.sub(r"\D", "", re.search(r"card ([\d ]+)", fresh)[1])
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
    assert pseudonyms.pseudonymised("x " + text, key)[0] == "x " + fresh
    assert pseudonyms.pseudonymised("Nothing here.", key) == ("Nothing here.", [])


# Made-up personal data beside other digits: text, kinds found, what stays and what goes.
@pytest.mark.parametrize("text, kinds, stays, goes", [
    ("4111 1111 1111 1111 12/27", ["card"], " 12/27", "4111 1111 1111 1111"),
    ("4111 1111 1111 1111 123", ["card"], " 123", "4111 1111 1111 1111"),
    ("3782 822463 10005 1234", ["card"], " 1234", "3782 822463 10005"),
    ("no 12 4111-1111-1111-1111", ["card"], "no 12 ", "4111-1111-1111-1111"),
    ("4111 1111 1111 1112 030 1234567", ["phone"], "4111 1111 1111 1112 ", "030 1234567"),
    ("0049 30 12345678", ["phone"], "", "0049 30 12345678"),
    ("0049 30 12345678 1234", ["phone"], " 1234", "0049 30 12345678"),
    ("+1 (555) 555-4081 190.137.223.204", ["phone", "ip"], "+1 (", "190.137.223.204"),
    ("030 1234567 2024-01-15", ["phone", "date"], " ", "2024-01-15"),
    ("BE68 5390 0754 7034 EUR", ["iban"], " EUR", "5390 0754 7034"),
    ("at 2024-01-15T10:30", ["date"], "T10:30", "2024-01-15"),
    ("2024-01-15Tee", [], "2024-01-15Tee", "none"),
    ("population 12 345 678 in 1990 1991 1992", [], "population 12 345 678 in 1990 1991 1992", "none"),
    ("on 31.02.2024", [], "on 31.02.2024", "none"),
    ("555-255-4081", ["phone"], "-", "555-255-4081"),
    ("+999 12", [], "+999 12", "none"),
    ("4111 1111 1111 1112 12/27", [], "4111 1111 1111 1112 12/27", "none"),
])
def test_values_beside_other_digits_get_pseudonyms(text, kinds, stays, goes):
    fresh, found = pseudonyms.pseudonymised(text, b"made up for the test")
    assert found == kinds and stays in fresh and goes not in fresh


def test_a_phone_number_keeps_its_link_in_every_spelling():
    # Made-up phone numbers.
    for spellings in (["+49 30 12345678", "+493012345678", "0049 (30) 123-45678"], ["+1 (555) 555-4081", "(555) 555-4081", "+15555554081"]):
        fresh = {re.sub(r"\D", "", pseudonyms.pseudonymised(text, b"made up for the test")[0])[-10:] for text in spellings}
        assert len(fresh) == 1 and not fresh & {"3012345678", "5555554081"}


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(pseudonyms.permuted(i, size, b"k", "test") for i in range(size)) == list(range(size))


def test_secret_spans_and_spread(documents):
    # Made-up credentials.
    live, example = "a1B2c3D4e5F6g7H8i9J0k1L2m3", "Z9y8X7w6V5u4T3s2R1q0P9o8N7"
    docs = documents((1, f'🙂 token = "abcdef1" {live}', "s1"), (2, None, None), (3, "password=ab secret: toolong", "s2"),
                     *((10 + i, f"see {example}", f"s{i}") for i in range(6)), (1, f'🙂 token = "abcdef1" {live}', "s1"))
    rows = {row.doc_id: row.spans for row in secret_spread.secret_spans(docs).collect()}
    assert [(s.kind, s.start, s.end, s.live) for s in rows[1]] == [("assign", 2, 18, True), ("candidate", 20, 46, True)]
    assert [(s.kind, s.start) for s in rows[3]] == [("assign", 12)] and not rows[2] and not rows[10]
    clean = secret_spread.without_live_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    texts = {row.doc_id: row.text for row in clean.collect()}
    assert live not in texts[1] and texts[2] is None and example in texts[10]


def test_only_the_secret_itself_is_masked(documents):
    # Made-up credentials; the second value is also an ordinary word, and a hex value lies within a token.
    text = "🙂 token=abcdefgh secret=secret x abcdefgh\ntoken: " + "0f" * 14 + "zz secret"
    (row,) = secret_spread.without_live_secrets(documents((1, text, "s1"))).collect()
    assert row.text == "🙂 token=[secret] secret=[secret] x abcdefgh\ntoken: [secret] secret"


def plain_spans(text):
    """Known forms by Python's own search."""
    found = []
    for form, (kind, pattern, group, least) in enumerate(secret_spread.KNOWN_FORMS):
        found += [(m.start(), form, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [span for _, _, span in sorted(found)]


def test_texts_with_many_secrets_match_a_plain_search(documents):
    # Made-up credentials, thousands in one text.
    forms = ["token={:08x}", "AKIA{:020d}", "{:030x}", "password: {:x}", "API_KEY = '{:07d}'", "x{:x}", "é{:024x}", "secret=AKIA{:020X}"]
    texts = [" ".join(forms[i % k].format(i * 7919) for i in range(n)) for k, n in ((8, 9000), (5, 40), (3, 7))]
    rows = secret_spread.secret_spans(documents(*((i, t, "s") for i, t in enumerate(texts)))).collect()
    for row in rows:
        known = [f"{s.kind}:{s.start}:{s.end}" for s in row.spans if s.kind != "candidate"]
        assert known == plain_spans(texts[row.doc_id])
    assert len(rows) == 3 and secret_spread.secret_spans(documents((1, "a", "s")).limit(0)).count() == 0


def test_common_lines_go_and_copies_stay(documents):
    own = "a line of its own that is longer than the shared one, number "
    docs = documents(*((i, f"{own}{i}\n shared footer", f"s{i}") for i in range(9)), (20, "shared footer", "s1"), (21, None, "s2"), (22, "", None))
    texts = {row.doc_id: row.text for row in common_lines.without_common_lines(docs).collect()}
    assert texts[3] == f"{own}3" and texts[20] == "shared footer" and texts[21] is None and texts[22] == ""
    fewer = common_lines.without_common_lines(docs.where("doc_id < 7"))
    assert all(row.text.endswith("shared footer") for row in fewer.collect())
    assert common_lines.without_common_lines(docs.limit(0)).count() == 0


def test_short_texts_lose_long_common_lines(documents):
    licence = "\n".join(f"line {i} of a licence that every site repeats" for i in range(5))
    docs = documents(*((i, f"own {i}\n\n{licence}", f"s{i}") for i in range(9)), (20, f" \n{licence}\n", "s1"))
    rows = {row.row.doc_id: row for row in common_lines.without_boilerplate(docs).collect()}
    assert all((rows[i].text, rows[i].removed) == (f"own {i}\n", 5) for i in range(9))
    assert (rows[20].text, rows[20].removed) == (f" \n{licence}\n", 0)


def test_common_lines_match_exact_counts(documents):
    random = np.random.default_rng(5)
    pool = [f"shared line {i}" for i in range(40)]
    picked = lambda: [pool[i] for i in np.minimum(random.geometric(0.08, 5) - 1, 39)]
    texts = [(i, "\n".join([f"own {i}", *picked(), "", *([" own too "] * (i % 2))]), f"s{random.integers(25)}") for i in range(150)]
    sites: dict[str, set] = {}
    for _, text, site in texts:
        for line in text.split("\n"):
            sites.setdefault(line.strip(), set()).add(site)
    common = {line for line, found in sites.items() if line and len(found) >= common_lines.LEAST_SITES}
    assert 5 < len(common) < 40
    found = {row.doc_id: row.text for row in common_lines.without_common_lines(documents(*texts)).collect()}
    assert found == {i: "\n".join(x for x in text.split("\n") if x.strip() not in common) for i, text, _ in texts}


def test_near_copies_match_brute_force(documents):
    words = [f"w{i}" for i in range(60)]
    edited = [" ".join(words[:i] + ["new"] + words[i + 1 :]) for i in (0, 59, 30)]
    texts = [" ".join(words), *edited, " ".join(words).upper(), None, "", "two words", "Two  words", " ".join(reversed(words))]
    docs = documents(*((i, text, "s") for i, text in enumerate(texts)), (None, "two words", "s"))
    sets = [set(near_copies.shingles(text).tolist()) for text in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    rows = near_copies.near_copies(docs).where("doc_id is not null").collect()
    assert {row.doc_id: row.component_id for row in rows} == dict(enumerate(parent))
    assert near_copies.one_of_each(docs).columns == docs.columns


def test_texts_without_copies_stay_where_they_are(spark):
    words = [" ".join(f"w{i * 50 + k}" for k in range(40)) for i in range(300)]
    rows = [(i, words[i % 270]) for i in range(300)] + [(None, words[0]), (None, None), (5, words[3])]
    docs = tables.keep(spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("place", F.spark_partition_id()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = near_copies.one_of_each(docs).withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert Counter((r.doc_id, r.text) for r in left) == Counter(r for r in rows if r[0] is None or r[0] < 270)
    assert sum(r.place == r.now for r in left) >= 270


def test_joins_with_few_keys_are_exact_when_every_bit_is_set(spark, monkeypatch):
    monkeypatch.setattr(tables, "KEY_BITS", 64)
    rows = spark.createDataFrame([(i % 500 or None, i) for i in range(1000)], "id long, n long")
    few = spark.range(100, 400)
    for found, how in ((tables.joined_with_few(rows, few, "id"), "inner"), (tables.without_few(rows, few, "id"), "left_anti")):
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, rows.join(few, "id", how).collect()))


def test_large_groups_are_joined_across_blocks(documents):
    # Two families that share a long passage, each much larger than a block, and one text between them.
    words = [f"w{i}" for i in range(300)]
    family = lambda own, i: " ".join([*words[:200], *(f"{own}{k}" for k in range(60)), f"n{i}"])
    texts = [family("ab"[i % 2], i) for i in range(60)] + [" ".join(words[:200])]
    docs = documents(*((i, text, "s") for i, text in enumerate(texts)))
    rows = near_copies.near_copies(docs, tile_characters=6000).collect()
    assert {row.doc_id: row.component_id for row in rows} == {i: i % 2 for i in range(60)} | {60: 60}


def test_signatures_estimate_similarity():
    a, b = np.arange(400, dtype=np.uint64), np.arange(100, 500, dtype=np.uint64)
    same = np.mean(near_copies.signature(near_copies._mixed(a), 512) == near_copies.signature(near_copies._mixed(b), 512))
    assert abs(same - 0.6) < 0.08


def test_toxicity_separates_held_out_texts(spark, documents):
    calm = "the weather is fine and the train leaves at noon number {}"
    rude = "you are an idiot and a loser says number {}"
    texts = documents(*((i, (rude if i % 3 == 0 else calm).format(i), "s") for i in range(300)), (900, None, "s"), (901, "", "s"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 300, 2)], "doc_id long, toxic int")
    scored = toxicity.score(texts, toxicity.fit(texts, labels)).select("row.doc_id", "score").collect()
    scores = {row.doc_id: row.score for row in scored}
    assert min(scores[i] for i in range(3, 300, 6)) > 0.5 > max(scores[i] for i in range(1, 300, 6))
    assert 0 <= scores[900] <= 1 and scores[900] == scores[901]
    assert toxicity.score(texts, toxicity.fit(texts, labels.limit(0))).where(F.col("score") != 0).count() == 0


def test_disguised_insults_are_seen():
    kinds = toxicity.WordKinds(["idiot"])
    assert [kinds[w] for w in ("Idiot!", "1d10t", "i.d.i.o.t", "you", "fine")] == [1, 2, 2, 3, 0]


def test_word_lists_ignore_separator_signs():
    assert word_codes.word_lists(pa.array(["a\x1cb c"])).to_pylist() == [["a\x1cb", "c"]]
