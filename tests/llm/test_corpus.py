"""Corpus operators against brute force on small rows, odd ones among them."""

from __future__ import annotations

import random
import re
import uuid
from itertools import combinations

import numpy as np
import pytest

from ledgerlens.llm.byte_classifier import score_quality, train_network
from ledgerlens.llm.mixing import mix, write_order
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.near_vectors import near_vectors, shards_of
from ledgerlens.llm.repeated_passages import repeated_passages
from ledgerlens.llm.rules import apply_quality_rules, chance_of_at_most, count_text
from ledgerlens.llm.secret_scan import scan_secrets
from ledgerlens.llm.surrogates import replace_personal_data

DOCS = "doc_id long, text string, lang string, source string, id string, key string, block long"
RNG = random.Random(3)


def prose(n: int) -> str:
    return " ".join("".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(n))


def frame(spark, texts, source=lambda i: f"s{i % 4}"):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", source(i), "x", None, 7) for i, t in texts], DOCS).repartition(3)


def components(nodes, links):
    root = {n: n for n in nodes}
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: near copies of several lengths, exact ones, short, empty and null ones."""
    texts = [prose(120) for _ in range(12)]
    for t in texts[:6]:
        words = t.split()
        for k in (1, 2, 3, 5):
            other = list(words)
            for at in RNG.sample(range(len(other)), k):
                other[at] = "zzz"
            texts.append(" ".join(other))
    texts += [texts[0], texts[0].upper(), "one two", "ONE  two", "one two three", "", None, "  \n ", "  x", prose(9000)]
    return list(enumerate(texts))


def test_near_duplicates_match_all_pairs(spark, copies):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in copies}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = components(sets, links)
    got = {r.doc_id: r for r in near_duplicates(frame(spark, copies), block_docs=5).collect()}
    assert {i: (len(sets[i]), root[i], root[i] == i) for i in sets} == {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()}
    assert near_duplicates(frame(spark, copies).limit(0)).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(8, 16))
    rows = [(i, (base[i % 8] + rng.normal(size=16) * 0.05).tolist(), i % 2, "x") for i in range(120)]
    rows += [(200, rows[0][1], 0, "x"), (201, rows[0][1], None, "x"), (202, None, 1, "x"), (203, [0.0] * 16, 1, "x"), (204, [float("nan")] * 16, 1, "x"), (205, [None] * 16, 1, "x")]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label, _ in rows if i < 201}
    label = {r[0]: r[2] for r in rows}
    links = [(a, b) for a, b in combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    root = components(label, links)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(vectors, limit=20, fan=4).collect()}
    assert got == {i: (sum(i in p for p in links), root[i], root[i] == i) for i in label}
    assert near_vectors(vectors.limit(0)).count() == 0


def test_passages_of_many_words_are_found_whatever_surrounds_them(spark):
    passage, short = prose(51), prose(40)
    texts = [f"{prose(30 + 7 * i)} {passage} {prose(20)}" for i in range(4)] + [f"{prose(60)}\n{short} {prose(30)}" for _ in range(3)]
    texts += [prose(200), passage.replace(" ", "\n"), "", None, prose(10)]
    texts += [texts[7]]
    got = repeated_passages(frame(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id for r in got} == {0, 1, 2, 3, 8, 7, 12}
    for r in got:
        found = texts[r.doc_id].split()[r.start_word : r.start_word + r.n_words]
        assert " ".join(found) in " ".join(texts[r.first_doc_id].split())
        assert len(found) >= 45 and r.removable == (r.doc_id != r.first_doc_id)


def test_secrets_by_kind_and_place(spark):
    texts = {  # all credentials are made up
        0: 'é API-key x api_key = "abcdefgh12" AKIAABCDEFGHIJKL01 ' + "0123456789abcdef" * 2,
        1: "token=short password: longer.one", 2: None, 3: "", 4: "bearer Zk93jd8Xq0LmPz7Rt2VwYb5N done", 5: "the house Zk93jd8Xq0LmPz7Rt2VwYb5N",
    }
    got = {r.doc_id: r for r in scan_secrets(frame(spark, texts.items())).collect()}
    assert got[0].spans == "assign:12:33,access:35:53,hex:54:86"
    assert got[1].spans == "assign:12:32"
    assert [got[4].spans, got[4].n_novel] == ["novel:7:31", 1]
    assert got[2].spans == got[3].spans == got[5].spans == ""


def test_chance_strings_of_any_form_are_found(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"  # the strings below are made up
    forms = {"mixed": (letters + letters.upper() + "0123456789", 10), "letters": (letters + letters.upper(), 24), "long": (letters.upper() + "0123456789", 200), "hex": ("0123456789abcdef", 31)}
    texts = [" ".join(["the credential", "".join(RNG.choices(a, k=n)), "was used"]) for a, n in forms.values() for _ in range(40)]
    texts += [t.replace("credential", "string").replace("used", "a credential") for t in texts]
    found = [r.n_novel for r in scan_secrets(frame(spark, list(enumerate(texts)))).collect()]
    assert sum(n == 1 for n in found) >= 0.95 * len(texts)
    dull = ["the primary key " + str(uuid.UUID(int=RNG.getrandbits(128))) for _ in range(40)]
    dull += ["the secret organisation of well-known private individuals", "token 2024-01-02 12345678", "auth " + "-" * 19, "password_reset_token getPrivateKeyFromConfig"]
    assert not any(r.n_novel for r in scan_secrets(frame(spark, list(enumerate(dull)))).collect())


def test_surrogates_are_consistent_and_distinct(spark):
    texts = {i: f"Mr. John Smith{chr(97 + i % 26)} at +1 (988) 555-{1000 + i} or user{i}@mail.example.com" for i in range(60)}  # made up
    texts |= {100: texts[0], 101: None, 102: "", 103: "nothing 5 here"}
    docs = frame(spark, texts.items())
    got = {r.doc_id: r for r in replace_personal_data(docs, "k").collect()}
    assert got[100].text == got[0].text and got[101].text is None and got[103].text == texts[103] and got[0].n_replaced == 3
    phones = [re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[i].text)[0] for i in range(60)]
    assert len(set(phones)) == 60 and not {t for t in phones if any(t in (x or "") for x in texts.values())}
    assert all("@" in got[i].text and "user" + str(i) + "@" not in got[i].text for i in range(60))


def test_surrogates_suffice_for_many_short_values(spark):
    texts = {i: f"write to j@host{i}.example.org now" for i in range(600)}  # made up; one letter and ten hosts make 260
    texts |= {1000 + i: f"{i:010b}"[:3] + "-" + f"{i:010b}"[3:5] + "-" + f"{i:010b}"[5:9] for i in range(0, 1024, 2)}  # all numbers of zeros and ones
    got = {r.doc_id: r.text for r in replace_personal_data(frame(spark, texts.items()), "k").collect()}
    assert len(set(got.values())) == len(texts) and not set(got.values()) & set(texts.values())


def test_mentions_of_a_person_agree_and_phones_of_many_forms_are_found(spark):
    phones = ["5551234567", "+49 30 12345678", "01 23 45 67 89", "030/1234567", "+33123456789", "612 34 56 78"]  # made up, as are the names
    texts = {0: "Mr. John Smith came. Then Mr Smith left, and Smith's dog. John Smith waved. Herr Dr. Weber, too", 1: "Smith is a trade", 2: "Mr James Smith"}
    texts |= {10 + i: f"call {p}, please" for i, p in enumerate(phones)} | {30: "on 01.02.2020 or 2020-01-02, 1700000000 of 12 345"}
    got = {r.doc_id: r for r in replace_personal_data(frame(spark, texts.items()), "k").collect()}
    given, family = re.match(r"Mr\. (\S+) (\w+) came", got[0].text).groups()
    assert got[0].text.startswith(f"Mr. {given} {family} came. Then Mr {family} left, and {family}'s dog. {given} {family} waved. Herr Dr. ")
    assert not re.search("John|Smith|Weber", got[0].text) and got[0].n_replaced == 5
    assert got[1].text == texts[1] and got[2].text.endswith(f" {family}") and given != got[2].text.split()[1]
    assert all(p not in got[10 + i].text and got[10 + i].n_replaced == 1 for i, p in enumerate(phones))
    assert got[30].text == texts[30]


def test_mix_reaches_targets(spark):
    texts = [(i, prose(1 + i * 7 % 40)) for i in range(400)] + [(400, None), (401, ""), (402, prose(5))]
    docs = frame(spark, texts, lambda i: None if i > 398 else "abcd"[0 if i % 3 == 0 else i % 4])
    mixed = mix(docs, block_docs=8, shard_words=500)
    rows = mixed.select("doc_id", "source", "mix.*").collect()
    assert rows and len(rows) == len(texts)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        taken = sum(r.size * r.taken for r in own)
        assert own[0].target - 40 <= taken <= own[0].target + 1 and max(r.taken for r in own) <= 3
    assert all(len(r.shards) == r.taken for r in rows)
    assert sum(r.target for r in {r.source: r for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert write_order(mixed).count() == sum(r.taken for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mix(docs.repartition(5), block_docs=8, shard_words=500).select("doc_id", "source", "mix.*").collect()))


def test_rules_reject_junk_and_keep_good_texts(spark):
    good = [(i, prose(80)) for i in range(700)]
    junk = [(1000 + i, prose(80).replace(" ", "## ")) for i in range(60)] + [(2000, "a b c " * 40), (2001, None), (2002, "")]
    labels = spark.createDataFrame([(i, 1 if i < 1000 else 0, "x") for i, _ in good + junk] + [(None, 1, "x")], "doc_id long, quality int, text string")
    got = {r.doc_id: r.rules for r in apply_quality_rules(frame(spark, good + junk), labels, share=0.1).collect()}
    assert sum(not got[i].kept for i, _ in good) <= 70 and not any(got[i].kept for i, _ in junk)
    assert count_text("a b c a b c\n\nx\nx") == (8, 8, 0, 1, 6, 0, 0)
    assert chance_of_at_most(1, 10, 0.3) == pytest.approx(0.7**10 + 10 * 0.3 * 0.7**9)


def test_rules_reject_junk_of_small_strata(spark):
    sizes = {"en": (400, 20), "de": (300, 20), "fr": (150, 10), "es": (130, 10), None: (20, 5)}
    rows = [(lang, good, prose(80) if good else prose(80).replace(" ", "## ")) for lang, n in sizes.items() for good in (1, 0) for _ in range(n[1 - good])]
    rows += [("xx", None, rows[400][2])]
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, _, text) in enumerate(rows)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, good) for i, (_, good, _) in enumerate(rows)], "doc_id long, quality int")
    kept = {r.doc_id: r.rules.kept for r in apply_quality_rules(docs, labels).collect()}
    assert not any(kept[i] for i, (_, good, _) in enumerate(rows) if not good)
    assert sum(not kept[i] for i, (_, good, _) in enumerate(rows) if good) <= 20
    few = docs.filter("lang = 'es'")  # too few to prove anything
    assert all(r.rules.kept for r in apply_quality_rules(few, labels).collect())


def test_network_learns_on_held_out_texts(spark):
    good, bad = [(i, prose(90)) for i in range(200)], [(1000 + i, "!! ".join(prose(90).split())) for i in range(100)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad], "doc_id long, quality int")
    docs = frame(spark, good + bad + [(5000, None), (5001, "")])
    network = train_network(docs, labels.filter("doc_id % 3 <> 0"))
    got = {r.doc_id: r.score for r in score_quality(docs, network).collect()}
    held_out = [i for i in got if i % 3 == 0 and i < 5000]
    assert sum((got[i] >= 0.5) == (i < 1000) for i in held_out) > 0.95 * len(held_out)
    assert got[5000] == got[5001] and 0 <= got[5000] <= 1


def test_links_across_many_shards_are_counted_once(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(30, 8))
    units = base[np.arange(900) % 30] + rng.normal(size=(900, 8)) * 0.09
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.98
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(units)], "vec_id long, embedding array<double>, label int").repartition(3)
    got = {r.vec_id: r.n_links for r in near_vectors(vectors, limit=60, fan=6, recall=1.0, audited=900).collect()}
    assert got == {i: int(row.sum()) - 1 for i, row in enumerate(near)}


def test_linked_vectors_share_a_shard_and_few_shards_hold_a_vector():
    rng = np.random.default_rng(2)
    units = rng.normal(size=(4000, 64))
    units[2000:] = units[:2000] + rng.normal(size=(2000, 64)) * 0.19
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    pivots, half = units[:2000:100], np.sqrt(2 - 2 * 0.98) / 2
    close = np.flatnonzero(np.einsum("ij,ij->i", units[:2000], units[2000:]) >= 0.98)
    assert len(close) > 500
    widest = shards_of(units, pivots, half * (1 + 1e-9))
    assert all(np.intersect1d(widest[i], widest[i + 2000]).size for i in close)
    assert np.mean([len(s) for s in shards_of(units, pivots, 0.35 * half)]) < 3.5
