"""SimHash fingerprints and groups against a brute-force version."""

import random
import re

import numpy as np
import xxhash

from zoneflow.llm.simhash import (codeword_keys, fingerprint_links, hex_fingerprint_groups, keep_one_per_group,
                                  text_fingerprint)


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints):
    group = {i: {i} for i in ids}
    for i in ids:
        for j in ids:
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    return {i: min(group[i]) for i in ids}


def test_fingerprint_matches_plain_version():
    for text in ["", " \t\n", "one", "One Two", "É A b c\x1cd e", "a b c a b c a b c", "x " * 100_000]:
        assert text_fingerprint(text) == plain_fingerprint(text)


def test_words_within_one_bit_share_a_codeword():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 3000).astype(np.uint64)
    for bits in range(4):
        changed = values.copy()
        for i in range(len(values)):
            for bit in rng.choice(64, bits, replace=False):
                changed[i] ^= np.uint64(1) << np.uint64(bit)
        near = codeword_keys(values.view(np.int64), False)
        reach = codeword_keys(changed.view(np.int64), True)
        assert all(set(a) & set(b) for a, b in zip(near.tolist(), reach.tolist()))


def test_links_equal_all_pairs(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                v ^= 1 << bit
            values.add(v)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    found = {tuple(r) for r in fingerprint_links(spark.createDataFrame([(v,) for v in signed], "f long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(12)]
    for text in texts[:6]:
        for _ in range(4):
            edited = text.split()
            edited[rng.randrange(200)] = "edit"
            texts.append(" ".join(edited))
    texts += ["", None, "   ", "Same Text", "same text"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = hex_fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {i: plain_fingerprint(t or "") for i, t in rows}
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == plain_groups(sorted(prints), prints)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", "x"), (1, "A b c d", "y"), (1, "A b c d", "y"), (7, "else", None), (None, "a b c d", "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = keep_one_per_group(frame)
    assert kept.columns == frame.columns
    assert sorted(kept.collect(), key=str) == sorted([frame.collect()[i] for i in (1, 3, 4)], key=str)
    assert keep_one_per_group(frame.limit(0)).collect() == []


def test_rows_that_share_an_id_but_no_text_are_judged_apart(spark):
    rows = [(1, "a b c d"), (5, "A b c d"), (5, "something else here entirely"), (5, "something else here entirely"), (9, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text as text_hash")
    kept = keep_one_per_group(frame).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c d"), (5, "something else here entirely"), (9, None)]
