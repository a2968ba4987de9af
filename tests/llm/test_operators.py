"""Text operators on small rows made up here: brute force, round trips and held-out accuracy.

Addresses, numbers, insults and chat turns in this file are invented for the tests."""

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from msgpulse.llm import chat, fingerprints, mixing, neardup, packing, pii, quality, toxicity, urls, vectors
from msgpulse.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, score double, base string"
RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abcdefgh"), 5)) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a null, an empty and a long text, repeated rows, a missing id and columns whose names clash."""
    base = prose(60)
    texts = [base, base, base + " end", prose(50), None, "", prose(50), "one", "ONE", prose(20_000)]
    rows = [(i, t, "en", 9.0, "x") for i, t in enumerate(texts)] + [(3, texts[3], "en", 9.0, "x"), (None, base, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def groups(links, ids):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(50, 50)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


def test_near_duplicates_match_brute_force(docs):
    rows = neardup.near_duplicates(docs, words=2).collect()
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    sets = {i: set(neardup.shingles(t, 2).tolist()) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(links, sets)
    assert len(rows) == 12 and len(links) >= 4
    assert all(r.component_id == (0 if r.doc_id is None else want[r.doc_id]) for r in rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints(docs):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}
    for i, row in rows.items():
        text, after = texts[i], texts[(i + 1) % 10]
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own, new, following = (fingerprints.fingerprint(t) for t in (text, edited, after))
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprints.encoded(own), fingerprints.encoded(new))
        assert (row.near_edited, row.near_next) == (fingerprints.likeness(own, new), fingerprints.likeness(own, following))
    assert fingerprints.fingerprint_edits(docs).count() == 12
    assert fingerprints.fingerprint_edits(docs.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    centres = RNG.normal(size=(6, 16))
    points = [(i, (centres[i % 6] + RNG.normal(scale=0.2, size=16)).tolist(), i % 2) for i in range(80)]
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, points[0][1], None), (94, points[0][1], 0), (95, [1.0], 0), (96, [], 0)]
    rows = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(points + odd, "vec_id long, embedding array<double>, label int")).collect()}
    valid = points + [odd[4]]
    links = [(a, b) for (a, x, g), (b, y, h) in combinations(valid, 2)
             if g == h and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93]
    want = groups(links, range(97))
    assert links and all(r.component_id == want[i] and r.n_links == sum(i in e for e in links) for i, r in rows.items())


def test_packing_keeps_every_token(docs):
    rows = packing.pack(packing.token_pieces(docs, length=64), 64).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    total = sum(r.length for r in rows)
    assert len({r.doc_id for r in rows}) == 11 and len(sequences) <= -(-total // 64) + 2


def test_added_tokens_have_their_own_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "one <|endoftext|>two<|endoftext|><|endoftext |>\n"  # made up for the test
    ids = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2]
    row = packing.token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).first()
    assert ids.count(50256) == 2
    assert (row.length, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_long_runs_of_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [f"a{c * 1_100_000}b <|endoftext|>" for c in (" ", "\n", "\t ")]  # made up for the test
    rows = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, length=1 << 22).collect()
    exact = [[*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert [r.ids_crc32 for r in sorted(rows)] == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in exact]


def test_fullest_combination():
    for _ in range(50):
        counts = {int(k): int(RNG.integers(1, 4)) for k in RNG.integers(1, 40, 4)}
        sums = {0}
        for size, n in counts.items():
            sums = {s + size * k for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, 50)
        assert sum(k * n for k, n in chosen) == max(s for s in sums if s <= 50) and all(n <= counts[k] for k, n in chosen)


def test_chat_round_trip(spark):
    hostile = r"a\1 </turn>" + "\n### user: b </part> \\"
    turns = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 2, "assistant", "more"), (2, None, None, None), (1, 3, "a:b", "")]
    found = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in found.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_trained(F.col("segments")).alias("trained")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [t[2:] for t in turns if t[0] == 1]
    assert rows[1].trained == hostile + "more" and rows[1].formatted.count("### assistant: ") == 1
    assert [tuple(t) for t in rows[2].turns] == [("", "")]


def test_personal_data(spark):
    text = "mail a@b.co or a (at) b (dot) com, +49 (30) 1234567, 10.0.0.1, 300.1.1.1, 4111 1111 1111 1111 on 2024-05-06; page 12-14"
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "9 " * 9000, "x")], "doc_id long, text string, base string")
    judge = pii.train_judge(spark)
    found = {r.doc_id: r for r in pii.find_personal_data(rows, judge).collect()}
    assert [text[s.start:s.end] for s in found[1].base] == ["a@b.co", "10.0.0.1", "4111 1111 1111 1111", "+49 (30) 1234567"]
    assert [s.kind for s in found[1].found] == ["written_email"] and found[2].base == found[2].found == found[3].base == []
    hidden = {r.doc_id: r.text for r in pii.redact(rows, judge).collect()}
    assert hidden[2] is None and hidden[3] == "9 " * 9000 and "2024-05-06; page 12-14" in hidden[1] and not re.search("4111|@|10.0", hidden[1])


def test_long_and_dotted_secrets_are_redacted_whole(spark):
    # Keys made up for the test.
    long, parts = "k3Y9" * 75, f"{'aB3x' * 9}.{'Zq81' * 30}.{'m0Pd' * 11}"
    rows = spark.createDataFrame([(1, f"api_key={long} end", "a", "b"), (2, f'token = "{parts}".', "a", "b")], "doc_id long, text string, _found string, _REST string")
    hidden = pii.redact(rows, pii.train_judge(spark)).collect()
    assert [r.text for r in sorted(hidden)] == ["<secret> end", '<secret>".'] and all(r[2:] == ("a", "b") for r in hidden)


def test_toxicity_finds_unseen_spellings():
    labels = RNG.integers(0, 2, 400)
    texts = [f"{prose(40)} {'blockhead' if y else ''} {prose(5)}" for y in labels]
    model = toxicity.train(texts, labels)
    scores = model.score([prose(40), prose(40) + " blockheadz", "", "x"])
    assert scores[1] > 0.7 and max(scores[[0, 2, 3]]) < 0.7


def test_quality_without_bad_examples():
    good = np.array([quality.features(prose(50)) for _ in range(600)])
    bad = np.array([quality.features(prose(50).replace(" ", " | ")) for _ in range(200)])
    prior = quality.class_prior(good[:300], np.vstack([good[300:], bad]))
    model = quality.train(good[:300], np.vstack([good[300:], bad[:200]]))
    assert abs(prior - 0.6) < 0.1 and (model.score(good) > 0.7).mean() > 0.95 and (model.score(bad) < 0.7).mean() > 0.95


def test_url_rules_and_templates(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/")]
    bad = [(i, f"http://A.example.com/en/{i}?q") for i in range(20)]
    pages = spark.createDataFrame([*bad, (50, None), (51, "no host"), (52, "x://b.com/en/1#f"), (53, "x://notexample.com/en/")], "page_id long, url string")
    rows = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    assert (rows[3].host, rows[3].path, rows[3].rule, rows[3].verdict) == ("a.example.com", "/en/3", "example.com/en/", "block")
    assert (rows[50].host, rows[50].path, rows[50].rule, rows[50].verdict) == ("", "", None, "allow") and rows[51].path == ""
    assert rows[52].rule == rows[53].rule == "com/" and rows[3].bad_share > urls.REJECT


def test_url_sections_are_judged_by_their_own_labels(spark):
    rules = [("block", "net", "/es/"), ("block", "net", "/fr/"), ("allow", "org", "/ok/"), ("block", "org", "/spam/1")]
    paths = [*(f"a.net/{s}/{i}" for s in ("es", "fr") for i in range(100)), *(f"a.net/de/{i}" for i in range(3)),
             *(f"b.org/ok/{i}" for i in range(600)), *(f"b.org/spam/{i}" for i in range(10, 21))]
    pages = spark.createDataFrame([(i, f"http://{p}") for i, p in enumerate(paths)], "page_id long, url string")
    blocked = {paths[r.page_id] for r in urls.judge_urls(pages, rules).where("verdict = 'block'").collect()}
    assert blocked == {p for p in paths if re.search("/(es|fr|spam)/", p)}


def test_url_templates_decide_by_the_look_of_pages(spark):
    looks = [*((f"shop.org/a/b/c/d/e/{'deals' if i % 2 else 'news'}/item-{chr(97 + i % 26)}{i}", i % 2 == 1) for i in range(200)),
             *((f"shop.org/a/b/c/d/e/help/{c}", False) for c in "xyz"), *((f"blog.org/post/{'w' * (i % 40)}x{i}", i % 20 == 0) for i in range(400)),
             ("shop.org/a/b/c/d/e/deals/unseen", None), ("odd.org/" + "/".join("abc" * 300), True)]
    pages = spark.createDataFrame([(i, f"http://{u}", bad) for i, (u, bad) in enumerate(looks)], "page_id long, url string, bad boolean")
    blocked = {looks[r.page_id][0] for r in urls.judge_urls(pages, [], bad_col="bad").where("verdict = 'block'").collect()}
    assert blocked == {u for u, bad in looks if "/deals/" in u and bad}  # nothing is known of the unseen section, so it stays


def test_mix_reaches_targets(spark):
    rows = [(i, f"the {prose(9)}" if i % 4 else f"der {prose(9)}", "en" if i % 4 else "de") for i in range(400)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = mixing.mix(docs, docs.select("doc_id", F.col("lang").alias("domain")), {"en": 0.5, "de": 0.5}).toPandas()
    german = found[found.doc_id % 4 == 0]
    assert len(found) == 401 and found.rate.min() >= 0.9
    assert abs((german.tokens * german.copies).sum() / (found.tokens * found.copies).sum() - 0.5) < 0.05


def test_tokens_are_estimated_alike_in_all_languages(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").where("text is not null")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = mixing.with_tokens(rows.withColumn("_words", mixing.words("text"))).toPandas()
    found["exact"] = [len(e.ids) for e in tokenizer.encode_batch(found.text.tolist(), add_special_tokens=False)]
    sums = found.groupby("lang")[["tokens", "exact"]].sum()
    assert len(sums) == 4 and (sums.tokens / sums.exact - 1).abs().max() < 0.08
    unbroken = spark.createDataFrame([("x1" * 500,), (" ",), (None,)], "text string").withColumn("_words", mixing.words("text"))
    assert [r.tokens > 100 for r in mixing.with_tokens(unbroken).collect()] == [True, False, False]
