"""Text operators against brute force, exact round trips and public libraries, on rows built here."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import numpy as np
import pytest
from pyspark.sql import functions as F

from finlake.llm import byte_bpe, chat, context_tree, embeddings, packing, quality, simhash, url_filter

# Invented texts, some with characters and layouts that real ones rarely have.
ODD = ["", None, " ", "a", "Don't  stop\n\n  now 12345 !!", "é😀 x", "ab" * 3000, "<|im_end|>", "\t\x0b\x1c y"]


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string").withColumn(
        "source", F.lit("here"))


def groups(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if a < b and linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_byte_bpe_agrees_with_the_public_encoder(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={},
                              mergeable_ranks=byte_bpe.read_ranks(path))
    rows = texts(spark, ODD).withColumn("ids", byte_bpe.encode(F.col("text"), path))
    for r in rows.withColumn("back", byte_bpe.decode(F.col("ids"), path)).collect():
        if r["text"] is None:
            assert r["ids"] is None and r["back"] is None
        else:
            assert np.frombuffer(r["ids"], "<u4").tolist() == known.encode_ordinary(r["text"])
            assert r["back"].decode() == r["text"]


def test_packing_places_every_id_once(spark):
    rng = random.Random(1)
    docs = {i: [rng.randrange(1000) for _ in range(rng.choice([0, 1, 5, 16, 17, 40]))] for i in range(80)}
    rows = spark.createDataFrame([(i, bytearray(np.array(v, "<u4").tobytes())) for i, v in docs.items()],
                                 "doc_id long, ids binary")
    back, used = defaultdict(dict), 0
    for r in packing.pack(rows.coalesce(1), 16).collect():
        ids = np.frombuffer(r["input_ids"], "<u4").tolist()
        assert len(ids) <= 16 and sum(p["length"] for p in r["pieces"]) == len(ids)
        used += 1
        for p in r["pieces"]:
            back[p["doc_id"]][p["start"]] = ids[p["offset"]:p["offset"] + p["length"]]
    assert {i: sum((v[k] for k in sorted(v)), []) for i, v in back.items()} == {
        i: v for i, v in docs.items() if v}
    assert used <= 1.1 * sum(map(len, docs.values())) / 16 + 1


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(2)
    prints = [0, 1, 3, 7, -1]
    for _ in range(60):
        value = rng.getrandbits(63)
        prints += [value, value ^ 1 << rng.randrange(63), value ^ 5 << rng.randrange(60)]
    prints = sorted(set(prints))
    rows = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    bits = lambda a, b: ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count()
    assert {tuple(sorted(r)) for r in simhash.links(rows).collect()} == {
        (a, b) for b in range(len(prints)) for a in range(b) if bits(a, b) <= 2}
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(texts(spark, ODD)).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[6] == 6


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist(), i % 2) for i in range(40)]
    rows += [(100 + i, (np.array(v) + rng.normal(size=8) * 0.15).tolist(), k) for i, v, k in rows]
    odd = [(200, None, 0), (201, [0.0] * 8, 0), (202, [float("nan")] * 8, 0), (203, rows[0][1], None),
           (204, rows[0][1], 0), (205, [None] * 8, 0), (206, [], 0)]
    vectors = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in [*rows, odd[4]]}
    linked = lambda a, b: vectors[a][1] == vectors[b][1] and vectors[a][0] @ vectors[b][0] >= 0.98
    root = groups(list(vectors), linked)
    out = embeddings.near_duplicates(spark.createDataFrame(
        [*rows, *odd], "vec_id long, embedding array<double>, label int"))
    for r in out.collect():
        i = r["vec_id"]
        links = sum(linked(i, j) for j in vectors if j != i) if i in vectors else 0
        assert (r["n_links"], r["component_id"]) == (links, root.get(i, i))


def test_conversations_can_be_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "a <|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<\\|x <|"),
             (2, 0, "assistant", None), (2, 1, "us\ner%0A", "\n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat.format_trees(chat.turns_as_replies(rows)).select(
        "tree_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r["tree_id"]: [tuple(t) for t in r["turns"]] for r in made} == {
        k: [(role, text or "") for i, _, role, text in turns if i == k] for k in (1, 2)}


def test_branches_of_a_tree_are_ranked_by_score(spark):
    rows = [("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "bad", 0.1),
            ("t", 3, 1, "assistant", "good", 0.9), ("t", 4, 3, "user", "thanks", 0.5),
            ("t", 8, 9, "user", "loop", 1.0), ("t", 9, 8, "user", "loop", 1.0)]
    made = chat.format_trees(spark.createDataFrame(
        rows, "tree_id string, message_id long, parent_id long, role string, text string, score double"))
    assert [(r["leaf_id"], r["rank"]) for r in made.orderBy("rank").collect()] == [(4, 1), (2, 2)]


def test_repeated_windows_are_counted_like_a_plain_loop(spark):
    rng = random.Random(4)
    values = [*ODD, *(" ".join(rng.choice("ab") for _ in range(n)) for n in range(4, 40))]
    out = {r["doc_id"]: r for r in quality.judge(texts(spark, values)).select("row.doc_id", "*").collect()}
    for i, text in enumerate(values):
        words = [w.decode() for w in (text or "").encode().split()]
        at = defaultdict(list)
        for k in range(len(words) - 4):
            at[tuple(words[k:k + 5])].append(k)
        repeated = {k + j for v in at.values() if len(v) > 1 for k in v for j in range(5)}
        assert (out[i]["n_words"], out[i]["n_repeat_words"], out[i]["word_chars"]) == (
            len(words), len(repeated), sum(map(len, words)))


def test_clear_failures_go_and_tables_stay_on_an_average_host(spark):
    rng = random.Random(9)
    words = lambda: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    # Made-up texts: prose, tables, and words with runs of symbols after them.
    values = [" ".join(words()) for _ in range(40)]
    values += ["\n".join(f"| {a} | {b} |" for a, b in zip(words(), words())) for _ in range(3)]
    values += [" ".join(f"{w}$$$" for w in words()) for _ in range(3)]
    kept = [r["kept"] for r in quality.judge(texts(spark, values)).orderBy("row.doc_id").collect()]
    assert kept == [True] * 43 + [False] * 3


def test_pages_meet_the_entries_of_their_time(spark):
    entries = spark.createDataFrame([("bad.org", True, 10), ("bad.org", False, 20), ("x.bad.org", True, 15),
                                     (None, True, 1)], "domain string, listed boolean, since int")
    pages = [(1, "http://a.bad.org/", 9), (2, "http://u@A.bad.org:80/x", 10), (3, "https://bad.org", 20),
             (4, "https://y.x.bad.org", 30), (5, "nothing", 12), (6, None, None), (7, "http://notbad.org", 12)]
    out = url_filter.evaluate(spark.createDataFrame(pages, "page_id long, url string, fetched_at int"), entries)
    assert {r["page_id"]: r["domain"] for r in out.collect()} == {
        1: None, 2: "bad.org", 3: None, 4: "x.bad.org", 5: None, 6: None, 7: None}


def test_every_capture_of_a_page_is_judged_for_its_own_time(spark):
    rng = random.Random(8)
    hosts = ["bad.org", "a.bad.org", "b.a.bad.org", "good.org", "org"]
    dated = {(rng.choice(hosts), rng.randrange(30)): rng.random() < 0.6 for _ in range(25)}
    pages = [(rng.randrange(5), rng.choice(hosts), rng.randrange(35)) for _ in range(150)]
    pages += [(1, None, 3)] * 2

    def listed(host, time):
        names = [host.split(".", i)[-1] for i in range(host.count(".") + 1)] if host else []
        for name in names:
            past = [(since, on) for (domain, since), on in dated.items() if domain == name and since <= time]
            if past and max(past)[1]:
                return name

    found = url_filter.evaluate(
        spark.createDataFrame([(i, h and f"http://{h}/", t) for i, h, t in pages],
                              "page_id long, url string, fetched_at int"),
        spark.createDataFrame([(*k, on) for k, on in dated.items()], "domain string, since int, listed boolean"))
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r) for r in found.select("page_id", "host", "fetched_at", "domain").collect()), key=key) == (
        sorted(((i, h, t, listed(h, t)) for i, h, t in pages), key=key))


def test_long_conversations_are_formatted(spark):
    turns = spark.range(1500).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                     F.lit("assistant").alias("role"), F.concat(F.lit("say "), "id").alias("text"))
    found = chat.conversation_digests(turns).first()
    assert found["n_turns"] == 1500 and found["loss_chars"] == sum(len(f"say {i}") for i in range(1500))


def test_context_tree_probabilities_sum_to_one(spark):
    grams = defaultdict(int)
    for a, b in zip("abracadabra", "bracadabra"):
        grams[ord(a) << 8 | ord(b)] += 1
    rows = grams | {ord("a") << 8 | x: 0 for x in range(256) if ord("a") << 8 | x not in grams}
    asked = context_tree.pack_grams(0, np.array([*rows]), np.array([*rows.values()]), 3)
    out = context_tree.predict(spark.createDataFrame(asked), 3).toArrow()
    logs = context_tree.unpack(out.column("logs"), out.column("size").to_pylist(), np.float32)
    share = {int(g): math.exp(v) for g, v in zip(context_tree.unpack_grams(out), logs)}
    after = {g & 255: p for g, p in share.items() if g >> 8 == ord("a")}
    assert len(after) == 256 and sum(after.values()) == pytest.approx(1)
    assert max(after, key=after.get) == ord("b")
    scored = context_tree.score_texts(texts(spark, ODD), F.col("doc_id") > 2).collect()
    assert len(scored) == len(ODD) and all(r["score"] < 0 for r in scored)


def test_context_tree_tells_bytes_apart_by_the_sixth_byte_before_them(spark):
    rng = random.Random(7)
    # Made-up words whose last letter follows from their first, six bytes earlier.
    ends = {"p": "x", "r": "y"}
    learnt = [" ".join(f"{c}klmno{ends[c]}" for c in rng.choices("pr", k=60)) for _ in range(20)]
    rows = texts(spark, [*learnt, "pklmnox rklmnoy " * 5, "pklmnoy rklmnox " * 5])
    right, wrong = (r["score"] for r in context_tree.score_texts(rows, F.col("doc_id") < 20)
                    .filter("not train").orderBy("doc_id").collect())
    assert right > wrong + 10


def test_tokenizing_and_packing_share_one_python_pass(spark, capsys):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(texts(spark, ["One two", None, "a" * 3000]), path)
    packed.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 0 and plan.count("MapInArrow") == 1
    pieces = packing.piece_digests(packed).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens"))
    assert all(n == total for _, n, total in pieces.collect()) and pieces.count() == 3
