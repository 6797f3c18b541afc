"""Prefix trees and subtree totals against plain loops, on conversations and trees built here."""

import hashlib
import random
from collections import defaultdict

from finlake.llm.conversation_trie import prefix_tree
from finlake.llm.tree_contraction import subtree_totals


def test_totals_of_subtrees(spark):
    rng, size = random.Random(1), 100
    shapes = [lambda i: i - 1, lambda i: 0, rng.randrange, lambda i: i - 1 if i < 50 else rng.randrange(40, 50)]
    parent, depth = {}, {}
    for number, above in enumerate(shapes):  # a path, a star, a random tree and a broom
        for i in range(size):
            node = number * size + i
            parent[node] = number * size + above(i) if i else None
            depth[node] = depth[parent[node]] + 1 if i else 0
    total = {i: i % 7 for i in parent}
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            total[parent[i]] += total[i]
    rows = spark.createDataFrame([(i * 10 ** 9, None if p is None else p * 10 ** 9, depth[i], i % 7)
                                  for i, p in parent.items()], "id long, parent long, depth long, v long")
    found = [(r["id"] // 10 ** 9, r["v"]) for r in subtree_totals(rows, ["v"]).collect()]
    assert len(found) == len(total) and dict(found) == total


def plain_tree(turns, ids):
    said = {i: [] for i in ids}
    for i, turn, role, text in turns:
        if i is not None:
            said[i].append((turn is not None, turn or 0, role or "", text or ""))
    said = {i: tuple(t[2:] for t in sorted(v)) for i, v in said.items()}
    members, below = defaultdict(list), defaultdict(set)
    for i, v in sorted(said.items()):
        for d in range(len(v) + 1):
            members[v[:d]].append(i)
            below[v[:d]] |= {v[:k] for k in range(d, len(v) + 1)}
    out = set()
    for p, own in members.items():
        children = [q for q in below[p] if len(q) == len(p) + 1]
        ends = ",".join(str(i) for i in own if said[i] == p)
        out.add((own[0], len(p), members[p[:-1]][0] if p else None, len(own), len(children),
                 sum(len(below[q]) == 1 for q in below[p]),
                 sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_prefixes_of_odd_conversations(spark):
    rng = random.Random(2)
    turns = []
    for i in range(60):  # invented chats that often begin alike
        turns += [(i, t, rng.choice(["user", "bot"]), rng.choice(["yes", "é😀"])) for t in range(rng.randrange(7))]
    turns += [(70, None, None, None), (70, None, None, None), (70, 3, "user", ""), (71, None, "", ""),
              (None, 1, "user", "lost"), (72, 1, "a", "bc"), (73, 1, "ab", "c")]
    turns += [(i, t, "user", f"step {t}") for i in (80, 81) for t in range(40 + i)]
    turns += [(i, 0, "user", "same") for i in range(100, 300)]
    ids = [*range(60), 70, 71, 72, 73, 80, 81, *range(100, 300), 999]
    rows = spark.createDataFrame([(*t, 5) for t in turns], "conv_id long, turn int, role string, text string, depth int")
    found = prefix_tree(rows, spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long")).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_tree(turns, ids)
    assert prefix_tree(rows.limit(0), rows.limit(0)).count() == 0
