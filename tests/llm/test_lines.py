"""Line removal against a plain edit distance and a brute-force search."""

import random

from pyspark.sql import functions as F

from finlake.llm.lines import _keys, remove_repeated_lines, within


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng: random.Random, line: str, times: int) -> str:
    for _ in range(times):
        line = line or "z"
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "x", "é", line[at] + "q"]) + line[at + 1:]
    return line


def test_edit_distance_agrees_with_dynamic_programming(spark):
    rng = random.Random(5)
    pairs = [("", "ab"), ("", "abc"), ("ab", ""), ("aa", "aaaa"), ("abcd", "bcda"), ("😀a", "a😀")]
    for _ in range(400):
        line = "".join(rng.choice("abé ") for _ in range(rng.randint(1, 40)))
        pairs.append((line, changed(rng, line, rng.randint(1, 5)) if line else "a"))
    found = {tuple(r) for r in spark.createDataFrame(
        [p for p in pairs if p[0] != p[1]], "a string, b string").filter(
        within(F.col("a"), F.col("b"))).collect()}
    assert found == {(a, b) for a, b in pairs if 0 < edits(a, b) <= 2}


def test_keeps_the_lines_that_no_earlier_line_resembles(spark):
    rng = random.Random(6)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(24, 60))) for _ in range(12)]
    docs = [(i, "\n".join(changed(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 4]))
                          for _ in range(rng.randint(1, 6)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "short\nshort\n  \nshort"), (103, "\n" + base[0] + " \r\n\n")]
    seen, expected = [], {}
    for doc, text in docs:
        kept = []
        for line in (text or "").split("\n"):
            content = line.strip(" \t\r\x0b\x0c")
            if len(content) < 20 or all(edits(content, s) > 2 for s in seen):
                kept.append(line)
            if len(content) >= 20:
                seen.append(content)
        expected[doc] = None if text is None else "\n".join(kept)
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumns(
        {"pos": F.lit(1), "own": F.lit("a column of the caller")})
    out = remove_repeated_lines(rows.repartition(4)).select("row.*", "text", "n_lines", "n_removed").collect()
    assert {r["doc_id"]: r["text"] for r in out} == expected
    assert all(r["n_removed"] == r["n_lines"] - (len(r["text"].split("\n")) if r["text"] else
                                                 int(r["n_lines"] - r["n_removed"])) for r in out)


def test_rows_without_id_and_empty_tables(spark):
    line = "the same long line in two rows"
    rows = spark.createDataFrame([(None, line), (None, line)], "doc_id long, text string")
    assert [r["text"] for r in remove_repeated_lines(rows).collect()] == [line, line]
    assert remove_repeated_lines(rows.limit(0)).count() == 0


def test_long_lines_may_differ_in_a_few_words(spark):
    rng = random.Random(10)
    word = lambda: "".join(rng.choices("abcdefgh", k=8))
    short, middle, long = ([word() for _ in range(n)] for n in (8, 14, 30))
    other = lambda words, *at: " ".join("another" if i in at else w for i, w in enumerate(words))
    signs = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(40))
    docs = [other(short), other(middle), other(long), signs,
            other(short, 3), other(middle, 5), other(middle, 0, 9), other(long, 2, 20), other(long, 1, 9, 17),
            signs[:9] + "abc" + signs[10:]]
    out = remove_repeated_lines(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    assert {r["doc_id"] for r in out.select("row.doc_id", "n_removed").collect() if r["n_removed"]} == {5, 7, 9}


def test_short_lines_go_if_many_documents_hold_them(spark):
    # Invented pages: a menu entry on each, twice on the first, and a heading on a few.
    docs = [(i, f"Read more \n{'Summary' if i < 4 else f'Part {i}'}\n\ntext {i}" + "\nRead more" * (i == 0))
            for i in range(12)]
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    want = {i: text.replace("\nRead more", "") if i == 0 else text.removeprefix("Read more \n") for i, text in docs}
    assert {r["row"]["doc_id"]: r["text"] for r in found} == want
    assert sum(r["n_removed"] for r in found) == 12


def test_lines_within_reach_share_one_of_a_few_keys(spark):
    rng = random.Random(11)
    pairs = []
    for _ in range(3000):
        line = "".join(rng.choice("abcdefgh") for _ in range(rng.randint(9, 24)))
        pairs.append((line, changed(rng, line, rng.randint(1, 2))))
    for allowed, most in ((1, 4), (2, 9)):
        keys = lambda name: _keys(F.char_length(name), allowed, lambda start, size: F.substring(name, start + 1, size))
        rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", keys("a").alias("of_a"), keys("b").alias("of_b"))
        indexed = lambda name: F.slice(name, 1, allowed + 1)
        found = rows.withColumn("meet", F.arrays_overlap(indexed("of_a"), "of_b") | F.arrays_overlap(
            indexed("of_b"), "of_a")).collect()
        assert all(r["meet"] for r in found if edits(r["a"], r["b"]) <= allowed)
        assert max(len(r["of_a"]) for r in found) == most


def test_words_are_compared_whatever_stands_between_them(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(14)]
    docs = [" ".join(words), "\t ".join(words[:5] + ["another"] + words[6:]), "  ".join(words[:9] + ["other"] + words[10:])]
    out = remove_repeated_lines(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    assert {r["doc_id"]: r["n_removed"] for r in out.select("row.doc_id", "n_removed").collect()} == {0: 0, 1: 1, 2: 1}
