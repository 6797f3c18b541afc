"""Removal of lines that repeat an earlier line, exactly or within a few edits.

Equal lines are found by their hashes.  For the rest, a line is cut into one segment more
than the edits allowed, so a line within that distance holds at least one segment unchanged, close to
its place.  Lines that share such a segment are verified by a bit-parallel edit distance
that follows only the diagonals within reach.  Longer lines are also compared word by word in the
same way, so that another name or date does not hide a repeat.  Everything is built from SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import few, materialize, materialize_last, read

EDITS = 2
SHORTEST = 20  # characters; shorter lines are only compared exactly, since headings may be alike
# A short line that at least so many documents hold is taken for a menu entry or the like.
SHORT_LINE_HOLDERS = 10
# Lines of at least so many words may differ in so many of them.
WORD_EDITS = ((12, 1), (24, 2))
_PAIRS_PER_TASK = 20_000


def _content(line: Column) -> Column:
    """A line without white space around it.  Few lines have any, and looking is cheaper than trimming."""
    blanks = " \t\r\x0b\x0c"
    padded = reduce(or_, (at_end(line, F.lit(c)) for c in blanks for at_end in (F.startswith, F.endswith)))
    return F.when(padded, F.btrim(line, F.lit(blanks))).otherwise(line)


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, pos, line`` of all lines that are long enough, without white space around them."""
    return (docs.filter("doc_id is not null")
            .select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .withColumn("line", _content(F.col("line")))
            .filter(F.char_length("line") >= SHORTEST))


def _keys(length: Column, edits: int, piece: Callable[[Column, Column], Column]) -> Column:
    """Hashes of the segments of a line: first those it is indexed under, then others it asks for.

    ``piece(start, size)`` cuts out a part of the line.  All segments have the same size, the last one
    ends with the line, and a line asks for segments of its own size and of the next smaller one if a
    line within reach can have that.  Among the segments of the shorter of two lines, one has as many
    edits before it as segments, and stands unchanged in the longer one.
    """
    parts = edits + 1

    def asked(below: int) -> tuple[list[Column], list[Column]]:
        size = F.floor(length / parts).cast("int") - below
        key = lambda i, start: F.xxhash64(size, F.lit(i), piece(start, size))
        placed = [key(i, size * i) for i in range(edits)] + [key(edits, length - size)]
        # Edits before a segment move it; those left for behind it must make up the rest.
        moved = [key(i, size * i + by) for i in range(1, edits)
                 for by in range(max(-i, below - edits + i), i + 1) if by]
        return placed, moved

    own, moved = asked(0)
    smaller = sum(asked(1), [])
    return F.concat(F.array(*own, *moved), F.when(length % parts < edits, F.array(*smaller)).otherwise(
        F.array().cast("array<bigint>")))


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _differing(pair: Column) -> Column:
    """Cut off the common prefix of two different texts, found by halving steps, and reverse them."""
    a, b = pair["a"], pair["b"]
    steps = F.transform(F.sequence(F.floor(F.log2(F.char_length(a) + 1.0)).cast("int"), F.lit(0),
                                   F.lit(-1)), lambda k: F.pow(F.lit(2), k).cast("int"))
    shared = F.aggregate(steps, F.lit(0), lambda n, step: n + F.when(
        F.substring(a, n + 1, step) == F.substring(b, n + 1, step), step).otherwise(0))
    return _let(shared + 1, lambda n: F.struct(
        F.reverse(F.substring(a, n, F.char_length(a))).alias("a"),
        F.reverse(F.substring(b, n, F.char_length(b))).alias("b")))


def within(a: Column, b: Column, edits: int = EDITS) -> Column:
    """Whether two different texts are at most ``edits`` edits apart.

    What the texts share at both ends is cut off first.  Then bit ``j`` of state ``e`` says
    that so many characters of ``a``, and ``j - edits`` more of ``b``, match with at most ``e`` edits.
    """
    band = range(2 * edits + 1)

    def matches(letters: Column) -> Column:
        return F.transform(letters["a"], lambda x, i: sum(
            (F.when(F.get(letters["b"], i + (j - edits)) == x, 1 << j).otherwise(0) for j in band),
            F.lit(0)))

    def step(states: Column, match: Column) -> Column:
        def later(states: Column, e: int) -> Column:
            if e > edits:
                return states
            old, fewer = F.get(states, e), F.get(states, e - 1)
            # ``states`` holds the new states below e and, at the end, the old one below e.
            before = F.get(states, edits + 1)
            new = old.bitwiseAND(match).bitwiseOR(before).bitwiseOR(F.shiftright(before, 1)).bitwiseOR(
                F.shiftleft(fewer, 1).bitwiseAND((1 << len(band)) - 1))
            return _let(F.array(*(F.get(states, k) if k != e else new for k in range(edits + 1)), old),
                        lambda s: later(s, e + 1))

        first = F.get(states, 0)
        return F.when(F.get(states, edits) == 0, states).otherwise(_let(
            F.array(first.bitwiseAND(match), *(F.get(states, k) for k in range(1, edits + 1)), first),
            lambda s: later(s, 1)))

    start = F.array(*(F.lit(((2 << e) - 1) << edits) for e in range(edits + 1)), F.lit(0))

    def reached(rest: Column) -> Column:
        letters = F.struct(*(F.filter(F.split(rest[c], ""), lambda x: x != "").alias(c) for c in "ab"))
        longer = F.char_length(rest["b"]) - F.char_length(rest["a"])
        return (F.abs(longer) <= edits) & (F.getbit(F.aggregate(
            _let(letters, matches), start, step, lambda s: F.get(s, edits)), F.greatest(
            longer + edits, F.lit(0))) == 1)

    return (F.abs(F.char_length(a) - F.char_length(b)) <= edits) & _let(_let(
        F.struct(a.alias("a"), b.alias("b")), _differing), lambda pair: _let(_differing(pair), reached))


def _letter_pairs(line: Column) -> Column:
    """Which of 64 classes of neighbouring letters occur an odd number of times, as bits.

    One edit changes at most four of the bits, so lines that differ in more are further apart.
    """
    one = F.lit(1).cast("long")
    return _let(F.split(line, ""), lambda letters: F.aggregate(
        F.transform(letters, lambda x, i: F.call_function("shiftleft", one, F.pmod(
            F.xxhash64(x, F.get(letters, i + 1)), F.lit(64)).cast("int"))),
        F.lit(0).cast("long"), lambda bits, bit: bits.bitwiseXOR(bit)))


def _words(line: Column) -> Column:
    """The words of a line; in scripts without spaces, its letters."""
    alone = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
    # These scripts begin at U+2E80.  Lines without them are split at spaces, which is many times as fast.
    return F.when(line.rlike(r"[\t\r\x0B\f\x{2E80}-\x{10FFFF}]"), F.regexp_extract_all(
        line, F.lit(rf"[{alone}]|[^\s{alone}]+"), F.lit(0))).otherwise(F.array_remove(F.split(line, " "), ""))


def _words_as_letters(line: Column) -> Column:
    """A text with one character for each word."""
    # A hash picks one of the 983,040 characters from U+10000 on.
    return F.decode(F.unhex(F.array_join(F.transform(_words(line), lambda word: F.lpad(F.hex(
        F.pmod(F.xxhash64(word), F.lit(0xF0000)) + 0x10000), 8, "0")), "")), "UTF-32")


def _sharing(keyed: DataFrame, edits: int) -> DataFrame:
    """``key, a, b, indexed``: each line ``b`` with the earliest line ``a`` indexed under one of its keys.

    ``indexed`` says whether ``b`` is indexed under the key as well.
    """
    lead = (keyed.select("at", F.explode(F.slice("keys", 1, edits + 1)).alias("key")).groupBy("key")
            .agg(F.min("at").alias("a")))
    probes = keyed.select(F.col("at").alias("b"), F.posexplode("keys").alias("n", "key"))
    return lead.join(probes, "key").filter("a <> b").select(
        "key", "a", "b", (F.col("n") <= edits).alias("indexed"))


def _later_lines(meet: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """``doc_id, pos`` of the lines in ``meet`` that are within ``edits`` edits of an earlier one.

    Lines that share a segment are first held against the earliest one indexed under it.  Only those
    that this does not settle are held against all earlier ones whose letter pairs are alike, so many
    variants of one line do not form all their pairs.
    """
    def later_of(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                            .distinct(), "line-pairs")
        tasks = max(1, math.ceil(pairs.count() / _PAIRS_PER_TASK))
        side = lambda name: texts.select(F.col("at").alias(name), F.col("line").alias(f"of_{name}"))
        return materialize(
            pairs.repartition(tasks, "a", "b").join(side("a"), "a").join(side("b"), "b")
            .filter(within(F.col("of_a"), F.col("of_b"), edits)).select("b").distinct(), "later-lines")

    settled = later_of(meet)
    letters = texts.select(F.col("at").alias("b"), _letter_pairs(F.col("line")).alias("letters"))
    lines_met = materialize(meet.select("key", "b", "indexed").join(letters, "b"), "letter-pairs")
    rest = lines_met.join(few(settled), "b", "left_anti")
    earlier = lines_met.select("key", *(F.col(c).alias(f"{c}_a") for c in ("b", "indexed", "letters")))
    found = later_of(rest.join(earlier, "key").filter("b_a < b and (indexed or indexed_a)").filter(
        F.bit_count(F.col("letters").bitwiseXOR(F.col("letters_a"))) <= 4 * edits)
        .select(F.col("b_a").alias("a"), "b"))
    return settled.unionByName(found).select("b.*").distinct()


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """``doc_id, pos`` of the lines that are within ``edits`` edits of an earlier line, or differ
    from one in a few words only.

    ``lines`` has ``doc_id, pos, line`` with no line twice.  The comparisons look for shared segments
    among hashes, and only lines that share one with another are read again.
    """
    placed = lines.select(F.struct("doc_id", "pos").alias("at"), "line")
    # Each set of keys is a job of its own: Java does not compile the code of all of them together.
    keyed = lambda df, edits, piece: materialize_last(lambda: _sharing(materialize(
        df.select("at", _keys(F.col("length"), edits, piece).alias("keys")), "line-segments"), edits),
        "shared-segments")
    by_letters = keyed(placed.withColumn("length", F.char_length("line")), edits,
                       lambda start, size: F.substring("line", start + 1, size))
    words = materialize(placed.select("at", F.transform(_words(F.col("line")), lambda word: F.hash(word))
                                      .alias("words")), "line-words").withColumn("length", F.size("words"))
    by_words = []
    for (least, allowed), longer in zip(WORD_EDITS, (*WORD_EDITS[1:], None)):
        some = words.filter(F.col("length") >= least)
        if longer:
            # Longer lines are left to the next comparison, but for those that a shorter line may resemble.
            some = some.filter(F.col("length") < longer[0] + allowed)
        by_words.append((keyed(some, allowed, lambda start, size: F.slice("words", start + 1, size)), allowed))
    met = reduce(DataFrame.unionByName, (meet.select(F.explode(F.array("a", "b")).alias("at")) for meet in (
        by_letters, *(meet for meet, _ in by_words)))).distinct()
    texts = materialize(placed.join(few(met), "at"), "compared-lines")
    worded = materialize(texts.select("at", _words_as_letters(F.col("line")).alias("line")), "worded-lines")
    return reduce(DataFrame.unionByName, (_later_lines(meet, worded, allowed) for meet, allowed in by_words),
                  _later_lines(by_letters, texts, edits))


def common_short_lines(docs: DataFrame, holders: int = SHORT_LINE_HOLDERS) -> DataFrame:
    """Per document its short lines that at least ``holders`` documents hold: those in ``leading``
    are there for the first time, those in ``repeated`` are not."""
    length = F.char_length
    short = F.filter(F.transform(F.split("text", "\n"), _content),
                     lambda line: (length(line) > 0) & (length(line) < SHORTEST))
    held = materialize(docs.filter("doc_id is not null").select(
        "doc_id", F.explode(F.array_distinct(short)).alias("line")), "short-lines")
    common = materialize(held.groupBy("line").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first")).filter(
        F.col("holders") >= holders).drop("holders"), "common-short-lines")
    mine = F.col("doc_id") == F.col("first")
    return held.join(few(common), "line").groupBy("doc_id").agg(
        F.collect_list(F.when(mine, F.col("line"))).alias("leading"),
        F.collect_list(F.when(~mine, F.col("line"))).alias("repeated"))


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Keep of all lines of ``docs`` those that no earlier line equals or resembles.

    Lines are ordered by document id and place.  White space around a line is ignored.  Lines
    of fewer than 20 characters go only if they equal an earlier one and at least
    ``SHORT_LINE_HOLDERS`` documents hold them.  Null texts stay null, and rows without an id are
    passed on as they are.  Returns the columns of ``docs`` in a struct ``row``, with ``text``
    (what is left), ``n_lines`` and ``n_removed``.
    """
    docs = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "doc_id", "text")
    first = (_lines(docs).groupBy(F.xxhash64("line").alias("h"), F.hash("line").alias("g"))
             .agg(F.min(F.struct("doc_id", "pos")).alias("at")).select("at.*")
             .groupBy("doc_id").agg(F.collect_set("pos").alias("own")))

    def short_kept(line: Column, i: Column) -> Column:
        place = F.array_position(F.transform("lines", _content), line) - 1
        has = lambda lines: F.coalesce(F.array_contains(lines, line), F.lit(False))
        return (F.char_length(line) < SHORTEST) & F.when(has("repeated"), False).when(
            has("leading"), i == place).otherwise(True)

    line_kept = lambda own: lambda line, i: own(i) | short_kept(_content(line), i)
    unique = materialize_last(
        lambda: docs.join(first, "doc_id", "left").join(common_short_lines(docs), "doc_id", "left").select(
            "row", "doc_id", F.split("text", "\n").alias("lines"), "own", "leading", "repeated").select(
            "row", "doc_id", F.size(F.coalesce("lines", F.array())).alias("n_lines"),
            F.when(F.col("doc_id").isNull(), F.col("lines")).otherwise(F.filter("lines", line_kept(
                lambda i: F.coalesce(F.array_contains("own", i), F.lit(False))))).alias("lines"))
        .select("row", "doc_id", "n_lines", F.size(F.coalesce("lines", F.array())).alias("n_left"),
                F.array_join("lines", "\n").alias("text")), "unique-lines")
    near = materialize_last(lambda: similar_lines(_lines(unique), edits).groupBy("doc_id").agg(
        F.collect_set("pos").alias("near")), "similar-lines")
    left = unique.join(few(near), "doc_id", "left")
    return left.select(
        "row", F.when(F.col("near").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
            F.split("text", "\n"), lambda _, i: ~F.array_contains("near", i)), "\n")).alias("text"),
        "n_lines", (F.col("n_lines") - F.col("n_left") + F.size(F.coalesce("near", F.array())))
        .alias("n_removed"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the lines that are left, and how many were removed."""
    return remove_repeated_lines(read(spark, folder, "documents")).select(
        "row.doc_id", "text", "n_lines", "n_removed")
