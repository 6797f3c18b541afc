"""Text quality by multiple-instance learning with gated attention.

Only whole documents are labelled, though often a few passages decide.  A text is cut into
passages, each is encoded from its letter patterns, and attention weights say how much each passage
counts.  Encoder, attention and classifier are learnt together from the document labels (Ilse et
al., "Attention-based Deep Multiple Instance Learning", 2018).
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import read, remainder_of_id

PASSAGE = 512  # bytes
PATTERNS = 1024  # hashed groups of three bytes
LAGS = range(2, 21)  # bytes after which a repeated pattern counts as stuttering
ENCODING, GATES = 32, 16
# Bounds of what the model is fitted on: documents, and evenly spread passages of each.
SAMPLE_DOCUMENTS, SAMPLE_PASSAGES = 4000, 64
EPOCHS, AT_ONCE, RATE = 12, 64, 0.004
GOOD = 0.3
_PIECE = 2048 * PASSAGE


def passage_patterns(texts: list[bytes | memoryview], most: int | None = None
                     ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pattern counts of all passages, in blocks of bounded size, with each passage's text number.

    The last column counts the patterns that repeat one shortly before.  Every text has at least one passage.  ``most`` limits the passages of a text to that many,
    evenly spread.
    """
    block, held = [], 0
    for number, text in enumerate(texts):
        size = max(-(-len(text) // PASSAGE), 1)
        starts = range(0, size * PASSAGE, _PIECE)
        if most is not None and size > most:
            starts = [int(at) * PASSAGE for at in np.linspace(0, size - 1, most)]
        for start in starts:
            length = PASSAGE if most is not None and size > most else _PIECE
            piece = text[start:start + length + 2]
            passages = max(-(-min(len(text) - start, length) // PASSAGE), 1)
            if held + passages > _PIECE // PASSAGE and block:
                yield _count_patterns(block)
                block, held = [], 0
            block.append((number, piece, passages))
            held += passages
    if block:
        yield _count_patterns(block)


def _count_patterns(block: list[tuple[int, bytes, int]]) -> tuple[np.ndarray, np.ndarray]:
    passages = np.array([p for _, _, p in block])
    # A passage's last patterns reach into the two bytes after it.
    letters = np.zeros((passages.sum(), PASSAGE + 2), np.uint32)
    patterns = np.zeros(len(letters), np.int64)
    for (_, piece, count), end in zip(block, np.cumsum(passages)):
        padded = np.zeros(count * PASSAGE + 2, np.uint8)
        padded[:len(piece)] = np.frombuffer(piece, np.uint8)
        letters[end - count:end] = np.lib.stride_tricks.sliding_window_view(
            padded, PASSAGE + 2)[::PASSAGE]
        patterns[end - count:end] = len(piece) - 2 - np.arange(count) * PASSAGE
    inside = np.arange(PASSAGE) < patterns[:, None]
    three = letters[:, :-2] * np.uint32(65_599 * 65_599 & 0xFFFFFFFF)
    three += letters[:, 1:-1] * np.uint32(65_599)
    three += letters[:, 2:]
    again = np.zeros_like(inside)
    for lag in LAGS:
        again[:, lag:] |= three[:, lag:] == three[:, :-lag]
    bucket = np.where(inside, (three * np.uint32(2_654_435_761)) >> np.uint32(22), PATTERNS)
    bucket += np.arange(len(bucket), dtype=np.uint32)[:, None] * np.uint32(PATTERNS + 1)
    counts = np.bincount(bucket.ravel(), minlength=len(bucket) * (PATTERNS + 1))
    counts = counts.reshape(-1, PATTERNS + 1)
    counts[:, PATTERNS] = (again & inside).sum(1)
    return counts, np.repeat([n for n, _, _ in block], passages)


def features(counts: np.ndarray) -> np.ndarray:
    """Roots of the patterns' shares, and the share of repeats on a larger scale."""
    shares = counts / np.maximum(counts[:, :PATTERNS].sum(1, keepdims=True), 1)
    out = np.sqrt(shares, dtype=np.float32)
    out[:, PATTERNS] = 8 * shares[:, PATTERNS]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_weights(seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"encode": (PATTERNS + 1, ENCODING), "shift": (ENCODING,), "content": (ENCODING, GATES),
              "gate": (ENCODING, GATES), "attend": (GATES,), "judge": (ENCODING,), "bias": (1,)}
    return {k: (rng.standard_normal(s) / np.sqrt(max(s[0], 1)) if k not in ("shift", "bias")
                else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}


def _encode(w: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encoded passages, both halves of the gated attention, and unnormalised attention weights."""
    encoded = np.tanh(x @ w["encode"] + w["shift"])
    content, gate = np.tanh(encoded @ w["content"]), _sigmoid(encoded @ w["gate"])
    return encoded, content, gate, np.exp((content * gate) @ w["attend"])


def gradients(w: dict, x: np.ndarray, text: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean logistic loss; ``text`` numbers each passage's text from 0, in order."""
    encoded, content, gate, weight = _encode(w, x)
    first = np.searchsorted(text, np.arange(len(good)))
    share = (weight / np.add.reduceat(weight, first)[text])[:, None]
    whole = np.add.reduceat(share * encoded, first)
    off = (_sigmoid(whole @ w["judge"] + w["bias"]) - good) / len(good)
    d_whole = off[:, None] * w["judge"]
    d_attention = share[:, 0] * (d_whole[text] * (encoded - whole[text])).sum(1)
    d_gated = d_attention[:, None] * w["attend"]
    d_content, d_gate = d_gated * gate * (1 - content ** 2), d_gated * content * gate * (1 - gate)
    d_encoded = share * d_whole[text] + d_content @ w["content"].T + d_gate @ w["gate"].T
    d_encoded *= 1 - encoded ** 2
    return {"encode": x.T @ d_encoded, "shift": d_encoded.sum(0), "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate, "attend": (content * gate).T @ d_attention,
            "judge": whole.T @ off, "bias": off.sum(keepdims=True)}


def fit(bags: list[np.ndarray], good: np.ndarray) -> dict[str, np.ndarray]:
    """Fit to the pattern counts of each text's passages by Adam's rule."""
    w, rng = new_weights(), np.random.default_rng(11)
    slow = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), AT_ONCE):
            picked, step = order[at:at + AT_ONCE], step + 1
            text = np.repeat(np.arange(len(picked)), [len(bags[i]) for i in picked])
            found = gradients(w, features(np.concatenate([bags[i] for i in picked])), text, good[picked])
            for k, g in found.items():
                mean, square = slow[k]
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                scale = RATE * (1 - epoch / EPOCHS) / (1 - 0.9 ** step)
                w[k] -= (scale * mean / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return w


def score_texts(w: dict, texts: list[bytes | memoryview]) -> np.ndarray:
    """Probability that each text is good, from all of its passages."""
    total, whole = np.zeros(len(texts)), np.zeros((len(texts), ENCODING))
    for counts, text in passage_patterns(texts):
        encoded, _, _, weight = _encode(w, features(counts))
        np.add.at(total, text, weight)
        np.add.at(whole, text, weight[:, None] * encoded)
    return _sigmoid(whole / total[:, None] @ w["judge"] + w["bias"])


def _bytes_of(texts: pa.Array) -> list[memoryview]:
    """Views of the texts as UTF-8; null texts are empty."""
    return [memoryview(t.as_buffer()) if t.is_valid else memoryview(b"")
            for t in texts.cast(pa.large_binary())]


def train(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> bytes | None:
    """Fit the model to rows with ``doc_id``, ``text`` and ``label`` (1 good, 0 bad).

    About ``documents`` rows are drawn by the hash of their id, and of long texts evenly spread
    passages are taken.  Rows with a null label are ignored.  Without rows there is no model.
    """
    @F.arrow_udf("binary")
    def patterns(texts: pa.Array) -> pa.Array:
        found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
        for counts, text in passage_patterns(_bytes_of(texts), SAMPLE_PASSAGES):
            small = counts.astype(np.uint16)
            for number in np.unique(text):
                found[number].append(small[text == number])
        return pa.array([np.concatenate(f).tobytes() for f in found], pa.binary())

    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        bags = [np.frombuffer(b.as_buffer(), np.uint16).reshape(-1, PATTERNS + 1)
                for b in rows["patterns"].combine_chunks()]
        out = io.BytesIO()
        np.savez(out, **fit(bags, rows["label"].to_numpy().astype(np.float32)))
        return pa.table({"model": pa.array([out.getvalue()], pa.binary())})

    rows = labelled.filter("label is not null").select("doc_id", "text", F.col("label").cast("int"))
    count = rows.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    sample = rows.filter(place < documents / max(count, 1)).select(
        F.lit(0).alias("model"), "doc_id", "label", patterns(F.col("text")).alias("patterns"))
    made = sample.groupBy("model").applyInArrow(learn, "model binary").first()
    return bytes(made["model"]) if made else None


def score(text: Column, model: bytes | None) -> Column:
    """Probability from 0 to 1 that a whole text is good; null texts count as empty.

    Without a model every text gets 0.5.
    """
    if model is None:
        return F.lit(0.5)
    weights: dict[str, np.ndarray] = {}

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        if not weights:
            weights.update(np.load(io.BytesIO(model)))
        return pa.array(score_texts(weights, _bytes_of(texts)).astype(float), pa.float64())

    return judge(text)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of them, by a hash of the id, is held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder_of_id("doc_id", 5) == 0
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(docs.filter(~held_out).join(labels, "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score")
                       ).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
