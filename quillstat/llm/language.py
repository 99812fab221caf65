"""Language identification with a bidirectional gated recurrent network over bytes.

Two gated recurrent layers read a text's UTF-8 bytes, one forwards and one
backwards. At every byte their states together give a probability for each
language; a document's probabilities are the mean over all its bytes.

The network is small and is trained by backpropagation through time on a
bounded sample: ``SNIPPETS`` pieces of labelled text per language, chosen by
hash. Whole texts are then read in windows of ``WINDOW`` bytes, thousands of
windows side by side.

Null texts and texts without a letter are ``und`` with score 0, and so is
everything if no labelled text was given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.llm.pretokens import slices
from quillstat.llm.word_windows import text_bytes

UNKNOWN = "und"
SNIPPETS = 600
SNIPPET_CHARS = 96
HIDDEN = 8
STEPS = 250
BATCH = 192
RATE = 0.02
WINDOW = 256
SIDE_BY_SIDE = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteGru:
    """Forward and backward gated recurrent layers with a shared softmax.

    Arrays have the two directions first. ``inputs[d, byte]`` holds what a
    byte adds to the update gate, reset gate and candidate of direction d.
    """

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {
            "inputs": draw.normal(0, 0.3, (2, 257, 3 * hidden)),
            "recurrent": draw.normal(0, hidden ** -0.5, (2, hidden, 3 * hidden)),
            "output": draw.normal(0, 0.1, (2 * hidden, len(languages))),
            "bias": np.zeros(len(languages))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def states(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States at every position: (position, direction, text, unit)."""
        inputs, recurrent = self.weights["inputs"], self.weights["recurrent"]
        steps, count = codes.shape
        n = recurrent.shape[1]
        out = np.zeros((steps, 2, count, n), dtype=np.float32)
        h = np.zeros((2, count, n), dtype=np.float32)
        for t in range(steps):
            x = np.stack([inputs[0][codes[t]], inputs[1][codes[steps - 1 - t]]])
            u = h @ recurrent
            gates = _sigmoid(x[..., :2 * n] + u[..., :2 * n])
            update, reset = gates[..., :n], gates[..., n:]
            new = np.tanh(x[..., 2 * n:] + reset * u[..., 2 * n:])
            if keep is not None:
                keep.append((h, u, update, reset, new))
            h = new + update * (h - new)
            out[t, 0], out[steps - 1 - t, 1] = h[0], h[1]
        return out

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities at every position: (position, text, language)."""
        n = states.shape[3]
        logits = states[:, 0] @ self.weights["output"][:n] + states[:, 1] @ self.weights["output"][n:]
        logits += self.weights["bias"]
        logits -= logits.max(axis=2, keepdims=True)
        np.exp(logits, out=logits)
        return logits / logits.sum(axis=2, keepdims=True)

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions."""
        kept: list = []
        states = self.states(codes, kept)
        steps, _, count, n = states.shape
        error = self.probabilities(states)
        error[:, np.arange(count), labels] -= 1
        error /= steps * count
        out = {k: np.zeros_like(v) for k, v in self.weights.items()}
        out["bias"] = error.sum(axis=(0, 1))
        recurrent = self.weights["recurrent"]
        from_output = np.zeros_like(states)
        for d in range(2):
            part = slice(d * n, (d + 1) * n)
            out["output"][part] = np.einsum("tbn,tbl->nl", states[:, d], error, optimize=True)
            from_output[:, d] = error @ self.weights["output"][part].T
        back = np.zeros((2, count, n), dtype=np.float32)
        for t in range(steps - 1, -1, -1):
            h, u, update, reset, new = kept[t]
            back = back + np.stack([from_output[t, 0], from_output[steps - 1 - t, 1]])
            candidate = back * (1 - update) * (1 - new ** 2)
            to_update = back * (h - new) * update * (1 - update)
            to_reset = candidate * u[..., 2 * n:] * reset * (1 - reset)
            from_input = np.concatenate([to_update, to_reset, candidate], axis=2)
            from_state = np.concatenate([to_update, to_reset, candidate * reset], axis=2)
            np.add.at(out["inputs"][0], codes[t], from_input[0])
            np.add.at(out["inputs"][1], codes[steps - 1 - t], from_input[1])
            out["recurrent"] += h.transpose(0, 2, 1) @ from_state
            back = back * update + from_state @ recurrent.transpose(0, 2, 1)
        return out

    def train(self, codes: np.ndarray, labels: np.ndarray, steps: int = STEPS, rate: float = RATE) -> None:
        """Adam on random batches; ``codes`` has one text per column."""
        draw = np.random.default_rng(6)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = draw.integers(0, codes.shape[1], BATCH)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(codes[:, chosen], labels[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= (pace * (mean[k] / (1 - 0.9 ** step))
                                    / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def pooled(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mean probabilities over all bytes of each text; texts are consecutive and not empty."""
        starts = np.concatenate([[0], ends[:-1]])
        windows = -(-(ends - starts) // WINDOW)
        text = np.repeat(np.arange(len(ends)), windows)
        first = np.cumsum(windows) - windows
        begin = starts[text] + (np.arange(len(text)) - first[text]) * WINDOW
        length = np.minimum(WINDOW, ends[text] - begin)
        sums = np.zeros((len(text), len(self.languages)))
        place = np.arange(WINDOW)
        # Windows of like length run together, so short texts aren't padded much.
        order = np.argsort(length, kind="stable")
        for at in range(0, len(order), SIDE_BY_SIDE):
            rows = order[at:at + SIDE_BY_SIDE]
            steps = int(length[rows].max())
            where = np.minimum(begin[rows] + place[:steps, None], len(data) - 1)
            inside = place[:steps, None] < length[rows]
            codes = np.where(inside, data[where], 256)
            sums[rows] = np.einsum("tbl,tb->bl", self.probabilities(self.states(codes)),
                                   inside.astype(np.float32), optimize=True)
        return np.add.reduceat(sums, first) / (ends - starts)[:, None]


def train_network(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  snippets: int = SNIPPETS) -> ByteGru | None:
    """A network for the languages in ``labelled``, or None if there are none."""
    order = F.xxhash64(text)
    room = F.greatest(F.lit(1), F.length(text) - SNIPPET_CHARS)
    # At most ``snippets`` short pieces per language reach the calling program.
    rows = (labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
            .select(F.col(lang).alias("lang"), order.alias("h"),
                    F.substr(F.col(text), (F.pmod(order, room) + 1).cast("int"), F.lit(SNIPPET_CHARS)).alias("piece"))
            .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h", "piece")))
            .where(F.col("n") <= snippets).orderBy("lang", "n").collect())
    if not rows:
        return None
    network = ByteGru(sorted({r["lang"] for r in rows}))
    codes = np.full((SNIPPET_CHARS, len(rows)), 256, dtype=np.int64)
    for i, r in enumerate(rows):
        data = np.frombuffer(r["piece"].encode(), dtype=np.uint8)[:SNIPPET_CHARS]
        codes[:len(data), i] = data
    network.train(codes, np.array([network.languages.index(r["lang"]) for r in rows]))
    return network


def identify_languages(docs: DataFrame, network: ByteGru | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the pooled probability of that language."""
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found: list[tuple[str, float]] = []
            for run in slices(batch, 1 << 20):
                known = [t is not None and any(map(str.isalpha, t)) for t in run.to_pylist()]
                chosen = run.filter(pa.array(known))
                results = iter(())
                if len(chosen):
                    pooled = shared.value.pooled(*text_bytes(chosen))
                    best = pooled.argmax(axis=1)
                    results = zip(best.tolist(), pooled.max(axis=1).clip(0, 1).tolist(), strict=True)
                for k in known:
                    i, score = next(results) if k else (-1, 0.0)
                    found.append((shared.value.languages[i] if k else UNKNOWN, score))
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["lang_pred", "score"])

    return (docs.withColumn("_found", predict(F.col(text)))
            .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found"))
