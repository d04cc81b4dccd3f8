"""A small causal self-attention model over subword ids, trained and run in numpy.

The next id is predicted in two steps: its class from the context, then the id
from its share of the class in the whole corpus. The class comes from one layer
of attention over the ids before it. Texts are read in context windows of two
strides that overlap by one, and each window scores only its second stride, so
every id is scored once, with at least one stride of context.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np

STRIDE = 8
SIZE = 16
CLASSES = 32
#: Groups of ids that tell what an id follows.
GROUPS = 64
WINDOWS_AT_ONCE = 1024
_distance = np.arange(STRIDE)[:, None] + STRIDE - np.arange(2 * STRIDE)[None, :]


def _power(x: np.ndarray) -> np.ndarray:
    """(1 + x / 64) ** 64 in place, at a third of the cost of the exponential that it stands for.

    Any positive function gives shares that sum to one, so scores stay probabilities.
    """
    x *= np.float32(1 / 64)
    x += np.float32(1)
    np.maximum(x, np.float32(0.3), out=x)
    for _ in range(6):
        np.multiply(x, x, out=x)
    return x


def _sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays; a product is faster than numpy's sum for short rows."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], np.float32)).reshape(*x.shape[:-1], 1)


def _windows(x: np.ndarray) -> np.ndarray:
    """Each stride but the first behind the one before it, as a view: neighbours share their memory."""
    return np.lib.stride_tricks.as_strided(x, (len(x) - 1, 2 * x.shape[1], x.shape[2]), x.strides, writeable=False)


def lay_out(texts: list[np.ndarray], start_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs in rows of one stride, the rows to score and the ids they predict (-1: none).

    Every text begins with a row of start ids, which gives its first ids a context.
    """
    rows = np.array([-(-len(t) // STRIDE) + 1 for t in texts], np.int64)
    inputs = np.full(int(rows.sum()) * STRIDE, start_id, np.int64)
    targets = np.full(len(inputs), -1, np.int64)
    for t, row in zip(texts, (np.cumsum(rows) - rows).tolist()):
        at = (row + 1) * STRIDE
        targets[at : at + len(t)] = t
        inputs[at + 1 : at + len(t)] = t[:-1]
    first = np.zeros(len(inputs) // STRIDE, bool)
    first[np.cumsum(rows) - rows] = True
    scored = np.flatnonzero(~first)
    return inputs.reshape(-1, STRIDE), scored, targets.reshape(-1, STRIDE)[scored]


def _rows(texts: list[np.ndarray], start_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs in rows of one stride and the ids that each row predicts (-1: none)."""
    inputs, scored, wanted = lay_out(texts, start_id)
    targets = np.full(inputs.shape, -1, np.int64)
    targets[scored] = wanted
    return inputs, targets


def follower_cells(texts: list[np.ndarray], start_id: int, vocabulary: int) -> np.ndarray:
    """For every id a cell of the table (id, group of the id before it), as one number."""
    after = np.concatenate(texts)
    before = np.concatenate(([start_id], after[:-1]))
    before[np.cumsum([0, *(len(t) for t in texts[:-1])])] = start_id
    return after * GROUPS + np.random.default_rng(1).integers(0, GROUPS, vocabulary)[before]


def token_classes(followers: np.ndarray) -> np.ndarray:
    """Class of each id from the table of ``follower_cells`` counts: ids that follow similar ids are put together (k-means)."""
    vocabulary, width = followers.shape
    shape = followers.astype(np.float32)
    seen = np.flatnonzero(shape.sum(axis=1) >= 5)
    classes = np.arange(vocabulary) % CLASSES
    if len(seen) <= CLASSES:
        return classes
    weight = shape[seen].sum(axis=1)
    points = np.sqrt(shape[seen] / weight[:, None])
    centres = points[np.argsort(-weight)[:CLASSES]]
    for _ in range(12):
        own = (points @ centres.T).argmax(axis=1)
        sums = np.stack([np.bincount(own, points[:, d] * weight, CLASSES) for d in range(width)], axis=1)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres).astype(np.float32)
    classes[seen] = own
    return classes


#: The fitted arrays of a model. Each fills whole rows of SIZE numbers; the first has a row per id.
WEIGHTS = ("vectors", "query", "key", "value", "near", "output", "bias")


@dataclass
class AttentionModel:
    vectors: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    near: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    classes: np.ndarray
    #: log10 share of each id in its class.
    in_class: np.ndarray
    start_id: int
    #: Running squares of the gradients, with which training goes on.
    squares: dict[str, np.ndarray] = field(default_factory=dict)

    def _mask(self) -> np.ndarray:
        return np.where(_distance >= 0, self.near[np.maximum(_distance, 0)], np.float32(-1e9))

    def rows(self) -> np.ndarray:
        """All fitted weights as rows of one table."""
        return np.concatenate([getattr(self, k).reshape(-1, SIZE) for k in WEIGHTS])

    def with_rows(self, rows: np.ndarray) -> AttentionModel:
        """The same model with other weights."""
        ends = np.cumsum([getattr(self, k).size // SIZE for k in WEIGHTS])
        parts = np.split(rows.astype(np.float32), ends[:-1])
        return replace(self, **{k: part.reshape(getattr(self, k).shape) for k, part in zip(WEIGHTS, parts)})

    def log10_chances(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of every id of the texts, in their order."""
        if not texts:
            return np.empty(0, np.float32)
        inputs, targets = _rows(texts, self.start_id)
        chances = []
        mask = self._mask()
        keys, values = self.vectors @ self.key, self.vectors @ self.value
        ones = np.ones(2 * STRIDE, np.float32)
        for a in range(1, len(inputs), WINDOWS_AT_ONCE):
            now, ids = inputs[a - 1 : a + WINDOWS_AT_ONCE], targets[a : a + WINDOWS_AT_ONCE].reshape(-1)
            # Whole rows are copied faster by take than by an index.
            k, v, x = keys.take(now, axis=0), values.take(now, axis=0), self.vectors.take(now[1:], axis=0)
            q = (x.reshape(-1, SIZE) @ self.query).reshape(x.shape)
            weights = q @ _windows(k).transpose(0, 2, 1)
            weights += mask
            _power(weights)
            mixed = weights @ _windows(v)
            mixed /= (weights.reshape(-1, 2 * STRIDE) @ ones).reshape(len(x), STRIDE, 1)
            mixed += x
            logits = mixed.reshape(-1, SIZE) @ self.output
            logits += self.bias
            _power(logits)
            right = logits[np.arange(len(ids)), self.classes[ids]]
            chance = np.log10(right / (logits @ np.ones(CLASSES, np.float32))) + self.in_class[ids]
            chances.append(chance[ids >= 0])
        return np.concatenate(chances)


class Training:
    """Weights that are being fitted, with the running squares of their gradients."""

    def __init__(self, model: AttentionModel):
        self.model = replace(model, **{k: getattr(model, k).copy() for k in WEIGHTS})
        self.squares = {k: model.squares[k].copy() if model.squares else np.full_like(getattr(model, k), 1e-6) for k in WEIGHTS}
        self.random = np.random.default_rng(2)

    def learn(self, texts: list[np.ndarray], rate: float, most: int = 512) -> None:
        """One pass over the texts, in at least 64 batches of windows that follow each other, and at ``most`` so many windows each."""
        inputs, targets = _rows(texts, self.model.start_id)
        batch = min(most, len(inputs) // 64 + 1)
        starts = np.arange(1, len(inputs), batch)
        for a in self.random.permutation(starts).tolist():
            self._step(inputs[a - 1 : a + batch], targets[a : a + batch].reshape(-1), rate)

    def _step(self, context: np.ndarray, wanted: np.ndarray, rate: float) -> None:
        """Fit to the ids wanted from the second stride on; each stride is context for itself and the next one."""
        p, squares = {k: getattr(self.model, k) for k in WEIGHTS}, self.squares
        flat = lambda t: t.reshape(-1, SIZE)
        c = p["vectors"].take(context, axis=0)
        x = c[1:]
        project = lambda t, name: (flat(t) @ p[name]).reshape(t.shape)
        q, k, v = project(x, "query"), project(c, "key"), project(c, "value")
        keys, values = _windows(k), _windows(v)
        w = q @ keys.transpose(0, 2, 1)
        w += self.model._mask()
        _power(w)
        w /= _sums(w)
        h = w @ values
        h += x
        error = flat(h) @ p["output"]
        error += p["bias"]
        _power(error)
        error /= _sums(error)
        error[np.arange(len(wanted)), self.model.classes[wanted]] -= 1
        error[wanted < 0] = 0
        error /= np.float32(max(1, np.count_nonzero(wanted >= 0)))
        g = {"output": flat(h).T @ error, "bias": np.ones(len(error), np.float32) @ error}
        dh = (error @ p["output"].T).reshape(h.shape)
        ds = dh @ values.transpose(0, 2, 1)
        ds -= _sums(ds * w)
        ds *= w

        def back(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
            """What the strides get back as context of the next one and of themselves."""
            both = weights.transpose(0, 2, 1) @ rows
            found = np.empty_like(c)
            found[:-1], found[-1] = both[:, :STRIDE], 0
            found[1:] += both[:, STRIDE:]
            return found

        dv, dk = back(w, dh), back(ds, q)
        dq = ds @ keys
        g |= {"query": flat(x).T @ flat(dq), "key": flat(c).T @ flat(dk), "value": flat(c).T @ flat(dv)}
        allowed = _distance >= 0
        g["near"] = np.bincount(_distance[allowed], ds.sum(axis=0)[allowed], 2 * STRIDE).astype(np.float32)
        dc = (flat(dk) @ p["key"].T).reshape(c.shape)
        dc += (flat(dv) @ p["value"].T).reshape(c.shape)
        dh += (flat(dq) @ p["query"].T).reshape(x.shape)
        dc[1:] += dh
        # Short numbers are sorted by their digits, which is much faster.
        by_id = np.argsort(context.astype(np.min_scalar_type(len(p["vectors"]))), axis=None, kind="stable")
        ids = context.reshape(-1)[by_id]
        first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
        ids, dvectors = ids[first], np.add.reduceat(flat(dc).take(by_id, axis=0), first, axis=0)
        for name, grad in g.items():
            squares[name] = 0.99 * squares[name] + 0.01 * grad**2
            p[name] -= rate * grad / np.sqrt(squares[name] + 1e-10)
        squares["vectors"][ids] = own = 0.95 * squares["vectors"].take(ids, axis=0) + 0.05 * dvectors**2
        p["vectors"][ids] -= rate * dvectors / np.sqrt(own + 1e-10)


def train_attention(
    texts: list[np.ndarray], counts: np.ndarray, start_id: int, epochs: int = 2, rate: float = 0.02, followers: np.ndarray | None = None
) -> AttentionModel:
    """Fit on some texts; ``counts`` holds how often each id occurs in the whole corpus, ``followers`` what it follows there."""
    random = np.random.default_rng(2)
    texts = [t for t in texts if len(t)] or [np.array([start_id])]
    if followers is None:
        cells = follower_cells(texts, start_id, len(counts))
        followers = np.bincount(cells, minlength=len(counts) * GROUPS).reshape(-1, GROUPS)
    classes = token_classes(followers)
    smooth = counts + 0.1
    share = np.bincount(classes, smooth, CLASSES)
    draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    training = Training(AttentionModel(
        vectors=draw(len(counts), SIZE), query=draw(SIZE, SIZE), key=draw(SIZE, SIZE), value=draw(SIZE, SIZE),
        near=np.zeros(2 * STRIDE, np.float32), output=draw(SIZE, CLASSES),
        bias=np.log(np.maximum(share, 0.1) / share.sum()).astype(np.float32),
        classes=classes, in_class=np.log10(smooth / share[classes]).astype(np.float32), start_id=start_id,
    ))
    for _ in range(epochs):
        training.learn(texts, rate, most=128)
        rate /= 3
    return replace(training.model, squares=training.squares)
