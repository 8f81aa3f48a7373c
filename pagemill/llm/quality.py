"""Document quality from weak labels.

1. Several heuristic labellers look at each text and vote good, bad or nothing: each is right only on some
   kinds of junk, and they overlap.
2. Expectation-maximisation finds, from how all documents' votes agree, how accurate each labeller is and how
   common junk is.  It works on the counts of vote patterns, of which there are few whatever the corpus.
3. The posterior of each pattern labels a bounded sample of documents, and these train a linear scorer on hashed
   token shapes: what a word looks like with its letters replaced, whether it repeats the word before, and whether
   it lies in a stretch of text that repeats few words.
4. The scorer judges every document.

No hand-made quality labels are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.arrow_text import held, map_texts, text_key, texts
from pagemill.session import ensure_checkpoint_dir
from pagemill.sources.tables import read_table

GOOD, BAD, NOTHING = 1, 0, -1
#: Buckets of hashed token shapes and the number of documents that the scorer learns from.
BUCKETS, TRAINING_DOCUMENTS = 1 << 10, 8000
#: Added to a text's length where shares are taken, so that a few tokens are little evidence.
FEW_TOKENS = 10
#: Words are compared in stretches of this length, whatever the text's length; a stretch with a smaller share of
#: different words loops.
STRETCH, LEAST_VARIETY = 400, 0.2
#: Documents with a lower score are rejected.
LEAST_QUALITY = 0.5

#: Tokens that a worker remembers (about 250 bytes each).
KNOWN_TOKENS = 100_000

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")


def shape(token: str) -> str:
    """``Word,`` -> ``Xx,``; ``THE!!`` -> ``X!!``; ``a12`` -> ``x9``: what a token looks like."""
    letters = lambda m: "X" if (t := m[0]).isupper() and len(t) > 1 else "Xx" if t[0].isupper() else "x"
    return _DIGITS.sub("9", _LETTERS.sub(letters, token))[:24]


class _Shapes(dict):
    """token -> (bucket, has letters, is upper case, symbols beside . , ; : ' " ( ) -), remembered by a worker."""

    def __missing__(self, token: str) -> tuple[int, bool, bool, bool]:
        if len(self) >= KNOWN_TOKENS:
            self.clear()
        s = shape(token)
        has = "x" in s or "X" in s
        upper = "X" in s and "x" not in s and len(token) > 1
        found = (xxhash.xxh32_intdigest(s) % (BUCKETS - 2), has, upper, bool(re.search(r"[^\w\s.,;:'\"()\-?!]|!!", token)))
        self[token] = found
        return found


def describe(text: str) -> tuple[list[int], list[int], list[float]]:
    """A text's votes, and the buckets and shares of its token shapes; the last two buckets count looped and repeated tokens."""
    tokens = text.split()
    n = len(tokens)
    if not n:
        return [BAD] * len(LABELLERS), [], []
    found = list(map(held(_Shapes).__getitem__, tokens))
    buckets, letters, upper, symbols = zip(*found, strict=True)
    same = sum(a == b for a, b in zip(tokens, tokens[1:]))
    counts = np.bincount(buckets, minlength=BUCKETS)
    looped = 0
    for k in range(0, n, STRETCH):
        stretch = tokens[k : k + STRETCH] if k + STRETCH <= n else tokens[-STRETCH:]
        looped += min(STRETCH, n - k) * (len(set(stretch)) < LEAST_VARIETY * len(stretch))
    counts[BUCKETS - 2 :] = looped, same
    used = np.flatnonzero(counts)
    facts = {
        "letters": sum(letters) / n, "upper": sum(upper) / n, "symbols": sum(symbols) / n,
        "same": same / n, "looped": looped / n, "length": len(text) / n,
    }
    return [vote(facts) for vote in LABELLERS.values()], used.tolist(), (counts[used] / (n + FEW_TOKENS)).tolist()


def _between(bad: bool, good: bool) -> int:
    return BAD if bad else GOOD if good else NOTHING


#: Each labeller votes on simple facts of a text: shares of all tokens, and characters per token.
LABELLERS = {
    "symbols": lambda f: _between(f["symbols"] > 0.15, f["symbols"] < 0.05),
    "capitals": lambda f: _between(f["upper"] > 0.25, f["upper"] < 0.08),
    "repeats": lambda f: _between(f["same"] > 0.15, f["same"] < 0.05),
    "words": lambda f: _between(f["letters"] < 0.7, f["letters"] > 0.93),
    "variety": lambda f: _between(f["looped"] > 0.5, f["looped"] < 0.1),
    "spacing": lambda f: _between(not 2 < f["length"] < 14, 4 < f["length"] < 9),
}


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The posterior that a pattern's documents are good, by expectation-maximisation.

    ``patterns`` holds a vote of each labeller a row, and ``counts`` its documents.  Each labeller has its own
    chances of each vote on good and on bad documents; given the truth, votes are taken as independent.  It
    starts from the share of good votes, so "good" stays what the labellers mean by it.
    """
    votes = np.stack([patterns == v for v in (BAD, GOOD, NOTHING)], axis=2).astype(float)
    cast = votes[:, :, :2].sum(axis=(1, 2))
    # Junk of one kind is seen by few labellers: a bad vote weighs as much as three good ones.
    bad = 3 * votes[:, :, 0].sum(axis=1)
    good = np.where(cast > 0, (votes[:, :, 1].sum(axis=1) + 1) / (bad + votes[:, :, 1].sum(axis=1) + 1.5), 0.5)
    for _ in range(rounds):
        share = (counts @ good + 1) / (counts.sum() + 2)
        chances = [(np.einsum("p,plv->lv", counts * w, votes) + 0.5) / ((counts * w).sum() + 1.5) for w in (1 - good, good)]
        bad_, good_ = (np.einsum("plv,lv->p", votes, np.log(c)) for c in chances)
        new = 1 / (1 + np.exp(np.clip(bad_ + np.log(1 - share) - good_ - np.log(share), -50, 50)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def train_scorer(rows: Iterable[tuple[list[int], list[float], float]], steps: int = 400) -> np.ndarray:
    """Weights and, last, the bias of a logistic scorer that fits the posteriors."""
    rows = list(rows)
    x = np.zeros((len(rows), BUCKETS + 1))
    for i, (buckets, shares, _) in enumerate(rows):
        x[i, buckets] = np.sqrt(shares)
    x[:, -1] = 1
    y = np.array([r[2] for r in rows])
    w = ahead = np.zeros(BUCKETS + 1)
    for k in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50))) - y) / len(rows) + 1e-5 * ahead
        new = ahead - 2 * slope
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def _scored(docs: DataFrame) -> DataFrame:
    """The columns of ``score_quality`` and ``text_key`` of each row."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        votes, buckets, shares = zip(*map(describe, texts(batch)), strict=True)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "votes": pa.array(votes, pa.list_(pa.int32())),
            "buckets": pa.array(buckets, pa.list_(pa.int32())), "shares": pa.array(shares, pa.list_(pa.float64())),
        })

    ensure_checkpoint_dir(docs.sparkSession)
    described = map_texts(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text"), run,
        "doc_id long, text_key binary, votes array<int>, buckets array<int>, shares array<double>",
    ).checkpoint()
    blank = F.size("buckets") == 0
    found = described.filter(~blank).groupBy("votes").count().collect()  # at most 3^6 patterns
    if not found:
        return described.select("doc_id", "text_key", F.lit(0.0).alias("quality"), F.lit(False).alias("keep"), F.lit(0.0).alias("weak_quality"))
    good = fit_labellers(np.array([r.votes for r in found]), np.array([r["count"] for r in found], float))
    posterior = {tuple(r.votes): float(p) for r, p in zip(found, good, strict=True)}
    # A hash limit that about so many documents pass: only they leave their tasks.
    limit = int(min(1, TRAINING_DOCUMENTS / sum(r["count"] for r in found)) * 2**32)
    sample = described.filter(~blank & (F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(2**32)) < limit)).collect()
    weights = train_scorer((r.buckets, r.shares, posterior[tuple(r.votes)]) for r in sample)

    w = F.array(*map(F.lit, weights.tolist()))
    total = F.aggregate(
        F.zip_with("buckets", "shares", lambda b, s: F.element_at(w, b + 1) * F.sqrt(s)), F.lit(float(weights[-1])), lambda a, b: a + b
    )
    pattern = F.create_map(*(x for k, p in posterior.items() for x in (F.lit(",".join(map(str, k))), F.lit(p))))
    weak = F.element_at(pattern, F.array_join(F.col("votes").cast("array<string>"), ","))
    scored = described.select(
        "doc_id", "text_key",
        F.when(blank, 0.0).otherwise(1 / (1 + F.exp(-total))).alias("quality"),
        F.when(blank, 0.0).otherwise(weak).alias("weak_quality"),
    )
    return scored.select("doc_id", "text_key", "quality", (F.col("quality") >= LEAST_QUALITY).alias("keep"), "weak_quality")


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1), ``keep``, and ``weak_quality``, the labellers' posterior, of each row.

    A null, empty or blank text has quality 0 and isn't kept.  An empty table gives an empty result.
    """
    return _scored(docs).drop("text_key")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of all ``documents``."""
    return score_quality(read_table(spark, root, "documents"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Documents of sufficient quality.  Each row is judged by its own text, whether its id is missing or shared."""
    kept = _scored(docs).filter("keep").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = (text_key() == F.col("_key")) & F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
    return docs.join(kept, same, "left_semi").select(*docs.columns)
