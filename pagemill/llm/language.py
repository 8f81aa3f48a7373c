"""Language identification by cross-parsing.

A language is a sample of labelled text.  Another text is parsed greedily into the longest phrases that occur
somewhere in the sample; text of the same language needs few long phrases.  A phrase costs log2(sample length)
bits, its place in the sample, which makes samples of different lengths comparable.  The cheapest language wins.

A suffix automaton has a path for every string of its sample.  Its missing steps are filled in with the step
from the start, marked as the end of a phrase, so that parsing is one table look-up for each character.  Many
texts and all languages are stepped side by side as one array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.arrow_text import held, map_texts, texts
from pagemill.sources.tables import read_table

#: The sample of a language: this many labelled documents, and characters from each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 50, 800
#: Long texts are parsed in stretches; each may cut one phrase in two, for every language alike.
STRETCH = 512
UNKNOWN = "und"
#: Documents with a lower score are rejected as not clearly of one language.
LEAST_SCORE = 0.3
#: Documents of each language, outside its sample, that show how many bits a letter takes in a known language.
CHECKED_DOCUMENTS = 20
#: A text in a language without a sample takes about twice as many bits.  A document may take so many times the usual ones,
#: and some more, as a few names are much of a short text.
MOST_BITS, SPARE_BITS = 1.7, 60


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a sequence; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new, p = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return steps


class CrossParser:
    """Parses texts against the samples of several languages at once."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        letters = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
        self.width = len(letters) + 2
        # 0: anything but letters, which separates words; 1: letters that no sample has.
        self.code = np.zeros(0x110000, np.uint16)
        for c in range(0x110000):
            if chr(c).isalpha():
                self.code[c] = 1
        for i, letter in enumerate(letters):
            self.code[ord(letter)] = i + 2
            if len(letter.upper()) == 1:
                self.code[ord(letter.upper())] = i + 2
        tables, base, self.starts, self.bits = [], 0, [], []
        for _, text in samples:
            codes = self.codes(text)
            steps = suffix_automaton(codes.tolist())
            table = np.full((len(steps), self.width), -1, np.int64)
            for state, row in enumerate(steps):
                table[state, list(row)] = list(row.values())
            again = np.where(table[0] >= 0, table[0], 0)
            # A look-up gives twice the next row's place in the common table, plus 1 where a phrase ended.
            table = np.where(table >= 0, 2 * self.width * (table + base), 2 * self.width * (again + base) + 1)
            tables.append(table.ravel())
            self.starts.append(self.width * base)
            self.bits.append(np.log2(max(2, len(codes))))
            base += len(steps)
        self.table = np.concatenate(tables).astype(np.int32 if 2 * self.width * base < 2**31 else np.int64)

    def codes(self, text: str) -> np.ndarray:
        """Letter codes, with each run of other characters as one separator."""
        found = self.code[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        return found[np.append(True, (found[1:] != 0) | (found[:-1] != 0))] if len(found) else found

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text (as codes) needs in each language: an array of languages by texts."""
        cuts = [(i, t[k : k + STRETCH]) for i, t in enumerate(texts) for k in range(0, len(t), STRETCH)]
        cuts.sort(key=lambda x: -len(x[1]))
        total = np.zeros((len(self.languages), len(texts)), np.int64)
        if not cuts:
            return total
        lengths = np.array([len(t) for _, t in cuts])
        block = np.zeros((STRETCH, len(cuts)), np.int32)
        for k, (_, t) in enumerate(cuts):
            block[: len(t), k] = t
        state = np.repeat(np.array(self.starts, self.table.dtype)[:, None], len(cuts), axis=1)
        ended = np.ones((len(self.languages), len(cuts)), np.int32)  # the last phrase has no end mark
        for at in range(lengths[0]):
            n = int(np.searchsorted(-lengths, -at, side="left"))  # stretches that are longer than `at`
            step = self.table.take(state[:, :n] + block[at, :n])
            ended[:, :n] += step & 1
            state[:, :n] = step >> 1
        owner = np.array([i for i, _ in cuts])
        for k in range(len(self.languages)):
            total[k] = np.bincount(owner, ended[k], len(texts))
        return total

    def classify(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The cheapest language of each text and how sure that is, 0 to 1.

        The score is the language's share when each language weighs 2^-bits.  Ties go to the first language
        by name.  A text without a letter gets ``und`` and 0.
        """
        return self.measure(texts)[:2]

    def measure(self, texts: list[str]) -> tuple[list[str], list[float], np.ndarray, np.ndarray]:
        """As ``classify``, with the bits that each text takes in its language and its number of letters."""
        codes = [self.codes(t) for t in texts]
        bits = self.phrases(codes) * np.array(self.bits)[:, None]
        best = bits.argmin(axis=0)
        share = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
        known = [bool(c.any()) for c in codes]
        return (
            [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
            [float(s) if k else 0.0 for s, k in zip(share, known, strict=True)],
            bits.min(axis=0),
            np.array([np.count_nonzero(c) for c in codes]),
        )


def _drawn(labelled: DataFrame, documents: int) -> dict[str, list[str]]:
    """The starts of so many documents of every value of ``lang``, drawn by a hash of their ids."""
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in labelled.filter("lang is not null").groupBy("lang").count().collect()}  # one row a language
    if not counts:
        return {}
    # A hash limit for each language lets a few times as many documents pass as are drawn, so few leave their tasks.
    limits = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1, 8 * documents / n) * 2**32))))
    few = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < F.element_at(limits, F.col("lang")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "start")
    starts = few.select("lang", "doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("start"))
    starts = starts.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= documents)
    rows = starts.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("n", "start"))).alias("found")).collect()
    return {r.lang: [x.start for x in r.found] for r in sorted(rows)}


def _samples(drawn: dict[str, list[str]]) -> tuple[tuple[str, str], ...]:
    return tuple((lang, "\n".join(starts[:SAMPLE_DOCUMENTS])) for lang, starts in drawn.items())


def language_samples(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """(language, text) of every value of ``lang``, from a bounded number of its documents.

    At most ``SAMPLE_DOCUMENTS`` x ``SAMPLE_CHARS`` characters of a language reach the driver.
    """
    return _samples(_drawn(labelled, SAMPLE_DOCUMENTS))


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, from their ``text`` alone.

    A null text, one without letters, and any text where there are no samples get ``und`` and 0.  Columns
    of these names are replaced.
    """
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if not samples:
        return docs.select(*others, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages, scores = held(CrossParser, samples).classify(texts(batch))
        arrays = [*(batch.column(c) for c in others), pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
        return pa.RecordBatch.from_arrays(arrays, names=[*others, "lang_pred", "score"])

    schema = docs.select(*others, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return map_texts(docs.select(*others), run, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fixed quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all ``documents``, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    samples = language_samples(docs.filter(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents whose language is clear and known from labelled ones; the columns stay as they are.

    A text counts as known if it takes about as few bits a letter as other labelled documents do.  Null texts and
    those without letters go.  Without labelled documents there is nothing to reject by, and all stay.
    """
    drawn = _drawn(docs.filter(~held_out(F.col("doc_id"))), SAMPLE_DOCUMENTS + CHECKED_DOCUMENTS)
    if not drawn:
        return docs
    samples = _samples(drawn)
    checked = [t for starts in drawn.values() for t in starts[SAMPLE_DOCUMENTS:]]
    _, _, bits, letters = CrossParser(samples).measure(checked)
    usual = float(np.median(bits / np.maximum(1, letters))) if checked else np.inf  # too few documents to tell

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, scores, bits, letters = held(CrossParser, samples).measure(texts(batch))
        known = (letters > 0) & (bits <= MOST_BITS * usual * np.maximum(1, letters) + SPARE_BITS)
        return batch.filter(pa.array(known & (np.array(scores) >= LEAST_SCORE)))

    return map_texts(docs, run, docs.schema)
