"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of an n-gram binds those of its letters: each is rotated by its place in the
n-gram, then they are multiplied. A text's vector bundles, that is adds, the vectors of its n-grams, and a language's
prototype bundles those of its training texts. In so many dimensions random vectors are nearly at right angles, so the
cosine between a text and a prototype tells how far they use the same n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
NGRAM = 3
UNKNOWN = "und"
# letter vectors that a task keeps at hand, and n-gram vectors and texts that it handles together
KEPT_LETTERS, NGRAMS_AT_ONCE, TEXTS_AT_ONCE = 20_000, 4096, 128
# each training text adds the same weight, whatever its length
_WEIGHT = 1 << 24


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-cased letters, with one 0 before, between and after words."""
    spaced = "".join(c if c.isalpha() else " " for c in set(text))
    table = {ord(a): b for a, b in zip(set(text), spaced, strict=True) if a != b}
    words = " ".join(text.translate(table).lower().split())
    codes = np.frombuffer(f" {words} ".encode("utf-32-le"), "<u4").astype(np.int64) if words else np.empty(0, np.int64)
    return np.where(codes == 32, 0, codes)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct letter n-grams, three code points in one number, and how often each occurs."""
    codes = _letters(text)
    if not len(codes):
        return codes, codes
    grams = codes[: len(codes) - NGRAM + 1]
    for i in range(1, NGRAM):
        grams = (grams << 21) | codes[i : len(codes) - NGRAM + 1 + i]
    return np.unique(grams, return_counts=True)


class Bundler:
    """Adds up n-gram vectors. Letter vectors are computed when first seen."""

    def __init__(self, dimensions: int):
        self.dimensions, self.letters = dimensions, {}

    def _letter_vectors(self, codes: np.ndarray, place: int) -> np.ndarray:
        distinct, at = np.unique(codes, return_inverse=True)
        if len(self.letters) > KEPT_LETTERS:
            self.letters.clear()
        for code in distinct.tolist():
            if code not in self.letters:
                self.letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.float32), self.dimensions)
        return np.roll(np.stack([self.letters[code] for code in distinct.tolist()]), place, axis=1)[at]

    def ngram_vectors(self, grams: np.ndarray) -> np.ndarray:
        vectors = self._letter_vectors(grams & 0x1FFFFF, 0)
        for i in range(1, NGRAM):
            vectors *= self._letter_vectors(grams >> 21 * i & 0x1FFFFF, i)
        return vectors

    def bundle(self, bags: list[tuple[np.ndarray, np.ndarray]], owners: np.ndarray, rows: int) -> np.ndarray:
        """One vector for each of `rows` owners: the weighted sum over the n-grams of its bags. Whole-number weights give exact sums."""
        grams, weights = (np.concatenate(x) for x in zip(*bags, strict=True))
        owners = np.repeat(owners, [len(g) for g, _ in bags])
        distinct, at = np.unique(grams, return_inverse=True)
        out = np.zeros((rows, self.dimensions))
        for start in range(0, len(distinct), NGRAMS_AT_ONCE):
            part = distinct[start : start + NGRAMS_AT_ONCE]
            own = (at >= start) & (at < start + len(part))
            summed = np.bincount(owners[own] * len(part) + at[own] - start, weights[own], rows * len(part)).reshape(rows, -1)
            exact = np.float32 if np.abs(summed).sum(axis=1).max() < 1 << 24 else np.float64
            out += summed.astype(exact) @ self.ngram_vectors(part).astype(exact, copy=False)
        return out


def learn_prototypes(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A prototype of length one for each language, from all rows with a language and at least one letter.

    What reaches the driver has one row per language and dimension; the number of texts doesn't matter. Sums are of
    whole numbers, so the result doesn't depend on how the rows are spread over tasks.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundler, sums = Bundler(dimensions), {}
        for batch in batches:
            texts, languages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                bags = [ngram_counts(text) for text in texts[start : start + TEXTS_AT_ONCE]]
                known = [(bag, language) for bag, language in zip(bags, languages[start:], strict=False) if len(bag[0])]
                if known:
                    names = sorted({language for _, language in known})
                    weighted = [(grams, np.rint(counts * (_WEIGHT / counts.sum()))) for (grams, counts), _ in known]
                    vectors = bundler.bundle(weighted, np.array([names.index(language) for _, language in known]), len(names))
                    for language, vector in zip(names, vectors.astype(np.int64), strict=True):
                        sums[language] = sums.get(language, 0) + vector
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))], names=["language", "sums"])

    known = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    parts = known.select(text_column, F.col(language_column).cast("string")).mapInArrow(add, "language string, sums array<bigint>")
    rows = parts.select("language", F.posexplode("sums")).groupBy("language", "pos").agg(F.sum(F.col("col").cast("double")).alias("sum")).collect()
    prototypes = {language: np.zeros(dimensions) for language in sorted({r["language"] for r in rows})}
    for r in rows:
        prototypes[r["language"]][r["pos"]] = r["sum"]
    return {language: v / np.linalg.norm(v) for language, v in prototypes.items() if v.any()}


class Identifier:
    """The nearest prototype of each text."""

    def __init__(self, prototypes: dict[str, np.ndarray]):
        self.names = list(prototypes)
        self.matrix = np.array([prototypes[n] for n in self.names]) if prototypes else np.zeros((0, DIMENSIONS))
        self.bundler = Bundler(self.matrix.shape[1])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            bags = [ngram_counts(text or "") for text in texts[start : start + TEXTS_AT_ONCE]]
            known = [i for i, (grams, _) in enumerate(bags) if len(grams)]
            if known and self.names:
                vectors = self.bundler.bundle([bags[i] for i in known], np.arange(len(known)), len(known))
                cosines = vectors @ self.matrix.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
                for i, best, score in zip(known, cosines.argmax(axis=1).tolist(), cosines.max(axis=1).tolist(), strict=True):
                    languages[start + i], scores[start + i] = self.names[best], min(1.0, max(0.0, score))
        return languages, scores


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, language, score) of every row: the language with the nearest prototype and its cosine, from 0 to 1.

    Texts that are NULL or have no letter get 'und' and 0, as do all texts when nothing was learned. Ties go to the first language by
    name. Ids are returned as they are, repeated or NULL; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(prototypes)
        for batch in batches:
            languages, scores = identifier.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["id", "language", "score"])

    return docs.select(F.col(id_column).cast("bigint"), text_column).mapInArrow(predict, "id bigint, language string, score double")


def keep_identified(docs: DataFrame, prototypes: dict[str, np.ndarray], text_column: str = "text", language_column: str | None = None) -> DataFrame:
    """The rows of `docs` whose language `identify` tells; those that get 'und' go.

    With `language_column`, rows without a language there get the one that was told; known ones stay. Nothing else changes.
    When nothing was learned, no language can be told apart, and all texts with a letter stay as they are. Repeated rows are
    handled like others; an empty table gives an empty result.
    """
    place = docs.columns.index(text_column)
    fill = None if language_column is None else docs.columns.index(language_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(prototypes)
        for batch in batches:
            texts = batch.column(place).to_pylist()
            if not prototypes:
                yield batch.filter(pa.array([any(map(str.isalpha, text or "")) for text in texts], pa.bool_()))
                continue
            told = pa.array(identifier.predict(texts)[0], pa.string())
            if fill is not None:
                batch = batch.set_column(fill, batch.schema.field(fill), pc.coalesce(batch.column(fill), told.cast(batch.schema.field(fill).type)))
            yield batch.filter(pc.not_equal(told, UNKNOWN))

    return docs.mapInArrow(keep, docs.schema)
