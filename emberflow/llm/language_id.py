"""Language identification with one character model per language.

Each model is a trigram model over the letters of words with interpolated Kneser-Ney smoothing: a fixed part of each
count goes to the shorter context, where a letter weighs by the number of different contexts it follows rather than by how
often it occurs. A text gets the language whose model needs the fewest bits per letter.

Words are scored on their own, so each distinct word of a batch is looked up once. The trigrams of all languages
share one hash table with a column per language.

What a trigram needs from shorter contexts all has the same middle letter, apart from the table of single letters. So the models
can be split by middle letter without a loss. Every task holds the most used ones. If there are more, which takes scripts
with very many letters, the other trigrams of the texts are looked up by a join.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.llm.batches import Columns, map_columns, sparing
from emberflow.llm.gram_table import GramTable
from emberflow.sources.tables import materialize

MOST_GRAMS = 1 << 20
UNKNOWN = "und"
_DISCOUNT = 0.75
_WORD = re.compile(r"[^\W\d_]+")
_MASK = (1 << 21) - 1
_STRETCH_CHARS = 2_000_000


def _stretches(texts: Iterable[str | None]) -> Iterator[tuple[int, int]]:
    """Begin and end of successive texts of some million characters together, or of one longer text."""
    begin, size, end = 0, 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text or "") + 50
        if size >= _STRETCH_CHARS:
            yield begin, end
            begin, size = end, 0
    if begin < end:
        yield begin, end


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed trigrams of "  word " for all words, and each one's word number."""
    points = np.frombuffer(("  " + "   ".join(words) + " ").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    packed = (points[:-2] << np.uint64(42)) | (points[1:-1] << np.uint64(21)) | points[2:]
    lengths = np.array([len(w) + 1 for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    # Two trigrams between words belong to neither.
    return packed[np.arange(len(owner)) + 2 * owner], owner


def _middle(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(21)) & np.uint64(_MASK)


@dataclass
class LanguageModels:
    """Natural-log probabilities of trigrams per language, with what shorter contexts need."""

    languages: list[str]
    table: GramTable
    log_p: np.ndarray  # trigram x language
    contexts: GramTable
    left: np.ndarray  # share that a context leaves to the shorter one; 1 where it is unknown
    pairs: GramTable
    pair_p: np.ndarray  # probability of the last letter given the one before
    middles: GramTable
    middle_left: np.ndarray
    letters: GramTable
    letter_p: np.ndarray
    usual: np.ndarray  # bits a letter needs in the language's own text: mean and deviation
    spread: np.ndarray
    elsewhere: np.ndarray  # middle letters whose trigrams are in ``rest``
    rest: DataFrame | None = None  # ``lang``, ``gram``, ``n`` and ``part``, which has all trigrams of its middle letters
    parts: int = 1

    def _backed_off(self, grams: np.ndarray) -> np.ndarray:
        """Log probabilities of trigrams that no language has."""
        def look(table: GramTable, values: np.ndarray, keys: np.ndarray, other: float) -> np.ndarray:
            at = table.find(keys)
            return np.where((at >= 0)[:, None], values[at], other)

        mask = np.uint64(_MASK)
        letter = look(self.letters, self.letter_p, grams & mask, 0.0) + 1e-7
        pair = look(self.pairs, self.pair_p, grams & np.uint64((1 << 42) - 1), 0.0)
        middle = look(self.middles, self.middle_left, (grams >> np.uint64(21)) & mask, 1.0)
        pair = np.where(pair > 0, pair, middle * letter)
        return np.log(look(self.contexts, self.left, grams >> np.uint64(21), 1.0) * pair)

    def score_grams(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each trigram per language."""
        at = self.table.find(grams)
        scores = self.log_p[at]
        if (missing := np.flatnonzero(at < 0)).size:
            scores[missing] = self._backed_off(grams[missing])
        return scores

    def score_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word per language, and its number of letters, its end included."""
        grams, owner = _trigrams(words)
        scores = self.score_grams(grams)
        if len(self.elsewhere):
            scores[np.isin(_middle(grams), self.elsewhere)] = 0
        sums = np.stack([np.bincount(owner, scores[:, k], minlength=len(words)) for k in range(len(self.languages))], 1)
        return sums, np.bincount(owner, minlength=len(words))


def _smoothed(keys: np.ndarray, counts: np.ndarray, context: np.ndarray):
    """Discounted shares of counts (gram x language) in their contexts, the contexts, and the share each leaves over."""
    contexts, owner = np.unique(context, return_inverse=True)
    total, kinds = np.zeros((len(contexts), counts.shape[1])), np.zeros((len(contexts), counts.shape[1]))
    np.add.at(total, owner, counts)
    np.add.at(kinds, owner, counts > 0)
    known = total > 0
    left = np.where(known, _DISCOUNT * kinds / np.where(known, total, 1), 1.0)
    return np.maximum(counts - _DISCOUNT, 0) / np.where(known, total, 1)[owner], contexts, left, left[owner]


def _by_language(rows: pa.Table, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ``gram``, and their ``n`` by language."""
    keys, row = np.unique(rows["gram"].to_numpy().astype(np.uint64), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    counts[row, np.searchsorted(languages, rows["lang"].to_pylist())] = rows["n"].to_numpy()
    return keys, counts


def build_models(rows: pa.Table, languages: list[str], letters: np.ndarray, letter_p: np.ndarray) -> tuple[LanguageModels, np.ndarray]:
    """Models from all counts of packed trigrams with certain middle letters, and what ``_usual`` adds up."""
    keys, counts = _by_language(rows, languages)
    mask = np.uint64(_MASK)

    def continued(keys: np.ndarray, counts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Shorter grams, counted by the number of different letters before them."""
        shorter, owner = np.unique(keys & np.uint64((1 << bits) - 1), return_inverse=True)
        kinds = np.zeros((len(shorter), counts.shape[1]))
        np.add.at(kinds, owner, counts > 0)
        return shorter, kinds

    pairs, pair_counts = continued(keys, counts, 42)
    pair_p, middles, middle_left, left = _smoothed(pairs, pair_counts, pairs >> np.uint64(21))
    pair_p = pair_p + left * (letter_p[np.searchsorted(letters, pairs & mask)] + 1e-7)
    p, contexts, context_left, left = _smoothed(keys, counts, keys >> np.uint64(21))
    log_p = np.log(p + left * pair_p[np.searchsorted(pairs, keys & np.uint64((1 << 42) - 1))])
    none = np.zeros(0)
    return LanguageModels(
        languages, GramTable(keys), log_p, GramTable(contexts), context_left, GramTable(pairs), pair_p,
        GramTable(middles), middle_left, GramTable(letters), letter_p, none, none, none,
    ), np.stack([counts.sum(axis=0), -(counts * log_p).sum(axis=0), (counts * log_p**2).sum(axis=0)])


def _usual(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation from the number of letters, the sum of their costs and that of the squares."""
    mean, square = sums[1:] / np.maximum(1, sums[0])
    return mean, np.sqrt(np.maximum(0, square - mean**2))


def train(docs: DataFrame, text_col: str = "text", language_col: str = "lang", most_grams: int = MOST_GRAMS) -> LanguageModels | None:
    """Models of all values of ``language_col``, from all rows with a text and a language; None if there are none.

    Every task holds the trigrams of the most used middle letters, up to the letter that reaches ``most_grams`` rows. The others
    count as much, but are looked up by a join.
    """

    def count(batches: Iterator[Columns]) -> Iterator[Columns]:
        stretches = (zip(b["text"][i:j], b["lang"][i:j], strict=True) for b in batches for i, j in _stretches(b["text"]))
        for stretch in stretches:
            words: dict[str, Counter] = {}
            for text, language in stretch:
                words.setdefault(language, Counter()).update(_WORD.findall(text.lower()))
            for language, counted in words.items():
                if counted:
                    grams, owner = _trigrams(list(counted))
                    keys, row = np.unique(grams, return_inverse=True)
                    n = np.bincount(row, np.fromiter(counted.values(), np.float64)[owner])
                    yield {"lang": [language] * len(keys), "gram": keys.astype(np.int64), "n": n.astype(np.int64)}

    rows = docs.select(F.col(text_col).alias("text"), F.col(language_col).cast("string").alias("lang")).dropna()
    counts = map_columns(rows, count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    middle = F.shiftright("gram", 21).bitwiseAND(F.lit(_MASK))
    counts = materialize(counts, "letter-grams").withColumn("middle", middle)
    # One row per letter, or per letter and language.
    sizes = counts.groupBy("middle").agg(F.count("*").alias("size"), F.sum("n").alias("uses")).orderBy(F.desc("uses"), "middle").toArrow()
    if not sizes.num_rows:
        return None
    pairs = counts.select("lang", F.col("gram").bitwiseAND(F.lit((1 << 42) - 1)).alias("pair")).distinct()
    ends = pairs.groupBy("lang", F.col("pair").bitwiseAND(F.lit(_MASK)).alias("gram")).agg(F.count("*").alias("n")).toArrow()
    languages = sorted(set(ends["lang"].to_pylist()))
    letters, letter_counts = _by_language(ends, languages)
    letter_p = letter_counts / letter_counts.sum(axis=0)
    size = sizes["size"].to_numpy()
    far = np.cumsum(size) - size >= most_grams
    if not far.any():
        models, sums = build_models(counts.toArrow(), languages, letters, letter_p)
        return replace(models, **dict(zip(("usual", "spread"), _usual(sums), strict=True)))
    elsewhere = sizes["middle"].to_numpy()[far]
    others = docs.sparkSession.createDataFrame([(m,) for m in elsewhere.tolist()], "middle bigint")
    parts = 1 + 2 * int(size[far].sum()) // most_grams
    rest = counts.join(others, "middle").select("lang", "gram", "n", _part(parts))
    models, sums = build_models(counts.join(others, "middle", "left_anti").toArrow(), languages, letters, letter_p)

    def add_up(rows: pa.Table) -> pa.Table:
        return pa.table({"place": np.arange(3 * len(languages)), "value": build_models(rows, languages, letters, letter_p)[1].ravel()})

    added = rest.groupBy("part").applyInArrow(add_up, "place bigint, value double").groupBy("place").agg(F.sum("value")).orderBy("place")
    usual, spread = _usual(sums + np.array([r[1] for r in added.collect()]).reshape(3, -1))
    return replace(models, usual=usual, spread=spread, elsewhere=elsewhere.astype(np.uint64), rest=rest, parts=parts)


def _part(parts: int) -> Column:
    """Number of the part that has the middle letter of ``gram``."""
    return F.pmod(F.xxhash64(F.shiftright("gram", 21).bitwiseAND(F.lit(_MASK))), F.lit(parts)).alias("part")


def _look_up(texts: DataFrame, models: LanguageModels, shared: Broadcast) -> DataFrame:
    """``_row`` and ``_far``: log probability per language of the trigrams in ``models.rest``, for each text that has any."""
    languages = models.languages

    def find(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            for row, text in zip(batch["_row"], batch["text"], strict=True):
                if words := _WORD.findall(text.lower()):
                    grams, _ = _trigrams(words)
                    grams, n = np.unique(grams[np.isin(_middle(grams), shared.value.elsewhere)], return_counts=True)
                    yield {"_row": [row] * len(grams), "gram": grams.astype(np.int64), "n": n}

    letters, letter_p = models.letters, models.letter_p

    def score(rows: pa.Table, asked: pa.Table) -> pa.Table:
        keys = np.sort(letters.keys[letters.places >= 0])
        part, _ = build_models(rows, languages, keys, letter_p[letters.find(keys)])
        logs = part.score_grams(asked["gram"].to_numpy().astype(np.uint64))
        return pa.table({"gram": asked["gram"], "logs": pa.array(list(logs), pa.list_(pa.float64()))})

    found = materialize(map_columns(texts.dropna(), find, "_row bigint, gram bigint, n bigint"), "rare-letter-grams")
    asked = found.select("gram").distinct().select("gram", _part(models.parts))
    logs = models.rest.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(score, "gram bigint, logs array<double>")
    sums = [F.sum(F.col("n") * F.col("logs")[k]) for k in range(len(languages))]
    return found.join(logs, "gram").groupBy("_row").agg(F.array(*sums).alias("_far"))


@sparing("_row", "_far", "_guess")
def identify(docs: DataFrame, models: LanguageModels | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_foreign`` for the whole ``text_col``.

    ``lang_pred`` is ``und`` (with score 0) for a null text, one without a letter, or without any model. The score is the
    language's share of probability over an average stretch of up to 20 letters. ``lang_foreign`` tells that even the
    best model needs far more bits per letter than its own language does; the limit follows from the spread of its letters and
    narrows with the text's length. Equal languages go to the first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models and replace(models, rest=None))
    far = F.lit(None).cast("array<double>")
    if models and models.rest is not None:
        columns = docs.columns
        docs = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")
        docs = docs.join(_look_up(docs.select("_row", F.col(text_col).alias("text")), models, shared), "_row", "left").select(*columns, "_far")
        far = F.col("_far")

    @F.pandas_udf("lang string, score double, foreign boolean")
    def guess(texts: pd.Series, far: pd.Series) -> pd.DataFrame:
        models, out = shared.value, []
        for begin, end in _stretches(texts):
            found = [_WORD.findall(t.lower()) if t else [] for t in texts.iloc[begin:end]]
            numbers = {w: i for i, w in enumerate({w for words in found for w in words})}
            if models and numbers:
                scores, letters = models.score_words(list(numbers))
            for words, more in zip(found, far.iloc[begin:end], strict=True):
                # Superscripts and fractions count as word characters, but not as letters.
                if not models or not any(c.isalpha() for word in words for c in word):
                    out.append((UNKNOWN, 0.0, True))
                    continue
                own = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                n = letters[own].sum()
                need = -(scores[own].sum(axis=0) + (0 if more is None else more)) / n
                best = int(need.argmin())
                share = 1 / np.exp((need[best] - need) * min(n, 20)).sum()
                limit = models.usual[best] + models.spread[best] * max(1.0, 8 / np.sqrt(n))
                out.append((models.languages[best], float(share), bool(need[best] > limit)))
        return pd.DataFrame(out, columns=["lang", "score", "foreign"])

    named = docs.withColumn("_guess", guess(F.col(text_col), far))
    return named.withColumns({
        "lang_pred": F.col("_guess.lang"), "lang_score": F.col("_guess.score"), "lang_foreign": F.col("_guess.foreign")
    }).drop("_guess", "_far")
