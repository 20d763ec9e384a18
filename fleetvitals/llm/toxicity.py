"""Toxicity scores that see through disguised spelling.

Writers hide insults by look-alike characters (``1d10t``, ``!diot``), by spacing (``i d i o t``, ``id iot``) and by
repetition (``idiiiot``, ``iddiot``). Such a spelling is read as the output of a noisy channel: every character opens the letters
it may stand for in a lattice, and the Viterbi path under a character language model is the restored word.
The language model counts four-character sequences over all documents. A logistic model over the restored
words then scores the document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.text import checkpointed, map_texts, record_batch, shingle_sets

LABELLED_DOCUMENTS = 10_000
#: Lengths of word beginnings that are features beside whole words, so that inflected forms count together.
STEMS = range(3, 9)
VOCABULARY = 200
PENALTY = 1e-4

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
SEPARATORS = " .-_*~"
#: Log-probabilities of the channel: a separator or repeated letter that stands for nothing, a character
#: that ends a word, and a look-alike.
SILENT, BREAK, DISGUISED = -0.5, -4.0, -0.5

#: Symbols of the language model: 0 ends a word, then a-z, then any other letter.
SYMBOLS = 28
_SYMBOL = np.zeros(0x250, np.uint8)
_SYMBOL[0xC0:] = SYMBOLS - 1
for _i in range(26):
    _SYMBOL[[ord("a") + _i, ord("A") + _i]] = _i + 1

_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "@$")
#: Characters at a word's ends that stand for no letter.
_MARKS = "".join(c for c in _EDGES if c not in LOOKALIKES)
_DOUBLE = re.compile(r"([^\W\d_])\1")
_REPEATED = re.compile(r"(.)\1+", re.DOTALL)
#: Characters that may stand for each other become one; separators vanish. ``*`` may be any vowel and stays.
_COARSE = str.maketrans("034@5$6971|!l8+", "oeaassggtiiiibt", SEPARATORS.replace("*", ""))
_NO_VOWELS = str.maketrans("", "", "aeiou*")
#: Remembered tokens, which bounds memory.
MOST_KNOWN = 300_000


def character_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each sequence of four symbols occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**4, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                texts = [text or "" for text in batch.column(1)[start : start + 200].to_pylist()]
                points = np.frombuffer(f"  {' '.join(texts)}  ".encode("utf-32-le", "replace"), np.uint32)
                symbols = _SYMBOL[np.minimum(points, len(_SYMBOL) - 1)]
                symbols = np.concatenate([[0, 0], symbols[1:][(symbols[1:] > 0) | (symbols[:-1] > 0)]]).astype(np.int32)
                codes = ((symbols[:-3] * SYMBOLS + symbols[1:-2]) * SYMBOLS + symbols[2:-1]) * SYMBOLS + symbols[3:]
                total += np.bincount(codes, minlength=len(total))
        seen = np.flatnonzero(total)
        yield record_batch(schema, [seen, total[seen]])

    texts = docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text"))
    found = map_texts(texts, count, "code bigint, n bigint", "id").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**4)
    counts[found["code"].to_numpy(np.int64)] = found["n"]
    return counts.reshape([SYMBOLS] * 4)


def coarse_key(spelling: str) -> str:
    """What a lower-case spelling and every word that it may disguise have in common."""
    return _REPEATED.sub(r"\1", spelling.translate(_COARSE))


def consonants(key: str) -> str:
    """What is left of a coarse key when ``*`` may stand for any vowel or for nothing."""
    return _REPEATED.sub(r"\1", key.translate(_NO_VOWELS))


class Speller:
    """Restores disguised spellings under the language model of ``counts``.

    Given the features that matter, it decodes only spellings whose coarse key holds the key of one of
    them. No other spelling can stand for such a word.
    """

    def __init__(self, counts: np.ndarray, wanted: Iterable[str] | None = None):
        chance = np.full(SYMBOLS, 1 / SYMBOLS)
        for order in range(1, 5):
            seen = counts.sum(axis=tuple(range(4 - order)))
            chance = (seen + 2 * chance) / (seen.sum(axis=-1, keepdims=True) + 2)
        self.log_chance = np.log(chance).astype(np.float32)
        self.keys: dict[str, list[str]] | None = None if wanted is None else {}
        for feature in wanted or ():
            self.keys.setdefault(coarse_key(feature), []).append(feature)
        self.starts = tuple(self.keys or ())
        self.skeletons = tuple(set(map(consonants, self.starts)))
        self.lengths = sorted(set(map(len, self.starts)))
        self.openings = {key[:length] for key in self.keys or () for length in range(1, len(key))}
        self.first_letters = {chr(c) for c in range(33, 127) if chr(c).translate(_COARSE) in {"", *self.openings}}
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, str] = {}
        self.several: dict[str, list[str]] = {}
        self.fragments: dict[str, str] = {}
        self.joins: dict[tuple[str, ...], list[str]] = {}

    def _may_matter(self, spelling: str) -> bool:
        """Whether the spelling may stand for a wanted word or beginning that it doesn't show already."""
        if self.keys is None:
            return True
        if not spelling.isalpha():
            # A character that is no letter may end a word or begin one.
            starts = {0} | {start for place, char in enumerate(spelling) if not char.isalpha() for start in (place, place + 1)}
            keys = [coarse_key(spelling[start:]) for start in starts]
            if "*" in spelling:
                return any(consonants(key).startswith(self.skeletons) for key in keys)
            return any(key.startswith(self.starts) for key in keys)
        key = coarse_key(spelling)
        possible = (feature for length in self.lengths for feature in self.keys.get(key[:length], ()))
        return any(not spelling.startswith(f[:-1]) if f.endswith("-") else spelling != f and coarse_key(f) == key for f in possible)

    def restored(self, spelling: str) -> str:
        """The most likely text behind a lower-case spelling."""
        paths = {(0, 0, 0): (0.0, None)}
        for place, char in enumerate(spelling + " "):
            repeated = place > 0 and char == spelling[place - 1]
            options = self._lattice(char, repeated, last=place == len(spelling))
            ahead: dict = {}
            for (a, b, c), (score, path) in paths.items():
                for letter, cost in options:
                    if letter is None or (letter == " " and c == 0):
                        state, value, way = (a, b, c), score + cost, path
                    else:
                        symbol = int(_SYMBOL[min(ord(letter), len(_SYMBOL) - 1)])
                        state, way = (b, c, symbol), (path, letter)
                        value = score + cost + float(self.log_chance[a, b, c, symbol])
                    if state not in ahead or ahead[state][0] < value:
                        ahead[state] = (value, way)
            paths = ahead
        _, path = max(paths.values(), key=lambda found: found[0])
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    @staticmethod
    def _lattice(char: str, repeated: bool, last: bool) -> list[tuple[str | None, float]]:
        if last:
            return [(" ", 0.0)]
        options: list[tuple[str | None, float]] = [(letter, DISGUISED) for letter in LOOKALIKES.get(char, "")]
        if char.isalpha():
            options.append((char, 0.0))
        else:
            options.append((" ", BREAK))
        if repeated or char in SEPARATORS:
            options.append((None, SILENT))
        return options

    def _remember(self, token: str) -> None:
        spelled = token.lower().strip(_MARKS)
        word = spelled.strip(_EDGES)
        if word.isalpha():
            if word == spelled and not _DOUBLE.search(word):
                self._remember_fragment(token, spelled)
                self.known[token] = word
                return
        else:
            word = word.rstrip("@$")
        self.known[token] = word
        self._remember_fragment(token, spelled)
        # A mark at either end may be a letter or punctuation.
        spellings = dict.fromkeys([word, spelled, spelled.rstrip(_EDGES), spelled.lstrip(_EDGES)])
        disguised = [s for s in spellings if (_DOUBLE.search(s) if s.isalpha() else any(map(str.isalpha, s))) and self._may_matter(s)]
        if disguised:
            self.several[token] = [found for s in disguised for found in self.restored(s).split()]

    def _remember_fragment(self, token: str, spelled: str) -> None:
        """Keep a token that may begin a word broken by spaces."""
        if self.keys is None:
            begins = len(spelled) == 1
        else:
            begins = spelled[:1] in self.first_letters and coarse_key(spelled) in self.openings
        if begins:
            self.fragments[token] = spelled

    def _likelihood(self, word: str) -> float:
        symbols = [0, 0, 0, *(int(_SYMBOL[min(ord(letter), len(_SYMBOL) - 1)]) for letter in word), 0]
        return sum(float(self.log_chance[tuple(symbols[i : i + 4])]) for i in range(len(symbols) - 3))

    def _joined(self, pieces: tuple[str, ...]) -> list[str]:
        """The words that neighbouring pieces make up, if one word is likelier than several."""
        if pieces not in self.joins:
            if max(map(len, pieces)) == 1:
                found = self.restored(" ".join(pieces)).split()
            else:
                word, *apart = (s if s.isalpha() and not _DOUBLE.search(s) else self.restored(s) for s in ("".join(pieces), *pieces))
                found = word.split() if self._likelihood(word) > sum(map(self._likelihood, apart)) else []
            self.joins[pieces] = found
        return self.joins[pieces]

    def _rejoined(self, tokens: list[str]) -> Iterator[str]:
        """Words broken by spaces. Before it is known which words matter, only runs of single letters count."""
        if self.keys is None:
            for alone, run in groupby(map(self.fragments.get, tokens), bool):
                if alone and len(letters := tuple(run)) > 2:
                    yield from self._joined(letters)
            return
        for start in [place for place, token in enumerate(tokens) if token in self.fragments]:
            pieces = (self.fragments[tokens[start]],)
            key = coarse_key(pieces[0])
            for token in tokens[start + 1 : start + 1 + self.lengths[-1] * 2]:
                piece = token.lower().strip(_MARKS)
                before, key = key, coarse_key(key + piece)
                pieces += (piece,)
                if piece and any(key[:length] in self.keys for length in self.lengths if length >= len(before)):
                    yield from self._joined(pieces)
                if key not in self.openings:
                    break

    def words(self, text: str) -> set[str]:
        """The distinct words of a text, lower-cased and without punctuation at their ends; words with
        look-alikes, separators or repetitions, and words broken into fragments, are restored."""
        tokens = text.split()
        once = set(tokens)
        if len(self.known) + len(self.joins) > MOST_KNOWN:
            self.forget()
        for token in once.difference(self.known):
            self._remember(token)
        found = set(map(self.known.__getitem__, once))
        for token in once & self.several.keys():
            found.update(self.several[token])
        if not self.fragments.keys().isdisjoint(once):
            found.update(self._rejoined(tokens))
        return found


def features(word: str) -> list[str]:
    """A word and its beginnings, which end in a hyphen."""
    return [word, *(word[:length] + "-" for length in STEMS if length <= len(word))]


class Model:
    """A logistic model over the features of a text's words."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.known: set[str] = set()
        self.weighted: set[str] = set()
        self.own: dict[str, list[str]] = {}

    def facts(self, words: set[str]) -> set[str]:
        """The features of the words that have a weight."""
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        for word in words - self.known:
            if own := [feature for feature in features(word) if feature in self.weights]:
                self.own[word] = own
                self.weighted.add(word)
            self.known.add(word)
        return {feature for word in words & self.weighted for feature in self.own[word]}

    def score(self, words: set[str]) -> float:
        return float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.get, sorted(self.facts(words)))))))


def fit(labelled: DataFrame, speller: Speller, text_col: str = "text") -> Model:
    """Fit the model on ``labelled`` (toxic, ``text_col``), a bounded number of documents.

    Near copies would count as independent evidence for every word they share, so of documents with the same
    smallest shingle only one is used. With one class only, every score is near that class;
    without any labels, every score is near 0.
    """

    def read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            least = [int(tokens[0]) >> 1 if len(tokens) else 0 for tokens in shingle_sets(texts)]
            yield record_batch(schema, [batch.column(0), least, [sorted(speller.words(text)) for text in texts]])

    def tally(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, hits = Counter(), Counter()
            for toxic, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = {feature for word in words for feature in features(word)}
                seen.update(found)
                if toxic:
                    hits.update(found)
            yield record_batch(schema, [list(seen), [hits[feature] for feature in seen], list(seen.values())])

    rows = map_texts(labelled, read, "toxic {id}, least bigint, words array<string>", "toxic", text_col)
    rows = checkpointed(rows.groupBy("least").agg(F.min_by(F.struct("toxic", "words"), F.hash("words")).alias("row")).select("row.*"))
    n, n_toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n:
        return Model({}, float(np.log((n_toxic or 0) + 0.01) - np.log(n - (n_toxic or 0) + 1)))

    lift = F.col("hits") - F.col("n") * F.lit(n_toxic / n)
    chosen = (
        map_texts(rows, tally, "feature string, hits bigint, n bigint", "toxic", "words")
        .groupBy("feature").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n"))
        .where("n > 1").orderBy(F.desc(lift * F.abs(lift) / F.col("n")), "feature").limit(5 * VOCABULARY).toPandas()
    )
    alike = [chosen["hits"], chosen["n"], chosen["feature"].str[: STEMS[0]]]
    chosen = chosen.groupby(alike, sort=False)["feature"].first().tolist()[:VOCABULARY]
    unweighted = Model(dict.fromkeys(chosen, 0.0), 0.0)

    def present(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(schema, [batch.column(0), [list(unweighted.facts(set(words.as_py()))) for words in batch.column(1)]])

    seen = map_texts(rows, present, "toxic {id}, features array<string>", "toxic", "words").toPandas()
    place = {feature: i for i, feature in enumerate(chosen)}
    facts = np.zeros((len(seen), len(chosen)), np.float32)
    for row, found in enumerate(seen["features"]):
        facts[row, [place[feature] for feature in found]] = 1
    weights, bias = _logistic(facts, seen["toxic"].to_numpy(np.float32))
    return Model({feature: float(weight) for feature, weight in zip(chosen, weights, strict=True) if weight}, bias)


def _logistic(facts: np.ndarray, labels: np.ndarray, rounds: int = 800) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated proximal gradient steps with an L1 penalty."""
    n = len(labels)
    step = 4 * n / (float(np.linalg.norm(facts, 2)) ** 2 + n)
    weights = ahead = np.zeros(facts.shape[1], np.float32)
    bias = bias_ahead = 0.0
    for turn in range(rounds):
        error = 1 / (1 + np.exp(-facts @ ahead - bias_ahead)) - labels
        moved = ahead - step * (facts.T @ error) / n
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        bias_moved = bias_ahead - step * float(error.mean())
        push = turn / (turn + 3)
        ahead, bias_ahead = moved + push * (moved - weights), bias_moved + push * (bias_moved - bias)
        weights, bias = moved, bias_moved
    return weights, bias


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    most_labelled: int = LABELLED_DOCUMENTS,
) -> DataFrame:
    """One row per document: ``id_col`` and ``score``, from 0 to 1 and higher for toxic texts.

    ``labels`` has 0 or 1 for some documents; at most ``most_labelled`` of them, drawn by a hash, fit the model.
    Only the text is scored. A missing text counts as empty.
    """
    counts = character_counts(docs, text_col)
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    drawn = labels.orderBy(F.xxhash64("id"), "id", "toxic").limit(most_labelled)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = texts.join(F.broadcast(drawn), "id").select("toxic", "text")
    # What the first model finds to matter tells which broken words to restore for the second.
    first = fit(labelled, Speller(counts))
    model = fit(labelled, Speller(counts, first.weights))
    speller = Speller(counts, model.weights)

    def score(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(schema, [batch.column(0), [model.score(speller.words(t.as_py() or "")) for t in batch.column(1)]])

    return map_texts(texts, score, "id {id}, score double", "id").withColumnRenamed("id", id_col)
