"""Toxicity scores that see through disguised spelling.

Insults are often written as "1d10t", "s t u p i d" or "looooser". Such words
are taken as a clean word sent through a noisy channel: each character may stand
for several letters, a separator for none, and a repeated letter for one. Signs at
a word's edges may be letters or punctuation, so both are tried, and a stretch
of spaced letters may hold several words. The
Viterbi algorithm finds the most likely clean word in this lattice under a
letter model whose counts come from the whole corpus. Scores then come from the
restored words: how much more often labelled toxic documents hold a word than
clean ones, of the strongest words of a text, turned into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import nlargest
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pedalcast.llm.labelled import training_sample
from pedalcast.session import ship_code_by_value

LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Letters that digits and signs stand for in disguised words.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "gq", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "*": LETTERS}
SEPARATORS = frozenset(" .-_*~'`^/\\")
#: Log costs of a letter for a sign, of a skipped separator and of a repeated letter.
SIGN, SKIP, REPEAT = -1.0, -0.5, -0.7
SPACED = re.compile(r"(?<!\S)(?:\S[ ._*-]){3,}\S(?!\S)")
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”‘’…"
#: Signs at a word's edges that stand for no letter.
PUNCTUATION = "".join(c for c in EDGES if c not in STANDS_FOR)
DISGUISED = re.compile(r"^(?=.*[a-z])(?=.*[^a-z])[!-~€]{3,30}$|([a-z])\1|(.)\2\2")
STEM, MOST_KEPT = 5, 300_000
#: Letters of the longest word sought in a stretch of spaced letters, and the log odds up to which less likely splits count.
LONGEST, DOUBT = 30, 12.0


def letter_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each three letters follow each other in all texts; 0 is a word's edge, 27 any other letter."""
    ship_code_by_value()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.zeros(256, np.int32)
        kind[128:] = 27
        for i, c in enumerate(LETTERS, 1):
            kind[[ord(c), ord(c.upper())]] = i
        total = np.zeros(28**3, np.int64)
        for batch in batches:
            for piece in (batch.column(0).slice(i, 500) for i in range(0, batch.num_rows, 500)):
                codes = kind[np.frombuffer("\n\n".join(x for x in piece.to_pylist() if x).encode("utf-8", "replace"), np.uint8)]
                if len(codes) > 2:
                    total += np.bincount(codes[:-2] * 784 + codes[1:-1] * 28 + codes[2:], minlength=28**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at], pa.int64())], ["code", "n"])

    counts = np.zeros(28**3)
    for row in docs.select(text).mapInArrow(counted, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():  # at most 28 ** 3 rows
        counts[row.code] = row.n
    return counts.reshape(28, 28, 28)


class Restorer:
    """Finds the clean word behind a disguised one."""

    def __init__(self, counts: np.ndarray) -> None:
        smooth = counts + 0.5
        self.table = np.log(smooth / smooth.sum(axis=2, keepdims=True))
        self.log = self.table.tolist()
        self.endings = [(self.table[:, :, 0], self.table[:, :, 0].tolist(), None)]

    def any_letter(self, states: dict[tuple[int, int], tuple[float, tuple]]) -> dict[tuple[int, int], tuple[float, tuple]]:
        """The states behind a sign that stands for every letter or for none."""
        scores = np.full((28, 28, 1), -np.inf)
        for (a, b), (score, _) in states.items():
            scores[a, b] = score
        ends = sorted({b for _, b in states})
        ways = scores[:, ends] + self.table[:, ends, 1:27]
        reached = {state: (score + SKIP, letters) for state, (score, letters) in states.items()}
        for b, before, values in zip(ends, ways.argmax(axis=0).tolist(), (ways.max(axis=0) + SIGN).tolist(), strict=True):
            for n, (a, value) in enumerate(zip(before, values, strict=True), 1):
                if (b, n) not in reached or reached[b, n][0] < value:
                    reached[b, n] = value, (states[a, b][1], LETTERS[n - 1])
        return reached

    def ending(self, stars: int) -> list:
        """For each last two letters the score of the best end of a word behind them that has so many unknown letters."""
        while len(self.endings) <= stars:
            last = self.endings[-1][0]
            ways = self.table[:, :, 1:27] + last[None, :, 1:27] + SIGN
            best, skipped = ways.max(axis=2), last + SKIP
            chosen = np.where(best > skipped, ways.argmax(axis=2) + 1, 0)
            self.endings.append((score := np.maximum(best, skipped), score.tolist(), chosen.astype(np.int8)))
        return self.endings[stars][1]

    def restore(self, word: str, several: bool = False) -> str:
        """The most likely letters of a lower-case word by the Viterbi algorithm; of ``several`` words, which may end at separators, with spaces between."""
        states: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        known = word.rstrip("*")
        stars = len(word) - len(known) if len(word) - len(known) <= 30 else 0  # more are a drawn line
        for c in known:
            if c == "*":
                states = self.any_letter(states)
                continue
            reached: dict[tuple[int, int], tuple[float, tuple]] = {}
            options = [(c, 0.0)] if c in LETTERS else [(x, SIGN) for x in STANDS_FOR.get(c, "")]
            for (a, b), (score, letters) in states.items():
                ways = [((b, n := ord(x) - 96), score + cost + self.log[a][b][n], (letters, x)) for x, cost in options]
                if c in SEPARATORS or not options:
                    ways.append(((a, b), score + SKIP, letters))
                    if several and b:
                        ways.append(((b, 0), score + self.log[a][b][0], (letters, " ")))
                elif letters and any(letters[1] == x for x, _ in options):
                    ways.append(((a, b), score + REPEAT, letters))
                for state, value, spelled in ways:
                    if state not in reached or reached[state][0] < value:
                        reached[state] = value, spelled
            states = reached
        ends = self.ending(stars)
        a, b = max(states, key=lambda x: states[x][0] + ends[x[0]][x[1]])
        letters, found = states[a, b][1], []
        while letters:
            letters, x = letters
            found.append(x)
        found.reverse()
        for left in range(stars, 0, -1):
            if n := int(self.endings[left][2][a, b]):
                a, b = b, n
                found.append(LETTERS[n - 1])
        return "".join(found)

    def parts(self, stretch: str) -> set[str]:
        """The words that letters with separators between may spell: all of splits about as likely as the best one."""
        letters = self.restore(stretch, several=True).replace(" ", "")
        codes, size = [0, *(ord(x) - 96 for x in letters)], len(letters)
        inner = [0.0, 0.0, 0.0, *accumulate(self.log[a][b][c] for a, b, c in zip(codes[1:], codes[2:], codes[3:]))]

        def likely(i: int, j: int) -> float:
            first = self.log[codes[i]][0][codes[i + 1]]
            if j == i + 1:
                return first + self.log[0][codes[j]][0]
            return first + self.log[0][codes[i + 1]][codes[i + 2]] + inner[j] - inner[i + 2] + self.log[codes[j - 1]][codes[j]][0]

        before, behind = [0.0] + [-np.inf] * size, [-np.inf] * size + [0.0]
        for i in range(size):
            for j in range(i + 1, min(size, i + LONGEST) + 1):
                before[j] = max(before[j], before[i] + likely(i, j))
        found, least = set(), before[size] - DOUBT
        for i in reversed(range(size)):
            for j in range(i + 1, min(size, i + LONGEST) + 1):
                value = likely(i, j) + behind[j]
                behind[i] = max(behind[i], value)
                if before[i] + value >= least:
                    found.add(letters[i:j])
        return found

    def words(self, text: str) -> tuple[set[str], set[str]]:
        """All words of a text in lower case without punctuation at their edges, and those that stretches of spaced letters may spell."""
        lower, spaced = text.lower(), set()
        for stretch in {m[0] for m in SPACED.finditer(lower)}:
            if stretch.strip(" ._*-"):
                spaced.update([self.restore(stretch)], self.parts(stretch))
        return {w.strip(PUNCTUATION) for w in set(lower.split())}, spaced

    def forms(self, word: str) -> list[str]:
        """What a word is looked up by: itself, its stem, and the same of the restored word, with and without the signs at its edges."""
        bare = word.strip(EDGES)
        forms = looked_up(bare)
        for spelled in edged(word, bare):
            if DISGUISED.search(spelled):
                forms += looked_up(self.restore(spelled))
        return forms


def looked_up(word: str) -> list[str]:
    """A clean word and its stem."""
    return [word, f"{word[:STEM]}~"]


def edged(word: str, bare: str) -> list[str]:
    """The bare word with none, some and all of the signs around it that may be letters; equal signs in a row go together."""
    if word == bare or not bare:
        return [bare]
    start = word.index(bare)
    end = start + len(bare)
    starts = [i for i in range(start) if word[i] in STANDS_FOR and (i == 0 or word[i - 1] != word[i])]
    ends = [i for i in range(end + 1, len(word) + 1) if word[i - 1] in STANDS_FOR and word[i - 1] != word[i : i + 1]]
    return [word[a:b] for a in [start, *starts] for b in [end, *ends] if b - a <= 30 or (a, b) == (start, end)]


def strongest(text: str, restorer: Restorer, weights: dict[str, float], known: dict[str, float]) -> list[float]:
    """The inputs of the probability: the weights of the three strongest words, and the text's length."""
    if len(known) > MOST_KEPT:
        known.clear()

    def weight(w: str) -> float:
        if (value := known.get(w)) is None:
            value = known[w] = max(weights.get(f, 0.0) for f in restorer.forms(w))
        return value

    written, spaced = restorer.words(text)
    values: dict[str, float] = {}
    for w in written:
        bare = w.strip(EDGES)
        values[bare] = max(weight(w), values.get(bare, 0.0))
    length, taken = len(values), []
    read = ((-max(weights.get(f, 0.0) for f in looked_up(w)), w) for w in spaced)
    for value, w in sorted(x for x in read if x[0] < 0):
        if len(taken) < 3 and not any(w in x or x in w for x in taken):  # other readings of the same letters
            taken.append(w)
            values[w] = max(-value, values.get(w, 0.0))
    top = nlargest(3, (x for x in values.values() if x > 0))
    return [*top, *[0.0] * (3 - len(top)), float(np.log1p(length))]


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a lightly penalised logistic regression, the constant last."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), x.T @ (y - p) - 0.1 * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 40_000) -> tuple[np.ndarray, dict[str, float], np.ndarray]:
    """Letter counts of all documents, word weights and coefficients.

    Weights are learned from about ``most_rows`` labelled documents in folds 1
    to 3, the coefficients from those in fold 4. All coefficients are 0, and all
    scores 0.5, if no toxic words are known or fold 4 has no clean documents.
    """
    ship_code_by_value()
    counts = letter_counts(docs)
    sample = training_sample(docs, labels, "toxic", most_rows)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, found = Restorer(counts), (Counter(), Counter())
        forms = lru_cache(50_000)(restorer.forms)
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                written, spaced = restorer.words(text)
                found[label].update({"", *(f for w in written for f in forms(w)), *(f for w in spaced for f in looked_up(w))})
        names = [*(found[0] | found[1])]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[w] for w in names], pa.int64()) for c in found)], ["form", "clean", "toxic"])

    forms = sample.where("fold < 4").select("text", "label").mapInArrow(words, "form string, clean long, toxic long").groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    told = {r.form: (r.clean, r.toxic) for r in forms.where("form = '' or toxic >= 3 and toxic * 3 > clean").collect()}  # bounded by the sample
    clean, toxic = told.pop("", (0, 0))
    share = (toxic + 1) / (clean + toxic + 2)
    weights = {f: float(np.log((t + 10 * share) / (c + 10 * (1 - share))) - np.log(share / (1 - share))) for f, (c, t) in told.items()}

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, known = Restorer(counts), {}
        for batch in batches:
            x = [strongest(t, restorer, weights, known) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column(1)], ["x", "label"])

    rows = sample.where("fold = 4").select("text", "label").mapInArrow(inputs, "x array<double>, label int").collect()  # five numbers for each row of the sample
    if not weights or all(r.label for r in rows):
        return counts, weights, np.zeros(5)
    return counts, weights, fit_logistic(np.array([r.x for r in rows]), np.array([r.label for r in rows], float))


def score(docs: DataFrame, model: tuple[np.ndarray, dict[str, float], np.ndarray], text: str = "text", name: str = "toxicity") -> DataFrame:
    """All columns of docs and the probability, from 0 to 1, that a text is toxic. Null counts as empty; a column called ``name`` is replaced."""
    ship_code_by_value()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the labelled sample
    docs = docs.drop(name)
    columns = docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, weights, beta = shared.value
        restorer, known = Restorer(counts), {}
        for batch in batches:
            x = np.array([strongest(t or "", restorer, weights, known) for t in batch.column(text).to_pylist()]).reshape(-1, 4)
            p = 1 / (1 + np.exp(-np.clip(x @ beta[:-1] + beta[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p, pa.float64())], [*columns, name])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(name, DoubleType())]))
