"""Score toxicity with a weighted finite-state grammar over clauses.

Words become classes (insult, threat, target, negation, report). Small
transducers each rewrite that sequence in one respect: whether an insult or a
threat is aimed at somebody, is negated, or is only reported. Composed, they
are one machine that reads a clause once and weighs what it matched. A document
adds up its matched clauses, and a logistic curve fitted on labelled rows turns
the sum into a score.

Besides a few seeds per language, insults are learned from labelled documents
as word stems that keep turning up, next to different words, in toxic ones.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

# Seed words in English, German, French and Spanish. A star ends a stem.
INSULT = "idiot* moron* stupid* scum loser* pathetic worthless disgusting trash clown dummkopf trottel arschloch crétin* connard* imbécile* estúpid* imbécil* idiota*"
THREAT = "kill* murder* strangle* töten umbringen tuer* égorger matar* mataré"
TARGET = "you your yours he she they them this these that du dich ihr euch sie tu te toi vous il elle ils ce cette tú usted ustedes él ella ellos este esta eres"
NEGATION = "not no never neither nor isn aren without nicht kein keine nie ohne ne pas jamais aucun sans nunca jamás sin ni"
REPORT = "said says say wrote writes called calls quoted quote claims alleged sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó"

WORDS = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n…]+")
STEMS = (4, 5, 6, 7, 8)
TOXIC_ROWS, CLEAN_ROWS = 2_000, 6_000

#: What each match in a clause weighs, by what the transducers found out about it.
WEIGHTS = {"insult": 1.0, "insult+aimed": 1.5, "threat": 0.2, "threat+aimed": 1.0}
NEGATED, REPORTED = 0.4, 0.5


@dataclass(frozen=True)
class Transducer:
    """States are numbers from 0; ``step`` maps (state, symbol) to (state, symbol). What isn't listed stays as it is."""

    states: int
    step: dict[tuple[int, str], tuple[int, str]]

    def read(self, state: int, symbol: str) -> tuple[int, str]:
        return self.step.get((state, symbol), (state, symbol))


def window(trigger: str, mark: str, reach: int) -> Transducer:
    """Mark insults and threats among the ``reach`` words after a trigger word."""
    step = {}
    for s in range(reach + 1):
        left = max(0, s - 1)
        for symbol in _SYMBOLS:
            kind = symbol.partition("+")[0]
            seen = reach if kind == trigger else left
            step[s, symbol] = (seen, f"{symbol}+{mark}" if s and kind in ("insult", "threat") else symbol)
    return Transducer(reach + 1, step)


_KINDS = ("other", "insult", "threat", "target", "negation", "report")
_SYMBOLS = [*_KINDS, *(f"{k}+{'+'.join(m)}" for k in ("insult", "threat")
                       for m in (("aimed",), ("negated",), ("aimed", "negated")))]


def compose(machines: list[Transducer], alphabet: Iterable[str]) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]]:
    """One table for a cascade, each machine reading what the one before it writes."""
    table = {}
    for states in product(*(range(m.states) for m in machines)):
        for symbol in alphabet:
            after, out = [], symbol
            for machine, state in zip(machines, states, strict=True):
                state, out = machine.read(state, out)
                after.append(state)
            table[states, symbol] = (tuple(after), out)
    return table


def weigh(symbol: str) -> float:
    """The weight of a match: insults and threats, less if negated or reported."""
    kind, *marks = symbol.split("+")
    weight = WEIGHTS.get(f"{kind}+aimed" if "aimed" in marks else kind, 0.0)
    return weight * (NEGATED if "negated" in marks else 1.0) * (REPORTED if "reported" in marks else 1.0)


#: The grammar: aimed within 6 words of a target, negated within 3 of a negation, reported anywhere after a report.
GRAMMAR = compose([window("target", "aimed", 6), window("negation", "negated", 3), window("report", "reported", 12)], _KINDS)
_MOVES = {k: (after, weigh(out)) for k, (after, out) in GRAMMAR.items()}


@dataclass
class Model:
    """Words and stems by class, and the curve from summed weights to a score."""

    exact: dict[str, str] = field(default_factory=dict)
    stems: dict[str, str] = field(default_factory=dict)
    curve: tuple[float, float, float] = (-4.0, 3.0, 1.5)

    def __post_init__(self) -> None:
        for kind, words in (("report", REPORT), ("negation", NEGATION), ("target", TARGET), ("threat", THREAT), ("insult", INSULT)):
            for w in words.split():
                (self.stems if w.endswith("*") else self.exact).setdefault(w.rstrip("*"), kind)
        self._finder = None

    def kind(self, word: str) -> str:
        found = self.exact.get(word)
        for n in range(3, min(len(word), 12) + 1) if found is None else ():
            if (found := self.stems.get(word[:n])) is not None:
                break
        return found or "other"

    def finder(self):
        """An automaton that finds possible insults and threats, so that other clauses need not be read."""
        if self._finder is None:
            import ahocorasick

            self._finder = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for w, kind in [*self.exact.items(), *self.stems.items()]:
                if kind in ("insult", "threat"):
                    self._finder.add_word(w)
            self._finder.make_automaton()
        return self._finder

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_finder": None}

    def weight(self, text: str) -> float:
        """The summed weight of the text's matched clauses."""
        text, total, done = text.lower(), 0.0, 0
        for end, length in self.finder().iter(text):
            start = end - length + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            opens = max((m.end() for m in CLAUSE_END.finditer(text, done, start)), default=done)
            stop = CLAUSE_END.search(text, end)
            done = stop.end() if stop else len(text)
            state = (0, 0, 0)
            for word in WORDS.findall(text, opens, done):
                state, weight = _MOVES[state, self.kind(word)]
                total += weight
        return total

    def score(self, text: str) -> float:
        a, b, c = self.curve
        weight = self.weight(text)
        return 1 / (1 + math.exp(-(a + b * math.log1p(weight) + c * (weight > 0))))


def learn_stems(toxic: list[str], clean: list[str]) -> list[str]:
    """Word stems that mark toxic texts. Support is the number of different words before it, so copies count once."""
    seen: dict[str, set[str]] = defaultdict(set)
    for text in toxic:
        words = WORDS.findall(text.lower())
        for before, word in zip(["", *words], words, strict=False):
            for n in STEMS:
                if len(word) >= n:
                    seen[word[:n]].add(before)
    tested = len(seen)
    seen = {s: b for s, b in seen.items() if len(b) >= 5}
    other: dict[str, int] = defaultdict(int)
    for text in clean:
        for word in set(WORDS.findall(text.lower())):
            for n in STEMS:
                if word[:n] in seen and len(word) >= n:
                    other[word[:n]] += 1
    share = len(toxic) / max(1, len(toxic) + len(clean))
    kept: list[str] = []
    for stem in sorted(seen, key=lambda s: (len(s), s)):
        t, c = len(seen[stem]), other[stem]
        purity = t / (t + c)
        gain = t * math.log(purity / share) + (c * math.log((1 - purity) / (1 - share)) if c else 0)
        if purity >= 0.85 and gain >= math.log(tested) + 4 and not any(stem.startswith(k) for k in kept):
            kept.append(stem)
    return kept


def fit(toxic: list[str], clean: list[str], toxic_weight: float = 1.0, clean_weight: float = 1.0) -> Model:
    """A model from labelled texts; the weights say how many rows each stands for. Without either kind: the seeds alone."""
    model = Model()
    if not toxic or not clean:
        return model
    model.stems |= dict.fromkeys(learn_stems(toxic, clean), "insult")
    model._finder = None
    weights = np.array([model.weight(t) for t in [*toxic, *clean]])
    x = np.column_stack([np.ones(len(weights)), np.log1p(weights), weights > 0])
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    w = np.repeat([toxic_weight, clean_weight], [len(toxic), len(clean)])
    w /= w.mean()
    beta, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(30):  # Newton's method for ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (w * p * (1 - p))[:, None]).T @ x + ridge
        beta = beta + np.linalg.solve(hessian, x.T @ (w * (y - p)) - ridge @ beta)
    model.curve = tuple(map(float, beta))
    return model


def fit_labelled(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS) -> Model:
    """Fit on a bounded, repeatable sample: at most so many labelled documents of each kind.

    ``labels`` has doc_id and toxic (0, 1, or null: unlabelled).
    """
    counts = {r["toxic"]: r["count"] for r in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    texts = {}
    for toxic, most in ((1, toxic_rows), (0, clean_rows)):
        chosen = labels.where(F.col("toxic") == toxic).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id").select("text")
        texts[toxic] = [r or "" for r in rows.toArrow()["text"].to_pylist()]
    return fit(texts[1], texts[0], *(counts.get(k, 0) / max(1, len(texts[k])) for k in (1, 0)))


def score_documents(docs: DataFrame, model: Model, *keep: str, result: str = "toxicity") -> DataFrame:
    """The columns to keep and, as ``result``, the toxicity (0 to 1) of every row, also of repeated ones; a null text scores as an empty one."""
    columns = [*keep, *["text"] * ("text" not in keep)]
    sent = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(columns.index("text")).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.score(t or "") for t in texts], pa.float64())],
                                             names=["row", "score"])

    scored = sent.mapInArrow(score, StructType([sent.schema["row"]]).add("score", DoubleType()))
    return scored.select(*(F.col(f"row.`{c}`") for c in keep), F.col("score").alias(result))
