"""Toxicity by a weighted grammar over clauses instead of isolated words.

Small finite-state transducers read a text's telling words and rewrite them: one marks insults and
threats that a negation takes back, one marks those inside reported speech, one marks insults aimed
at somebody, and one marks threats that somebody means to carry out on somebody. Composed, they turn each
clause into marked matches. A word counts once for each kind of match, however often a text repeats
it, and a threat without somebody it is meant for ("beat the eggs") counts nothing.

The general words are listed here. Insults of the corpus's own languages are word stems learned from a
bounded sample of labelled texts, as are the weights of the marks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.blocks import text_portions
from reelhouse.llm.samples import labelled_sample
from reelhouse.llm.words import split_words

SAMPLE = 2500  # labelled texts of each class to learn from, at most
PORTION_BYTES = 2 << 20
REACH = 4  # words over which a negation or an address reaches

# Words by their part in a clause, in English, German, French and Spanish. Words that mean something else in
# another of these languages are left out. Insults are stems and match every word that begins with them.
INSULTS = "idiot moron stupid imbecile scum loser worthless pathetic disgusting vermin clown trash"
THREATS = (
    "kill hurt destroy beat stab shoot hang burn punish murder strangle"
    " töten umbringen schlagen verprügeln erstechen erschießen aufhängen verbrennen zerstören vernichten bestrafen verletzen"
    " tuer frapper tabasser détruire poignarder pendre brûler punir"
    " matar golpear destruir apuñalar disparar colgar quemar castigar")
# Threats in which the speaker's intent shows in the verb's form, and those that name their object themselves.
VOWS = (
    "töte umbringe schlage verprügle ersteche erschieße verbrenne zerstöre vernichte"
    " tue tuerai tuerons frapperai détruirai brûlerai punirai"
    " mato mataré mataremos golpearé destruiré quemaré")
STRIKES = "matarte matarlo matarla matarlos matarlas mataros golpearte quemarte destruirte"
INTENTS = (
    "will shall gonna going i'll we'll he'll she'll they'll"
    " werde werden wird vais va allons vont voy va vamos van quiero")
# Whom a clause is about. Objects stand right behind an English verb; those of the other languages before it too.
TARGETS = (
    "your he she they these those"
    " du dir dein deine deiner ihr er ihm sie diese dieser"
    " tu toi t'es tes votre vos il elle ils elles ces"
    " tú ti tus usted ustedes vosotros vosotras él ella ellos ellas esos esas estos estas eres sois")
OBJECTS = "you him her them"
CLITICS = "dich euch ihn te vous os"
SELVES = "yourself yourselves"
NEGATIONS = (
    "not never no nobody isn't aren't don't won't wouldn't"
    " nicht nie niemals kein keine keinen keiner keinem niemand nein"
    " ne pas jamais aucun aucune non n'es n'est n'êtes n'était"
    " nunca jamás nadie ningún ninguna ninguno tampoco")
REPORTS = (
    "said says wrote writes claimed quoted called reported according"
    " sagt sagte sagten schreibt schrieb behauptet behauptete nannte zitiert zitierte berichtet berichtete laut"
    " dit disait disent écrit écrivait affirme affirmait prétend prétendait selon rapporte déclaré"
    " dijo dijeron decía escribe escribió afirma afirmó llamó citó según informó declaró")

# Lower case; clause ends become a mark on their word, other ASCII punctuation vanishes.
_END = 1
_PLAIN = bytes(
    c | 32 if 65 <= c <= 90 else _END if chr(c) in ".!?;" else 32 if c < 128 and not chr(c).isalnum() and c != 39 else c
    for c in range(256))

Moves = dict[tuple[str, str], tuple[str, str]]

CLASSES = (
    "insult", "threat", "vow", "strike", "intent", "target", "object", "clitic", "self", "negation", "report",
    "word", "gap", "end")  # any other words, too many of them, and the end of a clause
HARMS = ("threat", "vow", "strike")
WHOM = ("target", "object", "clitic", "self")


def forget(*states: str, at: tuple[str, ...] = ("gap", "end")) -> Moves:
    """Moves back to the start, from all ``states`` at each of the word classes ``at``."""
    return {(state, word): ("", word) for state in states for word in at}


# (state, word class) -> (next state, what the class becomes). Pairs not listed leave both as they are.
DENIED: Moves = {
    ("", "negation"): ("denying", "negation"), ("denying", "insult"): ("denying", "denied insult"),
    **{("denying", harm): ("denying", "denied threat") for harm in HARMS}, **forget("denying"),
}
REPORTED: Moves = {
    ("", "report"): ("reporting", "report"), ("reporting", "insult"): ("reporting", "reported insult"),
    **{("reporting", harm): ("reporting", "reported threat") for harm in HARMS}, **forget("reporting", at=("end",)),
}
# "You are an idiot" and "an idiot like you": the target may stand on either side.
AIMED: Moves = {
    **{("", whom): ("aiming", whom) for whom in WHOM}, ("aiming", "insult"): ("aiming", "aimed insult"),
    ("", "insult"): ("insulting", "insult"), **{("insulting", whom): ("aiming", "aimed insult") for whom in WHOM},
    **forget("aiming", "insulting"),
}
# "I will kill you", "ich werde dich töten", "te voy a matar", "te mataré", "voy a matarte", "kill yourself".
MEANT: Moves = {
    **{(state, "intent"): ("intending", "intent") for state in ("", "intending", "striking", "harming")},
    ("", "clitic"): ("facing", "clitic"), ("facing", "intent"): ("intending it", "intent"),
    ("intending", "clitic"): ("intending it", "clitic"),
    ("", "threat"): ("harming", "threat"), ("harming", "self"): ("", "aimed threat"),
    ("intending", "threat"): ("striking", "threat"),
    **{(state, "vow"): ("striking", "threat") for state in ("", "intending")},
    **{("striking", whom): ("", "aimed threat") for whom in ("object", "clitic", "self")},
    ("facing", "vow"): ("", "aimed threat"), ("facing", "threat"): ("harming", "threat"),
    **{("intending it", harm): ("", "aimed threat") for harm in HARMS}, ("intending", "strike"): ("", "aimed threat"),
    **forget("facing", "striking", "harming", at=("word", "gap", "end")), **forget("intending", "intending it"),
}
MATCHES = tuple(f"{mark}{kind}" for kind in ("insult", "threat") for mark in ("", "aimed ", "reported ", "denied "))
# What a match counts before any label is seen, in the order of MATCHES.
PRIOR = np.array([1.0, 1.3, 0.5, 0.3, 0.0, 1.5, 0.0, 0.0])


def compose(*machines: Moves) -> dict[tuple[tuple, str], tuple[tuple, str]]:
    """One transducer that feeds each machine's output to the next."""
    start = ("",) * len(machines)
    moves, open_states = {}, [start]
    while open_states:
        state = open_states.pop()
        for word in CLASSES:
            after, symbol = [], word
            for own, machine in zip(state, machines, strict=True):
                own, symbol = machine.get((own, symbol), (own, symbol))
                after.append(own)
            moves[state, word] = tuple(after), symbol
            if (tuple(after), CLASSES[0]) not in moves and tuple(after) not in open_states:
                open_states.append(tuple(after))
    return moves


GRAMMAR = compose(DENIED, REPORTED, AIMED, MEANT)
START = ("",) * 4


class Grammar:
    """The word classes, the weights of insults and of matches, and the scoring of texts."""

    def __init__(self, stems: dict[str, float] | None = None):
        whole = {w: (kind, 1.0) for kind, words in (
            ("threat", THREATS), ("vow", VOWS), ("strike", STRIKES), ("intent", INTENTS), ("target", TARGETS),
            ("object", OBJECTS), ("clitic", CLITICS), ("self", SELVES), ("negation", NEGATIONS), ("report", REPORTS),
        ) for w in words.split()}
        # Only ASCII letters are put in lower case in texts, so other capitals get entries of their own.
        self.whole = {form.encode().translate(_PLAIN): v for w, v in whole.items() for form in (w, w.capitalize(), w.upper())}
        stems = {w: 1.0 for w in INSULTS.split()} | (stems or {})
        self.stems = {w.encode(): v for w, v in stems.items()}
        longest_first = sorted(self.stems, key=len, reverse=True)
        self.insult = re.compile(b"|".join(map(re.escape, longest_first)))
        self.weights = np.append(4 * PRIOR, -3.0)

    def word_class(self, word: bytes) -> tuple[str, float] | None:
        if found := self.whole.get(word):
            return found
        found = self.insult.match(word)
        return ("insult", self.stems[found[0]]) if found else None

    def matches(self, texts: list[bytes | None]) -> np.ndarray:
        """Per text and kind of match, the added weight of the different words matched."""
        words = split_words([(t or b"").translate(_PLAIN) for t in texts])
        out = np.zeros((len(texts), len(MATCHES)))
        coded = words.arrow().dictionary_encode()
        if not len(words):
            return out
        plain = [w[:-1].strip(b"\1'") for w in coded.dictionary.to_pylist()]
        known = [self.word_class(w) for w in plain]
        ends = np.array([b"\1" in w for w in coded.dictionary.to_pylist()])
        kind = np.array([CLASSES.index(k[0]) + 1 if k else 0 for k in known])
        code = coded.indices.to_numpy()
        kinds = kind[code]
        doc = words.doc
        telling = np.flatnonzero((kinds > 0) | ends[code])
        harmful = [CLASSES.index(k) + 1 for k in ("insult", *HARMS)]
        worth = np.unique(doc[np.isin(kinds, harmful)])  # texts without an insult or threat match nothing
        telling = telling[np.isin(doc[telling], worth)]
        state, last, before, harm, seen = START, -1, 0, 0, set()
        for i in telling.tolist():
            if doc[i] != last:
                state, last, before, seen = START, doc[i], i, set()
            if i - before > 1:
                state, _ = GRAMMAR[state, "gap" if i - before > REACH else "word"]
            before = i
            if kinds[i]:
                if kinds[i] in harmful:
                    harm = code[i]
                state, match = GRAMMAR[state, CLASSES[kinds[i] - 1]]
                if match in MATCHES and (match, plain[harm]) not in seen:
                    seen.add((match, plain[harm]))
                    out[last, MATCHES.index(match)] += known[harm][1]
            elif ends[code[i]]:
                state, _ = GRAMMAR[state, "word"]
            if ends[code[i]]:
                state, _ = GRAMMAR[state, "end"]
        return out

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        total = self.matches(texts) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def fit(self, texts: list[bytes], labels: list[int], steps: int = 300, pull: float = 0.01) -> Grammar:
        """Logistic weights of the matches, pulled towards the grammar's own where labels say little."""
        own = self.weights.copy()
        x = np.column_stack([self.matches(texts), np.ones(len(texts))])
        y = np.array(labels, float)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (p - y) / len(y) + pull * (self.weights - own)
            bend = (x * (p * (1 - p))[:, None]).T @ x / len(y) + pull * np.eye(x.shape[1])
            self.weights -= np.linalg.solve(bend, slope)
            if np.abs(slope).max() < 1e-8:
                break
        return self


def insulting_stems(texts: list[bytes], labels: list[int], least: int = 5, odds: float = 20.0) -> dict[str, float]:
    """Word beginnings of four letters and more that mark toxic texts, with weights from 0 to 1.

    A stem must be ``odds`` times as common in toxic texts as in others. It must also stand there
    between ``least`` different pairs of words, and half as many as texts hold it, so that nothing is
    learned from copies of one text.
    """
    held, total = (Counter(), Counter()), Counter(labels)
    split = [(str(text.translate(_PLAIN), "utf-8", "replace").split(), label)
             for text, label in zip(texts, labels, strict=True)]
    stems = lambda word: (word[:n] for n in range(4, min(len(word), 12) + 1))
    for words, label in split:
        held[label].update({s for w in {w.strip("\1'") for w in words} for s in stems(w)})

    def ratio(stem: str) -> float:
        return (held[1][stem] / total[1]) / ((held[0][stem] + 0.5) / (total[0] + 1))

    between: dict[str, set] = {s: set() for s, n in held[1].items() if n >= least and ratio(s) >= odds}
    for words, label in split:
        for last, word, following in zip(["", *words], words, [*words[1:], ""], strict=False):
            if label:
                for s in stems(word.strip("\1'")):
                    if s in between:
                        between[s].add((last, following))
    found: dict[str, float] = {}
    covered: set[str] = set()
    for stem in sorted(between, key=lambda s: (len(s), s)):
        if len(between[stem]) >= max(least, held[1][stem] / 2) and covered.isdisjoint(stems(stem)):
            covered.add(stem)
            as_common = (s for s in between if s.startswith(stem) and held[1][s] >= 0.95 * held[1][stem])
            found[max(as_common, key=len)] = min(1.0, log(ratio(stem)) / log(200.0))
    return found


def learn_grammar(
    docs: DataFrame, labels: DataFrame, allowed: Column | None = None, per_class: int = SAMPLE,
    key: str = "doc_id", text: str = "text",
) -> Grammar:
    """A grammar with stems and weights from at most ``per_class`` toxic and as many other texts.

    ``labels`` has the key and a column ``toxic`` (1 or 0; others are passed over). Without labelled
    texts the listed words and their own weights hold.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class, allowed, key, text)
    texts, marks = [t for t, _ in sample], [y for _, y in sample]
    if len(set(marks)) < 2:
        return Grammar()
    return Grammar(insulting_stems(texts, marks)).fit(texts, marks)


def toxicity_score(grammar: Grammar) -> Callable[[Column], Column]:
    """A column function that gives a text's probability of being toxic; nulls count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.large_binary()).to_pylist()
        parts = [grammar.score(some) for _, some in text_portions(values, values, PORTION_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score
