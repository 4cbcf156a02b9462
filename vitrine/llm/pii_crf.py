"""Personal data in text: fixed patterns, and a linear-chain conditional random field for what they miss.

The patterns find e-mail and IP addresses, payment card and international
phone numbers written the usual way. The field reads the shapes of words and
adds numbers and addresses written otherwise, such as ``(415) 555-0134``. It
learns from a small table of labelled sentences when a job starts; its labels
are decoded by Viterbi for all words of an Arrow batch at once.
"""

from __future__ import annotations

import functools
import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import bound_batches

KINDS = ("email", "ip", "card", "phone")

#: Labelled sentences, made up for training: personal data stands in braces with its kind. Digits are redrawn for every copy.
LABELLED = (
    "call me at {phone:(415) 555-0134} after five",
    "my number is {phone:(020) 7946-0958}, thanks",
    "phone {phone:415-555-0175} or write",
    "tel. {phone:415.555.0112} fax {phone:415.555.0113}",
    "reach us on {phone:555-0199} today",
    "office {phone:+44 20 7946 0018} mobile {phone:+44 7700 900123}",
    "ring {phone:+1 (212) 555-0147} now",
    "the desk is {phone:212-555-0101}",
    "write to {email:jane.doe@mail.example.org} please",
    "contact {email:info@example.com}, we answer soon",
    "mail {email:bob@localhost} for access",
    "from {email:a.b2@x1.example.net} to {email:c_d@example.net}",
    "server {ip:192.168.10.24} is down",
    "login from {ip:10.0.0.7} and {ip:172.16.254.1}",
    "host {ip:203.0.113.77}, port 8080",
    "paid with {card:4111 1111 1111 1111} yesterday",
    "card {card:5500-0000-0000-0004} expired",
    "visa {card:4012888888881881}, thanks",
    "charge {card:3782 822463 10005} again",
    "in 1998 the town had 4512 people",
    "on 2024-05-17 at 10:45 we met",
    "chapter 12.4 and section 3.1.2 explain it",
    "it cost 1,250.00 in 2019 and 980 in 2020",
    "version 2.0.1 fixed 37 bugs",
    "pages 112-118 of volume 9",
    "the score was 3-2 after 90 minutes",
    "order 8837-22 has 3 parts",
    "about 60% of 1500 answers",
    "born on 12/04/1981 in room 101",
    "from 9 to 17, 5 days a week",
    "the key is 4f9a77c01b2e and 77aa0193bc",
    "see @example and item #4471",
    "sum of 12 500 000 for 2021",
    "id 20240517104533 in batch 7",
    "1,2,3 and 4 make 10",
    "between 1990-1995 and 2001-2004",
)
COPIES = 3
ROUNDS = 200

_MARKED = re.compile(r"\{(\w+):([^}]*)\}")
_TELLING = re.compile(r"[0-9@]")
# Words that hold a digit or an @, and those that follow with only white space between.
_RUN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s++[^\s0-9@]*+[0-9@]\S*+)*+")
_WORD = re.compile(r"\S+")
#: O, then first and later words of each kind.
_LABELS = 1 + 2 * len(KINDS)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+@")
_LOCAL_LETTER = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards so that long words without one cost nothing."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_LETTER:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            spans.append((start, domain.end()))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    return spans


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all that the patterns find, in order; matches of different kinds may overlap."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if _TELLING.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without signs around it that belong to the sentence."""
    while start < end and not (text[start].isalnum() or text[start] in "+(@_"):
        start += 1
    while end > start and not (text[end - 1].isalnum() or text[end - 1] in ")_"):
        end -= 1
    return start, end


def _shape(word: str) -> str:
    """Digits as 9, letters as a run of one a, other signs as they are; long runs of digits keep five."""
    word = word[:64]
    word = word[slice(*_trimmed(word, 0, len(word)))]
    return re.sub(r"9{5,}", "99999", re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word)))


def _features(word: str, before: str, after: str) -> list[str]:
    shape = _shape(word)
    digits = len(re.findall(r"[0-9]", word[:64]))
    return [
        "always", f"shape {shape}", f"before {_shape(before)}", f"after {_shape(after)}", f"digits {min(digits, 20)}",
        *(f"has {sign}" for sign in "@.-+(),/:%#" if sign in word), *(["letters"] if "a" in shape else []),
    ]


def _runs(text: str) -> list[list[tuple[int, int, list[str]]]]:
    """Words with a digit or an @, each with its features, as runs of neighbours. No other word can be personal data."""
    runs = []
    for run in _RUN.finditer(text):
        words = [(m.start() + run.start(), m.end() + run.start(), m[0]) for m in _WORD.finditer(run[0])]
        before = text[max(0, run.start() - 40) : run.start()].split()[-1:] or [""]
        after = text[run.end() : run.end() + 40].split()[:1] or [""]
        near = [before[0], *(w for _, _, w in words), after[0]]
        runs.append([(start, end, _features(word, near[i], near[i + 2])) for i, (start, end, word) in enumerate(words)])
    return runs


def _allowed() -> np.ndarray:
    """Penalty of each label after each other: a later word of a kind only follows a word of that kind."""
    penalty = np.zeros((_LABELS, _LABELS))
    for kind in range(len(KINDS)):
        later = 2 + 2 * kind
        penalty[:, later] = -1e4
        penalty[[later - 1, later], later] = 0
    return penalty


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def likelihood(run: list[list[int]], truth: list[int], weights: np.ndarray, moves: np.ndarray) -> tuple[float, list[np.ndarray], np.ndarray]:
    """Log-likelihood of a run's labels, with its gradient by the scores of each word and by the moves.

    The first word's label counts as a move from "no personal data".
    """
    scores = np.array([weights[f].sum(axis=0) for f in run])
    ahead, back = scores.copy(), np.zeros_like(scores)
    ahead[0] += moves[0]
    for t in range(1, len(run)):
        ahead[t] += _log_sum(ahead[t - 1][:, None] + moves, 0)
    for t in range(len(run) - 2, -1, -1):
        back[t] = _log_sum(moves + (scores[t + 1] + back[t + 1])[None, :], 1)
    total = _log_sum(ahead[-1], 0)
    errors, by_moves, reached = [], np.zeros_like(moves), 0.0
    for t, label in enumerate(truth):
        before = truth[t - 1] if t else 0
        reached += scores[t, label] + moves[before, label]
        likely = np.exp(ahead[t] + back[t] - total)
        errors.append(-likely)
        errors[t][label] += 1
        if t:
            by_moves -= np.exp(ahead[t - 1][:, None] + moves + (scores[t] + back[t])[None, :] - total)
        else:
            by_moves[0] -= likely
        by_moves[before, label] += 1
    return float(reached - total), errors, by_moves


@functools.lru_cache(maxsize=1)
def trained() -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Features, their weights per label, and transition scores, fitted by gradient ascent on the labelled table."""
    random, runs, labels = np.random.default_rng(5), [], []
    for marked in LABELLED * COPIES:
        marked = re.sub(r"[0-9]", lambda _: str(random.integers(10)), marked)
        text, spans = "", []
        for n, part in enumerate(_MARKED.split(marked)):
            if n % 3 == 1:
                kind = KINDS.index(part)
            else:
                if n % 3 == 2:
                    spans.append((len(text), len(text) + len(part), kind))
                text += part
        for run in _runs(text):
            truth = [0] * len(run)
            for i, (start, end, _) in enumerate(run):
                for low, high, kind in spans:
                    if start < high and end > low:
                        truth[i] = 1 + 2 * kind + (i > 0 and run[i - 1][1] > low)
            runs.append(run)
            labels.append(truth)
    names = {name: i for i, name in enumerate(sorted({f for run in runs for _, _, fs in run for f in fs}))}
    weights, moves, fixed = np.zeros((len(names), _LABELS)), np.zeros((_LABELS, _LABELS)), _allowed()
    ids = [[[names[f] for f in fs] for _, _, fs in run] for run in runs]
    for step in range(ROUNDS):
        up, up_moves = -0.002 * weights * len(runs), -0.002 * moves * len(runs)
        for run, truth in zip(ids, labels):
            _, errors, by_moves = likelihood(run, truth, weights, moves + fixed)
            for f, error in zip(run, errors):
                up[f] += error
            up_moves += by_moves
        rate = 2.0 / len(runs)
        weights, moves = weights + rate * up, moves + rate * up_moves
    return names, weights, moves + fixed


def decode(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest labels of all runs; words ``first[i]:first[i+1]`` are run i. Runs advance together, word by word."""
    labels, lengths = np.zeros(len(scores), dtype=np.int64), np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    start, lengths = first[:-1][order], lengths[order]
    came_from, best = np.zeros((len(scores), _LABELS), dtype=np.int8), np.zeros((len(scores), _LABELS))
    if len(start):
        best[start] = scores[start] + moves[0]
    longest = int(lengths[0]) if len(lengths) else 0
    for t in range(1, longest):
        at = start[: np.searchsorted(-lengths, -t)] + t
        options = best[at - 1][:, :, None] + moves[None]
        came_from[at], best[at] = options.argmax(axis=1), options.max(axis=1) + scores[at]
    last = start + lengths - 1
    labels[last] = best[last].argmax(axis=1)
    for t in range(longest - 1, 0, -1):
        at = start[: np.searchsorted(-lengths, -t)] + t
        labels[at - 1] = came_from[at, labels[at]]
    return labels


def found_spans(texts: list[str], model: tuple[dict[str, int], np.ndarray, np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of what the field labels in each text, without white space and signs around it."""
    names, weights, moves = model
    owner, words, first, rows, columns = [], [], [0], [], []
    for n, text in enumerate(texts):
        for run in _runs(text) if _TELLING.search(text) else ():
            for start, end, features in run:
                known = [names[f] for f in features if f in names]
                rows += [len(words)] * len(known)
                columns += known
                owner.append(n)
                words.append((start, end))
            first.append(len(words))
    scores = np.zeros((len(words), _LABELS))
    np.add.at(scores, rows, weights[columns])
    labels = decode(scores, np.array(first), moves)
    spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    starts = set(first)
    for i, label in enumerate(labels.tolist()):
        if not label:
            continue
        (start, end), kind, own = words[i], (label - 1) // 2, spans[owner[i]]
        if label % 2 == 0 and i not in starts:
            own[-1] = (own[-1][0], kind, end)
        else:
            own.append((start, kind, end))
    for n, own in enumerate(spans):
        trimmed = [(kind, *_trimmed(texts[n], start, end)) for start, kind, end in own]
        spans[n] = [(start, kind, end) for kind, start, end in trimmed if start < end]
    return spans


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _masked(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def personal_data(text: Column | str) -> Column:
    """What personal data a text holds, as a struct.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the matches of the
    fixed patterns and ``base_sha256`` is a checksum of their list; ``spans``
    lists these and what the field adds where no pattern matched, each as
    ``kind:start:end`` in characters, the end exclusive, by start. ``masked``
    is the text with the kind of each span in its place. Null counts as empty
    and stays null when masked; an empty text has no spans.
    """
    model = trained()

    def arrow(texts: pa.Array) -> pa.Array:
        given = texts.to_pylist()
        plain, rows = [t or "" for t in given], []
        for text, whole, added in zip(plain, given, found_spans(plain, model)):
            fixed = fixed_spans(text)
            free = [s for s in added if not any(s[0] < f[2] and f[0] < s[2] for f in fixed)]
            kinds, spans = [kind for _, kind, _ in fixed], sorted(fixed + free)
            rows.append((*(kinds.count(k) for k in range(len(KINDS))), hashlib.sha256(_listed(fixed).encode()).hexdigest(), _listed(spans), _masked(whole, spans)))
        kinds = [pa.int64()] * len(KINDS) + [pa.string()] * 3
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "masked"])

    fields = ",".join(f"n_{k}:bigint" for k in KINDS)
    return F.arrow_udf(arrow, f"struct<{fields},base_sha256:string,spans:string,masked:string>").asNondeterministic()(text)


def inspected(documents: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """All rows and columns, and what :func:`personal_data` finds in column ``into``, which replaces one of that name."""
    return bound_batches(documents).withColumn(into, personal_data(F.col(text)))
