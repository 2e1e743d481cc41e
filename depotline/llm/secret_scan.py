"""Secrets left in texts: passwords, access keys and tokens.

Candidates are all values given to a name such as "password" or "token", whatever their
length and characters, and every long run of letters and digits.  That also finds
settings, checksums, paths and long names.  A random forest tells them apart by the
length of a candidate, how its kinds of characters alternate, how much of it ordinary
words cover, whether it looks like a path or code, and the words beside it.  It is
trained on labelled findings.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from depotline.llm.pii import candidate_passages
from depotline.llm.text import text_ranges

#: A name that announces a secret, up to its value.
NAMED = r"""(?i)(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|bearer|credentials?|key)["']?(?:[ \t]*(?::=|=>|==?|:)[ \t]*|[ \t]+is[ \t]+)"""
#: The value is quoted, or ends at a blank, a closing quote or the next part of a query string.
NAMED_VALUE = re.compile(NAMED + r"""(?:"([^"\n]+)"|'([^'\n]+)'|((?:(?!["'](?:[\s,;:)\]}>]|$)|&\w+=)\S)+))""")
#: Other candidates are runs of these characters with at least one digit, or access key ids.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.:-])[A-Za-z0-9+/_.:-]{15,}(?![A-Za-z0-9+/_:-])")
NAMES_SECRET = re.compile(r"(?i)(pass(word|wd)?|pwd|secret|token|bearer|authorization|credential|(api|access|aws|private)[ _-]?key)")
NAMES_OTHER = re.compile(r"(?i)\b(sha\d*|md5|commit|revision|checksum|hash|uuid|id|file|order|card|version)\b")
#: Ordinary words and parts of names; what they cover of a candidate is not random.
DICTIONARY = re.compile(
    "(?i)(" + "|".join("""abstract action address article class client code common config control count customer data
    default error event every example factory file final find function general get group handler here https image
    index inter item large library list local manager module name nation number object order package page part
    password path process product python query record report request resource result secret send server service
    session site source storm string system table test text thunder time token type update user value version
    view warehouse www your""".split()) + ")")


#: Calls, variables and marks that stand for a value to be filled in.
STANDS_FOR_VALUE = re.compile(r"[A-Za-z_][\w.]*[(\[].*|[$%]?[{<(\[].*|[$%][A-Za-z_]+%?|(.)\1*|[a-z_]+(\.[a-z_]+)+")
OPENING = {")": "(", "]": "[", "}": "{", ">": "<"}


@dataclass
class Forest:
    """Trees as arrays: split feature (-1 in leaves), threshold, children and share of
    secrets of each node."""
    trees: list[tuple[np.ndarray, ...]]

    def share(self, rows: np.ndarray) -> np.ndarray:
        """Mean share of secrets in the leaves that each row reaches."""
        total = np.zeros(len(rows))
        for feature, threshold, below, above, share in self.trees:
            node = np.zeros(len(rows), int)
            while (feature[node] >= 0).any():
                right = rows[np.arange(len(rows)), np.maximum(feature[node], 0)] > threshold[node]
                node = np.where(feature[node] < 0, node, np.where(right, above[node], below[node]))
            total += share[node]
        return total / max(len(self.trees), 1)


def features(found: str, before: str, after: str) -> list[float]:
    """What the forest looks at; ``before`` and ``after`` are the neighbouring words."""
    kinds = re.sub("[^Aa9]", "-", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", found))))
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / len(found)
    return [len(found), changes, kinds.count("9") / len(found), kinds.count("A") / len(found),
            kinds.count("-") / len(found), sum(len(m.group()) for m in DICTIONARY.finditer(found)) / len(found),
            found.count("/") + found.count("."), re.fullmatch("[0-9a-f]+", found) is not None,
            re.fullmatch("A[A-Z]{3}[A-Z0-9]{16}", found) is not None,
            NAMES_SECRET.search(before) is not None, NAMES_OTHER.search(before) is not None,
            re.search("""([=:]|\\bis)["' ]*$""", before) is not None, after.startswith(('"', "'")),
            len(set(kinds)), re.fullmatch("[A-Z]?[a-z]+|[A-Z]+|[0-9.]+", found) is not None,
            STANDS_FOR_VALUE.fullmatch(found) is not None]


def features_at(text: str, first: int, last: int) -> list[float]:
    """Features of a part of ``text`` with the words beside it."""
    before = " ".join(text[max(0, first - 30):first].split(" ")[-3:])
    return features(text[first:last], before, text[last:last + 10])


def named_values(text: str) -> list[tuple[int, int]]:
    """``(start, end)`` of the values given to names that announce a secret, without the
    punctuation of the sentence around them."""
    out = []
    for match in NAMED_VALUE.finditer(text):
        first, last = match.span(match.lastindex)
        if match.lastindex == 3:
            while last > first and (text[last - 1] in ".,;:" or text[last - 1] in OPENING
                                    and OPENING[text[last - 1]] not in text[first:last]):
                last -= 1
        if last > first:
            out.append((first, last))
    return out


def candidates(text: str, start: int = 0, end: int | None = None) -> list[tuple[int, int, list[float]]]:
    """``(start, end, features)`` of the long runs in a part of a text."""
    out = []
    for match in CANDIDATE.finditer(text, start, len(text) if end is None else end):
        found = match.group().rstrip(".:")
        if len(found) >= 15 and re.search("[0-9]", found) or re.fullmatch("AKIA[A-Z0-9]{16}", found):
            last = match.start() + len(found)
            out.append((match.start(), last, features_at(text, match.start(), last)))
    return out


def train_forest(findings: Iterable[str], trees: int = 60, depth: int = 6, seed: int = 5) -> Forest:
    """Grow trees on random draws of the labelled findings, with random features at
    each split."""
    rows, labels = [], []
    for line in findings:
        marked = re.compile(r"\{(\w+)\|([^}]*)\}")
        plain = marked.sub(r"\2", line)
        for match in marked.finditer(line):
            at = len(marked.sub(r"\2", line[:match.start()]))
            rows.append(features_at(plain, at, at + len(match[2])))
            labels.append(match[1] == "secret")
    table, truth, rng = np.array(rows, float), np.array(labels, float), np.random.default_rng(seed)
    return Forest([_grow(table[drawn], truth[drawn], depth, rng)
                   for drawn in rng.integers(0, len(table), (trees, len(table)))])


def _grow(table: np.ndarray, truth: np.ndarray, depth: int, rng) -> tuple[np.ndarray, ...]:
    nodes: list[list[float]] = []

    def add(rows: np.ndarray, left: int) -> int:
        number = len(nodes)
        share = truth[rows].mean()
        nodes.append([-1, 0.0, 0, 0, share])
        if left and 0 < share < 1:
            best = (np.inf, 0, 0.0)
            for feature in rng.choice(table.shape[1], 5, replace=False):
                values = np.unique(table[rows, feature])
                for cut in (values[1:] + values[:-1]) / 2:
                    above = table[rows, feature] > cut
                    impurity = sum(part.size * part.mean() * (1 - part.mean())
                                   for part in (truth[rows[above]], truth[rows[~above]]))
                    best = min(best, (impurity, int(feature), float(cut)))
            if best[0] < np.inf:
                above = table[rows, best[1]] > best[2]
                nodes[number][:2] = best[1:]
                nodes[number][2] = add(rows[~above], left - 1)
                nodes[number][3] = add(rows[above], left - 1)
        return number

    add(np.arange(len(table)), depth)
    columns = np.array(nodes, float).T
    return columns[0].astype(int), columns[1], columns[2].astype(int), columns[3].astype(int), columns[4]


def scan_texts(texts: pa.Array, forest: Forest) -> list[list[tuple[int, int, float]]]:
    """``(start, end, share)`` of all candidates of each text, in order."""
    out: list[list[tuple[int, int, float]]] = [[] for _ in range(len(texts))]
    numbers, starts, passages = candidate_passages(texts)
    parts = [(number, start, start + len(passage)) for number, start, passage
             in zip(numbers.tolist(), starts.tolist(), passages) if CANDIDATE.search(passage)]
    # Passages have digits; the rare access key without one is looked up by its prefix.
    for number in np.flatnonzero(pc.fill_null(pc.match_substring(texts, "AKIA"), False)).tolist():
        parts += [(number, match.start(), match.end())
                  for match in re.finditer(r"\bAKIA[A-Z]{16}\b", texts[number].as_py())]
    found, named = {}, {}
    for number in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, NAMED), False)).tolist():
        text = texts[number].as_py()
        named[number] = named_values(text)
        found |= {(number, first, last): features_at(text, first, last) for first, last in named[number]}
    for number, start, end in parts:
        for first, last, row in candidates(texts[number].as_py(), start, end):
            # A run that reaches into a named value is that value, or its name as well.
            values = named.get(number, [])
            at = bisect_left(values, last, key=lambda value: value[0])
            if not at or values[at - 1][1] <= first:
                found[number, first, last] = row
    if found:
        places = sorted(found)
        shares = forest.share(np.array([found[place] for place in places], float))
        for (number, first, last), share in zip(places, shares.tolist()):
            out[number].append((first, last, share))
    return out


def secrets(text: Column, forest: Forest) -> Column:
    """Candidates of each text as structs ``(start, end, score)``; a score of 0.5 and
    more means a secret.  Positions count characters, ends are exclusive; a null or
    empty text has none."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf("array<struct<start:int,end:int,score:double>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows: list = []
        for start, end in text_ranges(texts):
            rows += [[{"start": first, "end": last, "score": share} for first, last, share in found]
                     for found in scan_texts(texts.slice(start, end - start), forest)]
        return pa.array(rows, kind)

    return scan(text.cast("string"))
