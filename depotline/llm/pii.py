"""Personal data in texts: fixed patterns, completed by a conditional random field.

E-mail addresses, IP addresses, card numbers and phone numbers are first found by
patterns and checks of their digits.  Patterns fail where entries touch: a phone
number followed by a card number is one long run of digits.  A linear-chain
conditional random field over the shapes of words, trained on a small labelled
table, reads such runs word by word and adds what the patterns have missed.

Only words with a digit or an ``@`` and lone signs between them can belong to an
entry.  All other words are fixed to "outside", which cuts a text into independent
chains; only those are decoded, many at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.pii_examples import EXAMPLES
from depotline.llm.text import buffer_of, text_ranges

KINDS = ("email", "ip", "card", "phone")
# A run that starts like an address but does not go on like one is matched without the
# named group and left out.  So it is read once, not again from each of its characters.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
    "ip": re.compile(r"[0-9]++(?P<rest>\.[0-9]++\.[0-9]++\.[0-9]++)?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# What an entry that only the tagger marks has to look like; phone numbers also without "+".
MARKED = PATTERNS | {"phone": re.compile(r"\+?[0-9(][ ().0-9-]+[0-9]")}
OUTSIDE = 0
#: Tags: outside, then the first word of each kind, then further words of each kind.
TAGS = 1 + 2 * len(KINDS)
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def is_valid(kind: str, found: str) -> bool:
    """The check that a pattern's match has to pass."""
    if kind == "email":
        return True
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in found.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def is_complete(match: re.Match | None) -> bool:
    return match is not None and match.groupdict(default="").get("rest") != ""


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all valid pattern matches, in order."""
    return sorted((match.start(), number, match.end()) for number, kind in enumerate(KINDS)
                  for match in PATTERNS[kind].finditer(text)
                  if is_complete(match) and is_valid(kind, match.group()))


@lru_cache(maxsize=50_000)
def word_features(word: str) -> tuple[str, ...]:
    """Shapes of a word: digits as 9 and letters as a, in full and with runs cut short."""
    core = word.rstrip(".,;:!?")
    letters = re.sub(r"[^\W\d_]+", "a", core)
    full = re.sub("[0-9]", "9", letters)
    digits = re.sub("[^0-9]", "", core)
    found = [f"full {full}", "short " + re.sub("9+", "9", full), f"digits {len(digits)}",
             "start " + full[:2]]
    if is_complete(PATTERNS["ip"].fullmatch(core)):
        found.append(f"address {is_valid('ip', core)}")
    if core.isascii() and core.isdigit() and len(core) >= 12:
        found.append(f"check digit {is_valid('card', core)}")
    if "@" in core:
        found.append(f"mail {PATTERNS['email'].fullmatch(core) is not None}")
    return tuple(found)


@dataclass
class Tagger:
    """Weights of a linear-chain conditional random field."""
    features: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray
    start: np.ndarray

    def scores(self, word: str) -> np.ndarray:
        known = [self.features[name] for name in word_features(word) if name in self.features]
        return self.emission[known].sum(axis=0)

    def tags(self, chains: list[list[str]]) -> list[np.ndarray]:
        """Most likely tags of each chain (Viterbi), chains of like length together."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(chains)
        order = sorted(range(len(chains)), key=lambda number: len(chains[number]))
        for at in range(0, len(order), 256):
            part = order[at:at + 256]
            lengths = np.array([len(chains[number]) for number in part])
            scores = np.zeros((len(part), max(lengths.max(), 1), TAGS))
            for row, number in enumerate(part):
                for place, word in enumerate(chains[number]):
                    scores[row, place] = self.scores(word)
            best, back = scores[:, 0] + self.start, []
            for place in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.transition
                back.append(ways.argmax(axis=1))
                running = (place < lengths)[:, None]
                best = np.where(running, ways.max(axis=1) + scores[:, place], best)
            tag = best.argmax(axis=1)
            found = np.zeros(scores.shape[:2], int)
            for place in range(scores.shape[1] - 1, -1, -1):
                found[:, place] = tag
                if place:
                    tag = np.where(place < lengths, back[place - 1][np.arange(len(part)), tag], tag)
            for row, number in enumerate(part):
                out[number] = found[row, :lengths[row]]
        return out


def _read_example(line: str) -> tuple[list[str], list[int]]:
    words, tags = [], []
    for kind, marked, plain in re.findall(r"\{(\w+)\|([^}]*)\}|([^{}]+)", line):
        for place, word in enumerate((marked or plain).split()):
            words.append(word)
            tags.append(1 + KINDS.index(kind) + len(KINDS) * (place > 0) if kind else OUTSIDE)
    return words, tags


def train_tagger(examples: Iterable[str] = EXAMPLES, rounds: int = 150, rate: float = 0.1,
                 penalty: float = 0.002) -> Tagger:
    """Fit the field to labelled lines by gradient ascent on their likelihood."""
    chains = []
    for words, tags in map(_read_example, examples):
        for start, end in _chains(words):
            chains.append((words[start:end], tags[start:end]))
    names = sorted({name for words, _ in chains for word in words for name in word_features(word)})
    features = {name: number for number, name in enumerate(names)}
    known = [[[features[name] for name in word_features(word)] for word in words] for words, _ in chains]
    parts = [np.zeros((len(names), TAGS)), np.zeros((TAGS, TAGS)), np.zeros(TAGS)]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, rounds + 1):
        slopes = [-penalty * part for part in parts]
        for (_, tags), own in zip(chains, known):
            _add_slopes(slopes, parts, own, tags)
        for number, slope in enumerate(slopes):
            mean[number] = 0.9 * mean[number] + 0.1 * slope
            square[number] = 0.99 * square[number] + 0.01 * slope ** 2
            parts[number] += (rate * mean[number] / (1 - 0.9 ** step)
                              / (np.sqrt(square[number] / (1 - 0.99 ** step)) + 1e-8))
    return Tagger(features, *parts)


def _add_slopes(slopes, parts, known, tags) -> None:
    """Observed minus expected counts of one chain, by the forward-backward method."""
    emission, transition, start = parts
    scores = np.array([emission[own].sum(axis=0) for own in known])
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[0] = start + scores[0]
    for place in range(1, len(scores)):
        forward[place] = np.logaddexp.reduce(forward[place - 1][:, None] + transition, axis=0) + scores[place]
    for place in range(len(scores) - 2, -1, -1):
        backward[place] = np.logaddexp.reduce(transition + scores[place + 1] + backward[place + 1], axis=1)
    total = np.logaddexp.reduce(forward[-1])
    single = np.exp(forward + backward - total)
    for place, (own, tag) in enumerate(zip(known, tags)):
        slopes[0][own] -= single[place]
        slopes[0][own, tag] += 1
        if place:
            slopes[1] -= np.exp(forward[place - 1][:, None] + transition + scores[place] + backward[place] - total)
            slopes[1][tags[place - 1], tag] += 1
    slopes[2] -= single[0]
    slopes[2][tags[0]] += 1


_POSSIBLE = re.compile(r"[^ ]*[0-9@][^ ]*|[().+-]+")


def _chains(words: list[str]) -> list[tuple[int, int]]:
    """Ranges of words that can belong to an entry."""
    marks = [0, *(int(_POSSIBLE.fullmatch(word) is not None) for word in words), 0]
    edges = np.flatnonzero(np.diff(marks))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def candidate_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Passages of ``texts`` that can hold an entry: the text's number, the passage's
    first character in it, and the passage.  A passage is a run of words that
    ``_chains`` would keep, with nothing but spaces between them."""
    data, offsets = buffer_of(pc.fill_null(texts, ""))
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    digit = (data >= 48) & (data <= 57)
    sign = (data == 40) | (data == 41) | (data == 43) | (data == 45) | (data == 46)
    starts_word = ~blank
    starts_word[1:] &= blank[:-1]
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts_word[filled] = ~blank[filled]
    starts = np.flatnonzero(starts_word)
    if not len(starts):
        return np.zeros(0, int), np.zeros(0, int), []
    hits = np.add.reduceat((digit | (data == 64)).astype(np.int32), starts)
    others = np.add.reduceat((~(blank | sign)).astype(np.int32), starts)
    edges = np.append(np.flatnonzero(blank), len(data))
    edges = np.union1d(edges, offsets[1:])
    ends = edges[np.searchsorted(edges, starts, side="right")]
    keep = (hits > 0) | (others == 0)
    joined = np.zeros(len(starts), bool)
    gaps = np.concatenate([[0], np.cumsum(data != 32)])
    joined[1:] = keep[1:] & keep[:-1] & (gaps[starts[1:]] == gaps[ends[:-1]])
    text = np.searchsorted(offsets, starts, side="right") - 1
    joined[1:] &= text[1:] == text[:-1]
    first = np.flatnonzero(keep & ~joined)
    last = np.flatnonzero(keep & ~np.append(joined[1:], False))
    useful = np.add.reduceat(np.where(keep, hits, 0), first) > 0 if len(first) else np.zeros(0, bool)
    first, last = first[useful], last[useful]
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    whole = data.tobytes()
    passages = [whole[start:end].decode() for start, end in zip(starts[first].tolist(), ends[last].tolist())]
    return text[first], characters[starts[first]] - characters[offsets[text[first]]], passages


def _tagged_spans(passage: str, tags: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the entries that tags mark in a passage."""
    spans: list[tuple[int, int, int]] = []
    for word, tag in zip(re.finditer("[^ ]+", passage), tags):
        if tag == OUTSIDE:
            continue
        kind, further = (tag - 1) % len(KINDS), tag > len(KINDS)
        end = word.start() + len(word.group().rstrip(".,;:!?"))
        if further and spans and spans[-1][1] == kind:
            spans[-1] = (spans[-1][0], kind, end)
        else:
            spans.append((word.start(), kind, end))
    return [span for span in spans if _plausible(span[1], passage[span[0]:span[2]])]


def _plausible(kind: int, found: str) -> bool:
    """Marked entries have the form of their kind and pass the same checks of their
    digits as pattern matches."""
    return is_complete(MARKED[KINDS[kind]].fullmatch(found)) and is_valid(KINDS[kind], found)


def find_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple[int, int, int, bool]]]:
    """For each text ``(start, kind number, end, found by pattern)``, in order."""
    out: list[list[tuple[int, int, int, bool]]] = [[] for _ in range(len(texts))]
    numbers, places, passages = candidate_passages(texts)
    distinct = list(dict.fromkeys(passages))
    tags = tagger.tags([[word for word in passage.split(" ") if word] for passage in distinct])
    found: dict[str, list[tuple[int, int, int, bool]]] = {}
    for passage, own in zip(distinct, tags):
        base = pattern_spans(passage)
        more = [span for span in _tagged_spans(passage, own)
                if all(span[2] <= start or end <= span[0] for start, _, end in base)]
        found[passage] = sorted([(*span, True) for span in base] + [(*span, False) for span in more])
    for number, place, passage in zip(numbers.tolist(), places.tolist(), passages):
        out[number] += [(place + start, kind, place + end, base) for start, kind, end, base in found[passage]]
    return out


def personal_data(text: Column, tagger: Tagger) -> Column:
    """Entries of each text as structs ``(kind, start, end, base)`` by start and kind;
    positions count characters, ends are exclusive.  ``base`` marks pattern matches.
    A null or empty text has none."""
    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        rows: list = []
        for start, end in text_ranges(texts):
            rows += [[{"kind": KINDS[kind], "start": first, "end": last, "base": base}
                      for first, kind, last, base in found]
                     for found in find_spans(texts.slice(start, end - start), tagger)]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                                  ("end", pa.int32()), ("base", pa.bool_())])))

    return spans(text.cast("string"))


def _masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    pieces, place = [], 0
    for first, kind, last, _ in spans:
        if last > place:
            pieces += [text[place:first], f"[{KINDS[kind]}]"] if first >= place else []
            place = last
    return "".join(pieces) + text[place:]


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with every entry in ``text`` replaced by its kind in brackets, and
    ``n_chars`` counted anew where there is such a column.  Null texts stay null."""
    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        parts = []
        for start, end in text_ranges(texts):
            part = texts.slice(start, end - start)
            found = find_spans(part, tagger)
            masked = [_masked(part[row].as_py(), spans) for row, spans in enumerate(found) if spans]
            parts.append(pc.replace_with_mask(part, pa.array([bool(spans) for spans in found], pa.bool_()),
                                              pa.array(masked, texts.type)))
        return pa.concat_arrays(parts) if parts else texts

    cleaned = docs.withColumn("text", clean(F.col("text").cast("string")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned
