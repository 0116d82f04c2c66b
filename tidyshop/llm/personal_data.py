"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their usual
forms. The random field adds other written forms, such as ``(017) 555-7713`` or
``jane [at] mail.example``. It scores whole candidate spans by features of the full span (digits,
separators, check digit, neighbours), and dynamic programming over the tokens chooses the
boundaries and kinds that score best together. Spans have a bounded number of tokens.

The model is fitted on labelled snippets written from format rules with a fixed seed, which takes
about a second, and its few weights are sent to the tasks.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 14

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")
_HINT = re.compile(r"[0-9@]|[(\[{]\s?at\s?[)\]}]", re.IGNORECASE)
_FIRST_LAST = re.compile(r"(?:[+(]?\s?[0-9]|[A-Za-z0-9]).*[A-Za-z0-9]\Z", re.DOTALL)
_AT = re.compile(r"\s?(?:@|[(\[{]\s?at\s?[)\]}])\s?", re.IGNORECASE)
_DOT = re.compile(r"\s?[(\[{]\s?dot\s?[)\]}]\s?|\sdot\s", re.IGNORECASE)
_PLAIN_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
_REACH = 120

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _ip_parts(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches from left to right; each holds one @, so the text is searched from sign to sign."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1, at):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start. Kinds are searched on their own."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if not _DIGITS.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if _ip_parts(m[0])]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.findall(m[0])) <= 15]


def span_features(text: str, start: int, end: int) -> list[str] | None:
    """Features of a whole candidate span; None if no kind can look like that."""
    span = text[start:end]
    before, after = text[max(0, start - 1) : start], text[end : end + 1]
    if not _FIRST_LAST.match(span) or "\n" in span:
        return None
    left = "alnum" if before.isalnum() else before if before in "+-./_@#$=\"'" else "other"
    right = "alnum" if after.isalnum() else after if after in "-/_@%\"'" else "other"
    if after == "." and text[end + 1 : end + 2].isalnum():
        right = "more"
    edges = [f"left={left}", f"right={right}", f"edges={left in ('other', '')}{right in ('other', '')}"]
    address = _AT.search(span)
    if address:
        plain = _DOT.sub(".", _AT.sub("@", span))
        whole = _PLAIN_EMAIL.fullmatch(plain) is not None
        return [*edges, "sign", f"address={whole}", f"plain={plain == span}"]
    if re.search(r"[^0-9 ().+-]", span):
        return None
    digits = _DIGITS.findall(span)
    count = len(digits)
    if count < 7 or count > 19:
        return None
    groups = [len(g) for g in re.findall("[0-9]+", span)]
    marks = "".join(sorted(set(re.findall(r"[^0-9]", span))))
    call = re.fullmatch(r"(\+?[0-9]{1,3}[ .-]?)?(\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{4}", span)
    return [
        *edges,
        f"digits={count if count < 12 else '12-15' if count < 16 else '16+'}",
        f"groups={len(groups)}",
        f"marks={marks}",
        f"check={count > 12 and luhn(''.join(digits))}",
        f"quad={len(groups) == 4 and marks == '.' and max(groups) < 4}",
        f"call={call is not None}",
        f"fours={len(groups) > 2 and set(groups[:-1]) == {4}}",
    ]


class SpanModel:
    """Weights of (kind, feature); text outside spans scores 0."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = defaultdict(float, weights or {})

    def lattice(self, text: str, start: int = 0, end: int | None = None):
        """Tokens of ``text[start:end]`` and all spans over them that can be scored."""
        tokens = [m.span() for m in _TOKEN.finditer(text, start, len(text) if end is None else end)]
        spans = []
        for i, (a, _) in enumerate(tokens):
            if text[a] in ")]}.,-@%":
                continue
            for j in range(i, min(i + MAX_TOKENS, len(tokens))):
                b = tokens[j][1]
                if b - a < 7:
                    continue
                features = span_features(text, a, b)
                if features:
                    spans.append((i, j + 1, features))
        return tokens, spans

    def score(self, kind: str, features: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def best(self, text: str, start: int, end: int, margin: float) -> list[Span]:
        """The best segmentation of a stretch of text; a span must score above ``margin``."""
        tokens, spans = self.lattice(text, start, end)
        ending = defaultdict(list)
        for i, j, features in spans:
            value, kind = max((self.score(k, features), k) for k in KINDS)
            if value > margin:
                ending[j].append((value - margin, i, kind))
        best, back = [0.0] * (len(tokens) + 1), [None] * (len(tokens) + 1)
        for j in range(1, len(tokens) + 1):
            best[j] = best[j - 1]
            for value, i, kind in ending[j]:
                if best[i] + value > best[j]:
                    best[j], back[j] = best[i] + value, (i, kind)
        found, j = [], len(tokens)
        while j:
            if back[j]:
                i, kind = back[j]
                found.append((kind, tokens[i][0], tokens[j - 1][1]))
                j = i
            else:
                j -= 1
        return found[::-1]

    def fit(self, snippets: list[tuple[str, list[Span]]], epochs: int = 12, rate: float = 0.3, decay: float = 1e-3) -> SpanModel:
        """Maximum likelihood by gradient steps; expected features come from the forward and backward sums."""
        prepared = []
        for text, truth in snippets:
            tokens, spans = self.lattice(text)
            wanted = {(a, b): kind for kind, a, b in truth}
            prepared.append((len(tokens), spans, [wanted.get((tokens[i][0], tokens[j - 1][1])) for i, j, _ in spans]))
        for _ in range(epochs):
            for n, spans, labels in prepared:
                scored = [[math.exp(min(30.0, self.score(k, f))) for k in KINDS] for _, _, f in spans]
                ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
                ends, starts = defaultdict(list), defaultdict(list)
                for s, (i, j, _) in enumerate(spans):
                    ends[j].append((i, sum(scored[s])))
                    starts[i].append((j, sum(scored[s])))
                for j in range(1, n + 1):
                    ahead[j] = ahead[j - 1] + sum(ahead[i] * v for i, v in ends[j])
                for i in range(n - 1, -1, -1):
                    behind[i] = behind[i + 1] + sum(behind[j] * v for j, v in starts[i])
                for (i, j, features), values, label in zip(spans, scored, labels, strict=True):
                    for kind, value in zip(KINDS, values, strict=True):
                        step = (kind == label) - ahead[i] * value * behind[j] / ahead[n]
                        if abs(step) > 1e-3:
                            for f in features:
                                w = self.weights[kind, f]
                                self.weights[kind, f] = w + rate * (step - decay * w)
        return self


def labelled_snippets(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Made-up sentences with personal data in many written forms, and look-alikes without any."""
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("abcdefghilmnoprstuv") for _ in range(draw.randint(2, 8)))

    def card() -> str:
        body = digits(15)
        number = next(body + c for c in "0123456789" if luhn(body + c))
        return draw.choice([" ", "-", "", "."]).join(number[i : i + 4] for i in range(0, 16, 4))

    def failing() -> str:
        return next(n for n in iter(lambda: digits(draw.choice([13, 14, 15, 16, 16, 16, 18])), "") if not luhn(n))

    forms = {
        "email": [
            lambda: f"{word()}.{digits(2)}@{word()}.{word()}.com",
            lambda: f"{word()} {draw.choice(['(at)', '[at]', '{at}'])} {word()}.org",
            lambda: f"{word()}[at]{word()}[dot]net",
            lambda: f"{word()} (at) {word()} (dot) com",
        ],
        "ip": [lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4))],
        "card": [card],
        "phone": [
            lambda: f"+{draw.randint(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}",
            lambda: f"({digits(3)}) {digits(3)}-{digits(4)}",
            lambda: f"{digits(3)}-{digits(3)}-{digits(4)}",
            lambda: f"{digits(3)}.{digits(3)}.{digits(4)}",
            lambda: f"+{draw.randint(1, 99)} {digits(3)} {digits(3)} {digits(4)}",
        ],
    }
    plain = [
        failing,
        failing,
        lambda: f"{draw.randint(1900, 2030)}-{digits(2)}-{digits(2)}",
        lambda: f"{draw.randint(1900, 2030)}-{draw.randint(1900, 2030)}",
        lambda: f"{digits(2)}.{digits(2)}.{draw.randint(1900, 2030)}",
        lambda: f"version {digits(1)}.{digits(1)}.{digits(2)}",
        lambda: f'token = "{"".join(draw.choice("0123456789abcdef") for _ in range(40))}"',
        lambda: f"{digits(3)} {digits(3)} {digits(3)}",
        lambda: f"{digits(2)}-{digits(5)}-{digits(3)}-{digits(1)}",
        lambda: f"{digits(1)},{digits(3)},{digits(3)}.{digits(2)}",
        lambda: digits(draw.randint(5, 12)),
        lambda: f"{word()} (at {word()}) {digits(4)}",
        lambda: f"{failing()} {failing()}",
        lambda: f"({digits(1)}) {digits(4)} ({digits(1)}) {digits(4)}",
    ]
    made = []
    for _ in range(count):
        text, spans = word(), []
        for _ in range(draw.randint(1, 2)):
            text += " "
            if draw.random() < 0.5:
                kind = draw.choice(KINDS)
                value = draw.choice(forms[kind])()
                spans.append((kind, len(text), len(text) + len(value)))
            else:
                value = draw.choice(plain)()
            text += value + draw.choice([" ", ". ", ", ", "; ", "!! "]) + word()
        made.append((text, spans))
    return made


@lru_cache(maxsize=1)
def default_model() -> SpanModel:
    """The model fitted on 500 snippets."""
    return SpanModel().fit(labelled_snippets(500, seed=1))


def model_spans(text: str, model: SpanModel, taken: list[Span], margin: float) -> list[Span]:
    """Spans that the model adds outside ``taken``.

    No span can lie further than ``_REACH`` characters from a digit or an at sign, so only the
    surroundings of those are searched.
    """
    stretches: list[list[int]] = []
    at = 0
    while hint := _HINT.search(text, at):
        start, end = max(0, hint.start() - _REACH), min(len(text), hint.end() + _REACH)
        start = start and (text.rfind(" ", 0, start) + 1 or start)
        if stretches and start <= stretches[-1][1]:
            stretches[-1][1] = end
        else:
            stretches.append([start, end])
        at = hint.end()
    used = sorted((a, b) for _, a, b in taken)
    found = []
    for start, end in stretches:
        found += [s for s in model.best(text, start, end, margin) if not any(a < s[2] and s[1] < b for a, b in used)]
    return found


def personal_spans(text: Column, margin: float = 2.0) -> Column:
    """All spans of a text: an array of (kind, start, end, by_pattern), by kind and start.

    Positions count code points; ``end`` is exclusive. Null and empty texts have no spans. Spans of
    the model never touch those of the patterns.
    """
    weights = dict(default_model().weights)
    fields = [pa.field("kind", pa.string()), pa.field("start", pa.int64()), pa.field("end", pa.int64()), pa.field("by_pattern", pa.bool_())]

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SpanModel(weights)
        for array in batches:
            rows = []
            for value in array:
                content = value.as_py() or ""
                if not _HINT.search(content):
                    rows.append([])
                    continue
                fixed = pattern_spans(content)
                both = [(*s, True) for s in fixed] + [(*s, False) for s in model_spans(content, model, fixed, margin)]
                both.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                rows.append([dict(zip(("kind", "start", "end", "by_pattern"), s, strict=True)) for s in both])
            yield pa.array(rows, pa.list_(pa.struct(fields)))

    return find(text)


def redact(df: DataFrame, text: str = "text", margin: float = 2.0) -> DataFrame:
    """``df`` with personal data in ``text`` replaced by its kind, as in ``<email>``.

    Overlapping spans are replaced together, named after the first. Nulls stay null, and texts
    without personal data stay as they are.
    """
    weights = dict(default_model().weights)

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SpanModel(weights)
        for array in batches:
            rows = []
            for value in array:
                content = value.as_py()
                if content and _HINT.search(content):
                    fixed = pattern_spans(content)
                    content = replace_spans(content, fixed + model_spans(content, model, fixed, margin))
                rows.append(content)
            yield pa.array(rows, pa.string())

    return df.withColumn(text, clean(df[text]))


def replace_spans(text: str, spans: list[Span]) -> str:
    """The text with each run of overlapping spans replaced by the kind of its first."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
