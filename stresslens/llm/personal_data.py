"""Personal data in whole texts: exact base rules, widened by a span model.

Base rules find e-mail addresses, IP addresses, payment cards and phone numbers
as written by the book.  A semi-Markov conditional random field adds the ones
that are written loosely: it scores whole candidate spans, and a dynamic
program over spans of bounded length chooses boundaries and kinds together.
The field is trained here, on base matches and loosely rewritten copies of them.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.sampling import hash_sample

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _octet(part: str) -> bool:
    """Whether ASCII digits, leading zeros allowed, are at most 255."""
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def _emails(text: str) -> list[Span]:
    """Grows each match outwards from its @, so long runs of letters cost no retries."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _LOCAL_END.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free, "email"))
        at = text.find("@", free)
    return found


def base_spans(text: str) -> list[Span]:
    """Matches of the base rules as (start, end, kind), by start, then kind as listed."""
    found = _emails(text)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(_octet(part) for part in m.group().split(".")):
                found.append((m.start(), m.end(), "ip"))
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "") if m.end() - m.start() < 40 else ""
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), "card"))
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


# Candidate tokens: pieces of plain ASCII that hold a digit or an @.  White space, other
# scripts, and quotes, brackets and separators as in JSON or CSV lines end a piece.

_ANCHOR = re.compile(r"[0-9@]")
_GAP = re.compile(r"""[^!-~]|["<>,;\[\]{}|\\]""")
_LONGEST = 6
_WIDEST = 60
_EXCERPTS = 10


def candidate_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring candidate tokens; all other words can only lie outside spans.

    Tokens wider than any written address or number are no candidates.
    """
    runs: list[list[tuple[int, int]]] = []
    end, anchor = 0, _ANCHOR.search(text)
    while anchor:
        start = anchor.start()
        while start > end and not _GAP.match(text[start - 1]):
            start -= 1
        gap = _GAP.search(text, anchor.end())
        stop = gap.start() if gap else len(text)
        if stop - start <= _WIDEST:
            if runs and runs[-1][-1][1] + 1 == start and text[start - 1].isspace():
                runs[-1].append((start, stop))
            else:
                runs.append([(start, stop)])
        end = stop
        anchor = _ANCHOR.search(text, stop)
    return runs


_EDGE_LEFT, _EDGE_RIGHT = "\"'<[{,;:", "\"'>]},;:.!?"
_RUNS = re.compile(r"(.)\1+")


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in _EDGE_LEFT:
        start += 1
    while end > start and text[end - 1] in _EDGE_RIGHT:
        end -= 1
    return start, end


def span_features(text: str, start: int, end: int) -> list[str]:
    """What a whole candidate span looks like: outline, digit count, check digit, words before."""
    span = text[start:end]
    digits = "".join(c for c in span if c in "0123456789")
    outline = "".join("9" if c in "0123456789" else "a" if c.isalpha() else c for c in span)
    short = _RUNS.sub(r"\1", outline)
    out = ["bias", "outline " + (short if len(short) < 16 else "long"), f"digits {len(digits)}", f"signs {len(set(short) - set('9a'))}"]
    if "@" in span:
        out.append("at " + str(_DOMAIN.fullmatch(span.rpartition("@")[2]) is not None))
    if "a" in outline and digits:
        out.append("letters and digits")
    if 14 <= len(digits) <= 19 and "a" not in outline:
        out.append(f"check digit {luhn(digits)}")
    if 10 <= len(digits) <= 15 and outline[0] in "+(0" and "a" not in outline:
        out.append("dialled")
    if _IP.fullmatch(span) and all(map(_octet, span.split("."))):
        out.append("four octets")
    return out


@dataclass(frozen=True)
class SpanField:
    """Weights of (kind, feature); a token outside all spans scores 0."""

    weights: dict[tuple[str, str], float]

    def segments(self, text: str, run: list[tuple[int, int]]):
        """Every span of at most six tokens in the run: (first, last + 1, start, end, features)."""
        for i in range(len(run)):
            for j in range(i + 1, min(len(run), i + _LONGEST) + 1):
                start, end = _trim(text, run[i][0], run[j - 1][1])
                if start < end and end - start <= _WIDEST:
                    yield i, j, start, end, span_features(text, start, end)

    def score(self, kind: str, features: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def best(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """Highest-scoring choice of boundaries and kinds for one run of tokens."""
        ending: list[list] = [[] for _ in range(len(run) + 1)]
        for i, j, start, end, features in self.segments(text, run):
            kind = max(KINDS, key=lambda k: self.score(k, features))
            ending[j].append((self.score(kind, features), i, (start, end, kind)))
        best, back = [0.0], [None]
        for j in range(1, len(run) + 1):
            value, step = best[j - 1], None
            for score, i, span in ending[j]:
                if best[i] + score > value:
                    value, step = best[i] + score, (i, span)
            best.append(value)
            back.append(step)
        out, j = [], len(run)
        while j:
            if back[j]:
                j, span = back[j]
                out.append(span)
            else:
                j -= 1
        return out[::-1]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _climb(field: SpanField, segments: list, size: int, gold: set[Span], rate: float) -> None:
    """One gradient step on the log-likelihood of a run, by forward and backward sums over spans."""
    scored = [(i, j, start, end, kind, features, field.score(kind, features)) for i, j, start, end, features in segments for kind in KINDS]
    ahead, behind = [0.0] + [-math.inf] * size, [-math.inf] * size + [0.0]
    for j in range(1, size + 1):
        ahead[j] = _log_sum([ahead[j - 1], *(ahead[i] + s for i, end, *_, s in scored if end == j)])
    for i in range(size - 1, -1, -1):
        behind[i] = _log_sum([behind[i + 1], *(behind[j] + s for start, j, *_, s in scored if start == i)])
    for i, j, start, end, kind, features, s in scored:
        step = ((start, end, kind) in gold) - math.exp(ahead[i] + s + behind[j] - ahead[size])
        if abs(step) > 1e-4:
            for f in features:
                field.weights[kind, f] = field.weights.get((kind, f), 0.0) * (1 - 1e-4) + rate * step


def _loosened(span: str, kind: str, pick: Random) -> str:
    """The same address or number as people write it off the record."""
    digits = "".join(c for c in span if c.isdigit())
    if kind == "phone":
        return pick.choice([f"00{digits}", f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", f"+{digits}"])
    if kind == "card":
        return pick.choice([".", "/", " ", "-"]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return span


def _spoiled(span: str, kind: str) -> str:
    """A plain number of the same length that is neither: a wrong check digit, or no sign of dialling."""
    digits = "".join(c for c in span if c.isdigit())
    return digits[:-1] + str((int(digits[-1]) + 1) % 10) if kind == "card" else "1" + digits[1:]


def fit_span_field(texts: list[str], rounds: int = 6, most_runs: int = 1500) -> SpanField:
    """Train on texts whose base matches, also loosely rewritten, are the truth.

    Runs without a match teach what to leave alone.  Nothing is random between runs.
    """
    pick, examples = Random(7), []
    for text in texts:
        truth = [s for s in base_spans(text)]
        for start, end, kind in truth:
            loose = _loosened(text[start:end], kind, pick)
            examples.append((f"x {loose} x", {(2, 2 + len(loose), kind)}))
            if kind in ("card", "phone"):
                examples.append((f"x {_spoiled(text[start:end], kind)} x", set()))
        for run in candidate_runs(text):
            first, last = run[0][0], run[-1][1]
            if len(run) <= 4 * _LONGEST:
                examples.append((text[first:last], {(s - first, e - first, k) for s, e, k in truth if first <= s and e <= last}))
    pick.shuffle(examples)
    field, ready = SpanField({}), []
    for text, gold in examples[:most_runs]:
        for run in candidate_runs(text):
            ready.append((list(field.segments(text, run)), len(run), gold))
    for turn in range(rounds):
        for segments, size, gold in ready:
            _climb(field, segments, size, gold, 0.3 / (1 + turn))
    return field


def learn_span_field(docs: DataFrame, text: str = "text", key: str = "doc_id", sampled_rows: int = 20_000) -> SpanField:
    """Fit on those of about ``sampled_rows`` texts that hold a digit or an @.

    Only short excerpts around the first such places leave the tasks.
    """

    @F.arrow_udf("array<string>")
    def excerpts(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            whole = value.as_py()
            runs = [run for run in candidate_runs(whole) if len(run) <= 4 * _LONGEST][:_EXCERPTS]
            found.append([whole[max(0, run[0][0] - _WIDEST) : run[-1][1]] for run in runs])
        return pa.array(found, pa.list_(pa.string()))

    rows = hash_sample(docs, key, sampled_rows).where(F.col(text).rlike("[0-9@]")).select(F.explode(excerpts(F.col(text))))
    return fit_span_field(sorted(r[0] for r in rows.collect()))


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Base spans, and base spans with those that the field adds where no base span lies."""
    base = base_spans(text)
    more, at = [], 0
    taken = sorted((start, end) for start, end, _ in base)
    for run in candidate_runs(text):
        for start, end, kind in field.best(text, run):
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if not any(s < end and start < e for s, e in taken[at : at + len(KINDS)]):
                more.append((start, end, kind))
    return base, sorted(base + more, key=lambda span: (span[0], KINDS.index(span[2])))


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])


def personal_data_column(text: str, field: SpanField):
    """Struct column ``(base, spans)`` of span lists, in code points with exclusive ends.

    Null and empty texts have no spans.
    """

    @F.arrow_udf("struct<base:array<struct<start:int,end:int,kind:string>>,spans:array<struct<start:int,end:int,kind:string>>>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            base, spans = find_spans(value.as_py() or "", field)
            out.append({"base": [dict(zip(("start", "end", "kind"), s)) for s in base], "spans": [dict(zip(("start", "end", "kind"), s)) for s in spans]})
        return pa.array(out, pa.struct([("base", pa.list_(_SPAN)), ("spans", pa.list_(_SPAN))]))

    return find.asNondeterministic()(F.col(text))


def mask_column(text: str, field: SpanField):
    """The text column ``text`` with every span replaced by its kind in angle brackets.

    Overlapping spans are masked as one, under the kind that starts first.  Null stays null.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            source = value.as_py()
            parts, end = [], 0
            for start, stop, kind in find_spans(source or "", field)[1]:
                if start >= end:
                    parts += [source[end:start], f"<{kind}>"]
                end = max(end, stop)
            out.append("".join(parts) + source[end:] if parts else source)
        return pa.array(out, pa.string())

    return mask(F.col(text))


def span_list(spans: str):
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_data_column("text", learn_span_field(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS),
        F.sha2(span_list("found.base").cast("binary"), 256).alias("base_sha256"),
        span_list("found.spans").alias("spans"),
    )
