"""Personal data in whole texts: fixed patterns, and a trained tagger for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers
in one walk over the text. A character-level tagger finds the same data in other
spellings, such as ``jane (at) mail (dot) org`` or ``(310) 555-0100``. It learns
from a bounded sample of the patterns' finds, written in such ways. It reads every
text in overlapping windows; each character takes its tag from the window in whose
middle it lies, so a text has one sequence of tags, whatever the windows.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.tagger import Tagger, characters, decode, train
from pointcluster.llm.words import groups

KINDS = ("email", "ip", "card", "phone")
#: Characters in a window, and between the beginnings of two windows.
WINDOW, STRIDE = 512, 448
#: Windows read at once.
TOGETHER = 1024
#: Labelled windows used for training, their characters, and the spellings in which each is read.
TRAINING_WINDOWS, TRAINING_LENGTH, SPELLINGS = 1000, 80, 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match takes all digits it can reach, so the next one never begins inside a number.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AT = r"(?: ?@ ?| ?[(\[{] ?(?:at|@) ?[)\]}] ?)"
_DOT = r"(?:\.| ?[(\[{] ?(?:dot|\.) ?[)\]}] ?| dot )"
_WRITTEN_EMAIL = re.compile(
    rf"[a-z0-9._%+-]+(?:{_AT}[a-z0-9-]+(?:{_DOT}[a-z0-9-]+)+| at [a-z0-9-]+(?: dot [a-z0-9-]+)+)", re.IGNORECASE
)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    past, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            past = domain.end()
            yield start, past
        at = text.find("@", max(at + 1, past))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all pattern finds, in order, by code point; time grows with the length of the text."""
    found = [(start, end, "email") for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        if match.end() - match.start() < 40 and 12 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append((*match.span(), "card"))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _respelt(kind: str, text: str, rng: random.Random) -> str:
    """A find of the patterns in a spelling that they miss."""
    if kind == "email":
        at, dot = rng.choice([(" at ", " dot "), ("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), (" @ ", ".")])
        local, domain = text.split("@")
        return local + at + domain.replace(".", dot)
    if kind == "ip":
        return text.replace(".", rng.choice(["[.]", " . ", "(.)", " dot ", "[dot]"]))
    digits = _digits(text)
    if kind == "card":
        return rng.choice([".", "_", "/", "  ", " - "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{}/{}/{}", "{} {} {}", "00" + digits[:-10] + " {} {} {}"]).format(area, middle, last)


def _harmless(rng: random.Random) -> str:
    """A date, an amount, a code or another run of digits that is no personal data."""

    def some(n: int, signs: str = "0123456789") -> str:
        return "".join(rng.choices(signs, k=n))

    year, month, day = rng.randrange(1900, 2100), rng.randrange(1, 13), rng.randrange(1, 29)
    return rng.choice(
        [
            f"{year}-{month:02}-{day:02} {some(2)}:{some(2)}:{some(2)}", f"{day:02}.{month:02}.{year} - {day:02}.{month:02}.{year + 1}",
            f"{year}-{year + 9}", f"{some(3)},{some(3)}.{some(2)}", f"978-{some(1)}-{some(2)}-{some(6)}-{some(1)}", some(rng.randrange(5, 24)),
            some(rng.randrange(12, 41), "0123456789abcdef"), f"v{some(1)}.{some(2)}.{some(1)}", f"{some(2)}.{some(3)}/{some(4)}-{some(2)}",
        ]
    )


def training_windows(samples: list[tuple[str, list[tuple[int, int, str]]]], seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and tags from ``samples``, each a stretch of text and the patterns' finds in it.

    Every find is put in another spelling, left as it is, or replaced by digits that are no personal data.
    """
    rng = random.Random(seed)
    samples = [sample for sample in samples for _ in range(SPELLINGS if sample[1] else 1)]
    inputs = np.full((len(samples), TRAINING_LENGTH), ord(" "), dtype=np.uint32)
    tags = np.zeros(inputs.shape, dtype=np.int64)
    for (text, spans), codes, own in zip(samples, inputs, tags):
        done, past = "", 0
        for first, end, kind in spans:
            if first < past:
                continue
            done, found, dice = done + text[past:first], text[first:end], rng.random()
            if dice < 0.25:
                done += _harmless(rng)
            else:
                found = _respelt(kind, found, rng) if dice < 0.8 else found
                tag = 1 + 2 * KINDS.index(kind)
                own[len(done) : len(done) + len(found)] = tag + 1
                own[len(done) : len(done) + 1] = tag
                done += found
            past = end
        done = (done + text[past:])[:TRAINING_LENGTH]
        codes[: len(done)] = _codes(done)
    return characters(inputs), tags


def learn_personal_data(documents: DataFrame, windows: int = TRAINING_WINDOWS) -> Tagger:
    """Train a tagger on at most ``windows`` stretches of ``documents``, labelled by the patterns.

    Only this sample is bounded; it is picked by a hash of the id and holds
    stretches with and without finds.
    """
    telling = documents.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    share = min(1.0, 2 * windows / max(1, telling.count()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            found = []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text)
                places = [(start * 7) % (TRAINING_LENGTH // 2) for start, _, _ in spans[:2]]
                for at in [*(max(0, span[0] - before) for span, before in zip(spans, places)), len(text) // 3]:
                    past = at + TRAINING_LENGTH
                    # A stretch ends before a find that it would cut.
                    past = min([past, *(s for s, e, _ in spans if s < past < e and s > at)])
                    at = max([at, *(e for s, e, _ in spans if s < at < e)])
                    own = [{"first": s - at, "past": e - at, "kind": kind} for s, e, kind in spans if at <= s and e <= past]
                    found.append({"window": text[at:past], "spans": own})
            yield pa.RecordBatch.from_pylist(found, schema=layout)

    span = pa.struct([("first", pa.int32()), ("past", pa.int32()), ("kind", pa.string())])
    layout = pa.schema([("window", pa.string()), ("spans", pa.list_(span))])
    dice = F.pmod(F.xxhash64("doc_id", F.lit("tagger sample")), F.lit(1 << 30)) / (1 << 30)
    rows = (
        telling.where(dice < share)
        .mapInArrow(cut, "window string, spans array<struct<first:int,past:int,kind:string>>")
        .dropDuplicates(["window"])
        .orderBy(F.xxhash64("window"), "window")
        .limit(windows)
        .collect()
    )
    return train(*training_windows([(row.window, [tuple(span) for span in row.spans]) for row in rows]), 1 + 2 * len(KINDS))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _plausible(text: str, first: int, past: int, kind: str) -> bool:
    """Whether a tagged stretch can be what it is tagged as, and is no part of a longer number or code."""
    found, before, after = text[first:past], text[max(0, first - 2) : first], text[past : past + 2]
    if before[-1:].isalnum() or after[:1].isalnum() or re.fullmatch(r"\w[-./_:,+]", before) or re.fullmatch(r"[-./_:,@]\w", after):
        return False
    if kind == "email":
        return _WRITTEN_EMAIL.fullmatch(found) is not None
    digits = _digits(found)
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(len(part) <= 3 and int(part) <= 255 for part in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    # Without a plus sign, only its groups tell a phone number from any other.
    return 9 <= len(digits) <= 15 and re.fullmatch(r"\(?[0-9]+\)?(?:[ ./-]{1,2}\(?[0-9]+\)?){2,}", found) is not None


def _tagged_spans(model: Tagger, texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """What the tagger finds in every text."""
    codes = characters(_codes("".join(texts)))
    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    starts = ends - [len(text) for text in texts]
    # Windows lie at equal distances, but the last one ends with its text.
    counts = np.where(ends > starts, np.maximum(0, -((starts - ends + WINDOW) // STRIDE)) + 1, 0)
    own = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.maximum(starts[own], np.minimum(starts[own] + number * STRIDE, ends[own] - WINDOW))
    tags = np.zeros(len(codes), dtype=np.int8)
    # Windows of like length are read together, so short texts need little padding.
    lengths = np.minimum(ends[own] - begin, WINDOW)
    order = np.argsort(-lengths, kind="stable")
    for k in range(0, len(own), TOGETHER):
        part = order[k : k + TOGETHER]
        at, past = begin[part, None] + np.arange(lengths[part[0]]), ends[own[part], None]
        found = decode(model, np.where(at < past, codes[np.minimum(at, past - 1)], np.uint8(ord(" "))))
        for row in np.flatnonzero(found.any(axis=1)).tolist():
            i = part[row]
            # Two windows meet in the middle of what both read.
            first = begin[i] if number[i] == 0 else (begin[i] + begin[i - 1] + WINDOW) // 2
            last = ends[own[i]] if number[i] == counts[own[i]] - 1 else (begin[i + 1] + begin[i] + WINDOW) // 2
            tags[first:last] = found[row, first - begin[i] : last - begin[i]]
    spans: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    places = np.flatnonzero(tags)
    kinds, of = (tags[places] - 1) // 2, np.searchsorted(ends, places, side="right")
    new = (np.diff(places, prepend=-2) > 1) | (tags[places] % 2 == 1) | (np.diff(kinds, prepend=-1) != 0) | (np.diff(of, prepend=-1) != 0)
    heads = np.flatnonzero(new)
    for head, tail in zip(heads.tolist(), [*heads[1:].tolist(), len(places)]):
        i = int(of[head])
        first, past, kind = int(places[head] - starts[i]), int(places[tail - 1] - starts[i]) + 1, KINDS[kinds[head]]
        if _plausible(texts[i], first, past, kind):
            spans[i].append((first, past, kind))
    return spans


def personal_data(documents: DataFrame, model: Tagger) -> DataFrame:
    """``documents`` with ``spans``: personal data in the whole ``text``, in order.

    A span has ``kind`` (email, ip, card or phone), ``first`` and ``past`` (code
    points, the end is exclusive) and ``base``, true if a pattern found it. The
    tagger's finds are added where they touch none of those. A null or empty text
    has no spans. A column named ``spans`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Tagger(*shared.value)
        for batch in groups(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = []
            for text, more in zip(texts, _tagged_spans(model, texts)):
                base = pattern_spans(text)
                new = [span for span in more if all(span[1] <= first or past <= span[0] for first, past, _ in base)]
                both = sorted([(*span, True) for span in base] + [(*span, False) for span in new], key=lambda s: (s[0], KINDS.index(s[2])))
                found.append([{"kind": kind, "first": first, "past": past, "base": own} for first, past, kind, own in both])
            yield pa.RecordBatch.from_pydict(dict(zip(batch.schema.names, batch.columns)) | {"spans": pa.array(found, layout)})

    layout = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("past", pa.int64()), ("base", pa.bool_())]))
    rest = documents.drop("spans")
    kept = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in rest.dtypes)
    return rest.mapInArrow(find, f"{kept}, spans array<struct<kind:string,first:long,past:long,base:boolean>>")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""

    def put(state: Column, span: Column) -> Column:
        inside = span["first"] < state["at"]
        between = F.substring(text, state["at"].cast("int") + 1, (span["first"] - state["at"]).cast("int"))
        return F.struct(
            F.when(inside, state["text"]).otherwise(F.concat(state["text"], between, F.lit("["), span["kind"], F.lit("]"))).alias("text"),
            F.greatest(state["at"], span["past"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, put, lambda state: F.concat(state["text"], F.substring(text, state["at"].cast("int") + 1, F.length(text))))
    )
