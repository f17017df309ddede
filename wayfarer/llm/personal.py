"""Personal data in texts: anchors found by one automaton, expanded by local parsers.

An Aho-Corasick automaton reads each text once and reports anchors: at-signs,
plus signs, digits, URL schemes and words that announce an identifier. The
parser of an anchor then finds where the datum begins and ends around it and
checks it. Text without anchors is never looked at again.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.text import map_text
from wayfarer.sources.tables import read_table

# Kinds in the order in which a text's spans are listed. Digits and signs alone
# show the first four; the others need a scheme or a cue word before them.
PLAIN_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*PLAIN_KINDS, "login", "iban", "ssn", "account"]

# Words that announce an identifier, in lower case, with the kind that may follow.
CUES = {"iban": "iban", "ssn": "ssn", "social security": "ssn", "account": "account", "acct": "account",
        "konto": "account", "compte": "account", "cuenta": "account"}

LOCAL_PART = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9.]+")
SPACED = re.compile(r"[0-9 -]+")
GAP = re.compile(r"[ -]{2,}")
DIALLED = re.compile(r"[0-9 ().-]+")
USER_INFO = re.compile(r"[^\s/?#@\"'<>]++(?=@[A-Za-z0-9\[])")
# What may stand between a cue word and its identifier: "account number is: ".
LEAD = r"(?i:s|nummer)?[ ]?(?i:(?:number|no|nr|num|code|id|is)\b\.?[ ]?){0,2}[:#=]?[ ]?"
AFTER_CUE = {
    "iban": re.compile(LEAD + r"(?P<number>[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{1,4}){3,8})(?![A-Za-z0-9])"),
    "ssn": re.compile(LEAD + r"(?P<number>[0-9]{3}([- ]?)[0-9]{2}\2[0-9]{4})(?![0-9])"),
    "account": re.compile(LEAD + r"(?P<number>[0-9](?:[ -]?[0-9]){5,19})(?![0-9])"),
}

# The valid data that a parser found, and the place from which its kind may be read again.
Found = tuple[list[tuple[int, int]], int]


def luhn(digits: str) -> bool:
    """The check digit of payment cards: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def email(text: str, at: int, free: int) -> Found:
    """The address around the at-sign at ``at``; it begins at ``free`` at the earliest."""
    start = free + len(text[free:at].rstrip(LOCAL_PART))
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return ([(start, domain.end())], domain.end()) if domain else ([], at + 1)


def addresses(text: str, at: int, free: int) -> Found:
    """IPv4 addresses in the run of digits and dots that begins at ``at``, four numbers each."""
    found, parts = [], []
    for number in DOTTED.match(text, at).group().split("."):
        if number:
            parts.append((at, number.lstrip("0")))
        else:
            parts = []
        at += len(number) + 1
        if len(parts) == 4:
            if all(len(value) <= 3 and int(value or 0) <= 255 for _, value in parts):
                found.append((parts[0][0], at - 1))
            parts = []
    return found, at - 1


def cards(text: str, at: int, free: int) -> Found:
    """Card numbers in the run that begins at ``at``: digits with single spaces or hyphens between them."""
    found, run = [], SPACED.match(text, at).end()
    for end, after in [*(gap.span() for gap in GAP.finditer(text, at, run)), (run, run)]:
        number = text[at:end].rstrip(" -")
        digits = number.replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((at, at + len(number)))
        at = after
    return found, run


def phone(text: str, at: int, free: int) -> Found:
    """The international number after the plus sign at ``at``, with the marks that people put into it."""
    run = DIALLED.match(text, at + 1)
    number = run.group().rstrip(" ().-") if run else ""
    valid = number[:1].isdigit() and 8 <= sum(map(str.isdigit, number)) <= 15
    return [(at, at + 1 + len(number))] if valid else [], at + 1


def login(text: str, at: int, free: int) -> Found:
    """User name and password between the scheme that ends before ``at`` and the host of a URL."""
    found = USER_INFO.match(text, at)
    return [found.span()] if found else [], at


def valid_iban(number: str) -> bool:
    """ISO 13616: with the first four characters last and letters as 10 to 35, the number is 1 modulo 97."""
    number = number.replace(" ", "")
    return 15 <= len(number) <= 34 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def valid_ssn(number: str) -> bool:
    digits = number.replace(" ", "").replace("-", "")
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def identifier(kind: str, text: str, at: int, free: int) -> Found:
    """The identifier that a cue word ending before ``at`` announces.

    Capital words behind an IBAN look like a part of it, so groups are left
    off its end until the check digits agree.
    """
    found = AFTER_CUE[kind].match(text, at)
    if found is None:
        return [], at
    start, end = found.span("number")
    if kind == "iban":
        while end > start and not valid_iban(text[start:end]):
            end = text.rfind(" ", start, end)
    elif kind == "ssn" and not valid_ssn(found["number"]):
        end = start
    return ([(start, end)], end) if end > start else ([], at)


@functools.cache
def anchors():
    """Automaton over all anchors; each leads to its length and the parsers, by kind, that it starts."""
    import ahocorasick

    found = ahocorasick.Automaton()
    starts = {"@": ["email"], "+": ["phone"], "://": ["login"], **{str(d): ["ip", "card"] for d in range(10)},
              **{cue: [kind] for cue, kind in CUES.items()}}
    for anchor, kinds in starts.items():
        found.add_word(anchor, (len(anchor), kinds))
    found.make_automaton()
    return found


PARSERS = {"email": email, "ip": addresses, "card": cards, "phone": phone, "login": login,
           **{kind: functools.partial(identifier, kind) for kind in AFTER_CUE}}


def lower(text: str) -> str:
    """Lower case with every character at its place."""
    out = text.lower()
    return out if len(out) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, by kind, then by place.

    Places count characters; the end is exclusive. Data of one kind never
    overlap: a run that was read, valid or not, is not read again.
    """
    if not text:
        return []
    spans: dict[str, list[tuple[int, int]]] = {}
    free: dict[str, int] = {}
    for last, (length, kinds) in anchors().iter(lower(text)):
        for kind in kinds:
            # Parsers of signs and digits begin at the anchor, the others behind it.
            at = last if length == 1 else last + 1
            if at >= free.get(kind, 0):
                found, free[kind] = PARSERS[kind](text, at, free.get(kind, 0))
                if found:
                    spans.setdefault(kind, []).extend(found)
    return [(kind, *span) for kind in KINDS for span in spans.get(kind, ())]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``spans`` (kind, start, end) of every document's whole text.

    Null and empty texts have no spans, a null doc_id stays, repeated rows are
    each searched, and other columns are dropped. A text must fit into a
    Python worker several times over.
    """
    def search(part):
        spans = [personal_spans(t) for t in part.column("text").to_pylist()]
        offsets = [0]
        for found in spans:
            offsets.append(offsets[-1] + len(found))
        kinds, starts, ends = zip(*[s for found in spans for s in found]) if offsets[-1] else ((), (), ())
        flat = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                                          names=["kind", "start", "end"])
        return pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), flat)], names=["doc_id", "text", "spans"])

    return map_text(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), search,
                    "doc_id BIGINT, text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>")


def mask(text: str | None, spans: list) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for span in sorted(spans or [], key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out += [text[done:span["start"]], f"[{span['kind']}]"]
        done = max(done, span["end"])
    return text if not out else "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and text of every document, with personal data replaced by ``[email]``, ``[phone]`` and so on."""
    def replace(part):
        texts = [mask(t, s) for t, s in zip(part.column("text").to_pylist(), part.column("spans").to_pylist())]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return map_text(find_personal_data(docs), replace, "doc_id BIGINT, text STRING")


def of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of all documents: counts of the plain kinds, their digest, and the list of all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PLAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*PLAIN_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
