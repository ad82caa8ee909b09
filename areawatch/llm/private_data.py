"""Finds and masks personal data in texts by expanding anchors.

One Aho-Corasick pass finds the characters and words beside which personal data
can stand: at signs, plus signs, digits, address schemes and account cues. Small
parsers then read the text around each anchor and check what they found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areawatch.llm.tables import batches_of, text_column

#: Kinds that are always reported alike, in the order they take at equal starts; then the added ones.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account", "card_in_digits")
#: Kinds that identify a person or an account; a plain address of a page does not.
MASKED_KINDS = (*BASE_KINDS, "account", "card_in_digits")

ACCOUNT_CUES = ("iban", "account", "acct", "passport", "ssn")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS = re.compile(r"://[^\s<>\"']+")
ACCOUNT = re.compile(r"(?:[ \t]*(?:number|no\.?|nr\.?))?[ \t]*[:#=]?[ \t]*((?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)|(?:[A-Z]{0,3}[0-9][0-9-]{5,20}[0-9]))(?![A-Za-z0-9])", re.IGNORECASE)


@lru_cache(maxsize=1)
def anchors():
    """The automaton of all anchors; its values name the parser and the anchor's length."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for text, parser in [("@", "email"), ("+", "phone"), ("://", "url"), *((d, "digit") for d in "0123456789")]:
        automaton.add_word(text, (parser, len(text)))
    for cue in ACCOUNT_CUES:
        for form in {cue, cue.title(), cue.upper()}:
            automaton.add_word(form, ("account", len(form)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def cards_within(run: str) -> list[tuple[int, int]]:
    """Bounds of the card numbers inside a run of digit groups that is none as a whole.

    A card number takes up whole groups. Those that lie inside a longer one are
    left out; others may overlap, as the check sum does not tell which is meant.
    """
    groups = [m.span() for m in DIGITS.finditer(run)]
    # Sums of the digits before each group, with the digits at odd places doubled and with those at even places.
    sums, counts, totals = [(0, 0)], [0], [0, 0]
    for start, end in groups:
        for place, d in enumerate(map(int, run[start:end]), counts[-1]):
            totals[place % 2] += d
            totals[1 - place % 2] += sum(divmod(2 * d, 10))
        sums.append((totals[0], totals[1]))
        counts.append(counts[-1] + end - start)
    found, last = [], 0
    for a in range(len(groups)):
        b, longest = a + 1, 0
        while b < len(counts) and counts[b] - counts[a] <= 19:
            plain = (counts[b] - 1) % 2
            if counts[b] - counts[a] >= 12 and (sums[b][plain] - sums[a][plain]) % 10 == 0:
                longest = b
            b += 1
        if longest > last:
            last = longest
            found.append((groups[a][0], groups[longest - 1][1]))
    return found


def passes_iban(account: str) -> bool:
    """Remainder 1 modulo 97 for international account numbers; other forms have no check sum."""
    if not account[:2].isalpha() or not account[2:4].isdigit():
        return True
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned.upper())) % 97 == 1


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """All spans as (start, rank of the kind, end) in that order; ends are exclusive."""
    found: list[tuple[int, int, int]] = []
    free = dict.fromkeys(("email", "ip", "card", "url", "account"), 0)
    for last, (parser, length) in anchors().iter(text):
        at = last - length + 1
        if parser == "digit":
            if at >= free["card"]:
                run = SPACED_DIGITS.match(text, at)
                free["card"] = run.end() if run else at + 1
                if run:
                    digits = run[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and passes_luhn(digits):
                        found.append((at, 2, run.end()))
                    elif len(digits) > 12:
                        found += [(at + a, 6, at + b) for a, b in cards_within(run[0])]
            if at >= free["ip"]:
                dotted = DOTTED.match(text, at)
                free["ip"] = (dotted or DIGITS.match(text, at)).end()
                if dotted and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in dotted[0].split(".")):
                    found.append((at, 1, dotted.end()))
        elif parser == "email":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                free["email"] = domain.end()
                found.append((start, 0, domain.end()))
        elif parser == "phone":
            if (phone := PHONE.match(text, at)) and 9 <= sum(map(str.isdigit, phone[0])) <= 15:
                found.append((at, 3, phone.end()))
        elif parser == "url":
            start = at
            while start > free["url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (address := ADDRESS.match(text, at)):
                end = at + len(address[0].rstrip(".,;:!?)]}"))
                free["url"] = end
                if end > at + 3:
                    found.append((start, 4, end))
        elif at >= free["account"] and not (at and text[at - 1].isalnum()):
            if (account := ACCOUNT.match(text, last + 1)) and passes_iban(account[1].replace(" ", "")):
                free["account"] = account.end(1)
                found.append((account.start(1), 5, account.end(1)))
    return sorted(found)


def mask(text: str) -> str:
    """The text with each masked span, or run of overlapping ones, replaced by its kind in brackets."""
    parts, done = [], 0
    for start, kind, end in find_spans(text):
        if KINDS[kind] in MASKED_KINDS and end > done:
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind]}]"]
            done = end
    return "".join([*parts, text[done:]])


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data of whole texts: doc_id and spans, an array of (kind, start, end).

    ``docs`` needs doc_id and text; other columns are ignored and a null text is
    empty. Positions count characters, ends are exclusive. Spans come by start,
    then by kind in the order of ``KINDS``; spans of different kinds may overlap.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches_of(batches):
            spans = [[(KINDS[k], a, b) for a, k, b in find_spans(t)] for t in batch["text"].to_pylist()]
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(kind))], ["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column().alias("text"))
    return texts.mapInArrow(find, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def spans_of(spans: Column | str, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` brought up to date.

    All rows and other columns stay as they are; a null text stays null.
    """

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else mask(t) for t in texts.to_pylist()], pa.string())

    return docs.withColumn("text", masked("text")).withColumn("n_chars", F.length("text").cast("long"))
