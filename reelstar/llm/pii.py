"""Personal data: find it in whole texts, and mask it.

Regular expressions propose spans, validators confirm them (Luhn for cards,
mod 97 for bank accounts, ranges for addresses and phones), and words just
before a span adjust its score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.llm.expressions import in_chunks, let

#: Code points before a span that are searched for context words.
CONTEXT_CHARS = 40
#: What may stand between the items of a list; context words before a list hold for all of it.
_LIST_GAP = r"(?i)^(?:[^\p{L}\p{N}]|\b(?:and|or)\b)*+$"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    The patterns find the leftmost non-overlapping matches in time linear in
    the text: quantifiers never give back, and no match starts inside a run
    that has failed before.  ``score`` is what a valid span has without
    context; spans under ``least`` are dropped.  With ``ahead``, a match takes
    only the first two characters of a span and looks ahead at the rest (group 1),
    so that one that proves invalid hides no other.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    hint: str
    score: float
    least: float = 0.0
    needs: str = ""
    ahead: bool = False


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod97(match: Column) -> Column:
    """Whether an account number, its first four characters put last, leaves 1 modulo 97."""
    plain = F.replace(match, F.lit(" "))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    # Digits keep their value, letters count from 10.
    rest = F.aggregate(
        F.transform(F.split(moved, "(?!^)(?!$)"), lambda c: F.ascii(c)), F.lit(0),
        lambda acc, c: F.when(c < 58, (acc * 10 + c - 48) % 97).otherwise((acc * 100 + c - 55) % 97),
    )
    return rest == 1


#: Characters of an account number after its country code and check digits.
_IBAN_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE GG IE IM JE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "DZ IR IS TR",
    23: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU",
}
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n}}}" for n, codes in _IBAN_LENGTHS.items())
_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), "mail|contact|write to", 0.9, needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: F.forall(F.split(m, r"\."), lambda p: p.cast("double") <= 255), r"\bip\b|host|server|address", 0.6,
         needs="."),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
         lambda m: F.call_function("luhn_check", _digits(m)), "card|visa|master|credit|debit", 0.8),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(10, 15), "phone|call|tel|mobile|fax", 0.7, needs="+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{_IBAN})(?![A-Za-z0-9])))[A-Z]{{2}}",
         _mod97, "iban|account|bank", 0.8, 0.5, ahead=True),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~F.substring(m, 1, 3).isin("000", "666") & (F.substring(m, 1, 1) != "9"),
         r"\bssns?\b|social security", 0.4, 0.5, needs="-"),
)
_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Valid spans of one kind, from the matches and the stretches between them."""
    gaps, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.ahead)))
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("match"))

    def tail(part: Column) -> Column:
        return F.right(part, F.lit(CONTEXT_CHARS))

    def step(acc: Column, pair: Column) -> Column:
        start = acc.at + F.length(pair.gap)
        end = start + F.coalesce(F.length(pair.match), F.lit(0))
        taken = F.left(pair.match, F.lit(2)) if kind.ahead else pair.match
        # The text just before the span, earlier matches included.
        before = tail(F.concat(acc.before, tail(pair.gap)))
        listed = acc.near & (F.length(pair.gap) <= CONTEXT_CHARS) & F.rlike(pair.gap, F.lit(_LIST_GAP))
        near = pair.match.isNotNull() & (F.rlike(F.lower(before), F.lit(kind.hint)) | listed)
        score = F.lit(kind.score) + F.when(near, (1 - kind.score) / 2).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        end.alias("end"), score.alias("score"))
        keep = pair.match.isNotNull() & kind.valid(pair.match) & (score >= kind.least)
        return F.struct(
            (start + F.coalesce(F.length(taken), F.lit(0))).alias("at"),
            F.when(pair.match.isNotNull(), tail(F.concat(before, taken))).alias("before"), near.alias("near"),
            F.when(keep, F.concat(acc.spans, F.array(span))).otherwise(acc.spans).alias("spans"))

    def chunk(acc: Column, part: Column) -> Column:
        none = F.array().cast(_SPANS)
        begun = F.struct(acc.at.alias("at"), acc.before.alias("before"), acc.near.alias("near"), none.alias("spans"))
        return let(F.aggregate(part, begun, step), lambda made: F.struct(
            made.at.alias("at"), made.before.alias("before"), made.near.alias("near"),
            F.concat(acc.lists, F.array(made.spans)).alias("lists")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("near"),
                     F.array().cast(f"array<{_SPANS}>").alias("lists"))
    spans = F.aggregate(in_chunks(pairs), start, chunk, lambda acc: F.flatten(acc.lists))
    some = F.contains(text, F.lit(kind.needs)) if kind.needs else F.rlike(text, F.lit(kind.pattern))
    return F.when(some, spans).otherwise(F.array().cast(_SPANS))


def pii_spans(text: Column) -> Column:
    """Every span of personal data in a text, by start and then in the order of ``KINDS``.

    Positions count code points from 0, the end excluded.  Spans of different
    kinds may overlap.  A null text has none.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_spans(whole, kind, rank) for rank, kind in enumerate(KINDS))))


def find_pii(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``spans`` of every row of ``docs``; repeated rows and null ids are kept row by row."""
    return docs.select(id_column, pii_spans(F.col(text_column)).alias("spans"))


def mask_pii(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one mask.  Null texts stay null, and texts without
    personal data stay as they are.
    """
    packed = docs.select(F.struct("*").alias("row"), pii_spans(F.col(text_column)).alias("spans"))
    text = F.col("row").getField(text_column)

    def chunk(acc: Column, spans: Column) -> Column:
        """Masks the stretch of text that a chunk of spans reaches over."""
        until = F.greatest(acc.at, F.coalesce(F.array_max(F.transform(spans, lambda s: s.end)), F.lit(0)))
        return let(F.struct(F.substring(text, acc.at + 1, until - acc.at).alias("text"), until.alias("until")), lambda part: F.struct(
            part.until.alias("at"), F.concat(acc.parts, F.array(cut(part.text, acc.at, spans))).alias("parts")))

    def cut(stretch: Column, first: Column, spans: Column) -> Column:
        def step(acc: Column, span: Column) -> Column:
            mask = F.concat(F.substring(stretch, acc.at - first + 1, span.start - acc.at), F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.struct(
                F.greatest(acc.at, span.end).alias("at"),
                F.when(span.start >= acc.at, F.concat(acc.parts, F.array(mask))).otherwise(acc.parts).alias("parts"))

        return F.aggregate(spans, F.struct(first.alias("at"), none.alias("parts")), step, lambda acc: F.array_join(acc.parts, ""))

    none = F.array().cast("array<string>")
    masked = F.aggregate(
        in_chunks(F.col("spans")), F.struct(F.lit(0).alias("at"), none.alias("parts")), chunk,
        lambda acc: F.concat(F.array_join(acc.parts, ""), F.substring(text, acc.at + 1, F.length(text))))
    new = F.when(F.size("spans") > 0, masked).otherwise(text)
    return packed.select(*(
        (new if c == text_column else F.col("row").getField(c)).alias(c) for c in docs.columns
    ))
