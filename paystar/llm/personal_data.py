r"""Personal data: patterns propose spans, checksums confirm them, context adjusts the score.

Kinds: email, ip, card (Luhn), phone, iban (mod 97) and ssn.  The first four
stand by themselves.  An ssn looks like many other numbers, so it needs a
telling word shortly before or after it.  All steps are Spark expressions; positions
come from the lengths of the pieces between matches.

The patterns give the same matches as their plain forms, such as
``[A-Za-z0-9._%+-]+@...``, but start only where a run of characters starts (or
the last match ended, ``\G``), so long runs cost linear time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.frames import bind

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
BLOCK = 256


#: The countries that issue account numbers, by the number of characters after the two check digits.
_IBAN_COUNTRIES = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "DZ IR IS TR", 23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU"}
_IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n}}}+" for n, codes in _IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.9, "mail|contact|write to"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", 0.6, "address|server|host|login"),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
         0.7, "card|visa|payment|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", 0.7,
         "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social security"),
)
BASE = ("email", "ip", "card", "phone")

_SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), lambda d, i: F.when(
        i % 2 == 1, F.pmod(d.cast("int") * 2, F.lit(10)) + F.floor(d.cast("int") / 5).cast("int"))
        .otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number passes the ISO 7064 mod 97 check."""
    flat = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(flat, F.lit(5)), F.substr(flat, F.lit(1), F.lit(4)))
    values = F.transform(F.filter(F.split(turned, ""), lambda c: c != ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"))
    if kind == "card":
        return luhn(_digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 15)
    if kind == "iban":
        return mod97(value)
    return F.lit(True)


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """All confirmed spans of one kind, in page order."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    following = F.regexp_extract_all(text, F.lit(rf"(?:{kind.pattern})(?=([\s\S]{{0,{CONTEXT_CHARS}}}))"), F.lit(1))
    state = f"struct<at:int,before:string,spans:array<{_SPAN}>>"
    none = F.array().cast(f"array<{_SPAN}>")

    def walk(matches: Column) -> Column:
        def step(parts: Column) -> Column:
            pieces, after = parts["pieces"], parts["after"]

            def add(acc: Column, i: Column) -> Column:
                start = acc["at"] + F.char_length(F.get(pieces, i))
                end = start + F.char_length(F.get(matches, i))
                before = F.right(F.concat(acc["before"], F.get(pieces, i)), F.lit(CONTEXT_CHARS))
                near = F.lower(F.concat_ws("\n", before, F.get(after, i))).rlike(kind.context)
                score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
                span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                F.lit(kind.name).alias("kind"), score.alias("score"))
                keep = _confirmed(kind.name, F.get(matches, i)) & (score >= THRESHOLD)
                spans = F.when(keep, F.array_append(acc["spans"], span)).otherwise(acc["spans"])
                passed = F.right(F.concat(before, F.get(matches, i)), F.lit(CONTEXT_CHARS))
                return F.struct(end.alias("at"), passed.alias("before"), spans.alias("spans")).cast(state)

            def block(at: Column, k: Column) -> Column:
                before = F.substr(text, F.greatest(at - CONTEXT_CHARS, F.lit(0)) + 1, F.least(at, F.lit(CONTEXT_CHARS)))
                start = F.struct(at.alias("at"), before.alias("before"), none.alias("spans")).cast(state)
                last = F.least((k + 1) * BLOCK, F.size(matches)) - 1
                return F.aggregate(F.sequence(k * BLOCK, last), start, add)["spans"]
            # A growing list is copied with every span, so spans are gathered in blocks, each from its own start.
            lengths = F.zip_with(F.slice(pieces, 1, F.size(matches)), matches, lambda p, m: F.char_length(p) + F.char_length(m))
            blocks = F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / BLOCK).cast("int"))
            sums = bind(lengths, lambda n: F.transform(
                blocks, lambda k: F.aggregate(F.slice(n, k * BLOCK + 1, BLOCK), F.lit(0), lambda a, x: a + x)))
            starts = F.aggregate(sums, F.array(F.lit(0)), lambda a, n: F.array_append(a, F.element_at(a, -1) + n))
            return F.flatten(F.transform(F.slice(starts, 1, F.size(blocks)), block))
        parts = F.struct(F.split(text, kind.pattern, -1).alias("pieces"), following.alias("after"))
        return F.when(F.size(matches) > 0, bind(parts, step))
    return F.coalesce(bind(found, walk), none)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and ``spans``: start, end (code points, end exclusive), kind and score of each finding.

    Spans are ordered by start, then kind.  Null and empty texts have none;
    repeated rows are each searched; an empty table gives an empty result.
    Other columns are ignored."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    each = rows.select(F.col(id_col), *[_spans(F.col("_text"), i, k).alias(f"_{k.name}") for i, k in enumerate(KINDS)])
    return each.select(F.col(id_col), F.array_sort(F.concat(*[F.col(f"_{k.name}") for k in KINDS])).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
