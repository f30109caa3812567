"""Personal data in texts: patterns propose, checksums confirm, context scores.

All work is done by built-in expressions on the row that holds the text, so nothing is
shuffled. Positions come from the pieces between matches: a match starts after all pieces
and matches before it. The same pieces give the words around a match, so a text is never
searched again from its beginning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.llm.tables import let

BLOCK = 256
AROUND = 40


def running_sum(values: Column) -> Column:
    """Inclusive running sums of an array. Blocks keep the appending linear for long arrays."""
    nothing = F.array().cast("array<bigint>")

    def sums(xs: Column) -> Column:
        return F.aggregate(xs, nothing, lambda a, x: F.array_append(a, x + F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0))))

    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
    blocks = F.transform(starts, lambda b: sums(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))

    def joined(bs: Column) -> Column:
        return let(
            sums(F.transform(bs, lambda b: F.element_at(b, -1))),
            lambda ends: F.flatten(
                F.transform(bs, lambda b, i: F.transform(b, lambda x: x + F.coalesce(F.get(ends, i - 1), F.lit(0))))
            ),
        )

    return F.when(F.size(values) > 0, let(blocks, joined)).otherwise(nothing)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit for those before it."""

    def value(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + value(i)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international account number leaves remainder 1, its first four characters moved last."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def fold(rest: Column, i: Column) -> Column:
        c = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(c >= 65, rest * 100 + c - 55).otherwise(rest * 10 + c - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), fold) == 1


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes, ``valid`` confirms; ``score`` rises by ``gain`` when ``context`` is near."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    gain: float = 0.1
    always: bool = True


# A match can only begin where the previous one ended or where a run of its characters begins;
# the look-behind says so and keeps long runs linear. Possessive groups keep Java from recursing.
LOCAL = "A-Za-z0-9._%+-"
KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.9,
        r"e-?mail|contact|mailto|write",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
        0.7,
        r"\bip\b|address|host|server|login",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        lambda m: let(_digits(m), lambda d: F.length(d).between(13, 19) & luhn(d)),
        0.8,
        r"card|visa|master|amex|credit|debit|karte|carte|tarjeta",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        0.8,
        r"phone|tel|call|mobile|fax|whatsapp",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        mod_97,
        0.9,
        r"iban|account|bank|konto|compte|cuenta",
        always=False,
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+().-])0[0-9]{1,4}[\x20/-][0-9][0-9\x20-]{4,10}[0-9](?![0-9])",
        lambda m: F.length(_digits(m)).between(8, 12),
        0.3,
        r"phone|tel|call|mobile|fax|whatsapp",
        gain=0.4,
        always=False,
    ),
)


def _spans(text: Column, kind: Kind, least: float) -> Column:
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def placed(x: Column) -> Column:
        steps = F.transform(
            x["found"],
            lambda m, i: (F.length(F.get(x["between"], i)) + F.coalesce(F.length(F.get(x["found"], i - 1)), F.lit(0))).cast("long"),
        )
        return F.zip_with(
            F.sequence(F.lit(0), F.size(x["found"]) - 1),
            running_sum(steps),
            lambda i, start: let(
                F.get(x["found"], i),
                lambda m: F.struct(
                    F.lit(kind.name).alias("kind"),
                    start.alias("start"),
                    (start + F.length(m)).alias("end"),
                    m.alias("value"),
                    F.round(
                        kind.score
                        + F.when(
                            F.lower(F.concat_ws("\n", F.right(F.get(x["between"], i), F.lit(AROUND)), F.left(F.get(x["between"], i + 1), F.lit(AROUND)))).rlike(
                                kind.context
                            ),
                            kind.gain,
                        ).otherwise(0.0),
                        2,
                    ).alias("score"),
                ),
            ),
        )

    def confirmed(spans: Column) -> Column:
        enough = F.lit(True) if kind.always else None
        return F.filter(spans, lambda s: (s["score"] >= least if enough is None else enough) & kind.valid(s["value"]))

    def when_any(found: Column) -> Column:
        pieces = F.struct(found.alias("found"), F.split(text, kind.pattern, -1).alias("between"))
        return F.when(F.size(found) > 0, confirmed(let(pieces, placed)))

    nothing = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string,score:double>>")
    return F.coalesce(let(found, when_any), nothing)


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start, end (code points, end exclusive), value and score.

    One row per row of ``docs`` (``doc_id``, ``text``; others are ignored). Spans are ordered by kind as
    listed in ``KINDS``, then by start. E-mail, IP, card and phone matches stay whenever they
    are valid; account numbers and phone numbers without a country code also need a score of
    ``least``, which the latter only reach beside words that speak of a phone. A null or empty
    text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.concat(*[_spans(text, kind, least) for kind in KINDS]).alias("spans"))
