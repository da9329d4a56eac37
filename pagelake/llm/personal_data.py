"""Personal data in texts, found with Spark's own string and array functions only.

Regular expressions propose spans, checks confirm them (ranges, digit counts,
the Luhn sum for payment cards, the ISO 7064 remainder for IBANs), and words
just before a span raise its score.  Kinds that a pattern and a check
establish by themselves are always reported; a kind that only looks like
personal data needs such a word beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.tables import read_documents

#: Characters before a span that are searched for context words.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
REPORT_FROM = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count(value: Column, least: int, most: int) -> Column:
    return F.length(_digits(value)).between(least, most)


def luhn(value: Column) -> Column:
    """True where the digits pass the Luhn check: every second one from the right counts double."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def iban_valid(value: Column) -> Column:
    """True where an IBAN leaves remainder 1 by 97, its first four characters moved to the end."""
    packed = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(packed, F.lit(5), F.length(packed)), F.substring(packed, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        c = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(c >= ord("A"), rest * 100 + c - ord("A") + 10).otherwise(rest * 10 + c - ord("0")) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _parts_at_most_255(value: Column) -> Column:
    def small(part: Column) -> Column:
        significant = F.regexp_replace(part, "^0+", "")
        return (F.length(significant) <= 3) & (F.coalesce(significant.try_cast("int"), F.lit(0)) <= 255)

    return F.forall(F.split(value, r"\."), small)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` is the plain pattern rewritten so that the matcher never backs
    up over a run of characters twice: possessive repeats, and a start only
    where a run begins or the last match ended.  Runs too short for the check
    are left out where a text may hold many.  It finds the same spans.
    ``needs`` is a literal without which a text cannot hold a match.
    """

    name: str
    pattern: str
    check: object
    score: float
    context: str
    needs: str = ""


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True), 0.7, "mail|contact|write|correo|courriel", "@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _parts_at_most_255, 0.5, "ip|host|server|login|address"),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,}+", lambda v: _digit_count(v, 14, 19) & luhn(v), 0.6, "card|visa|credit|pay|carte|tarjeta|karte"),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: _digit_count(v, 10, 15), 0.5,
        "phone|call|tel|fax|mobil|cell", "+",
    ),
    Kind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", iban_valid, 0.7,
        "iban|bank|account|konto|compte|cuenta",
    ),
    Kind(
        "ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda v: F.lit(True), 0.3,
        "ssn|social|security|tax", "-",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """The confirmed spans of one kind: (start, rank, end, score), ends exclusive, in code points.

    The text between matches comes from splitting at them, so running
    lengths of gaps and matches give every position.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(
            end.alias("at"),
            F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"),
        )

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    # The last gap stands after the last match and has no partner.
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("value")), lambda p: p["value"].isNotNull())
    placed = F.aggregate(pairs, start, place, lambda s: s["spans"])

    def scored(span: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS))))
        bonus = F.when(before.rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), (bonus + kind.score).alias("score"))

    kept = F.transform(F.filter(placed, lambda s: kind.check(s["value"])), scored)
    kept = F.filter(kept, lambda s: s["score"] >= REPORT_FROM)
    possible = text.contains(kind.needs) & text.rlike(kind.pattern) if kind.needs else text.rlike(kind.pattern)
    return F.when(possible, kept).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,score:double>>"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs`` (doc_id, text): one row for each row.

    Returns doc_id, n_<kind> for each kind, spans and base_spans.  The last
    two are arrays of (start, rank, end, score) in order of start and then of
    kind; base_spans has the kinds of ``BASE_KINDS`` only.  A null text counts
    as empty and has no spans; repeated rows give repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", *[_spans(F.col("text"), k, i).alias(k.name) for i, k in enumerate(KINDS)]
    )
    together = lambda names: F.array_sort(F.concat(*names))
    return found.select(
        "doc_id",
        *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in KINDS],
        together([k.name for k in KINDS]).alias("spans"),
        together(BASE_KINDS).alias("base_spans"),
    )


def span_list(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of the basic kinds' spans."""
    found = personal_data(read_documents(spark, data_dir, "doc_id", "text"))
    return found.select(
        "doc_id",
        *[f"n_{k}" for k in BASE_KINDS],
        F.sha2(span_list("base_spans"), 256).alias("base_sha256"),
        span_list("spans").alias("spans"),
        "n_iban",
        "n_ssn",
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("top_score"),
    )
