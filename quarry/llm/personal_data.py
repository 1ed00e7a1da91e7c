"""Personal data in texts, in DataFrame operations: patterns propose spans, check digits confirm them, words nearby count.

A pattern's matches and the texts between them together give every match's place and
surroundings. The patterns never go back over what they have read, so
long runs of digits or letters take linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

# Characters of an IBAN, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH CR HR LI LV",
    22: "BG BH DE GB GE IE ME RS", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT ST", 26: "IS TR",
    27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC"}

NEARBY = 40  # characters on either side in which context words count
CONTEXT_SCORE = 0.3
LEAST_SCORE = 0.5
RUN = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """13 to 19 digits with a right check digit."""
    return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))


def mod_97(match: Column) -> Column:
    """ISO 7064 check of an IBAN: the number with its first four characters moved to the end leaves 1 when divided by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    code = lambda k: F.ascii(F.substring(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), k, F.lit(1)))
    rest = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(plain)), code), F.lit(0), lambda left, c: F.when(
        c < 65, left * 10 + c - 48).otherwise(left * 100 + c - 55) % 97)
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes and confirms it, and how sure a confirmed span is without context."""

    name: str
    pattern: str
    score: float
    context: str  # pattern of words nearby, in lower case
    confirm: Callable[[Column], Column] | None = None
    hint: str = ""  # a character that texts without such data seldom have
    certain: bool = True  # listed whatever its score


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7,
         r"mail|contact|kontakt|correo|courriel|write to", hint="@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.4, r"\bip\b|address|host|server|login|adresse|dirección",
         confirm=lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    Kind("card", r"(?<![0-9][ -]?)[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", 0.6,
         r"card|visa|credit|debit|karte|tarjeta|carte", confirm=luhn),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.5, r"phone|\btel|mobil|\bcall\b|\bfax\b|anruf|llam|appel",
         confirm=lambda m: F.length(_digits(m)).between(9, 15), hint="+"),
    Kind("iban", "(?<![A-Za-z0-9])(?:" + "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
         + ")(?![A-Za-z0-9])", 0.7, r"iban|account|konto|cuenta|compte|bank|banque", confirm=mod_97, certain=False),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3,
         r"\bssn\b|social security", certain=False),
)


def _totals(values: Column) -> Column:
    """Running totals of a short array."""
    return F.aggregate(values, F.expr("cast(array() as array<int>)"), lambda done, x: F.concat(
        done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + x)))


def running_totals(values: Column) -> Column:
    """Running totals of an array of ints; a long one is added up in runs, as appending to an array copies it."""
    starts = F.sequence(F.lit(1), F.size(values), F.lit(RUN))
    within = F.transform(starts, lambda k: _totals(F.slice(values, k, RUN)))
    before = F.concat(F.array(F.lit(0)), _totals(F.transform(starts, lambda k: F.aggregate(F.slice(values, k, RUN), F.lit(0), lambda a, b: a + b))))
    shifted = F.zip_with(within, F.slice(before, 1, F.size(starts)), lambda run, start: F.transform(run, lambda total: total + start))
    return F.when(F.size(values) <= RUN, _totals(values)).otherwise(F.flatten(shifted))


def find_personal_data(docs: DataFrame, least: float = LEAST_SCORE, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Personal data in each row of ``docs`` (doc_id, text): doc_id and ``found``, an array of (kind, start, end, value, score).

    Places are in code points, the end exclusive; the order is that of ``kinds``, then of the
    text. A match that fails its check is dropped, and the search goes on behind it. The score grows by 0.3, to 1
    at most, if one of the kind's context words stands within 40 characters. E-mail and IP addresses, card
    and phone numbers are listed whatever their score, other kinds from ``least`` on: an IBAN by its check digits, a
    social security number, which has none, only near context words. Without findings, or without text, the array is empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.expr("cast(array() as array<string>)")
    matched = docs.select("doc_id", text.alias("text"))
    matched = matched.select("doc_id", "text", *(
        (F.when(F.contains("text", F.lit(k.hint)), x).otherwise(none) if k.hint else x).alias(f"{k.name}_matches")
        for k in kinds for x in [F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))]))
    cut = matched.select("doc_id", *(f"{k.name}_matches" for k in kinds), *(
        F.when(F.size(f"{k.name}_matches") > 0, F.split("text", k.pattern, -1)).otherwise(none).alias(f"{k.name}_between") for k in kinds))
    ended = cut.select("*", *(running_totals(_steps(k)).alias(f"{k.name}_ends") for k in kinds))
    return ended.select("doc_id", F.concat(*(_spans(k, least) for k in kinds)).alias("found"))


def _steps(kind: Kind) -> Column:
    """From the end of each match to the end of the next."""
    return F.transform(f"{kind.name}_matches", lambda match, i: F.length(F.get(f"{kind.name}_between", i)) + F.length(match))


def _spans(kind: Kind, least: float) -> Column:
    """Confirmed spans of one kind."""
    matches, between, ends = (f"{kind.name}_{x}" for x in ("matches", "between", "ends"))

    def span(match: Column, i: Column) -> Column:
        before, after, end = F.substring(F.get(between, i), -NEARBY, NEARBY), F.substring(F.get(between, i + 1), 1, NEARBY), F.get(ends, i)
        near = F.lower(F.concat(before, F.lit(" "), after)).rlike(kind.context)
        score = F.when(near, min(1.0, kind.score + CONTEXT_SCORE)).otherwise(kind.score)
        return F.struct(F.lit(kind.name).alias("kind"), (end - F.length(match)).alias("start"), end.alias("end"), match.alias("value"), score.alias("score"))

    found = F.transform(matches, span)
    if kind.confirm:
        found = F.filter(found, lambda x: kind.confirm(x["value"]))
    return found if kind.certain else F.filter(found, lambda x: x["score"] >= least)


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the certain kinds' spans, and all spans as kind:start:end."""
    found = find_personal_data(read_table(spark, root, "documents", ["doc_id", "text"]))
    certain = [k.name for k in KINDS if k.certain]
    count = lambda name: F.size(F.filter("found", lambda x: x["kind"] == name)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", *(count(n).alias(f"n_{n}") for n in certain),
                        F.sha2(listed(F.filter("found", lambda x: x["kind"].isin(certain))), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
