"""Find personal data: patterns propose spans, labelers vote on them, a classifier decides."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludostat.llm.weak_supervision import (SpanClassifier, count_patterns, fit_classifier,
                                           fit_votes)
from ludostat.session import materialize

_LOCAL = "A-Za-z0-9._%+-"
_KEY = "A-Za-z0-9_/+=-"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
#: Words that end an English street name, and words that begin a Spanish or French one.
_STREETS = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Place|Square|Terrace|Way"
_STREETS_FIRST = "Calle|Avenida|Av|Jirón|Paseo|Plaza|Rue|Boulevard|Chemin"
LABELERS = ("check", "context", "gazetteer")


@dataclass(frozen=True)
class Kind:
    """What proposes spans of one kind, and what its labelers look for.

    A pattern may only start where the last match ended or where no character
    of its first part precedes, and never steps back into what it has matched,
    so a long run of one sort of character costs no more than its length.
    ``context`` are words right before a span and ``known`` is the gazetteer,
    a pattern of endings or beginnings that real values have.
    """

    name: str
    pattern: str
    context: str
    known: str
    always: bool = True


KINDS = (
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "mail|contact|correo|courriel|write|from", r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         "ip|host|server|address|addr|client", r"^(?:[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\."),
    Kind("card", "[0-9](?:[ -]?[0-9])++",
         "card|visa|mastercard|amex|tarjeta|karte|carte", "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         "tel|phone|call|fax|mobile|telefon|telefono", r"^\+(?:1|7|2[07]|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1-6]|9[0-8])"),
    Kind("secret", rf"(?:\G|(?<![{_KEY}]))(?=[A-Za-z_/+=-]*+[0-9])(?=[0-9_/+=-]*+[A-Za-z])[{_KEY}]{{20,}}+",
         "token|secret|password|passwd|key|bearer", "^(?:AKIA|gh[pousr]_|sk[-_]|xox[abp]-|eyJ)",
         always=False),
    Kind("local_phone", r"(?<![0-9A-Za-z+./(-])(?<![0-9)][ -])\(?[0-9]{2,5}\)?[ /-](?:[0-9]{3,4}[ -][0-9]{3,4}|[0-9]{6,8})(?![ -]?[0-9])",
         "tel|phone|call|fax|mobile|telefon|telefono|teléfono|number|reach|contact|ring|at", r"^(?:\(|0)|[ -]555[ -]",
         always=False),
    Kind("address", rf"(?<![0-9A-Za-z.,/-])[0-9]{{1,5}}(?: [A-Z][\p{{L}}'-]{{1,30}}){{1,3}} (?:{_STREETS})\b"
                    rf"|\b(?:{_STREETS_FIRST}) [A-ZÀ-Ý][\p{{L}}'-]{{1,30}}(?: [A-ZÀ-Ý][\p{{L}}'-]{{1,30}}){{0,2}},? [0-9]{{1,5}}\b",
         "address|lives? (?:at|in)|residence|office|ship to|deliver(?:ed)? to|home|dirección|vive en|at|en",
         r"(?:Street|Avenue|Road|Lane|Drive|Boulevard)$|^(?:Calle|Avenida|Paseo|Rue) ", always=False),
)


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check-digit rule of payment cards."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _passes(kind: Kind, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind.name == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind.name == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind.name == "phone":
        return F.length(digits).between(10, 15)
    if kind.name == "secret":
        return value.rlike("[0-9].*[A-Za-z].*[0-9].*[A-Za-z].*[0-9]")
    if kind.name == "local_phone":
        return F.length(digits).between(9, 12) & ~value.rlike("^(?:19|20)[0-9]{2}[ /-]")
    if kind.name == "address":
        return ~value.rlike(r"\b(?:0[0-9]*|(?:19|20)[0-9]{2})\b")
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its place in code points and up to 24 characters before it.

    The parts of the text between the matches give the places.
    """
    parts = F.zip_with(F.split(text, pattern, -1),
                       F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["value"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                         F.right(part["gap"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))
    found = F.aggregate(parts, empty, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), F.filter(found, lambda s: s["value"].isNotNull())
                  ).otherwise(F.array().cast(_SPAN))


def _voted(kind: Kind, rank: int, text: Column) -> Column:
    """The spans that ``kind`` proposes, each with its labelers' votes."""
    def vote(s: Column) -> Column:
        passes = _passes(kind, s["value"])
        before = rf"(?i)\b(?:{kind.context})\b[^A-Za-z0-9]*$"
        return F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
            F.lit(kind.name).alias("kind"), (F.lit(kind.always) & passes).alias("base"),
            F.when(passes, 1).otherwise(-1).alias("check"),
            F.when(s["before"].rlike(before), 1).otherwise(0).alias("context"),
            F.when(s["value"].rlike(kind.known), 1).otherwise(0).alias("gazetteer"))

    return F.transform(_matches(text, kind.pattern), vote)


def propose_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: every proposed span with the labelers' votes.

    ``base`` marks spans that always stay: e-mail addresses, IPv4 addresses,
    card numbers and international phone numbers that pass their checks.  The
    classifier decides on secrets, phone numbers without a country and street addresses.
    """
    found = [_voted(kind, rank, F.col("_text")) for rank, kind in enumerate(KINDS)]
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
            .select("doc_id", F.array_sort(F.concat(*found)).alias("spans")))


def train_span_classifier(proposed: DataFrame, share_real: float = 0.5) -> SpanClassifier:
    """Weigh the labelers by agreement, then fit a classifier to what they say together.

    The classifier also knows the kind of a span, so it can trust the labelers
    less where a kind is often proposed in vain.
    """
    spans = proposed.select(F.explode("spans").alias("s")).select(
        "s.rank", *(f"s.{name}" for name in LABELERS))
    patterns = count_patterns(spans)
    votes = fit_votes([(p[1:], n) for p, n in patterns], len(LABELERS), share_real)
    return fit_classifier([(p, n, votes.chance(p[1:])) for p, n in patterns])


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans``: start, end (exclusive), kind, ``base`` and ``score`` of each.

    Places count code points in the whole text; null and empty texts have no
    spans.  Spans come by start, then by kind in the order of ``KINDS``.
    """
    proposed = materialize(propose_spans(docs), "personal-data")
    model = train_span_classifier(proposed)
    scored = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
        s["base"].alias("base"),
        model.probability([s["rank"], *(s[name] for name in LABELERS)]).alias("score")))
    return proposed.select("doc_id", F.filter(
        scored, lambda s: s["base"] | (s["score"] >= threshold)).alias("spans"))


def personal_data_summary(docs: DataFrame) -> DataFrame:
    """Base spans counted by kind and hashed, and all spans as kind:start:end."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: Kind) -> Column:
        own = F.filter("spans", lambda s: s["base"] & (s["kind"] == kind.name))
        return F.size(own).cast("long").alias(f"n_{kind.name}")

    base = F.filter("spans", lambda s: s["base"])
    counts = [count(kind) for kind in KINDS if kind.always]
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(listed(base), 256)
                                           .alias("base_sha256"), listed(F.col("spans")).alias("spans"))
