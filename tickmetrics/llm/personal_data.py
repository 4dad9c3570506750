"""Personal data in texts: patterns propose spans, checksums confirm them and
nearby words adjust their score. Built-in Spark functions only.

Positions come from splitting a text at the pattern: the lengths of the pieces
between matches and of the matches themselves add up to every match's offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.llm.expressions import let, sums_before
from tickmetrics.sources.tables import read_table

#: Characters on each side of a span in which context words count.
CONTEXT = 40
#: Spans without a rule of their own are kept from this score on.
KEEP_SCORE = 0.7

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL = "[A-Za-z0-9._%+-]"
#: Characters of a bank account number, by country. Those of other countries may have any length from 15 to 34.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(f"(?:{codes}).{{{n - 2}}}" for n, codes in ACCOUNT_LENGTHS.items())
_ACCOUNT = f"^(?:{_ACCOUNT}|(?!{'|'.join(ACCOUNT_LENGTHS.values())}).{{15,34}})$"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans; ``needs`` is a cheap test that a text without
    any such span mostly fails. ``score`` is what a confirmed span starts from;
    ``context`` words nearby add to it. ``always`` keeps every confirmed span.
    With ``ahead``, the pattern matches only a span's first character and its
    group 1 holds the proposal, so that a false one hides none that begins in it.
    Possessive quantifiers and the test for the start of a run change no match;
    they keep long runs linear.
    """

    name: str
    pattern: str
    needs: str
    score: float
    context: str
    always: bool = True
    ahead: bool = False


KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.8, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", 0.8, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.8, "phone|call|tel|mobile|fax"),
    Kind(
        "iban", r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])))[A-Z]", "[A-Z]{2}[0-9]{2}",
        0.9, "iban|account|bank|transfer", ahead=True,
    ),
    Kind(
        "id_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]", 0.5,
        "ssn|social|security|passport|insurance", always=False,
    ),
    Kind(
        "access_token",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        "(?i)token|key|secret|passw|auth|bearer|credential", 0.5,
        "token|[a-z_-]*key|[a-z_-]*secret|passw|auth|bearer|credential", always=False,
    ),
)
#: Kinds with a fixed rule, in the order in which spans at one position are listed.
RULED = ("email", "ip", "card", "phone")


def luhn_ok(digits: Column) -> Column:
    """True when a string of digits passes the Luhn check."""
    n = F.length(digits)

    def value(i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int")
        doubled = F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        return F.when(i % 2 == 1, doubled).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def mod97_ok(account: Column) -> Column:
    """True when an account number leaves remainder 1 by 97, its first four characters last and letters as 10 to 35."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


def account_in(found: Column) -> Column:
    """The valid account number that ``found`` begins with, or null; capitals and digits may follow it after a space."""

    def valid(start: Column) -> Column:
        account = F.replace(start, F.lit(" "))
        return F.when(account.rlike(_ACCOUNT), let(account, mod97_ok)).otherwise(False)

    def starts(parts: Column) -> Column:
        return F.transform(parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), " "))

    return F.try_element_at(F.filter(let(F.split(found, " "), starts), valid), F.lit(-1))


def confirmed(kind: str, found: Column) -> Column:
    """Whether the matched string is what its pattern took it for."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), let(digits, luhn_ok)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return found.isNotNull()


def spans_of(text: Column, kind: Kind) -> Column:
    """Array of ``(kind, start, end, score)`` of one kind's confirmed spans; end exclusive, in characters."""
    span = "array<struct<kind:string,start:int,end:int,score:double>>"

    def located(matches: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, kind.pattern, -1), 1, F.size(matches)), F.length)
        steps = F.transform(
            F.arrays_zip(gaps.alias("gap"), matches.alias("found")),
            lambda z: z["gap"] + (F.lit(1) if kind.ahead else F.length(z["found"])),
        )
        return let(
            sums_before(steps),
            lambda before: F.transform(
                F.arrays_zip(matches.alias("found"), gaps.alias("gap"), before.alias("before")),
                lambda z: F.struct(
                    (account_in(z["found"]) if kind.name == "iban" else z["found"]).alias("found"),
                    (z["before"] + z["gap"]).alias("start"),
                ),
            ),
        )

    def scored(m: Column) -> Column:
        length = F.length(m["found"])
        first = F.greatest(m["start"] - CONTEXT, F.lit(0))
        around = F.concat_ws(
            " ",
            F.substring(text, first + 1, m["start"] - first),
            F.substring(text, m["start"] + length + 1, F.lit(CONTEXT)),
        )
        near = F.when(around.rlike(rf"(?i)\b(?:{kind.context})"), 0.3).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"), m["start"].alias("start"), (m["start"] + length).alias("end"),
            F.least(F.lit(1.0), F.lit(kind.score) + near).alias("score"),
        )

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.ahead)))
    found = F.filter(let(matches, located), lambda m: confirmed(kind.name, m["found"]))
    spans = F.transform(found, scored)
    if not kind.always:
        spans = F.filter(spans, lambda s: s["score"] >= KEEP_SCORE)
    return F.when(text.rlike(kind.needs), spans.cast(span)).otherwise(F.array().cast(span))


def personal_spans(text: str) -> Column:
    """The spans of column ``text`` as ``find_personal_data`` gives them."""
    # Kinds are looked for only in texts that hold a digit or an at sign.
    body = F.when(F.col(text).rlike("[0-9@]"), F.col(text)).otherwise("")
    found = let(body, lambda t: F.flatten(F.array(*(spans_of(t, k) for k in KINDS))))
    rank = {k.name: i for i, k in enumerate(KINDS)}
    keyed = F.transform(
        found,
        lambda s: F.struct(
            s["start"], F.coalesce(*(F.when(s["kind"] == k, i) for k, i in rank.items())).alias("rank"), s.alias("span")
        ),
    )
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, score)`` ordered by start.

    Email addresses, IPv4 addresses, payment cards (14 to 19 digits that pass
    Luhn) and phone numbers in international form are always kept. Bank
    accounts need their country's length and a valid mod-97 checksum. Numbers
    shaped like national ids, and access tokens (20 or more letters and digits
    in one run) need a word nearby that says so. Spans of different kinds may overlap.
    Offsets count characters. Null and empty texts have no spans; all rows and
    other columns stay (``spans`` itself is replaced).
    """
    return docs.withColumn("spans", personal_spans(text))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets, such as ``<email>``.

    Where spans overlap, the text from the first one's start to the last one's
    end is replaced once, by the first one's kind.
    """
    t = F.col(text)

    def cut(spans: Column) -> Column:
        state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

        def add(s: Column, x: Column) -> Column:
            new = x["start"] >= s["at"]
            piece = F.concat(F.substring(t, s["at"] + 1, x["start"] - s["at"]), F.lit("<"), x["kind"], F.lit(">"))
            return F.struct(
                F.greatest(s["at"], x["end"]).alias("at"),
                F.when(new, F.concat(s["parts"], F.array(piece))).otherwise(s["parts"]).alias("parts"),
            )

        return F.aggregate(
            spans, state, add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(t, s["at"] + 1, F.length(t)))
        )

    cleaned = let(personal_spans(text), lambda spans: F.when(F.size(spans) > 0, cut(spans)).otherwise(t))
    return docs.withColumn(text, cleaned)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those with a fixed rule.

    Spans are written ``kind:start:end`` and joined by commas.
    """
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    ruled = F.filter("spans", lambda s: s["kind"].isin(*RULED))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, RULED), F.sha2(written(ruled), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )
