"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words set the score.

E-mail addresses, IP addresses, card numbers and telephone numbers are found
wherever they stand. Bank accounts (checked by remainder 97), social security
numbers and secrets (long keys) are weaker patterns.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.texts import annotate, documents, rewrite

#: Kinds in the order in which spans with one start are listed. Runs of digits are never tried in part, so long ones take no longer.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "ssn": re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
    "secret": re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{32,128}(?![A-Za-z0-9])"),
}
BASE = ("email", "ip", "card", "phone")
#: Words that, within CONTEXT characters of a span, make its kind likelier.
CONTEXT_WORDS = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax", re.I),
    "iban": re.compile(r"iban|bank|account|konto|cuenta|compte", re.I),
    "ssn": re.compile(r"\bssn\b|social|security", re.I),
    "secret": re.compile(r"token|secret|password|key|api", re.I),
}
CONTEXT = 40
#: Score of a confirmed span without and with a context word.
SCORES = {"email": (0.9, 1.0), "ip": (0.7, 0.95), "card": (0.8, 1.0), "phone": (0.7, 0.95)}
SCORES |= {"iban": (0.9, 1.0), "ssn": (0.4, 0.9), "secret": (0.4, 0.95)}
#: Spans below this score are not reported.
LEAST_SCORE = 0.5


def luhn(digits: str) -> bool:
    """Whether the digits end in their Luhn check digit."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban(code: str) -> bool:
    """Whether an account number, letters as two digits, leaves 1 when divided by 97."""
    code = code.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def confirmed(kind: str, found: str) -> bool:
    """The check of a proposed span that its pattern can't state."""
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in found.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    if kind in ("card", "phone"):
        digits = re.sub(r"[^0-9]", "", found)
        return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15
    return kind != "iban" or iban(found)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All spans (kind, start, end, score) by start, then by kind as listed; none for an empty or null text."""
    if not text:
        return []
    found = []
    digit = re.search("[0-9]", text)
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text or kind != "email" and not digit:
            continue
        for m in pattern.finditer(text) if kind != "email" else emails(text):
            if confirmed(kind, m[0]):
                near = text[max(0, m.start() - CONTEXT) : m.start()] + " " + text[m.end() : m.end() + CONTEXT]
                score = SCORES[kind][bool(CONTEXT_WORDS[kind].search(near))]
                if score >= LEAST_SCORE:
                    found.append((m.start(), order, kind, m.end(), score))
    return [(kind, start, end, score) for start, _, kind, end, score in sorted(found)]


def emails(text: str):
    """Matches of the e-mail pattern, sought only where characters it allows surround an @."""
    pattern, at, end = PATTERNS["email"], text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and re.match(r"[A-Za-z0-9._%+-]", text[start - 1]):
            start -= 1
        if m := pattern.match(text, start) if start < at else None:
            yield m
            end = m.end()
        at = text.find("@", max(at + 1, end))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``pii``, the spans of each whole text: kind, start and end in code points, and score.

    Null and empty texts have no spans. Repeated rows are treated alike, and
    all stay. All other columns are kept, but an own column named ``pii`` is
    replaced.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def compute(texts: pa.Array) -> list[pa.Array]:
        names = ("kind", "start", "end", "score")
        rows = [[dict(zip(names, x)) for x in find_spans(t)] for t in texts.to_pylist()]
        return [pa.array(rows, pa.list_(span))]

    kind = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
    return annotate(docs, [T.StructField("pii", T._parse_datatype_string(kind))], compute)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span in ``text`` by its kind in angle brackets; of overlapping spans, the union by its first kind.

    ``n_chars``, where the table has it as a number, follows the new text. A
    null text stays null. Repeated rows are treated alike, and all stay.
    """

    def change(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t and masked(t) for t in part.column("text").to_pylist()]
        new = {"text": texts}
        if "n_chars" in part.schema.names and pa.types.is_integer(part.schema.field("n_chars").type):
            new["n_chars"] = [None if t is None else len(t) for t in texts]
        return pa.RecordBatch.from_arrays(
            [pa.array(new[f.name], f.type) if f.name in new else c for f, c in zip(part.schema, part.columns)], schema=part.schema
        )

    return rewrite(docs, change)


def masked(text: str) -> str:
    """The text with personal data replaced."""
    out, at = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many spans of each base kind, a hash of these spans, and all spans."""
    docs = find_personal_data(documents(spark, source_dir).select("doc_id", "text"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return docs.select(
        "doc_id", *counts, F.sha2(written(of_kind(*BASE)), 256).alias("base_sha256"), written(F.col("pii")).alias("spans")
    )
