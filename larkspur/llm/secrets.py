"""Credentials in texts, with weak candidates that count only beside their other parts.

A key, a password or an access identifier often has a form of its own. Other parts of a
credential (a random string, a user name, an endpoint) are common in harmless texts too. They
are reported only where a part of another role stands beside them, at most SCOPE characters away.
What lies inside a link belongs to the link and confirms neither it nor other links.
Parts are joined where their intervals meet within a document; texts are not moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import documents
from larkspur.llm.text import find_spans, join_intervals, span_list

SCOPE = 500  # characters

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""")
# Kind, role in a credential, pattern, condition on a match. These are always reported.
STRONG = [
    ("assign", "secret", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 8),
    ("access", "identifier", r"AKIA[A-Z0-9]{12,}+", None),
    ("hex", "secret", r"[0-9a-f]{32,}+", None),
]
# These are reported beside a part of another role.
WEAK = [
    ("random", "secret", r"[A-Za-z0-9+/_=-]{20,}+",
     lambda m: m.rlike("[0-9]") & m.rlike("[A-Z]") & m.rlike("[a-z]")),
    ("user", "identifier", r"(?i:user(?:name|_id)?|login|account|client_id)\x20*+[:=]\x20*+[A-Za-z0-9_.@-]{3,}+", None),
    ("endpoint", "endpoint", r"(?:https?|ftp|ssh|jdbc:[a-z]++|postgres|mysql|mongodb|redis)://[^\s\"'<>]++", None),
]

# A link that holds a password itself.
LOGIN_LINK = r"://[^/@:]*+:[^/@]++@"


def _found(text: Column, pattern: str, condition) -> Column:
    spans = find_spans(text, pattern)
    return F.filter(spans, lambda s: condition(s["match"])) if condition else spans


def _listed(rank: int, kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _linked(kind: str, others: list[str]) -> Column:
    """Spans of a weak kind that have a part of one of the other roles before or after them, and
    links with a password."""
    def beside(w: Column, p: Column) -> Column:
        return (p["start"] - w["end"]).between(0, SCOPE) | (w["start"] - p["end"]).between(0, SCOPE)

    own = (lambda w: w["match"].rlike(LOGIN_LINK)) if kind == "endpoint" else (lambda w: F.lit(False))
    parts = F.concat(*(F.col(f"_of_{role}") for role in others))
    return join_intervals(parts, lambda meets: F.filter(f"_{kind}", lambda w: own(w) | meets(
        w["start"] - SCOPE - 1, w["end"] + SCOPE + 1, lambda p: beside(w, p))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (text, any other columns) with an array of spans for each kind, as columns
    ``_assign``, ``_access``, ``_hex``, ``_random``, ``_user`` and ``_endpoint``. A null text is empty.

    A weak span inside or across a strong one is left out, and so is one inside a link."""
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = [*STRONG, *WEAK]
    docs = docs.withColumns({f"_{kind}": _found(text, pattern, condition) for kind, _, pattern, condition in parts})
    strong = F.concat(*(F.col(f"_{kind}") for kind, *_ in STRONG))
    docs = docs.withColumn("_strong", strong)
    docs = docs.withColumns({f"_{kind}": join_intervals(F.col("_strong"), lambda meets, kind=kind: F.filter(
        f"_{kind}", lambda w: ~meets(w["start"], w["end"]))) for kind, *_ in WEAK})
    docs = docs.withColumns({f"_{kind}": join_intervals(F.col("_endpoint"), lambda meets, kind=kind: F.filter(
        f"_{kind}", lambda w: ~meets(w["start"], w["end"], lambda e: (e["start"] <= w["start"]) & (w["end"] <= e["end"]))))
        for kind in ("random", "user")})
    roles = {role for _, role, *_ in parts}
    docs = docs.withColumns({f"_of_{role}": F.concat(
        *(F.col(f"_{kind}") for kind, own, *_ in parts if own == role)) for role in roles})
    linked = {f"_{kind}": _linked(kind, sorted(roles - {role})) for kind, role, *_ in WEAK}
    return docs.withColumns(linked).drop("_strong", *(f"_of_{role}" for role in roles))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: numbers of the strong kinds, a digest of their places, and the
    places of all spans as ``kind:start:end`` in code points."""
    found = find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    listed = [_listed(rank, kind, F.col(f"_{kind}")) for rank, (kind, *_) in enumerate([*STRONG, *WEAK])]
    return found.select(
        "doc_id", *(F.size(f"_{kind}").cast("bigint").alias(f"n_{kind}") for kind, *_ in STRONG),
        F.sha2(span_list(F.concat(*listed[:len(STRONG)])), 256).alias("base_sha256"),
        span_list(F.concat(*listed)).alias("spans"))
