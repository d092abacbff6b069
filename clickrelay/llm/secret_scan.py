"""Secrets in documents, found through an inverted index of trigrams.

Each rule's regular expression is turned into a Boolean query over three-letter
strings that every match must contain.  The query is answered from an index, and
only the documents it names are searched with the expression.  A rule without
such strings is run over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrelay.llm.tables import written


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches whose ``value_group`` has at least ``min_length`` characters.

    Matches are taken leftmost and without overlaps first, and short ones are dropped after.
    ``probe`` is an optional expression, quick to search, that every text with such a match contains.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    probe: str = ""


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]+", 0, 24, probe=r"[0-9a-f]{24}"),
    SecretRule("repository", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

#: Texts that one part of an expression may stand for before it counts as unknown.
_MOST_TEXTS = 64


def _texts(node: tuple) -> set[str] | None:
    """All texts that a part of an expression matches, in lower case, or None if there are too many."""
    op, arg = node
    if op is ops.LITERAL:
        return {chr(arg).lower()}
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in arg):
        return {chr(code).lower() for _, code in arg}
    if op is ops.SUBPATTERN:
        return _sequence_texts(arg[-1])
    if op is ops.BRANCH:
        choices = [_sequence_texts(choice) for choice in arg[1]]
        return None if None in choices else set().union(*choices)
    if op is ops.MAX_REPEAT and arg[1] == 1:
        once = _sequence_texts(arg[2])
        return once and (once | {""} if arg[0] == 0 else once)
    return None


def _sequence_texts(nodes: list[tuple]) -> set[str] | None:
    texts = {""}
    for node in nodes:
        more = _texts(node)
        if more is None or len(texts) * len(more) > _MOST_TEXTS:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams of which every match has at least one whole set; empty if nothing can be required."""
    best: list[frozenset[str]] = []
    texts = {""}
    for node in [*regex_parser.parse(pattern), None]:
        more = _texts(node) if node else None
        if more is not None and len(texts) * len(more) <= _MOST_TEXTS:
            texts = {a + b for a in texts for b in more}
            continue
        clauses = [frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts]
        if all(clauses) and (not best or min(map(len, clauses)) > min(map(len, best))):
            best = sorted({c for c in clauses if not any(d < c for d in clauses)}, key=sorted)
        texts = more or {""}
    return best


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (``trigram``, ``doc_id``) of the given lower-case trigrams over all documents."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    found = F.array(*[F.when(F.col("text").contains(t), F.lit(t)) for t in trigrams])
    return lowered.select(F.explode(F.array_compact(found)).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Documents (``candidate_id``) that can match, with the ``kinds`` of the rules to verify.

    A document is a candidate if its postings hold all trigrams of one of a rule's clauses.
    """
    clauses = [(kind, n, len(clause), t) for kind, query in queries.items()
               for n, clause in enumerate(query) for t in sorted(clause)]
    wanted = index.sparkSession.createDataFrame(clauses, "kind string, clause int, needed int, trigram string")
    return (index.join(F.broadcast(wanted), "trigram")
            .groupBy("doc_id", "kind", "clause", "needed").agg(F.count(F.lit(1)).alias("found"))
            .filter("found >= needed")
            .groupBy(F.col("doc_id").alias("candidate_id")).agg(F.collect_set("kind").alias("kinds")))


def _spans(rule: SecretRule) -> Column:
    """The rule's matches in ``text``: the pieces between them give their positions."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.split("text", rule.pattern, -1).alias("before"),
                           F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                           F.regexp_extract_all("text", pattern, F.lit(rule.value_group)).alias("value"))
    matches = F.filter(matches, lambda m: m["match"].isNotNull())  # the piece after the last match has none
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:string,end:int>>").alias("spans"))

    def step(done: Column, m: Column) -> Column:
        begin = done["at"] + F.length(m["before"])
        end = begin + F.length(m["match"])
        span = F.struct(begin.alias("start"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= rule.min_length,
                                                F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(matches, start, step, lambda done: done["spans"])


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``doc_id``, ``text`` and ``spans``, the secrets in its text.

    A span has ``start``, ``kind`` and ``end`` (code points from 0, end exclusive);
    spans are in order of start, then of the rules.  A null text counts as empty.
    Rows that share an id are each searched in their own text.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    if indexed:
        trigrams = sorted({t for query in indexed.values() for clause in query for t in clause})
        named = written(candidates(trigram_index(docs, trigrams), indexed), "secret-candidates")
        docs = docs.join(named, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    else:
        docs = docs.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    found = []
    for rule in rules:
        possible = F.array_contains("kinds", rule.kind) if queries[rule.kind] else F.lit(True)
        if rule.probe:
            possible = possible & F.col("text").rlike(rule.probe)
        found.append(F.when(possible, _spans(rule)).otherwise(none))
    place = F.create_map(*[x for n, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(n))])
    ordered = F.transform(F.array_sort(F.transform(F.flatten(F.array(*found)), lambda s: F.struct(
        s["start"].alias("start"), place[s["kind"]].alias("place"), s["kind"].alias("kind"), s["end"].alias("end")))),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return docs.select("doc_id", "text", ordered.alias("spans"))


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with each span (in order of start) replaced by ``mask``; overlapping spans share one mask."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        gap = F.when(s["start"] >= done["at"], F.concat(
            F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], gap).alias("text"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))))


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text",
                   length_col: str = "n_chars") -> DataFrame:
    """``docs`` with the secrets in ``text_col`` masked, and ``length_col``, if it is there, set to the new length.

    Documents without secrets stay as they are, null texts too.
    """
    found = find_secrets(docs, rules, id_col, text_col).filter(F.size("spans") > 0)
    masked = found.select(F.col("doc_id").alias("masked_id"), F.sha2("text", 256).alias("masked_sha256"),
                          redacted(F.col("text"), F.col("spans")).alias("masked_text")).dropDuplicates(["masked_id", "masked_sha256"])
    same = docs[id_col].eqNullSafe(masked["masked_id"]) & (F.sha2(docs[text_col], 256) == masked["masked_sha256"])
    changed = {text_col: F.coalesce(masked["masked_text"], docs[text_col])}
    if length_col in docs.columns:
        changed[length_col] = F.when(masked["masked_text"].isNull(), docs[length_col]).otherwise(F.length(masked["masked_text"])).cast(docs.schema[length_col].dataType)
    return docs.join(masked, same, "left").select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])
