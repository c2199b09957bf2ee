"""Secret scans: regular-expression rules over an inverted trigram index.

A Boolean query over trigrams is derived from each rule: text that matches the
rule must hold them.  The index lists, for each trigram that any rule asks for,
the documents that hold it.  Intersecting those postings leaves a few candidate
documents per rule, and only they are matched against the rule's expression.  A
rule without mandatory trigrams, such as a long run of hex digits, scans every
text.  The index folds case, so it can only name too many candidates.

Everything runs as Spark expressions; spans count code points, end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.llm.texts import unused
from tagweave.session import stored

MOST_STRINGS = 64  # alternatives kept while deriving a query; beyond that a part asks for nothing


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` matches, and its ``group`` must hold ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

#: A conjunction of clauses; a clause is a set of alternatives, each a set of trigrams that occur together.
Query = list[set[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """The trigrams that any text matching ``pattern`` must hold; empty if there are none."""
    strings, clauses = _strings(regex_parser.parse(pattern))
    return clauses if strings is None else clauses + _clause(strings)


def _clause(strings: set[str]) -> Query:
    """What a text holding one of the strings must hold; nothing if one of them has no trigram."""
    every = {frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in strings}
    return [] if frozenset() in every else [{one for one in every if not any(other < one for other in every)}]


def _strings(nodes) -> tuple[set[str] | None, Query]:
    """All texts that a parsed expression can match, if few, and what else it asks for."""
    run: set[str] | None = {""}
    whole, clauses = True, []
    for op, value in nodes:
        name, options, own = str(op), None, []
        if name == "LITERAL":
            options = {chr(value).lower()}
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            options = {chr(char).lower() for _, char in value}
        elif name == "SUBPATTERN":
            options, own = _strings(value[3])
        elif name == "BRANCH":
            branches = [_strings(branch)[0] for branch in value[1]]
            options = None if None in branches else set().union(*branches)
        elif name == "MAX_REPEAT":
            least, most, part = value
            options, own = _strings(part)
            if options is not None and least == most and len(options) ** least <= MOST_STRINGS:
                options = {"".join(parts) for parts in product(options, repeat=least)}
            elif options is not None and (least, most) == (0, 1):
                options = options | {""}
            else:
                own = own + _clause(options) if least and options is not None else own if least else []
                options = None
            if not least:
                own = []
        clauses += own
        if options is None or len(run) * len(options) > MOST_STRINGS:
            clauses += _clause(run)
            whole, run = False, options or {""}
        else:
            run = {left + right for left in run for right in options}
    if whole:
        return run, clauses
    return None, clauses + _clause(run)


def build_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given lower-case trigrams, null ids included."""
    folded = documents.select("doc_id", F.lower("text").alias("_folded"))
    held = F.array(*[F.when(F.contains("_folded", F.lit(t)), F.lit(t)) for t in trigrams])
    # With explode() Spark would test the array for emptiness first and so build it twice.
    return (folded.select("doc_id", held.alias("_held")).select(F.explode_outer("_held").alias("trigram"), "doc_id")
            .where(F.col("trigram").isNotNull()))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``doc_id`` and ``kinds``: the rules whose trigram query the document's postings satisfy."""
    def all_held(trigrams: frozenset[str]) -> Column:
        return F.size(F.array_except(F.array(*map(F.lit, sorted(trigrams))), "_held")) == 0

    def holds(query: Query) -> Column:
        return reduce(and_, [reduce(or_, map(all_held, sorted(clause, key=sorted))) for clause in query])

    kinds = F.array_compact(F.array(*[F.when(holds(query), F.lit(kind)) for kind, query in queries.items()]))
    return (index.groupBy("doc_id").agg(F.collect_set("trigram").alias("_held"))
            .select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """The rule's leftmost non-overlapping matches, as structs that sort by start and then rule."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    before = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
    matches = F.arrays_zip(before.alias("before"), found.alias("found"), tested.alias("tested"))
    none = F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")

    def add(seen: Column, match: Column) -> Column:
        start = seen["at"] + F.length(match["before"])
        end = start + F.length(match["found"])
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(match["tested"]) >= rule.min_chars,
                                                F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    matched = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen["spans"])
    return F.when(text.rlike(rule.pattern), matched).otherwise(none)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with ``secrets``: an array of (start, rule, end, kind), by start and then rule.

    ``rule`` is the position in ``rules``.  Null texts hold no secrets.  Rows
    that share an id share their candidates, and each is verified on its own.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for clause in query for together in clause for t in together})
    documents = documents.drop("secrets")
    holder, held = unused(documents, "_id", "_kinds")
    text = F.coalesce(F.col("text"), F.lit(""))
    if trigrams:
        likely = stored(candidates(build_index(documents, trigrams), queries)).toDF(holder, held)
        documents = documents.join(likely, F.col("doc_id").eqNullSafe(F.col(holder)), "left")
    none = F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")
    spans = [F.when(F.array_contains(held, rule.kind), _spans(text, rule, number)).otherwise(none)
             if rule.kind in queries else _spans(text, rule, number) for number, rule in enumerate(rules)]
    return documents.withColumn("secrets", F.sort_array(F.concat(*spans))).drop(holder, held)


def redact(documents: DataFrame, mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; overlapping spans become one mark."""
    found = find_secrets(documents, rules)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    text = F.aggregate("secrets", start, lambda done, span: F.struct(
        F.when(span["start"] >= done["at"], F.concat(
            done["text"], F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]), F.lit(mark)))
        .otherwise(done["text"]).alias("text"), F.greatest(done["at"], span["end"]).alias("at")),
        lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, text).otherwise(F.col("text"))).drop("secrets")
