"""Repair of conversations whose turns are damaged or out of turn.

A sound conversation is empty, or has an optional system turn and then pairs of a
user's and an assistant's turn.  Each turn may be kept, given another role or
deleted, and empty turns may be inserted; the cheapest edits win.

What a stretch of turns costs depends on little: in which state the conversation
is before it, and after it.  So a stretch is a small matrix of costs, each with the
edits that reach it, and stretches are joined by a product of matrices whose sum is
"choose the cheaper" and whose product is "one after the other".  Turns are letters
(role and fault).  Pairs of letters that stand next to each other in many
conversations become rules of a shared grammar, again and again, and each rule's
matrix is computed once for all of them.  A long conversation is cut into blocks,
whose matrices are multiplied at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from clickrelay.llm.tables import written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
STATES = range(4)
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: The role that an inserted or changed turn gets in each state.
_WANTED = "uuau"
#: States in which a conversation may end.
_COMPLETE = (0, 3)

#: Rounds of grammar building, and the new rules of each.
ROUNDS = 6
ROUND_RULES = 64
#: Characters for rules; letters of turns lie below.
_FIRST_RULE = 0x100
#: Edits shorter than this are joined at once, longer ones stay a tree of parts.
_LEAF = 64

_SPACE = r"\x20\x09-\x0D"
_ROLES = {"s": "system", "u": "user", "a": "assistant"}


def spelled(rope: str | tuple) -> str:
    """The text of a rope: a string, or a pair of ropes."""
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += (part[1], part[0])
    return "".join(parts)


def _cheaper(one: tuple | None, other: tuple | None) -> tuple | None:
    """The cheaper of two ways; of equal ones the one whose edits come first in ASCII order."""
    if one is None or other is None:
        return one or other
    if one[0] != other[0]:
        return one if one[0] < other[0] else other
    return one if one[2] is other[2] or spelled(one[2]) <= spelled(other[2]) else other


def _after(one: tuple | None, other: tuple | None) -> tuple | None:
    if one is None or other is None:
        return None
    size = one[1] + other[1]
    return one[0] + other[0], size, (one[2], other[2]) if size > _LEAF else spelled((one[2], other[2]))


def product(left: list, right: list) -> list:
    """The cheapest ways (cost, length and rope of edits) from state to state through two stretches."""
    out = []
    for start in STATES:
        for end in STATES:
            best = None
            for middle in STATES:
                best = _cheaper(best, _after(left[4 * start + middle], right[4 * middle + end]))
            out.append(best)
    return out


def _inserts() -> list:
    """The fewest inserted turns from state to state."""
    ways = [None] * 16
    for start in STATES:
        state, count = start, 0
        while ways[4 * start + state] is None:
            ways[4 * start + state] = (INSERT_COST * count, count, INSERT * count)
            state, count = _NEXT[state, _WANTED[state]], count + 1
    return ways


INSERTS = _inserts()


def letter_matrix(letter: str) -> list:
    """Ways through one turn: its role's initial (``o``: any other role), a capital if truncated, or ``x`` if it must go."""
    edits = [None] * 16
    for state in STATES:
        edits[5 * state] = (DELETE_COST, 1, DELETE)
        if letter != "x":
            extra = TRUNCATED_COST if letter.isupper() else 0
            for role, edit, cost in ((letter.lower(), KEEP, 0), (_WANTED[state], REROLE, REROLE_COST)):
                to = _NEXT.get((state, role))
                if to is not None:
                    edits[4 * state + to] = _cheaper(edits[4 * state + to], (cost + extra, 1, edit))
    return product(INSERTS, edits)


LETTERS = {letter: letter_matrix(letter) for letter in "suaoSUAOx"}


def _compressed(sequence: str, rules: dict[str, str]) -> str:
    for symbol, pair in rules.items():
        sequence = sequence.replace(pair, symbol)
    return sequence


def shared_grammar(sequences: DataFrame) -> dict[str, str]:
    """Rules (a symbol for a pair of symbols) for the commonest neighbours in the column ``letters``, round by round."""
    rules: dict[str, str] = {}
    for _ in range(ROUNDS):
        known = dict(rules)

        def count(batches: Iterator[pa.RecordBatch], known: dict[str, str] = known) -> Iterator[pa.RecordBatch]:
            pairs: Counter = Counter()
            for batch in batches:
                for letters in batch["letters"].to_pylist():
                    short = _compressed(letters, known)
                    pairs.update(map("".join, zip(short, short[1:], strict=False)))
            yield pa.RecordBatch.from_arrays([pa.array(list(pairs), pa.string()), pa.array(list(pairs.values()), pa.int64())], ["pair", "n"])

        found = (sequences.mapInArrow(count, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
                 .filter("n > 1").orderBy(F.desc("n"), "pair").limit(ROUND_RULES).collect())
        if not found:
            break
        rules |= {chr(_FIRST_RULE + len(rules) + i): row["pair"] for i, row in enumerate(found)}
    return rules


def grammar_matrices(rules: dict[str, str]) -> dict[str, list]:
    """The matrix of every symbol, each made from those of its pair."""
    matrices = dict(LETTERS)
    for symbol, (left, right) in rules.items():
        matrices[symbol] = product(matrices[left], matrices[right])
    return matrices


def product_of(matrices: list[list]) -> list:
    """The product of many matrices, neighbours first, so that edits are compared while they are short."""
    while len(matrices) > 1:
        odd = matrices[-1:] if len(matrices) % 2 else []
        matrices = [product(a, b) for a, b in zip(matrices[::2], matrices[1::2], strict=False)] + odd
    return matrices[0]


_MATRIX = "array<struct<cost: bigint, edits: string>>"


def sequence_matrices(sequences: DataFrame) -> DataFrame:
    """``letters`` and their matrix ``ways``, by way of a grammar that all sequences share."""
    rules = shared_grammar(sequences)
    matrices = grammar_matrices(rules)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [product_of([matrices[symbol] for symbol in _compressed(letters, rules)]) for letters in batch["letters"].to_pylist()]
            rows = [[way and {"cost": way[0], "edits": spelled(way[2])} for way in matrix] for matrix in ways]
            yield pa.RecordBatch.from_arrays(
                [batch["letters"], pa.array(rows, pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string())])))], ["letters", "ways"])

    return sequences.mapInArrow(evaluate, f"letters string, ways {_MATRIX}")


def _legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _parts(edits: str, sizes: list[int]) -> list[str]:
    """The edits of each block of turns; inserts stand with the turn after them, the last ones with the last block."""
    parts, begin = [], 0
    for size in sizes[:-1]:
        end = begin
        while size:
            size -= edits[end] != INSERT
            end += 1
        parts.append(edits[begin:end])
        begin = end
    return [*parts, edits[begin:]]


def _state_after(state: int, edits: str, letters: str) -> int:
    """The state after edits of the turns ``letters``."""
    turns = iter(letters)
    for edit in edits:
        role = _WANTED[state] if edit == INSERT else next(turns).lower()
        if edit != DELETE:
            state = _NEXT[state, role if edit == KEEP else _WANTED[state]]
    return state


_PART = StructType().add("block", LongType()).add("state", IntegerType()).add("edits", StringType())
_TURN = StructType().add("position", LongType()).add("step", IntegerType()).add("edit", StringType()).add("role", StringType())


@F.arrow_udf(StructType().add("cost", LongType()).add("illegal", LongType()).add("parts", ArrayType(_PART)))
def _cheapest(conversations: pa.Array) -> pa.Array:
    """The cheapest edits of conversations given as lists of blocks in order."""
    out = []
    for blocks in conversations.to_pylist():
        ways = product_of([[way and (way["cost"], len(way["edits"]), way["edits"]) for way in b["ways"]] for b in blocks])
        ways = product(ways, INSERTS)
        best = None
        for state in _COMPLETE:
            best = _cheaper(best, ways[state])
        illegal = sum(b["illegal"] for b in blocks) + sum(not _legal(a["roles"][-1], b["roles"][0]) for a, b in zip(blocks, blocks[1:], strict=False))
        state, parts = 0, []
        for b, edits in zip(blocks, _parts(spelled(best[2]), [len(b["letters"]) for b in blocks]), strict=True):
            parts.append({"block": b["block"], "state": state, "edits": edits})
            state = _state_after(state, edits, b["letters"])
        out.append({"cost": best[0], "illegal": illegal, "parts": parts})
    return pa.array(out, pa.struct([("cost", pa.int64()), ("illegal", pa.int64()), ("parts", pa.list_(pa.struct(
        [("block", pa.int64()), ("state", pa.int32()), ("edits", pa.string())])))]))


@F.arrow_udf(LongType())
def _illegal_pairs(roles: pa.Array) -> pa.Array:
    return pa.array([sum(not _legal(a, b) for a, b in zip(r, r[1:], strict=False)) for r in roles.to_pylist()], pa.int64())


@F.arrow_udf(ArrayType(_TURN))
def _edit_rows(parts: pa.Array) -> pa.Array:
    """One row per edit that leaves a turn; an inserted turn has the position of the turn before or after it."""
    out = []
    for part in parts.to_pylist():
        state, at, rows, positions = part["state"], 0, [], part["positions"]
        for step, edit in enumerate(part["edits"]):
            if edit != DELETE:
                role = part["roles"][at] if edit == KEEP else _WANTED[state]
                state = _NEXT[state, role]
                rows.append({"position": positions[min(at, len(positions) - 1)], "step": step, "edit": edit, "role": _ROLES[role]})
            at += edit != INSERT
        out.append(rows)
    return pa.array(out, pa.list_(pa.struct([("position", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("role", pa.string())])))


def _found_faults(turns: DataFrame) -> DataFrame:
    """Turns in order of conversation, with ``position``, ``part`` (turns that one task sorted) and their first ``fault``."""
    key = F.md5(F.concat_ws("\0", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role").cast("string"), "role", "text"))
    order = ("conv_id", "turn", "row")
    turns = written(turns.withColumns({"content": key, "row": F.monotonically_increasing_id()})
                    .repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
                    .withColumns({"position": F.monotonically_increasing_id(), "part": F.spark_partition_id()}), "turns")
    first = turns.groupBy("content").agg(F.min("position").alias("first"))
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(F.col("position") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(f"[.!?][{_SPACE}]*\\z"), "truncated"))
    return turns.join(first, "content").withColumn("fault", fault).drop("content", "first")


def _letter(role: Column, fault: Column) -> Column:
    return F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(role)).otherwise(role)


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits of every conversation, and the turns they leave.

    Turns stand in order of ``turn``, null first, equal ones as they are read.  A
    null role or text counts as one space, a null ``conv_id`` as one more
    conversation.  A turn is blank, or else a duplicate of an earlier turn (role and
    text), or else truncated (its last character but spaces is none of ``.!?``).
    Blank and duplicate turns are deleted; a truncated one costs 3 more if it stays.

    The first table has per ``conv_id``: ``gaps`` (numbers missing between the first
    and the last turn), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit`` (the
    edits' initials in order; of equally cheap edits the first in ASCII order).  The
    second has the repaired turns: ``conv_id``, ``position`` and ``step`` (their
    order), ``edit``, ``role`` and ``text``.
    """
    space = F.lit(" ")
    turns = written(_found_faults(conversations.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))),
        "turn-faults")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    rows = F.sort_array(F.collect_list(F.struct("position", initial.alias("role"), _letter(initial, F.col("fault")).alias("letter"))))
    blocks = (turns.groupBy("conv_id", "part").agg(rows.alias("rows"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
              .withColumns({"block": F.col("rows.position")[0], "letters": F.array_join("rows.letter", ""), "roles": F.array_join("rows.role", "")}))
    blocks = written(blocks.withColumn("positions", F.col("rows.position")).drop("rows"), "turn-blocks")

    ways = sequence_matrices(written(blocks.select("letters").distinct(), "turn-sequences"))
    joined = blocks.join(ways, "letters").withColumn("illegal", _illegal_pairs("roles"))
    listed = F.sort_array(F.collect_list(F.struct("block", "letters", "roles", "illegal", "ways")))
    found = written(joined.groupBy("conv_id").agg(listed.alias("blocks"), *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
                    .withColumn("best", _cheapest("blocks")).drop("blocks"), "conversation-edits")

    numbers = turns.filter("turn IS NOT NULL").groupBy("conv_id", "turn").agg(F.count(F.lit(1)).alias("rows"))
    gaps = numbers.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count(F.lit(1))).alias("gaps")).withColumnRenamed("conv_id", "id")
    summary = found.join(gaps, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", F.coalesce("gaps", F.lit(0).cast("long")).alias("gaps"), "blank", "duplicate", "truncated", "best.illegal", "best.cost",
        F.array_join("best.parts.edits", "").alias("audit"))

    parts = found.select(F.explode("best.parts").alias("part")).select("part.*").join(blocks.select("conv_id", "block", "positions", "roles"), "block")
    edits = parts.select("conv_id", F.explode(_edit_rows(F.struct("state", "edits", "roles", "positions"))).alias("edit")).select("conv_id", "edit.*")
    own = turns.select(F.col("position").alias("own"), F.col("role").alias("own_role"), "text")
    kept = edits.join(own, (F.col("position") == F.col("own")) & (F.col("edit") != INSERT), "left")
    repaired = kept.select("conv_id", "position", "step", "edit", F.when(F.col("edit") == KEEP, F.col("own_role")).otherwise(F.col("role")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    return summary, repaired
