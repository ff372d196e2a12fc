"""Cheapest repair of conversations whose turns were lost, cut, repeated or mislabelled.

A repaired conversation is empty, or has an optional system message followed by pairs of
a user's and an assistant's message. Each message is kept, given another role or deleted,
and empty messages can be inserted. Of the cheapest repairs, the one whose edits come
first in alphabetical order is taken.

Cost and order are decided together by plain minima of whole numbers: the high digits
of a number are the cost, and each digit below stands for one edit, from the first edit
on, with zeros behind the last. Going through the messages from the last to the first,
the least number is kept for each state that a conversation can be in.

Messages are numbered once over the whole table, so that all later joins use a key of
its own for each message, and only two letters for each message come together by
conversation, as many as the list of its edits has anyway. Texts stay spread out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factloom.operators.ranking import rank_within
from factloom.session import staged

COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}  # delete, insert, keep, give another role
TRUNCATED_COST = 5  # of a message that was cut off and isn't deleted
DIGITS = {letter: i for i, letter in enumerate(sorted(COSTS), 1)}
BITS = 3  # of a digit

# Role initial -> state before -> state after: at the start, behind the system message, behind a pair
# and behind a user's message.
START, SYSTEM, PAIR, USER = range(4)
MOVES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, PAIR: USER}, "a": {USER: PAIR}}
ROLES = {"u": "user", "a": "assistant"}

BLOCK = 1024  # messages whose edits share one number
NOT_BLANK = r"[^\x20\x09-\x0D]"


def _block_edits(block: list[str], rest: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str]]:
    """State before a block of messages -> cost and edits from there on, given those behind the block."""
    low = BITS * (3 * len(block) + 4)  # at most two insertions are of use before each message and at the end
    exits = sorted(rest, key=lambda state: rest[state][1])

    def edit(number: int, letter: str, more: int = 0) -> int:
        """The number with one more edit in front."""
        cost, edits = number >> low, number & ((1 << low) - 1)
        return cost + COSTS[letter] + more << low | DIGITS[letter] << low - BITS | edits >> BITS

    def with_insertions(best: dict[int, int]) -> dict[int, int]:
        for _ in range(2):
            best = {state: min([*([best[state]] if state in best else []), *(
                edit(best[moves[state]], "I") for role, moves in MOVES.items()
                if role in ROLES and moves.get(state) in best)], default=None) for state in range(4)}
            best = {state: number for state, number in best.items() if number is not None}
        return best

    # The digit behind a block's edits tells how it goes on; digits are in the order of what follows.
    best = {state: rest[state][0] << low | digit << low - BITS for digit, state in enumerate(exits, 1)}
    if last:
        best = with_insertions(best)
    for role, fault in reversed(block):
        now = {state: [edit(number, "D")] for state, number in best.items()}
        if fault not in "bd":
            more = TRUNCATED_COST if fault == "t" else 0
            for letter, target in [("K", role), ("R", "u"), ("R", "a")]:
                for before, after in MOVES.get(target, {}).items():
                    if after in best:
                        now.setdefault(before, []).append(edit(best[after], letter, more))
        best = with_insertions({state: min(numbers) for state, numbers in now.items()})

    letters = dict(zip(DIGITS.values(), DIGITS))
    found = {}
    for state, number in best.items():
        digits = [number >> shift & 7 for shift in range(low - BITS, -1, -BITS)]
        digits = digits[:digits.index(0)] if 0 in digits else digits
        found[state] = number >> low, "".join(letters[d] for d in digits[:-1]) + rest[exits[digits[-1] - 1]][1]
    return found


@lru_cache(maxsize=1 << 12)
def cheapest_edits(messages: str) -> tuple[int, str]:
    """Cost and letters of the edits for messages of two letters each: role initial and fault.

    Faults are ``b`` (blank), ``d`` (duplicate), ``t`` (truncated) and ``-`` (none).
    """
    pairs = [messages[i:i + 2] for i in range(0, len(messages), 2)]
    best = {START: (0, ""), PAIR: (0, "")}
    for first in reversed(range(0, len(pairs), BLOCK)):
        best = _block_edits(pairs[first:first + BLOCK], best, first + BLOCK >= len(pairs))
    return best[START]


def apply_edits(messages: str, edits: str) -> tuple[list[int | None], list[str | None]]:
    """For each repaired message its place among the old ones (none if inserted), and its new role if it has one."""
    places, roles, place, state = [], [], 0, START
    for letter in edits:
        if letter != "D":
            role = messages[2 * place] if letter == "K" else next(r for r in ROLES if state in MOVES[r])
            state = MOVES[role][state]
            places.append(None if letter == "I" else place)
            roles.append(None if letter == "K" else ROLES[role])
        place += letter != "I"
    return places, roles


def _repair(messages: Column) -> Column:
    """``cost, audit`` and the repaired messages' ``places, roles`` for the letters of whole conversations."""
    @arrow_udf("struct<cost:bigint,audit:string,places:array<int>,roles:array<string>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = {"cost": pa.int64(), "audit": pa.string(), "places": pa.list_(pa.int32()), "roles": pa.list_(pa.string())}
        for batch in batches:
            rows = [(*cheapest_edits(m), *apply_edits(m, cheapest_edits(m)[1])) for m in batch.to_pylist()]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    return run(messages)


def number_messages(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``n``, a number for each row in the order of conversation and turn.

    Null turns come first; rows of one turn go by role and text. A null role or text reads as one space.
    """
    space = F.lit(" ")
    return rank_within(messages.select("conv_id", "turn", F.coalesce("role", space).alias("role"),
                                       F.coalesce("text", space).alias("text")),
                       [], ["conv_id", "turn", "role", "text"], "n")


def find_faults(numbered: DataFrame) -> DataFrame:
    """``n, conv_id, turn, role, fault`` of numbered messages; role is ``s``, ``u``, ``a`` or ``x`` for others.

    The first fault that applies counts: blank; duplicate, for a role and text that the
    conversation had before; truncated, for a text that doesn't end with a full stop,
    question mark or exclamation mark.
    """
    initial = F.substring("role", 1, 1)
    rows = numbered.select("n", "conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
                           F.when(~F.col("text").rlike(NOT_BLANK), "b").otherwise(
                               F.when(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "-").otherwise("t")).alias("fault"))
    first = (numbered.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("n").alias("n"))
             .select("n", F.lit(True).alias("first")))
    fault = F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))
    return rows.join(first, "n", "left").withColumn("fault", fault).drop("first")


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the edits that repair it at the least cost.

    ``gaps`` counts the turns missing between the first and the last, ``illegal`` the
    neighbouring messages whose roles can't follow each other; ``first_n, places, roles``
    say which messages stay, for ``repaired_messages``.
    """
    letters = F.concat("role", "fault")
    # Joined in two steps, so that no task has more of a long conversation than its letters.
    blocks = faults.groupBy("conv_id", F.floor(F.col("n") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("n", letters.alias("letters")))).alias("rows"),
        *[F.count_if(F.col("fault") == kind[0]).alias(kind) for kind in ("blank", "duplicate", "truncated")])
    turns = faults.where(F.col("turn").isNotNull()).select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count(F.lit(1))).alias("gaps")).withColumnRenamed("conv_id", "_conv_id")
    joined = blocks.select("*", F.get("rows.n", F.lit(0)).alias("first_n"), F.array_join("rows.letters", "").alias("letters"))
    whole = joined.groupBy("conv_id").agg(
        F.min("first_n").alias("first_n"),
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "letters")))["letters"], "").alias("messages"),
        *[F.sum(kind).alias(kind) for kind in ("blank", "duplicate", "truncated")])
    legal = F.regexp_count("messages", F.lit("(?=s.u|u.a|a.u)"))  # a fault stands between two roles
    repaired = whole.select("*", legal.alias("legal"), _repair(F.col("messages")).alias("r"))
    return (repaired.join(turns, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left")
            .select("conv_id", F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"), "blank", "duplicate", "truncated",
                    (F.length("messages") / 2 - 1 - F.col("legal")).cast("bigint").alias("illegal"),
                    "r.cost", "r.audit", "first_n", "r.places", "r.roles"))


def repaired_messages(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of all repaired conversations: ``conv_id, place, role, text``, with ``place`` from 0."""
    kept = plans.select("conv_id", "first_n", F.posexplode(F.arrays_zip("places", "roles")).alias("place", "m")).select(
        "conv_id", "place", (F.col("first_n") + F.col("m.places")).alias("n"), F.col("m.roles").alias("new_role"))
    return kept.join(numbered.select("n", "role", "text"), "n", "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order: ``conv_id, digest``.

    Such a digest can only be taken from front to back, so one task reads a conversation,
    but batch by batch and without holding it.
    """
    kind = dict(messages.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()))
        found = []
        for conversation, own in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(own)[1].encode())
            for _, line in own:
                digest.update(b"\n" + line.encode())
            found.append({"conv_id": conversation, "digest": digest.hexdigest()})
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    schema = to_arrow_schema(StructType.fromDDL(f"conv_id {kind}, digest string"))
    lines = messages.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
            .mapInArrow(run, f"conv_id {kind}, digest string"))


def repair_conversations(messages: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text for each conversation of ``messages``.

    ``messages`` has ``conv_id, turn, role, text``; further columns are ignored. ``ids``
    names conversations to list even if all their messages are gone. These, and
    conversations whose messages are all deleted, have the digest of an empty string.
    Rows with a null ``conv_id`` form one conversation.
    """
    numbered = number_messages(messages)
    plans = staged(plan_repairs(find_faults(numbered)), "conversation-repairs")
    digests = conversation_digests(repaired_messages(numbered, plans)).withColumnRenamed("conv_id", "_digest_id")
    ids = (plans if ids is None else ids).select(F.col("conv_id").alias("_id")).distinct()

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return (ids.join(plans, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
            .join(digests, F.col("_id").eqNullSafe(F.col("_digest_id")), "left")
            .select(F.col("_id").alias("conv_id"), *map(count, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
