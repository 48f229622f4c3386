"""Recover who speaks in chat transcripts, and render the turns in one format.

A message whose role is not known may be a transcript itself: each of its lines that
begins with a speaker's name and a colon begins a turn.

A hidden Markov model has a state for each role. What it sees of a turn is
its speaker marker, from the role column or the name before the colon, and features
of its lines: length, number of lines, a question mark. How often roles follow
each other and how their messages look is counted over all messages with a
known role. The Viterbi path through a conversation then gives every message a
role, also where the marker is missing, unknown or contradicts its neighbours.

Long conversations are decoded in blocks. A block's map holds the best score
from each role before it to each role at its end. Maps compose, so the roles at
the block ends are settled first and the blocks are then decoded on their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimsieve.scratch import Scratch

ROLES = ["system", "user", "assistant"]
#: Names that transcripts give the roles.
NAMES = {
    "system": "system", "instructions": "system",
    "user": "user", "human": "user", "customer": "user", "question": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "model": "assistant", "answer": "assistant",
}
NAMED = r"[\[<#*|]*[ \t]*(?i:(" + "|".join(NAMES) + r"))[ \t]*[\]>*|]*[ \t]*:"
MARKER = rf"^\s*{NAMED}\s*"
#: The places before lines that name a speaker.
TURN = rf"(?m)(?=^[ \t]*{NAMED})"
FEATURES = ["size", "lines", "asks"]


def speaker(name: Column) -> Column:
    """The role that a name stands for; null for an unknown one."""
    known = F.create_map(*[F.lit(x) for pair in NAMES.items() for x in pair])
    return F.get(F.array(known[F.lower(F.trim(name))]), F.lit(0))


def split_turns(messages: DataFrame, role: str, text: str) -> DataFrame:
    """One row for each turn in a message, with its `part` of it and `_parts`, their
    number. Only text is cut, nothing but blank lines between turns is lost."""
    found = F.filter(F.split(text, TURN), lambda turn: turn.rlike(r"\S"))
    several = speaker(F.col(role)).isNull() & (F.size(found) > 1)
    turns = messages.withColumn("_turns", F.when(several, found).otherwise(F.array(text)))
    others = [c for c in messages.columns if c != text]
    cut = turns.select(*others, F.size("_turns").alias("_parts"), F.posexplode("_turns").alias("part", text))
    return cut.select(*messages.columns, "part", "_parts")


def observe(messages: DataFrame, role: str, text: str) -> DataFrame:
    """Add what the model sees of each message."""
    words = F.coalesce(F.col(text), F.lit(""))
    return messages.withColumns({
        "_marker": F.coalesce(speaker(F.col(role)), speaker(F.regexp_extract(words, MARKER, 1))),
        "_size": F.least(F.floor(F.log2(F.length(words) + 1.0)), F.lit(15)).cast("int"),
        "_lines": F.least(F.length(words) - F.length(F.replace(words, F.lit("\n"), F.lit(""))), F.lit(7)).cast("int"),
        "_asks": words.contains("?").cast("int"),
    })


class RoleModel:
    """Log probabilities: `start`, `follow` [before, after] and, for each
    feature, `looks` [role, value]. Every count begins at 1."""

    def __init__(self, seen: DataFrame, conversation: str, turn: str):
        known = seen.where(F.col("_marker").isNotNull() & F.col(turn).isNotNull()).select(
            F.col(conversation).alias("c"), F.col(turn).cast("long").alias("t"), "part", "_parts", "_marker", *[f"_{f}" for f in FEATURES]
        )
        self.looks = {}
        for feature in FEATURES:
            self.looks[feature] = self._counts(known.groupBy("_marker", f"_{feature}").count().collect(), 16)
        last = F.col("part") + 1 == F.col("_parts")
        before = known.select(
            "c", F.when(last, F.col("t") + 1).otherwise(F.col("t")).alias("t"), F.when(last, 0).otherwise(F.col("part") + 1).alias("part"), "_marker"
        )
        after = known.select("c", "t", "part", F.col("_marker").alias("next"))
        pairs = before.join(after, ["c", "t", "part"]).groupBy("_marker", "next").count().collect()
        self.follow = self._counts([(a, ROLES.index(b), n) for a, b, n in pairs], len(ROLES))
        first = known.groupBy("c").agg(F.min_by("_marker", F.struct("t", "part")).alias("_marker")).groupBy("_marker").count().collect()
        start = self._counts([("system", ROLES.index(r), n) for r, n in first], len(ROLES))
        self.start = start[0]

    @staticmethod
    def _counts(rows: list, values: int) -> np.ndarray:
        counts = np.ones((len(ROLES), values))
        for role, value, n in rows:
            counts[ROLES.index(role), value] += n
        return np.log(counts / counts.sum(axis=1, keepdims=True))

    def emissions(self, table: pa.Table, trust: float) -> np.ndarray:
        """For each message and role how well the role explains what is seen."""
        total = np.zeros((table.num_rows, len(ROLES)))
        for feature, looks in self.looks.items():
            total += looks[:, table[f"_{feature}"].to_numpy()].T
        for at, marker in enumerate(table["_marker"].to_pylist()):
            if marker:
                total[at] += np.log([trust if r == marker else (1 - trust) / (len(ROLES) - 1) for r in ROLES])
        return total


def viterbi(seen: np.ndarray, follow: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From scores `before` the first message (per role, its own not yet
    counted) to the scores at the last one, and who came before whom."""
    score, back = before + seen[0], np.zeros(seen.shape, np.int64)
    for at in range(1, len(seen)):
        paths = score[:, None] + follow
        back[at] = paths.argmax(axis=0)
        score = paths.max(axis=0) + seen[at]
    return score, back


def _parts(table: pa.Table) -> list[tuple[int, int]]:
    """Where the rows of each block lie in a table sorted by block."""
    keys = table.select(["_conversation", "_block"]).to_pylist()
    cuts = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
    return list(zip([0, *cuts], [*cuts, len(keys)])) if keys else []


def format_transcripts(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    trust: float = 0.999, block_turns: int = 2000, group_rows: int = 20_000,
) -> DataFrame:
    """Return every message with `speaker`, its recovered role, and `rendered`,
    the canonical turn. A message without a known role that names several speakers
    gives a row for each of their turns, which `part` numbers from 0 and whose text is
    that turn's. Columns of these names are replaced.

    A message cannot forge a turn: where it has `<|` itself, `<\\|` is rendered, and one
    more backslash where there are some already. A name at the start is left out if it
    is the speaker's.

    `trust` is how often a marker is right. A null text is an empty message. A
    message without a turn number comes first in its conversation; messages
    without a conversation id form one together. Messages with the same turn
    number are ordered by a hash of their text; repeated ones all stay.
    """
    scratch = Scratch(messages.sparkSession, "transcripts")
    messages = messages.drop("speaker", "rendered", "part")
    columns = [*messages.columns, "part"]
    whole = messages.withColumn("_text", F.xxhash64(text))
    seen = observe(split_turns(whole, role, text), role, text)
    model = RoleModel(seen, conversation, turn)
    groups = max(1, seen.count() // group_rows)
    block = F.coalesce(F.floor(F.col(turn) / block_turns), F.lit(-1)).cast("long")
    dealt = seen.withColumns({
        "_conversation": F.col(conversation).cast("string"), "_turn": F.col(turn).cast("long"), "_block": block,
    }).withColumn("_group", F.pmod(F.xxhash64("_conversation", "_block"), F.lit(groups)))
    order = [(c, "ascending") for c in ("_conversation", "_block", "_turn", "_text", "part")]
    size = len(ROLES)

    def summarise(table: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        emissions, maps, keys = model.emissions(table, trust), [], []
        for a, b in _parts(table):
            # One row per role before the block; the last is for a first block.
            entries = [*model.follow, model.start]
            maps.append(np.concatenate([viterbi(emissions[a:b], model.follow, e)[0] for e in entries]))
            keys.append(a)
        return table.select(["_conversation", "_block"]).take(pa.array(keys, pa.int64())).append_column("map", pa.array(maps, pa.list_(pa.float64())))

    narrow = dealt.select("_group", "_conversation", "_block", "_turn", "_text", "part", "_marker", *[f"_{f}" for f in FEATURES])
    maps = scratch.store(narrow.groupBy("_group").applyInArrow(summarise, "_conversation string, _block long, map array<double>"), "maps")

    def settle(table: pa.Table) -> pa.Table:
        """The role before each block (-1: none) and at its end."""
        table = table.sort_by("_block")
        steps = [np.array(m).reshape(size + 1, size) for m in table["map"].to_pylist()]
        scores = [steps[0][size]]
        for step in steps[1:]:
            scores.append((scores[-1][:, None] + step[:size]).max(axis=0))
        ends = [int(scores[-1].argmax())]
        for at in range(len(steps) - 1, 0, -1):
            ends.append(int((scores[at - 1] + steps[at][:size, ends[-1]]).argmax()))
        ends.reverse()
        return table.select(["_conversation", "_block"]).append_column("before", pa.array([-1, *ends[:-1]])).append_column("end", pa.array(ends))

    # Only conversations of several blocks have anything to settle.
    several = Window.partitionBy("_conversation")
    many = maps.withColumn("n", F.count("*").over(several)).where("n > 1").drop("n")
    ends = scratch.store(many.groupBy("_conversation").applyInArrow(settle, "_conversation string, _block long, before long, end long"), "ends")
    placed = dealt.join(ends.toDF("_c", "_b", "_before", "_end"), F.col("_conversation").eqNullSafe(F.col("_c")) & (F.col("_block") == F.col("_b")), "left")

    def decode(table: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        emissions, roles = model.emissions(table, trust), np.zeros(table.num_rows, np.int64)
        before, end = table["_before"].to_pylist(), table["_end"].to_pylist()
        for a, b in _parts(table):
            entry = model.start if before[a] in (None, -1) else model.follow[before[a]]
            score, back = viterbi(emissions[a:b], model.follow, entry)
            roles[b - 1] = score.argmax() if end[a] is None else end[a]
            for at in range(b - a - 1, 0, -1):
                roles[a + at - 1] = back[at, roles[a + at]]
        return table.select(columns).append_column("speaker", pa.array([ROLES[r] for r in roles.tolist()], pa.string()))

    found = placed.groupBy("_group").applyInArrow(decode, StructType([*seen.select(*columns).schema.fields, StructField("speaker", StringType())]))
    words = F.coalesce(F.col(text), F.lit(""))
    own = speaker(F.regexp_extract(words, MARKER, 1)).eqNullSafe(F.col("speaker"))
    bare = F.regexp_replace(F.trim(F.when(own, F.regexp_replace(words, MARKER, "")).otherwise(words), F.lit(" \t\r\n")), r"<(\\*)\|", r"<\\$1|")
    return found.withColumn("rendered", F.concat(F.lit("<|"), F.col("speaker"), F.lit("|>\n"), bare, F.lit("\n<|end|>\n")))
