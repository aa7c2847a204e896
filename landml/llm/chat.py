"""Recovers who speaks in chat transcripts, and renders them in one canonical form.

Speaker markers come in many spellings, stand in a column or in front of the
text, and may be missing or contradict each other. A text can also hold several
speakers, and is cut at the lines where another one starts. A known marker that nothing
contradicts settles the role of its line. For the others, a hidden Markov model
sees simple features of each line, with probabilities counted over all lines
of known role; Viterbi decoding then finds the likeliest roles of a whole
conversation. Long conversations are cut into
blocks: each is summed up by the best score between every role before it and
every role at its end, which is all that the other blocks need to know.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Spellings of speaker markers by role, in the order of ROLES.
MARKERS = (("system", "sys", "instructions"), ("user", "human", "customer", "prompter", "q"), ("assistant", "ai", "bot", "gpt", "model", "a"))
PREFIX = r"(?i)^\s*[\[<*#]*\s*(" + "|".join(m for names in MARKERS for m in names) + r")\s*[\]>*]*\s*:\s*"
# Markers that start a new speaker inside any text; the others do so only where a text names two roles.
PLAIN = ("user", "human", "prompter", "assistant", "ai", "bot", "gpt")
BLOCK_TURNS = 256
FEATURES = 16
# Roles that a line can have: any, the one that its marker names, or the two that its markers name.
OPEN = np.array([[1, 1, 1], [1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 1, 1], [1, 0, 1], [1, 1, 0]], bool)


def marker_number(name: Column) -> Column:
    """1, 2 or 3 for a known marker of system, user or assistant, 0 for none."""
    found = F.lit(0)
    for k, names in enumerate(MARKERS, 1):
        found = F.when(F.lower(F.trim(name)).isin(*names), k).otherwise(found)
    return found


def spoken_parts(text: Column) -> Column:
    """The text cut before each line that starts with a speaker marker."""

    def line(names: tuple[str, ...]) -> str:
        return r"[ \t]*[\[<*#]*[ \t]*(?:" + "|".join(names) + r")[ \t]*[\]>*]*[ \t]*:"

    def cut(names: tuple[str, ...]) -> Column:
        return F.split(text, r"(?i)(?<=\S)\s*\n(?=" + line(names) + ")", -1)

    system, user, assistant = (text.rlike("(?im)^" + line(names)).cast("int") for names in MARKERS)
    several = system + user + assistant > 1
    return F.when(~text.contains("\n"), F.array(text)).when(several, cut(sum(MARKERS, ()))).otherwise(cut(PLAIN))


def observations(lines: DataFrame) -> DataFrame:
    """One row per block of a conversation ``(conv, turn, role, text)``: its lines in order, and the code of what is seen of each.

    A text of several speakers becomes a line for each, in their order.
    """

    def observed(part: Column, i: Column) -> Column:
        prefix = F.regexp_extract(part, PREFIX, 1)
        inside = marker_number(prefix)
        # Among several speakers, the role column can only speak for a beginning without a marker.
        column = F.when((i == 0) & ((F.size("parts") == 1) | (inside == 0)), F.col("named")).otherwise(0)
        # Two markers that differ rule out the third role: 4, 5 or 6 for system, user or assistant.
        marker = F.when((column > 0) & (inside > 0) & (column != inside), 9 - column - inside).otherwise(F.greatest(column, inside))
        body = F.when(prefix != "", F.regexp_replace(part, PREFIX, "")).otherwise(part)
        question = F.rtrim(body).endswith("?").cast("int")
        size = F.least(F.floor(F.log2(F.length(body) / 32 + 1)), F.lit(3)).cast("int")
        start = ((F.coalesce("turn", F.lit(0)) <= 0) & (i == 0)).cast("int")
        return F.struct((marker * FEATURES + start * 8 + question * 4 + size).alias("seen"), body.alias("text"))

    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1)).alias("block")
    cut = lines.select("conv", "turn", block, marker_number(F.col("role")).alias("named"), spoken_parts(F.coalesce("text", F.lit(""))).alias("parts"))
    rows = cut.select("conv", "block", F.struct("turn", F.transform("parts", observed).alias("parts")).alias("row"))
    ordered = F.array_sort(F.collect_list("row"))
    spread = F.transform(ordered, lambda x: F.transform(x["parts"], lambda p: F.struct(x["turn"].alias("turn"), p["seen"].alias("seen"), p["text"].alias("text"))))
    # No block is empty; the condition keeps Spark from merging later Python functions into the aggregation, where they cannot run.
    return rows.groupBy("conv", "block").agg(F.flatten(spread).alias("lines")).where(F.size("lines") > 0)


class RoleModel:
    """Log probabilities of the first role, of each role after another, and of what is seen given the role."""

    def __init__(self, pairs: dict[tuple[int, int], int], singles: dict[int, int]):
        step, feature, first = np.ones((3, 3)), np.ones((3, FEATURES)), np.ones(3)
        for (a, b), n in pairs.items():
            if 1 <= a // FEATURES <= 3 and 1 <= b // FEATURES <= 3:
                step[a // FEATURES - 1, b // FEATURES - 1] += n
        for seen, n in singles.items():
            if 1 <= seen // FEATURES <= 3:
                role, k = seen // FEATURES - 1, seen % FEATURES
                feature[role, k] += n
                first[role] += n * (k >= 8)
        self.first = np.log(first / first.sum())
        self.step = np.log(step / step.sum(axis=1, keepdims=True))
        given = np.log(feature / feature.sum(axis=1, keepdims=True)).T
        self.seen = np.where(OPEN[:, None, :], given, -np.inf).reshape(-1, 3)

    def walk(self, seen: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best scores of each last role, and for each line the best previous role, from the scores of the roles ``before``."""
        back = np.zeros((len(seen), 3), np.int64)
        score = before
        for k, code in enumerate(seen):
            reach = score[:, None] + self.step
            back[k] = reach.argmax(axis=0)
            score = reach.max(axis=0) + self.seen[code]
        return score, back

    def summary(self, seen: np.ndarray) -> list[float]:
        """Best score of the block for each role before it (rows) and at its end (columns)."""
        start = np.where(np.eye(3) > 0, 0.0, -np.inf)
        return np.concatenate([self.walk(seen, s)[0] for s in start]).tolist()

    def ends(self, blocks: list[np.ndarray]) -> list[int]:
        """The role before the first block, or -1, and the role at the end of each, on the best path through all."""
        score, back = self.first - np.logaddexp.reduce(self.first), []
        for part in blocks:
            reach = score[:, None] + part.reshape(3, 3)
            back.append(reach.argmax(axis=0))
            score = reach.max(axis=0)
        path = [int(score.argmax())]
        for best in reversed(back):
            path.append(int(best[path[-1]]))
        return path[::-1]

    def roles(self, seen: np.ndarray, before: int, last: int) -> list[int]:
        """The best roles of a block's lines between two known ones."""
        start = np.full(3, -np.inf)
        start[before] = 0
        back = self.walk(seen, start)[1]
        path = [last]
        for best in back[:0:-1]:
            path.append(int(best[path[-1]]))
        return path[::-1]


def fit_roles(blocks: DataFrame) -> RoleModel:
    """Count roles, features and changes of speaker over all lines whose marker is known."""
    seen = F.transform("lines", lambda x: x["seen"])
    singles = blocks.select(F.explode(seen).alias("a")).groupBy("a").count()
    following = F.transform(F.sequence(F.lit(1), F.size("lines") - 1), lambda i: F.struct(seen[i - 1].alias("a"), seen[i].alias("b")))
    pairs = blocks.where(F.size("lines") > 1).select(F.inline(following)).groupBy("a", "b").count()
    return RoleModel({(r.a, r.b): r["count"] for r in pairs.collect()}, {r.a: r["count"] for r in singles.collect()})


def render_chats(
    lines: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``(conv_id, turn, place, role, opens_turn, rendered)``, one row per input line and speaker in it.

    A conversation is its ``rendered`` pieces in the order of ``turn`` and
    ``place``, which counts the pieces of the same turn from 0:
    ``<|role|>`` on a line of its own wherever the speaker changes, then the
    text without its speaker marker. A role that ``role_col`` names stays, unless
    the text names another one. Lines of the same turn follow the order
    of what is seen of them, then of their text; repeated lines stay. Null
    texts are empty, null turns come first, and lines without a conversation
    id form one conversation.
    """
    picked = lines.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.col(role_col).cast("string").alias("role"),
        F.col(text_col).cast("string").alias("text"),
    )
    blocks = observations(picked)
    model = fit_roles(blocks)

    @F.pandas_udf("array<double>")
    def summary(seen: pd.Series) -> pd.Series:
        return seen.map(model.summary)

    @F.pandas_udf("array<int>")
    def ends(parts: pd.Series) -> pd.Series:
        return parts.map(lambda p: model.ends(list(p)))

    @F.pandas_udf("array<int>")
    def roles(seen: pd.Series, before: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([model.roles(*x) for x in zip(seen, before, last, strict=True)], dtype=object)

    @F.pandas_udf("array<int>")
    def places(turns: pd.Series) -> pd.Series:
        return turns.map(lambda t: np.arange(len(t)) - np.searchsorted(t, t))

    seen = F.transform("lines", lambda x: x["seen"])
    turns = F.transform("lines", lambda x: F.coalesce(x["turn"], F.lit(-(2**63))))
    parts = blocks.select("conv", F.struct("block", summary(seen).alias("best")).alias("part"))
    chains = parts.groupBy("conv").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    path = chains.select("conv", "parts", ends(F.transform("parts", lambda p: p["best"])).alias("path"))
    known = path.select(
        F.col("conv").alias("of"),
        F.inline(F.transform("parts", lambda p, i: F.struct(p["block"].alias("part"), F.col("path")[i].alias("before"), F.col("path")[i + 1].alias("last"), (i == 0).alias("opening")))),
    )
    joined = blocks.join(known, F.col("conv").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
    decoded = joined.select("conv", "lines", "before", "opening", roles(seen, "before", "last").alias("roles"), places(turns).alias("places"))
    each = F.transform(
        "lines",
        lambda x, i: F.struct(
            x["turn"].alias("turn"),
            F.col("places")[i].alias("place"),
            F.col("roles")[i].alias("number"),
            F.when(i > 0, F.col("roles")[i] != F.col("roles")[F.greatest(i - 1, F.lit(0))])
            .otherwise(F.col("opening") | (F.col("roles")[i] != F.col("before")))
            .alias("opens_turn"),
            x["text"].alias("body"),
        ),
    )
    role = F.array(*map(F.lit, ROLES))[F.col("number")]
    head = F.when(F.col("opens_turn"), F.concat(F.lit("<|"), role, F.lit("|>\n"))).otherwise("")
    found = decoded.select(F.col("conv").alias("conv_id"), F.inline(each))
    return found.select("conv_id", "turn", "place", role.alias("role"), "opens_turn", F.concat(head, "body", F.lit("\n")).alias("rendered"))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every conversation with its recovered role, in canonical chat form."""
    return render_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
